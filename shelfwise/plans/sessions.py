"""The chat session fold: what mode each chat is in when a message arrives.

A chat's next message means different things depending on its session
(idle, entering a code, registering a fair, selling, asking for a detail)
and on the fair it has selected.  That is a left fold over the chat's
messages in ``seq`` order, not a window.

Spark joins the codes and admins, reads the registrations and sorts each chat's
messages; Python then walks the sorted rows once, whatever the number of chats.
Only menu labels, known codes and valid registrations take a step there.  Most
messages are amounts and chatter, which leave the state as it was.

A chat with more than ``chunk_span`` messages would keep one task busy for too
long.  Such a chat, and no other, is cut into ``seq`` ranges ("chunks"):

1. Every chunk is folded for each *possible* incoming state: the five modes
   times "no fair" or any fair the chat could have selected (a fair its typed
   codes resolve to before that fair closes).  The result is the chunk's
   transfer table, a few rows per chunk.
2. Per chat, the small transfer tables are chained in chunk order to find
   each chunk's real incoming state.
3. The chunks are then walked like whole chats, each from its own state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwise.functions.chat import (
    DETAIL_BY_CODE, DETAIL_OF_MY_MARKET, ENTER_CODE, REGISTER_MARKET, REPORT_LABELS, START,
    START_SELLING, registration_parts)
from shelfwise.plans.chat import unique_messages
from shelfwise.plans.markets import code_owners, market_windows
from shelfwise.session import materialize

DEFAULT_CHUNK_SPAN = 1 << 21

# Texts that can change a session whatever they resolve to.
STATE_LABELS = [START, START_SELLING, ENTER_CODE, REGISTER_MARKET, DETAIL_BY_CODE, DETAIL_OF_MY_MARKET]

IDLE, AUTH, ADD_MARKET, COLLECT, DETAIL = "idle", "auth", "add_market", "collect", "detail"
MODES = [IDLE, AUTH, ADD_MARKET, COLLECT, DETAIL]

FOLD_SCHEMA = T.StructType([
    T.StructField("chat_id", T.LongType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("username", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("is_admin", T.BooleanType()),
    T.StructField("res_id", T.LongType()),
    T.StructField("res_close", T.TimestampNTZType()),
    T.StructField("mode_in", T.StringType()),
    T.StructField("market_in", T.LongType()),
    T.StructField("open_in", T.TimestampNTZType()),
    T.StructField("close_in", T.TimestampNTZType()),
    T.StructField("mode_out", T.StringType()),
    T.StructField("market_out", T.LongType()),
    T.StructField("open_out", T.TimestampNTZType()),
    T.StructField("close_out", T.TimestampNTZType()),
])

TRANSFER_SCHEMA = T.StructType([
    T.StructField("chat_id", T.LongType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("in_mode", T.StringType()),
    T.StructField("in_market", T.LongType()),
    T.StructField("out_mode", T.StringType()),
    T.StructField("out_market", T.LongType()),
    T.StructField("out_open", T.TimestampNTZType()),
    T.StructField("out_close", T.TimestampNTZType()),
])

START_STATE_SCHEMA = T.StructType([
    T.StructField("chat_id", T.LongType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("start_mode", T.StringType()),
    T.StructField("start_market", T.LongType()),
    T.StructField("start_open", T.TimestampNTZType()),
    T.StructField("start_close", T.TimestampNTZType()),
])
START_COLUMNS = START_STATE_SCHEMA.fieldNames()[2:]

# What a step reads of a message.
STEP_COLUMNS = ["ts", "text", "is_admin", "res_id", "res_open", "res_close", "reg_ok"]


# --- the transition -----------------------------------------------------------

def _missing(x) -> bool:
    return x is None or (not isinstance(x, str) and pd.isna(x))


def step(state: tuple, text: str, ts, is_admin: bool, res_id, res_open, res_close,
         reg_ok: bool) -> tuple:
    """One message applied to ``(mode, market_id, open_ts, close_ts)``; first match wins."""
    mode, market, m_open, m_close = state
    if text == START:
        if not _missing(market) and not _missing(m_close) and ts >= m_close:
            return (IDLE, None, None, None)
        return (IDLE, market, m_open, m_close)
    if is_admin and text in REPORT_LABELS:
        return state
    resolved = not _missing(res_id)
    if mode == AUTH:
        if resolved and not _missing(res_close) and ts < res_close:
            return (IDLE, int(res_id), res_open, res_close)
        return state
    if mode == ADD_MARKET:
        return (IDLE, market, m_open, m_close) if reg_ok else state
    if mode == COLLECT:
        return state
    if mode == DETAIL:
        return (IDLE, market, m_open, m_close) if resolved else state
    # idle
    if text == START_SELLING:
        running = (not _missing(market) and not _missing(m_open) and not _missing(m_close)
                   and m_open <= ts <= m_close)
        return (COLLECT, market, m_open, m_close) if running else state
    if text == ENTER_CODE:
        return (AUTH, market, m_open, m_close)
    if is_admin and text == REGISTER_MARKET:
        return (ADD_MARKET, market, m_open, m_close)
    if is_admin and text == DETAIL_BY_CODE:
        return (DETAIL, market, m_open, m_close)
    if is_admin and text == DETAIL_OF_MY_MARKET and _missing(market):
        return (DETAIL, market, m_open, m_close)
    return state


def _rows(pdf: pd.DataFrame):
    pdf = pdf.sort_values("seq", kind="stable")
    return zip(pdf["seq"], pdf["ts"], pdf["text"], pdf["is_admin"].fillna(False),
               pdf["res_id"], pdf["res_open"], pdf["res_close"], pdf["reg_ok"].fillna(False))


def fold(pdf: pd.DataFrame, state: tuple) -> tuple[pd.DataFrame, tuple]:
    """Fold one chat's messages (any order; sorted here) from ``state``.
    Returns per-message rows (state before and after) and the final state."""
    pdf = pdf.sort_values("seq", kind="stable").reset_index(drop=True)
    states = [state]
    for _, ts, text, is_admin, res_id, res_open, res_close, reg_ok in _rows(pdf):
        state = step(state, text, ts, bool(is_admin), res_id, res_open, res_close, bool(reg_ok))
        states.append(state)
    modes, markets, opens, closes = zip(*states, strict=True)
    markets = pd.array(markets, dtype="Int64")
    opens, closes = (pd.to_datetime(pd.Series(x, dtype="object")) for x in (opens, closes))
    out = pd.DataFrame({
        "chat_id": pdf["chat_id"], "chunk": pdf["chunk"], "seq": pdf["seq"], "ts": pdf["ts"],
        "username": pdf["username"], "text": pdf["text"], "is_admin": pdf["is_admin"],
        "res_id": pdf["res_id"].astype("Int64"),
        "res_close": pdf["res_close"],
        "mode_in": modes[:-1], "market_in": markets[:-1],
        "open_in": opens[:-1], "close_in": closes[:-1],
        "mode_out": modes[1:], "market_out": markets[1:],
        "open_out": opens[1:].reset_index(drop=True), "close_out": closes[1:].reset_index(drop=True),
    })
    return out, state


INITIAL_STATE = (IDLE, None, None, None)


def _fold_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold messages that are sorted by chat, chunk and seq, a batch at a time.

    Times are compared as microseconds.  A batch has few different states, so its
    rows only get the numbers of their states before and after."""
    schema = to_arrow_schema(FOLD_SCHEMA)
    piece, state = None, INITIAL_STATE
    for batch in batches:
        if not batch.num_rows:
            continue
        chat, chunk = batch["chat_id"].to_numpy(), batch["chunk"].to_numpy()
        begins = np.append((chat[0], chunk[0]) != piece, (chat[1:] != chat[:-1]) | (chunk[1:] != chunk[:-1]))
        piece = chat[-1], chunk[-1]
        changes = batch["changes"].to_numpy(zero_copy_only=False)
        turns = begins | changes

        def read(name: str) -> list:
            values = batch[name].filter(pa.array(turns))
            return (values.cast(pa.int64()) if pa.types.is_timestamp(values.type) else values).to_pylist()

        starts = zip(*map(read, START_COLUMNS)) if START_COLUMNS[0] in batch.schema.names else None
        numbers, before, after = {state: 0}, [], [0]
        for begin, change, ts, *message in zip(begins[turns], changes[turns], *map(read, STEP_COLUMNS)):
            start = next(starts) if starts else INITIAL_STATE
            if begin:
                state = INITIAL_STATE if start[0] is None else start
            before.append(numbers.setdefault(state, len(numbers)))
            if change:
                text, *rest = message
                # like a missing time, nan is neither before nor after any other
                state = step(state, text, float("nan") if ts is None else ts, *rest)
            after.append(numbers.setdefault(state, len(numbers)))
        left = np.array(after)[np.cumsum(turns)]
        met = left.copy()
        met[turns] = before

        known = dict(zip(("mode", "market", "open", "close"), zip(*numbers)))
        columns = {}
        for name, values in known.items():
            for end, rows in (("in", met), ("out", left)):
                field = schema.field(f"{name}_{end}")
                typed = pa.array(values, pa.int64()).cast(field.type) if name != "mode" else pa.array(values, field.type)
                columns[field.name] = typed.take(pa.array(rows))
        yield pa.RecordBatch.from_arrays(
            [columns[f.name] if f.name in columns else batch[f.name] for f in schema], schema=schema)


def _transfer(msgs: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
    """A chunk's final state for every possible incoming state."""
    if msgs.empty:
        return pd.DataFrame(columns=[f.name for f in TRANSFER_SCHEMA.fields])
    chat_id, chunk = int(msgs["chat_id"].iloc[0]), int(msgs["chunk"].iloc[0])
    selections = [(None, None, None)] + [
        (int(r.market_id), r.open_ts, r.close_ts)
        for r in cands.drop_duplicates("market_id").itertuples(index=False)]
    # Chats that came in differently soon agree, and are followed as one from there.
    followed = {(mode, *selected): [(mode, selected[0])] for mode in MODES for selected in selections}
    for _, ts, text, is_admin, res_id, res_open, res_close, reg_ok in _rows(msgs):
        moved: dict[tuple, list] = {}
        for state, origins in followed.items():
            state = step(state, text, ts, bool(is_admin), res_id, res_open, res_close, bool(reg_ok))
            if state in moved:
                moved[state].extend(origins)
            else:
                moved[state] = origins
        followed = moved
    rows = [(chat_id, chunk, *origin, *end) for end, origins in followed.items() for origin in origins]
    out = pd.DataFrame(rows, columns=[f.name for f in TRANSFER_SCHEMA.fields])
    for c in ("in_market", "out_market"):
        out[c] = out[c].astype("Int64")
    for c in ("out_open", "out_close"):
        out[c] = pd.to_datetime(out[c])
    return out


def _chain(table: pd.DataFrame) -> pd.DataFrame:
    """Per chat: walk the transfer tables in chunk order from the initial state;
    emit each chunk's incoming state.  Chunks without a table change nothing."""
    lookup = {}
    for r in table.dropna(subset="in_mode").itertuples(index=False):
        key = (int(r.chunk), r.in_mode, None if _missing(r.in_market) else int(r.in_market))
        lookup[key] = (r.out_mode, None if _missing(r.out_market) else int(r.out_market),
                       r.out_open, r.out_close)
    rows, state, moving = [], INITIAL_STATE, {chunk for chunk, _, _ in lookup}
    chat_id = int(table["chat_id"].iloc[0])
    for chunk in sorted(table["chunk"].unique()):
        rows.append((chat_id, int(chunk), *state))
        if chunk in moving:
            state = lookup[(int(chunk), state[0], state[1])]
    out = pd.DataFrame(rows, columns=[f.name for f in START_STATE_SCHEMA.fields])
    out["start_market"] = out["start_market"].astype("Int64")
    for c in ("start_open", "start_close"):
        out[c] = pd.to_datetime(out[c])
    return out


# --- the plan ------------------------------------------------------------------

def _fresh(df: DataFrame) -> DataFrame:
    """Re-alias every column so a frame derived from another can be joined
    or co-grouped with it without ambiguous column references."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def fold_inputs(messages: DataFrame, admins: DataFrame, markets: DataFrame,
                chunk_span: int = DEFAULT_CHUNK_SPAN, dedupe: bool = True) -> DataFrame:
    """Messages (repeats once) with everything the fold needs, computed by Spark.
    A stream leaves ``dedupe`` off: its keyed state drops redeliveries."""
    msgs = unique_messages(messages) if dedupe else messages
    adm = admins.select("chat_id").distinct().withColumn("is_admin", F.lit(True))
    owners = code_owners(markets).join(market_windows(markets), "market_id").select(
        F.col("code").alias("_code"), F.col("market_id").alias("res_id"),
        F.col("open_ts").alias("res_open"), F.col("close_ts").alias("res_close"))
    # only a text with commas is worth reading as a registration
    reg = F.when(F.col("text").contains(","), registration_parts("text")["ok"])
    return (msgs.join(F.broadcast(adm), "chat_id", "left")
            .join(F.broadcast(owners), msgs["text"] == owners["_code"], "left")
            .select("chat_id", F.floor(F.col("seq") / F.lit(chunk_span)).cast("long")
                    .alias("chunk"), "seq", "ts", "username", "text",
                    F.coalesce("is_admin", F.lit(False)).alias("is_admin"),
                    "res_id", "res_open", "res_close", F.coalesce(reg, F.lit(False))
                    .alias("reg_ok")))


def _changes() -> Column:
    return F.col("text").isin(STATE_LABELS) | F.col("res_id").isNotNull() | F.col("reg_ok")


def session_fold(messages: DataFrame, admins: DataFrame, markets: DataFrame,
                 chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Every unique message with the chat's session before and after it:
    ``mode_in``, ``market_in`` (with its window ``open_in``/``close_in``),
    ``mode_out`` and ``market_out``.  Materialize what is read more than once."""
    inputs = fold_inputs(messages, admins, markets, chunk_span).where("chat_id IS NOT NULL AND seq IS NOT NULL")
    busy = materialize(messages.groupBy("chat_id").count().where(F.col("count") > chunk_span)
                       .select("chat_id", F.lit(True).alias("busy")))
    if busy.isEmpty():
        inputs = inputs.withColumn("chunk", F.lit(0).cast("long"))
    else:
        inputs = materialize(inputs.join(F.broadcast(busy), "chat_id", "left")
                             .withColumn("chunk", F.when(F.col("busy"), F.col("chunk")).otherwise(F.lit(0))))
        starts = _chunk_starts(inputs.where("busy").drop("busy"))
        inputs = inputs.drop("busy").join(F.broadcast(starts), ["chat_id", "chunk"], "left")
    return (inputs.withColumn("changes", F.coalesce(_changes(), F.lit(False)))
            .repartition("chat_id", "chunk").sortWithinPartitions("chat_id", "chunk", "seq")
            .mapInArrow(_fold_sorted, FOLD_SCHEMA))


def _chunk_starts(inputs: DataFrame) -> DataFrame:
    """The state in which each chunk of the given chats begins."""
    chunks = _fresh(inputs.select("chat_id", "chunk").distinct())
    inputs = inputs.where(_changes())
    # Fairs a chat could have selected: a typed code resolving before its close.
    selectable = (inputs.where(F.col("res_id").isNotNull() & (F.col("ts") < F.col("res_close")))
                  .select("chat_id", F.col("res_id").alias("market_id"),
                          F.col("res_open").alias("open_ts"), F.col("res_close").alias("close_ts"))
                  .distinct())
    candidates = _fresh(chunks.join(selectable, "chat_id"))
    transfers = (inputs.groupBy("chat_id", "chunk")
                 .cogroup(candidates.groupBy("chat_id", "chunk"))
                 .applyInPandas(_transfer, TRANSFER_SCHEMA))
    table = transfers.unionByName(chunks, allowMissingColumns=True)
    return materialize(table.groupBy("chat_id").applyInPandas(_chain, START_STATE_SCHEMA))


def handled_by_mode(fold_rows: DataFrame, mode: str) -> DataFrame:
    """Messages that reach a chat in ``mode`` and are handled by that mode's
    rule (not /start, not an admin's report label)."""
    return fold_rows.where(
        (F.col("mode_in") == F.lit(mode)) & (F.col("text") != F.lit(START))
        & ~(F.col("is_admin") & F.col("text").isin(REPORT_LABELS)))


def chat_sessions(messages: DataFrame, admins: DataFrame, markets: DataFrame,
                  chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Per chat, the final session: mode, selected fair and last applied seq."""
    return final_sessions(session_fold(messages, admins, markets, chunk_span))


def final_sessions(rows: DataFrame) -> DataFrame:
    """The session each chat is left in after its last folded message."""
    return (rows.groupBy("chat_id")
            .agg(F.max_by(F.struct("mode_out", "market_out"), "seq").alias("s"),
                 F.max("seq").alias("last_seq"))
            .select("chat_id", F.col("s.mode_out").alias("mode"),
                    F.col("s.market_out").alias("market_id"), "last_seq"))


def authorize_market_codes(messages: DataFrame, admins: DataFrame, markets: DataFrame,
                           chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Every code typed while a chat was asked for one: ok, ended or not_found."""
    rows = handled_by_mode(session_fold(messages, admins, markets, chunk_span), AUTH)
    resolved = F.col("res_id").isNotNull() & F.col("res_close").isNotNull()
    outcome = (F.when(resolved & (F.col("ts") < F.col("res_close")), F.lit("ok"))
               .when(resolved & (F.col("ts") >= F.col("res_close")), F.lit("ended"))
               .otherwise(F.lit("not_found")))
    return rows.select("seq", "chat_id",
                       F.when(outcome != F.lit("not_found"), F.col("res_id")).alias("market_id"),
                       outcome.alias("outcome"))
