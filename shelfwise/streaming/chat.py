"""The chat session fold and the fair ledger as restartable streams.

Chat messages arrive as Parquet files in a landing folder, read in arrival
order.  The session of each chat is keyed state
(``applyInPandasWithState``) that never expires; a message at or below the
last ``seq`` applied for its chat is a redelivery and is ignored.  Every
micro-batch's fold rows, and for the ledger its decisions, payments, void
tombstones and signed events, are written to ``batch_id=<n>`` partitions,
which a replayed batch replaces rather than appending twice.  Later batches read the earlier partitions for the
state the ledger needs (payments still live, each fair's running total).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from shelfwise.plans import ledger as ledger_plan
from shelfwise.plans import sessions
from shelfwise.session import materialize
from shelfwise.sources.store import CHAT_MESSAGES

STATE_SCHEMA = T.StructType([
    T.StructField("mode", T.StringType()), T.StructField("market_id", T.LongType()),
    T.StructField("open_us", T.LongType()), T.StructField("close_us", T.LongType()),
    T.StructField("last_seq", T.LongType()),
])


def _to_us(ts) -> int | None:
    return None if sessions._missing(ts) else int(pd.Timestamp(ts).value // 1000)


def _from_us(us):
    return None if us is None or pd.isna(us) else pd.Timestamp(int(us) * 1000)


def _fold_with_state(key, pdfs: Iterator[pd.DataFrame], state: GroupState):
    pdf = pd.concat(list(pdfs), ignore_index=True)
    if state.exists:
        mode, market, open_us, close_us, last_seq = state.get
        current = (mode, None if market is None or pd.isna(market) else int(market),
                   _from_us(open_us), _from_us(close_us))
    else:
        current, last_seq = sessions.INITIAL_STATE, None
    if last_seq is not None:
        pdf = pdf[pdf["seq"] > last_seq]
    pdf = pdf.drop_duplicates("seq")
    if pdf.empty:
        return
    out, final = sessions.fold(pdf, current)
    state.update((final[0], final[1], _to_us(final[2]), _to_us(final[3]),
                  int(pdf["seq"].max())))
    yield out


# Landed files taken into one micro-batch: enough to amortise the per-batch
# jobs, bounded so a large backlog is worked off in several batches.
FILES_PER_BATCH = 64


def read_landed_messages(spark: SparkSession, landing_dir: str,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return (spark.readStream.schema(CHAT_MESSAGES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def fold_stream(stream: DataFrame, admins: DataFrame, markets: DataFrame) -> DataFrame:
    """Per-message session rows of a message stream (keyed state per chat)."""
    inputs = sessions.fold_inputs(stream, admins, markets, dedupe=False)
    return inputs.groupBy("chat_id").applyInPandasWithState(
        _fold_with_state, sessions.FOLD_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _earlier(spark: SparkSession, path: str, schema: T.StructType, batch_id: int):
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException:
        # a filter that is never true, so that joins with it cost nothing
        return spark.createDataFrame([], schema).where(F.lit(False))
    return df.where(F.col("batch_id") < F.lit(batch_id)).drop("batch_id")


def run_session_stream(spark: SparkSession, landing_dir: str, admins: DataFrame,
                       markets: DataFrame, out_dir: str, checkpoint_dir: str,
                       files_per_batch: int = FILES_PER_BATCH) -> None:
    """Fold every landed message not yet processed, then stop (availableNow).
    Run it again after more files land; it resumes from ``checkpoint_dir``."""
    rows = fold_stream(read_landed_messages(spark, landing_dir, files_per_batch), admins, markets)

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out_dir}/fold", batch_id)

    query = (rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def session_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType(sessions.FOLD_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/fold").drop("batch_id")


def chat_sessions_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return sessions.final_sessions(session_rows(spark, out_dir))


PAYMENT_STATE = T.StructType([
    T.StructField("payment_id", T.LongType()), T.StructField("owner", T.LongType()),
    T.StructField("pay_market", T.LongType()), T.StructField("pay_amount", T.LongType()),
])
TOMBSTONES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("chat_id", T.LongType()),
    T.StructField("sale_id", T.LongType()),
])
EVENTS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("ev_market", T.LongType()),
    T.StructField("delta", T.LongType()),
])
LEDGER = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("chat_id", T.LongType()),
    T.StructField("market_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("payment_id", T.LongType()),
    T.StructField("amount", T.LongType()), T.StructField("cash", T.BooleanType()),
    T.StructField("subtotal", T.LongType()),
])


def ledger_batch(spark: SparkSession, fold_rows: DataFrame, out_dir: str, batch_id: int) -> None:
    """Decide one micro-batch of ledger messages against the ledger of all
    earlier batches and write its partitions (idempotent on replay)."""
    # Many branches read the messages at the same time; a cache that is still
    # empty then would make each of them fold the batch again.
    msgs = materialize(ledger_plan.ledger_messages(fold_rows).drop("username", "text"))
    prior_payments = _earlier(spark, f"{out_dir}/payments", PAYMENT_STATE, batch_id)
    prior_voided = _earlier(spark, f"{out_dir}/voids", TOMBSTONES, batch_id).select(
        F.col("sale_id").alias("payment_id"))
    prior_totals = (_earlier(spark, f"{out_dir}/events", EVENTS, batch_id)
                    .groupBy("ev_market").agg(F.sum(F.col("delta").cast("decimal(38,0)")).alias("base")))
    decided, recorded, tombstones, events = ledger_plan._decide(
        msgs, ledger_plan.DEFAULT_BLOCK_SPAN, prior_payments, prior_voided, prior_totals)
    # The decisions feed two outputs (ledger and rejects); compute them once.
    decided = decided.persist()
    try:
        _write_batch(decided, f"{out_dir}/ledger", batch_id)
        _write_batch(decided.where(~F.col("outcome").isin("recorded", "voided")),
                     f"{out_dir}/rejects", batch_id)
        _write_batch(recorded, f"{out_dir}/payments", batch_id)
        _write_batch(tombstones, f"{out_dir}/voids", batch_id)
        _write_batch(events.select("seq", "ev_market", F.col("delta").cast("long")),
                     f"{out_dir}/events", batch_id)
    finally:
        decided.unpersist()


def run_ledger_stream(spark: SparkSession, landing_dir: str, admins: DataFrame,
                      markets: DataFrame, out_dir: str, checkpoint_dir: str,
                      files_per_batch: int = FILES_PER_BATCH) -> None:
    """Process every landed message not yet processed into the ledger, then stop."""
    rows = fold_stream(read_landed_messages(spark, landing_dir, files_per_batch), admins, markets)

    def sink(batch: DataFrame, batch_id: int) -> None:
        ledger_batch(spark, batch, out_dir, batch_id)

    query = (rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ledger_result(spark: SparkSession, out_dir: str) -> DataFrame:
    full = T.StructType(LEDGER.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(f"{out_dir}/ledger").drop("batch_id")
