"""The fair ledger built from seller chat: payments, voids, rejects, subtotals.

Ledger messages are the ones that reach a chat in ``collect`` mode (from the
session fold).  Everything after the fold is joins and aggregates:

* a message outside the selected fair's window is early or late;
* a well-formed amount is a recorded payment whose id is its ``seq``;
* a void names a payment id; the first void by the payment's own chat
  wins, later ones find nothing, other chats are refused;
* the live subtotal after each payment or void is a running sum per fair,
  computed with the block-prefix operator because one fair may hold most
  of the ledger.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import format_minute_ts, read_date_time
from shelfwise.functions.chat import registration_parts, sale_parts
from shelfwise.operators.prefix import DEFAULT_BLOCK_SPAN, row_numbers, running_sum
from shelfwise.plans.sessions import (
    ADD_MARKET, COLLECT, DEFAULT_CHUNK_SPAN, handled_by_mode, session_fold)
from shelfwise.session import materialize

LEDGER_COLUMNS = ["seq", "chat_id", "market_id", "kind", "outcome", "payment_id", "amount",
                  "cash", "subtotal"]


def ledger_messages(fold_rows: DataFrame) -> DataFrame:
    """Messages handled in collect mode, with the selected fair's window and
    the parsed amount or void."""
    rows = handled_by_mode(fold_rows, COLLECT)
    parts = sale_parts("text")
    return rows.select("seq", "chat_id", "ts", "username", "text",
                       F.col("market_in").alias("market_id"),
                       F.col("open_in").alias("open_ts"), F.col("close_in").alias("close_ts"),
                       *[c.alias(n) for n, c in parts.items()])


def ledger_outcomes(ledger_msgs: DataFrame, block_span: int = DEFAULT_BLOCK_SPAN,
                    prior_payments: DataFrame | None = None,
                    prior_voided: DataFrame | None = None,
                    prior_totals: DataFrame | None = None) -> DataFrame:
    """Decide every ledger message and attach the live subtotals.

    The ``prior_*`` frames carry the ledger of earlier messages when the
    ledger is built incrementally: recorded payments (``payment_id, owner,
    pay_market, pay_amount``), ids already voided (``payment_id``) and each
    fair's live total so far (``ev_market, base``).
    """
    return _decide(ledger_msgs, block_span, prior_payments, prior_voided, prior_totals)[0]


def _decide(ledger_msgs: DataFrame, block_span: int, prior_payments, prior_voided,
            prior_totals):
    timing = (F.when(F.col("ts") < F.col("open_ts"), F.lit("early"))
              .when(F.col("ts") > F.col("close_ts"), F.lit("late")))
    m = ledger_msgs.withColumn("_timing", timing)
    in_window = F.col("_timing").isNull()

    recorded = (m.where(in_window & (F.col("kind") == F.lit("sale")))
                .select(F.col("seq").alias("payment_id"), F.col("chat_id").alias("owner"),
                        F.col("market_id").alias("pay_market"),
                        F.col("amount").alias("pay_amount")))
    known = recorded if prior_payments is None else recorded.unionByName(prior_payments)
    voids = m.where(in_window & (F.col("kind") == F.lit("void"))).select(
        "seq", "chat_id", F.col("void_id").alias("payment_id"))
    matched = voids.join(known, "payment_id").where(F.col("payment_id") < F.col("seq"))
    if prior_voided is not None:
        matched = matched.join(prior_voided, "payment_id", "left_anti")
    # Voids are few, but finding their payments takes the whole ledger: do it once.
    matched = materialize(matched)
    first_void = (matched.where(F.col("chat_id") == F.col("owner"))
                  .groupBy("payment_id").agg(F.min("seq").alias("voided_at")))
    decided = materialize(
        matched.join(first_void, "payment_id", "left")
        .select("seq", "chat_id", "payment_id", "pay_market", "pay_amount",
                F.when(F.col("voided_at").isNotNull()
                       & (F.col("seq") > F.col("voided_at")), F.lit("not_found"))
                .when(F.col("chat_id") != F.col("owner"), F.lit("not_owner"))
                .otherwise(F.lit("voided")).alias("void_outcome")))
    voided = decided.where(F.col("void_outcome") == F.lit("voided"))

    # Signed ledger events, keyed by the affected payment's own fair.
    events = (m.where(in_window & (F.col("kind") == F.lit("sale")))
              .select("seq", F.col("market_id").alias("ev_market"),
                      F.col("amount").alias("delta"))
              .unionByName(voided.select("seq", F.col("pay_market").alias("ev_market"),
                                         (-F.col("pay_amount")).alias("delta"))))
    summed = events.withColumn("delta", F.col("delta").cast("decimal(38,0)"))
    if prior_totals is not None:
        # Without a seq, a fair's total so far comes before all of its events.
        summed = summed.unionByName(prior_totals.select(
            F.lit(None).cast("long").alias("seq"), "ev_market", F.col("base").alias("delta")))
    totals = running_sum(summed, ["ev_market"], "seq", F.coalesce("delta", F.lit(0)), "subtotal",
                         block_span).select("seq", "subtotal")

    out = (m.join(decided.select("seq", "void_outcome"), "seq", "left")
           .join(totals, "seq", "left"))
    kind = F.col("kind")
    outcome = (F.when(F.col("_timing").isNotNull(), F.col("_timing"))
               .when(kind.isin("bad_token", "bad_void"), F.lit("rejected"))
               .when(kind == F.lit("sale"), F.lit("recorded"))
               .otherwise(F.coalesce("void_outcome", F.lit("not_found"))))
    payment_id = (F.when(in_window & (kind == F.lit("sale")), F.col("seq"))
                  .when(in_window & (kind == F.lit("void")), F.col("void_id")))
    ledger = out.select("seq", "chat_id", "market_id", "kind", outcome.alias("outcome"),
                        payment_id.alias("payment_id"), "amount", "cash",
                        F.when(outcome.isin("recorded", "voided"), F.col("subtotal"))
                        .try_cast("long").alias("subtotal"))
    tombstones = voided.select("seq", "chat_id", F.col("payment_id").alias("sale_id"))
    return ledger, recorded, tombstones, events


def market_ledger(messages: DataFrame, admins: DataFrame, markets: DataFrame,
                  chunk_span: int = DEFAULT_CHUNK_SPAN,
                  block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Seller chat → fair payments, voids, rejects and live subtotals."""
    fold_rows = session_fold(messages, admins, markets, chunk_span)
    return ledger_outcomes(materialize(ledger_messages(fold_rows)), block_span)


def ledger_payments(messages: DataFrame, admins: DataFrame, markets: DataFrame,
                    chunk_span: int = DEFAULT_CHUNK_SPAN,
                    block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Payments the chat ledger records and does not void, in the stored
    ledger's layout: id, fair, date and time texts of the message, amount,
    cash flag text, sender chat id and name (``None`` when the user has none)."""
    msgs = materialize(ledger_messages(session_fold(messages, admins, markets, chunk_span)))
    decided, recorded, tombstones, _ = _decide(msgs, block_span, None, None, None)
    live = recorded.join(tombstones.select(F.col("sale_id").alias("payment_id")), "payment_id",
                         "left_anti")
    return stored_payments(msgs.join(live.select(F.col("payment_id").alias("seq")), "seq"))


def stored_payments(sales: DataFrame) -> DataFrame:
    """Recorded sale messages in the layout of the stored ledger."""
    return sales.select(
        F.col("seq").alias("id"), "market_id", F.date_format("ts", "yyyy-MM-dd").alias("date"),
        F.date_format("ts", "HH:mm:ss").alias("time"), F.col("amount").alias("revenue"),
        F.when(F.col("cash"), F.lit("True")).otherwise(F.lit("False")).alias("cash"),
        F.col("chat_id").cast("string").alias("sender_id"),
        F.coalesce("username", F.lit("None")).alias("sender_name"))


def registrations(fold_rows: DataFrame) -> DataFrame:
    """What admins typed while registering a fair, read field by field."""
    return handled_by_mode(fold_rows, ADD_MARKET).select(
        "seq", "ts", "chat_id", "text", *[c.alias(n) for n, c in registration_parts("text").items()])


def register_markets(typed: DataFrame, markets: DataFrame, salt: str = "shelfwise",
                     block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """New fairs from accepted registrations, in seq order: ids above every
    existing id, and fresh 10-hex-digit access codes (SHA-256 of a salt, the
    message's seq and time)."""
    numbered = row_numbers(typed.where(F.col("ok")), "seq", "_n", block_span=block_span)
    top = markets.agg(F.coalesce(F.max("market_id"), F.lit(0))).scalar()
    code = F.substring(F.sha2(F.concat_ws("|", F.lit(salt), F.col("seq").cast("string"),
                                          F.col("ts").cast("string")), 256), 1, 10)
    return (numbered
            .select("seq", (top + F.col("_n")).cast("long").alias("market_id"),
                    code.alias("hash"), "name",
                    format_minute_ts("start_ts").alias("start_date"),
                    format_minute_ts("end_ts").alias("end_date"), "location")
            .orderBy("seq"))


def registration_rejects(typed: DataFrame) -> DataFrame:
    """Refused registrations with their reason."""
    return typed.where(~F.col("ok")).select("seq", "chat_id", "text", "reason")


def stored_voids(ledger_msgs: DataFrame, payments: DataFrame) -> DataFrame:
    """Stored payments that their own sellers voided in the chat, with
    ``void_seq``, the first request that does so.

    A request counts if it came inside its fair's window, from the payment's
    sender and not before the payment; the payment may be of any fair.
    Payments without a readable time stay.
    """
    asked = ledger_msgs.where(
        (F.col("kind") == F.lit("void")) & ~F.coalesce(F.col("ts") < F.col("open_ts"), F.lit(False))
        & ~F.coalesce(F.col("ts") > F.col("close_ts"), F.lit(False))).select(
        F.col("void_id").alias("id"), F.col("chat_id").cast("string").alias("_chat"), "ts", "seq")
    named = payments.join(asked, "id").where(
        (F.trim("sender_id") == F.col("_chat")) & (read_date_time("date", "time") <= F.col("ts")))
    return named.groupBy("id", "market_id", "date", "time", "revenue").agg(F.min("seq").alias("void_seq"))


