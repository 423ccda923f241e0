"""Fairs ("markets"), their stored payment ledger, and the reports on them.

Fair tables are small dimensions; the payment ledger is the fact table and
is skewed: one long recurring fair holds most payments.  Plans therefore
pre-aggregate payments by ``market_id`` before joining, express outer joins
as an inner join plus an anti join so the big side streams past a broadcast
dimension, and compute running totals with the block-prefix operator
instead of a single-key window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.calendar import read_date_time, read_minute_ts, window_close, window_open
from shelfwise.functions.payments import cash_flag, detail_cash_flag, none_as_null, whole_number
from shelfwise.functions.text import capitalize_first, clean_whitespace
from shelfwise.operators.prefix import running_sum

PAYMENT_COLUMNS = ["id", "market_id", "date", "time", "revenue", "cash", "sender_id", "sender_name"]


def read_markets(markets: DataFrame) -> DataFrame:
    """Typed fairs: start/end timestamps, null-for-missing location and the
    trading window (open four hours early, close 23:59:00 on the end day)."""
    start = read_minute_ts("start_date")
    end = read_minute_ts("end_date")
    location = F.when((F.col("location") != F.lit("None"))
                      & (clean_whitespace("location") != F.lit("")), F.col("location"))
    return markets.select(
        "market_id", "hash", "name",
        start.alias("start_ts"), end.alias("end_ts"), location.alias("location"),
        window_open(start).alias("open_ts"), window_close(end).alias("close_ts"))


def market_windows(markets: DataFrame) -> DataFrame:
    return read_markets(markets).select("market_id", "open_ts", "close_ts")


def read_market_payments(payments: DataFrame) -> DataFrame:
    """Typed ledger: timestamp, cash/transfer flag, numeric sender."""
    return payments.select(
        "id", "market_id", read_date_time("date", "time").alias("ts"), "revenue",
        cash_flag("cash").alias("cash"), F.col("cash").alias("cash_raw"),
        whole_number("sender_id").alias("sender_id"),
        none_as_null("sender_name").alias("sender_name"))


def payment_time_rejects(payments: DataFrame) -> DataFrame:
    """Stored payments whose date or time text cannot be read."""
    return (payments.where(read_date_time("date", "time").isNull())
            .select(F.lit("market_payments").alias("source"), F.col("id").alias("record_id"),
                    F.lit(None).cast("int").alias("pos"), F.lit("bad_timestamp").alias("reason"),
                    F.concat_ws(" ", "date", "time").alias("raw")))


def list_markets(markets: DataFrame) -> DataFrame:
    """Every registered fair with a display name; nothing is filtered."""
    typed = read_markets(markets)
    return (typed.select("market_id", "hash", capitalize_first("name").alias("display_name"),
                         "start_ts", "end_ts", "location")
            .orderBy("market_id"))


def market_status(markets: DataFrame, t: dt.datetime) -> DataFrame:
    """Not started / running / ended at time ``t``; both flags at an exact bound."""
    at = F.lit(t).cast("timestamp_ntz")
    w = market_windows(markets)
    return w.select("market_id", "open_ts", "close_ts",
                    (at <= F.col("open_ts")).alias("not_started"),
                    ((F.col("open_ts") <= at) & (at <= F.col("close_ts"))).alias("running"),
                    (at >= F.col("close_ts")).alias("ended"))


def code_owners(markets: DataFrame) -> DataFrame:
    """Access code → the lowest market id registered with it."""
    return markets.groupBy(F.col("hash").alias("code")).agg(F.min("market_id").alias("market_id"))


def resolve_codes(codes: DataFrame, markets: DataFrame, code_col: str = "code") -> DataFrame:
    """Attach ``market_id`` to typed codes: exact, case-sensitive, untrimmed."""
    owners = code_owners(markets).withColumnRenamed("code", "_code")
    return (codes.join(owners, codes[code_col] == owners["_code"], "left").drop("_code"))


def resolve_market_codes(messages: DataFrame, markets: DataFrame) -> DataFrame:
    """Each distinct chat text taken as a code → its market, or null."""
    texts = messages.select(F.col("text").alias("code")).distinct()
    return resolve_codes(texts, markets).select("code", "market_id")


def markets_with_sales(markets: DataFrame, payments: DataFrame) -> DataFrame:
    """Every fair with each of its payments, and fairs without payments once
    with null payment columns; orphan payments drop.  Written as inner join
    ∪ anti join: the skewed ledger streams past the small fair table instead
    of being shuffled into one task per hot fair."""
    fairs = markets.select("market_id", "name")
    paid = payments.select("market_id", F.col("id").alias("payment_id"), "date", "time",
                           "revenue", "cash", "sender_id")
    matched = fairs.join(paid, "market_id")
    paid_ids = payments.select("market_id").distinct()
    unpaid = fairs.join(paid_ids, "market_id", "left_anti").select(
        "market_id", "name", *[F.lit(None).cast(paid.schema[c].dataType).alias(c)
                               for c in ["payment_id", "date", "time", "revenue", "cash",
                                         "sender_id"]])
    return matched.select(unpaid.columns).unionByName(unpaid)


def market_revenue_split(markets: DataFrame, payments: DataFrame) -> DataFrame:
    """Cash, transfer and total revenue per fair (zeros without payments).
    Unknown flags count in the total only."""
    flag = cash_flag("cash")
    rev = F.coalesce(F.col("revenue"), F.lit(0))
    per = payments.groupBy("market_id").agg(
        F.sum(F.when(flag, rev).otherwise(0)).alias("revenue_cash"),
        F.sum(F.when(~flag, rev).otherwise(0)).alias("revenue_noncash"),
        F.sum(rev).alias("revenue_total"))
    out = markets.select("market_id", capitalize_first("name").alias("market_name"),
                         "start_date").join(per, "market_id", "left")
    return (out.select("market_id", "market_name", "start_date",
                       *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                         for c in ["revenue_cash", "revenue_noncash", "revenue_total"]])
            .orderBy("market_id"))


def payment_type_by_day(markets: DataFrame, payments: DataFrame) -> DataFrame:
    """Cash, transfer and total revenue and the number of payments per fair
    and stored date text, for payments of known fairs (the daily view of
    ``market_revenue_split``; unknown flags count in the total only).  A
    plain keyed aggregate: partial sums are formed before the shuffle, so a
    busy fair-day costs one row per task."""
    flag = cash_flag("cash")
    rev = F.coalesce(F.col("revenue"), F.lit(0))
    known = payments.join(markets.select("market_id"), "market_id", "left_semi")
    return (known.groupBy("market_id", "date")
            .agg(F.sum(F.when(flag, rev).otherwise(0)).cast("long").alias("revenue_cash"),
                 F.sum(F.when(~flag, rev).otherwise(0)).cast("long").alias("revenue_noncash"),
                 F.sum(rev).cast("long").alias("revenue_total"),
                 F.count(F.lit(1)).alias("num_payments"))
            .orderBy("market_id", "date"))


def _market_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy("market_id").agg(F.sum("revenue").alias("subtotal"))


def market_subtotal(markets: DataFrame, payments: DataFrame) -> DataFrame:
    """Per distinct code: the market it reaches and that market's payment
    total, null (not 0) when it has none."""
    return (code_owners(markets).join(_market_totals(payments), "market_id", "left")
            .select("code", "market_id", F.col("subtotal").cast("long")))


def _reached_markets(markets: DataFrame, code: str | None) -> DataFrame:
    owners = code_owners(markets)
    if code is not None:
        owners = owners.where(F.col("code") == F.lit(code))
    return owners.select("market_id").distinct()


def sales_by_market_code(markets: DataFrame, payments: DataFrame,
                         code: str | None = None) -> DataFrame:
    """Stored payments of the fair a code selects (every reachable fair when
    no code is given), columns as stored."""
    return payments.join(_reached_markets(markets, code), "market_id", "left_semi") \
        .select(*PAYMENT_COLUMNS)


def market_sale_by_id(payments: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Stored payments whose id was requested; repeats once, negative and
    unknown ids give nothing.  ``requested_ids`` has a column ``id``."""
    wanted = requested_ids.select(F.col("id").cast("long").alias("id")).where(F.col("id") >= 0)
    return payments.join(wanted, "id", "left_semi").select(*PAYMENT_COLUMNS)


PAYMENT_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("time", T.StringType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("cash", T.BooleanType()),
])


def _day_groups(markets: DataFrame, payments: DataFrame) -> DataFrame:
    known = payments.join(markets.select("market_id"), "market_id", "left_semi")
    item = F.struct(F.col("id"), F.col("time"), F.col("revenue"),
                    detail_cash_flag("cash").alias("cash"))
    return known.groupBy("market_id", "date").agg(
        F.sort_array(F.collect_list(item)).alias("payments"),
        F.sum("revenue").alias("day_total"))


def market_sales_by_day(markets: DataFrame, payments: DataFrame) -> DataFrame:
    """A fair's payments nested by stored date text, sorted by id, for the
    detail view (cash here means exactly ``True``).  The nested array is the
    display form; ``sales_by_market_code`` is the flat form for huge days."""
    return _day_groups(markets, payments).select("market_id", "date", "payments")


def market_detail_report(markets: DataFrame, payments: DataFrame,
                         code: str | None = None) -> DataFrame:
    """The admin detail of a fair by code (every reachable fair without a
    code): payments per day with day totals and the fair's subtotal."""
    reached = _reached_markets(markets, code)
    fair_pay = payments.join(reached, "market_id", "left_semi")
    days = _day_groups(markets, fair_pay)
    names = markets.select("market_id", capitalize_first("name").alias("market_name"))
    totals = _market_totals(fair_pay).withColumnRenamed("subtotal", "market_total")
    return (days.join(names, "market_id").join(totals, "market_id")
            .select("market_id", "market_name", "date", F.col("day_total").cast("long"),
                    F.col("market_total").cast("long"), "payments"))


def running_market_subtotal(payments: DataFrame, block_span: int | None = None) -> DataFrame:
    """Running total of each fair's ledger after every payment in id order
    (orphan fairs are their own partitions; null revenue counts as 0)."""
    kwargs = {"block_span": block_span} if block_span else {}
    out = running_sum(payments.select("id", "market_id", "revenue"), ["market_id"], "id",
                      F.coalesce(F.col("revenue"), F.lit(0)), "running_total", **kwargs)
    return out.select("id", "market_id", "revenue", F.col("running_total").cast("long"))


def audit_payment_windows(markets: DataFrame, payments: DataFrame) -> DataFrame:
    """Each stored payment against its fair's window: accepted, early, late,
    unknown_market, or null when a time cannot be read."""
    w = market_windows(markets).withColumn("_known", F.lit(True))
    p = payments.select("id", "market_id", read_date_time("date", "time").alias("ts"))
    j = p.join(w, "market_id", "left")
    outcome = (F.when(F.col("_known").isNull(), F.lit("unknown_market"))
               .when(F.col("ts").isNull() | F.col("open_ts").isNull()
                     | F.col("close_ts").isNull(), F.lit(None).cast("string"))
               .when(F.col("ts") < F.col("open_ts"), F.lit("early"))
               .when(F.col("ts") > F.col("close_ts"), F.lit("late"))
               .otherwise(F.lit("accepted")))
    return j.select("id", "market_id", "ts", "open_ts", "close_ts", outcome.alias("outcome"))


def suspect_payments(payments: DataFrame, factor: int = 10) -> DataFrame:
    """Payments that were probably typed with extra zeros: at least ``factor``
    times their fair's typical payment, with the fair's total and that total
    without all its suspects.

    The typical payment is the lower median of the fair's positive payments.  It
    is found among the fair's distinct amounts and how often each occurs, so a
    fair with most of the payments is no more work than its price list.
    """
    amounts = payments.groupBy("market_id", "revenue").agg(F.count(F.lit(1)).alias("times"))
    fair = Window.partitionBy("market_id")
    positive = F.when(F.col("revenue") > 0, F.col("times")).otherwise(0)
    ranked = amounts.withColumns({
        "reached": F.sum(positive).over(fair.orderBy("revenue").rowsBetween(Window.unboundedPreceding, 0)),
        "all": F.sum(positive).over(fair)})
    typical = F.min(F.when((F.col("revenue") > 0) & (2 * F.col("reached") >= F.col("all")), F.col("revenue")))
    wide = F.col("revenue").cast("decimal(19,0)")
    suspect = (F.col("revenue") > 0) & (wide >= F.col("typical_revenue").cast("decimal(19,0)") * F.lit(factor))
    judged = ranked.withColumn("typical_revenue", typical.over(fair)).withColumn(
        "suspect", F.coalesce(suspect, F.lit(False)))
    value = wide * F.col("times").cast("decimal(18,0)")
    fairs = judged.groupBy("market_id", "typical_revenue").agg(
        F.sum(value).cast("decimal(38,0)").alias("market_total"),
        F.coalesce(F.sum(F.when(~F.col("suspect"), value)), F.lit(0)).cast("decimal(38,0)").alias("market_total_without"),
        F.min(F.when(F.col("suspect"), F.col("revenue"))).alias("least_suspect"))
    return payments.join(fairs.where(F.col("least_suspect").isNotNull()), "market_id") \
        .where(F.col("revenue") >= F.col("least_suspect")).select(
        "id", "market_id", "date", "time", "revenue", "sender_id", "sender_name", "typical_revenue", "market_total",
        "market_total_without")
