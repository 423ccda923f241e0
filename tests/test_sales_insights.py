"""Payout shares, mistyped payments and the demand forecast, on rows made up for
these tests; the forecast's accuracy is measured on the test tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.plans import forecast, markets, reports
from shelfwise.plans.catalogue import product_key
from shelfwise.sources.store import MARKET_PAYMENTS, SHELF_SALES, Store


def test_payouts_leave_out_lines_without_a_price(spark):
    lines = spark.createDataFrame([
        (1, dt.date(2025, 7, 1), Decimal("400.00"), Decimal("360.00")),
        (1, dt.date(2025, 7, 31), Decimal("100.00"), Decimal("65.00")),
        (1, dt.date(2025, 7, 31), None, Decimal("999.00")),
        (1, dt.date(2025, 8, 1), Decimal("0.00"), Decimal("5.00")),
        (2, dt.date(2025, 8, 1), None, Decimal("5.00"))],
        "shelf_id bigint, date date, price_value decimal(38,2), payout decimal(38,2)")
    got = sorted(map(tuple, reports.shop_payouts(lines).collect()))
    assert got == [(1, "2025-07", 2, Decimal("500.00"), Decimal("425.00"), 0.85),
                   (1, "2025-08", 1, Decimal("0.00"), Decimal("5.00"), None)]


def test_payments_ten_times_the_lower_median_are_suspect(spark):
    amounts = {1: [100, 200, 1000, 999, 0, -50, 100, 3000], 2: [5], 3: [0, -7], 4: [2**62, 2**62, 1]}
    rows = [(market * 100 + i, market, "2025-03-01", "10:00:00", v, "True", "7", "None")
            for market, values in amounts.items() for i, v in enumerate(values)]
    order = ["id", "market_id", "date", "time", "revenue", "cash", "sender_id", "sender_name"]
    payments = spark.createDataFrame(rows, order).select(
        *[F.col(f.name).cast(f.dataType) for f in MARKET_PAYMENTS.fields])
    # Positive payments of fair 1 in order: 100 100 200 999 1000 3000, so 200 is typical.
    got = [(r.id, r.typical_revenue, int(r.market_total), int(r.market_total_without))
           for r in markets.suspect_payments(payments).collect()]
    assert got == [(107, 200, 5349, 2349)]
    assert {r.id for r in markets.suspect_payments(payments, factor=5).collect()} == {102, 107}
    assert markets.suspect_payments(payments.limit(0)).count() == 0


def test_forecast_of_steady_sales_ignores_later_lines(spark):
    last = dt.date(2025, 6, 30)
    rows = [(i, shelf, ["Ёж", "еж "][i % 2], units, Decimal("1.00"), last - dt.timedelta(days=7 * i))
            for shelf, units in ((1, 3), (2, 1)) for i in range(40)]
    rows += [(900, 3, None, None, None, last), (901, 3, "returned", -4, None, last)]
    later = [(999, 1, "new", 500, None, last + dt.timedelta(days=1))]
    sales = spark.createDataFrame(rows, SHELF_SALES)
    got = {(r.shelf_id, r.product_name): r.predicted_units for r in forecast.forecast_demand(sales, last).collect()}
    # Both spellings are equally common; the lower one in binary order stands for both.
    assert set(got) == {(1, "Ёж"), (2, "Ёж"), (3, None), (3, "returned")}
    assert [round(v) for k, v in sorted(got.items(), key=lambda x: (x[0][0], str(x[0][1])))] == [12, 4, 0, 0]
    again = forecast.forecast_demand(sales.unionByName(spark.createDataFrame(later, SHELF_SALES)), last)
    assert {(r.shelf_id, r.product_name): r.predicted_units for r in again.collect()} == got
    assert forecast.forecast_demand(sales.limit(0)).count() == 0


def test_forecast_beats_plain_guesses(spark, sf001):
    sales = Store(spark, sf001).shelf_sales
    first, last = sales.agg(F.min("date"), F.max("date")).first()
    as_of = last - dt.timedelta(days=28)
    units, known = F.coalesce("count", F.lit(0)), F.col("date") <= F.lit(as_of)
    recent = known & (F.col("date") > F.lit(as_of - dt.timedelta(days=28)))
    pairs = sales.groupBy("shelf_id", product_key(F.col("name")).alias("key")).agg(
        F.sum(F.when(~known, units).otherwise(0)).alias("sold"),
        F.sum(F.when(recent, units).otherwise(0)).alias("repeat"),
        (F.sum(F.when(known, units).otherwise(0)) * 28 / ((as_of - first).days + 1)).alias("rate"))
    found = forecast.forecast_demand(sales).withColumn("key", product_key(F.col("product_name")))
    off = found.join(pairs, ["shelf_id", "key"]).agg(*[
        F.sum((F.col(c) - F.col("sold")) ** 2).alias(c) for c in ("predicted_units", "repeat", "rate")]).first()
    assert off.predicted_units < min(off.repeat, off.rate)
