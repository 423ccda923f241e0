"""Shop revenue reports over the sales store.

All shop-name reports aggregate the fact table by ``shelf_id`` first (a
partial aggregate, so hot shops and hot products combine map-side), then
join the few resulting rows to ``shelves`` and regroup by shop name.
Catalyst does not push an aggregate below a join by itself, and the
pre-aggregated side is tiny, so the join is a cheap broadcast chosen by the
planner's size estimate rather than a forced hint.  Shop names group exactly
as stored: namesakes merge, case and trailing spaces keep shops apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import in_year, month_day, read_day, year_month

MONEY = "decimal(28,2)"
NO_CURSOR_DATE = dt.date(2000, 1, 1)


def shelf_names(shelves: DataFrame) -> DataFrame:
    return shelves.select("shelf_id", F.col("name").alias("shelf_name"))


def sales_with_shelf(sales: DataFrame, shelves: DataFrame) -> DataFrame:
    """Every sales line of a known shop with the shop's name; orphans drop."""
    return (sales.join(shelf_names(shelves), "shelf_id")
            .select("id", "shelf_id", "shelf_name", "name", "count", "revenue", "date"))


def revenue_by_shelf(sales: DataFrame, shelves: DataFrame) -> DataFrame:
    """All-time revenue per shop name (lines of unknown shops drop)."""
    per = sales.groupBy("shelf_id").agg(F.sum("revenue").alias("rev"))
    return (per.join(shelf_names(shelves), "shelf_id")
            .groupBy("shelf_name").agg(F.sum("rev").cast(MONEY).alias("total_revenue")))


def revenue_by_date(sales: DataFrame) -> DataFrame:
    """Revenue per sale day over every line, orphan shops included."""
    return (sales.groupBy("date").agg(F.sum("revenue").cast(MONEY).alias("total_revenue"))
            .orderBy("date"))


def revenue_by_month_shelf(sales: DataFrame, shelves: DataFrame) -> DataFrame:
    """Revenue per calendar month (yyyy-MM, years apart) and shop name."""
    per = sales.groupBy("shelf_id", F.trunc("date", "month").alias("m")) \
        .agg(F.sum("revenue").alias("rev"))
    out = (per.join(shelf_names(shelves), "shelf_id")
           .groupBy("m", "shelf_name").agg(F.sum("rev").cast(MONEY).alias("total_revenue")))
    return (out.select("shelf_name", year_month("m").alias("month"), "total_revenue")
            .orderBy("month", "shelf_name"))


def _monthly_totals(sales: DataFrame, year: int, keys: tuple[str, ...]) -> DataFrame:
    return (sales.where(in_year("date", year))
            .groupBy(*keys, F.trunc("date", "month").alias("m"))
            .agg(F.sum("revenue").alias("month_total")))


def avg_monthly_revenue(sales: DataFrame, year: int = 2025) -> DataFrame:
    """Mean of one year's monthly totals over every line; months without lines
    are left out; a single null row when the year is empty."""
    return (_monthly_totals(sales, year, ())
            .agg(F.avg("month_total").cast("double").alias("average_monthly_revenue")))


def avg_monthly_revenue_by_shelf(sales: DataFrame, shelves: DataFrame, year: int) -> DataFrame:
    """Per shop name, the mean of its shops' (shop, month) totals in ``year``,
    rounded half-even to cents; namesake shops pool their months."""
    monthly = _monthly_totals(sales, year, ("shelf_id",))
    return (monthly.join(shelf_names(shelves), "shelf_id")
            .groupBy("shelf_name")
            .agg(F.bround(F.avg("month_total"), 2).cast("decimal(38,2)")
                 .alias("average_monthly_revenue")))


def avg_monthly_revenue_total(sales: DataFrame, shelves: DataFrame, year: int) -> DataFrame:
    """Sum of the per-name rounded means, rounded again (differs from the
    overall monthly mean on purpose); one row, null when there are none."""
    per_name = avg_monthly_revenue_by_shelf(sales, shelves, year)
    return per_name.agg(F.bround(F.sum("average_monthly_revenue"), 2).cast("decimal(38,2)")
                        .alias("average_monthly_revenue_total"))


def daily_sales_in_month(sales: DataFrame, shelves: DataFrame, month: int,
                         year: int | None = None) -> DataFrame:
    """Revenue and number of lines per month-day and shop name for one month
    number; without ``year`` the same month of every year merges."""
    lines = sales.where(F.month("date") == F.lit(month))
    if year is not None:
        lines = lines.where(in_year("date", year))
    per = lines.groupBy("shelf_id", month_day("date").alias("day")).agg(
        F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("n"))
    out = per.join(shelf_names(shelves), "shelf_id").groupBy("day", "shelf_name").agg(
        F.sum("rev").cast(MONEY).alias("total_revenue"),
        F.sum("n").cast("long").alias("num_sales"))
    return out.orderBy("day", "shelf_name")


def _year_per_shelf_month(sales: DataFrame, shelves: DataFrame, year: int) -> DataFrame:
    per = (sales.where(in_year("date", year))
           .groupBy("shelf_id", F.trunc("date", "month").alias("m"))
           .agg(F.sum("revenue").alias("rev"), F.sum("count").alias("units")))
    return per.join(shelf_names(shelves), "shelf_id")


def monthly_sales_in_year(sales: DataFrame, shelves: DataFrame, year: int) -> DataFrame:
    """Revenue and units sold per month (yyyy-MM) and shop name in ``year``."""
    out = _year_per_shelf_month(sales, shelves, year).groupBy("m", "shelf_name").agg(
        F.sum("rev").cast(MONEY).alias("total_revenue"),
        F.sum("units").cast("long").alias("num_sales"))
    return (out.select(year_month("m").alias("month"), "shelf_name", "total_revenue", "num_sales")
            .orderBy("month", "shelf_name"))


def yearly_sales_rollup(sales: DataFrame, shelves: DataFrame, year: int) -> DataFrame:
    """The yearly shop report: (month, shop) detail rows (level 0), a subtotal
    per month (level 1) and the year's total (level 3), from one rollup."""
    joined = _year_per_shelf_month(sales, shelves, year)
    out = joined.rollup("m", "shelf_name").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("rev").cast(MONEY).alias("total_revenue"),
        F.sum("units").cast("long").alias("num_sales"))
    return (out.select(year_month("m").alias("month"), "shelf_name", "level",
                       "total_revenue", "num_sales")
            .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("shelf_name")))


def previous_day_sales(sales: DataFrame, shelves: DataFrame, as_of: dt.date) -> DataFrame:
    """Revenue per shop name on the day before ``as_of``."""
    day = as_of - dt.timedelta(days=1)
    per = sales.where(F.col("date") == F.lit(day)).groupBy("shelf_id").agg(
        F.sum("revenue").alias("rev"))
    return (per.join(shelf_names(shelves), "shelf_id").groupBy("shelf_name").agg(
        F.sum("rev").cast(MONEY).alias("total_revenue"))
        .select("shelf_name", "total_revenue", F.lit(day).alias("date")))


def top_products(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with most units sold (name exactly as stored), with
    revenue; ties by name.  Spark plans this as a partial aggregate and a
    bounded top-k (TakeOrderedAndProject), never a full sort."""
    totals = sales.groupBy(F.col("name").alias("product_name")).agg(
        F.sum("count").cast("long").alias("total_sales"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"))
    return totals.orderBy(F.desc_nulls_last("total_sales"), F.asc("product_name")).limit(k)


def income_statement(sales: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """One year's income from shops and fairs: a row per month with a line in
    either table, and their means in a row ``average``.

    A source counts 0 in months in which only the other has lines, but its mean
    leaves these months out.  Lines of unknown shops and fairs count; null
    revenue counts 0, and payments without a readable date count nowhere.
    """
    of_year = F.col("date").startswith(f"{year}-")  # reaches the scan, unlike the parsed date
    paid = payments.where(of_year).select(read_day("date").alias("date"), "revenue")
    months = [rows.where(in_year("date", year)).groupBy(year_month("date").alias("period")).agg(
        F.sum(F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)")).cast("decimal(38,2)").alias(name))
        for rows, name in ((sales, "shelf_revenue"), (paid, "market_revenue"))]
    # at most twelve rows from here on
    both = months[0].unionByName(months[1], allowMissingColumns=True).groupBy("period").agg(
        F.max("shelf_revenue").alias("shelf"), F.max("market_revenue").alias("market"))
    zero = F.lit(0).cast("decimal(38,2)")
    parts = {"shelf_revenue": F.col("shelf"), "market_revenue": F.col("market"),
             "total_revenue": F.coalesce("shelf", zero) + F.coalesce("market", zero)}
    monthly = both.select("period", *[F.coalesce(c, zero).cast("decimal(38,2)").alias(n) for n, c in parts.items()])
    means = both.agg(F.count(F.lit(1)).alias("months"), *[
        F.bround(F.avg(c.cast("decimal(30,2)")), 2).cast("decimal(38,2)").alias(n) for n, c in parts.items()])
    return monthly.unionByName(means.where("months > 0").select(F.lit("average").alias("period"), *parts)).orderBy(
        "period")


def advance_cursors(shelves: DataFrame, cursors: DataFrame) -> DataFrame:
    """Per shop, the load cursor: the latest committed sale date (a running
    maximum, so an older report never moves it back); 2000-01-01 when none.
    ``cursors`` has the ``last_date`` of each shop with loaded lines."""
    return (shelves.select("shelf_id").join(cursors.select("shelf_id", "last_date"), "shelf_id", "left")
            .select("shelf_id", "last_date",
                    F.coalesce("last_date", F.lit(NO_CURSOR_DATE)).alias("effective_date")))


def shop_payouts(lines: DataFrame) -> DataFrame:
    """Per shop and month, the lines that name a price, what their goods cost on
    the shelf, what the shop pays out for them, and the second as a share of the
    first (null if the goods cost nothing)."""
    totals = lines.where(F.col("price_value").isNotNull()).groupBy(
        "shelf_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("num_lines"), F.sum("price_value").cast("decimal(38,2)").alias("price_value"),
        F.sum("payout").cast("decimal(38,2)").alias("revenue"))
    share = F.col("revenue").cast("double") / F.col("price_value").cast("double")
    return totals.withColumn("payout_share", F.when(F.col("price_value") != 0, share))
