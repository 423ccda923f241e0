"""Admin tools over the store: ad-hoc SQL, the report menu refresh and the
approximate best-seller list for very large stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.calendar import read_day
from shelfwise.operators.heavy_hitters import approx_top_k
from shelfwise.plans import reports

STORE_VIEWS = ("shelves", "shelf_sales", "markets", "market_payments")


def store_summary(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """What a store holds for each shop and each fair: rows, revenue, first and
    last date."""
    parts = [rows.groupBy(owner.alias("owner_id")).agg(
        F.count(F.lit(1)).alias("num_rows"), F.sum(F.col("revenue").cast("decimal(28,2)")).cast("decimal(38,2)")
        .alias("revenue"), F.min(day).alias("first_date"), F.max(day).alias("last_date")).select(
        F.lit(name).alias("table_name"), "*") for name, rows, owner, day in (
        ("shelf_sales", sales, F.col("shelf_id"), F.col("date")),
        ("market_payments", payments, F.col("market_id"), read_day("date")))]
    return parts[0].unionByName(parts[1])


def adhoc_sql(spark: SparkSession, tables: dict[str, DataFrame], query: str,
              args: dict | None = None) -> DataFrame:
    """Run caller SQL over the store's tables (registered as temporary views
    under their names) with named parameters bound, never interpolated."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})


REPORT_COLUMNS = ["report", "period", "shelf_name", "level", "total_revenue", "num_sales"]


def _shape(df: DataFrame, report: str, period, shelf_name, level, revenue, units) -> DataFrame:
    def c(x, cast):
        if isinstance(x, Column):
            return x.cast(cast)
        return (F.col(x) if isinstance(x, str) else F.lit(x)).cast(cast)
    return df.select(F.lit(report).alias("report"), c(period, "string").alias("period"),
                     c(shelf_name, "string").alias("shelf_name"), c(level, "int").alias("level"),
                     c(revenue, "decimal(38,2)").alias("total_revenue"),
                     c(units, "long").alias("num_sales"))


def report_menu(sales: DataFrame, shelves: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """The admin report set for ``as_of``: yesterday's sales, this month's
    days, this year's rollup and the monthly averages."""
    return {
        "previous_day": reports.previous_day_sales(sales, shelves, as_of),
        "month_days": reports.daily_sales_in_month(sales, shelves, as_of.month),
        "year_rollup": reports.yearly_sales_rollup(sales, shelves, as_of.year),
        "monthly_average": reports.avg_monthly_revenue_by_shelf(sales, shelves, as_of.year),
        "monthly_average_total": reports.avg_monthly_revenue_total(sales, shelves, as_of.year),
    }


def report_menu_refresh(sales: DataFrame, shelves: DataFrame, as_of: dt.date) -> DataFrame:
    """All menu reports in one long table (``report`` names the report)."""
    r = report_menu(sales, shelves, as_of)
    parts = [
        _shape(r["previous_day"], "previous_day", "date", "shelf_name", None, "total_revenue",
               None),
        _shape(r["month_days"], "month_days", "day", "shelf_name", None, "total_revenue",
               "num_sales"),
        _shape(r["year_rollup"], "year_rollup", "month", "shelf_name", "level", "total_revenue",
               "num_sales"),
        _shape(r["monthly_average"], "monthly_average", F.lit(str(as_of.year)), "shelf_name", None,
               "average_monthly_revenue", None),
        _shape(r["monthly_average_total"], "monthly_average_total", F.lit(str(as_of.year)),
               None, None, "average_monthly_revenue_total", None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_report_menu(sales: DataFrame, shelves: DataFrame, as_of: dt.date, out_dir: str) -> None:
    """Refresh the menu after a load: each report overwrites its own folder."""
    for name, df in report_menu(sales, shelves, as_of).items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")


def approx_top_products(sales: DataFrame, k: int = 5, eps: float = 0.001) -> DataFrame:
    """Approximate best sellers by units: each reported total is within
    ``eps`` times the sum of absolute units of the true total."""
    return approx_top_k(sales, "name", "count", k, eps).select(
        F.col("key").alias("product_name"), F.col("estimate").cast("long").alias("total_sales"))
