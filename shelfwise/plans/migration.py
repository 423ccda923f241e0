"""Moving a store of texts into typed tables whose references hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import read_date_time, read_minute_ts
from shelfwise.plans.markets import read_market_payments, read_markets


def _judged(rows: DataFrame, parents: DataFrame | None, key: str, bad_date: Column | None) -> DataFrame:
    """Add ``reason``: why a row can't be moved, or null."""
    reason = F.when(bad_date, F.lit("bad_date")) if bad_date is not None else F.lit(None).cast("string")
    if parents is not None:
        known = parents.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
        rows = rows.join(known, key, "left")
        reason = F.coalesce(reason, F.when(F.col("_known").isNull(), F.lit("unknown_parent")))
    return rows.withColumn("reason", reason).drop("_known")


def judge_rows(shelves: DataFrame, sales: DataFrame, markets: DataFrame,
               payments: DataFrame) -> dict[str, DataFrame]:
    """The rows of the four tables as stored, each with the ``reason`` that keeps
    it out of the typed store, or null.

    Fairs and payments need readable dates; sales need a known shop, payments a
    fair that is moved itself.  Nothing else keeps a row out.
    """
    fairs = _judged(markets, None, "", read_minute_ts("start_date").isNull() | read_minute_ts("end_date").isNull())
    return {
        "shelves": _judged(shelves, None, "", None),
        "shelf_sales": _judged(sales, shelves, "shelf_id", None),
        "markets": fairs,
        "market_payments": _judged(payments, fairs.where(F.col("reason").isNull()), "market_id",
                                   read_date_time("date", "time").isNull()),
    }


TYPED = {
    "shelves": lambda rows: rows.drop("reason"),
    "shelf_sales": lambda rows: rows.select("id", "shelf_id", "name", "count", "revenue", "date"),
    "markets": read_markets,
    "market_payments": read_market_payments,
}


def migrate(judged: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the typed tables to ``folder`` and the rows left out, as stored and
    with their reason, to ``quarantine`` below it.  Running it again leaves the
    same tables.  Returns the rows left out: ``table_name``, ``row_id``, ``reason``.
    """
    left_out = None
    for name, rows in judged.items():
        spark = rows.sparkSession
        kept = rows.where(F.col("reason").isNull())
        TYPED[name](kept).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        path = f"{folder}/quarantine/{name}.parquet"
        rows.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(path)
        row_id = "id" if "id" in rows.columns else "market_id" if name == "markets" else "shelf_id"
        part = spark.read.schema(rows.schema).parquet(path).select(
            F.lit(name).alias("table_name"), F.col(row_id).alias("row_id"), "reason")
        left_out = part if left_out is None else left_out.unionByName(part)
    return left_out
