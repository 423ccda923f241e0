"""Repairs of the sales store: lines loaded twice, and corrected reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE = ["shelf_id", "name", "count", "revenue", "date"]


def _join(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that agree in the columns, null equal to null."""
    other = right.withColumnsRenamed({c: f"_{c}" for c in columns})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return left.join(other, same).drop(*[f"_{c}" for c in columns])


def double_loads(sales: DataFrame) -> DataFrame:
    """Lines that a rerun of a load stored a second time: the line itself and
    ``kept_id``, the lowest id of its equals that were loaded in time.

    Loads add a shop's days in order.  A line is late if its shop already had a
    later day when it came; a late line is a double if an equal line is not
    late.  Late lines without one fill gaps, and equal lines that came in time
    are real sales.  When a shop's later days began is worked out from one row
    per shop and day, so no shop's lines are gathered in one task.
    """
    days = sales.groupBy("shelf_id", "date").agg(F.min("id").alias("day_began"))
    later = Window.partitionBy("shelf_id").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("shelf_id", "date", F.min("day_began").over(later).alias("later_began"))
    tagged = _join(sales, days, ["shelf_id", "date"]).select(
        "id", *LINE, F.coalesce(F.col("id") > F.col("later_began"), F.lit(False)).alias("late"))
    late = tagged.where("late").select("id", *LINE)
    regular = tagged.where("not late").groupBy(*LINE).agg(F.min("id").alias("kept_id"))
    return _join(late, regular, LINE).select("id", "kept_id", *LINE)


def latest_lines(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """For each shop day that any document reports, the lines of the latest one:
    the last page fetched, or else the last mail."""
    order = docs.select("source", "doc_id", "shelf_id", "ord_ts")
    reports = lines.select("source", "doc_id", "shelf_id", "date").distinct().join(
        order, ["source", "doc_id", "shelf_id"])
    # "page" comes after "mail"
    latest = reports.groupBy("shelf_id", "date").agg(F.max(F.struct("source", "ord_ts", "doc_id")).alias("last")) \
        .select("shelf_id", "date", "last.source", "last.doc_id")
    return lines.join(latest, ["shelf_id", "date", "source", "doc_id"], "left_semi")


def compare_days(latest: DataFrame, sales: DataFrame) -> DataFrame:
    """Each reported shop day with its document, the number and revenue of its
    lines in the store (``old_``) and in that document (``new_``), and whether
    the two differ as multisets of name, count and revenue."""
    days = latest.select("shelf_id", "date", "source", "doc_id").distinct()
    stored = sales.join(days, ["shelf_id", "date"], "left_semi")
    both = stored.select(*LINE, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        latest.select(*LINE, F.lit(0).alias("old"), F.lit(1).alias("new")))
    # equal lines are counted first, so a day's rows are few when they are totalled
    counted = both.groupBy(*LINE).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))

    def revenue(times: str):
        return F.sum(F.when(F.col(times) > 0, F.col("revenue") * F.col(times).cast("decimal(10,0)"))).cast(
            "decimal(28,2)")

    totals = counted.groupBy("shelf_id", "date").agg(
        F.sum("old").alias("old_lines"), F.sum("new").alias("new_lines"), revenue("old").alias("old_revenue"),
        revenue("new").alias("new_revenue"), F.bool_or(F.col("old") != F.col("new")).alias("changed"))
    return days.join(totals, ["shelf_id", "date"]).select(
        "shelf_id", "date", "source", "doc_id", "old_lines", "new_lines", "old_revenue", "new_revenue", "changed")
