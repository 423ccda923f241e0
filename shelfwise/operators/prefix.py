"""Exact running sums and row numbers that stay parallel under hot keys.

A window ``partitionBy(key).orderBy(o)`` sends every row of a key to one
task; one fair or one chat may hold a third of all rows.  The helpers here
split the order column into fixed-width ranges ("blocks"), aggregate each
block (a partial aggregate, so a hot key is pre-combined map-side), take the
prefix over the small table of block totals, and finish with a window over
(key, block), which holds at most ``block_span`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SPAN = 1 << 20


def _block(order_col: str, block_span: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(block_span)).cast("long")


def running_sum(df: DataFrame, keys: Sequence[str], order_col: str, value: Column,
                out_col: str, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Add ``out_col`` = sum of ``value`` over rows of the same ``keys`` with
    ``order_col`` up to and including this row's (order values unique per key).
    ``value`` should already be null-free (coalesce it) when null means 0."""
    keys = list(keys)
    tagged = df.withColumn("_blk", _block(order_col, block_span)).withColumn("_val", value)
    block_totals = tagged.groupBy(*keys, "_blk").agg(F.sum("_val").alias("_blk_total"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_totals.select(
        *keys, "_blk", F.coalesce(F.sum("_blk_total").over(before), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy(*keys, "_blk").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.withColumn("_local", F.sum("_val").over(within))
    joined = local.join(offsets, on=[*keys, "_blk"], how="inner") if keys else \
        local.join(offsets, on=["_blk"], how="inner")
    return joined.withColumn(out_col, F.col("_offset") + F.col("_local")) \
        .drop("_blk", "_val", "_local", "_offset")


def row_numbers(df: DataFrame, order_col: str, out_col: str,
                keys: Sequence[str] = (), block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Dense 1-based row numbers in ``order_col`` order (unique per key),
    computed without a single-task global window."""
    return running_sum(df, keys, order_col, F.lit(1).cast("long"), out_col, block_span)


def ordered_row_numbers(df: DataFrame, block: Column, order_cols: Sequence[str],
                        out_col: str) -> DataFrame:
    """1-based row numbers over a composite order.  ``block`` must be a long
    that never decreases along that order (for example a document id range);
    rows are numbered within each block and offset by the row counts of all
    earlier blocks, so no single task sees more than one block."""
    tagged = df.withColumn("_blk", block)
    counts = tagged.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_blk").orderBy(*order_cols)
    return (tagged.withColumn("_local", F.row_number().over(within)).join(offsets, "_blk")
            .withColumn(out_col, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_blk", "_local", "_off"))
