"""Products under all their spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_whitespace


def product_key(name: Column) -> Column:
    """What all spellings of one product share: lower case, ё read as е, single
    spaces and none at the ends."""
    return F.replace(F.lower(clean_whitespace(name)), F.lit("ё"), F.lit("е"))


def product_catalogue(sales: DataFrame) -> DataFrame:
    """Every stored name with the product it stands for and the product's totals.

    ``product_name`` is the spelling with the most lines, the lowest in binary
    order on a tie.  ``num_lines`` counts the lines of this very name;
    ``product_units`` and ``product_revenue`` add up all spellings.  Lines
    without a name are one product.  Only distinct names are compared, so a
    product that is sold often costs no more than any other.
    """
    names = sales.groupBy("name").agg(F.count(F.lit(1)).alias("num_lines"), F.sum("count").alias("units"),
                                      F.sum("revenue").alias("revenue")).withColumn("key", product_key(F.col("name")))
    products = names.groupBy(F.col("key").alias("product")).agg(
        F.min(F.struct(-F.col("num_lines"), F.col("name"))).getField("name").alias("product_name"),
        F.sum("units").cast("bigint").alias("product_units"),
        F.sum("revenue").cast("decimal(28,2)").alias("product_revenue"))
    return names.join(products, F.col("key").eqNullSafe(F.col("product"))).select(
        "name", "product_name", "num_lines", "product_units", "product_revenue")
