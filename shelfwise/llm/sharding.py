"""Sharding by extendible hashing.

A document's shard is found in a directory by the leading bits of its hash.
All documents start in one bucket; only a bucket over the byte limit splits, on
one more bit, until every shard fits.  Shards thus have different depths, and
adding documents splits only the ones that overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import saved

LIMIT_BYTES = 64 << 20
BITS_PER_ROUND = 12


def _code(docs: DataFrame) -> Column:
    """The document's hash as 64 binary digits."""
    return F.lpad(F.bin(F.xxhash64(*[F.col(c) for c in ("doc_id", "text") if c in docs.columns])), 64, "0")


def _head(code: str, bits: Column | int) -> Column:
    return F.substring(F.col(code), F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def build_directory(sizes: DataFrame, limit_bytes: int = LIMIT_BYTES) -> DataFrame:
    """The shards: ``prefix`` (leading hash bits), ``bytes`` and ``docs``.

    ``sizes`` has ``code`` and ``bytes`` of each document.  A round sums bytes by
    a prefix some bits longer than the last round's, adds these up to every
    shorter prefix, and goes on only below prefixes that are still too large.
    Documents with equal hashes cannot be told apart by more bits; their bucket
    stays whole here (see :func:`assign_shards`).
    """
    depth, closed, rest = 0, None, sizes.withColumn("open", F.lit(""))
    while True:
        deepest = min(depth + BITS_PER_ROUND, 64)
        totals = [F.sum("bytes").alias("bytes"), F.sum("docs").alias("docs"),
                  F.min("low").alias("low"), F.max("high").alias("high")]
        leaves = rest.select("open", "bytes", F.lit(1).alias("docs"), F.col("code").alias("low"),
                             F.col("code").alias("high"), _head("code", deepest).alias("leaf")) \
            .groupBy("open", "leaf").agg(*totals)
        nodes = leaves.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deepest)))) \
            .groupBy(_head("leaf", F.col("depth")).alias("prefix"), "depth").agg(*totals)
        nodes = saved(nodes.withColumn(
            "splits", (F.col("bytes") > limit_bytes) & (F.col("low") < F.col("high"))), "shard-buckets")
        parents = nodes.where("splits").select(F.col("prefix").alias("parent"))
        whole = nodes.where("not splits")
        found = whole.where(F.col("depth") == depth).unionByName(
            whole.where(F.col("depth") > depth).withColumn("parent", F.substring(
                F.col("prefix"), F.lit(1), F.col("depth") - 1)).join(parents, "parent", "left_semi")
            .drop("parent")).select("prefix", "bytes", "docs")
        closed = found if closed is None else closed.unionByName(found)
        large = nodes.where(F.col("splits") & (F.col("depth") == deepest)).select(
            F.col("prefix").alias("open"))
        if large.isEmpty():
            return closed
        # the roots of the next round are known to split, so only what lies below them is new
        rest = sizes.withColumn("open", _head("code", deepest)).join(large, "open", "left_semi")
        depth = deepest


def assign_shards(docs: DataFrame, limit_bytes: int = LIMIT_BYTES) -> DataFrame:
    """The documents with their columns and ``shard`` (which replaces a column
    of that name), such that the texts of a shard take ``limit_bytes`` at most.

    A text over the limit gets a shard of its own.  Equal rows have equal
    hashes; if they overflow a shard, it is cut by row count, separately in each
    input partition.  Null and empty texts take no bytes; an empty table gives
    no rows.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    directory = saved(build_directory(
        docs.select(_code(docs).alias("code"), size.alias("bytes")), limit_bytes), "shards")
    shallow, crowded = directory.agg(
        F.min(F.length("prefix")),
        F.count(F.when((F.col("bytes") > limit_bytes) & (F.col("docs") > 1), 1))).first()
    shards = directory.select(_head("prefix", shallow or 0).alias("cell"), "prefix",
                              ((F.col("bytes") > limit_bytes) & (F.col("docs") > 1)).alias("crowded"))
    kept = [F.col(c) for c in docs.columns if c != "shard"]
    rows = docs.select(F.struct(*kept).alias("row"), _code(docs).alias("code"), size.alias("bytes"))
    placed = rows.withColumn("cell", _head("code", shallow or 0)).join(shards, "cell") \
        .where(F.startswith("code", F.col("prefix")))
    name = F.concat(F.lit("s"), "prefix")
    if not crowded:
        return placed.select("row.*", name.alias("shard"))
    here = Window.partitionBy("code", "part").orderBy("bytes")
    cut = placed.where("crowded").withColumn("part", F.spark_partition_id()).withColumn(
        "piece", F.floor((F.row_number().over(here) - 1)
                         / F.greatest(F.lit(1), F.floor(F.lit(limit_bytes) / F.col("bytes")))))
    return placed.where("not crowded").select("row.*", name.alias("shard")).unionByName(
        cut.select("row.*", F.concat_ws("-", name, "part", "piece").alias("shard")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one folder ``shard=...`` below ``path``."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
