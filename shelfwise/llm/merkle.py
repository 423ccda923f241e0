"""A Merkle tree over a dataset, with a proof for every row.

Each group of rows has a tree of its own, and the groups' roots have another one
above them.  Every node is the hash of three nodes in a row.  Only the top node
of each superblock of 6,561 leaves takes part in the trees above it.  Then the
leaves of a superblock meet the outer nodes they need in one task, which builds
the lower levels, completes the proofs and folds them.  So no task holds more
than one superblock, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import saved

RUN = 3
LEVELS = 8

NODES = "tree string, position bigint, size bigint, digest string"
STEPS = "array<struct<before:string,after:string>>"


def field_text(*fields: Column) -> Column:
    """Fields as one text that no other fields give: ``-`` for null, else the
    length in bytes, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                      for t in texts])


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _build(block: pd.DataFrame, levels: int) -> list[list[str]]:
    """A superblock's nodes, level by level up to its top node.  If the tree has
    other superblocks, this one rises as far as they do."""
    built = [block["digest"].tolist()]
    least = levels if block["size"].iloc[0] > RUN**levels else 0
    while len(built[-1]) > 1 or len(built) <= least:
        below = built[-1]
        built.append([_hash("".join(below[i:i + RUN])) for i in range(0, len(below), RUN)])
    return built


def _steps(built: list[list[str]], at: int) -> Iterator[dict[str, str]]:
    """What stands before and after the node in its run, on every level."""
    for level in built[:-1]:
        start = at - at % RUN
        yield {"before": "".join(level[start:at]), "after": "".join(level[at + 1:start + RUN])}
        at //= RUN


def fold(digest: str, steps: list[dict[str, str]]) -> str:
    """The root that a leaf and the siblings on its way lead to."""
    for step in steps:
        digest = _hash(step["before"] + digest + step["after"])
    return digest


def _number(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``position`` in its tree, from 0, and the tree's ``size``.
    Ranges of all nodes are sorted apart, so a large tree is many tasks."""
    placed = saved(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "nodes")
    tree = Window.partitionBy("tree")
    parts = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("row").alias("rows")).select(
        "tree", "part", (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("size"))
    return placed.join(parts, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop(
        "part", "row", "shift")


def _superblock(levels: int) -> Column:
    return F.floor(F.col("position") / RUN**levels).alias("superblock")


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The given nodes, then the top nodes of their superblocks, and so on until
    each tree has only its root."""
    span = RUN**levels

    def top_node(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        first = block.iloc[0]
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] // span],
                             "size": [-(-first["size"] // span)], "digest": _build(block, levels)[-1]})

    tiers = [nodes]
    while (tiers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        lower = tiers[-1].select("tree", "position", "size", "digest")
        tiers.append(saved(lower.groupBy("tree", _superblock(levels)).applyInPandas(top_node, NODES), "nodes"))
    return tiers


def _descend(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """Add ``steps`` to every node, the way to the root of all trees, and
    ``folded``, what ``presented`` leads to.  ``outer`` has the steps of the top
    node of each superblock, and the roots above it."""
    kept = [c for c in nodes.columns if c not in ("size", "digest")]

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        top = above.iloc[0]
        rest = [{"before": s["before"], "after": s["after"]} for s in top["steps"]]
        built = _build(block, levels)
        steps = [[*_steps(built, i), *rest] for i in range(len(block))]
        return block[kept].assign(subroot=top["subroot"], root=top["root"], steps=steps, folded=[
            fold(p, s) for p, s in zip(block["presented"], steps, strict=True)])

    schema = ", ".join(f"`{c}` {nodes.schema[c].dataType.simpleString()}" for c in kept)
    # new names, since both sides may come from one table
    above = outer.select(F.col("tree").alias("outer_tree"), F.col("position").alias("top"), "subroot", "root", "steps")
    return nodes.groupBy("tree", _superblock(levels)).cogroup(above.groupBy("outer_tree", "top")).applyInPandas(
        join, f"{schema}, subroot string, root string, steps {STEPS}, folded string")


def _complete(tiers: list[DataFrame], outer: DataFrame, levels: int) -> DataFrame:
    """The nodes of the lowest tier with their steps; ``outer`` has those of each
    tree's root."""
    for tier in reversed(tiers[1:-1]):
        outer = _descend(tier.withColumn("presented", F.col("digest")), outer, levels)
    return _descend(tiers[0], outer, levels)


def prove(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """One row per leaf: ``id``, ``leaf``, ``subroot`` (the root of its group),
    ``root`` (of all groups), ``proof`` and ``folded_root``.

    ``leaves`` has ``group``, ``id``, ``leaf`` (hex) and ``presented``, the leaf
    that someone else computed from their copy of the row.  ``proof`` has a step
    per level, the siblings ``before`` and ``after`` the node; ``folded_root``
    is where ``presented`` leads with them, and equals ``root`` if the copy is
    true.  A null group is one of its own and comes first; within a group, null
    ids come first and equal ids are ordered by leaf.  No leaves give no rows.

    A superblock has 3 to the power of ``levels`` leaves, which changes how the
    work is dealt but not the result.
    """
    # texts that keep the order of the groups, with null before all others
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("-"))
    tiers = _climb(_number(saved(leaves.select(
        tree.alias("tree"), "id", F.col("leaf").alias("digest"), "presented"), "leaves"), "id", "digest"), levels)
    tops = _climb(_number(tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "group"), levels)

    top = tops[-1].select("tree", "position", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                          F.array().cast(STEPS).alias("steps"))
    groups = _complete([tops[0].withColumn("presented", F.col("digest")), *tops[1:]], top, levels).select(
        F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("position"),
        F.col("presented").alias("subroot"), "root", "steps")
    return _complete([tiers[0].withColumn("leaf", F.col("digest")), *tiers[1:]], groups, levels).select(
        "id", "leaf", "subroot", "root", F.col("steps").alias("proof"), F.col("folded").alias("folded_root"))
