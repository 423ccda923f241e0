"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic.  The token share each
dimension should have is known; raking scales the cells to one dimension's
targets after the other until all hold together.  Each document is then kept
with its cell's calibrated probability.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.quality import words_of
from shelfwise.llm.tables import saved

# Exponents of the natural shares: below 1, small groups gain weight.
TARGETS = {"source": 0.7, "lang": 0.7, "topic": 0.8}
SHARE = 0.5
SWEEPS = 12


def topic_of(text: Column) -> Column:
    """Coarse topic by surface form: ``table`` (cells between bars), ``markup``
    (many symbols), ``list`` (short lines) or ``prose``."""
    size = F.length(text)
    return (F.when(20 * _count(text, "|") > size, "table")
            .when(20 * F.regexp_count(text, F.lit("[#*$%&<>]")) > size, "markup")
            .when(60 * _count(text, "\n") > size, "list").otherwise("prose"))


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character)))


def cells_of(docs: DataFrame, dimensions: Mapping[str, Column], tokens: Column) -> DataFrame:
    """Tokens per combination of the dimensions; a null value counts as empty."""
    return docs.select(*[F.coalesce(c, F.lit("")).alias(d) for d, c in dimensions.items()],
                       tokens.alias("tokens")).groupBy(*dimensions).agg(F.sum("tokens").alias("tokens"))


def _marginal(cells: DataFrame, dimension: str, target: float | Mapping[str, float]) -> DataFrame:
    """Per value of the dimension, its ``weight``; weights add up to 1."""
    totals = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens"))
    if isinstance(target, Mapping):
        weight = F.lit(0.0)
        for value, share in target.items():
            weight = F.when(F.col(dimension) == value, F.lit(float(share))).otherwise(weight)
    else:
        weight = F.pow("tokens", F.lit(float(target)))
    weights = totals.select(dimension, weight.alias("weight"))
    whole = weights.agg(F.sum("weight")).first()[0] or 1.0
    return weights.withColumn("weight", F.col("weight") / whole)


def rake(cells: DataFrame, targets: Mapping[str, float | Mapping[str, float]] = TARGETS,
         share: float = SHARE, sweeps: int = SWEEPS) -> DataFrame:
    """Add ``rate``, the probability of keeping a document of the cell.

    ``cells`` has one row per combination of the dimensions and its ``tokens``.
    A dimension's target is either the weight of each value (values not named
    get none) or an exponent of the natural shares.  Kept tokens come to
    ``share`` of all, as far as no rate passes 1.
    """
    budget = share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    fitted = cells.withColumn("rate", F.lit(float(share)))
    for dimension, target in targets.items():
        wanted = _marginal(cells, dimension, target).withColumnRenamed("weight", f"want_{dimension}")
        fitted = fitted.join(wanted, dimension)
    # One row per combination of values, however many documents: one task fits them
    # without moving them once per dimension and sweep.
    fitted = saved(fitted, "mixing-targets").coalesce(1)
    for _ in range(sweeps):
        for dimension in targets:
            now = F.sum(F.col("tokens") * F.col("rate")).over(Window.partitionBy(dimension))
            scaled = F.col("rate") * budget * F.col(f"want_{dimension}") / now
            fitted = fitted.withColumn(
                "rate", F.when(now > 0, F.least(F.lit(1.0), scaled)).otherwise(0.0))
    return fitted.select(*targets, "tokens", "rate")


def mix(docs: DataFrame, targets: Mapping[str, float | Mapping[str, float]] = TARGETS,
        share: float = SHARE, seed: int = 0, sweeps: int = SWEEPS) -> DataFrame:
    """The documents that fall into the mixture, with their columns unchanged.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; tokens are
    counted as words.  Whether a document is kept depends only on its id, its
    text and ``seed``, so equal rows are kept or left out together.  Null
    sources and languages form groups of their own; documents without a word
    weigh nothing and are kept at their cell's rate.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.size(words_of(text))
    dimensions = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(text)}
    cells = saved(cells_of(docs, dimensions, words), "mixing-cells")
    rates = saved(rake(cells, targets, share, sweeps), "mixing-rates")
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 32)) / float(1 << 32)
    drawn = docs.select(F.struct(*docs.columns).alias("row"), chance.alias("chance"),
                        *[F.coalesce(c, F.lit("")).alias(d) for d, c in dimensions.items()])
    return drawn.join(rates, list(dimensions)).where("chance < rate").select("row.*")
