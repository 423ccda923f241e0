"""Approximate top-k by weight with a guaranteed error bound.

Each partition keeps a Misra–Gries summary of at most ``m = ceil(1/eps)``
counters per sign (positive and negative weights are summarised apart, so
returns do not break the bound), merged batch by batch with vectorised
pandas sums.  Summaries of all partitions are then added up by Spark — a
shuffle of at most ``3m + k`` rows per partition instead of every distinct
key — and the top ``k`` estimates are returned.  Besides its counters, a
partition names ``m + k`` keys: at most ``m`` keys have returns beyond the error
bound, so ``k`` others can always fill the list.

For every key the estimate is within ``W / (m + 1) <= eps * U`` of its true
total, where ``U`` is the sum of absolute weights (mergeable summaries,
Agarwal et al., 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("neg", T.LongType()),
])


def _reduce(counters: pd.Series, m: int) -> pd.Series:
    """Keep at most ``m`` counters: subtract the (m+1)-th largest from all."""
    if len(counters) <= m:
        return counters
    cut = counters.nlargest(m + 1).iloc[-1]
    counters = counters - cut
    return counters[counters > 0]


def _summaries(m: int, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pos = pd.Series(dtype="int64")
        neg = pd.Series(dtype="int64")
        names: set = set()
        for pdf in batches:
            pdf = pdf[pdf["key"].notna()]
            names.update(pdf["key"].unique())
            names = set(sorted(names)[:k + m])
            w = pdf["weight"].dropna()
            keys = pdf.loc[w.index, "key"]
            up = w[w > 0].groupby(keys[w > 0]).sum()
            down = (-w[w < 0]).groupby(keys[w < 0]).sum()
            pos = _reduce(pos.add(up, fill_value=0), m)
            neg = _reduce(neg.add(down, fill_value=0), m)
        keys = sorted(set(pos.index) | set(neg.index) | names)
        if keys:
            yield pd.DataFrame({
                "key": keys,
                "pos": [int(pos.get(x, 0)) for x in keys],
                "neg": [int(neg.get(x, 0)) for x in keys],
            })
    return run


def approx_top_k(df: DataFrame, key_col: str, weight_col: str, k: int, eps: float) -> DataFrame:
    """Top ``k`` keys by estimated total weight: ``key``, ``estimate``."""
    m = math.ceil(1.0 / eps)
    summaries = df.select(F.col(key_col).alias("key"),
                          F.col(weight_col).cast("long").alias("weight")) \
        .mapInPandas(_summaries(m, k), SUMMARY_SCHEMA)
    totals = summaries.groupBy("key").agg((F.sum("pos") - F.sum("neg")).alias("estimate"))
    return totals.orderBy(F.desc("estimate"), F.asc("key")).limit(k)
