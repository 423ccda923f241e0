"""Ranked search against scoring every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, queries, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in counts if c]
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for query, text in queries:
        scores = []
        for i, c in held:
            m = 100 - 25 + 25 * sum(c.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, i))
        found += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


def corpus():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)] + ["Éa", "éa", "日本", "A", "a"]

    def text(n):
        return rng.choice([" ", "-", "\n", "_\t"]).join(words[int(len(words) * rng.random()**3)] for _ in range(n))

    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(700)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "-- !"), (2003, text(9000))]
    queries = [(i, text(rng.choice([1, 3, 30]))) for i in range(40)] + [(50, docs[7][1]), (51, None), (52, "unknown")]
    return docs, queries


@pytest.mark.parametrize("per_block", [1 << 20, 100])
def test_ranking_matches_scoring_everything(spark, monkeypatch, per_block):
    monkeypatch.setattr(search, "QUERY_TERMS", per_block)
    docs, queries = corpus()
    table = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id int, text string")
    assert sorted(map(tuple, search.rank_documents(table, asked, 7).collect())) == ranked(docs, queries, 7)
    assert search.rank_documents(table.limit(0), asked).count() == 0
    assert search.rank_documents(table, asked.limit(0)).count() == 0


def test_blocks_are_skipped_only_below_the_best(monkeypatch):
    monkeypatch.setattr(search, "CACHED_VALUES", 1000)
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 12, 3000)
    weights = rng.integers(1, 1000, 80)
    terms = np.concatenate([np.sort(rng.choice(80, n, replace=False, p=np.arange(1, 81) / 3240)) for n in sizes])
    values = rng.integers(1, 100, len(terms)) * np.repeat(1 + 50 * (np.arange(3000) % 400 < 4), sizes)
    cell = search.Cell(np.arange(3000), sizes, terms.astype(np.uint64), values)
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for asked in (np.arange(80), np.arange(0, 80, 9), np.array([3])):
        scores, ids = cell.search(asked.astype(np.uint64), weights[asked], none, 5)
        whole = np.bincount(np.repeat(np.arange(3000), sizes),
                            np.where(np.isin(terms, asked), weights[terms] * values, 0)).astype(int)
        best = np.lexsort((np.arange(3000), -whole))[:5]
        assert ids.tolist() == best.tolist() and scores.tolist() == whole[best].tolist()
    assert cell.skipped > 0
