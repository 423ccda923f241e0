"""Toxic passages as maximum-scoring segments.

Words, and beginnings of words, have a log-odds score between toxic and clean
texts, smoothed by a Dirichlet prior; a beginning covers the forms of a word
that the training texts lack.  One linear scan per document finds all maximal segments of
its scores; how surprising the best one is in a clean text of that length
follows an extreme-value distribution, which turns segment scores into one
probability-like score whatever the length of the document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import keep_texts

TRAINING_ROWS = 10_000
PRIOR_SHARE = 0.01
LEAST_Z = 2.5
LEAST_SCORE = 3.0
OTHER_SCORE = -0.05
CHANCE = 0.001
WORD = re.compile(r"[^\W\d_]+")
STEM = 4  # letters of a beginning, which is written with a hyphen


@dataclass(frozen=True)
class Model:
    """``scores`` of the words and beginnings that tell, ``other`` for all others; ``decay``
    and ``rate`` are the parameters of the extreme-value distribution."""

    scores: dict[str, float]
    other: float
    decay: float = 1.0
    rate: float = 1.0


def segments(positions: np.ndarray, scores: np.ndarray, other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (Ruzzo and Tompa), as first word, word after
    the last, and score.  ``positions`` are the words with a score of their own;
    every other word scores ``other``, which is below 0."""
    # start, end, total before and after, and the nearest earlier segment that begins lower
    found: list[tuple[int, int, float, float, int]] = []
    total, after = 0.0, 0
    for at, score in zip(positions.tolist(), scores.tolist(), strict=True):
        total += other * (at - after)
        after = at + 1
        if score <= 0:
            total += score
            continue
        start, left, total = at, total, total + score
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= left:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            # it ends lower than the new one, and takes it in
            start, _, left, _, lower = found[k]
            del found[k:]
            k = lower
        found.append((start, after, left, total, k))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def _scan(text: str | None, model: Model) -> tuple[int, list[tuple[int, int, float]]]:
    words = WORD.findall((text or "").lower())
    score = model.scores.get
    own = [(i, s) for i, w in enumerate(words) if (s := score(w) or score(w[:STEM] + "-"))]
    if not own:
        return len(words), []
    at, scores = zip(*own, strict=True)
    return len(words), segments(np.array(at), np.array(scores), model.other)


def _judge(text: str | None, model: Model) -> tuple[int, float, float, list[tuple[int, int, float]]]:
    """Words, best segment score, score from 0 to 1, and significant segments."""
    n_words, found = _scan(text, model)
    if not found:
        return n_words, 0.0, 0.0, []
    chances = [-math.expm1(-model.rate * n_words * math.exp(-model.decay * s)) for _, _, s in found]
    return (n_words, max(s for _, _, s in found), CHANCE / (CHANCE + min(chances)),
            [segment for segment, chance in zip(found, chances, strict=True) if chance <= CHANCE])


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word and beginning with the word before it, once per document."""
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = WORD.findall((text or "").lower())
            pairs = {(w, before) for word, before in zip(words, ["", *words], strict=False)
                     for w in (word, word[:STEM] + "-")}
            yield pa.RecordBatch.from_pydict({
                "word": pa.array([w for w, _ in pairs], pa.string()),
                "before": pa.array([b for _, b in pairs], pa.string()),
                "toxic": pa.array([toxic] * len(pairs), pa.int32())})


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Model:
    """Learn from the labelled documents, ``max_rows`` of them at most (those
    whose ids have the lowest hashes, so the choice is repeatable).

    ``labels`` has ``doc_id`` and ``toxic``.  A word counts once per word that
    stands before it, so copies of one text don't weigh more than the text.
    Only words with a score of ``LEAST_SCORE`` and a z-score of ``LEAST_Z`` keep
    it; all others get ``OTHER_SCORE``, so that a passage ends where telling
    words get rare, and a slight bias of common words tells nothing.  Without
    toxic or without clean documents no word has, and every text scores low.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # max_rows bounds this side
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", F.col("toxic").cast("int").alias("toxic"))
    uses = sample.mapInArrow(_word_pairs, "word string, before string, toxic int").distinct() \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    uses = uses.persist()
    in_toxic, in_clean = (float(x or 0) for x in uses.agg(F.sum("toxic"), F.sum("clean")).first())
    if not in_toxic or not in_clean:
        uses.unpersist()
        return Model({}, OTHER_SCORE)
    prior = PRIOR_SHARE * (F.col("toxic") + F.col("clean"))
    rest_toxic, rest_clean = (n + PRIOR_SHARE * (in_toxic + in_clean) for n in (in_toxic, in_clean))
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(a / (rest_toxic - a)) - F.log(b / (rest_clean - b))
    telling = uses.select("word", "clean", odds.alias("score"), F.sqrt(1 / a + 1 / b).alias("error")) \
        .where((F.col("score") >= LEAST_SCORE) & (F.col("score") >= LEAST_Z * F.col("error"))).collect()
    uses.unpersist()
    scores = {r.word: r.score for r in telling}
    common = {r.word: (r.clean + 0.5) / rest_clean for r in telling}
    model = Model(scores, OTHER_SCORE, decay=_decay(scores, common, OTHER_SCORE))
    best = score_documents(sample.where("toxic = 0").withColumn("doc_id", F.lit(0)), model)
    seen = best.agg(F.count(F.lit(1)), F.sum(F.col("n_words") * F.exp(-model.decay * F.col("best")))).first()
    return Model(scores, OTHER_SCORE, model.decay, max(seen[0], 1) / max(seen[1] or 0.0, 1.0))


def _decay(scores: dict[str, float], common: dict[str, float], other: float) -> float:
    """The positive root of: mean of exp(decay * score) over clean words = 1."""
    rest = 1 - sum(common.values())

    def excess(x: float) -> float:
        return sum(common[w] * math.exp(x * s) for w, s in scores.items()) + rest * math.exp(x * other) - 1

    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``best`` (the highest
    segment score), ``score`` from 0 to 1 and ``passages``, the segments that a
    clean text of this length has with a chance of ``CHANCE`` at most.

    ``score`` is 0.5 where the chance of so high a segment in a clean text is
    ``CHANCE``.  Null and empty texts have no words and score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passage = pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            sizes, bests, scores, passages = [], [], [], []
            for text in batch.column(1):
                n_words, best, score, found = _judge(text.as_py(), model)
                sizes.append(n_words)
                bests.append(best)
                scores.append(score)
                passages.append([{"first_word": a, "words": b - a, "score": s} for a, b, s in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(bests, pa.float64()),
                 pa.array(scores, pa.float64()), pa.array(passages, passage)],
                names=["doc_id", "n_words", "best", "score", "passages"])

    picked = docs.select("doc_id", "text")
    return picked.mapInArrow(
        run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, n_words bigint, best double, "
             "score double, passages array<struct<first_word:int,words:int,score:double>>")


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    return keep_texts(docs, lambda: lambda text: _judge(text, model)[2] < 0.5)
