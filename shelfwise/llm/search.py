"""Ranked lexical search of many queries over all documents.

Similar documents are brought together and indexed in cells.  In a cell, each
term's posting list is cut into blocks of similar documents, and a block's
summary holds, for every term, the highest value that any of its documents has.
A query's score on the summary bounds the scores of the whole block, so the
block is skipped when that bound is below the query's k-th best score so far.
Nothing else is skipped, so the ranking is exact.

A document is met in the list of the rarest query term that it has.  Summaries
therefore leave out the terms that are rarer than the list's own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import saved
from shelfwise.llm.words import MIX, word_hashes

TOP = 20
BLOCK_DOCS = 32
CELL_POSTINGS = 1 << 18
CACHED_VALUES = 1 << 24
QUERY_TERMS = 1 << 20
FILTER_BITS = 24

# ASCII letters and digits and all other characters make up terms; A-Z are lower-cased.
FOLDED = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))

VECTORS = "row_id {}, length bigint, terms array<bigint>, counts array<bigint>, s0 bigint, s1 bigint, s2 bigint"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLDED).split()


def _vectors(table: DataFrame, id_col: str, wanted: np.ndarray | None = None) -> DataFrame:
    """Each text with a term as ``row_id``, ``length`` in terms, distinct ``terms``
    by hash and their ``counts``.  ``wanted`` is a filter of terms, as bits.
    ``s0`` to ``s2`` are MinHash values, which similar texts tend to share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths, terms, counts, likeness = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                words = terms_of(text.as_py())
                if not words:
                    continue
                found = Counter(words)
                hashes, uses = word_hashes(list(found)), np.fromiter(found.values(), np.int64, len(found))
                if wanted is not None:
                    at = hashes >> np.uint64(64 - FILTER_BITS)
                    known = (wanted[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
                    hashes, uses = hashes[known], uses[known]
                rows.append(row)
                lengths.append(len(words))
                terms.append(hashes.view(np.int64))
                counts.append(uses)
                least = [((hashes ^ (hashes >> np.uint64(s))) * MIX).min(initial=2**64 - 1) for s in (0, 17, 31)]
                # hashed again, since the lowest values of all belong to the longest texts
                likeness.append(np.array(least, np.uint64) * MIX >> np.uint64(1))
            if rows:
                ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(lengths, pa.int64()),
                     *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (terms, counts)),
                     *map(pa.array, np.array(likeness, np.int64).T)],
                    names=["row_id", "length", "terms", "counts", "s0", "s1", "s2"])

    picked = table.select(F.col(id_col).alias("row_id"), "text")
    return picked.mapInArrow(run, VECTORS.format(picked.schema["row_id"].dataType.simpleString()))


def _filter(queries: DataFrame) -> np.ndarray:
    """One bit per leading hash bits of a query term: 2 MB, however many terms."""
    at = F.shiftrightunsigned("term", 64 - FILTER_BITS)
    words = queries.select(F.explode("terms").alias("term")).select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(at & 63))")).alias("bits")).collect()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for word, value in words:
        bits[word] = value
    return bits.view(np.uint64)


class Cell:
    """Similar documents with their posting lists, given as rows of terms and values."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.ids = ids
        self.names, codes, uses = np.unique(terms, return_inverse=True, return_counts=True)
        self.rank = np.empty(len(uses), np.int64)  # terms by rarity in this cell
        self.rank[np.lexsort((self.names, uses))] = np.arange(len(uses))
        docs = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((self.rank[codes], docs))
        self.terms, self.values, self.docs = self.rank[codes][order], values[order], docs[order]
        self.ends = np.cumsum(sizes)
        self.postings = np.argsort(self.terms, kind="stable")
        self.lists = np.searchsorted(self.terms[self.postings], np.arange(len(uses) + 1))
        self.highest = np.maximum.reduceat(self.values[self.postings], self.lists[:-1]) if len(uses) else uses
        self.summaries: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.cached = self.skipped = 0

    def summary(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The highest values in each block of a term's list, of that term and all
        commoner ones; keys are block * number of terms + term."""
        if term not in self.summaries:
            starts = self.postings[self.lists[term]:self.lists[term + 1]]
            at, row = _ranges(starts, self.ends[self.docs[starts]])
            keys = row // BLOCK_DOCS * len(self.names) + self.terms[at]
            order = np.argsort(keys, kind="stable")
            keys, first = np.unique(keys[order], return_index=True)
            if self.cached > CACHED_VALUES:
                self.summaries.clear()
                self.cached = 0
            self.summaries[term] = keys, np.maximum.reduceat(self.values[at][order], first)
            self.cached += len(keys)
        return self.summaries[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray],
               top: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge the cell's documents into the ``best`` scores and ids of a query,
        whose terms are distinct and have positive weights."""
        at = np.minimum(np.searchsorted(self.names, terms), len(self.names) - 1)
        known = self.names[at] == terms
        order = np.argsort(self.rank[at[known]])
        ranks, weights = self.rank[at[known]][order], weights[known][order]
        limits = np.cumsum((weights * self.highest[ranks])[::-1])[::-1]
        by_rank = np.zeros(len(self.names), np.int64)
        by_rank[ranks] = weights
        seen = np.zeros(len(self.ids), bool)
        for i, term in enumerate(ranks.tolist()):
            least = best[0][-1] if len(best[0]) == top else 1
            if limits[i] < least:
                break  # this list and the commoner ones have no such score
            docs = self.docs[self.postings[self.lists[term]:self.lists[term + 1]]]
            keys, highest = self.summary(term)
            blocks = np.arange(-(-len(docs) // BLOCK_DOCS))
            wanted = blocks[:, None] * len(self.names) + ranks[i:]
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            bounds = np.where(keys[place] == wanted, highest[place], 0) @ weights[i:]
            self.skipped += int((bounds < least).sum())
            docs = docs[np.repeat(bounds >= least, BLOCK_DOCS)[:len(docs)]]
            docs = docs[~seen[docs]]
            if not len(docs):
                continue
            seen[docs] = True
            at, row = _ranges(np.concatenate([[0], self.ends])[docs], self.ends[docs])
            sums = np.concatenate([[0], np.cumsum(by_rank[self.terms[at]] * self.values[at])])
            lengths = np.bincount(row, minlength=len(docs)).cumsum()
            scores = np.diff(sums[np.concatenate([[0], lengths])])
            scores, ids = (np.concatenate(x) for x in ((best[0], scores), (best[1], self.ids[docs])))
            order = np.lexsort((ids, -scores))[:top]
            order = order[scores[order] > 0]
            best = scores[order], ids[order]
        return best


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start up to its end, and the number of their range."""
    sizes = ends - starts
    row = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(row)) + (starts - sizes.cumsum() + sizes)[row], row


def _cells(batches: Iterator[pa.RecordBatch], n_docs: int, n_terms: int) -> Iterator[Cell]:
    """Documents in the order they come, a cell for every so many postings."""
    held, size = [], 0

    def cell() -> Cell:
        ids, lengths, sizes, terms, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        share = np.repeat(75 + 25 * lengths * n_docs // n_terms, sizes)
        return Cell(ids, sizes, terms.view(np.uint64), 1_000_000_000 * counts // (1000 * counts + 12 * share))

    for batch in batches:
        lists = [batch.column(i) for i in (2, 3)]
        sizes = lists[0].value_lengths().to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], sizes.cumsum()])
        terms, counts = (x.flatten().to_numpy() for x in lists)
        start = 0
        while start < len(sizes):
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + CELL_POSTINGS - size, side="right")) - 1)
            held.append((batch.column(0).to_numpy()[start:end], batch.column(1).to_numpy()[start:end],
                         sizes[start:end], terms[bounds[start]:bounds[end]], counts[bounds[start]:bounds[end]]))
            size += bounds[end] - bounds[start]
            start = end
            if start < len(sizes) or size >= CELL_POSTINGS:
                yield cell()
                held, size = [], 0
    if held:
        yield cell()


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """Each query's ``top`` documents with a score above 0: ``item_id``, ``rank``
    (from 1), ``doc_id`` and ``score``, equal scores by ascending ``doc_id``.

    ``docs`` has ``doc_id`` (an integer) and ``text``, ``queries`` has ``item_id``
    and ``text``.  A term's weight falls with the number of documents that have
    it; its value in a document grows with its uses there, more slowly each time
    and in longer documents.  Texts without terms, null ones too, find nothing
    and are not found.  Documents with a null id count but are not returned.
    Repeated rows are documents or queries of their own.  Terms are compared by
    64-bit hash.

    Queries are sent to the documents in blocks of about ``QUERY_TERMS`` distinct
    terms; documents are indexed again for each block.
    """
    asked = saved(_vectors(queries.select("item_id", "text"), "item_id").withColumn(
        "query", F.monotonically_increasing_id()), "queries")
    vectors = saved(_vectors(docs, "doc_id", _filter(asked)), "vectors")
    n_docs, n_terms = (x or 0 for x in vectors.agg(F.count(F.lit(1)), F.sum("length")).first())
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("term").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    weighted = saved(
        asked.select("query", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
        .select("query", F.col("t.terms").alias("term"), F.col("t.counts").alias("uses")).join(holding, "term")
        .select("query", "term", (weight * F.col("uses")).alias("weight")).where("weight > 0")
        .groupBy("query").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")),
        "queries")
    n_blocks = 1 + (weighted.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS
    found = None
    similar = vectors.where("row_id is not null and size(terms) > 0").select(
        F.col("row_id").cast("bigint").alias("row_id"), "length", "terms", "counts", "s0", "s1", "s2") \
        .repartitionByRange("s0", "s1", "s2", "row_id").sortWithinPartitions("s0", "s1", "s2", "row_id")
    for i in range(n_blocks):
        rows = weighted.where(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == i).collect()
        part = similar.mapInArrow(_searcher([(r.query, np.array(r.terms, np.int64).view(np.uint64),
                                              np.array(r.weights, np.int64)) for r in rows], n_docs, n_terms, top),
                                  "query bigint, doc_id bigint, score bigint")
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(
        asked.select("query", F.col("row_id").alias("item_id")), "query").select("item_id", "rank", "doc_id", "score")


def _searcher(queries: list[tuple[int, np.ndarray, np.ndarray]], n_docs: int, n_terms: int, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for cell in _cells(batches, n_docs, n_terms):
            for i, (_, terms, weights) in enumerate(queries):
                best[i] = cell.search(terms, weights, best[i], top)
        for (query, _, _), (scores, ids) in zip(queries, best, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array([query] * len(ids), pa.int64()), pa.array(ids),
                                              pa.array(scores)], names=["query", "doc_id", "score"])

    return run
