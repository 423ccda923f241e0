"""Removing passages that repeat across documents, with partitioned suffix trees.

Every word position starts a suffix of its text.  In the suffix tree of all
documents, the suffixes below one node 13 words deep start with the same
passage; joined end to end, such passages are the maximal repeats.  The tree is
too large for one machine, so prefixes split it into groups that fit into memory:

1. Each passage of 13 words is filed under a prefix of one of its suffixes: of
   those 5 words long, the one with the lowest hash.  Equal passages choose
   equal prefixes.  A prefix found in one document only is a leaf, and nothing
   below it is looked at again.
2. Prefixes with too many passages for one group grow, to 8 words and then to
   the whole 13, until what lies below each of them fits.
3. Neighbouring passages under one prefix travel together, as words.  Every
   group builds the tree of its suffixes down to 13 words, and its deep nodes
   tell which passages an earlier document has too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfwise.llm.tables import saved
from shelfwise.llm.words import window_hashes, word_hashes

WINDOW = 13
PREFIXES = (5, 8, WINDOW)
GROUP_BYTES = 16 << 20
GROUP_PASSAGES = 1 << 17  # documents under one prefix; more make it grow
SENT_BYTES = 16 << 20  # words a task holds before it sends them

KEYS = "group int, settled boolean, keys array<bigint>, docs array<bigint>, sizes array<bigint>"
RUNS = "group int, docs array<bigint>, texts array<bigint>, starts array<bigint>, sizes array<bigint>, words binary"
SPANS = "doc_id bigint, text_id bigint, start bigint, size bigint"


def _prefixes(hashes: np.ndarray, grown: np.ndarray) -> np.ndarray:
    """The prefix that every 13-word passage is filed under, as a hash;
    ``grown`` holds the prefixes that were too short."""
    chosen = None
    for length in PREFIXES:
        starts = window_hashes(hashes, length)
        if len(hashes) < WINDOW:
            return starts[:0]
        lowest = np.lib.stride_tricks.sliding_window_view(starts, WINDOW - length + 1).min(axis=1)
        chosen = lowest if chosen is None else np.where(np.isin(chosen, grown), lowest, chosen)
        if not len(grown):
            break
    return chosen


def _by_group(groups: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.ListArray], list[np.ndarray]]:
    """The columns as one list per group, and the row numbers of each group."""
    order = np.argsort(groups, kind="stable")
    names, starts = np.unique(groups[order], return_index=True)
    offsets = pa.array(np.append(starts, len(groups)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order].view(np.int64))) for c in columns]
    return names, lists, np.split(order, starts[1:])


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def _count(keys: np.ndarray, docs: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (key, doc) pairs in order, where each key starts, and its size."""
    order = np.lexsort((docs, keys))
    keys, docs, sizes = keys[order], docs[order], sizes[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    totals = np.add.reduceat(sizes, np.flatnonzero(first)) if len(keys) else sizes
    new = first.copy()
    new[1:] |= docs[1:] != docs[:-1]
    return keys[new], docs[new], first[new], totals


def _shared_prefixes(docs: DataFrame, grown: np.ndarray, groups: int, most: int) -> DataFrame:
    """``doc_id`` and the ``keys`` of its prefixes that other documents have too.
    The row without a ``doc_id`` lists prefixes with more than ``most`` documents;
    there are at most as many as all prefixes divided by ``most``."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if doc_id is not None:
                    keys.append(np.unique(_prefixes(word_hashes((text.as_py() or "").encode().split()), grown)))
                    ids.append(np.full(len(keys[-1]), doc_id, np.int64))
            if not keys or not sum(map(len, keys)):
                continue
            keys, ids = np.concatenate(keys), np.concatenate(ids)
            keys, ids, first, totals = _count(keys, ids, np.ones(len(keys), np.int64))
            last = np.append(first[1:], True)
            # The first and the last document of a prefix are enough to tell others.
            sizes = np.where(first, totals[np.cumsum(first) - 1], 0)
            for rows, by, done in ((~(first & last), ids.view(np.uint64), True),
                                   (first | last, keys >> np.uint64(20), False)):
                if rows.any():
                    names, lists, _ = _by_group((by[rows] % np.uint64(groups)).astype(np.int64),
                                                keys[rows], ids[rows], sizes[rows])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, pa.int32()), pa.array([done] * len(names)), *lists],
                        names=["group", "settled", "keys", "docs", "sizes"])

    def settle(table: pa.Table) -> pa.Table:
        done, open_ = table.filter(table["settled"]), table.filter(pc.invert(table["settled"]))
        keys, ids, first, totals = _count(
            _flat(open_, "keys").view(np.uint64), _flat(open_, "docs"), _flat(open_, "sizes"))
        shared = ~(first & np.append(first[1:], True)[:len(first)])
        large = keys[first][totals > most]
        keys = np.concatenate([keys[shared], _flat(done, "keys").view(np.uint64), large])
        ids = pa.chunked_array([pa.array(ids[shared]), pa.array(_flat(done, "docs")), pa.nulls(len(large), pa.int64())])
        return pa.Table.from_arrays([ids, pa.array(keys.view(np.int64))], names=["doc_id", "key"])

    return docs.mapInArrow(deal, KEYS).groupBy("group").applyInArrow(settle, "doc_id bigint, key bigint") \
        .groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def _passage_nodes(words: pa.Array, starts: np.ndarray) -> np.ndarray:
    """The suffix tree's node 13 words deep above each of the suffixes that begin
    at ``starts``.  A node's number stands for its words: two nodes one below the
    other name the node as deep as both together."""
    node = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    depth = 1
    while 2 * depth <= WINDOW:
        node = pd.factorize(node[:-depth] << 32 | node[depth:])[0]
        depth *= 2
    return node[starts] << 32 | node[starts + WINDOW - depth]


def _repeated(table: pa.Table) -> pa.Table:
    """The passages of one group that also start in a smaller document, as spans
    of positions, and the spans that were already known."""
    done, open_ = table.filter(pc.is_null(table["words"])), table.filter(pc.is_valid(table["words"]))
    columns = [_flat(done, c) for c in ("docs", "texts", "starts", "sizes")]
    if open_.num_rows:
        docs, texts, starts, sizes = (_flat(open_, c) for c in ("docs", "texts", "starts", "sizes"))
        words = pc.split_pattern(open_["words"].combine_chunks().cast(pa.large_binary()), b" ").flatten()
        run = np.repeat(np.arange(len(sizes)), sizes)
        within = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        lengths = sizes + WINDOW - 1
        nodes = _passage_nodes(words, (np.cumsum(lengths) - lengths)[run] + within)
        order = np.lexsort((docs[run], nodes))
        first = np.ones(len(order), bool)
        first[1:] = nodes[order][1:] != nodes[order][:-1]
        smallest = np.empty(len(order), np.int64)
        smallest[order] = docs[run][order][first][np.cumsum(first) - 1]
        hit = docs[run] > smallest
        # Neighbouring repeats of a run are one span.
        before = np.append(False, hit[:-1]) & (within > 0)
        begin = np.flatnonzero(hit & ~before)
        span = np.cumsum(hit & ~before)[hit] - 1
        found = run[begin]
        columns = [np.concatenate(pair) for pair in zip(columns, (
            docs[found], texts[found], starts[found] + within[begin], np.bincount(span, minlength=len(begin))),
            strict=True)]
    return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "text_id", "start", "size"])


def _send(runs: list[tuple], known: list[list], groups: int) -> Iterator[pa.RecordBatch]:
    """Runs of passages for their groups, and spans that need no comparing."""
    for rows in (runs, known):
        if rows:
            by, docs, texts, starts, sizes = (
                np.array([r[i] for r in rows], np.uint64 if i in (0, 2) else np.int64) for i in range(5))
            names, lists, parts = _by_group((by % np.uint64(groups)).astype(np.int64), docs, texts, starts, sizes)
            words = [b" ".join([rows[i][5] for i in part]) for part in parts] if rows is runs else [None] * len(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int32()), *lists, pa.array(words, pa.binary())],
                names=["group", "docs", "texts", "starts", "sizes", "words"])


def remove_repeats(docs: DataFrame, most: int = GROUP_PASSAGES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``text``,
    the words that are left, joined by one space.

    A word goes if a window of 13 words around it also starts in a document
    with a smaller ``doc_id`` (an integer).  Windows are judged on the texts as
    they came.  The first document of a passage keeps it; so do documents with a
    null id and passages repeated within one document.  Rows with equal ids
    count as one document.  Null texts are empty, and an empty table gives no
    rows.  ``most`` is the number of documents under one prefix beyond which it
    grows; it changes how the work is split, never the result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    picked = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    grown = np.empty(0, np.uint64)
    for _ in PREFIXES:
        shared = saved(_shared_prefixes(picked, grown, groups, most), "shared-prefixes")
        large = shared.where("doc_id is null").first()
        if large is None:
            break
        grown = np.union1d(grown, np.array(large["keys"], np.int64).view(np.uint64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, known, owners, held = [], [], {}, 0
        for batch in batches:
            for doc, text, keys in zip(*(batch.column(i) for i in range(3)), strict=True):
                if not keys.is_valid:
                    continue
                doc, text = doc.as_py(), text.as_py().encode()
                words, text_id = text.split(), xxh3_64_intdigest(text)
                filed = _prefixes(word_hashes(words), grown)
                common = np.isin(filed, keys.values.to_numpy().view(np.uint64))
                starts = np.flatnonzero(np.append(True, filed[1:] != filed[:-1])[:len(filed)])
                ends = np.append(starts[1:], len(filed))
                rows = common[starts]
                for start, end, key in zip(starts[rows].tolist(), ends[rows].tolist(),
                                           filed[starts[rows]].tolist(), strict=True):
                    run = b" ".join(words[start:end + WINDOW - 1])
                    if owners.get(run, doc) < doc:
                        # An earlier document sent the same words.
                        if known and known[-1][2] == text_id and known[-1][1] == doc and sum(known[-1][3:]) == start:
                            known[-1][4] += end - start
                        else:
                            known.append([doc % (1 << 64), doc, text_id, start, end - start])
                    else:
                        owners[run] = doc
                        runs.append((key >> 20, doc, text_id, start, end - start, run))
                        held += len(run)
                if held > SENT_BYTES:
                    yield from _send(runs, known, groups)
                    runs, known, owners, held = [], [], {}, 0
        yield from _send(runs, known, groups)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                text = (text.as_py() or "").encode()
                words = text.split()
                sizes.append(len(words))
                if spans.is_valid:
                    ids, starts, lengths = (spans.values.field(i).to_numpy() for i in range(3))
                    own = ids.view(np.uint64) == np.uint64(xxh3_64_intdigest(text))
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts[own], 1)
                    np.add.at(edges, (starts + lengths)[own] + WINDOW - 1, -1)
                    words = [w for w, gone in zip(words, np.cumsum(edges)[:-1].tolist(), strict=True) if not gone]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    # Both joins keep all documents, so that Spark moves their texts once for the two.
    spans = picked.join(shared, "doc_id", "left").mapInArrow(deal, RUNS) \
        .groupBy("group").applyInArrow(_repeated, SPANS) \
        .groupBy("doc_id").agg(F.collect_list(F.struct("text_id", "start", "size")).alias("spans"))
    return picked.join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")
