"""Near duplicates: a Jaccard join on word shingles with Bayesian pruning.

Texts with equal shingle sets are one text with copies.  MinHash bands bring
similar texts together; in each bucket, pairs are compared a few hashes at a
time and dropped once the posterior chance that they reach the threshold falls
below a tolerance.  What is left is verified exactly on the shingles.

No pair leaves the task that compares it: links are counted per text, and
groups are found from a few edges per text.  A large bucket or group is cut into
blocks, and each task compares two of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfwise.llm.components import connect
from shelfwise.llm.tables import saved
from shelfwise.llm.words import runs, texts, window_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5  # a pair at the threshold shares no band once in 14,000 times
STEP = 24
TOLERANCE = 1e-5
TEXT_BLOCK = 256  # texts verified by one task are at most two blocks
SIGNATURE_BLOCK = 4096
SPLITS = 256  # the copies of one text are dealt to as many tasks

HASHES = BANDS * ROWS
MULTIPLIERS = np.random.default_rng(5).integers(1 << 62, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the runs of five words; a shorter text is one run."""
    words = word_hashes(text.split())
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def signature(shingle_hashes: np.ndarray) -> np.ndarray:
    """MinHash values, 32 bits each."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingle_hashes), 4096):
        part = np.multiply.outer(MULTIPLIERS, shingle_hashes[at:at + 4096])
        least = np.minimum(least, part.min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32)


def _least_matches(compared: int) -> int:
    """Fewest equal values among ``compared`` with which a pair is kept.

    With a uniform prior, the chance that the similarity reaches the threshold
    given m equal values is that of m successes at most in ``compared`` + 1
    trials at the threshold.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += math.comb(compared + 1, m) * SIMILARITY**m * (1 - SIMILARITY)**(compared + 1 - m)
        if chance >= TOLERANCE:
            return m
    return compared


LEAST_MATCHES = {n: _least_matches(n) for n in range(STEP, HASHES + 1, STEP)}


def _prune(signatures: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows that may be similar."""
    same = np.zeros(len(a), np.int64)
    for end, least in LEAST_MATCHES.items():
        part = signatures[:, end - STEP:end]
        same = same + (part[a] == part[b]).sum(axis=1)
        kept = same >= least
        a, b, same = a[kept], b[kept], same[kept]
        if not len(a):
            break
    return a, b


def likely_pairs(signatures: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that may be similar: within one block, or across two."""
    a, b = np.triu_indices(len(signatures), 1)
    if blocks.min() != blocks.max():
        across = blocks[a] != blocks[b]
        a, b = a[across], b[across]
    return _prune(signatures, a, b)


def likely_roots(signatures: np.ndarray) -> np.ndarray:
    """The lowest row each row is connected with through pairs that may be similar.

    Rows already reached are not compared with each other, so a group of near
    copies takes few comparisons."""
    root = np.arange(len(signatures))
    apart = root.copy()
    while len(apart):
        start, apart = apart[0], apart[1:]
        reached = [start]
        while reached and len(apart):
            near = _prune(signatures, np.full(len(apart), reached.pop()), apart)[1]
            root[near] = start
            reached.extend(near)
            apart = np.setdiff1d(apart, near, assume_unique=True)
    return root


def similar_pairs(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the pairs reach the threshold, by their exact Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = uses[column] > 1
    column, row = np.unique(column[shared], return_inverse=True)[1], row[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 1 << 12
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[row[low:high], column[low:high] - start] = 1
        common += has @ has.T
    both = common[a, b].astype(np.int64)
    return both >= SIMILARITY * (sizes[a] + sizes[b] - both) - 1e-9


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest row each row is connected with."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _sketches(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``row_key``, ``text_id`` (128-bit hash of the shingle
    set; null without words) and ``signature``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, signatures = [], []
            for text in texts(batch.column(2)):
                found = shingles(text)
                ids.append(xxh3_128_digest(found.tobytes()) if len(found) else None)
                signatures.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(ids, pa.binary()), pa.array(signatures, pa.binary())],
                names=["doc_id", "row_key", "text_id", "signature"])

    picked = docs.select("doc_id", row_key().alias("row_key"), "text")
    id_type = picked.schema["doc_id"].dataType.simpleString()
    return picked.mapInArrow(run, f"doc_id {id_type}, row_key bigint, text_id binary, signature binary")


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _split() -> Column:
    return F.pmod("row_key", F.lit(SPLITS)).cast("int")


def _in_blocks(members: DataFrame, block_size: int, key: str, *columns: str) -> DataFrame:
    """Members of each ``key`` (of ``size`` texts), dealt to tasks by two blocks
    at a time and sorted so that what is compared comes together."""
    blocks = F.ceil(F.col("size") / block_size).cast("int")
    own = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    return members.withColumn("blocks", blocks).withColumn("block", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
            key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "block", "text_id", *columns) \
        .repartition(key, "low", "high").sortWithinPartitions(key, "low", "high", "text_id")


def _candidate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in runs(batches, 3):
        ids = table["text_id"].to_pylist()
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(len(ids), HASHES)
        root = likely_roots(signatures)
        linked = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.RecordBatch.from_pydict({
            "node": pa.array([ids[i] for i in linked], pa.binary()),
            "root": pa.array([ids[i] for i in root[linked]], pa.binary())})


def _verified_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text of a task: its lowest connected text and the documents it links to."""
    for table in runs(batches, 3):
        first = np.unique(np.array(table["text_id"].to_pylist(), object), return_index=True)[1]
        table = table.take(pa.array(first))
        ids, copies = table["text_id"].to_pylist(), table["copies"].to_numpy()
        sets = [shingles(text) for chunk in table["text"].chunks for text in texts(chunk)]
        a, b = likely_pairs(np.stack([signature(s) for s in sets]), table["block"].to_numpy())
        if len(a):
            kept = similar_pairs(sets, a, b)
            a, b = a[kept], b[kept]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = _roots(len(ids), a, b)
        yield pa.RecordBatch.from_pydict({
            "node": pa.array(ids, pa.binary()), "root": pa.array([ids[i] for i in root], pa.binary()),
            "links": pa.array(links.astype(np.int64))})


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key`` (hash of id and text),
    ``class_id``, the lowest id among the documents it is linked with directly
    or through others, and ``n_links``, how many documents have a similarity of
    0.8 or more with it.  ``first`` marks the document of each class that has
    its lowest id.

    Words are compared as they are.  Null and empty texts link to nothing and
    are classes of their own.  Documents without an id take part; a class where
    none has one has a null ``class_id``.  Repeated rows count as copies.
    """
    sketches = saved(_sketches(docs), "sketches")
    own = saved(sketches.where("text_id is not null").groupBy("text_id", "signature").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")).alias("first"),
        F.count(F.lit(1)).alias("copies"), F.collect_set(_split()).alias("splits")), "texts")
    width = 4 * ROWS
    banded = own.select("text_id", F.explode(F.array(*[
        F.xxhash64(F.lit(band), F.substring("signature", band * width + 1, width))
        for band in range(BANDS)])).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = banded.join(shared, "bucket").join(own.select("text_id", "signature"), "text_id")
    candidates = connect(_in_blocks(members, SIGNATURE_BLOCK, "bucket", "signature").mapInArrow(
        _candidate_edges, "node binary, root binary").distinct())

    groups = candidates.unionByName(candidates.select(F.col("root").alias("node"), "root").distinct()) \
        .select(F.col("node").alias("text_id"), "root", F.xxhash64("root").alias("part"))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    chosen = saved(groups.join(sizes, "root").join(
        own.select("text_id", "copies", F.col("first.row_key").alias("row_key")), "text_id"), "candidates")
    # The candidates grow with the documents, so this side is never broadcast.
    with_text = docs.select(row_key().alias("row_key"), "text").join(chosen.hint("merge"), "row_key")
    links = saved(_in_blocks(with_text, TEXT_BLOCK, "part", "copies", "text").mapInArrow(
        _verified_links, "node binary, root binary, links bigint"), "links")

    roots = connect(links.where("node > root").select("node", "root").distinct())
    linked = links.groupBy("node").agg(F.sum("links").alias("links")).join(roots, "node", "left").select(
        F.col("node").alias("text_id"), F.coalesce("root", "node").alias("root"), "links")
    heads = linked.join(own.select("text_id", "first"), "text_id").groupBy("root").agg(
        F.min("first").alias("head"))
    found = own.select("text_id", "first", "copies", "splits").join(
        linked.join(heads, "root"), "text_id", "left").select(
        "text_id", F.explode("splits").alias("split"), F.coalesce("head", "first").alias("head"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    alone = F.col("text_id").isNull()
    rows = sketches.select("doc_id", "row_key", "text_id", _split().alias("split"))
    return rows.join(found, ["text_id", "split"], "left").select(
        "doc_id", "row_key", F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (alone | (F.col("row_key") == F.col("head.row_key"))).alias("first"))


def keep_first(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of others: of each class the one
    with the lowest id stays, with all its columns, and of equal rows one."""
    kept = link_near_duplicates(docs).where("first").select("row_key")
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key().alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
