"""Words of a text and their hashes, for operators that run on Arrow batches.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return (``bytes.split`` cuts exactly
there).  Hashes are 64-bit and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying loses nothing


def texts(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 texts of a string column, one at a time; null is empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word."""
    count = len(hashes) - length + 1
    if count <= 0:
        return hashes[:0]
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out = out * MIX + hashes[i:i + count]
    out ^= out >> np.uint64(32)
    return out * MIX


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of consecutive rows that agree in the first ``keys`` columns,
    which hold integers, also where a run goes on in the next batch."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(i).to_numpy() for i in range(keys)], axis=1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        starts = [0, *cuts.tolist()]
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            key = tuple(values[start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)
