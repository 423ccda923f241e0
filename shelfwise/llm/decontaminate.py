"""Benchmark passages in training documents, found by greedy string tiling.

Documents and test items that share a run of words are compared by tiling: the
longest common runs are marked again and again, none overlapping, until no run
of the least length is left.  The share of an item's words under tiles does not
depend on their order, so a passage whose sentences were moved around is found
like an unchanged one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfwise.llm.tables import keep_texts
from shelfwise.llm.words import window_hashes, word_hashes

LEAST_RUN = 5
LEAST_COVERAGE = 0.6
BLOCK_CHARS = 4 << 20  # about 180 MB in each task
WORD = re.compile(r"\w+")


def tile(item: np.ndarray, text: np.ndarray, least_run: int = LEAST_RUN) -> list[tuple[int, int, int]]:
    """Tiles as (start in item, start in text, length), the longest first.

    Running Karp-Rabin: hashes of all unmarked runs of one length find the
    matches, which are extended word by word.  If one turns out over twice that
    long, the search starts again at its length, so that long tiles come first;
    when a length has nothing left, it is halved.
    """
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    tiles: list[tuple[int, int, int]] = []
    length = max(least_run, len(item) // 2)
    while True:
        places: dict[int, list[int]] = {}
        for j, value in _free_runs(text, free_text, length):
            places.setdefault(value, []).append(j)
        matches = []
        for i, value in _free_runs(item, free_item, length):
            for j in places.get(value, ()):
                n = _common_run(item, free_item, i, text, free_text, j)
                if n >= length:
                    matches.append((-n, i, j))
        longest = -min(matches, default=(0,))[0]
        if longest > 2 * length:
            length = longest
            continue
        for n, i, j in sorted(matches):
            if free_item[i:i - n].all() and free_text[j:j - n].all():
                free_item[i:i - n] = free_text[j:j - n] = False
                tiles.append((i, j, -n))
        if not matches:
            if length == least_run:
                return tiles
            length = max(least_run, length // 2)


def _free_runs(words: np.ndarray, free: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Start and hash of every run of ``length`` unmarked words."""
    if len(words) < length:
        return iter(())
    marked = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(marked[length:] == marked[:-length])
    return zip(starts.tolist(), window_hashes(words, length)[starts].tolist(), strict=True)


def _common_run(a: np.ndarray, free_a: np.ndarray, i: int, b: np.ndarray, free_b: np.ndarray, j: int) -> int:
    n = min(len(a) - i, len(b) - j)
    same = (a[i:i + n] == b[j:j + n]) & free_a[i:i + n] & free_b[j:j + n]
    return n if same.all() else int(np.argmin(same))


class Items:
    """Test items by the runs of words they contain."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = ids
        self.words = [_codes(text) for text in texts]
        by_seed: dict[int, set[int]] = {}
        for k, words in enumerate(self.words):
            for seed in window_hashes(words, LEAST_RUN).tolist():
                by_seed.setdefault(seed, set()).add(k)
        self.by_seed = by_seed
        self.seeds = np.array(sorted(by_seed), np.uint64)

    def found_in(self, text: str | None) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Items that share a run with the text, and their tiles; places in the
        text count only its words that are part of a shared run."""
        words = _codes(text)
        runs = window_hashes(words, LEAST_RUN)
        if not len(runs) or not len(self.seeds):
            return
        near = self.seeds[np.minimum(np.searchsorted(self.seeds, runs), len(self.seeds) - 1)]
        hits = np.flatnonzero(near == runs)
        shared: dict[int, list[int]] = {}
        for at in hits.tolist():
            for k in self.by_seed[int(runs[at])]:
                shared.setdefault(k, []).append(at)
        for k, starts in shared.items():
            covered = np.unique(np.add.outer(starts, np.arange(LEAST_RUN)))
            cuts = np.flatnonzero(np.diff(covered) > 1) + 1
            # 0 stands between stretches that are apart in the text; no item has it
            yield k, tile(self.words[k], np.insert(words[covered], cuts, 0))


def _codes(text: str | None) -> np.ndarray:
    return word_hashes(WORD.findall((text or "").lower()))


def _coverage(items: Items, k: int, tiles: list[tuple[int, int, int]]) -> float:
    return sum(n for _, _, n in tiles) / len(items.words[k])


def _blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    """The items in blocks of about ``BLOCK_CHARS``, each small enough for every
    task to hold."""
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + size // BLOCK_CHARS
    for i in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).select("item_id", "text").collect()
        yield [r.item_id for r in rows], [r.text for r in rows]


def find_passages(docs: DataFrame, items: DataFrame, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Documents that hold a test item: ``doc_id``, ``item_id``, ``item_words``,
    ``covered_words``, ``tiles`` (their number) and ``coverage``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Words are compared without case and punctuation.  A tile has ``LEAST_RUN``
    words at least, so null, empty and shorter texts match nothing.  Repeated
    rows give repeated results.  Documents are read once per block of items and
    never moved.
    """
    picked = docs.select("doc_id", "text")
    schema = (f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {items.schema['item_id'].dataType.simpleString()}, "
              "item_words bigint, covered_words bigint, tiles bigint, coverage double")

    id_type = to_arrow_type(items.schema["item_id"].dataType)

    def search(ids: list, texts: list) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(ids, texts)
            for batch in batches:
                rows, found = [], []
                for row, text in enumerate(batch.column(1)):
                    for k, tiles in known.found_in(text.as_py()):
                        if (share := _coverage(known, k, tiles)) >= least_coverage:
                            rows.append(row)
                            found.append((known.ids[k], len(known.words[k]), sum(t[2] for t in tiles),
                                          len(tiles), share))
                if rows:
                    item_ids, *numbers = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(item_ids, id_type),
                         *map(pa.array, numbers)],
                        names=["doc_id", "item_id", "item_words", "covered_words", "tiles", "coverage"])
        return picked.mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, [search(*block) for block in _blocks(items)])


def drop_contaminated(docs: DataFrame, items: DataFrame, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    for ids, texts in _blocks(items):
        docs = keep_texts(docs, lambda ids=ids, texts=texts: _is_clean(Items(ids, texts), least_coverage))
    return docs


def _is_clean(items: Items, least_coverage: float) -> Callable[[str | None], bool]:
    return lambda text: all(_coverage(items, k, tiles) < least_coverage for k, tiles in items.found_in(text))
