"""Token counts per section, with each document encoded once and whole.

Encoding sections one by one gives other tokens than the document has, because
a token may reach over a boundary.  Here the tokens' spans in the whole text are
matched with the sections' spans, and a token that crosses a boundary goes to
one section by a stated rule, so the sections' counts add up to the document's.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"
SPLITS = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RULES = ("first", "most")

# Unicode white space in runs that are too long for the tokenizer's pattern.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file, and the bytes each token stands for."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={}), lengths


def encode(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a whole text.  The pattern would overflow on a very long run
    of white space, so such a run is cut out where the pattern cuts it: all of it
    is one piece, but for its last character if a word follows."""
    tokens, start = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoder.encode_ordinary(text[start:run.start()])
        tokens += encoder._encode_single_piece(text[run.start():end])
        start = end
    return tokens + encoder.encode_ordinary(text[start:])


def allocate(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section.  ``first``: a token counts where its first byte lies;
    ``most``: where most of its bytes lie, the earlier section on a tie."""
    if not len(token_ends):
        return np.zeros(len(section_ends), np.int64)
    starts = np.concatenate([[0], token_ends[:-1]])
    home = np.searchsorted(section_ends, starts, side="right")
    if rule == "most":
        last = np.searchsorted(section_ends, token_ends - 1, side="right")
        for i in np.flatnonzero(home != last):
            edges = np.concatenate([[starts[i]], section_ends[home[i]:last[i]], [token_ends[i]]])
            home[i] += np.argmax(np.diff(edges))
    return np.bincount(home, minlength=len(section_ends))


def by_line(text: Column) -> Column:
    """A text's lines as sections, each with the line feed that ends it."""
    return F.split(F.coalesce(text, F.lit("")), "(?<=\n)")


def count_tokens(docs: DataFrame, sections: Column, ranks_path: str | None = None,
                 rule: str = "first", id_col: str = "doc_id") -> DataFrame:
    """One row per document and section: ``id_col``, ``section`` (from 0),
    ``n_bytes`` and ``n_tokens``.

    ``sections`` is an array of texts, fields or parts of one, that make up the
    document when joined; a null one is empty.  ``ranks_path`` names a tiktoken
    rank file present on every machine (by default the one in the folder
    ``TOKENIZER_DIR``).  Empty sections have no tokens; repeated rows are
    counted each on its own.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}: {rule!r}")
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    picked = docs.select(F.col(id_col), sections.alias("sections"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = load_encoder(path)
        for batch in batches:
            rows, numbers, sizes, counts = [], [], [], []
            for row, parts in enumerate(batch.column(1)):
                parts = [p or "" for p in parts.as_py() or [""]]
                n_bytes = np.array([len(p.encode()) for p in parts])
                tokens = np.array(encode(encoder, "".join(parts)), np.int64)
                rows.append(np.full(len(parts), row))
                numbers.append(np.arange(len(parts)))
                sizes.append(n_bytes)
                counts.append(allocate(lengths[tokens].cumsum(), n_bytes.cumsum(), rule))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))),
                     *[pa.array(np.concatenate(x), pa.int64()) for x in (numbers, sizes, counts)]],
                    names=[id_col, "section", "n_bytes", "n_tokens"])

    id_type = picked.schema[id_col].dataType.simpleString()
    return picked.mapInArrow(
        count, f"`{id_col}` {id_type}, section bigint, n_bytes bigint, n_tokens bigint")
