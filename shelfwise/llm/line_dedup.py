"""Dropping boilerplate lines by their frequency within a site.

For each host, the pages that contain a line are divided by the host's pages.
Menus, notices and footers stand on a large part of a site's pages and go; the
same sentence on a few pages, or on many sites once, stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RATIO = 0.2
SALTS = 8

HIDDEN = r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->"
BLANKS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
BREAKS = r"(?i)</?(title|body|nav|ul|ol|li|div|article|section|p|br|h[1-6]|table|tr|td|th|footer)\b[^>]*>"


def html_lines(html: Column) -> Column:
    """Visible text of a page, a line per block element."""
    shown = F.regexp_replace(F.regexp_replace(html, HIDDEN, ""), BREAKS, "\n")
    return F.regexp_replace(shown, "<[^>]*>", "")


def drop_boilerplate(pages: DataFrame, host: Column, text: Column, id_col: str = "page_id",
                     max_ratio: float = MAX_RATIO) -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``n_lines``, ``n_dropped`` and
    ``text`` with the kept lines, trimmed and joined by line feeds.

    A line goes if more than ``max_ratio`` of its host's pages contain it, and
    two of them at least.  White space around a line doesn't count, nor do blank
    lines.  Null hosts count as one host, null texts as pages without lines;
    repeated rows are pages of their own.  Lines are compared by 64-bit hash
    within a host.

    A host has at most (mean lines of a page) / ``max_ratio`` such lines, so
    their list per host stays small however many pages the host has.  The list
    is copied, and the host's pages are dealt to several tasks.
    """
    lines = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.trim(x, F.lit(BLANKS))),
                     lambda x: x != "")
    split = pages.select(F.col(id_col), F.coalesce(host, F.lit("")).alias("host"), lines.alias("lines"),
                         F.pmod(F.xxhash64(F.col(id_col)), F.lit(SALTS)).cast("int").alias("salt"))
    totals = split.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    counts = split.select("host", F.explode(F.array_distinct(
        F.transform("lines", lambda x: F.xxhash64(x)))).alias("line")) \
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("containing"))
    frequent = counts.join(totals, "host").where(
        (F.col("containing") > 1) & (F.col("containing") > F.col("pages") * max_ratio)) \
        .groupBy("host").agg(F.collect_list("line").alias("frequent")) \
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    kept = F.filter("lines", lambda x: ~F.array_contains(
        F.coalesce("frequent", F.array().cast("array<bigint>")), F.xxhash64(x)))
    return split.join(frequent, ["host", "salt"], "left").select(id_col, "host", "lines", kept.alias("kept")).select(
        id_col, "host", F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("bigint").alias("n_dropped"),
        F.array_join("kept", "\n").alias("text"))
