"""URL allow and block rules, found through their rarest token.

A rule is ``host/path``: it fits the host and all its subdomains if the URL's
path starts with the rule's path, where ``*`` stands for any characters.  The
longest fitting rule decides.  Each rule is indexed by the one of its literal
tokens (runs of ASCII letters and digits) that the fewest URLs contain; a URL's
own tokens fetch candidate rules, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: from after the first ``://`` to ``/``, ``?``, ``#`` or the end, in
    lower case (A-Z); path: from there to ``?``, ``#`` or the end.  Both are
    empty for a null URL or one without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")),
                  F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def literal_tokens(rule: str) -> list[str]:
    """Tokens that every URL fitting the rule has whole: neither cut off by the
    rule's end nor next to a ``*``."""
    return sorted({t for t in re.findall(r"(?<![0-9A-Za-z*])[0-9A-Za-z]+(?![0-9A-Za-z*]|$)", rule)})


def rule_pattern(rule: str) -> str:
    """Regular expression over host and path joined."""
    literal = "(?s:.*)".join(f"\\Q{part}\\E" for part in rule.split("*"))
    return f"^([^/]*\\.)?{literal}"


def _rule_tokens(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """The rules as rows: rule, verdict, pattern and one literal token each."""
    for rule in rules:
        if "/" not in rule or "\\E" in rule or not literal_tokens(rule):
            raise ValueError(f"a rule needs a host, a slash and a whole token: {rule!r}")
    return df.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"),
                 F.lit(rule_pattern(rule)).alias("pattern"), F.lit(token).alias("token"))
        for rule, verdict in rules.items() for token in literal_tokens(rule)])))


def filter_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, default: str = "allow",
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, the deciding ``rule``
    (null if none fits) and the ``verdict``, which is ``default`` without one.

    Repeated rows are all returned, an empty table gives no rows, and of rules
    of one length the last in text order decides.  The number of rules is the
    caller's; whether the rule index is broadcast is left to the planner.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    if not rules:
        return parsed.select("*", F.lit(None).cast("string").alias("rule"),
                             F.lit(default).alias("verdict"))
    address = F.concat("host", "path").alias("address")
    tokens = parsed.select(address, F.explode(F.array_distinct(
        F.split(F.concat("host", "path"), "[^0-9A-Za-z]+"))).alias("token")).where("token != ''")

    by_token = _rule_tokens(pages, rules)
    seen = tokens.join(by_token.select("token").distinct(), "token", "left_semi") \
        .groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    index = by_token.join(seen, "token", "left").groupBy("rule", "verdict", "pattern").agg(
        F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))

    decided = tokens.join(index, "token").where(F.regexp_like("address", F.col("pattern"))) \
        .groupBy("address").agg(F.max_by(
            F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("best"))
    return parsed.select("*", address).join(decided, "address", "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
