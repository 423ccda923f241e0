"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule; a policy is a named set of rules, so applying a
new policy version, or asking what a policy would keep without one of its
rules, is arithmetic on the stored bits and never reads a text again.

A word is a maximal run of characters other than the ASCII white space
characters.  A null text has no words; it and an empty text fail
``too_few_words``.  Repeated rows are judged each on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"



def rules() -> dict[str, Column]:
    """Rule name to its failure condition over the measurements.  A rule's bit is
    its place here: append new rules, never reorder."""
    c = F.col
    return {
        "too_few_words": c("n_words") < 50,
        "repetitive": 100 * c("n_repeat_words") > 50 * c("n_words"),
        "symbol_heavy": 10 * c("n_symbols") > 3 * c("n_words"),
        "shouting": 2 * c("n_capitals") > c("word_chars"),
        "long_words": c("word_chars") > 20 * c("n_words"),
        "repeated_lines": 2 * c("n_dup_lines") > c("n_lines"),
    }


POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repetitive"),
    "v1": ("too_few_words", "repetitive", "symbol_heavy", "shouting", "long_words",
           "repeated_lines"),
}


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed only once per row."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space."""
    for character in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that the text has twice or more.

    Each window becomes one number, the upper half of its hash above its place,
    so sorting puts equal windows side by side.  Only neighbours with equal
    halves are then compared by their whole 64-bit hashes, and the cost stays
    n log n for any text.
    """
    place = (1 << 31) - 1

    def hash_at(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def suspects(keys: Column) -> Column:
        pairs = F.zip_with(keys, F.slice(keys, F.lit(2), F.greatest(F.size(keys), F.lit(1))),
                           lambda a, b: F.when(b - a <= place, F.array(a, b)))
        return F.transform(F.array_distinct(F.flatten(F.array_compact(pairs))),
                           lambda key: key.bitwiseAND(F.lit(place)).cast("int"))

    def covered(windows: Column) -> Column:
        repeated = F.filter(windows, lambda w, i: (
            (F.get(windows, i - 1)["hash"] == w["hash"])
            | (F.get(windows, i + 1)["hash"] == w["hash"])))
        empty = F.struct(F.lit(0).alias("covered"), F.lit(-3).alias("last"))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda w: w["start"])), empty,
            lambda a, s: F.struct((a["covered"] + F.least(s - a["last"], F.lit(3))).alias("covered"),
                                  s.alias("last")),
            lambda a: a["covered"])

    heads = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    keys = F.sort_array(F.transform(heads, lambda _, i: F.shiftrightunsigned(hash_at(i), 1)
                                    .bitwiseAND(F.lit(~place)).bitwiseOR(i.cast("bigint"))))
    return _with(keys, lambda k: _with(F.sort_array(F.transform(suspects(k), lambda i: F.struct(
        hash_at(i).alias("hash"), i.alias("start")))), covered))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the measurements the rules use, all bigint."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    measured = docs.select(
        F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        F.col(id_col),
        _with(words_of(text), lambda words: F.struct(
            F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"))).alias("in_words"),
        _with(lines, lambda kept: F.struct(
            F.size(kept).alias("n_lines"),
            (F.size(kept) - F.size(F.array_distinct(kept))).alias("n_dup_lines"))).alias("in_lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"))
    names = ("in_words.n_words", "in_words.word_chars", "n_symbols", "in_lines.n_dup_lines",
             "in_words.n_repeat_words", "in_lines.n_lines", "n_capitals")
    return measured.select(id_col, *[
        F.col(n).cast("bigint").alias(n.split(".")[-1]) for n in names])


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its measurements and ``failed_bits``, where bit i
    is set if the i-th rule of :func:`rules` failed."""
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
            for i, failed in enumerate(rules().values())]
    return measure(docs, id_col, text_col).withColumn(
        "failed_bits", reduce(lambda a, b: a.bitwiseOR(b), bits))


def policy_mask(rule_names: Sequence[str]) -> int:
    order = list(rules())
    return sum(1 << order.index(name) for name in set(rule_names))


def fails(policy: str, policies: Mapping[str, Sequence[str]] = POLICIES) -> Column:
    """True for ledger rows that break a rule of ``policy``."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy_mask(policies[policy]))) != 0


def ablate(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """Per policy and rule: documents the policy keeps (``kept``), documents
    that fail the rule (``failed``), and documents it would keep besides if the
    rule were dropped (``failed_alone``).  An empty ledger gives no rows.

    The ledger is first counted by its bits, so what is left to compare with
    every rule is at most one row per combination of failures.
    """
    cases = F.array(*[
        F.struct(F.lit(policy).alias("policy"), F.lit(policy_mask(names)).cast("bigint").alias("mask"),
                 F.lit(name).alias("rule"), F.lit(policy_mask([name])).cast("bigint").alias("bit"))
        for policy, names in policies.items() for name in names])
    bits, n = F.col("failed_bits"), F.col("n")
    broken = bits.bitwiseAND(F.col("mask"))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    return (ledger.groupBy("failed_bits").agg(F.count(F.lit(1)).alias("n"))
            .select("*", F.inline(cases)).groupBy("policy", "rule").agg(
                total(broken == 0).alias("kept"),
                total(bits.bitwiseAND(F.col("bit")) != 0).alias("failed"),
                total(broken == F.col("bit")).alias("failed_alone")))
