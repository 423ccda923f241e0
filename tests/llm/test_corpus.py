"""The corpus operators on small texts made up for these tests, checked against
plain loops over all rows."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (
    decontaminate,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
    urls,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, hash bigint"
WORD = re.compile("[^\x20\x09-\x0D]+")


def prose(rng, n):
    return " ".join(rng.choice("ab cd efg hij kl mno pqr st uvw xyz".split()) + str(rng.randrange(300))
                    for _ in range(n))


def texts():
    """Prose, copies, near copies, shared passages, nulls, an empty and a long text."""
    rng = random.Random(3)
    base = [prose(rng, n) for n in (3, 12, 13, 80, 120, 400, 6000)]
    edited = base[4].split()
    edited[50] = "edited"
    passage = prose(rng, 20)
    mixed = [prose(rng, 30) + "\n" + passage + "\t" + prose(rng, 10) for _ in range(6)]
    return [*base, base[3], base[4], " ".join(edited), *mixed, "", None, "a a a a a a\nb\nb\n \n",
            base[3] + "  x"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 4}", "own", i) for i, t in enumerate(texts())]
    rows += [rows[3], (None, "no id at all", None, None, None, None), (5, "another text, same id", "en", "s1", "", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_quality_measures_match_a_plain_loop(docs):
    def expected(text):
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)

    short = docs.where("text is null or length(text) < 5000")
    got = quality.quality_ledger(short).select("n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got)) == sorted(expected(r.text) for r in short.collect())


def test_ablation_counts_what_each_rule_decides(docs):
    ledger = quality.quality_ledger(docs)
    found = {(r.policy, r.rule): r for r in quality.ablate(ledger).collect()}
    base = ledger.withColumn("few", F.col("n_words") < 50).withColumn(
        "same", 100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    row = found["base", "too_few_words"]
    assert row.kept == base.where("not few and not same").count()
    assert row.failed == base.where("few").count()
    assert row.failed_alone == base.where("few and not same").count()


def test_url_rules_the_longest_fitting_one_decides(spark):
    cases = {
        "http://a.EXAMPLE.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12?x": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://x.com/de/a#b": ("x.com", "/de/a", "com/de/", "block"),
        "https://x.com?u=/de/": ("x.com", "", None, "allow"),
        "org/es": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(cases)], "page_id int, url string, rule string")
    got = urls.filter_urls(pages).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == list(cases.values())
    assert urls.filter_urls(pages.limit(0)).count() == 0


@pytest.mark.parametrize("most", [substring_dedup.GROUP_PASSAGES, 3, 1])
def test_passages_are_removed_as_by_a_plain_loop(docs, most):
    rows = [(r.doc_id, WORD.findall(r.text or "")) for r in docs.collect()]
    first = {}
    for doc_id, words in rows:
        for i in range(len(words) - 12):
            if doc_id is not None:
                key = tuple(words[i:i + 13])
                first[key] = min(first.get(key, doc_id), doc_id)
    expected = []
    for doc_id, words in rows:
        gone = {j for i in range(len(words) - 12) if doc_id is not None
                and first[tuple(words[i:i + 13])] < doc_id for j in range(i, i + 13)}
        expected.append((str(doc_id), len(words), len(gone),
                         " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [(str(r.doc_id), r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeats(docs, most).collect()]
    assert sorted(got) == sorted(expected)
    assert substring_dedup.remove_repeats(docs.limit(0), most).count() == 0


def test_near_duplicate_links_match_all_pairs(docs):
    rows = docs.collect()
    sets = [set(near_duplicates.shingles((r.text or "").encode()).tolist()) for r in rows]
    links = [sum(1 for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b))
             for i, a in enumerate(sets)]
    got = near_duplicates.link_near_duplicates(docs)
    assert sorted((str(r.doc_id), r.n_links) for r in got.collect()) == sorted(
        (str(r.doc_id), n) for r, n in zip(rows, links, strict=True))
    classes = {r.doc_id: r.class_id for r in got.where("doc_id in (4, 8, 9, 6)").collect()}
    assert classes == {4: 4, 8: 4, 9: 4, 6: 6}
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id in (3, 7)").count() == 1


def test_tiling_finds_a_reordered_passage(spark, docs):
    parts = [prose(random.Random(i), 9) for i in (11, 12, 13)]
    items = spark.createDataFrame([(1, " ".join(parts)), (2, None), (3, "too short")], "item_id int, text string")
    moved = spark.createDataFrame(
        [(100, f"{prose(random.Random(1), 40)} {parts[2].upper()}, {parts[0]} and {parts[1]}!")],
        "doc_id bigint, text string")
    got = decontaminate.find_passages(docs.select("doc_id", "text").union(moved), items).collect()
    assert [(r.doc_id, r.item_id, r.covered_words, r.tiles) for r in got] == [(100, 1, 27, 3)]
    assert decontaminate.drop_contaminated(moved, items).count() == 0
    assert decontaminate.drop_contaminated(docs, items).count() == docs.count()


def test_segments_are_the_maximal_ones():
    scores = np.array([4.0, -5.0, 3.0, -3.0, 1.0, 2.0, -2.0, 2.0, -2.0, 1.0, 5.0])
    got = toxicity.segments(np.arange(len(scores)), scores, -1.0)
    assert got == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]  # the example of Ruzzo and Tompa


def test_segments_match_the_definition():
    """The best segment, then the best ones left and right of it, and so on."""
    def split(start, end):
        sums = {(a, b): sum(scores[a:b]) for a in range(start, end) for b in range(a + 1, end + 1)}
        best = max(sums.values(), default=0)
        if best <= 0:
            return []
        a, b = min((s for s in sums if sums[s] == best), key=lambda s: s[1] - s[0])
        return [*split(start, a), (a, b, best), *split(b, end)]

    rng = random.Random(9)
    for n in [*range(8), *[30] * 40]:
        scores = [rng.choice([-1, rng.randrange(-40, 30) + 2 ** -(i + 5)]) for i in range(n)]
        own = [i for i in range(n) if scores[i] != -1]
        got = toxicity.segments(np.array(own, int), np.array([scores[i] for i in own], float), -1.0)
        assert got == split(0, n)


def test_toxicity_on_texts_held_out(spark):
    rng = random.Random(5)  # the insults are made up for this test

    def words(n):
        return " ".join("".join(rng.choices("abcdefgh", k=3)) for _ in range(n))

    rows = [(i, " ".join([words(40), *(rng.choice(["grumblehead", "snotwit"]) + " " + words(3)
                                       for _ in range(3 * (i % 5 == 0)))]), int(i % 5 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(table, table.where("doc_id < 200"))
    got = toxicity.score_documents(table.where("doc_id >= 200"), model).join(table, "doc_id")
    assert got.where("(score >= 0.5) != (toxic = 1)").count() == 0
    empty = spark.createDataFrame([(1, None), (None, "")], "doc_id bigint, text string")
    assert [r.score for r in toxicity.score_documents(empty, model).collect()] == [0.0, 0.0]


@pytest.fixture(scope="module")
def encoder():
    return token_counts.load_encoder(f"{os.environ['TOKENIZER_DIR']}/{token_counts.RANKS}")[0]


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_tokens_of_every_line_match_a_plain_loop(docs, encoder, rule):
    expected = []
    for r in docs.collect():
        lines = [x.encode() for x in re.split("(?<=\n)", r.text or "")]
        home = [i for i, line in enumerate(lines) for _ in line]
        counts, at = [0] * len(lines), 0
        for token in encoder.encode_ordinary(r.text or ""):
            size = len(encoder.decode_single_token_bytes(token))
            over = home[at:at + size]
            counts[over[0] if rule == "first" else max(sorted(set(over)), key=over.count)] += 1
            at += size
        expected += [(str(r.doc_id), i, len(line), n) for i, (line, n) in enumerate(zip(lines, counts, strict=True))]
    got = token_counts.count_tokens(docs, token_counts.by_line(F.col("text")), rule=rule)
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == sorted(expected)


def test_very_long_blanks_are_counted(spark, encoder):
    for text in ("a" + " " * 1500 + "b", "\n" * 1001, "x " + "\t \n" * 700 + " y" + "\u3000" * 1200 + "\n", " " * 1200 + "\x1f"):
        assert token_counts.encode(encoder, text) == encoder.encode_ordinary(text)
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b"), (2, "\n" * 1_000_000)], "doc_id int, text string")
    got = token_counts.count_tokens(docs, F.array("text")).orderBy("doc_id").collect()
    assert [r.n_bytes for r in got] == [1_000_002, 1_000_000] and min(r.n_tokens for r in got) > 100


def test_shards_fit_and_hold_every_row(spark, docs):
    equal = spark.createDataFrame([(7, "x" * 100, "en", "s", "", 0)] * 50, SCHEMA)
    rows = docs.unionByName(equal)
    got = sharding.assign_shards(rows, limit_bytes=1000)
    assert got.drop("shard").exceptAll(rows).count() == 0 and got.count() == rows.count()
    sizes = got.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("text").alias("n"))
    assert sizes.where("bytes > 1000 and n > 1").count() == 0
    assert sharding.assign_shards(rows.limit(0)).count() == 0


def test_lines_of_a_site_go_as_by_a_plain_loop(spark):
    rng = random.Random(6)
    hosts = ["big.org"] * 60 + ["small.org"] * 4 + ["two.org"] * 2 + ["one.org", None, None]
    rows = []
    for i, host in enumerate(hosts):
        lines = ["Menu", "\tMenu\xa0\r", " \r", f"only {i}", *rng.sample(["a", "b", "c d", "e"], rng.randrange(4)), "a" * (i % 9 == 0)]
        rows.append((i, host, "\n".join(rng.sample(lines, len(lines)))))
    rows.append((99, "big.org", None))
    split = {i: (host or "", [x.strip() for x in (text or "").split("\n") if x.strip()]) for i, host, text in rows}

    def kept(host, line):
        pages = [lines for h, lines in split.values() if h == host]
        containing = sum(line in lines for lines in pages)
        return containing < 2 or containing <= 0.2 * len(pages)

    got = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "page_id int, host string, text string").repartition(3),
                                      F.col("host"), F.col("text"))
    left = {i: [x for x in lines if kept(host, x)] for i, (host, lines) in split.items()}
    assert {r.page_id: (r.n_lines, r.n_dropped, r.text) for r in got.collect()} == {
        i: (len(lines), len(lines) - len(left[i]), "\n".join(left[i])) for i, (_, lines) in split.items()}
    assert "Menu" not in left[0] + left[61] + left[65] and "Menu" in left[66]


def test_raking_meets_every_target(spark, docs):
    cells = spark.createDataFrame(
        [(s, g, 1000 * (1 + 3 * (s == "a") + (g == "x"))) for s in "abc" for g in "xy"],
        "source string, lang string, tokens bigint")
    targets = {"source": {"a": 0.4, "b": 0.3, "c": 0.3}, "lang": {"x": 0.5, "y": 0.5}}
    kept = mixing.rake(cells, targets, share=0.4).withColumn("kept", F.col("tokens") * F.col("rate"))
    total = cells.agg(F.sum("tokens")).first()[0] * 0.4
    for dimension, wanted in targets.items():
        for r in kept.groupBy(dimension).agg(F.sum("kept").alias("kept")).collect():
            assert r.kept / total == pytest.approx(wanted[r[0]], abs=0.01)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs).count() == 0
