"""Merkle proofs against a tree built in one plain loop, on rows made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import merkle
from shelfwise.llm.jobs import prove_documents


def digest(text):
    return sha256(text.encode()).hexdigest()


def root_and_siblings(nodes):
    """The root of a list of nodes, and each node's siblings from the leaf up."""
    siblings, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place - place % 3:place - place % 3 + 3]
            siblings[i] += "".join(run[:place % 3] + run[place % 3 + 1:])
            at[i] = place // 3
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows):
    """``rows`` are (doc_id, text, lang, source, n_chars)."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        doc_id, text, lang, source, n_chars = row
        groups.setdefault(source, []).append((doc_id, digest("".join(map(field, (doc_id, source, lang, n_chars, text))))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: root_and_siblings([leaf for _, leaf in groups[s]]) for s in order}
    root, above = root_and_siblings([trees[s][0] for s in order])
    return {doc_id: (leaf, trees[s][0], root, digest(trees[s][1][i] + above[k]))
            for k, s in enumerate(order) for i, (doc_id, leaf) in enumerate(groups[s])}


def rows():
    sizes = {None: 1, "": 2, "a": 3, "é": 100, "z": 9, "b": 28, "c": 10, **{f"s{i}": 1 for i in range(12)}}
    found, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            found.append(((i * 37) % 1000, [f"line {i}\nend", "no break", "", None][i % 4], ["en", None][i % 2],
                          source, [i, None][i % 3 == 0]))
    return found


@pytest.mark.parametrize("levels", [2, merkle.LEVELS])
def test_proofs_match_a_plain_loop(spark, tmp_path, monkeypatch, levels):
    """Small superblocks, so that few rows need several tiers of them."""
    monkeypatch.setattr(merkle.prove, "__defaults__", (levels,))
    table = rows()
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(table, schema).withColumn("tree", F.lit("own")).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in prove_documents(spark, str(tmp_path)).collect()}
    want = expected(table)
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in got.items()} == want
    for doc_id, text, *_ in table:
        changed = spark.range(1).select(F.crc32(F.lit(str(doc_id)))).first()[0] % 2 == 0 and "\n" in (text or "")
        assert got[doc_id].verified == (not changed)
        assert (got[doc_id].folded_root == got[doc_id].root) == (not changed)


def test_repeated_rows_null_ids_and_no_rows(spark):
    schema = "`group` string, id bigint, leaf string, presented string"
    leaves = spark.createDataFrame([("a", None, digest("x"), digest("x")), *[("a", 1, digest("y"), digest("y"))] * 11], schema)
    got = merkle.prove(leaves, levels=1).collect()
    assert len(got) == 12 and all(r.folded_root == r.root == r.subroot for r in got)
    assert got[0].root == root_and_siblings([digest("x"), *[digest("y")] * 11])[0]
    assert merkle.prove(leaves.limit(0)).count() == 0
    assert merkle.prove(leaves.limit(1)).first().proof == []
