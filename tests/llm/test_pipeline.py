"""The corpus pipeline on a small corpus made up for the test, with odd rows."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    texts = [words(rng, 60) for _ in range(240)]
    insults = ["grumblehead", "snotwit", "dunderclod"]
    toxic = set(range(0, 240, 6))
    for i in toxic:
        texts[i] += " " + " ".join(rng.choice(insults) + " " + words(rng, 2) for _ in range(8))
    texts[11], texts[13] = texts[7], texts[7] + " end"
    item = words(rng, 40, "xyzuvw")
    texts[17] = f"{words(rng, 30)} {item} {words(rng, 30)}"
    rows = [(i, t, ["en", "de"][i % 2], f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(900, None, None, None, None), (901, "", "en", "s1", 0), (1, *rows[1][1:]), (None, words(rng, 60), "en", "s1", 1)]

    def write(name, table, schema):
        spark.createDataFrame(table, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    write("documents", rows, SCHEMA)
    write("labels", [(i, 1, int(i in toxic)) for i in range(200)], "doc_id bigint, quality int, toxic int")
    write("benchmark", [(1, item), (2, None)], "item_id bigint, text string")

    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert not ids["toxicity"] & toxic and len(ids["toxicity"] & set(range(240))) == 200
    assert len(ids["near duplicates"] & {7, 11, 13}) == 1
    assert ids["near duplicates"] - ids["benchmark passages"] == {17}

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.where("shard is null").count() == 0
    assert {r.doc_id for r in result.collect()} <= ids["benchmark passages"]

    empty = tmp_path / "empty"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tmp_path}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
