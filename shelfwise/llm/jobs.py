"""The corpus operators as jobs over a folder of ``<table>.parquet`` files,
with the parameters they run with in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    decontaminate,
    line_dedup,
    merkle,
    mixing,
    near_duplicates,
    quality,
    search,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
    urls,
    warc,
)
from shelfwise.llm.tables import read_table
from shelfwise.session import new_work_dir


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality ledger of all documents, with the verdicts of two policies."""
    return quality.quality_ledger(read_table(spark, tables_dir, "documents")).withColumns(
        {"base_failed": quality.fails("base"), "kept": ~quality.fails("v1")})


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URL verdict of every page."""
    return urls.filter_urls(read_table(spark, tables_dir, "pages"))


def count_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return token_counts.count_tokens(docs, token_counts.by_line(F.col("text")))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents")).select("doc_id", "shard")


def drop_page_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every page without the lines its site repeats."""
    host, _ = urls.host_and_path(F.col("url"))
    return line_dedup.drop_boilerplate(
        read_table(spark, tables_dir, "pages"), host, line_dedup.html_lines(F.col("html")))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn into the training mixture."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model of the labels not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark."""
    return decontaminate.find_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and its number of links."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates.link_near_duplicates(docs).select("doc_id", "class_id", "n_links")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A digest of every document without the passages earlier documents have."""
    return substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle proof of every document, tried on a copy of the documents in
    which half of them have lost their line feeds."""
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    copy = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    siblings = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    return merkle.prove(docs.select(
        F.col("source").alias("group"), F.col("doc_id").alias("id"),
        F.sha2(merkle.field_text(*fields, F.col("text")), 256).alias("leaf"),
        F.sha2(merkle.field_text(*fields, copy), 256).alias("presented"))).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def rank_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and list their records."""
    pages = read_table(spark, tables_dir, "pages")
    records = warc.mark_revisits(pages.select(
        F.col("page_id").alias("id"), F.col("url").alias("target_uri"), F.encode("html", "UTF-8").alias("payload")))
    chunks = warc.read_archives(warc.write_archives(records, new_work_dir(spark, "warc")))
    return chunks.where("last").select(
        F.col("record_id").try_cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").try_cast("bigint").alias("refers_to"))
