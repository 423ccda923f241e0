"""Jobs that write: what they add to a store, and that a rerun adds nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.sources import sinks
from shelfwise.sources.store import Store


@pytest.fixture
def store():
    return tempfile.mkdtemp(prefix="shelfwise-store-")


@pytest.mark.parametrize("job", [jobs.ingest_shelf_reports, jobs.backfill_shelf_reports])
def test_a_second_load_of_the_same_reports_adds_nothing(spark, tiny, store, job):
    first = job(spark, tiny, store, "first").count()
    assert first > 0 and job(spark, tiny, store, "second").count() == 0
    added = sinks.store_sales(spark, store)
    top = Store(spark, tiny).shelf_sales.agg(F.max("id")).first()[0]
    assert added.count() == added.select("id").distinct().count() == first
    assert added.agg(F.min("id")).first()[0] > top


def test_staged_lines_are_appended_once(spark, tiny, store):
    for _ in range(2):
        staged = jobs.stage_and_load_sale_lines(spark, tiny, store).count()
    assert sinks.store_sales(spark, store).select("id").distinct().count() == staged


def test_chat_payments_voids_and_refusals_are_stored(spark, tiny, store):
    for _ in range(2):
        rows = jobs.market_ledger(spark, tiny, store)
    by_outcome = {r.outcome: r["count"] for r in rows.groupBy("outcome").count().collect()}
    recorded, voided = by_outcome.pop("recorded"), by_outcome.pop("voided")
    assert spark.read.parquet(f"{store}/market_payments_loads").count() == recorded
    assert spark.read.parquet(f"{store}/payment_voids").count() == voided > 0
    assert sinks.store_market_payments(spark, store).count() == recorded - voided
    assert spark.read.parquet(f"{store}/chat_rejects").count() == sum(by_outcome.values())


def test_registered_fairs_are_stored_once(spark, sf001, store):
    for _ in range(2):
        fairs = jobs.register_markets(spark, sf001, store)
    assert sinks.store_markets(spark, store).count() == fairs.count() > 0


def test_store_tables_are_created_once(spark, tiny, store):
    first = jobs.init_tables(spark, tiny, store).collect()
    assert sorted(jobs.init_tables(spark, tiny, store).collect()) == sorted(first)
    for name in sinks.STORE_TABLES:
        spark.read.parquet(f"{store}/{name}.parquet")
