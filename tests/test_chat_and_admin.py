"""Seller typing rules, registrations, approximate best sellers and store writes."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise.plans import admin, reports
from shelfwise.sources import sinks
from shelfwise.sources.store import CHAT_MESSAGES, SHELF_SALES, SHELVES, Store

TS = dt.datetime(2025, 7, 20, 12, 0)

# Amount texts as sellers type them (н/Н is the Cyrillic cash mark).
SALE_CASES = [
    ("150", "sale", 150, False), ("150н", "sale", 150, True), ("100 200", "sale", 300, False),
    ("150 300н", "sale", 450, True), ("-4", "void", None, None), ("Н 150", "sale", 150, True),
    ("1н5", "sale", 15, True), ("1 500", "sale", 501, False), ("0", "sale", 0, False),
    ("н", "bad_token", None, None), ("1.5", "bad_token", None, None),
    ("- 4", "bad_token", None, None), ("150h", "bad_token", None, None),
    ("100 -20", "bad_void", None, None), ("-4н", "bad_void", None, None),
    ("-4 -5", "bad_void", None, None), ("  50\t1750 ", "sale", 1800, False),
    ("900 850", "sale", 1750, False), ("2100_000", "bad_token", None, None),
    ("٣٠٠", "bad_token", None, None), ("9999999999999999999999", "bad_token", None, None),
    ("", "bad_token", None, None), ("+5", "sale", 5, False),
    ("9223372036854775807 1 -1", "bad_void", None, None),
    ("9223372036854775807 +1", "bad_token", None, None),
    ("-9223372036854775808", "bad_void", None, None), (None, "bad_token", None, None),
    ("-007", "void", None, None),
]


def _messages(spark, texts):
    return spark.createDataFrame([(i + 1, TS, 7, None, t) for i, t in enumerate(texts)],
                                 CHAT_MESSAGES)


@pytest.mark.parametrize("eps", [0.001, 0.05])
def test_approx_top_products_bound(spark, sf001, eps):
    sales = Store(spark, sf001).shelf_sales.repartition(6)
    k = 5
    exact = {r.product_name: r.total_sales for r in
             reports.top_products(sales, k=10_000).collect()}
    u = sales.agg(F.sum(F.abs("count"))).first()[0]
    got = admin.approx_top_products(sales, k=k, eps=eps).collect()
    assert len(got) == min(k, len(exact))
    for r in got:
        assert abs(r.total_sales - (exact[r.product_name] or 0)) <= eps * u
    kth = sorted((v or 0 for v in exact.values()), reverse=True)[k - 1]
    names = {r.product_name for r in got}
    for name, total in exact.items():
        if (total or 0) > kth + 2 * eps * u:
            assert name in names


def test_init_tables_is_idempotent(spark, tmp_path):
    store = str(tmp_path / "store")
    seeds = spark.createDataFrame([(1, "One"), (2, "Two"), (1, "Other name")],
                                  "shelf_id bigint, name string")
    first = sorted(map(tuple, sinks.init_tables(spark, store, seeds).collect()))
    again = sorted(map(tuple, sinks.init_tables(spark, store, seeds).collect()))
    assert first == again and [r[0] for r in first] == [1, 2]
    more = spark.createDataFrame([(2, "Renamed"), (3, "Three")], "shelf_id bigint, name string")
    after = sorted(map(tuple, sinks.init_tables(spark, store, more).collect()))
    assert after == [(1, first[0][1]), (2, "Two"), (3, "Three")]
    assert spark.read.parquet(f"{store}/market_payments.parquet").count() == 0


def test_load_replay_appends_once(spark, tmp_path):
    store = str(tmp_path / "store")
    base = spark.createDataFrame([(5, 1, "a", 1, Decimal("1.00"), dt.date(2025, 1, 1))],
                                 SHELF_SALES)
    base.write.parquet(f"{store}/shelf_sales.parquet")
    lines = spark.createDataFrame(
        [("mail", 9, p, 1, f"n{p}", 1, Decimal("2.00"), dt.date(2025, 1, 2)) for p in range(4)],
        "source string, doc_id bigint, pos int, shelf_id bigint, name string, count bigint, "
        "revenue decimal(18,2), date date")
    sinks.append_sale_lines(spark, store, lines, "load-1")
    sinks.append_sale_lines(spark, store, lines, "load-1")
    rows = sinks.store_sales(spark, store).orderBy("id").collect()
    assert [r.id for r in rows] == [5, 6, 7, 8, 9]
    assert spark.createDataFrame([], SHELVES).count() == 0


def test_market_and_payment_loads_append_once(spark, tmp_path):
    store = str(tmp_path / "store")
    seeds = spark.createDataFrame([(1, "One")], "shelf_id bigint, name string")
    sinks.init_tables(spark, store, seeds)
    # Made-up fair and payments for the test.
    fair = spark.createDataFrame(
        [(7, "abcdef0123", "Winter fair", "2025-12-01 10:00", "2025-12-02 18:00", "hall"),
         (8, "0123abcdef", "Spring fair", "2026-03-01 10:00", "2026-03-01 18:00", None)],
        "market_id bigint, hash string, name string, start_date string, end_date string, "
        "location string")
    sinks.append_markets(spark, store, fair, "reg-1")
    got = sinks.append_markets(spark, store, fair, "reg-1")
    assert sorted(r.market_id for r in got.collect()) == [7, 8]
    payments = spark.createDataFrame(
        [(101, 7, "2025-12-01", "10:05:00", 300, "True", "42", "seller"),
         (102, 7, "2025-12-01", "10:06:00", 150, "False", "42", "None")],
        "id bigint, market_id bigint, date string, time string, revenue bigint, cash string, "
        "sender_id string, sender_name string")
    sinks.append_market_payments(spark, store, payments, "chat-1")
    sinks.append_market_payments(spark, store, payments.limit(1), "chat-1")
    sinks.append_market_payments(spark, store, payments.where(F.col("id") == 102), "chat-2")
    rows = sinks.store_market_payments(spark, store).orderBy("id").collect()
    assert [(r.id, r.revenue) for r in rows] == [(101, 300), (102, 150)]


# Made-up registration texts for the test, with odd spacing, bad fields and gaps.
REGISTRATION_TEXTS = [
    "Winter Fair, 2025-12-01-10:00, 2025-12-02-18:00, Hall B,  north ",
    "fair, 2025-7-2-9:05, 2025-07-03-19:00", "fair, 2025-13-01-10:00, 2025-12-02-18:00",
    "fair, 2025-12-01-10:00", "fair, 2025-12-01-10:00, 2025-02-30-18:00", ", , ,",
    "fair, 2025-12-01 10:00, 2025-12-02-18:00", "fair,2025-12-01-10:00,2025-11-01-09:00,,",
    "FAIR, 0002025-01-01-00:00, 2025-01-01-23:59, a,b,c", None, "",
]
