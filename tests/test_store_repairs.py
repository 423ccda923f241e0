"""Repairs, set-up and migration of a store, on rows made up for these tests and
worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans import catalogue, ledger, migration, repairs, reports
from shelfwise.sources import sinks
from shelfwise.sources.store import MARKET_PAYMENTS, MARKETS, SHELF_SALES, SHELVES, Store


def day(n):
    return dt.date(2025, 3, n)


def sale(i, shelf, name, count, revenue, n):
    return i, shelf, name, count, None if revenue is None else Decimal(revenue), day(n)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def test_only_late_equals_are_double_loads(spark):
    sales = spark.createDataFrame([
        sale(1, 1, "pin", 1, "5.00", 1), sale(2, 1, "pin", 1, "5.00", 1),  # two real sales
        sale(3, 1, "cup", None, None, 2), sale(4, 1, "pin", 1, "5.00", 3),
        sale(5, 1, "pin", 1, "5.00", 1), sale(6, 1, "cup", None, None, 2),  # loaded again
        sale(7, 1, "Pin", 1, "5.00", 1), sale(8, 1, "pin", 2, "5.00", 1),  # late, but without an equal
        sale(9, 1, "pin", 1, "5.00", 3),  # the latest day may go on
        sale(10, 2, "pin", 1, "5.00", 1), sale(11, 1, "pin", 1, "5.00", 1),  # again, for the third time
    ], SHELF_SALES)
    got = sorted((r.id, r.kept_id) for r in repairs.double_loads(sales.repartition(3)).collect())
    assert got == [(5, 1), (6, 3), (11, 1)]


def test_double_loads_are_removed_once(spark, sf001, store):
    removed = jobs.remove_double_loads(spark, sf001, store)
    sales = Store(spark, sf001).shelf_sales
    live = sinks.store_sales(spark, store, base=sales)
    assert removed.count() > 0 and live.exceptAll(sales).count() == 0
    assert live.count() == sales.count() - removed.count()
    assert spark.read.parquet(f"{store}/removed_sales").count() == removed.count()
    assert jobs.remove_double_loads(spark, sf001, store, "again").count() == 0
    assert sinks.store_sales(spark, store, base=sales).count() == live.count()


def test_the_latest_document_of_a_day_counts(spark):
    def line(source, doc, name, revenue, n):
        return source, doc, 1, 7, name, 1, Decimal(revenue), day(n)

    lines = spark.createDataFrame([
        line("mail", 9, "a", "1.00", 1), line("mail", 12, "b", "2.00", 1), line("mail", 12, "b", "2.00", 1),
        line("mail", 12, "a", "1.00", 2), line("page", 1, "c", "3.00", 2), line("page", 2, "d", "4.00", 2),
        line("page", 5, "e", "5.00", 3)],
        "source string, doc_id bigint, pos int, shelf_id bigint, name string, count bigint, revenue decimal(18,2), date date")
    fetched = {1: 20, 2: 10, 5: 10}
    docs = spark.createDataFrame(
        [(s, d, 7, dt.datetime(2025, 4, fetched[d]) if s == "page" else None)
         for s, d in (("mail", 9), ("mail", 12), ("page", 1), ("page", 2), ("page", 5))],
        "source string, doc_id bigint, shelf_id bigint, ord_ts timestamp_ntz")
    latest = repairs.latest_lines(lines, docs)
    assert sorted((r.doc_id, r.name) for r in latest.collect()) == [(1, "c"), (5, "e"), (12, "b"), (12, "b")]
    stored = spark.createDataFrame([sale(1, 7, "b", 1, "2.00", 1), sale(2, 7, "c", 1, "3.00", 2),
                                    sale(3, 7, "x", 1, None, 9), sale(4, 8, "b", 1, "2.00", 1)], SHELF_SALES)
    got = {r.date.day: tuple(r)[4:] for r in repairs.compare_days(latest, stored).collect()}
    assert got == {1: (1, 2, Decimal("2.00"), Decimal("4.00"), True), 2: (1, 1, Decimal("3.00"), Decimal("3.00"), False),
                   3: (0, 1, None, Decimal("5.00"), True)}


def test_restating_days_leaves_other_lines_alone(spark, tiny, store):
    sales = Store(spark, tiny).shelf_sales
    days = jobs.restate_shop_days(spark, tiny, store)
    changed = days.where("changed").select("shelf_id", "date")
    live = sinks.store_sales(spark, store, base=sales).cache()
    assert 0 < changed.count() and live.select("id").distinct().count() == live.count()
    others = sales.join(changed, ["shelf_id", "date"], "left_anti").select(*live.columns)
    assert others.exceptAll(live).count() == 0
    new = live.join(changed, ["shelf_id", "date"], "left_semi")
    assert new.count() == days.where("changed").agg(F.sum("new_lines")).first()[0] == live.count() - others.count()
    assert new.agg(F.min("id")).first()[0] > sales.agg(F.max("id")).first()[0]
    again = jobs.restate_shop_days(spark, tiny, store, "again")
    assert again.where("changed").count() == 0 and again.count() == days.count()
    assert sinks.store_sales(spark, store, base=sales).exceptAll(live).count() == 0


def test_product_spellings(spark):
    names = ["Ёлка", "ёлка", "ёлка", "ЕЛКА", " елка ", "Ёлка  большая", "ёлка большая", None]
    sales = spark.createDataFrame([sale(i, i % 2, n, i or None, "1.50" if i else None, 1) for i, n in enumerate(names)],
                                  SHELF_SALES)
    got = {r.name: (r.product_name, r.num_lines, r.product_units, r.product_revenue)
           for r in catalogue.product_catalogue(sales).collect()}
    tree, big = ("ёлка", 10, Decimal("6.00")), ("Ёлка  большая", 11, Decimal("3.00"))
    assert got == {n: (p[0], 1 + (n == "ёлка"), *p[1:]) for n, p in (
        *((n, tree) for n in ("Ёлка", "ёлка", "ЕЛКА", " елка ")),
        *((n, big) for n in ("Ёлка  большая", "ёлка большая")))} | {None: (None, 1, 7, Decimal("1.50"))}


def test_catalogue_is_a_lookup_table(spark, tiny, store):
    for _ in range(2):
        names = jobs.product_catalogue(spark, tiny, store)
    assert names.agg(F.sum("num_lines")).first()[0] == Store(spark, tiny).shelf_sales.count()
    assert spark.read.parquet(f"{store}/product_catalogue").count() == names.count()


def fair(i, start, end):
    return i, f"code{i}", "fair", start, end, None


def payment(i, market, date, time, revenue=10, sender="7"):
    return i, market, date, time, revenue, "True", sender, "None"


def test_migrated_or_left_out(spark, store):
    shelves = spark.createDataFrame([(1, "One", None, None)], SHELVES)
    sales = spark.createDataFrame([sale(1, 1, "a", None, None, 1), sale(2, 5, "a", 1, "1.00", 1)], SHELF_SALES)
    fairs = spark.createDataFrame([fair(1, "2025-03-01 10:00", "2025-02-01 10:00"), fair(2, "soon", "2025-03-01 10:00")],
                                  MARKETS)
    payments = spark.createDataFrame([
        payment(1, 1, "2025-03-01", "10:00:00"), payment(2, 2, "2025-03-01", "10:00:00"),
        payment(3, 2, "2025-03-41", "10:00:00"), payment(4, None, "2025-03-01", "10:00:00")], MARKET_PAYMENTS)
    for _ in range(2):
        out = migration.migrate(migration.judge_rows(shelves, sales, fairs, payments), store)
    assert sorted(map(tuple, out.collect())) == [
        ("market_payments", 2, "unknown_parent"), ("market_payments", 3, "bad_date"),
        ("market_payments", 4, "unknown_parent"), ("markets", 2, "bad_date"), ("shelf_sales", 2, "unknown_parent")]
    kept = {n: [r[0] for r in spark.read.parquet(f"{store}/{n}.parquet").collect()] for n in sinks.STORE_TABLES}
    assert kept == {"shelves": [1], "shelf_sales": [1], "markets": [1], "market_payments": [1]}
    assert spark.read.parquet(f"{store}/market_payments.parquet").first().ts == dt.datetime(2025, 3, 1, 10)
    left = spark.read.parquet(f"{store}/quarantine/markets.parquet").first()
    assert (left.start_date, left.reason) == ("soon", "bad_date")


def test_income_of_shops_and_fairs(spark):
    sales = spark.createDataFrame([
        (1, 1, "a", 1, Decimal("10.00"), dt.date(2025, 1, 31)), (2, 9, "a", 1, None, dt.date(2025, 1, 1)),
        (3, 1, "a", 1, Decimal("0.01"), dt.date(2025, 2, 1)), (4, 1, "a", 1, Decimal("7.00"), dt.date(2024, 12, 31))],
        SHELF_SALES)
    payments = spark.createDataFrame([
        payment(1, 1, "2025-02-03", "x", 5), payment(2, 99, "2025-03-03", "x", 6), payment(3, 1, "2025-02-30", "x", 50),
        payment(4, 1, "2024-02-03", "x", 50)], MARKET_PAYMENTS)
    got = [(r[0], *(None if v is None else str(v) for v in r[1:])) for r in
           reports.income_statement(sales, payments, 2025).collect()]
    assert got == [("2025-01", "10.00", "0.00", "10.00"), ("2025-02", "0.01", "5.00", "5.01"),
                   ("2025-03", "0.00", "6.00", "6.00"),
                   ("average", "5.00", "5.50", "7.00")]  # 5.005 is rounded half-even
    assert reports.income_statement(sales, payments, 2020).count() == 0


def test_own_voids_reach_stored_payments(spark):
    at = dt.datetime(2025, 3, 1, 12)
    messages = spark.createDataFrame(
        [(seq, chat, at, "void", asked, None, at) for seq, chat, asked in
         ((50, 7, 1), (40, 7, 1), (41, 8, 2), (42, 7, 3), (43, 7, 4), (44, 7, 99))]
        + [(45, 7, at, "void", 5, None, dt.datetime(2025, 3, 1, 11)), (46, 7, at, "sale", None, None, None)],
        "seq bigint, chat_id bigint, ts timestamp_ntz, kind string, void_id bigint, open_ts timestamp_ntz, "
        "close_ts timestamp_ntz")
    payments = spark.createDataFrame([
        payment(1, 1, "2025-03-01", "11:59:00", sender=" 7 "), payment(2, 1, "2025-03-01", "11:00:00"),
        payment(3, 2, "2025-03-01", "12:00:01"), payment(4, 2, "?", "11:00:00"),
        payment(5, 2, "2025-03-01", "11:00:00")], MARKET_PAYMENTS)
    assert [(r.id, r.void_seq) for r in ledger.stored_voids(messages, payments).collect()] == [(1, 40)]


def test_voided_payments_leave_the_store_once(spark, sf001, store):
    removed = jobs.apply_voids(spark, sf001, store)
    payments = Store(spark, sf001).market_payments
    live = sinks.store_market_payments(spark, store, base=payments)
    assert live.count() == payments.count() - removed.count()
    for r in removed.limit(5).collect():
        left = live.where(F.col("market_id") == r.market_id).agg(F.sum("revenue")).first()[0]
        assert (None if r.market_total is None else int(r.market_total)) == left
    assert jobs.apply_voids(spark, sf001, store, "again").count() == 0


def test_a_store_from_nothing(spark, tiny, store):
    first = sorted(map(tuple, jobs.build_store(spark, tiny, store).collect()), key=str)
    assert sorted(map(tuple, jobs.build_store(spark, tiny, store).collect()), key=str) == first
    s = Store(spark, tiny)
    payments = ledger.ledger_payments(s.chat_messages, s.chat_admins, s.markets)
    assert sum(r[2] for r in first if r[0] == "market_payments") == payments.count() > 0
    assert sum(r[2] for r in first if r[0] == "shelf_sales") == sinks.store_sales(spark, store).count() > 0
    for table in (*[f"{t}.parquet" for t in sinks.STORE_TABLES], "markets_loads", "payment_voids", "shelf_cursors",
                  "ingest_rejects", "chat_rejects", "registration_rejects"):
        spark.read.parquet(f"{store}/{table}")


def test_a_rerun_without_rows_removes_its_first_attempt(spark, store):
    lines = spark.createDataFrame(
        [("mail", 9, 1, 1, "a", 1, Decimal("2.00"), day(2))],
        "source string, doc_id bigint, pos int, shelf_id bigint, name string, count bigint, revenue decimal(18,2), date date")
    sinks.append_sale_lines(spark, store, lines, "one")
    assert sinks.load_cursors(spark, store).first().last_date == day(2)
    sinks.append_sale_lines(spark, store, lines.limit(0), "one")
    assert sinks.store_sales(spark, store).count() == 0 and sinks.load_cursors(spark, store).count() == 0
    with pytest.raises(ValueError, match="load id"):
        sinks.append_sale_lines(spark, store, lines, "../one")


def test_every_feed_has_one_staging_folder(spark, store):
    lines = spark.createDataFrame([("daily", 1, "a", 1, Decimal("2.00"), day(2)), ("portal", 2, "b", 1, None, day(2))],
                                  "feed string, shelf_id bigint, name string, count bigint, revenue decimal(18,2), date date")
    sinks.write_staging(lines, store, ("daily", "portal"))
    sinks.write_staging(lines.where("feed = 'portal'"), store, ("daily", "portal"))
    assert [r.feed for r in sinks.read_staging(spark, store).collect()] == ["portal"]
