"""Report ingestion by round trip: known lines rendered as documents come back."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import ingest
from shelfwise.sources.store import PORTAL_PAGES, REPORT_MAILS, SHELF_SALES, SHELVES
from tests import report_builders as rb

NBSP = " "
SHOPS = [
    (1, "Sectioned shop", "sectioned", "sect@shop.test"),
    (2, "Daily shop", "daily", "Daily@Shop.test"),
    (3, "Portal shop", "portal", None),
]


def _mails():
    sectioned = rb.sectioned_html([
        rb.row("Orphan item", "1,000", "10,00"),
        rb.row("01.07.2025"),
        rb.row("Cat pin", "2,000", f"1{NBSP}300,50"),
        rb.row("02.07.2025"),
        rb.row("Card", "A-17", "1,000", "100,00"),
        rb.row("Card", "A-17", "1,000", "100,00"),
        rb.row("Bad amount", "x", "1,00"),
    ])
    daily = rb.daily_html("03.07.2025 0:00:00", [
        rb.daily_item("1.2. Fox keyring", ["3", "400,00", "1 200,00"], "R8C1"),
        rb.daily_item("2. Owl pin", ["1", "50,00", "50,00"], "R9C1"),
        rb.daily_item("3. Lost", ["1", "5,00", "5,00"], None),
    ])
    book = rb.xlsx_bytes([[], [], [], [], [],
                          [None, "Номенклатура", None, "Цена"],
                          [None, "Consignor: Example Ltd"],
                          [None, "04.07.2025 0:00:00"],
                          [None, "1. Cat pin", 200, 2, 400, 360],
                          [None, "2. Card", 200, 1, 200, 180],
                          [None, "3. Same", 200, 1, 200, 200],
                          [None, "Итого"],
                          [None, "4. After total", 10, 1, 10, 9]])
    return [
        (1, "inbox", dt.datetime(2025, 7, 3, 9), True,
         rb.mail_bytes("sect@shop.test", "Report", sectioned)),
        (2, "inbox", dt.datetime(2025, 7, 4, 9), True,
         rb.mail_bytes("daily@shop.test", "Report", daily, charset="windows-1251")),
        (3, "inbox", dt.datetime(2025, 7, 5, 9), None,
         rb.mail_bytes("daily@shop.test", "Report", "<p>see attachment</p>",
                       [("report.XLSX", book)])),
        (4, "inbox", dt.datetime(2025, 7, 5, 10), True,
         rb.mail_bytes("news@promo.test", "News", sectioned)),
        (5, "inbox", dt.datetime(2025, 7, 6, 9), True,
         rb.mail_bytes("sect@shop.test", "Short", rb.sectioned_html([], tables_before=8))),
        (6, "inbox", dt.datetime(2025, 7, 6, 10), False,
         rb.mail_bytes("sect@shop.test", "No html", None, [("a.pdf", b"%PDF")])),
        (7, "inbox", dt.datetime(2025, 7, 6, 11), None,
         rb.mail_bytes("sect@shop.test", "Not flagged", sectioned)),
    ]


def _pages():
    good = rb.portal_html([["1", "A17", "Wolf sticker", "2", "75,00", "150,00"],
                           ["2", "A18", "3", "1,00"]])
    return [(10, 3, dt.date(2025, 7, 5), dt.datetime(2025, 7, 6), "u1", good),
            (11, 3, dt.date(2025, 7, 6), dt.datetime(2025, 7, 7), "u2", "<p>no data</p>")]


@pytest.fixture(scope="module")
def docs(spark):
    mails = spark.createDataFrame(_mails(), REPORT_MAILS)
    pages = spark.createDataFrame(_pages(), PORTAL_PAGES)
    shelves = spark.createDataFrame(SHOPS, SHELVES)
    return ingest.decode_documents(mails, pages, shelves)


def test_routing(docs):
    got = {(r.source, r.doc_id): r.status for r in ingest.classify_documents(docs).collect()}
    assert got == {("mail", 1): "accepted", ("mail", 2): "accepted", ("mail", 3): "xlsx",
                   ("mail", 5): "too_few_tables", ("mail", 6): "no_html",
                   ("page", 10): "accepted", ("page", 11): "no_sales_table"}


def test_lines_round_trip(docs):
    lines, rejects = ingest.parsed_lines(docs)
    got = sorted((r.source, r.doc_id, r.shelf_id, r.name, r["count"], r.revenue, r.date)
                 for r in lines.collect())
    d = dt.date
    assert got == sorted([
        ("mail", 1, 1, "Cat pin", 2, Decimal("1300.50"), d(2025, 7, 1)),
        ("mail", 1, 1, "Card", 1, Decimal("100.00"), d(2025, 7, 2)),
        ("mail", 1, 1, "Card", 1, Decimal("100.00"), d(2025, 7, 2)),
        ("mail", 2, 2, "Fox keyring", 3, Decimal("1200.00"), d(2025, 7, 3)),
        ("mail", 2, 2, "Owl pin", 1, Decimal("50.00"), d(2025, 7, 3)),
        ("mail", 3, 2, "Cat pin", 2, Decimal("360.00"), d(2025, 7, 4)),
        ("mail", 3, 2, "Card", 1, Decimal("180.00"), d(2025, 7, 4)),
        ("page", 10, 3, "Wolf sticker", 2, Decimal("150.00"), d(2025, 7, 5)),
    ])
    reasons = sorted((r.doc_id, r.reason) for r in rejects.collect())
    assert reasons == sorted([(1, "no_section_date"), (1, "bad_number"), (2, "no_marker"),
                              (3, "no_answer"), (5, "too_few_tables"), (6, "no_html"),
                              (10, "too_few_tokens"), (11, "no_sales_table")])


def test_prices_of_goods_are_read_where_reports_name_them(docs):
    got = sorted((r.shelf_id, r.name, r.price_value, r.payout) for r in ingest.priced_lines(docs).collect()
                 if r.price_value is not None)
    assert got == [(2, "Card", 200, 180), (2, "Cat pin", 400, 360), (2, "Fox keyring", 1200, 1200),
                   (2, "Owl pin", 50, 50), (3, "Wolf sticker", 150, 150)]


def test_overlap_and_cursor(spark, docs):
    sales = spark.createDataFrame(
        [(1, 1, "old", 1, Decimal("1.00"), dt.date(2025, 7, 1))], SHELF_SALES)
    lines, _ = ingest.parsed_lines(docs)
    cursors = sales.selectExpr("shelf_id", "date AS last_date")
    got = sorted((r.doc_id, r.name, r.date) for r in
                 ingest.new_lines(lines, docs, cursors).collect())
    assert (1, "Cat pin", dt.date(2025, 7, 1)) not in got
    assert got.count((1, "Card", dt.date(2025, 7, 2))) == 2
    back = sorted((r.doc_id, r.name) for r in ingest.missing_lines(lines, docs, sales).collect())
    assert (1, "Cat pin") not in back and (10, "Wolf sticker") in back


def test_report_table_positions_count_nested_tables():
    from shelfwise.sources.html_tables import report_table
    html = rb.sectioned_html([rb.row("01.07.2025")])
    n, rows = report_table(html, position=9)
    assert n == 10 and rows[0] == [("Report", None)]
    n, rows = report_table(rb.sectioned_html([], tables_before=8), position=9)
    assert n == 9 and rows is None


def test_load_history_per_load_and_shop(spark):
    # Made-up load partitions for the test: shop 2 has only rejects in load b.
    loads = spark.createDataFrame(
        [(1, 1, "x", 2, Decimal("10.00"), dt.date(2025, 1, 2), "a"),
         (2, 1, "y", 1, Decimal("5.50"), dt.date(2025, 1, 1), "a"),
         (3, 1, "x", 4, Decimal("20.00"), dt.date(2025, 1, 3), "b")],
        "id bigint, shelf_id bigint, name string, count bigint, revenue decimal(18,2), "
        "date date, load_id string")
    rejects = spark.createDataFrame(
        [("mail", 9, 2, 3, "no_count", "row", "b"), ("mail", 9, 2, 4, "no_count", "row", "b"),
         ("page", 4, None, None, "no_sales_table", None, "b")],
        "source string, doc_id bigint, shelf_id bigint, pos int, reason string, raw string, "
        "load_id string")
    got = [tuple(r) for r in ingest.load_history(loads, rejects).collect()]
    assert got == [
        ("a", 1, 2, 3, Decimal("15.50"), dt.date(2025, 1, 1), dt.date(2025, 1, 2), 0),
        ("b", None, 0, None, None, None, None, 1),
        ("b", 1, 1, 4, Decimal("20.00"), dt.date(2025, 1, 3), dt.date(2025, 1, 3), 0),
        ("b", 2, 0, None, None, None, None, 2),
    ]


def test_a_daily_report_without_rows_is_rejected(docs):
    empty = docs.where("source = 'mail' and doc_id = 2").withColumn("rows", F.filter("rows", lambda _: F.lit(False)))
    lines, rejects = ingest.parsed_lines(empty)
    assert lines.count() == 0
    assert [(r.doc_id, r.reason) for r in rejects.collect()] == [(2, "bad_date")]


def test_mail_is_read_once_for_headers_and_bodies(spark):
    """Also with a made-up mail without a uid, which is left out, and one landed
    twice, whose two headers each meet its two bodies."""
    read = spark.sparkContext.accumulator(0)

    def counted(mail):
        read.add(1)
        return mail

    landed = _mails() + [(None, *_mails()[0][1:]), _mails()[1]]
    mails = spark.createDataFrame(spark.sparkContext.parallelize(landed, 2).map(counted), REPORT_MAILS)
    docs = ingest.decode_documents(mails, spark.createDataFrame([], PORTAL_PAGES), spark.createDataFrame(SHOPS, SHELVES),
                                   int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert sorted(r.doc_id for r in docs.collect()) == [1, 2, 2, 2, 2, 3, 5, 6]
    assert read.value == len(landed)


def test_missing_lines_are_moved_once(spark, capsys):
    """A shop day comes from its first document.  A document landed twice gives its
    lines twice; lines without a shop or day are left out."""
    first, second = dt.date(2025, 7, 1), dt.date(2025, 7, 2)
    lines = spark.createDataFrame(
        [("mail", doc, pos, shop, "Pin", 1, Decimal("2.00"), day) for doc, pos, shop, day in [
            (1, 0, 1, first), (1, 1, 1, first), (2, 0, 1, first), (2, 1, 1, second), (2, 2, 1, None), (3, 0, None, first)]],
        "source string, doc_id long, pos int, shelf_id long, name string, count long, revenue decimal(18,2), date date")
    docs = spark.createDataFrame([("mail", 1, 1, None), ("mail", 2, 1, None), ("mail", 2, 1, None), ("mail", 3, None, None)],
                                 "source string, doc_id long, shelf_id long, ord_ts timestamp_ntz")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = ingest.missing_lines(lines, docs, spark.createDataFrame([], SHELF_SALES).where(F.lit(False)))
        found.explain("formatted")
        assert sorted((r.doc_id, r.pos) for r in found.collect()) == [(1, 0), (1, 1), (2, 1), (2, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[.*revenue#", capsys.readouterr().out)
    assert len(moved) == 1
