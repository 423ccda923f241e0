"""Loading landed shop reports into the sales store.

Pipeline: landed mail → sender, subject (Python, headers only) → report
mail of a known shop (join to ``shelves``) → HTML body, report table rows
and workbook attachments (Python, only for report mail) → routing status →
per-layout parsing (Spark expressions over exploded table rows) → sale
lines and rejects → overlap between a shop's successive reports → cursor
→ new lines.  Portal pages skip the mail steps.

Decoded documents are materialized once, since every parser and the
reject list read them.  All windows are per document or per shop over one
row per document, so no window sees a fact-sized partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.text import (
    clean_whitespace, parse_local_amount, parse_local_count, strip_outline_number)
from shelfwise.operators.arrow_map import map_rows
from shelfwise.operators.prefix import row_numbers
from shelfwise.session import materialize
from shelfwise.sources import html_tables, mail, sinks, workbook

SECTIONED, DAILY, PORTAL = "sectioned", "daily", "portal"

# Where each layout's report table sits: 0-based position among all tables
# (nested ones counted), or the portal's id and class.
SECTIONED_TABLE_POSITION = 9
DAILY_TABLE_POSITION = 3
PORTAL_TABLE_ID = "rows"
PORTAL_TABLE_CLASS = "table table-bordered"

# Header and footer rows around the items of each layout.
SECTIONED_HEADER_ROWS = 4
DAILY_DATE_ROW = 4
DAILY_FIRST_ITEM_ROW = 5
DAILY_MARKERS = ["R8C1", "R9C1"]
PORTAL_DROPPED_TOKENS = 2
DEFAULT_COUNT_OFFSET = 3

# Workbook layout: rows skipped before the header, the item column's
# header, and the total row's marker.
WORKBOOK_SKIPPED_ROWS = 5
WORKBOOK_ITEM_HEADER = "Номенклатура"
WORKBOOK_TOTAL_MARKER = "Итого"

NO_CURSOR_DATE = dt.date(2000, 1, 1)
DATE_IN_TEXT = r"\d{2}\.\d{2}\.\d{4}"

ATTACHMENT = T.StructType([T.StructField("filename", T.StringType()),
                           T.StructField("content", T.BinaryType())])
TABLE_ROW = T.StructType([T.StructField("cells", T.ArrayType(T.StringType())),
                          T.StructField("classes", T.ArrayType(T.StringType()))])

LINE_COLUMNS = ["source", "doc_id", "pos", "shelf_id", "name", "count", "revenue", "date"]
REJECT_COLUMNS = ["source", "doc_id", "shelf_id", "pos", "reason", "raw"]


# --- mail ----------------------------------------------------------------------

HEADERS_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("important", T.BooleanType()),
    T.StructField("sender", T.StringType()), T.StructField("has_attachment", T.BooleanType()),
])


def _headers(row: dict) -> dict:
    sender, _, has_attachment = mail.header_fields(row["raw"])
    return {"uid": row["uid"], "important": row["important"], "sender": sender, "has_attachment": has_attachment}


def mail_headers(mails: DataFrame, tasks: int | None = None) -> DataFrame:
    """The sender of each mail and whether it has an attachment or is important."""
    return map_rows(mails.select("uid", "important", "raw"), _headers, HEADERS_SCHEMA, tasks)


SCAN_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("mailbox", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("important", T.BooleanType()),
    T.StructField("sender", T.StringType()), T.StructField("subject", T.StringType()),
    T.StructField("html", T.StringType()), T.StructField("attachments", T.ArrayType(ATTACHMENT)),
])


def _scan(row: dict) -> dict:
    sender, subject, _ = mail.header_fields(row["raw"])
    html, attachments = mail.body_fields(row["raw"])
    return {"uid": row["uid"], "mailbox": row["mailbox"], "received_at": row["received_at"],
            "important": row["important"], "sender": sender, "subject": subject, "html": html,
            "attachments": [{"filename": f, "content": c} for f, c in attachments]}


def scan_mail_archive(mails: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every landed mail decoded: sender, subject, HTML body and attachments."""
    return map_rows(mails.select("uid", "mailbox", "received_at", "important", "raw"),
                    _scan, SCAN_SCHEMA, tasks)


def report_mail(headers: DataFrame, shelves: DataFrame) -> DataFrame:
    """Headers of mail that is a shop's report: from the shop's report sender
    (case-insensitive) and with an attachment or the important flag.  A mail
    is kept once per shop sharing that sender."""
    senders = shelves.where(F.col("report_sender").isNotNull()).select(
        "shelf_id", "layout", F.lower("report_sender").alias("_sender"))
    return (headers.join(senders, headers["sender"] == senders["_sender"])
            .where(F.col("has_attachment") | F.coalesce("important", F.lit(False)))
            .drop("_sender"))


def filter_report_mail(mails: DataFrame, shelves: DataFrame) -> DataFrame:
    return report_mail(mail_headers(mails), shelves).select("uid", "shelf_id", "layout")


def latest_reports(mails: DataFrame, n: int = 1) -> DataFrame:
    """The newest ``n`` mails of each sender by mailbox order (``n = 0``: all,
    ranked).  With ``n > 0`` Spark applies the rank limit per partition before
    the shuffle (WindowGroupLimit), so a busy sender ships only ``n`` rows per
    partition; ranking everything uses the block-prefix numbering instead of
    one window per sender."""
    heads = mail_headers(mails).select("sender", "uid")
    if n > 0:
        w = Window.partitionBy("sender").orderBy(F.desc("uid"))
        return (heads.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
                .select("sender", "uid", F.col("rank").cast("int")))
    ranked = row_numbers(heads.withColumn("_order", -F.col("uid")), "_order", "rank",
                         keys=["sender"])
    return ranked.select("sender", "uid", F.col("rank").cast("int"))


# --- documents -------------------------------------------------------------------

SHEET_ROW = T.StructType([T.StructField("row", T.IntegerType()),
                          T.StructField("cells", T.ArrayType(T.StringType()))])
# A workbook attachment decoded to its first sheet's rows (1-based row
# numbers); ``sheet`` is empty for an unreadable workbook.
WORKBOOK = T.StructType([T.StructField("filename", T.StringType()),
                         T.StructField("sheet", T.ArrayType(SHEET_ROW))])

DOC_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("doc_id", T.LongType()),
    T.StructField("shelf_id", T.LongType()), T.StructField("layout", T.StringType()),
    T.StructField("ord_ts", T.TimestampNTZType()), T.StructField("report_date", T.DateType()),
    T.StructField("has_html", T.BooleanType()), T.StructField("n_tables", T.IntegerType()),
    T.StructField("rows", T.ArrayType(TABLE_ROW)),
    T.StructField("xlsx", T.ArrayType(WORKBOOK)),
])


def _rows_out(rows):
    if rows is None:
        return None
    return [{"cells": [c for c, _ in r], "classes": [k for _, k in r]} for r in rows]


def _mail_document(row: dict) -> dict:
    html, attachments = mail.body_fields(row["raw"])
    position = SECTIONED_TABLE_POSITION if row["layout"] == SECTIONED else DAILY_TABLE_POSITION
    n_tables, rows = html_tables.report_table(html, position=position)
    xlsx = [{"filename": f, "sheet": _sheet(c)} for f, c in attachments
            if f.lower().endswith(".xlsx")] if n_tables == 0 else []
    return {"source": "mail", "doc_id": row["uid"], "shelf_id": row["shelf_id"],
            "layout": row["layout"], "ord_ts": None, "report_date": None,
            "has_html": html is not None, "n_tables": n_tables, "rows": _rows_out(rows),
            "xlsx": xlsx}


def _sheet(content: bytes | None) -> list[dict]:
    return [{"row": n, "cells": c} for n, c in workbook.sheet_rows(content) or []]


def _page_document(row: dict) -> dict:
    n_tables, rows = html_tables.report_table(row["html"], table_id=PORTAL_TABLE_ID,
                                              table_class=PORTAL_TABLE_CLASS)
    return {"source": "page", "doc_id": row["doc_id"], "shelf_id": row["shelf_id"],
            "layout": PORTAL, "ord_ts": row["fetched_at"], "report_date": row["report_date"],
            "has_html": row["html"] is not None, "n_tables": n_tables,
            "rows": _rows_out(rows), "xlsx": []}


def _status() -> Column:
    layout, n = F.col("layout"), F.col("n_tables")
    sectioned = (F.when(~F.col("has_html"), F.lit("no_html"))
                 .when(n < SECTIONED_TABLE_POSITION + 1, F.lit("too_few_tables"))
                 .otherwise(F.lit("accepted")))
    daily = (F.when(~F.col("has_html"), F.lit("no_html"))
             .when((n == 0) & (F.size("xlsx") > 0), F.lit("xlsx"))
             .when(n == 0, F.lit("no_table"))
             .when(n < DAILY_TABLE_POSITION + 1, F.lit("too_few_tables"))
             .otherwise(F.lit("accepted")))
    page = F.when(F.col("rows").isNull(), F.lit("no_sales_table")).otherwise(F.lit("accepted"))
    return (F.when(F.col("source") == F.lit("page"), page)
            .when(layout == F.lit(SECTIONED), sectioned)
            .when(layout == F.lit(DAILY), daily)
            .otherwise(F.lit("unsupported_layout")))


def decode_documents(mails: DataFrame, pages: DataFrame, shelves: DataFrame,
                     tasks: int | None = None) -> DataFrame:
    """Every report document with its routing ``status``, report-table rows and
    workbook attachments; materialized, since all parsers read it.  Only the
    bodies of report mail are decoded, by ``tasks`` tasks if given."""
    # Headers and bodies are read from the same rows and columns, so that Spark reads
    # and moves the mail once for both if ``tasks`` is the number of shuffle partitions.
    mails = mails.where(F.col("uid").isNotNull()).select("uid", "important", "raw")
    if tasks is not None:
        mails = mails.repartition(tasks, "uid")
    kept = report_mail(mail_headers(mails), shelves).select("uid", "shelf_id", "layout")
    mail_docs = map_rows(mails.join(kept, "uid"), _mail_document, DOC_SCHEMA)
    page_docs = map_rows(pages.select("doc_id", "shelf_id", "report_date", "fetched_at", "html"),
                         _page_document, DOC_SCHEMA, tasks)
    docs = mail_docs.unionByName(page_docs).withColumn("status", _status())
    return materialize(docs)


def classify_documents(docs: DataFrame) -> DataFrame:
    return docs.select("source", "doc_id", "shelf_id", "status")


def table_rows(docs: DataFrame) -> DataFrame:
    """Accepted documents exploded into their report-table rows."""
    return (docs.where(F.col("status") == F.lit("accepted"))
            .select("source", "doc_id", "shelf_id", "layout", "report_date",
                    F.size("rows").alias("n_rows"), F.posexplode("rows").alias("pos", "row"))
            .select("source", "doc_id", "shelf_id", "layout", "report_date", "n_rows",
                    F.col("pos").cast("int").alias("pos"), "row.cells", "row.classes"))


def html_table_rows(docs: DataFrame) -> DataFrame:
    return (table_rows(docs).select("source", "doc_id", "pos", "cells", "classes")
            .dropDuplicates(["source", "doc_id", "pos"]))


# --- layout parsers ------------------------------------------------------------
#
# Each returns a row per item row, with ``reason`` null for a sale line and the
# text of the row in ``raw``.  What holds for a whole document (its date, its
# sections, where its items end) is worked out inside the document's arrays, so
# nothing is shuffled before the rows are spread out.

def _accepted(docs: DataFrame, layout: str) -> DataFrame:
    return docs.where((F.col("status") == F.lit("accepted")) & (F.col("layout") == F.lit(layout)))


def _read(items: DataFrame, layout: str, reason: Column, price_value: Column | None = None,
          payout: Column | None = None, **line: Column) -> DataFrame:
    """``price_value`` is what the line's goods cost on the shelf, ``payout`` what
    the shop owes for them (the line's revenue if not given)."""
    attachment = F.col("attachment") if "attachment" in items.columns else F.lit(None).cast("string")
    goods = {"price_value": F.lit(None) if price_value is None else price_value,
             "payout": line["revenue"] if payout is None else payout}
    return items.select("source", "doc_id", F.col("pos").cast("int").alias("pos"), "shelf_id",
                        *[c.alias(n) for n, c in line.items()], F.lit(layout).alias("layout"),
                        attachment.alias("attachment"), reason.alias("reason"), "raw",
                        *[c.cast("decimal(38,2)").alias(n) for n, c in goods.items()])


def _refused(docs: DataFrame, reason: Column, raw: Column | None = None) -> DataFrame:
    """Documents, or attachments, that are rejected whole."""
    return docs.select("source", "doc_id", "shelf_id", reason.alias("reason"),
                       (F.lit(None).cast("string") if raw is None else raw).alias("raw"))


def sectioned_lines(docs: DataFrame) -> DataFrame:
    """Items of sectioned reports: a date row opens a section; an item row is
    name … count, revenue."""
    def day(r: Column) -> Column:
        first = F.try_element_at(r["filled"], F.lit(1))
        return F.when(first.rlike(DATE_IN_TEXT), F.try_to_date(first, "dd.MM.yyyy"))

    body = F.slice("rows", SECTIONED_HEADER_ROWS + 1, F.greatest(F.size("rows") - 1 - SECTIONED_HEADER_ROWS, F.lit(0)))
    docs = _accepted(docs, SECTIONED).select("source", "doc_id", "shelf_id", F.transform(body, lambda r, i: F.struct(
        i.alias("at"), r["cells"].alias("cells"), F.filter(r["cells"], lambda c: c != F.lit("")).alias("filled")))
        .alias("items"))
    before = F.array(F.struct(F.lit(-1).alias("at"), F.lit(None).cast("date").alias("day")))
    opened = F.transform(F.filter("items", lambda r: day(r).isNotNull()),
                         lambda r: F.struct(r["at"].alias("at"), day(r).alias("day")))
    docs = docs.withColumn("sections", F.concat(before, opened))

    def rows_of(section: Column, k: Column) -> Column:
        end = F.coalesce(F.try_element_at("sections", k + 2)["at"], F.size("items"))
        return F.transform(F.slice("items", section["at"] + 2, end - section["at"] - 1),
                           lambda r: F.struct(r.alias("row"), section["day"].alias("day")))

    items = docs.select("source", "doc_id", "shelf_id", F.explode(F.flatten(F.transform("sections", rows_of)))
                        .alias("item")).select(
        "source", "doc_id", "shelf_id", (F.col("item.row.at") + SECTIONED_HEADER_ROWS).alias("pos"), "item.day",
        "item.row.filled", F.array_join("item.row.cells", " | ").alias("raw"))
    first = F.try_element_at("filled", F.lit(1))
    count = parse_local_count(F.try_element_at("filled", F.lit(-2)))
    revenue = parse_local_amount(F.try_element_at("filled", F.lit(-1)))
    reason = (F.when(first.rlike(DATE_IN_TEXT), F.lit("bad_date"))
              .when(F.col("day").isNull(), F.lit("no_section_date"))
              .when((F.size("filled") < 3) | count.isNull() | revenue.isNull(), F.lit("bad_number")))
    return _read(items, SECTIONED, reason, name=first, count=count, revenue=revenue, date=F.col("day"))


def daily_lines(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items of one-day reports (date in row 4, item cells marked by class), and
    the mails that are rejected whole because they have no readable date."""
    date_cell = F.try_element_at(F.try_element_at("rows", F.lit(DAILY_DATE_ROW + 1))["cells"], F.lit(1))
    docs = _accepted(docs, DAILY).withColumn(
        "date", F.try_to_date(F.split(clean_whitespace(date_cell), " ")[0], "dd.MM.yyyy"))
    items = docs.where(F.col("date").isNotNull()).select(
        "source", "doc_id", "shelf_id", "date", F.size("rows").alias("n_rows"), F.posexplode("rows").alias("pos", "row")) \
        .where((F.col("pos") >= DAILY_FIRST_ITEM_ROW) & (F.col("pos") < F.col("n_rows") - 1))
    zipped = F.arrays_zip(F.col("row.cells").alias("c"), F.col("row.classes").alias("k"))

    def marked(cls: str) -> Column:
        return F.transform(F.filter(zipped, lambda z: z["k"] == F.lit(cls)), lambda z: z["c"])

    items = items.select("*", F.array_join("row.cells", " | ").alias("raw"), F.coalesce(
        *[F.when(F.size(marked(cls)) > 0, marked(cls)) for cls in DAILY_MARKERS]).alias("markers"))
    count = parse_local_count(F.try_element_at("markers", F.lit(1)))
    revenue = parse_local_amount(F.try_element_at("markers", F.lit(-1)))
    reason = (F.when(F.col("markers").isNull(), F.lit("no_marker"))
              .when(count.isNull() | revenue.isNull(), F.lit("bad_number")))
    name = F.trim(strip_outline_number(F.try_element_at("row.cells", F.lit(1))))
    price = F.when(F.size("markers") >= 3, parse_local_amount(F.try_element_at("markers", F.lit(-2))))
    return (_read(items, DAILY, reason, count * price, name=name, count=count, revenue=revenue, date=F.col("date")),
            _refused(docs.where(F.col("date").isNull()), F.lit("bad_date")))


def portal_lines(docs: DataFrame, count_offset: int = DEFAULT_COUNT_OFFSET) -> DataFrame:
    """Items of portal pages: the row's words less the first two; revenue is the
    last word, count the ``count_offset``-th from the end, name the words before it."""
    items = table_rows(_accepted(docs, PORTAL)).where((F.col("pos") >= 1) & (F.col("pos") < F.col("n_rows") - 1))
    tokens = F.split(F.array_join("cells", " "), " ")
    rest = F.slice(tokens, PORTAL_DROPPED_TOKENS + 1,
                   F.greatest(F.size(tokens) - PORTAL_DROPPED_TOKENS, F.lit(0)))
    items = items.withColumn("rest", rest).withColumn("raw", F.array_join("cells", " "))
    n = F.size("rest")
    count = parse_local_count(F.try_element_at("rest", F.lit(-count_offset)))
    revenue = parse_local_amount(F.try_element_at("rest", F.lit(-1)))
    name = F.array_join(F.slice("rest", 1, F.greatest(n - count_offset, F.lit(0))), " ")
    reason = (F.when(n < count_offset + 1, F.lit("too_few_tokens"))
              .when(count.isNull() | revenue.isNull(), F.lit("bad_number")))
    price = parse_local_amount(F.try_element_at("rest", F.lit(-2)))
    return _read(items, PORTAL, reason, count * price, name=name, count=count, revenue=revenue,
                 date=F.col("report_date"))


WHOLE_NUMBER = r"^[+-]?\d+(\.0+)?$"


def xlsx_lines(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items of workbook reports (daily mail whose HTML has no table), and the
    workbooks that are rejected whole because they have no readable date.

    Item rows lie between the consignor row and the first total row; of four
    unlabelled numbers the smallest is the count, and among the distinct others
    revenue is the smaller of two or the middle of three.  ``pos`` is the
    1-based sheet row.
    """
    header_row = WORKBOOK_SKIPPED_ROWS + 1

    def in_row(n: int, value) -> Column:
        return F.array_max(F.transform(F.filter("sheet", lambda r: r["row"] == F.lit(n)), value))

    def item(r: Column) -> Column:
        return F.when(F.col("item_col") > 0, F.try_element_at(r["cells"], F.col("item_col").cast("int")))

    def is_item(r: Column) -> Column:
        is_blank = F.forall(F.coalesce(r["cells"], F.array().cast("array<string>")),
                            lambda x: x.isNull() | (F.trim(x) == F.lit("")))
        return ((r["row"] > header_row + 1) & ~is_blank
                & ~F.coalesce(item(r).rlike(DATE_IN_TEXT), F.lit(False)))

    def is_total(r: Column) -> Column:
        return F.exists(r["cells"], lambda x: F.coalesce(x.contains(WORKBOOK_TOTAL_MARKER), F.lit(False)))

    books = (docs.where(F.col("status") == F.lit("xlsx"))
             .select("source", "doc_id", "shelf_id", F.explode("xlsx").alias("a"))
             .select("source", "doc_id", "shelf_id", F.col("a.filename").alias("attachment"), F.col("a.sheet").alias("sheet"))
             .withColumn("item_col", in_row(header_row, lambda r: F.array_position(r["cells"], WORKBOOK_ITEM_HEADER)))
             .withColumn("date", F.try_to_date(
                 F.split(clean_whitespace(in_row(header_row + 2, item)), " ")[0], "dd.MM.yyyy"))
             .withColumn("sheet", F.filter("sheet", is_item))
             .withColumn("total_row", F.array_min(F.transform(F.filter("sheet", is_total), lambda r: r["row"]))))
    items = books.where(F.col("date").isNotNull()).withColumn("r", F.explode("sheet")) \
        .where(F.col("total_row").isNull() | (F.col("r.row") < F.col("total_row")))
    numbers = F.filter(F.transform("r.cells", lambda x, i: F.when(i + 1 != F.col("item_col"), x)),
                       lambda x: x.isNotNull() & (F.trim(x) != F.lit("")))
    items = items.withColumns({"pos": F.col("r.row"), "nums": numbers, "raw": F.array_join(
        F.transform("r.cells", lambda x: F.coalesce(x, F.lit(""))), " | ")})
    whole = F.forall("nums", lambda x: F.trim(x).rlike(WHOLE_NUMBER))
    values = F.array_sort(F.transform("nums", lambda x: F.trim(x).try_cast("decimal(38,6)").try_cast("long")))
    revenue = F.try_element_at(F.array_sort(F.array_distinct(F.slice(values, 2, 3))), F.lit(-2))
    ok = (F.size("nums") == 4) & whole & revenue.isNotNull()
    # In order, the numbers are price, count, price of all pieces, and payout.
    price_value, payout = (F.trim(F.try_element_at("nums", F.lit(i))).try_cast("decimal(38,2)") for i in (3, 4))
    return (_read(items, DAILY, F.when(~F.coalesce(ok, F.lit(False)), F.lit("no_answer")), price_value, payout,
                  name=F.trim(strip_outline_number(item(F.col("r")))), count=F.try_element_at(values, F.lit(1)),
                  revenue=revenue.cast("decimal(18,2)"), date=F.col("date")),
            _refused(books.where(F.col("date").isNull()), F.lit("bad_date"), F.col("attachment")))


def split_outcome(*read: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sale lines and rejects of parsed rows, which are computed once for both."""
    rows = read[0]
    for more in read[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    rows = materialize(rows.drop("price_value", "payout"))
    refused = F.col("reason").isNotNull()
    return (rows.where(~refused).select(*LINE_COLUMNS, "layout", "attachment"),
            rows.where(refused).select(*REJECT_COLUMNS))


# --- whole-load steps -----------------------------------------------------------

def parsed_lines(docs: DataFrame, count_offset: int = DEFAULT_COUNT_OFFSET) -> tuple[DataFrame, DataFrame]:
    """All sale lines of all layouts (with ``layout``) and all rejects."""
    unused = docs.where(~F.col("status").isin("accepted", "xlsx"))
    return split_outcome(sectioned_lines(docs), *daily_lines(docs), portal_lines(docs, count_offset),
                         *xlsx_lines(docs), _refused(unused, F.col("status")))


def priced_lines(docs: DataFrame, count_offset: int = DEFAULT_COUNT_OFFSET) -> DataFrame:
    """All sale lines with their ``price_value`` (null where no price can be read;
    sectioned reports name none) and ``payout``."""
    rows = sectioned_lines(docs)
    for more in (daily_lines(docs)[0], portal_lines(docs, count_offset), xlsx_lines(docs)[0]):
        rows = rows.unionByName(more)
    return rows.where(F.col("reason").isNull()).select(*LINE_COLUMNS, "price_value", "payout")


def _doc_order(docs: DataFrame) -> DataFrame:
    return docs.select("source", "doc_id", "shelf_id", "ord_ts")


def drop_report_overlap(lines: DataFrame, docs: DataFrame,
                        prior_seen: DataFrame | None = None) -> DataFrame:
    """Per shop, documents in landing order (mail uid; page fetch time, id)
    contribute only lines dated after every earlier document's last line.
    The window runs over one row per document, not over lines.
    ``prior_seen`` (``shelf_id, seen_through``) carries the last line date of
    documents handled by earlier loads."""
    last = lines.groupBy("source", "doc_id", "shelf_id").agg(F.max("date").alias("_last"))
    order = Window.partitionBy("shelf_id").orderBy("source", "ord_ts", "doc_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    bounds = (last.join(_doc_order(docs), ["source", "doc_id", "shelf_id"])
              .withColumn("_before", F.max("_last").over(order)))
    if prior_seen is not None:
        bounds = (bounds.join(prior_seen, "shelf_id", "left")
                  .withColumn("_before", F.greatest("_before", "seen_through")))
    bounds = bounds.select("source", "doc_id", "shelf_id", "_before")
    return (lines.join(bounds, ["source", "doc_id", "shelf_id"])
            .where(F.col("_before").isNull() | (F.col("date") > F.col("_before")))
            .drop("_before"))


def seen_through(lines: DataFrame) -> DataFrame:
    """Per shop, the last line date of the documents parsed so far."""
    return lines.groupBy("shelf_id").agg(F.max("date").alias("seen_through"))


def apply_cursors(lines: DataFrame, cursors: DataFrame) -> DataFrame:
    """Keep lines dated after their shop's cursor: ``last_date`` of its row in
    ``cursors``, 2000-01-01 without one."""
    return (lines.join(cursors.select("shelf_id", F.col("last_date").alias("_cursor")), "shelf_id", "left")
            .where(F.col("date") > F.coalesce("_cursor", F.lit(NO_CURSOR_DATE)))
            .drop("_cursor"))


def new_lines(lines: DataFrame, docs: DataFrame, cursors: DataFrame) -> DataFrame:
    """The parsed lines that a regular load adds: without report overlap, and
    dated after the shops' cursors."""
    return apply_cursors(drop_report_overlap(lines, docs), cursors).select(*LINE_COLUMNS)


def missing_lines(lines: DataFrame, docs: DataFrame, sales: DataFrame) -> DataFrame:
    """The parsed lines of (shop, day) pairs missing from the store, each pair
    taken from the first document (per-shop landing order) that has it."""
    have = sales.select("shelf_id", "date").distinct()
    missing = lines.join(have, ["shelf_id", "date"], "left_anti")
    # The document is chosen from one row per document and day, not from the lines.
    reported = (missing.select("source", "doc_id", "shelf_id", "date").distinct()
                .join(_doc_order(docs), ["source", "doc_id", "shelf_id"]))
    first = (reported.groupBy("shelf_id", "date")
             .agg(F.min(F.struct("source", "ord_ts", "doc_id")).alias("_first")))
    chosen = (reported.join(first, ["shelf_id", "date"])
              .where((F.col("source") == F.col("_first.source"))
                     & (F.col("doc_id") == F.col("_first.doc_id")))
              .select("source", "doc_id", "shelf_id", "date"))
    return missing.join(chosen, ["source", "doc_id", "shelf_id", "date"]).select(*LINE_COLUMNS)


def missing_report_days(shelves: DataFrame, pages: DataFrame, as_of: dt.date,
                        days: int = 180) -> DataFrame:
    """Portal shops' days in the window ending ``as_of`` with no landed page."""
    start = as_of - dt.timedelta(days=days - 1)
    wanted = (shelves.where(F.col("layout") == F.lit(PORTAL))
              .select("shelf_id", F.explode(F.sequence(F.lit(start), F.lit(as_of)))
                      .alias("report_date")))
    wanted = wanted.where(F.lit(days > 0))
    landed = pages.select("shelf_id", "report_date").distinct()
    day = F.date_format("report_date", "yyyy-MM-dd")
    return (wanted.join(landed, ["shelf_id", "report_date"], "left_anti")
            .select("shelf_id", "report_date", day.alias("date_from"), day.alias("date_to")))


def stage_sale_lines(spark, docs: DataFrame, staging_dir: str,
                     count_offset: int = DEFAULT_COUNT_OFFSET) -> DataFrame:
    """Write every parsed line to its feed's staging folder (sectioned, daily
    — HTML and workbook — and portal), then read all staging back with the
    fixed line schema.  Rerunning overwrites the staging and gives the same rows."""
    lines, _ = parsed_lines(docs, count_offset)
    sinks.write_staging(lines.withColumn("feed", F.col("layout")), staging_dir, (SECTIONED, DAILY, PORTAL))
    return sinks.read_staging(spark, staging_dir)


# --- loads into a store ------------------------------------------------------------

def run_load(spark, mails: DataFrame, pages: DataFrame, shelves: DataFrame, store_dir: str,
             load_id: str, count_offset: int = DEFAULT_COUNT_OFFSET, tasks: int | None = None) -> DataFrame:
    """One load of newly landed reports into the store at ``store_dir``:
    parse, drop report overlap, keep lines after the store's cursors, append
    them as load ``load_id`` and write the load's rejects.  A replayed load
    id sees the store without its own earlier attempt and rewrites only its
    own partitions.  Returns the appended store rows."""
    docs = decode_documents(mails, pages, shelves, tasks)
    lines, rejects = parsed_lines(docs, count_offset)
    fresh = new_lines(lines, docs, sinks.load_cursors(spark, store_dir, load_id))
    appended = sinks.append_sale_lines(spark, store_dir, fresh, load_id)
    sinks.write_rejects(rejects.select(*REJECT_COLUMNS), store_dir, load_id)
    return appended


def load_history(loads: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per load and shop: lines appended (count, units, revenue, first and
    last date) and lines rejected, from the store's load partitions
    (``shelf_sales_loads`` and ``ingest_rejects``, each with ``load_id``).
    Both sides are pre-aggregated and combined by a union and a second
    aggregate, so neither a shop nor a load is gathered into one task."""
    appended = loads.groupBy("load_id", "shelf_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("count").alias("units"),
        F.sum("revenue").alias("revenue"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.lit(0).cast("long").alias("rejects"))
    refused = rejects.groupBy("load_id", "shelf_id").agg(
        F.lit(0).cast("long").alias("lines"), F.lit(None).cast("long").alias("units"),
        F.lit(None).cast("decimal(28,2)").alias("revenue"),
        F.lit(None).cast("date").alias("first_date"),
        F.lit(None).cast("date").alias("last_date"), F.count(F.lit(1)).alias("rejects"))
    both = appended.unionByName(refused)
    return (both.groupBy("load_id", "shelf_id")
            .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"),
                 F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                 F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
                 F.sum("rejects").alias("rejects"))
            .orderBy("load_id", "shelf_id"))
