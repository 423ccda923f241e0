"""Runnable jobs: each takes a session and a store folder and returns a DataFrame.

A store folder holds one Parquet file per table (``shelves.parquet``,
``shelf_sales.parquet`` …).  Parameters that the live reports take from the
clock have fixed defaults here so a job is reproducible; pass other values
through the plan functions in :mod:`shelfwise.plans`.

Jobs that write take the tables as the base and add to the store at
``store_dir`` (a fresh folder below the checkpoint root if none is given) as
load ``load_id``.  The base is never changed or copied.  Running a load again
replaces its own rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans import (
    admin,
    catalogue,
    chat,
    forecast,
    ingest,
    ledger,
    markets,
    migration,
    repairs,
    reports,
    sessions,
)
from shelfwise.session import materialize, new_work_dir
from shelfwise.sources import sinks
from shelfwise.sources.store import Store

# Report parameters used when a job runs without explicit ones.
DEFAULT_YEAR = 2025
DEFAULT_MONTH = 9
DEFAULT_AS_OF = dt.date(2025, 9, 30)
DEFAULT_STATUS_TIME = dt.datetime(2025, 9, 6, 20, 0, 0)


def _store_dir(spark: SparkSession, store_dir: str | None) -> str:
    return store_dir or new_work_dir(spark, "store")


# --- shop reports -----------------------------------------------------------

def sales_with_shelf(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return reports.sales_with_shelf(s.shelf_sales, s.shelves)


def revenue_by_shelf(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return reports.revenue_by_shelf(s.shelf_sales, s.shelves)


def revenue_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_date(Store(spark, tables_dir).shelf_sales)


def revenue_by_month_shelf(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return reports.revenue_by_month_shelf(s.shelf_sales, s.shelves)


def avg_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.avg_monthly_revenue(Store(spark, tables_dir).shelf_sales, DEFAULT_YEAR)


def avg_monthly_revenue_by_shelf(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return reports.avg_monthly_revenue_by_shelf(s.shelf_sales, s.shelves, DEFAULT_YEAR)


def avg_monthly_revenue_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return reports.avg_monthly_revenue_total(s.shelf_sales, s.shelves, DEFAULT_YEAR)


def daily_sales_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return reports.daily_sales_in_month(s.shelf_sales, s.shelves, DEFAULT_MONTH)


def monthly_sales_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return reports.monthly_sales_in_year(s.shelf_sales, s.shelves, DEFAULT_YEAR)


def yearly_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return reports.yearly_sales_rollup(s.shelf_sales, s.shelves, DEFAULT_YEAR)


def previous_day_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return reports.previous_day_sales(s.shelf_sales, s.shelves, DEFAULT_AS_OF)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products(Store(spark, tables_dir).shelf_sales)


def advance_cursors(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Each shop's load cursor, from the ``shelf_cursors`` that every load writes."""
    s = Store(spark, tables_dir)
    return reports.advance_cursors(
        s.shelves, sinks.load_cursors(spark, _store_dir(spark, store_dir), base=s.shelf_sales))


def income_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year's income from shops and fairs, month by month."""
    s = Store(spark, tables_dir)
    return reports.income_statement(s.shelf_sales, s.market_payments, DEFAULT_YEAR)


def product_catalogue(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every product name with the product it stands for, written to the store
    as the lookup table ``product_catalogue``."""
    path = f"{_store_dir(spark, store_dir)}/product_catalogue"
    names = catalogue.product_catalogue(Store(spark, tables_dir).shelf_sales)
    names.write.mode("overwrite").parquet(path)
    return spark.read.schema(names.schema).parquet(path)


# --- fairs and their stored ledger -------------------------------------------

def read_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.read_markets(Store(spark, tables_dir).markets)


def read_market_payments(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                         load_id: str = "payments") -> DataFrame:
    """The typed ledger; payments without a readable time go to ``payment_rejects``."""
    payments = Store(spark, tables_dir).market_payments
    sinks.write_side_table(markets.payment_time_rejects(payments), _store_dir(spark, store_dir),
                           "payment_rejects", load_id)
    return markets.read_market_payments(payments)


def list_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.list_markets(Store(spark, tables_dir).markets)


def market_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.market_status(Store(spark, tables_dir).markets, DEFAULT_STATUS_TIME)


def markets_with_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return markets.markets_with_sales(s.markets, s.market_payments)


def market_revenue_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return markets.market_revenue_split(s.markets, s.market_payments)


def payment_type_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return markets.payment_type_by_day(s.markets, s.market_payments)


def market_subtotal(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return markets.market_subtotal(s.markets, s.market_payments)


def sales_by_market_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return markets.sales_by_market_code(s.markets, s.market_payments)


def market_sales_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return markets.market_sales_by_day(s.markets, s.market_payments)


def market_detail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return markets.market_detail_report(s.markets, s.market_payments)


def market_sale_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the payments that sellers asked to void in the chat."""
    s = Store(spark, tables_dir)
    requested = chat.parse_void_messages(s.chat_messages).selectExpr("void_id AS id")
    return markets.market_sale_by_id(s.market_payments, requested)


def running_market_subtotal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.running_market_subtotal(Store(spark, tables_dir).market_payments)


def audit_payment_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return markets.audit_payment_windows(s.markets, s.market_payments)


def resolve_market_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return markets.resolve_market_codes(s.chat_messages, s.markets)


# --- the seller chat ---------------------------------------------------------

def parse_sale_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.parse_sale_messages(Store(spark, tables_dir).chat_messages)


def parse_void_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.parse_void_messages(Store(spark, tables_dir).chat_messages)


def parse_market_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.parse_market_registrations(Store(spark, tables_dir).chat_messages)


def filter_admin_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return chat.filter_admin_requests(s.chat_messages, s.chat_admins)


def check_sale_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return chat.check_sale_owner(s.chat_messages, s.market_payments)


# --- chat sessions and the ledger they drive ------------------------------------

def chat_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return sessions.chat_sessions(s.chat_messages, s.chat_admins, s.markets)


def authorize_market_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return sessions.authorize_market_codes(s.chat_messages, s.chat_admins, s.markets)


def market_ledger(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                  load_id: str = "chat") -> DataFrame:
    """The outcome of every ledger message.  Recorded payments are appended to
    the store, voids as tombstones (``payment_voids``), the rest with its
    outcome as the reason (``chat_rejects``)."""
    s, store = Store(spark, tables_dir), _store_dir(spark, store_dir)
    fold = sessions.session_fold(s.chat_messages, s.chat_admins, s.markets)
    return _store_ledger(spark, fold, store, load_id)


def _store_ledger(spark: SparkSession, fold: DataFrame, store: str, load_id: str) -> DataFrame:
    messages = materialize(ledger.ledger_messages(fold))
    outcomes = materialize(ledger.ledger_outcomes(messages))
    recorded = outcomes.where(F.col("outcome") == F.lit("recorded")).join(
        messages.select("seq", "ts", "username"), "seq")
    sinks.append_market_payments(spark, store, ledger.stored_payments(recorded), load_id)
    voided = outcomes.where(F.col("outcome") == F.lit("voided"))
    sinks.write_side_table(voided.select("seq", "chat_id", F.col("payment_id").alias("sale_id")),
                           store, sinks.PAYMENT_VOIDS, load_id)
    refused = outcomes.where(~F.col("outcome").isin("recorded", "voided"))
    sinks.write_side_table(refused.select("seq", "chat_id", "kind", F.col("outcome").alias("reason")),
                           store, "chat_rejects", load_id)
    return outcomes


def apply_voids(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                load_id: str = "voids") -> DataFrame:
    """Stored payments that their sellers voided in the chat, with what is left
    of their fair's total.  They are kept in ``removed_payments``, and the
    store's payments are read without them."""
    s, store = Store(spark, tables_dir), _store_dir(spark, store_dir)
    live = sinks.store_market_payments(spark, store, load_id, s.market_payments)
    messages = ledger.ledger_messages(sessions.session_fold(s.chat_messages, s.chat_admins, s.markets))
    removed = materialize(ledger.stored_voids(messages, live))
    sinks.write_side_table(removed, store, sinks.REMOVED_PAYMENTS, load_id)
    totals = sinks.store_market_payments(spark, store, base=s.market_payments).groupBy("market_id").agg(
        F.sum(F.col("revenue").cast("decimal(38,0)")).alias("market_total"))
    return removed.join(totals, removed["market_id"].eqNullSafe(totals["market_id"]), "left").drop(
        totals["market_id"])


def register_markets(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                     load_id: str = "registrations") -> DataFrame:
    """Newly registered fairs, appended to the store; refused registrations go
    to ``registration_rejects``."""
    s, store = Store(spark, tables_dir), _store_dir(spark, store_dir)
    known = s.markets.unionByName(sinks.store_markets(spark, store, exclude_load=load_id))
    fold = sessions.session_fold(s.chat_messages, s.chat_admins, known)
    return _store_registrations(spark, fold, known, store, load_id).orderBy("seq")


def _store_registrations(spark: SparkSession, fold: DataFrame, known: DataFrame, store: str,
                         load_id: str) -> DataFrame:
    typed = materialize(ledger.registrations(fold))
    fairs = materialize(ledger.register_markets(typed, known))
    sinks.append_markets(spark, store, fairs, load_id)
    sinks.write_side_table(ledger.registration_rejects(typed), store, "registration_rejects", load_id)
    return fairs


# --- loading landed reports -------------------------------------------------------

DEFAULT_BACKFILL_AS_OF = dt.date(2025, 12, 31)


def _documents(spark: SparkSession, tables_dir: str, mails: bool = True,
               pages: bool = True) -> tuple[Store, DataFrame]:
    s = Store(spark, tables_dir)
    return s, ingest.decode_documents(s.report_mails.where(F.lit(mails)),
                                      s.portal_pages.where(F.lit(pages)), s.shelves, _tasks(spark))


def _tasks(spark: SparkSession) -> int:
    """Tasks that decode documents: as many as the session has for a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scan_mail_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.scan_mail_archive(Store(spark, tables_dir).report_mails, _tasks(spark))


def filter_report_mail(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return ingest.filter_report_mail(s.report_mails, s.shelves)


def latest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.latest_reports(Store(spark, tables_dir).report_mails, n=1)


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.classify_documents(_documents(spark, tables_dir)[1])


def html_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.html_table_rows(_documents(spark, tables_dir)[1])


def _mail_lines(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("doc_id").alias("uid"), "pos", "shelf_id", "name", "count",
                        "revenue", "date")


def ingest_sectioned_report(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                            load_id: str = "sectioned") -> DataFrame:
    """Lines of sectioned mail; rows that cannot be read go to the store's rejects."""
    _, docs = _documents(spark, tables_dir, pages=False)
    lines, rejects = ingest.split_outcome(ingest.sectioned_lines(docs))
    sinks.write_rejects(rejects, _store_dir(spark, store_dir), load_id)
    return _mail_lines(lines)


def ingest_daily_report(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                        load_id: str = "daily") -> DataFrame:
    """Lines of one-day mail; rows and mails that cannot be read go to the rejects."""
    _, docs = _documents(spark, tables_dir, pages=False)
    lines, rejects = ingest.split_outcome(*ingest.daily_lines(docs))
    sinks.write_rejects(rejects, _store_dir(spark, store_dir), load_id)
    return _mail_lines(lines)


def ingest_portal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, _ = ingest.split_outcome(ingest.portal_lines(_documents(spark, tables_dir, mails=False)[1]))
    return lines.select("doc_id", "pos", "shelf_id", "name", "count", "revenue", "date")


def ingest_xlsx_report(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                       load_id: str = "xlsx") -> DataFrame:
    """Lines of workbooks; rows and workbooks that cannot be read go to the rejects."""
    _, docs = _documents(spark, tables_dir, pages=False)
    lines, rejects = ingest.split_outcome(*ingest.xlsx_lines(docs))
    sinks.write_rejects(rejects, _store_dir(spark, store_dir), load_id)
    return lines.select(F.col("doc_id").alias("uid"), "attachment", F.col("pos").alias("row"), "shelf_id", "name",
                        "count", "revenue", "date")


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rejects = ingest.parsed_lines(_documents(spark, tables_dir)[1])
    return rejects.select(*ingest.REJECT_COLUMNS)


def ingest_shelf_reports(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                         load_id: str = "reports") -> DataFrame:
    """New lines of all landed reports, appended to the store with the load's
    rejects and the cursors it leads to."""
    store = _store_dir(spark, store_dir)
    s, docs = _documents(spark, tables_dir)
    parsed, rejects = ingest.parsed_lines(docs)
    cursors = sinks.load_cursors(spark, store, load_id, s.shelf_sales)
    lines = materialize(ingest.new_lines(parsed, docs, cursors))
    sinks.append_sale_lines(spark, store, lines, load_id, s.shelf_sales)
    sinks.write_rejects(rejects, store, load_id)
    return lines


def backfill_shelf_reports(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                           load_id: str = "backfill") -> DataFrame:
    """Lines of days the store lacks, appended to it."""
    store = _store_dir(spark, store_dir)
    s, docs = _documents(spark, tables_dir)
    sales = sinks.store_sales(spark, store, load_id, s.shelf_sales)
    lines = materialize(ingest.missing_lines(ingest.parsed_lines(docs)[0], docs, sales))
    sinks.append_sale_lines(spark, store, lines, load_id, s.shelf_sales)
    return lines


def restate_shop_days(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                      load_id: str = "restated") -> DataFrame:
    """Replace every reported shop day in the store by its latest report, if the
    two differ, and list what was stored before and after."""
    store = _store_dir(spark, store_dir)
    s, docs = _documents(spark, tables_dir)
    latest = materialize(repairs.latest_lines(ingest.parsed_lines(docs)[0], docs))
    days = materialize(repairs.compare_days(latest, sinks.store_sales(spark, store, load_id, s.shelf_sales)))
    changed = latest.join(days.where("changed"), ["shelf_id", "date"], "left_semi")
    sinks.append_sale_lines(spark, store, changed, load_id, s.shelf_sales, restate=True)
    return days


def shop_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of the shelf price that each shop pays out, per month, from the
    latest report of every day."""
    docs = _documents(spark, tables_dir)[1]
    return reports.shop_payouts(repairs.latest_lines(materialize(ingest.priced_lines(docs)), docs))


def remove_double_loads(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                        load_id: str = "doubles") -> DataFrame:
    """Lines that were loaded a second time.  They are kept in ``removed_sales``,
    and the store's sales are read without them."""
    s, store = Store(spark, tables_dir), _store_dir(spark, store_dir)
    doubles = materialize(repairs.double_loads(sinks.store_sales(spark, store, load_id, s.shelf_sales)))
    sinks.write_side_table(doubles, store, sinks.REMOVED_SALES, load_id)
    return doubles


def missing_report_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return ingest.missing_report_days(s.shelves, s.portal_pages, DEFAULT_BACKFILL_AS_OF)


def stage_and_load_sale_lines(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                              load_id: str = "staged") -> DataFrame:
    """Parse every landed report, stage each feed as JSON Lines in its folder of
    the store's ``staging``, read all staging back and append it."""
    s, docs = _documents(spark, tables_dir)
    store = _store_dir(spark, store_dir)
    staged = ingest.stage_sale_lines(spark, docs, f"{store}/staging")
    sinks.append_staged_lines(spark, store, staged, load_id, s.shelf_sales)
    return staged


def migrate_legacy_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Move the four tables of texts into typed tables in the store's folder
    ``typed``; rows with broken dates or references are left out and listed."""
    s = Store(spark, tables_dir)
    judged = migration.judge_rows(s.shelves, s.shelf_sales, s.markets, s.market_payments)
    return migration.migrate(judged, f"{_store_dir(spark, store_dir)}/typed")


def build_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                load_id: str = "setup") -> DataFrame:
    """Build a store from landed reports and the chat alone, then read it back:
    rows, revenue and first and last date per shop and per fair.

    Shops and fairs are taken as given, with the fairs registered in the chat
    added.  Rejects, refusals, voids and cursors are written as in the single
    jobs.  Running it again leaves the same store.
    """
    s, store = Store(spark, tables_dir), _store_dir(spark, store_dir)
    sinks.create_tables(spark, store, {"shelves": s.shelves, "markets": s.markets})

    docs = _documents(spark, tables_dir)[1]
    parsed, rejects = ingest.parsed_lines(docs)
    lines = materialize(ingest.missing_lines(parsed, docs, sinks.store_sales(spark, store, load_id)))
    sinks.append_sale_lines(spark, store, lines, load_id)
    sinks.write_rejects(rejects, store, load_id)

    fold = materialize(sessions.session_fold(s.chat_messages, s.chat_admins, s.markets))
    _store_registrations(spark, fold, sinks.store_markets(spark, store, load_id), store, load_id)
    _store_ledger(spark, fold, store, load_id)
    return admin.store_summary(sinks.store_sales(spark, store), sinks.store_market_payments(spark, store))


def load_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Audit of a writable store's loads: per load and shop, lines appended
    and rejected."""
    loads, rejects = sinks.store_loads(spark, store_dir)
    return ingest.load_history(loads, rejects)


# Shops the store is seeded with when its tables are first created.
DEFAULT_SEEDS = [(1, "Shelf 1"), (2, "Shelf 2"), (3, "Shelf 3")]


def init_tables(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Create the store's tables where absent, with the seed shops whose ids are
    missing.  Returns the existing shops, unchanged, and the added ones."""
    shelves = Store(spark, tables_dir).shelves
    seeds = spark.createDataFrame(DEFAULT_SEEDS, "shelf_id bigint, name string")
    added = sinks.init_tables(spark, _store_dir(spark, store_dir), sinks.seed_shelves(shelves, seeds))
    return shelves.select("shelf_id", "name").unionByName(added)


# --- admin tools ---------------------------------------------------------------------

DEFAULT_ADHOC_QUERY = (
    "SELECT shelf_id, COUNT(*) AS lines, SUM(revenue) AS revenue "
    "FROM shelf_sales WHERE date >= :since GROUP BY shelf_id")
DEFAULT_ADHOC_ARGS = {"since": dt.date(2025, 1, 1)}


def adhoc_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    tables = {name: getattr(s, name) for name in admin.STORE_VIEWS}
    return admin.adhoc_sql(spark, tables, DEFAULT_ADHOC_QUERY, DEFAULT_ADHOC_ARGS)


def report_menu_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return admin.report_menu_refresh(s.shelf_sales, s.shelves, DEFAULT_AS_OF)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return admin.approx_top_products(Store(spark, tables_dir).shelf_sales)


def ledger_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments recorded from the chat and not voided, as the stored ledger holds them."""
    s = Store(spark, tables_dir)
    return ledger.ledger_payments(s.chat_messages, s.chat_admins, s.markets)


def suspect_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fair payments that were probably typed with an extra zero."""
    return markets.suspect_payments(Store(spark, tables_dir).market_payments)


def forecast_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each product that each shop will sell in the next four weeks."""
    return forecast.forecast_demand(Store(spark, tables_dir).shelf_sales)
