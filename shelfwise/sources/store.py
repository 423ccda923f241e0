"""The store's tables and the landed raw tables, read with fixed schemas.

Each reader names its schema explicitly so a malformed or drifting file
fails fast instead of being silently re-inferred, and so Catalyst can prune
columns straight down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHELVES = T.StructType([
    T.StructField("shelf_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("report_sender", T.StringType()),
])

SHELF_SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("shelf_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("date", T.DateType()),
])

MARKETS = T.StructType([
    T.StructField("market_id", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("location", T.StringType()),
])

MARKET_PAYMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("market_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("cash", T.StringType()),
    T.StructField("sender_id", T.StringType()),
    T.StructField("sender_name", T.StringType()),
])

CHAT_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("text", T.StringType()),
])

CHAT_ADMINS = T.StructType([T.StructField("chat_id", T.LongType())])

REPORT_MAILS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mailbox", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("important", T.BooleanType()),
    T.StructField("raw", T.BinaryType()),
])

PORTAL_PAGES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("shelf_id", T.LongType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

SCHEMAS = {
    "shelves": SHELVES,
    "shelf_sales": SHELF_SALES,
    "markets": MARKETS,
    "market_payments": MARKET_PAYMENTS,
    "chat_messages": CHAT_MESSAGES,
    "chat_admins": CHAT_ADMINS,
    "report_mails": REPORT_MAILS,
    "portal_pages": PORTAL_PAGES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a store folder (``<dir>/<name>.parquet``)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Store:
    """The tables of one store folder, read lazily with their fixed schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
