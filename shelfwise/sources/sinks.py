"""Writing the sales store: table creation, loads, rejects and staging files.

A writable store is a folder with one Parquet table per name (the same
layout the readers use) plus append-only load partitions:

``shelf_sales_loads/load_id=<id>/`` holds the lines appended by one load and
``ingest_rejects/load_id=<id>/`` its rejects; ``markets_loads`` and
``market_payments_loads`` hold registered fairs and recorded payments the
same way.  Side tables (voids, refused messages) are written by
``write_side_table``.  Each load overwrites only its own partition, also when
it has no rows, so replaying a failed load writes nothing twice and leaves
nothing behind, and no other load's file is ever rewritten.

Nothing is deleted in place either.  Lines of a corrected shop day go to
``shelf_sales_restated`` and hide that day's lines with lower ids;
``removed_sales``, ``payment_voids`` and ``removed_payments`` name single rows
that no longer count.  ``store_sales`` and ``store_market_payments`` read the
store with all of that applied.

``shelf_cursors`` keeps the last date and the highest id of every load and
shop, so that a new load finds both without reading the sales.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shelfwise.operators.prefix import ordered_row_numbers
from shelfwise.session import materialize
from shelfwise.sources.store import MARKET_PAYMENTS, MARKETS, SCHEMAS, SHELF_SALES, SHELVES

STORE_TABLES = {"shelves": SHELVES, "shelf_sales": SHELF_SALES, "markets": MARKETS,
                "market_payments": MARKET_PAYMENTS}
SALES_LOADS = "shelf_sales_loads"
MARKET_LOADS = "markets_loads"
PAYMENT_LOADS = "market_payments_loads"
RESTATED = "shelf_sales_restated"
REMOVED_SALES = "removed_sales"
PAYMENT_VOIDS = "payment_voids"
REMOVED_PAYMENTS = "removed_payments"
CURSORS = "shelf_cursors"
BASE_CURSORS = "shelf_cursors_base"
REJECTS = "ingest_rejects"

CURSOR_SCHEMA = T.StructType([T.StructField("shelf_id", T.LongType()), T.StructField("last_date", T.DateType()),
                              T.StructField("top_id", T.LongType())])

REJECT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("doc_id", T.LongType()),
    T.StructField("shelf_id", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("reason", T.StringType()), T.StructField("raw", T.StringType()),
])


def _path(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/{name}.parquet" if name in SCHEMAS else \
        f"{store_dir.rstrip('/')}/{name}"


def _read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        # a filter that is never true, so that joins with it cost nothing
        return spark.createDataFrame([], schema).where(F.lit(False))


def _loads(spark: SparkSession, store_dir: str, table: str, schema: T.StructType,
           exclude_load: str | None = None) -> DataFrame:
    """The partitions of all loads, with ``load_id``, but for one."""
    full = T.StructType(schema.fields + [T.StructField("load_id", T.StringType())])
    loads = _read_optional(spark, _path(store_dir, table), full)
    return loads if exclude_load is None else loads.where(F.col("load_id") != F.lit(exclude_load))


def seed_shelves(shelves: DataFrame, seeds: DataFrame) -> DataFrame:
    """Seed rows whose shelf id is not taken yet (a taken id keeps its name)."""
    return (seeds.select(F.col("shelf_id").cast("long"), F.col("name").cast("string"))
            .dropDuplicates(["shelf_id"])
            .join(shelves.select("shelf_id"), "shelf_id", "left_anti"))


def create_tables(spark: SparkSession, store_dir: str, given: dict[str, DataFrame]) -> None:
    """Create those of the four store tables that are absent, with the ``given``
    rows or empty."""
    for name, schema in STORE_TABLES.items():
        rows = given[name] if name in given else spark.createDataFrame([], schema)
        rows.write.mode("ignore").parquet(_path(store_dir, name))


def init_tables(spark: SparkSession, store_dir: str, seeds: DataFrame) -> DataFrame:
    """Create the four store tables with their fixed schemas where absent and
    add seed shops whose ids are missing.  Running it again changes nothing."""
    create_tables(spark, store_dir, {})
    shelves_path = _path(store_dir, "shelves")
    current = spark.read.schema(SHELVES).parquet(shelves_path)
    missing = materialize(seed_shelves(current, seeds).select(
        "shelf_id", "name", F.lit(None).cast("string").alias("layout"),
        F.lit(None).cast("string").alias("report_sender")))
    missing.write.mode("append").parquet(shelves_path)
    return spark.read.schema(SHELVES).parquet(shelves_path).select("shelf_id", "name")


def _with_loads(spark: SparkSession, store_dir: str, table: str, loads_table: str,
                exclude_load: str | None) -> DataFrame:
    schema = STORE_TABLES[table]
    base = _read_optional(spark, _path(store_dir, table), schema)
    return base.unionByName(_loads(spark, store_dir, loads_table, schema, exclude_load).drop("load_id"))


def store_sales(spark: SparkSession, store_dir: str, exclude_load: str | None = None,
                base: DataFrame | None = None) -> DataFrame:
    """The store's sales lines: the base table (with ``base``, sales kept
    elsewhere) and every committed load, without removed lines and with each
    restated shop day as last restated.  One load can be left out, so that a
    replayed load sees the store as it was before its first attempt."""
    lines = _with_loads(spark, store_dir, "shelf_sales", SALES_LOADS, exclude_load)
    if base is not None:
        lines = lines.unionByName(base.select(*lines.columns))
    restated = _loads(spark, store_dir, RESTATED, SHELF_SALES, exclude_load)
    # one row per restated shop day
    since = restated.groupBy("load_id", "shelf_id", "date").agg(F.min("id").alias("_first")) \
        .groupBy("shelf_id", "date").agg(F.max("_first").alias("_first"))
    lines = (lines.unionByName(restated.drop("load_id")).join(since, ["shelf_id", "date"], "left")
             .where(F.col("_first").isNull() | (F.col("id") >= F.col("_first"))))
    removed = _loads(spark, store_dir, REMOVED_SALES, SHELF_SALES, exclude_load).select("id")
    return lines.join(removed, "id", "left_anti").select(*SHELF_SALES.fieldNames())


def store_markets(spark: SparkSession, store_dir: str,
                  exclude_load: str | None = None) -> DataFrame:
    """The store's fairs: the base table plus every committed registration load."""
    return _with_loads(spark, store_dir, "markets", MARKET_LOADS, exclude_load)


def store_market_payments(spark: SparkSession, store_dir: str, exclude_load: str | None = None,
                          base: DataFrame | None = None) -> DataFrame:
    """The store's live fair payments: the base table (with ``base``, payments
    kept elsewhere) without the removed ones, and those recorded from the chat
    without the voided ones.  The two have separate ids."""
    stored = _read_optional(spark, _path(store_dir, "market_payments"), MARKET_PAYMENTS)
    if base is not None:
        stored = stored.unionByName(base.select(*stored.columns))
    ids = T.StructType([T.StructField("id", T.LongType())])
    removed = _loads(spark, store_dir, REMOVED_PAYMENTS, ids, exclude_load).select("id")
    recorded = _loads(spark, store_dir, PAYMENT_LOADS, MARKET_PAYMENTS, exclude_load).drop("load_id")
    voids = T.StructType([T.StructField("sale_id", T.LongType())])
    voided = _loads(spark, store_dir, PAYMENT_VOIDS, voids, exclude_load).select(F.col("sale_id").alias("id"))
    return stored.join(removed, "id", "left_anti").unionByName(recorded.join(voided, "id", "left_anti"))


def _overwrite_partition(rows: DataFrame, path: str, load_id: str) -> None:
    if not re.fullmatch(r"[\w.-]+", load_id):
        raise ValueError(f"a load id has letters, digits, dots, dashes and underscores only: {load_id!r}")
    rows.write.mode("overwrite").parquet(f"{path}/load_id={load_id}")


def _cursors_of(sales: DataFrame) -> DataFrame:
    return sales.groupBy("shelf_id").agg(F.max("date").alias("last_date"), F.max("id").alias("top_id"))


def load_cursors(spark: SparkSession, store_dir: str, exclude_load: str | None = None,
                 base: DataFrame | None = None) -> DataFrame:
    """Per shop, the latest date (``last_date``) and highest id (``top_id``) ever
    loaded.  The base table never changes, so its figures are saved once, by the
    first load; every load saves its own."""
    path = _path(store_dir, BASE_CURSORS)
    if _read_optional(spark, path, CURSOR_SCHEMA).isEmpty():
        sales = _read_optional(spark, _path(store_dir, "shelf_sales"), SHELF_SALES)
        if base is not None:
            sales = sales.unionByName(base.select(*sales.columns))
        _cursors_of(sales).write.mode("overwrite").parquet(path)
    saved = _read_optional(spark, path, CURSOR_SCHEMA).unionByName(
        _loads(spark, store_dir, CURSORS, CURSOR_SCHEMA, exclude_load).drop("load_id"))
    return saved.groupBy("shelf_id").agg(F.max("last_date").alias("last_date"), F.max("top_id").alias("top_id"))


def append_sale_lines(spark: SparkSession, store_dir: str, lines: DataFrame, load_id: str,
                      base: DataFrame | None = None, restate: bool = False) -> DataFrame:
    """Append one load's lines under new ids above all ids ever used (``base``
    adds sales kept elsewhere), numbered in document order; returns the
    committed rows.  With ``restate`` they replace all earlier lines of their
    shop days."""
    cursors = load_cursors(spark, store_dir, load_id, base)
    top = cursors.agg(F.coalesce(F.max("top_id"), F.lit(0))).scalar()
    source_rank = F.when(F.col("source") == F.lit("mail"), F.lit(0)).otherwise(F.lit(1))
    block = source_rank * F.lit(1 << 46) + F.floor(F.col("doc_id") / F.lit(256)).cast("long")
    numbered = ordered_row_numbers(lines, block, ["source", "doc_id", "pos", "name"], "_n")
    rows = materialize(numbered.select((top + F.col("_n")).cast("long").alias("id"), "shelf_id", "name",
                                       "count", "revenue", "date"))
    _overwrite_partition(rows, _path(store_dir, RESTATED if restate else SALES_LOADS), load_id)
    _overwrite_partition(_cursors_of(rows), _path(store_dir, CURSORS), load_id)
    return rows


def store_loads(spark: SparkSession, store_dir: str) -> tuple[DataFrame, DataFrame]:
    """The lines and the rejects of every committed load, each with ``load_id``."""
    return (_loads(spark, store_dir, SALES_LOADS, SHELF_SALES),
            _loads(spark, store_dir, REJECTS, REJECT_SCHEMA))


def write_side_table(rows: DataFrame, store_dir: str, name: str, load_id: str) -> None:
    """Write one load's rows of a table that only accompanies the store."""
    _overwrite_partition(rows, _path(store_dir, name), load_id)


def append_staged_lines(spark: SparkSession, store_dir: str, staged: DataFrame, load_id: str,
                        base: DataFrame) -> DataFrame:
    """Append lines read from staging, which no longer know their document:
    they are numbered in the order of a hash, so that no shop or day is hot."""
    spread = F.pmod(F.xxhash64("shelf_id", "date", "name", "revenue", "count"), F.lit(1 << 20))
    lines = staged.select("*", F.col("feed").alias("source"), spread.alias("doc_id"),
                          F.lit(None).cast("int").alias("pos"))
    return append_sale_lines(spark, store_dir, lines, load_id, base)


def write_rejects(rejects: DataFrame, store_dir: str, load_id: str) -> None:
    _overwrite_partition(rejects.select(*REJECT_SCHEMA.fieldNames()), _path(store_dir, REJECTS), load_id)


def append_markets(spark: SparkSession, store_dir: str, markets: DataFrame,
                   load_id: str) -> DataFrame:
    """Append registered fairs (numbered above the store's ids, e.g. by the
    registration job run against ``store_markets``) as load ``load_id``;
    a replayed load rewrites only its own partition.  Returns the store's fairs."""
    rows = markets.select(*[F.col(f.name).cast(f.dataType) for f in MARKETS.fields])
    _overwrite_partition(rows, _path(store_dir, MARKET_LOADS), load_id)
    return store_markets(spark, store_dir)


def append_market_payments(spark: SparkSession, store_dir: str, payments: DataFrame,
                           load_id: str) -> DataFrame:
    """Append recorded fair payments (their ids are the chat message seqs, so
    they never collide) as load ``load_id``, idempotently.  Returns the
    store's payments."""
    rows = payments.select(*[F.col(f.name).cast(f.dataType) for f in MARKET_PAYMENTS.fields])
    _overwrite_partition(rows, _path(store_dir, PAYMENT_LOADS), load_id)
    return store_market_payments(spark, store_dir)


STAGING_SCHEMA = T.StructType([
    T.StructField("shelf_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("count", T.LongType()), T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("date", T.DateType()),
])


def write_staging(lines: DataFrame, staging_dir: str, feeds: Iterable[str]) -> None:
    """Each of the ``feeds`` overwrites its own staging folder (``feed=<name>``),
    also when it has no lines, with JSON Lines of shelf_id, name, count, revenue
    (two decimals) and ISO date."""
    lines = materialize(lines.select("feed", *STAGING_SCHEMA.fieldNames()))
    for feed in feeds:
        (lines.where(F.col("feed") == F.lit(feed)).drop("feed").write.mode("overwrite")
         .option("dateFormat", "yyyy-MM-dd").json(f"{staging_dir}/feed={feed}"))


def read_staging(spark: SparkSession, staging_dir: str) -> DataFrame:
    """All staging folders read back with the fixed line schema."""
    schema = T.StructType(STAGING_SCHEMA.fields + [T.StructField("feed", T.StringType())])
    return (spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(staging_dir)
            .select("feed", *[f.name for f in STAGING_SCHEMA.fields]))
