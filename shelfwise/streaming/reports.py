"""Loading shop reports as a stream over newly landed mail and pages.

Landed documents (one Parquet row per mail or page, in landing order) are
read as a file stream.  Each micro-batch is decoded and parsed like the
batch load; what it needs from earlier batches is read from their
committed partitions: the last line date each shop's earlier documents
reached (the overlap rule) and the saved load cursors.
Every output of batch ``n`` goes to a partition ``batch_id=n``, and appended
store lines to load ``stream-<n>``, so a replayed batch appends nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.plans import ingest
from shelfwise.sources import sinks
from shelfwise.streaming.chat import FILES_PER_BATCH, _earlier, _write_batch

LANDED_DOCUMENT = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("doc_id", T.LongType()),
    T.StructField("mailbox", T.StringType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("important", T.BooleanType()), T.StructField("raw", T.BinaryType()),
    T.StructField("shelf_id", T.LongType()), T.StructField("report_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("doc_id", T.LongType()),
    T.StructField("pos", T.IntegerType()), T.StructField("shelf_id", T.LongType()),
    T.StructField("name", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("revenue", T.DecimalType(18, 2)), T.StructField("date", T.DateType()),
])
SEEN_SCHEMA = T.StructType([T.StructField("shelf_id", T.LongType()),
                            T.StructField("seen_through", T.DateType())])


def landed_mails(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("source") == F.lit("mail")).select(
        F.col("doc_id").alias("uid"), "mailbox", "received_at", "important", "raw")


def landed_pages(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("source") == F.lit("page")).select(
        "doc_id", "shelf_id", "report_date", "fetched_at", "url", "html")


def load_batch(spark: SparkSession, landed: DataFrame, shelves: DataFrame,
               initial_sales: DataFrame, out_dir: str, batch_id: int) -> None:
    """Load one micro-batch of landed documents."""
    docs = ingest.decode_documents(landed_mails(landed), landed_pages(landed), shelves,
                                   int(spark.conf.get("spark.sql.shuffle.partitions")))
    lines, rejects = ingest.parsed_lines(docs)
    prior_seen = (_earlier(spark, f"{out_dir}/seen", SEEN_SCHEMA, batch_id)
                  .groupBy("shelf_id").agg(F.max("seen_through").alias("seen_through")))
    kept = ingest.drop_report_overlap(lines, docs, prior_seen)
    cursors = sinks.load_cursors(spark, out_dir, f"stream-{batch_id}", initial_sales)
    fresh = ingest.apply_cursors(kept, cursors).select(*ingest.LINE_COLUMNS).persist()
    try:
        _write_batch(fresh, f"{out_dir}/lines", batch_id)
        _write_batch(ingest.seen_through(lines), f"{out_dir}/seen", batch_id)
        _write_batch(rejects.select(*ingest.REJECT_COLUMNS), f"{out_dir}/rejects", batch_id)
        sinks.append_sale_lines(spark, out_dir, fresh, f"stream-{batch_id}", base=initial_sales)
    finally:
        fresh.unpersist()


def run_report_stream(spark: SparkSession, landing_dir: str, shelves: DataFrame,
                      initial_sales: DataFrame, out_dir: str, checkpoint_dir: str,
                      files_per_batch: int = FILES_PER_BATCH) -> None:
    """Load every landed document not yet processed, then stop (availableNow)."""
    stream = (spark.readStream.schema(LANDED_DOCUMENT).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))

    def sink(batch: DataFrame, batch_id: int) -> None:
        load_batch(spark, batch, shelves, initial_sales, out_dir, batch_id)

    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def loaded_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    full = T.StructType(LINE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(f"{out_dir}/lines").drop("batch_id")
