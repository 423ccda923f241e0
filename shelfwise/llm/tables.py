"""Reading corpus tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import new_work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the session's shared checkpoint folder and read
    it back: later steps neither recompute it nor depend on the executors that
    computed it."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_texts(docs: DataFrame, make_test: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """The rows whose ``text`` passes a test, with all their columns and without
    moving them.  ``make_test`` prepares the test once per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = make_test()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([test(text.as_py()) for text in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
