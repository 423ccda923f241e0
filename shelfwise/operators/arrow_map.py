"""Run a small per-row Python decoder over Arrow batches (``mapInArrow``).

Used only where the work is decoding an opaque document (MIME, HTML, XLSX);
all other logic stays in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


# Rows decoded at once: their objects take many times the space of the batch they
# come in, so a whole batch of documents would fill a worker's memory.
ROWS_AT_ONCE = 200


def map_rows(df: DataFrame, fn: Callable[[dict], dict | None], schema: T.StructType,
             tasks: int | None = None) -> DataFrame:
    """Apply ``fn`` to every row (a dict of the input columns); it returns a
    dict of the output columns, or None to drop the row.  The rows are first
    dealt to ``tasks`` tasks, or left where they are if None."""
    arrow_schema = to_arrow_schema(schema)
    if tasks is not None:
        df = df.repartition(tasks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE).to_pylist()
                out = [r for r in map(fn, rows) if r is not None]
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return df.mapInArrow(run, schema)
