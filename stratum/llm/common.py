"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import store

BATCH_ROWS = 512

stored = store.interim


def bounded_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers ``BATCH_ROWS`` at a time, as whole texts are
    long: Spark's 10,000 would be held several times over in each task.

    Spark reads the setting when a result is computed, so the session keeps it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit("")).alias("text")


def slices(batches: Iterable[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that what a task builds from one stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
