"""Change logs written by streaming queries, and reading their current state.

A query in update mode emits, per micro-batch, the keys whose values changed. The
``foreachBatch`` writer stores each batch under ``<path>/batch_id=<n>`` with overwrite, so
a batch replayed after a failure rewrites the same folder instead of appending twice. The
current table is the row of each key from its latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch's rows idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def read_changes(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every change row written so far, with its batch_id."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def current(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """The latest row per key (greatest batch_id), without the batch_id column."""
    w = Window.partitionBy(*key).orderBy(F.desc("batch_id"))
    return (
        changes.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .drop("_n", "batch_id")
    )


def run_until_done(writer, checkpoint: str):
    """Start a query that processes all available input, wait for it, and return it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
