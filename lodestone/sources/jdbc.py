"""Appending a table to a relational database over JDBC.

Every executor task opens its own connection and inserts its partition in batches, so
the load is parallel and never passes through the driver. Columns are matched by name
against the existing target table. Each partition commits on its own: a failed job can
leave some partitions inserted, so a target meant to change atomically should be loaded
through a staging step of the database's own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

DEFAULT_BATCH_SIZE = 10_000


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    connections: int | None = None,
) -> None:
    """Append every row of ``df`` to ``table`` in batches of ``batch_size`` rows.

    ``connections`` caps the parallel connections (Spark coalesces to that many
    partitions before writing).
    """
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(int(batch_size)))
    if connections:
        writer = writer.option("numPartitions", str(int(connections)))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def replace_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Replace a table's rows, keeping its declared schema (truncate, then append).

    Not atomic across partitions or tables; readers can see a partly loaded table.
    """
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("truncate", "true")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(int(batch_size)))
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
