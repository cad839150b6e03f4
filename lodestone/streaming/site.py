"""Keeping the published tables current from a stream of a register server's answers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.plans import history as hs
from lodestone.plans.refresh import check_and_publish
from lodestone.plans.store import Store


def refresh_writer(work: str, url: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: publish processos and fases from each region's latest archive.

    A batch's readable archives and their clean rows are kept below ``work``, in folders of that
    batch, overwritten on replay. Then both tables are built from the latest version of each
    region among all batches, so neither order of arrival nor batching matters. Archives with
    an error change nothing and are listed in ``work``/errors.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        served, files, inspected = hs.served_archives(batch, url)
        errors = inspected.select("path", F.coalesce("error", "table_error").alias("error")).where("error is not null")
        versions, rows = hs.decoded_versions(served, files, inspected)
        for name, found in (("errors", errors), ("versions", versions), ("rows", rows)):
            found.write.mode("overwrite").parquet(f"{work}/{name}/batch_id={batch_id}")

        file_id = F.substring_index("path", "/", 1).cast("long")
        latest = (
            spark.read.parquet(f"{work}/versions")
            .groupBy("uf")
            .agg(F.max_by(F.struct("path", "batch_id"), F.struct("served_from", file_id, "batch_id")).alias("last"))
            .select("uf", "last.*")
        )
        # One short row per region; it also tells which batches' folders to read.
        clean = spark.read.parquet(f"{work}/rows").join(F.broadcast(latest), ["path", "batch_id"]).drop("path", "batch_id")
        check_and_publish(spark, Store(f"{work}/store"), clean)

    return write
