"""Streaming jobs over the input tables, each read as a stream of its files.

Each job runs its query until all available input is processed (``availableNow``), with
its checkpoint and change log in a fresh folder below the shared checkpoint folder, and
returns the current table built from the change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from lodestone import preset
from lodestone.jobs import claims_sql
from lodestone.jobs.listing import DEFAULT_LISTING_URL, REGION_LOAD_STATE_SQL
from lodestone.plans.publish import read_published
from lodestone.plans.store import Store
from lodestone.session import new_work_dir
from lodestone.sources import archives as ar
from lodestone.sources.tables import read_stream_table, read_table
from lodestone.streaming import changelog as chg
from lodestone.streaming import queries as sq
from lodestone.streaming.site import refresh_writer


def _run_changes(spark: SparkSession, updates: DataFrame, key: list[str], name: str) -> DataFrame:
    work = new_work_dir(spark, name)
    changes = f"{work}/changes"
    writer = updates.writeStream.outputMode("update").foreachBatch(chg.batch_writer(changes))
    chg.run_until_done(writer, f"{work}/checkpoint")
    return chg.current(chg.read_changes(spark, changes, _with_batch(updates.schema)), key)


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch_id", LongType())])


def stream_load_state(spark: SparkSession, root: str) -> DataFrame:
    """Per-region load state kept current from the load log as attempts arrive."""
    log = read_stream_table(spark, root, "load_history")
    return _run_changes(spark, sq.load_state_updates(log), ["url", "uf"], "stream-load-state")


def stream_latest_publication(spark: SparkSession, root: str) -> DataFrame:
    """Per directory and region, the publication time on the most recently fetched listing."""
    pages = read_stream_table(spark, root, "listing_pages")
    return _run_changes(
        spark, sq.latest_publication_updates(pages), ["url", "uf"], "stream-publication"
    )


def stream_clean_claims(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows kept current as raw records arrive."""
    raw = read_stream_table(spark, root, "claim_rows")
    out = _run_changes(
        spark, sq.clean_claim_updates(raw), list(preset.DEDUP_KEY), "stream-clean"
    )
    return out.select(*preset.CLEAN_COLUMNS)


def stream_build_entities(spark: SparkSession, root: str) -> DataFrame:
    """The entity table kept current as raw records arrive.

    Two chained queries: the first keeps the first row per claim, phase and region and
    logs each change; the second reads that log as a stream and keeps each claim's entity
    row in state.
    """
    work = new_work_dir(spark, "stream-entities")
    raw = read_stream_table(spark, root, "claim_rows")
    clean_updates = sq.clean_claim_updates(raw)
    clean_changes = f"{work}/clean-changes"
    writer = clean_updates.writeStream.outputMode("update").foreachBatch(
        chg.batch_writer(clean_changes)
    )
    chg.run_until_done(writer, f"{work}/clean-checkpoint")
    schema = _with_batch(clean_updates.schema)
    changes_stream = (
        spark.readStream.schema(schema).option("basePath", clean_changes).parquet(clean_changes)
    )
    entity_changes = f"{work}/entity-changes"
    writer = sq.entity_updates(changes_stream).writeStream.outputMode("update").foreachBatch(
        chg.batch_writer(entity_changes)
    )
    chg.run_until_done(writer, f"{work}/entity-checkpoint")
    out_schema = _with_batch(sq.entity_updates(changes_stream).schema)
    current = chg.current(chg.read_changes(spark, entity_changes, out_schema), ["numero", "ano"])
    return current.select(*preset.ENTITY_COLUMNS)


def stream_archive_decode(spark: SparkSession, root: str) -> DataFrame:
    """Records of archives decoded as they land, each path once; errors to a side folder."""
    work = new_work_dir(spark, "stream-archives")
    files = ar.normalize_files(read_table(spark, root, "region_archives"))
    layouts = ar.table_layouts(ar.inspect_archives(files))
    landed = ar.normalize_files(read_stream_table(spark, root, "region_archives"))
    once = landed.dropDuplicates(["path"])
    rows, errors = f"{work}/rows", f"{work}/errors"
    writer = once.writeStream.outputMode("append").foreachBatch(
        sq.decode_batch_writer(rows, errors, layouts, preset.DBF_CHARSET)
    )
    chg.run_until_done(writer, f"{work}/checkpoint")
    out_schema = _with_batch(ar.tag_region(ar.scan_dbf(files, layouts)).schema)
    return chg.read_changes(spark, rows, out_schema).drop("batch_id")


def stream_refresh(
    spark: SparkSession, root: str, url: str = DEFAULT_LISTING_URL, work: str | None = None
) -> DataFrame:
    """processos, republished whenever the directory serves a region's newer archive.

    With the ``work`` folder of an earlier run, it goes on where that run stopped.
    """
    work = work or new_work_dir(spark, "stream-refresh")
    site = read_stream_table(spark, root, "site_files")
    chg.run_until_done(site.writeStream.foreachBatch(refresh_writer(work, url)), f"{work}/checkpoint")
    return read_published(spark, Store(f"{work}/store").published, "processos")


# Reference SQL (DuckDB): a stream's final table equals the batch result over the table.
STREAM_LOAD_STATE_SQL = REGION_LOAD_STATE_SQL
STREAM_CLEAN_CLAIMS_SQL = claims_sql.CLEAN_CLAIMS_SQL
STREAM_BUILD_ENTITIES_SQL = claims_sql.BUILD_ENTITIES_SQL
