"""Streaming jobs: fed in several micro-batches in reverse order, they must end where the
batch jobs end, and a restart from the checkpoint must not lose or repeat input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lodestone import preset
from lodestone.jobs import streams
from lodestone.operators import clean as cl
from lodestone.operators import entities as en
from lodestone.operators import listing as ls
from lodestone.operators import state as st
from lodestone.plans import history as hs
from lodestone.streaming import changelog as chg
from lodestone.streaming import queries as sq
from tests.compare import rows_of
from tests.conftest import data_dir


def _landing(spark, table: str, order_by: str, parts: int) -> tuple[str, object]:
    """Copy a table into ``parts`` files, newest rows first, and return (folder, schema)."""
    df = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet")
    folder = tempfile.mkdtemp(prefix=f"lodestone-{table}-")
    bucket = F.ntile(parts).over(Window.orderBy(F.desc(order_by)))
    staged = df.withColumn("_b", bucket)
    for b in range(1, parts + 1):
        staged.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/part-{b:03d}")
    return folder, df.schema


def _stream(spark, folder, schema, parts):
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", "1")
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _run(spark, updates, key):
    work = tempfile.mkdtemp(prefix="lodestone-stream-")
    changes = os.path.join(work, "changes")
    writer = updates.writeStream.outputMode("update").foreachBatch(chg.batch_writer(changes))
    chg.run_until_done(writer, os.path.join(work, "checkpoint"))
    schema = updates.schema.add("batch_id", LongType())
    return chg.current(chg.read_changes(spark, changes, schema), key), changes


def test_clean_claims_stream_matches_batch_in_any_order(spark):
    folder, schema = _landing(spark, "claim_rows", "src_row", 4)
    got, changes = _run(spark, sq.clean_claim_updates(_stream(spark, folder, schema, 4)), list(preset.DEDUP_KEY))
    batches = spark.read.parquet(changes).select("batch_id").distinct().count()
    assert batches == 4
    want = cl.clean_claims(spark.read.parquet(f"{data_dir('odd')}/claim_rows.parquet"))
    assert rows_of(got.select(*want.columns).toPandas()) == rows_of(want.toPandas())


def test_load_state_stream_matches_batch(spark):
    folder, schema = _landing(spark, "load_history", "loaded_at", 3)
    got, _ = _run(spark, sq.load_state_updates(_stream(spark, folder, schema, 3)), ["url", "uf"])
    want = st.region_load_state(spark.read.parquet(f"{data_dir('odd')}/load_history.parquet"))
    assert rows_of(got.select(*want.columns).toPandas()) == rows_of(want.toPandas())


def test_latest_publication_stream_ignores_late_pages(spark):
    folder, schema = _landing(spark, "listing_pages", "fetched_at", 3)
    got, _ = _run(spark, sq.latest_publication_updates(_stream(spark, folder, schema, 3)), ["url", "uf"])
    pages = spark.read.parquet(f"{data_dir('odd')}/listing_pages.parquet")
    _, checked = ls.parse_pages(pages)
    latest = ls.latest_entry_per_key(checked).join(pages.select("page_id", "url", "fetched_at"), "page_id")
    best = latest.groupBy("url", "uf").agg(
        F.max_by(F.struct("published_at", "page_id", "fetched_at"), F.struct("fetched_at", "page_id")).alias("b")
    ).select("url", "uf", "b.published_at", "b.page_id", "b.fetched_at")
    assert rows_of(got.select(*best.columns).toPandas()) == rows_of(best.toPandas())


def test_entity_stream_matches_batch(spark):
    folder, schema = _landing(spark, "claim_rows", "src_row", 3)
    clean_updates = sq.clean_claim_updates(_stream(spark, folder, schema, 3))
    _, changes = _run(spark, clean_updates, list(preset.DEDUP_KEY))
    change_schema = clean_updates.schema.add("batch_id", LongType())
    changes_stream = spark.readStream.schema(change_schema).option("basePath", changes).parquet(changes)
    got, _ = _run(spark, sq.entity_updates(changes_stream), ["numero", "ano"])
    want = en.build_entities(cl.clean_claims(spark.read.parquet(f"{data_dir('odd')}/claim_rows.parquet")))
    assert rows_of(got.select(*want.columns).toPandas()) == rows_of(want.toPandas())


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark):
    folder, schema = _landing(spark, "load_history", "loaded_at", 2)
    work = tempfile.mkdtemp(prefix="lodestone-restart-")
    changes, checkpoint = os.path.join(work, "changes"), os.path.join(work, "checkpoint")
    stream = _stream(spark, folder, schema, 2)
    writer = sq.load_state_updates(stream).writeStream.outputMode("update").foreachBatch(
        chg.batch_writer(changes))
    chg.run_until_done(writer, checkpoint)
    first = spark.read.parquet(changes).count()
    # A second run from the same checkpoint finds nothing new.
    chg.run_until_done(writer, checkpoint)
    assert spark.read.parquet(changes).count() == first
    extra = spark.read.parquet(f"{data_dir('sf0.001')}/load_history.parquet")
    extra.coalesce(1).write.parquet(f"{folder}/part-late")
    chg.run_until_done(writer, checkpoint)
    got = chg.current(chg.read_changes(spark, changes, sq.load_state_updates(stream).schema.add("batch_id", LongType())), ["url", "uf"])
    both = spark.read.parquet(f"{data_dir('odd')}/load_history.parquet").unionByName(extra)
    want = st.region_load_state(both)
    assert rows_of(got.select(*want.columns).toPandas()) == rows_of(want.toPandas())


@pytest.mark.parametrize("job", ["stream_archive_decode", "stream_load_state"])
def test_stream_jobs_run_over_the_tables(spark, job):
    out = getattr(streams, job)(spark, data_dir("sf0.001"))
    assert out.count() > 0


def test_archive_stream_decodes_each_path_once(spark):
    from lodestone.sources import archives as ar

    src = spark.read.parquet(f"{data_dir('sf0.001')}/region_archives.parquet")
    folder = tempfile.mkdtemp(prefix="lodestone-landed-")
    # The same landed files arrive twice, in two separate files of the stream.
    src.coalesce(1).write.parquet(f"{folder}/part-001")
    src.coalesce(1).write.parquet(f"{folder}/part-002")
    layouts = ar.table_layouts(ar.inspect_archives(ar.normalize_files(src)))
    stream = ar.normalize_files(_stream(spark, folder, src.schema, 2)).dropDuplicates(["path"])
    work = tempfile.mkdtemp(prefix="lodestone-decode-")
    rows, errors = os.path.join(work, "rows"), os.path.join(work, "errors")
    writer = stream.writeStream.outputMode("append").foreachBatch(
        sq.decode_batch_writer(rows, errors, layouts, preset.DBF_CHARSET)
    )
    chg.run_until_done(writer, os.path.join(work, "checkpoint"))
    got = spark.read.parquet(rows).drop("batch_id")
    want = ar.tag_region(ar.scan_dbf(ar.normalize_files(src), layouts))
    assert rows_of(got.select(*want.columns).toPandas()) == rows_of(want.toPandas())
    failed = {r.path for r in spark.read.parquet(errors).collect()}
    assert failed == {r.path for r in ar.inspect_archives(src).collect() if r.error or r.table_error}


def test_refresh_stream_goes_on_and_ends_with_the_latest_archives(spark, tmp_path):
    site = spark.read.parquet(f"{data_dir('odd')}/site_files.parquet")
    late = F.col("file_id") % 2 == 0
    root, work = str(tmp_path / "in"), str(tmp_path / "work")
    table = f"{root}/site_files.parquet"
    site.where(~late).write.parquet(table)
    streams.stream_refresh(spark, root, work=work)
    # The rest, and an archive that arrives again.
    site.where(late).unionByName(site.where(~late & F.col("url").endswith(".zip")).limit(1)).write.mode("append").parquet(table)
    found = streams.stream_refresh(spark, root, work=work)
    versions, rows = hs.archive_versions(site, streams.DEFAULT_LISTING_URL)
    last = rows.join(versions.where("next_from is null").select("path", "uf"), "path").drop("path")
    want = en.build_entities(last)
    assert want.count() > 0
    assert rows_of(found.toPandas()) == rows_of(want.select(*found.columns).toPandas())
    assert {r.batch_id for r in spark.read.parquet(f"{work}/errors").collect()}
