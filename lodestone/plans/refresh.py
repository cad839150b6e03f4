"""Composed runs: downloading and ingesting stale regions, cleaning them, and publishing.

Only small, bounded facts reach the driver: the stale regions (at most one row per listed
region) and one status per region. Decoding, cleaning, aggregation and writing run on
executors. Each run writes into folders of a ``Store``; every write replaces whole region
partitions or adds a new version, so a task or job retried after a lost executor rewrites
the same files, and a run that stops part way is redone by the next run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodestone import preset
from lodestone.operators import clean as cl
from lodestone.operators import constraints as cs
from lodestone.operators import entities as en
from lodestone.operators import listing as ls
from lodestone.operators import reports as rp
from lodestone.operators import state as st
from lodestone.plans import publish as pb
from lodestone.plans.store import Store, partition_values, read_loads, record_loads
from lodestone.sources import archives as ar
from lodestone.sources import datasets as ds
from lodestone.sources.fetch import Fetch

STATUS_SCHEMA = (
    "uf string, published_at timestamp_ntz, path string, live_records bigint, error string"
)
NO_ARCHIVE = "no_archive"
DOWNLOAD_FAILED = "download_failed"


class ConstraintViolation(RuntimeError):
    """Raised in strict mode when a published table would break a declared constraint."""


class ListingRejected(RuntimeError):
    """Raised in strict listing mode when the listing in use has rejected entries."""


def stale_partitions(pages: DataFrame, log: DataFrame) -> DataFrame:
    """(url, uf, published_at, loaded_ts) of all regions that the newest listings show as stale."""
    bodies, checked = ls.parse_pages(pages)
    manifest = ls.listing_manifest(pages, bodies, ls.latest_entry_per_key(checked))
    return st.find_stale_partitions(manifest, log)


def stale_regions(
    pages: DataFrame, log: DataFrame, url: str, strict_listing: bool = False
) -> list[tuple[str, dt.datetime]]:
    """(uf, published_at) of the regions of ``url`` that need a refresh, collected.

    With ``strict_listing``, an unknown region code or an impossible time on the listing
    page in use stops the run instead of being left out.
    """
    bodies, checked = ls.parse_pages(pages)
    manifest = ls.listing_manifest(pages, bodies, ls.latest_entry_per_key(checked))
    if strict_listing:
        in_use = manifest.select("page_id").distinct()
        bad = ls.listing_rejects(pages, bodies, checked).join(in_use, "page_id", "left_semi")
        own = bad.where(F.col("url") == F.lit(url))
        if total := own.count():
            shown = "; ".join(f"{r['entry']}: {r['reason']}" for r in own.limit(20).collect())
            raise ListingRejected(f"{total} rejected, such as {shown}")
    stale = st.find_stale_partitions(manifest, log).where(F.col("url") == F.lit(url))
    return sorted((r["uf"], r["published_at"]) for r in stale.select("uf", "published_at").collect())


def fetched_pages(spark: SparkSession, fetch: Fetch, urls: DataFrame, landing: str) -> tuple[DataFrame, DataFrame]:
    """(statuses, pages): listing pages of ``urls`` (a column url), landed and read back."""
    statuses = fetch(urls.select(F.lit("listing").alias("key"), "url"), landing)
    paths = [r.path for r in statuses.where("path is not null").select("path").collect()]
    # The landed path holds a digest of the address, whatever form the file system gives it.
    landed = ar.contents(ar.landed_files(spark, *paths) if paths else statuses, paths)
    folder = F.regexp_extract("path", "([0-9a-f]{16})/[^/]*$", 1)
    pages = landed.withColumn("folder", folder).join(
        urls.select("url", F.substring(F.sha2("url", 256), 1, 16).alias("folder")), "folder"
    )
    return statuses, pages.select(
        F.xxhash64("url").alias("page_id"),
        "url",
        F.current_timestamp().alias("fetched_at"),
        F.lit(200).alias("status"),
        F.col("content").cast("string").alias("html"),
    )


def archive_requests(stale: DataFrame) -> DataFrame:
    """(key, url) of the archive of every stale region: ``<directory><REGION>.zip``."""
    return stale.select(F.col("uf").alias("key"), F.concat("url", "uf", F.lit(".zip")).alias("url"))


def newest_archives(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per name in ``names``, the landed archive with the latest modification time (ties to
    the greater path), whether or not it is readable. Metadata only: content is pruned."""
    named = files.select(
        "path", "modification_time", st.archive_name().alias("name")
    ).where(F.col("name").isin(list(names)))
    order = F.struct("modification_time", "path")
    return named.groupBy("name").agg(
        F.max_by("path", order).alias("path"), F.max("modification_time").alias("modification_time")
    )


def declared(rows: DataFrame) -> DataFrame:
    """Decoded rows as the store keeps them, whatever fields and types their files had.

    Known fields get their declared type, or null where the files lack them; others are text.
    """
    fields = {f.name: f.dataType for f in StructType.fromDDL(preset.RAW_SCHEMA_DDL).fields}
    known = [
        (F.col(n) if n in rows.columns else F.lit(None)).cast(t).alias(n) for n, t in fields.items()
    ]
    return rows.select(*known, *[F.col(c).cast("string") for c in rows.columns if c not in fields])


def stored_raw(spark: SparkSession, store: Store) -> DataFrame:
    """The store's raw rows; a field that only some regions' files had is null elsewhere."""
    return spark.read.option("mergeSchema", "true").parquet(store.raw)


def conform(df: DataFrame, like: StructType) -> DataFrame:
    """Cast columns that ``like`` also has to its types, so region parts union cleanly."""
    types = {f.name: f.dataType for f in like.fields}
    return df.withColumns(
        {f.name: F.col(f.name).cast(types[f.name]) for f in df.schema.fields
         if f.name in types and f.dataType != types[f.name]}
    )


def ingest(
    spark: SparkSession,
    store: Store,
    files: DataFrame,
    stale: Sequence[tuple[str, dt.datetime]],
    url: str,
    raw_like: StructType | None = None,
    charset: str = preset.DBF_CHARSET,
    record: bool = True,
    missing: str = NO_ARCHIVE,
) -> list[dict]:
    """Decode each stale region's newest archive and replace that region's raw rows.

    ``files`` has path and modification_time, and content unless the paths can be opened
    (``archives.landed_files``); only the chosen archives are read. A region whose archive
    decodes replaces its partition (emptied when the table has no records); a region with an
    error keeps its old rows and stays stale. ``missing`` is the error of a region without a
    file. With ``record``, successes are appended to the load log only after all their rows
    are written. Returns one status dict per stale region.
    """
    files = ar.normalize_files(files)
    regions = [uf for uf, _ in stale]
    chosen = [r["path"] for r in newest_archives(files, regions).collect()]
    # Members are read to their end here, so that a damaged one fails its own region only.
    inspected = {r["name"]: r for r in ar.inspect_archives(ar.contents(files, chosen)).collect()}
    statuses = []
    for uf, published_at in stale:
        found = inspected.get(uf)
        error = missing if found is None else found["error"] or found["table_error"]
        statuses.append(dict(uf=uf, published_at=published_at, path=found and found["path"],
                             live_records=None if error else found["live_records"], error=error))
    if good := [s for s in statuses if s["error"] is None]:
        rows = decoded_regions(files, [inspected[s["uf"]] for s in good], charset)
        if raw_like is not None:
            rows = conform(rows, raw_like)
        ds.write_partitioned(rows, store.raw, "UF", regions=[s["uf"] for s in good])
        if record:
            record_loads(spark, store, _load_rows(good, url))
    return statuses


def decoded_regions(files: DataFrame, inspected: Sequence, charset: str) -> DataFrame:
    """Raw rows of inspected, error-free archives, each tagged with its region."""
    layouts = sorted({tuple(tuple(f) for f in r["fields"]) for r in inspected})
    chosen = ar.contents(files, [r["path"] for r in inspected])
    return declared(ar.tag_region(ar.scan_dbf(chosen, layouts, charset, intact=True)))


def _load_rows(statuses: Sequence[dict], url: str) -> list[dict]:
    return [
        dict(url=url, uf=s["uf"], listed_at=s["published_at"], status="ok",
             rows_written=s["live_records"], error=None)
        for s in statuses
    ]


def _failure_rows(statuses: Sequence[dict], url: str) -> list[dict]:
    return [
        dict(url=url, uf=s["uf"], listed_at=s["published_at"], status="failed",
             rows_written=None, error=s["error"])
        for s in statuses
        if s["error"] is not None
    ]


def status_frame(spark: SparkSession, statuses: Sequence[dict]) -> DataFrame:
    """Status dicts as a DataFrame of STATUS_SCHEMA."""
    return spark.createDataFrame(
        [(s["uf"], s["published_at"], s["path"], s["live_records"], s["error"]) for s in statuses],
        STATUS_SCHEMA,
    )


def current_raw(spark: SparkSession, store: Store, base_raw: DataFrame | None) -> DataFrame:
    """The raw data set: the store's region partitions, and ``base_raw`` for the others."""
    replaced = partition_values(spark, store.raw, "UF")
    parts = []
    if base_raw is not None:
        parts.append(base_raw.where(~F.col("UF").isin(replaced)) if replaced else base_raw)
    if replaced:
        stored = stored_raw(spark, store)
        if base_raw is not None:
            stored = conform(stored, base_raw.schema).select(
                *[c for c in base_raw.columns if c in stored.columns]
            )
        parts.append(stored)
    if not parts:
        return spark.createDataFrame([], preset.RAW_SCHEMA_DDL)
    return ds.union_partitions(parts)


def clean_regions(
    spark: SparkSession,
    store: Store,
    raw: DataFrame,
    regions: Sequence[str],
    quarantine: bool = True,
) -> DataFrame:
    """Clean the raw rows of ``regions`` and replace those regions' clean partitions, and
    with ``quarantine`` their quarantine partitions (a region without rows is left empty).
    Returns the written clean rows."""
    regions = sorted(set(regions))
    part = raw.where(F.col("UF").isin(regions))
    ds.write_partitioned(cl.clean_claims(part), store.clean, "uf", regions=regions)
    if quarantine:
        ds.write_partitioned(
            rp.quarantine_invalid_claims(part), store.quarantine, "uf", regions=regions
        )
    return ds.read_partitions(spark, store.clean, "uf", regions).select(*preset.CLEAN_COLUMNS)


def check_and_publish(
    spark: SparkSession, store: Store, clean: DataFrame, strict: bool = False
) -> DataFrame:
    """Build processos and fases, count constraint violations, publish both as one version.

    Both tables are first written into a version no reader sees; the checks run on those
    written files (so the roll-up is computed once), and the version is committed only
    if the report allows it: in strict mode any violation raises and nothing becomes
    visible. Returns the report (already computed, as a small local table).
    """
    tables = {"processos": en.build_entities(clean), "fases": en.project_detail(clean)}
    staged = pb.stage_tables(spark, store.published, tables)
    processos = pb.staged_table(spark, store.published, staged, "processos")
    fases = pb.staged_table(spark, store.published, staged, "fases")
    counts = cs.validate_published_tables(processos, fases).collect()
    bad = [r for r in counts if r["violations"] > 0]
    if strict and bad:
        raise ConstraintViolation(
            "; ".join(f"{r['table_name']}.{r['column_name']} {r['check_name']}: "
                      f"{r['violations']}" for r in bad)
        )
    pb.commit(spark, store.published, staged)
    return spark.createDataFrame(counts, "table_name string, check_name string, "
                                 "column_name string, violations bigint")


def published(spark: SparkSession, store: Store, base_raw: DataFrame | None, table: str = "processos") -> DataFrame:
    """The published table, or what it would hold where nothing has been published yet."""
    try:
        return pb.read_published(spark, store.published, table)
    except FileNotFoundError:
        clean = cl.clean_claims(current_raw(spark, store, base_raw))
        return en.build_entities(clean) if table == "processos" else en.project_detail(clean)


def refresh(
    spark: SparkSession,
    store: Store,
    files: DataFrame,
    stale: Sequence[tuple[str, dt.datetime]],
    url: str,
    base_raw: DataFrame | None = None,
    strict: bool = False,
    charset: str = preset.DBF_CHARSET,
    missing: str = NO_ARCHIVE,
) -> list[dict]:
    """Load the stale regions from ``files`` and publish; one status dict per stale region.

    Only the loaded regions are cleaned. Regions that ``base_raw`` alone holds are cleaned once,
    by the first run, and their clean rows stay in the store. Entities are built from every
    region (claims span regions), the constraints are checked and both tables published
    together, and only then is the load state written. Without a region to load nothing is.
    """
    if not stale:
        return []
    raw_like = base_raw.schema if base_raw is not None else None
    statuses = ingest(spark, store, files, stale, url, raw_like, charset, record=False, missing=missing)
    loaded = [s for s in statuses if s["error"] is None]
    if loaded:
        regions = {s["uf"] for s in loaded}
        if base_raw is not None:
            given = {r.UF for r in base_raw.select("UF").distinct().collect() if r.UF is not None}
            regions |= given - set(partition_values(spark, store.clean, "uf"))
        clean_regions(spark, store, current_raw(spark, store, base_raw), sorted(regions))
        check_and_publish(spark, store, spark.read.parquet(store.clean).select(*preset.CLEAN_COLUMNS), strict)
    record_loads(spark, store, _load_rows(loaded, url) + _failure_rows(statuses, url))
    return statuses


def incremental_refresh(
    spark: SparkSession,
    store: Store,
    pages: DataFrame,
    base_log: DataFrame,
    files: DataFrame,
    base_raw: DataFrame | None,
    url: str,
    strict: bool = False,
    charset: str = preset.DBF_CHARSET,
    strict_listing: bool = False,
) -> DataFrame:
    """One refresh from fetched pages and landed files; returns the published processos."""
    log = base_log.unionByName(read_loads(spark, store))
    stale = stale_regions(pages, log, url, strict_listing)
    refresh(spark, store, files, stale, url, base_raw, strict, charset)
    return published(spark, store, base_raw)


def download_and_refresh(
    spark: SparkSession,
    store: Store,
    fetch: Fetch,
    landing: str,
    url: str,
    base_log: DataFrame | None = None,
    base_raw: DataFrame | None = None,
    strict: bool = False,
    charset: str = preset.DBF_CHARSET,
) -> list[dict]:
    """Read the listing at ``url``, download every stale region's archive, load and publish.

    Files land in a new folder below ``landing``, and only they are loaded, so a region whose
    download fails is never filled from an older file: it keeps its rows and stays stale.
    Returns one status dict per stale region, with loaded_ts, the listing time it had been
    loaded from. ``published`` gives the tables.
    """
    landing = f"{landing.rstrip('/')}/{dt.datetime.now(dt.timezone.utc):%Y-%m-%d}/{uuid.uuid4().hex[:8]}"
    log = read_loads(spark, store)
    if base_log is not None:
        log = base_log.unionByName(log)
    _, pages = fetched_pages(spark, fetch, spark.createDataFrame([(url,)], "url string"), landing)
    rows = sorted(stale_partitions(pages, log).collect(), key=lambda r: r.uf)
    if not rows:
        return []
    stale = spark.createDataFrame(rows, "url string, uf string, published_at timestamp_ntz, loaded_ts timestamp_ntz")
    paths = [r.path for r in fetch(archive_requests(stale), landing).where("path is not null").collect()]
    files = ar.landed_files(spark, *paths) if paths else spark.createDataFrame([], "path string, modification_time timestamp")
    statuses = refresh(
        spark, store, files, [(r.uf, r.published_at) for r in rows], url, base_raw, strict, charset, DOWNLOAD_FAILED
    )
    return [s | {"loaded_ts": r.loaded_ts} for s, r in zip(statuses, rows)]


def refresh_report(
    spark: SparkSession, store: Store, statuses: Sequence[dict], base_raw: DataFrame | None = None
) -> DataFrame:
    """One row per stale region of a refresh: how loading went, what cleaning kept, what is published.

    ``statuses`` are those of ``download_and_refresh``. The counts describe the region after the
    run, so a region with an error shows the rows it kept; they are 0 where it has none.
    """
    schema = "uf string, published_at timestamp_ntz, loaded_ts timestamp_ntz, error string, live_records bigint"
    columns = [c.split()[0] for c in schema.split(", ")]
    told = spark.createDataFrame([tuple(s[c] for c in columns) for s in statuses], schema)
    regions = [s["uf"] for s in statuses]
    cleaning = rp.clean_load_summary(current_raw(spark, store, base_raw).where(F.col("UF").isin(regions)))
    fases = published(spark, store, base_raw, "fases").where(F.col("estado").isin(regions))
    by_claim = fases.groupBy(F.col("estado").alias("uf"), "numero", "ano").agg(F.count(F.lit(1)).alias("n"))
    tables = by_claim.groupBy("uf").agg(F.sum("n").alias("fases_rows"), F.count(F.lit(1)).alias("processos_rows"))
    counts = ["raw_rows", "distinct_rows", "required_rows", "clean_rows", "unparsed_events", "fases_rows", "processos_rows"]
    return told.join(cleaning, "uf", "left").join(tables, "uf", "left").select(
        *columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]
    )


def initial_load(
    spark: SparkSession,
    store: Store,
    files: DataFrame,
    url: str | None = None,
    codes: Sequence[str] = preset.REGION_CODES,
    strict: bool = False,
    charset: str = preset.DBF_CHARSET,
) -> DataFrame:
    """Build everything from scratch from the newest usable archive of every region.

    The newest archive of each region is chosen by its time and path; only chosen archives
    are opened, and where one can't be read to its end, the next older one is tried. Regions
    without a usable archive are left empty, also in a store that held them. Raw rows are
    written per region, cleaned per region, processos and fases published together, and each
    loaded region recorded for ``url`` (as seeded from its file) after publishing. Returns the
    published processos.
    """
    files = ar.normalize_files(files)
    chosen: dict[str, tuple] = {}
    failed: list[str] = []
    while missing := [c for c in codes if c not in chosen]:
        rest = files.where(~F.col("path").isin(failed)) if failed else files
        newest = newest_archives(rest, missing).withColumn("us", F.unix_micros("modification_time")).collect()
        if not newest:
            break
        opened = ar.contents(files, [r["path"] for r in newest])
        found = {r["name"]: r for r in ar.inspect_archives(opened).collect()}
        for r in newest:
            if found[r["name"]]["error"]:
                failed.append(r["path"])
            else:
                loaded = dt.datetime.fromtimestamp(r["us"] / 1e6, dt.timezone.utc)
                chosen[r["name"]] = (loaded, found[r["name"]])
        if all(r["name"] in chosen for r in newest):
            break  # the other regions have no file left
    # A region whose newest member is no table is left empty and stale, not recorded as loaded.
    chosen = {name: c for name, c in chosen.items() if c[1]["table_error"] is None}
    if not chosen:
        raise FileNotFoundError("no usable archive for any region")
    rows = decoded_regions(files, [r for _, r in chosen.values()], charset)
    ds.write_partitioned(rows, store.raw, "UF", regions=codes)
    clean_regions(spark, store, stored_raw(spark, store), codes)
    check_and_publish(spark, store, spark.read.parquet(store.clean).select(*preset.CLEAN_COLUMNS), strict)
    record_loads(
        spark,
        store,
        [
            dict(url=url or "", uf=name, listed_at=None, loaded_at=loaded, status="seeded",
                 rows_written=None, error=None)
            for name, (loaded, _) in chosen.items()
        ],
    )
    return pb.read_published(spark, store.published, "processos")
