"""Jobs that write and read data sets: raw partitions, clean CSV, publication, and the
composed ingest, clean and refresh runs.

Their output folders are fresh folders below the shared checkpoint folder
(``spark.checkpoint.dir``); each job returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodestone import preset
from lodestone.jobs import claims_sql
from lodestone.jobs.listing import DEFAULT_LISTING_URL
from lodestone.operators import clean as cl
from lodestone.operators import entities as en
from lodestone.plans import publish as pb
from lodestone.plans import refresh as rf
from lodestone.plans.store import Store
from lodestone.session import new_work_dir
from lodestone.sources import archives as ar
from lodestone.sources import csv as csvio
from lodestone.sources import datasets as ds
from lodestone.sources.tables import read_table

CLAIMS = "claim_rows"
PAGES = "listing_pages"
LOG = "load_history"
ARCHIVES = "region_archives"


def _stale(spark: SparkSession, root: str, url: str) -> list[str]:
    pages = read_table(spark, root, PAGES)
    log = read_table(spark, root, LOG)
    return [uf for uf, _ in rf.stale_regions(pages, log, url)]


def write_raw_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw records as a data set partitioned by region and read it back."""
    out = new_work_dir(spark, "raw")
    raw = read_table(spark, root, CLAIMS)
    ds.write_partitioned(raw, out, "UF")
    return spark.read.parquet(out).select(*raw.columns)


def scan_changed_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Raw records of the regions the listing shows as stale, and no others."""
    regions = _stale(spark, root, DEFAULT_LISTING_URL)
    return ds.read_partitions(spark, f"{root.rstrip('/')}/{CLAIMS}.parquet", "UF", regions)


def write_csv_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Export clean rows as CSV, one file set per region, and read them back typed."""
    out = new_work_dir(spark, "clean-csv")
    clean = cl.clean_claims(read_table(spark, root, CLAIMS))
    csvio.write_csv_partitions(clean, out, "uf")
    declared = StructType([f for f in StructType.fromDDL(preset.CLEAN_SCHEMA_DDL).fields if f.name != "uf"])
    back = csvio.scan_typed_csv(spark, out, declared, "uf")
    return back.select(*preset.CLEAN_COLUMNS)


def publish_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish processos and fases from every region as one version; one row per table."""
    dest = new_work_dir(spark, "published")
    # Both tables are built from one written copy of the clean rows.
    rows = new_work_dir(spark, "clean")
    cl.clean_claims(read_table(spark, root, CLAIMS)).write.parquet(rows)
    clean = spark.read.parquet(rows)
    return pb.publish_tables(
        spark, dest, {"processos": en.build_entities(clean), "fases": en.project_detail(clean)}
    )


def clean_stale_regions(spark: SparkSession, root: str) -> DataFrame:
    """Clean only the stale regions, replacing just their clean partitions."""
    store = Store(new_work_dir(spark, "store"))
    regions = _stale(spark, root, DEFAULT_LISTING_URL)
    raw = read_table(spark, root, CLAIMS)
    if not regions:
        return spark.createDataFrame([], preset.CLEAN_SCHEMA_DDL)
    return rf.clean_regions(spark, store, raw, regions)


def ingest_archives(spark: SparkSession, root: str, url: str = DEFAULT_LISTING_URL) -> DataFrame:
    """Decode each stale region's newest archive into the raw data set; a status per region."""
    store = Store(new_work_dir(spark, "store"))
    pages = read_table(spark, root, PAGES)
    log = read_table(spark, root, LOG)
    files = ar.normalize_files(read_table(spark, root, ARCHIVES))
    stale = rf.stale_regions(pages, log, url)
    raw_like = read_table(spark, root, CLAIMS).schema
    statuses = rf.ingest(spark, store, files, stale, url, raw_like)
    return rf.status_frame(spark, statuses)


def initial_load(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the tables from scratch from every region's newest usable archive."""
    store = Store(new_work_dir(spark, "store"))
    files = ar.normalize_files(read_table(spark, root, ARCHIVES))
    return rf.initial_load(spark, store, files, DEFAULT_LISTING_URL).select(*preset.ENTITY_COLUMNS)


def incremental_refresh(spark: SparkSession, root: str, url: str = DEFAULT_LISTING_URL) -> DataFrame:
    """One refresh over the given tables, starting from the raw records as the data set."""
    store = Store(new_work_dir(spark, "store"))
    out = rf.incremental_refresh(
        spark,
        store,
        read_table(spark, root, PAGES),
        read_table(spark, root, LOG),
        ar.normalize_files(read_table(spark, root, ARCHIVES)),
        read_table(spark, root, CLAIMS),
        url,
    )
    return out.select(*preset.ENTITY_COLUMNS)




# Reference SQL (DuckDB): what the round-trip jobs must give back.
WRITE_RAW_PARTITIONS_SQL = "SELECT * FROM claim_rows"
WRITE_CSV_PARTITIONS_SQL = claims_sql.CLEAN_CLAIMS_SQL
PUBLISH_FULL_REFRESH_SQL = f"""
SELECT 'processos' AS table_name, count(*) AS row_count FROM ({claims_sql.BUILD_ENTITIES_SQL})
UNION ALL
SELECT 'fases' AS table_name, count(*) AS row_count FROM ({claims_sql.PROJECT_DETAIL_SQL})
"""
