"""Jobs over fetched directory listings (``listing_pages``), the load log
(``load_history``) and landed archive metadata (``region_archives``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators import listing as ls
from lodestone.operators import state as st
from lodestone.sources.tables import read_table

PAGES = "listing_pages"
LOG = "load_history"
ARCHIVES = "region_archives"

# Listing URL of the register's primary directory, used where a job is asked for one url.
DEFAULT_LISTING_URL = "https://files.register.example/claims/"


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PAGES)


def _parsed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    pages = _pages(spark, root)
    bodies, checked = ls.parse_pages(pages)
    return pages, bodies, checked


def html_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Text content of every fetched page."""
    return ls.html_to_text(_pages(spark, root))


def text_after_marker(spark: SparkSession, root: str) -> DataFrame:
    """Listing body after the parent-directory marker, or the no_marker reason."""
    return ls.text_after_marker(ls.html_to_text(_pages(spark, root)))


def squeeze_spaces(spark: SparkSession, root: str) -> DataFrame:
    """Listing bodies with runs of spaces collapsed."""
    return ls.squeeze_spaces(text_after_marker(spark, root))


def extract_listing_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per archive entry of every listing body."""
    return ls.extract_listing_entries(squeeze_spaces(spark, root))


def parse_listing_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Listing entries with their parsed publication time."""
    return ls.parse_listing_timestamp(extract_listing_entries(spark, root))


def check_region_domain(spark: SparkSession, root: str) -> DataFrame:
    """Listing entries accepted or rejected by region code and time."""
    _, _, checked = _parsed(spark, root)
    return checked.select("page_id", "pos", "uf", "accepted", "reason")


def latest_entry_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Per page and region, the entry last in page order."""
    _, _, checked = _parsed(spark, root)
    return ls.latest_entry_per_key(checked)


def listing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per directory and region, the publication time on the newest usable listing."""
    pages, bodies, checked = _parsed(spark, root)
    return ls.listing_manifest(pages, bodies, ls.latest_entry_per_key(checked))


def listing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Pages without the marker and entries with an unknown region or impossible time."""
    pages, bodies, checked = _parsed(spark, root)
    return ls.listing_rejects(pages, bodies, checked)


def publication_history(spark: SparkSession, root: str) -> DataFrame:
    """Every publication time seen per directory and region, with its first fetch."""
    pages, _, checked = _parsed(spark, root)
    return ls.publication_history(pages, ls.latest_entry_per_key(checked))


def region_load_state(spark: SparkSession, root: str) -> DataFrame:
    """Per directory and region, the last good load and the last attempt."""
    return st.region_load_state(read_table(spark, root, LOG))


def find_stale_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Listed regions never loaded or loaded from an older listing."""
    return st.find_stale_partitions(listing_manifest(spark, root), read_table(spark, root, LOG))


def region_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per listed directory and region: listing time, loaded time, staleness and lag."""
    return st.region_freshness(listing_manifest(spark, root), read_table(spark, root, LOG))


def scan_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per region, the latest landed file time and the number of files."""
    return st.scan_file_inventory(read_table(spark, root, ARCHIVES))


def stale_regions(spark: SparkSession, root: str, url: str = DEFAULT_LISTING_URL) -> DataFrame:
    """Stale (uf, published_at) of one listing url."""
    return find_stale_partitions(spark, root).where(F.col("url") == F.lit(url)).select(
        "uf", "published_at"
    )


REGION_LOAD_STATE_SQL = """
SELECT url, uf,
       max(coalesce(listed_at, loaded_at)) FILTER (WHERE status IN ('ok', 'seeded')) AS loaded_ts,
       max(loaded_at) AS last_attempt_at,
       arg_max_null(status, (loaded_at, load_id)) AS last_status,
       arg_max_null(error, (loaded_at, load_id)) AS last_error
FROM load_history GROUP BY url, uf
"""

SCAN_FILE_INVENTORY_SQL = """
WITH n AS (
  SELECT regexp_extract(path, '([^/]*)\\.zip$', 1) AS uf, modification_time FROM region_archives
)
SELECT uf, max(modification_time AT TIME ZONE 'UTC') AS loaded_ts, count(*) AS files_seen
FROM n
WHERE uf IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA','PB','PR',
             'PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')
GROUP BY uf
"""
