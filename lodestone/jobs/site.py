"""Jobs over what a register's directory server answers (``site_files``): downloading, refreshing
from downloads, and the history that the served archives still hold.

Each takes ``(spark, root)`` and returns a DataFrame. Files land, and stores are kept, in fresh
folders below the shared checkpoint folder. In place of the recorded answers, a scheduled run
passes ``sources.fetch.fetch_urls`` to the same plans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.jobs.listing import DEFAULT_LISTING_URL
from lodestone.plans import history as hs
from lodestone.plans import refresh as rf
from lodestone.plans.store import Store
from lodestone.session import new_work_dir
from lodestone.sources.fetch import recorded_answers
from lodestone.sources.tables import read_table

SITE = "site_files"
LOG = "load_history"
CLAIMS = "claim_rows"


def fetch_urls(spark: SparkSession, root: str) -> DataFrame:
    """Download every directory's listing and its stale regions' archives; a status per address."""
    site, landing = read_table(spark, root, SITE), new_work_dir(spark, "landing")
    fetch = recorded_answers(site)
    directories = site.where(F.col("url").endswith("/")).select("url").distinct()
    listings, pages = rf.fetched_pages(spark, fetch, directories, landing)
    stale = rf.stale_partitions(pages, read_table(spark, root, LOG))
    archives = fetch(rf.archive_requests(stale), landing)
    columns = ("path", "n_bytes", "sha256", "error")
    return listings.select("url", F.lit(None).cast("string").alias("uf"), *columns).unionByName(
        archives.select("url", F.col("key").alias("uf"), *columns)
    )


def _one_refresh(spark: SparkSession, root: str, url: str) -> tuple[Store, list[dict], DataFrame]:
    store = Store(new_work_dir(spark, "store"))
    raw = read_table(spark, root, CLAIMS)
    fetch = recorded_answers(read_table(spark, root, SITE))
    statuses = rf.download_and_refresh(
        spark, store, fetch, new_work_dir(spark, "landing"), url, read_table(spark, root, LOG), raw
    )
    return store, statuses, raw


def download_and_refresh(spark: SparkSession, root: str, url: str = DEFAULT_LISTING_URL) -> DataFrame:
    """The scheduled refresh from listing to publication; the published processos."""
    store, _, raw = _one_refresh(spark, root, url)
    return rf.published(spark, store, raw)


def refresh_report(spark: SparkSession, root: str, url: str = DEFAULT_LISTING_URL) -> DataFrame:
    """One refresh, reported per stale region: loading, cleaning and what is published."""
    store, statuses, raw = _one_refresh(spark, root, url)
    return rf.refresh_report(spark, store, statuses, raw)


def load_then_refresh(spark: SparkSession, root: str, url: str = DEFAULT_LISTING_URL) -> DataFrame:
    """Fill an empty store as of the first listing, refresh it as of the last; a row per run and region."""
    site = read_table(spark, root, SITE)
    times = hs.publication_times(site, url).agg(F.min("published_at"), F.max("published_at")).first()
    store, reports = Store(new_work_dir(spark, "store")), []
    for run, at in enumerate(times, 1):
        statuses = [] if at is None else rf.download_and_refresh(
            spark, store, recorded_answers(site, at), new_work_dir(spark, "landing"), url
        )
        report = rf.refresh_report(spark, store, statuses)
        # Kept, as the next run changes the store that the report reads.
        reports.append(report.select(F.lit(run).alias("run"), "uf", "published_at", "live_records", "error", "fases_rows").checkpoint())
    return reduce(DataFrame.unionByName, reports)


def claim_history(spark: SparkSession, root: str, url: str = DEFAULT_LISTING_URL) -> DataFrame:
    """Each state of a claim's phase in a region over all served archives, with its period."""
    return hs.claim_history(*hs.archive_versions(read_table(spark, root, SITE), url))


def publication_changes(spark: SparkSession, root: str, url: str = DEFAULT_LISTING_URL) -> DataFrame:
    """Claims that the latest publication added, removed or changed."""
    site = read_table(spark, root, SITE)
    times = hs.publication_times(site, url).orderBy(F.desc("published_at")).limit(2).checkpoint()
    return hs.publication_changes(hs.entities_by_publication(*hs.archive_versions(site, url), times), times)


def holder_transfers(spark: SparkSession, root: str, url: str = DEFAULT_LISTING_URL) -> DataFrame:
    """Claims that passed from one holder to another between publications."""
    site = read_table(spark, root, SITE)
    times = hs.publication_times(site, url)
    return hs.holder_transfers(hs.entities_by_publication(*hs.archive_versions(site, url), times))


def phase_transitions(spark: SparkSession, root: str, url: str = DEFAULT_LISTING_URL) -> DataFrame:
    """Which phase follows which in each region, and how often."""
    return hs.phase_transitions(*hs.archive_versions(read_table(spark, root, SITE), url))
