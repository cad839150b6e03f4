"""Load state: what was loaded from which listing, and which regions need a refresh.

The state is derived from an append-only load log (one row per attempt), so a run that
stops part way leaves nothing half-written: a region counts as loaded only once its log
row exists. All steps group by (url, region) and are bounded by the log's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone import preset
from lodestone.functions.listing import utc_wall_clock

GOOD_STATUSES: tuple[str, ...] = ("ok", "seeded")

LOAD_LOG_SCHEMA = (
    "load_id bigint, url string, uf string, listed_at timestamp, loaded_at timestamp, "
    "status string, rows_written bigint, error string"
)


def _good_time():
    return F.when(
        F.col("status").isin(list(GOOD_STATUSES)), F.coalesce("listed_at", "loaded_at")
    )


def region_load_state(log: DataFrame) -> DataFrame:
    """Per (url, uf): last good listing time, last attempt, its status and error.

    The last attempt is the greatest loaded_at, ties to the greater load_id, so repeated
    log rows change nothing.
    """
    last = F.struct("loaded_at", "load_id")
    return log.groupBy("url", "uf").agg(
        F.max(_good_time()).alias("loaded_ts"),
        F.max("loaded_at").alias("last_attempt_at"),
        F.max_by("status", last).alias("last_status"),
        F.max_by("error", last).alias("last_error"),
    )


def loaded_state(log: DataFrame) -> DataFrame:
    """Per (url, uf) with a good load: the listing time loaded, as a UTC zone-less time."""
    return (
        log.where(F.col("status").isin(list(GOOD_STATUSES)))
        .groupBy("url", "uf")
        .agg(F.max(F.coalesce("listed_at", "loaded_at")).alias("_ts"))
        .select("url", "uf", utc_wall_clock(F.col("_ts")).alias("loaded_ts"))
    )


def find_stale_partitions(manifest: DataFrame, log: DataFrame) -> DataFrame:
    """Manifest regions never loaded, or loaded from a strictly older listing.

    Regions with a state but no manifest row are left alone; failed attempts never count.
    """
    state = loaded_state(log)
    return (
        manifest.join(state, ["url", "uf"], "left")
        .where(F.col("loaded_ts").isNull() | (F.col("loaded_ts") < F.col("published_at")))
        .select("url", "uf", "published_at", "loaded_ts")
    )


def archive_name(path_col: str = "path"):
    """File name of an archive path without the '.zip' suffix, case kept."""
    return F.regexp_extract(F.col(path_col), r"(?i)([^/]*)\.zip$", 1)


def scan_file_inventory(
    archives: DataFrame, codes: Sequence[str] = preset.REGION_CODES
) -> DataFrame:
    """Per region with landed files: latest file time (UTC, zone-less) and file count.

    Only path and modification time are read; content is pruned away at the scan.
    """
    named = archives.select(archive_name().alias("uf"), "modification_time").where(
        F.col("uf").isin(list(codes))
    )
    return named.groupBy("uf").agg(
        utc_wall_clock(F.max("modification_time")).alias("loaded_ts"),
        F.count(F.lit(1)).alias("files_seen"),
    )


def region_freshness(manifest: DataFrame, log: DataFrame) -> DataFrame:
    """Per listed (url, uf): published and loaded listing times, whether it is stale and by
    how many hours the load lags the listing (null when never loaded)."""
    state = loaded_state(log)
    # Both are zone-less, so their difference doesn't depend on the session's time zone.
    lag = F.timestamp_diff("MICROSECOND", F.col("loaded_ts"), F.col("published_at")) / F.lit(3_600_000_000.0)
    return manifest.join(state, ["url", "uf"], "left").select(
        "url",
        "uf",
        "published_at",
        "loaded_ts",
        (F.col("loaded_ts").isNull() | (F.col("loaded_ts") < F.col("published_at"))).alias("stale"),
        F.when(F.col("loaded_ts").isNotNull(), F.greatest(lag, F.lit(0.0))).alias("lag_hours"),
    )


def seed_load_log(inventory: DataFrame, url: str) -> DataFrame:
    """Load-log rows that seed the state from files already landed: one 'seeded' row per
    region of ``scan_file_inventory`` output, loaded at its latest file time. Append them
    to the load log once, when taking over a landing folder that earlier runs filled."""
    # loaded_ts is a UTC wall-clock time; turn it back into the instant it names.
    micros = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("loaded_ts")
    )
    loaded = F.timestamp_add("MICROSECOND", micros, F.lit(0).cast("timestamp"))
    return inventory.select(
        F.xxhash64(F.lit(url), "uf").alias("load_id"),
        F.lit(url).alias("url"),
        "uf",
        F.lit(None).cast("timestamp").alias("listed_at"),
        loaded.alias("loaded_at"),
        F.lit("seeded").alias("status"),
        F.lit(None).cast("bigint").alias("rows_written"),
        F.lit(None).cast("string").alias("error"),
    )
