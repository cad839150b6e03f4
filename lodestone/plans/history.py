"""What a register published over time, rebuilt from the archives its server has answered with.

A refresh overwrites the state it found. A server's recorded answers (``site``: url,
served_from, file_id, status, body) still hold every archive, so each region's versions can
be decoded side by side, cleaned on their own and compared: what a claim looked like when,
what a publication changed, who passed claims on, and how claims advance.

All versions are read in one pass, as one table with a version column, and every
comparison groups by claim, so no step runs once per version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone import preset
from lodestone.functions.text import same_holder
from lodestone.operators import clean as cl
from lodestone.operators import entities as en
from lodestone.sources import archives as ar

# What a clean row says about its key.
STATE_COLUMNS = ("nome", "area_ha", "subs", "uso", *preset.EVENT_COLUMNS)


def served_archives(
    site: DataFrame, url: str, codes: Sequence[str] = preset.REGION_CODES
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(answers, files, inspected) of the regions' archives served below the directory ``url``."""
    region = F.regexp_extract("url", r"([^/]*)\.zip$", 1)
    served = site.where((F.col("status") == 200) & F.col("url").isin([f"{url}{uf}.zip" for uf in codes]))
    files = served.select(F.concat("file_id", F.lit("/"), region, F.lit(".zip")).alias("path"), F.col("body").alias("content"))
    return served, files, ar.inspect_archives(files).checkpoint()  # without the contents


def archive_versions(
    site: DataFrame, url: str, codes: Sequence[str] = preset.REGION_CODES, charset: str = preset.DBF_CHARSET
) -> tuple[DataFrame, DataFrame]:
    """(versions, rows) of every region's archives served below the directory ``url``.

    A version is an archive answered with status 200 and free of errors; of equal times the
    greatest file_id counts. ``versions`` has path, uf, served_from, number (1, 2, ... within a
    region) and next_from, the following version's time. ``rows`` are the clean rows of each
    version by itself, with ``path`` naming it. Damaged archives give neither.
    """
    return decoded_versions(*served_archives(site, url, codes), charset)


def decoded_versions(
    served: DataFrame, files: DataFrame, inspected: DataFrame, charset: str = preset.DBF_CHARSET
) -> tuple[DataFrame, DataFrame]:
    """``archive_versions`` from the results of ``served_archives``."""
    good = inspected.where("error is null and table_error is null").select("path", F.col("name").alias("uf"))
    times = served.select(F.col("file_id").cast("string").alias("id"), "file_id", "served_from")
    latest = (
        good.withColumn("id", F.substring_index("path", "/", 1))
        .join(times, "id")
        .groupBy("uf", "served_from")
        .agg(F.max_by("path", "file_id").alias("path"))
    )
    by_time = Window.partitionBy("uf").orderBy("served_from")
    versions = latest.select(
        "path", "uf", "served_from", F.row_number().over(by_time).alias("number"), F.lead("served_from").over(by_time).alias("next_from")
    ).checkpoint()
    # One short row per archive, against the archives themselves.
    used = files.join(F.broadcast(versions.select("path")), "path", "left_semi")
    decoded = ar.scan_dbf(used, ar.table_layouts(inspected), charset, intact=True)
    # Cleaning keeps one row per claim, phase and region; here each version is its own region.
    rows = cl.clean_claims(decoded.withColumn("UF", F.col("path"))).withColumnRenamed("uf", "path")
    return versions, rows


def _versioned(versions: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(versions), "path")  # a row per archive


def claim_history(versions: DataFrame, rows: DataFrame) -> DataFrame:
    """Every state of a claim's phase in a region, with the period it held.

    A series of consecutive versions with equal values (nulls equal) is one row, from the first
    version's time to that of the version after the series; valid_to is null while it holds.
    A version without the key, such as one with no records, ends the series.
    """
    state = F.struct(*STATE_COLUMNS)
    by_key = Window.partitionBy(*preset.DEDUP_KEY).orderBy("number")
    went_on = (F.lag("number").over(by_key) == F.col("number") - 1) & F.lag(state).over(by_key).eqNullSafe(state)
    marked = _versioned(versions, rows).withColumn("starts", F.when(F.coalesce(went_on, F.lit(False)), 0).otherwise(1))
    series = marked.withColumn("series", F.sum("starts").over(by_key))
    return series.groupBy(*preset.DEDUP_KEY, "series").agg(
        F.min("served_from").alias("valid_from"),
        F.max_by("next_from", "number").alias("valid_to"),
        *[F.min_by(c, "number").alias(c) for c in STATE_COLUMNS],
    ).drop("series")


def publication_times(site: DataFrame, url: str) -> DataFrame:
    """The distinct times (published_at) from which a listing was served at ``url``."""
    listed = site.where((F.col("url") == F.lit(url)) & (F.col("status") == 200))
    return listed.select(F.col("served_from").alias("published_at")).distinct()


def entities_by_publication(versions: DataFrame, rows: DataFrame, times: DataFrame) -> DataFrame:
    """processos as of each time of ``times``, built from the versions that were current then."""
    current = versions.join(F.broadcast(times), (F.col("served_from") <= F.col("published_at")) & (
        F.col("next_from").isNull() | (F.col("next_from") > F.col("published_at"))))
    return en.build_entities(_versioned(current, rows), ("published_at", *preset.CLAIM_KEY))


def _rounded(name: str) -> Column:
    return F.round(name, 2) if name == "area_ha" else F.col(name)


def publication_changes(entities: DataFrame, times: DataFrame) -> DataFrame:
    """What the last of ``times`` added, removed or changed in processos against the one before.

    ``entities`` are those of ``entities_by_publication``, at both times. Values compare exactly
    (nulls equal, areas to two decimals), and changed_columns names those that differ. The other
    columns are the later values, so that applying the rows to the earlier table gives the later.
    """
    names = [c for c in preset.ENTITY_COLUMNS if c not in preset.CLAIM_KEY]
    last = times.agg(F.max("published_at")).first()[0]
    row = F.struct(*names, *[_rounded(c).alias(f"{c}_") for c in names])
    later = F.col("published_at") == F.lit(last).cast("timestamp")
    both = entities.groupBy(*preset.CLAIM_KEY).agg(
        F.max(F.when(later, row)).alias("new"), F.max(F.when(~later, row)).alias("old")
    )
    differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}_").eqNullSafe(F.col(f"old.{c}_")), F.lit(c)) for c in names]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    return both.select(
        *preset.CLAIM_KEY,
        change.alias("change"),
        F.when(change == "changed", F.array_join(differing, ",")).alias("changed_columns"),
        *[F.col(f"new.{c}").alias(c) for c in names],
    ).where("change is not null")


def holder_transfers(entities: DataFrame) -> DataFrame:
    """Claims that passed to another holder between a publication and the next that holds them.

    Spellings of one name (``functions.text.holder_key``) are one holder.
    """
    by_claim = Window.partitionBy(*preset.CLAIM_KEY).orderBy("published_at")
    moved = entities.select(
        *preset.CLAIM_KEY,
        F.col("published_at").alias("transferred_at"),
        F.lag("nome").over(by_claim).alias("from_nome"),
        F.col("nome").alias("to_nome"),
        "area_ha",
    ).where("from_nome <> to_nome")
    return moved.where(~same_holder(F.col("from_nome"), F.col("to_nome")))


def phase_transitions(versions: DataFrame, rows: DataFrame) -> DataFrame:
    """Per region, how often claims left one phase and entered another.

    A claim's phases in a version are compared with those in the region's next version that
    holds the claim; each pair of a phase left and one entered is a move.
    """
    held = _versioned(versions, rows).groupBy("uf", *preset.CLAIM_KEY, "number").agg(F.collect_set("fase").alias("phases"))
    by_claim = Window.partitionBy("uf", *preset.CLAIM_KEY).orderBy("number")
    pairs = held.withColumn("before", F.lag("phases").over(by_claim)).where("before is not null")
    moves = pairs.select("uf", *preset.CLAIM_KEY, F.explode(F.array_except("before", "phases")).alias("from_fase"), "before", "phases").select(
        "uf", *preset.CLAIM_KEY, "from_fase", F.explode(F.array_except("phases", "before")).alias("to_fase")
    )
    by_move = moves.groupBy("uf", "from_fase", "to_fase", *preset.CLAIM_KEY).agg(F.count(F.lit(1)).alias("n"))
    return by_move.groupBy("uf", "from_fase", "to_fase").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("claims"))
