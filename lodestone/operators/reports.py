"""Reports over raw, clean and published claim tables.

All are grouping aggregates with map-side partial aggregation; none joins two large
tables. Where a report needs two groupings (for example distinct regions per holder), the
finer grouping runs first so the coarser one only sees pre-aggregated rows.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone import preset
from lodestone.functions.text import holder_key
from lodestone.operators import clean as cl


def claims_spanning_regions(clean: DataFrame) -> DataFrame:
    """Claims whose clean rows lie in two or more regions, with the sorted region list."""
    per_region = clean.groupBy("numero", "ano", "uf").agg(F.count(F.lit(1)).alias("n"))
    per_claim = per_region.groupBy("numero", "ano").agg(
        F.count(F.lit(1)).alias("n_regions"),
        F.concat_ws(",", F.array_sort(F.collect_list("uf"))).alias("regions"),
        F.sum("n").alias("n_rows"),
    )
    return per_claim.where(F.col("n_regions") >= 2).select(
        "numero", "ano", "n_regions", "regions", "n_rows"
    )


def phase_counts_by_region(fases: DataFrame) -> DataFrame:
    """Rows of the phase table per (estado, fase); each row is a distinct claim."""
    return fases.groupBy("estado", "fase").agg(F.count(F.lit(1)).alias("claims"))


def area_by_substance(processos: DataFrame) -> DataFrame:
    """Claims and total area per substance; null substance is its own group."""
    return processos.groupBy("subs").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("area_ha").alias("area_ha")
    )


def holder_summary(entities_with_regions: DataFrame) -> DataFrame:
    """Per holder: claims held, their total area and the distinct regions they lie in.

    Takes entities carrying their region list (``build_entities_with_regions``). Each claim
    becomes one row per region, the first of which carries the claim's count and area;
    (nome, estado) pairs are aggregated first and holders second, so the roll-up is read
    once, nothing is joined, and no holder's claims are gathered in one place.
    """
    per_region = entities_with_regions.select(
        "nome", "area_ha", F.posexplode("regions").alias("pos", "estado")
    ).groupBy("nome", "estado").agg(
        F.count_if(F.col("pos") == 0).alias("claims"),
        F.sum(F.when(F.col("pos") == 0, F.col("area_ha"))).alias("area_ha"),
    )
    return per_region.groupBy("nome").agg(
        F.sum("claims").alias("claims"),
        F.sum("area_ha").alias("area_ha"),
        F.count(F.lit(1)).alias("n_regions"),
    )


def quarantine_invalid_claims(raw: DataFrame) -> DataFrame:
    """Raw records that cleaning drops for a missing required field, with the reason.

    reason lists the null fields among numero, ano, nome, fase, uf in that order, joined
    by ','. Each such record appears, repeats included.
    """
    low = cl.lowercase_columns(raw)
    prepared = cl.null_rules(low.withColumn("_own_uf", F.col("uf")))
    missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in preset.REQUIRED_COLUMNS]
    return prepared.where(_any_required_missing()).select(
        preset.ROW_ORDER,
        F.col("_own_uf").alias("uf"),
        F.concat_ws(",", *missing).alias("reason"),
    )


def _any_required_missing():
    return F.greatest(*[F.col(c).isNull() for c in preset.REQUIRED_COLUMNS])


def dedup_conflicts(required_rows: DataFrame) -> DataFrame:
    """Keys of (numero, ano, fase, uf) whose rows disagree in the nine kept columns.

    Input: rows that passed the required-field filter, with ult_evento still present.
    Rows are first reduced to their distinct variants (count, smallest src_row), then to
    keys; both steps aggregate map-side, so a hot key never gathers its raw rows.
    dropped_area sums the non-null area of every row but the kept one.
    """
    nine = list(preset.CLEAN_SOURCE_COLUMNS)
    key = list(preset.DEDUP_KEY)
    variants = required_rows.groupBy(*nine).agg(
        F.count(F.lit(1)).alias("n"), F.min(preset.ROW_ORDER).alias("first_row")
    )
    # Exact numbers: a small area must survive being added to and taken from a large one.
    area = F.nanvl(F.col("area_ha"), F.lit(None)).try_cast("decimal(24,6)")
    per_key = variants.groupBy(*key).agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_variants"),
        F.min("first_row").alias("kept_src_row"),
        F.sum(area * F.col("n")).alias("_all_area"),
        F.min_by(area, F.col("first_row")).alias("_kept_area"),
    )
    return per_key.where(F.col("n_variants") >= 2).select(
        *key,
        "n_rows",
        "n_variants",
        "kept_src_row",
        (
            F.coalesce(F.col("_all_area"), F.lit(0)) - F.coalesce(F.col("_kept_area"), F.lit(0))
        ).cast("double").alias("dropped_area"),
    )


def clean_load_summary(raw: DataFrame) -> DataFrame:
    """Per region: raw rows, distinct rows, rows with all required fields, clean rows and
    clean rows whose event text did not parse.

    Three per-region aggregates (raw, distinct, clean), each one row per region, are
    stacked and summed by region instead of joined.
    """
    low = cl.lowercase_columns(raw)
    prepared = cl.null_rules(low.withColumn("_own_uf", F.col("uf")))
    raw_counts = prepared.groupBy(F.col("_own_uf").alias("uf")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~_any_required_missing()).alias("required_rows"),
    )
    distinct_counts = (
        cl.distinct_rows(low).groupBy("uf").agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    clean_counts = (
        cl.clean_claims(raw)
        .groupBy("uf")
        .agg(
            F.count(F.lit(1)).alias("clean_rows"),
            F.count_if(F.col("cod_ult").isNull()).alias("unparsed_events"),
        )
    )
    metrics = ["raw_rows", "distinct_rows", "required_rows", "clean_rows", "unparsed_events"]
    stacked = (
        raw_counts.unionByName(distinct_counts, allowMissingColumns=True)
        .unionByName(clean_counts, allowMissingColumns=True)
    )
    return stacked.groupBy("uf").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in metrics]
    )


def claims_by_year(processos: DataFrame) -> DataFrame:
    """Claims and total area per claim year (ano), the register's growth over time."""
    return processos.groupBy("ano").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("area_ha").alias("area_ha")
    )


def event_code_summary(processos: DataFrame) -> DataFrame:
    """Per last-event code (null when the event did not parse): claims and distinct
    descriptions, showing which events dominate and how consistently they are worded."""
    return processos.groupBy("cod_ult").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("desc_ult").alias("descriptions"),
    )


def substance_by_region(entities_with_regions: DataFrame) -> DataFrame:
    """Claims per region and substance (null substance its own group), a claim counted in
    every region it lies in. Uses the per-claim region list, so no join is needed."""
    return (
        entities_with_regions.select("subs", F.explode("regions").alias("estado"))
        .groupBy("estado", "subs")
        .agg(F.count(F.lit(1)).alias("claims"))
    )


def unify_holder_names(processos: DataFrame) -> DataFrame:
    """Per spelling of a holder's name: its claims, the holder's usual spelling and its claims.

    Spellings that differ in case, accents, white space or punctuation name one holder
    (``functions.text.holder_key``); the one with the most claims stands for all, ties going to
    the smallest. Claims are counted first, so names are compared once each.
    """
    names = processos.groupBy("nome").agg(F.count(F.lit(1)).alias("claims")).withColumn("key", holder_key("nome"))
    same = Window.partitionBy("key")
    return names.select(
        "nome",
        "claims",
        F.first("nome").over(same.orderBy(F.desc("claims"), "nome")).alias("holder"),
        F.sum("claims").over(same).alias("holder_claims"),
    )


def dashboard_totals(processos: DataFrame, fases: DataFrame) -> DataFrame:
    """Claims, area and holders for every combination of region, phase, substance and use.

    ``level`` names the dimensions a row is about, joined by ','; the others are null, and ''
    is the grand total. A claim counts once per row, however many phases or regions it has, so
    rows of a level can add up to more than the grand total.

    A claim's regions and phases are listed first, and claims alike in all but their number are
    counted as one row. These rows are dealt out by holder, so that a task finds the distinct
    holders of every level from its own rows, and only totals are exchanged after that.
    """
    key = list(preset.CLAIM_KEY)
    places = fases.groupBy(*key).agg(F.array_sort(F.collect_set(F.struct("estado", "fase"))).alias("places"))
    alike = (
        processos.join(places, key)
        .groupBy("nome", "subs", "uso", "places")
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("area_ha").alias("area_ha"))
        .repartition("nome")
    )
    nothing = F.lit(None).cast("string")
    levels, rows = [], []
    for estado, fase, subs, uso in product((False, True), repeat=4):
        shown = {"estado": estado, "fase": fase, "subs": subs, "uso": uso}
        place = F.array_distinct(F.transform("places", lambda p: F.struct(
            (p.estado if estado else nothing).alias("estado"), (p.fase if fase else nothing).alias("fase"))))
        own = F.transform(place, lambda p: F.struct(
            F.lit(len(levels)).alias("level"),
            p.estado.alias("estado"),
            p.fase.alias("fase"),
            (F.col("subs") if subs else nothing).alias("subs"),
            (F.col("uso") if uso else nothing).alias("uso"),
        ))
        levels.append(",".join(n for n, on in shown.items() if on))
        rows.append(own)
    group = ["level", "estado", "fase", "subs", "uso"]
    totals = [F.sum("claims").alias("claims"), F.sum("area_ha").alias("area_ha")]
    by_holder = (
        alike.select("nome", "claims", "area_ha", F.explode(F.concat(*rows)).alias("row"))
        .select("nome", "claims", "area_ha", "row.*")
        .groupBy(*group, "nome")
        .agg(*totals)
    )
    return by_holder.groupBy(*group).agg(*totals, F.count("nome").alias("holders")).withColumn(
        "level", F.array(*[F.lit(n) for n in levels])[F.col("level")]
    )
