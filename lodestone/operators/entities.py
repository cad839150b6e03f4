"""Rolling clean rows up into the published tables: processos (one row per claim) and
fases (one row per claim, phase and region).

"First" means first in order of (uf, src_row). Each descriptive field takes its own first
non-null value, expressed as ``min_by(value, struct(uf, src_row))`` with the ordering nulled
where the value is null (min_by ignores null orderings). All fields and the area sum share
one aggregate, which Spark plans with map-side partial aggregation, so a claim holding a
large share of the rows is combined per map task before the shuffle on (numero, ano).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone import preset


def _first_non_null(c: str, order: Sequence[str]) -> Column:
    col = F.col(c)
    return F.min_by(col, F.when(col.isNotNull(), F.struct(*order))).alias(c)


def _area_sum(area: str = "area_ha") -> Column:
    """Sum of the non-null areas; 0.0 when every area is missing (never null or NaN)."""
    return F.coalesce(F.sum(F.nanvl(F.col(area), F.lit(None))), F.lit(0.0)).alias(area)


def group_first_non_null(
    clean: DataFrame,
    key: Sequence[str] = preset.CLAIM_KEY,
    columns: Sequence[str] = preset.ENTITY_FIRST_COLUMNS,
    order: Sequence[str] = ("uf", preset.ROW_ORDER),
) -> DataFrame:
    """Per key, each column's first non-null value in ``order``, each on its own."""
    return clean.groupBy(*key).agg(*[_first_non_null(c, order) for c in columns])


def group_sum(
    clean: DataFrame, key: Sequence[str] = preset.CLAIM_KEY, area: str = "area_ha"
) -> DataFrame:
    """Per key, the sum of non-null area (0.0 when none) and the number of clean rows."""
    return clean.groupBy(*key).agg(_area_sum(area), F.count(F.lit(1)).alias("n_rows"))


def build_entities(
    clean: DataFrame,
    key: Sequence[str] = preset.CLAIM_KEY,
    order: Sequence[str] = ("uf", preset.ROW_ORDER),
) -> DataFrame:
    """The entity table processos: one row per (numero, ano) with holder, total area,
    substance, use and last event. Other columns of ``key``, such as a time, come first."""
    agg = clean.groupBy(*key).agg(
        *[_first_non_null(c, order) for c in preset.ENTITY_FIRST_COLUMNS], _area_sum()
    )
    return agg.select(*[c for c in key if c not in preset.ENTITY_COLUMNS], *preset.ENTITY_COLUMNS)


def build_entities_with_regions(clean: DataFrame) -> DataFrame:
    """Entities plus ``regions``, the sorted distinct regions of each claim's clean rows.

    The region list is bounded by the region domain, so carrying it per claim is cheap and
    lets region counts per holder avoid a join back to the detail table.
    """
    agg = clean.groupBy(*preset.CLAIM_KEY).agg(
        *[_first_non_null(c, ("uf", preset.ROW_ORDER)) for c in preset.ENTITY_FIRST_COLUMNS],
        _area_sum(),
        F.array_sort(F.collect_set("uf")).alias("regions"),
    )
    return agg.select(*preset.ENTITY_COLUMNS, "regions")


def project_detail(clean: DataFrame) -> DataFrame:
    """The phase table fases: one row per clean row, uf published as estado."""
    return clean.select(
        "numero", "ano", "mes", "dia", "fase", F.col("uf").alias("estado")
    )
