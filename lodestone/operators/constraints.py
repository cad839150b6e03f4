"""Declared constraints of the published tables, checked in Spark.

Each check returns the violating rows (or a count per check) instead of relying on a
database to reject a load. Row checks are one narrow pass per table: violations of all
columns are gathered into an array per row and exploded, never a scan per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone import preset
from lodestone.functions.text import trimmed_length


def _row_ids(table: str) -> list[Column]:
    if table == "fases":
        return [F.col("numero"), F.col("ano"), F.col("fase"), F.col("estado")]
    none = F.lit(None).cast("string")
    return [F.col("numero"), F.col("ano"), none.alias("fase"), none.alias("estado")]


def _not_null_rows(df: DataFrame, table: str, required: Sequence[str]) -> DataFrame:
    hits = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(*_row_ids(table), hits.alias("_hits"))
        .where(F.size("_hits") > 0)
        .select(
            F.lit(table).alias("table_name"),
            F.explode("_hits").alias("column_name"),
            "numero",
            "ano",
            "fase",
            "estado",
        )
    )


def check_not_null(
    processos: DataFrame,
    fases: DataFrame,
    required: Mapping[str, Sequence[str]] = preset.NOT_NULL,
) -> DataFrame:
    """One row per (row, column) that is null where the declared schema requires a value."""
    return _not_null_rows(processos, "processos", required["processos"]).unionByName(
        _not_null_rows(fases, "fases", required["fases"])
    )


def _width_rows(df: DataFrame, table: str, widths: Sequence[tuple[str, int]]) -> DataFrame:
    checks = F.array(
        *[
            F.when(
                trimmed_length(F.col(c)) > F.lit(w),
                F.struct(
                    F.lit(c).alias("column_name"),
                    trimmed_length(F.col(c)).alias("length"),
                    F.lit(w).alias("width"),
                ),
            )
            for c, w in widths
        ]
    )
    hits = F.filter(checks, lambda x: x.isNotNull())
    return (
        df.select(*_row_ids(table), hits.alias("_hits"))
        .where(F.size("_hits") > 0)
        .select(*[F.col(c) for c in ("numero", "ano", "fase", "estado")], F.explode("_hits").alias("_h"))
        .select(
            F.lit(table).alias("table_name"),
            F.col("_h.column_name").alias("column_name"),
            "numero",
            "ano",
            "fase",
            "estado",
            F.col("_h.length").cast("int").alias("length"),
            F.col("_h.width").cast("int").alias("width"),
        )
    )


def check_widths(
    processos: DataFrame,
    fases: DataFrame,
    widths: Mapping[str, Sequence[tuple[str, int]]] = preset.WIDTHS,
) -> DataFrame:
    """One row per published value longer than its column's declared width.

    Length counts characters after trailing spaces are removed; null never violates.
    """
    return _width_rows(processos, "processos", widths["processos"]).unionByName(
        _width_rows(fases, "fases", widths["fases"])
    )


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows (nulls equal nulls), with the row count."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_foreign_key(
    child: DataFrame,
    parent: DataFrame,
    key: Sequence[str],
    parent_key: Sequence[str] | None = None,
) -> DataFrame:
    """Child rows whose key has no parent row; rows with a null key column are exempt.

    The orphan keys are found on distinct key sets first (both sides pre-aggregated, so no
    hot key reaches one task whole). Only the child rows of those keys are then selected;
    adaptive execution broadcasts a small orphan set and splits the rows of a hot key.
    """
    parent_key = list(parent_key or key)
    key = list(key)
    child_keys = child.select(*key).dropna(how="any").distinct()
    parent_keys = parent.select(
        *[F.col(p).alias(k) for p, k in zip(parent_key, key)]
    ).distinct()
    orphans = child_keys.join(parent_keys, key, "left_anti")
    return child.dropna(how="any", subset=key).join(orphans, key, "left_semi")


def _stack(rows: list[tuple[str, str, str, Column]]) -> list[Column]:
    return [
        F.struct(
            F.lit(t).alias("table_name"),
            F.lit(k).alias("check_name"),
            F.lit(c).alias("column_name"),
            v.cast("bigint").alias("violations"),
        )
        for t, k, c, v in rows
    ]


def _table_counts(
    df: DataFrame,
    table: str,
    required: Sequence[str],
    widths: Sequence[tuple[str, int]],
) -> DataFrame:
    checks = [
        (table, "not_null", c, F.count_if(F.col(c).isNull())) for c in required
    ] + [
        (table, "width", c, F.count_if(trimmed_length(F.col(c)) > F.lit(w)))
        for c, w in widths
    ]
    return df.agg(F.array(*_stack(checks)).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def _duplicate_rows(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    dup = check_primary_key(df, key)
    label = "(" + ", ".join(key) + ")"
    return dup.agg(
        F.lit(table).alias("table_name"),
        F.lit("primary_key").alias("check_name"),
        F.lit(label).alias("column_name"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("violations"),
    )


def validate_published_tables(
    processos: DataFrame,
    fases: DataFrame,
    required: Mapping[str, Sequence[str]] = preset.NOT_NULL,
    keys: Mapping[str, Sequence[str]] = preset.PRIMARY_KEYS,
    widths: Mapping[str, Sequence[tuple[str, int]]] = preset.WIDTHS,
) -> DataFrame:
    """A violation count for every declared check, zero counts included.

    not_null and width counts come from one aggregate pass per table; primary_key counts the
    rows sharing a duplicated key; foreign_key counts fases rows without a processos parent.
    """
    fk_key = list(preset.CLAIM_KEY)
    orphans = fases.select(*fk_key).dropna(how="any").join(
        processos.select(*fk_key).distinct(), fk_key, "left_anti"
    )
    fk = orphans.agg(
        F.lit("fases").alias("table_name"),
        F.lit("foreign_key").alias("check_name"),
        F.lit("(" + ", ".join(fk_key) + ")").alias("column_name"),
        F.count(F.lit(1)).cast("bigint").alias("violations"),
    )
    parts = [
        _table_counts(processos, "processos", required["processos"], widths["processos"]),
        _table_counts(fases, "fases", required["fases"], widths["fases"]),
        _duplicate_rows(processos, "processos", keys["processos"]),
        _duplicate_rows(fases, "fases", keys["fases"]),
        fk,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
