"""Cleaning raw register records into one row per claim, phase and region.

Each step is a DataFrame -> DataFrame function, so they compose with ``DataFrame.transform``.
``clean_claims`` chains them in the order the published figures depend on.

Scale notes: every step but the last is a narrow projection or filter, fused into one
whole-stage-codegen span over the Parquet scan (required-field filters reach the scan as
pushed filters). The only shuffle is the keep-first deduplication, written as an aggregate
so each map task first collapses its own copies of a key (partial aggregation): a key that
holds a third of all rows still sends at most one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from lodestone import preset
from lodestone.functions import text


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; fail if two names would become equal."""
    seen: dict[str, str] = {}
    for name in df.columns:
        low = name.lower()
        if low in seen:
            raise ValueError(
                f"columns {seen[low]!r} and {name!r} both become {low!r} when lower-cased"
            )
        seen[low] = name
    return df.toDF(*[c.lower() for c in df.columns])


def select_columns(
    df: DataFrame,
    columns: Sequence[str] = preset.CLEAN_SOURCE_COLUMNS,
    order_column: str = preset.ROW_ORDER,
) -> DataFrame:
    """Keep ``columns`` plus the row-order column; fail naming any that is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    keep = list(columns) + ([order_column] if order_column in df.columns else [])
    return df.select(*keep)


def _text_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    if columns is not None:
        return [c for c in columns if c in df.columns]
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def sentinel_to_null(
    df: DataFrame,
    sentinel: str = preset.MISSING_SENTINEL,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Null every text cell whose whole value equals ``sentinel`` (default: all text columns)."""
    cols = _text_columns(df, columns)
    return df.withColumns({c: text.null_if_sentinel(F.col(c), sentinel) for c in cols})


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null every empty text cell (default: all text columns). Spaces-only text stays."""
    cols = _text_columns(df, columns)
    return df.withColumns({c: text.null_if_empty(F.col(c)) for c in cols})


def keys_to_string(df: DataFrame, keys: Sequence[str] = preset.CLAIM_KEY) -> DataFrame:
    """Turn integer key columns into decimal text with no padding and no decimal part."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns(
        {
            k: text.integer_text(F.col(k), isinstance(types[k], (DoubleType, FloatType)))
            for k in keys
        }
    )


def split_event_text(
    df: DataFrame,
    column: str = "ult_evento",
    pattern: str = preset.EVENT_PATTERN,
    drop: bool = True,
) -> DataFrame:
    """Attach cod_ult, desc_ult, dia and mes parsed from ``column``; drop it when asked."""
    out = df.withColumns(text.split_event(F.col(column), pattern))
    return out.drop(column) if drop else out


def drop_missing_required(
    df: DataFrame, required: Sequence[str] = preset.REQUIRED_COLUMNS
) -> DataFrame:
    """Keep only rows in which every required column is non-null."""
    return df.dropna(how="any", subset=list(required))


def dedup_keep_first(
    df: DataFrame,
    key: Sequence[str] = preset.DEDUP_KEY,
    order_column: str = preset.ROW_ORDER,
) -> DataFrame:
    """Keep, per key, the whole row with the smallest ``order_column``.

    Planned as an aggregate of ``min(struct(order, row...))``: structs compare field by
    field, so the smallest order wins (the remaining fields only break exact ties, which
    keeps the result deterministic). Partial aggregation on the map side means a hot key
    never lands whole in one task.
    """
    others = [c for c in df.columns if c not in key and c != order_column]
    picked = df.groupBy(*key).agg(F.min(F.struct(order_column, *others)).alias("_kept"))
    return picked.select(*[F.col(c) for c in key], "_kept.*").select(*df.columns)


def distinct_rows(df: DataFrame, order_column: str = preset.ROW_ORDER) -> DataFrame:
    """Collapse rows equal in every column but ``order_column``, keeping the earliest copy.

    Nulls compare equal. A grouping aggregate with ``min(order)`` keeps each group's
    earliest position and collapses copies map-side before the shuffle.
    """
    others = [c for c in df.columns if c != order_column]
    return df.groupBy(*others).agg(F.min(order_column).alias(order_column)).select(*df.columns)


def null_rules(df: DataFrame, sentinel: str = preset.MISSING_SENTINEL) -> DataFrame:
    """The null rules of cleaning on raw records: sentinel and '' become null in text."""
    return blank_to_null(sentinel_to_null(df, sentinel))


def prepare_claims(
    raw: DataFrame,
    sentinel: str = preset.MISSING_SENTINEL,
    columns: Sequence[str] = preset.CLEAN_SOURCE_COLUMNS,
) -> DataFrame:
    """Raw records up to (not including) the event split: names, columns, nulls, keys."""
    return (
        raw.transform(lowercase_columns)
        .transform(select_columns, columns)
        .transform(sentinel_to_null, sentinel)
        .transform(blank_to_null)
        .transform(keys_to_string)
    )


def required_present(
    df: DataFrame,
    sentinel: str = preset.MISSING_SENTINEL,
    required: Sequence[str] = preset.REQUIRED_COLUMNS,
) -> DataFrame:
    """Rows whose required fields survive the null rules, tested on the raw values.

    Equivalent to the null rules followed by ``drop_missing_required``, but written as
    plain comparisons on the source columns, so Spark pushes them into the Parquet scan
    (null counts and statistics skip data before it is decoded).
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = None
    for c in required:
        test = F.col(c).isNotNull()
        if isinstance(types.get(c), StringType):
            test = test & ~F.col(c).isin(sentinel, "")
        cond = test if cond is None else cond & test
    return df.where(cond)


def valid_claims(raw: DataFrame, sentinel: str = preset.MISSING_SENTINEL) -> DataFrame:
    """Prepared rows that have every required field, event text split, not yet deduplicated."""
    low = select_columns(lowercase_columns(raw))
    return (
        prepare_claims(required_present(low, sentinel), sentinel)
        .transform(drop_missing_required)
        .transform(split_event_text)
        .select(*preset.CLEAN_COLUMNS)
    )


def clean_claims(raw: DataFrame, sentinel: str = preset.MISSING_SENTINEL) -> DataFrame:
    """Raw claim records to clean rows: one row per (numero, ano, fase, uf).

    Sentinel and '' become null, keys become text, the last event is split, rows missing a
    required field are dropped, and the first remaining row (smallest src_row) of each
    claim, phase and region is kept whole. Exact repeats are removed by the same step, so
    no separate distinct pass is needed.
    """
    return valid_claims(raw, sentinel).transform(dedup_keep_first)
