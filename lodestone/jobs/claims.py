"""Jobs over the decoded claim records (table ``claim_rows`` of a data folder).

Each job takes ``(spark, root)``, where ``root`` holds one Parquet data set per table,
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.operators import clean as cl
from lodestone.operators import constraints as cs
from lodestone.operators import entities as en
from lodestone.operators import reports as rp
from lodestone.plans.refresh import check_and_publish, clean_regions
from lodestone.plans.store import Store
from lodestone.session import new_work_dir
from lodestone.sources.tables import read_table

CLAIMS = "claim_rows"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CLAIMS)


def lowercase_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw records with lower-case column names."""
    return cl.lowercase_columns(_raw(spark, root))


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    """The nine columns cleaning needs plus src_row."""
    return cl.select_columns(cl.lowercase_columns(_raw(spark, root)))


def sentinel_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Kept columns with the missing-value sentinel turned into null."""
    return cl.sentinel_to_null(select_columns(spark, root))


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Kept columns with sentinel and empty text turned into null."""
    return cl.blank_to_null(sentinel_to_null(spark, root))


def keys_to_string(spark: SparkSession, root: str) -> DataFrame:
    """Null rules applied and claim number and year as text."""
    return cl.keys_to_string(blank_to_null(spark, root))


def drop_missing_required(spark: SparkSession, root: str) -> DataFrame:
    """Rows that have every required field."""
    return cl.drop_missing_required(keys_to_string(spark, root))


def split_event_text(spark: SparkSession, root: str) -> DataFrame:
    """Event code, description, day and month of every raw record."""
    low = cl.sentinel_to_null(cl.lowercase_columns(_raw(spark, root)), columns=["ult_evento"])
    return cl.split_event_text(low).select("src_row", "cod_ult", "desc_ult", "dia", "mes")


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw records with exact copies (ignoring src_row) removed, earliest copy kept."""
    return cl.distinct_rows(_raw(spark, root))


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """First whole row per claim, phase and region among rows with all required fields."""
    return cl.dedup_keep_first(drop_missing_required(spark, root))


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return cl.clean_claims(_raw(spark, root))


def clean_claims(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows, one per (numero, ano, fase, uf), written per region (each region's
    partition replaced) to a fresh store folder and read back."""
    store = Store(new_work_dir(spark, "clean"))
    raw = _raw(spark, root)
    regions = [r[0] for r in raw.select("UF").distinct().collect()]
    return clean_regions(spark, store, raw, regions, quarantine=False)


def group_first_non_null(spark: SparkSession, root: str) -> DataFrame:
    """Per claim, each descriptive field's first non-null value."""
    return en.group_first_non_null(_clean(spark, root))


def group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per claim, total area over its clean rows and their count."""
    return en.group_sum(_clean(spark, root))


def build_entities(spark: SparkSession, root: str) -> DataFrame:
    """The entity table processos."""
    return en.build_entities(_clean(spark, root))


def project_detail(spark: SparkSession, root: str) -> DataFrame:
    """The phase table fases."""
    return en.project_detail(_clean(spark, root))


def claims_spanning_regions(spark: SparkSession, root: str) -> DataFrame:
    """Claims recorded in more than one region."""
    return rp.claims_spanning_regions(_clean(spark, root))


def clean_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per region: raw, distinct, complete, clean and unparsed-event row counts."""
    return rp.clean_load_summary(_raw(spark, root))


def phase_counts_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Claims per region and phase."""
    return rp.phase_counts_by_region(project_detail(spark, root))


def area_by_substance(spark: SparkSession, root: str) -> DataFrame:
    """Claims and total area per substance."""
    return rp.area_by_substance(build_entities(spark, root))


def holder_summary(spark: SparkSession, root: str) -> DataFrame:
    """Claims, area and regions per holder."""
    return rp.holder_summary(en.build_entities_with_regions(_clean(spark, root)))


def dedup_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Claim, phase and region keys whose rows disagree."""
    return rp.dedup_conflicts(drop_missing_required(spark, root))


def quarantine_invalid_claims(spark: SparkSession, root: str) -> DataFrame:
    """Raw records dropped for a missing required field, with the reason, written per
    region beside the clean rows of a fresh store folder and read back."""
    store = Store(new_work_dir(spark, "quarantine"))
    raw = _raw(spark, root)
    regions = [r[0] for r in raw.select("UF").distinct().collect()]
    clean_regions(spark, store, raw, regions)
    return spark.read.parquet(store.quarantine).select("src_row", "uf", "reason")


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Raw (NUMERO, ANO, FASE, UF) values held by more than one row after the null rules."""
    raw = cl.null_rules(_raw(spark, root))
    return cs.check_primary_key(raw, ["NUMERO", "ANO", "FASE", "UF"])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Published rows that break a not-null rule."""
    clean = _clean(spark, root)
    return cs.check_not_null(en.build_entities(clean), en.project_detail(clean))


def check_widths(spark: SparkSession, root: str) -> DataFrame:
    """Published values longer than their declared width."""
    clean = _clean(spark, root)
    return cs.check_widths(en.build_entities(clean), en.project_detail(clean))


def validate_published_tables(spark: SparkSession, root: str) -> DataFrame:
    """Violation count per declared constraint of processos and fases, computed while
    publishing both to a fresh store folder: the tables are written first, checked from
    the written files, and committed (strict mode would refuse to commit on violations).
    """
    store = Store(new_work_dir(spark, "validate"))
    _clean(spark, root).write.parquet(store.clean)  # both tables are built from one copy
    return check_and_publish(spark, store, spark.read.parquet(store.clean), strict=False)


def claims_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Claims and total area per claim year."""
    return rp.claims_by_year(build_entities(spark, root))


def event_code_summary(spark: SparkSession, root: str) -> DataFrame:
    """Claims and distinct descriptions per last-event code."""
    return rp.event_code_summary(build_entities(spark, root))


def substance_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Claims per region and substance."""
    return rp.substance_by_region(en.build_entities_with_regions(_clean(spark, root)))


def unify_holder_names(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of a holder's name with the holder's usual spelling."""
    return rp.unify_holder_names(build_entities(spark, root))


def dashboard_totals(spark: SparkSession, root: str) -> DataFrame:
    """Claims, area and holders per region, phase, substance and use, with all subtotals."""
    clean = _clean(spark, root)
    return rp.dashboard_totals(en.build_entities(clean), en.project_detail(clean))
