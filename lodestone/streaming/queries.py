"""Structured Streaming versions of the stateful steps.

Every query here is an update-mode aggregation whose changed rows go to
a change log (``streaming.changelog``); results never depend on arrival order, because
each state keeps the value that wins by an explicit order, not the value that came last.
Streaming aggregations combine rows map-side before the state shuffle, so a hot key's
rows in a micro-batch reach its state task pre-aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone import preset
from lodestone.operators import clean as cl
from lodestone.operators import listing as ls
from lodestone.operators import state as st
from lodestone.sources import archives as ar


def load_state_updates(log: DataFrame) -> DataFrame:
    """Per (url, uf), the load state, as a streaming aggregation of the load log."""
    return st.region_load_state(log)


def latest_publication_updates(pages: DataFrame) -> DataFrame:
    """Per (url, uf), the entry of the most recently fetched listing that names the region.

    One aggregation: entries are ordered by (fetched_at, page_id, pos), so the winner is
    the last entry of the latest-fetched page; a late page with an earlier fetch time
    never replaces it.
    """
    entries = ls.checked_entries(pages, carry=("url", "fetched_at")).where(F.col("accepted"))
    order = F.struct("fetched_at", "page_id", "pos")
    best = entries.groupBy("url", "uf").agg(
        F.max_by(F.struct("published_at", "page_id", "fetched_at"), order).alias("b")
    )
    return best.select("url", "uf", "b.published_at", "b.page_id", "b.fetched_at")


def clean_claim_updates(raw: DataFrame) -> DataFrame:
    """Per (numero, ano, fase, uf), the valid row with the smallest src_row seen so far."""
    return cl.dedup_keep_first(cl.valid_claims(raw))


def _first_non_null(rows, c: str):
    """Value of ``c`` in the row with the least (uf, src_row) among rows where it is set."""
    present = F.filter(rows, lambda x: x.getField(c).isNotNull())
    keyed = F.transform(
        present, lambda x: F.struct(x.getField("uf"), x.getField("src_row"), x.getField(c).alias("v"))
    )
    return F.array_min(keyed).getField("v")


def entity_updates(clean_changes: DataFrame) -> DataFrame:
    """Per claim, the entity row, kept current from a stream of changed clean rows.

    A streaming aggregation per claim collects the clean-row changes it has seen. A change
    can arrive again with later micro-batches; kept as a set, the state is bounded by the
    claim's phases times regions (times its rare replacements). The entity is computed from the list with JVM higher-order functions: keep
    the earliest row per (fase, uf), then each field's first non-null value by (uf,
    src_row), and the sum of the areas.
    """
    fields = ["fase", "uf", "src_row", "area_ha", *preset.ENTITY_FIRST_COLUMNS]
    grouped = clean_changes.groupBy("numero", "ano").agg(
        F.collect_set(F.struct(*fields)).alias("changes")
    )
    ordered = F.array_sort("changes")
    current = F.filter(
        ordered,
        lambda x, i: F.when(i == 0, F.lit(True)).otherwise(
            ~(
                (F.element_at(ordered, i).getField("fase") == x.getField("fase"))
                & (F.element_at(ordered, i).getField("uf") == x.getField("uf"))
            )
        ),
    )
    rows = grouped.select("numero", "ano", current.alias("rows"))
    firsts = {c: _first_non_null(F.col("rows"), c) for c in preset.ENTITY_FIRST_COLUMNS}
    area = F.aggregate(
        "rows",
        F.lit(None).cast("double"),
        lambda acc, x: F.when(
            x.getField("area_ha").isNull(), acc
        ).otherwise(F.coalesce(acc, F.lit(0.0)) + x.getField("area_ha")),
    )
    return rows.select(
        "numero",
        "ano",
        firsts["nome"].alias("nome"),
        F.coalesce(area, F.lit(0.0)).alias("area_ha"),
        *[firsts[c].alias(c) for c in ("subs", "uso", "cod_ult", "desc_ult")],
    )


def decode_batch_writer(rows_path: str, errors_path: str, layouts: Sequence[ar.Layout], charset: str):
    """``foreachBatch`` function: decode a micro-batch of newly landed archives.

    Decoded rows (region tagged from the archive name) and per-archive errors go to their
    own folders per batch, overwritten on replay, so each record is written once. Every
    archive is inspected to its end, so that a damaged one is reported and adds no row.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            found = ar.inspect_archives(batch).select("path", "member", F.coalesce("error", "table_error").alias("error"))
            found.where("error is not null").write.mode("overwrite").parquet(f"{errors_path.rstrip('/')}/batch_id={batch_id}")
            rows = ar.tag_region(ar.scan_dbf(batch, layouts, charset))
            rows.write.mode("overwrite").parquet(f"{rows_path.rstrip('/')}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write
