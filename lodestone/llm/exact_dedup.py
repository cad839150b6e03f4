"""Exact duplicates by progressive refinement, in Spark expressions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folded(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; null becomes empty.

    ``lower`` also folds other letters, so it only serves texts that are pure ASCII.
    """
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    letters = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(ascii_only, F.lower(text)).otherwise(letters)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = 256,
    digest_col: str | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per row of ``docs``: (id, keep_id, group_size, kept), and its columns ``carry``.

    Texts are equal when identical after lower-casing A-Z; the row with the largest id
    stays. Three steps narrow the search: texts that share their length with no other text
    are done, then those that share length and a hash of the first ``prefix_chars``
    characters with none; only the rest are compared by a hash of the whole. ``digest_col``
    may name such a hash that the table has already; then no text is moved at all.

    Null texts count as empty and equal each other. Of repeated ids with equal texts each
    row is kept when its id is the largest. A null id never stays while another row has
    one; a group of null ids only has a null keep_id and keeps its rows.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    sizes = (F.octet_length(text).alias("bytes"), F.xxhash64(folded(F.substring(text, 1, prefix_chars))).alias("prefix"))
    slim = docs.select(*sizes)
    # Lengths first: a group of one length is a superset of any group below it.
    lengths = slim.groupBy("bytes").agg(F.count("*").alias("n")).where("n > 1").select("bytes")
    shared = (
        slim.join(lengths, "bytes", "left_semi")
        .groupBy("bytes", "prefix")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .select("bytes", "prefix", F.lit(True).alias("shared"))
    )
    whole = F.sha2(folded(F.col("text")).cast("binary"), 256) if digest_col is None else F.col("text")
    keyed = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{digest_col or text_col}`").alias("text"),
        *sizes,
        F.struct(F.lit(0).alias("c"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carry)]).alias("rest"),
    ).join(shared, ["bytes", "prefix"], "left")
    # The full hash is needed by the grouping and by the rows that look their group up.
    # Rows that share nothing get their id as key, so that they spread over all tasks.
    full = F.when(F.col("shared"), whole)
    hashed = keyed.select("id", "rest", full.alias("full"), F.coalesce(full, F.col("id").cast("string")).alias("key")).checkpoint()
    groups = (
        hashed.where("full is not null")
        .groupBy("key")
        .agg(F.max("id").alias("keep"), F.count("*").alias("size"))
        .where("size > 1")
    )
    return hashed.join(groups, "key", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("size").isNull() | F.col("id").eqNullSafe(F.col("keep"))).alias("kept"),
        *[F.col("rest")[f"c{i}"].alias(c) for i, c in enumerate(carry)],
    )
