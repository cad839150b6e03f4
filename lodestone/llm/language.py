"""Language of a text by rank-order profiles: the out-of-place distance of its n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"


def ngrams(text: str | None) -> np.ndarray:
    """All 1-, 2- and 3-byte grams of a text's lower-cased letters, as numbers.

    Other characters become one space between words; grams don't reach across it.
    """
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not letters:
        return np.zeros(0, np.uint32)
    b = np.frombuffer(f" {letters} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    two = (b[:-1] << np.uint32(8)) | b[1:]
    three = (two[:-1] << np.uint32(8)) | b[2:]
    return np.concatenate([b[b != 32], two, three[b[1:-1] != 32]])


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent grams, most frequent first; ties by their number."""
    own, counts = np.unique(grams, return_counts=True)
    order = np.sort(((np.uint64(1 << 31) - counts.astype(np.uint64)) << np.uint64(32)) | own)[:size]
    return (order & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def least_hashes(wanted: int, rows: int) -> int:
    """The 64-bit hash up to which about ``wanted`` of some rows lie; the greatest if there are fewer."""
    return -(2**63) + min(2**64 - 1, wanted * 2**64 // max(rows, 1))


def learn_profiles(
    docs: DataFrame,
    size: int = 400,
    sample_docs: int = 5_000,
    lang_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams per language, from rows with a known language.

    Up to ``sample_docs`` rows of each language are read for this, those whose id has the least
    hash, so that rare languages are learned as well as common ones, however large the table.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).withColumn("lang_", F.col(lang_col))
    hashed = F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    per_lang = {r["lang_"]: r["n"] for r in labelled.groupBy("lang_").agg(F.count("*").alias("n")).collect()}
    # Hashes are even: this share of their range holds the wanted number of rows of a language.
    reach = F.create_map(*[F.lit(x) for lang, n in per_lang.items() for x in (lang, least_hashes(sample_docs, n))])
    chosen = labelled.where(hashed <= reach[F.col("lang_")]) if per_lang else labelled

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang.setdefault(lang, []).append(ngrams(text))
            for lang, found in by_lang.items():
                own, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(own), pa.string()), pa.array(own.astype(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "n"],
                )

    totals = (
        chosen.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    # Per language, the best grams by (count, gram): size numbers each, whatever the input.
    best = totals.groupBy("lang").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "gram"))), 1, size).alias("best")
    )
    return {r["lang"]: np.array([x["gram"] for x in r["best"]], np.uint32) for r in best.collect()}


def detect_language(
    docs: DataFrame,
    profiles: dict[str, np.ndarray],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, lang_pred, score) per row: the language whose profile is nearest.

    The distance sums, over the text's most frequent n-grams, how far each stands from its
    rank in the profile, or the profile's length where it is missing. The score is 1 minus
    the share of the largest possible distance. A text that is null or has no letter gets
    ``und`` and 0, as does every text when no language was learned. Ties go to the language
    first in the alphabet.
    """
    names = sorted(profiles)
    size = max([len(p) for p in profiles.values()], default=1)
    known = np.unique(np.concatenate([np.zeros(1, np.uint32), *profiles.values()]))
    ranks = np.full((len(known), len(names)), -1, np.int64)
    for k, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def place(text: str | None) -> tuple[str, float]:
        top = ranked(ngrams(text), size)
        if not len(top) or not names:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        found = np.where((known[at] == top)[:, None], ranks[at], -1)
        away = np.abs(found - np.arange(len(top))[:, None])
        away[found < 0] = size
        total = np.minimum(away, size).sum(axis=0)
        best = int(np.argmin(total))
        return names[best], float(1 - total[best] / (size * len(top)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [place(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["id", "lang_pred", "score"],
            )

    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(run, "id long, lang_pred string, score double")
        .withColumnRenamed("id", id_col)
    )
