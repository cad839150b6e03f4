"""Expected grade of a text: cumulative-link regression on hashed words."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
LETTERS = re.compile(r"[^\W\d_]+")
CAPITALS = re.compile(r"\b[A-ZÀ-ÖØ-Þ]{2,}\b")
DIGITS = re.compile(r"\d+")
REPEATED = re.compile(r"(.)\1+")


class Features:
    """Hashed words and word shapes of texts; a task remembers the words it has seen."""

    def __init__(self, known_words: int = 500_000):
        self.known: dict[str, tuple[int, ...]] = {}
        self.known_words = known_words

    def of_word(self, word: str) -> tuple[int, ...]:
        """Buckets of a word: its letters, and its shape (case, digits, punctuation)."""
        shape = LETTERS.sub("a", CAPITALS.sub("A", DIGITS.sub("0", word)))
        parts = [f"w {x}" for x in LETTERS.findall(word.lower())] + [f"s {REPEATED.sub(r'\1', shape)}"]
        found = tuple(zlib.crc32(p.encode("utf-8", "replace")) % BUCKETS for p in parts)
        if len(self.known) < self.known_words:
            self.known[word] = found
        return found

    def of_text(self, text: str | None) -> np.ndarray:
        """The distinct buckets of a whole text, in order."""
        known = self.known
        found: set[int] = set()
        words = (text or "").split()
        for word in set(words):
            found.update(known.get(word) or self.of_word(word))
        if len(words) > 1 and sum(a == b for a, b in zip(words, words[1:])) * 10 > len(words):
            found.add(zlib.crc32(b"repeats") % BUCKETS)
        return np.array(sorted(found), np.int32)


@dataclass
class GradeModel:
    """P(grade <= k) = sigmoid(thresholds[k] - sum of the weights of a text's buckets)."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_most(self, score: np.ndarray) -> np.ndarray:
        """Per score, the probability of each grade or a lower one, the highest left out."""
        return 1 / (1 + np.exp(np.clip(score[:, None] - self.thresholds, -30, 30)))


def fit_grades(
    texts: list[np.ndarray], grades: np.ndarray, n_grades: int,
    steps: int = 300, rate: float = 0.05, shrink: float = 3e-4, least_docs: int = 5,
) -> GradeModel:
    """Fit shared weights and ordered thresholds by proximal gradient steps (Adam scaling).

    Buckets in fewer than ``least_docs`` texts get no weight; ``shrink`` pulls weights to zero.
    """
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    columns = np.concatenate([*texts, np.zeros(0, np.int32)])
    common = np.bincount(columns, minlength=BUCKETS) >= least_docs
    rows, columns = rows[common[columns]], columns[common[columns]]
    used, columns = np.unique(columns, return_inverse=True)
    share = np.cumsum(np.bincount(grades, minlength=n_grades) + 1.0)[:-1] / (len(grades) + n_grades)
    value = np.concatenate([np.zeros(len(used)), np.log(share / (1 - share))])
    first, second = np.zeros_like(value), np.zeros_like(value)
    n, k = max(len(texts), 1), len(used)
    for step in range(1, steps + 1):
        score = np.bincount(rows, value[columns], len(texts))
        edges = np.concatenate([[-np.inf], np.sort(value[k:]), [np.inf]])
        high = 1 / (1 + np.exp(np.clip(score - edges[grades + 1], -30, 30)))
        low = 1 / (1 + np.exp(np.clip(score - edges[grades], -30, 30)))
        mass = np.maximum(high - low, 1e-9)
        slope = np.zeros_like(value)
        slope[:k] = np.bincount(columns, (1 - high - low)[rows], k)
        slope[k:] = (
            np.bincount(grades, low * (1 - low) / mass, n_grades)[1:]
            - np.bincount(grades, high * (1 - high) / mass, n_grades)[:-1]
        )
        slope /= n
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        pace = rate / (np.sqrt(second / (1 - 0.99**step)) + 1e-4)
        value -= pace * first / (1 - 0.9**step)
        value[:k] = np.sign(value[:k]) * np.maximum(np.abs(value[:k]) - shrink * pace[:k], 0)
    weights = np.zeros(BUCKETS)
    weights[used] = value[:k]
    return GradeModel(weights, np.sort(value[k:]))


def learn_grades(
    docs: DataFrame, grades: DataFrame, n_grades: int, sample_docs: int = 10_000,
    id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade",
) -> GradeModel:
    """Fit on at most ``sample_docs`` graded rows, those with the lowest hash of their id.

    Grades run from 0 to ``n_grades`` - 1; rows without one, or with another, don't count.
    """
    sample = (
        grades.select(F.col(id_col).alias("_id"), F.col(grade_col).cast("int").alias("_grade"))
        .where(f"_id is not null and _grade between 0 and {n_grades - 1}")
        .orderBy(F.xxhash64("_id"))
        .limit(sample_docs)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            found = [features.of_text(x.as_py()).tobytes() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["grade", "buckets"])

    # The sample's size is a parameter, so its ids may be sent to every task.
    rows = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(F.broadcast(sample), "_id")
        .select("_grade", "_text")
        .mapInArrow(run, "grade int, buckets binary")
        .collect()
    )
    return fit_grades(
        [np.frombuffer(r["buckets"], np.int32) for r in rows], np.array([r["grade"] for r in rows], np.int64), n_grades
    )


def grade_documents(
    docs: DataFrame, model: GradeModel, least_grade: int, least_chance: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id, expected_grade, tail_probability, selected) per row, from its whole text.

    tail_probability is the chance of ``least_grade`` or better; rows are selected when it is
    at least ``least_chance``. Null and empty texts have no words and get what the thresholds
    alone give.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            scores = np.array([model.weights[features.of_text(x.as_py())].sum() for x in batch.column(1)])
            below = model.at_most(scores)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((1 - below).sum(axis=1)), pa.array(1 - below[:, least_grade - 1])],
                names=["id", "expected_grade", "tail_probability"],
            )

    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(run, "id long, expected_grade double, tail_probability double")
        .select(F.col("id").alias(id_col), "expected_grade", "tail_probability",
                (F.col("tail_probability") >= least_chance).alias("selected"))
    )
