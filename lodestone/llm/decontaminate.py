"""Benchmark passages in documents: latent semantic search, then word-by-word checks.

Passages of the collection, as TF-IDF vectors over hashed words, are factored by a
randomised singular value decomposition. Benchmark items and text windows of their length
are compared by cosine in the latent space it gives; what comes near is checked by its
longest common subsequence with the item and by the item's answer.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.exchange import mixed
from lodestone.llm.words import SPACES, WordHasher

TERM_BITS = 13
PASSAGE_WORDS = 32
STRETCH_WORDS = 1 << 15
SHORTEST_WINDOW = 8


def terms(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def bare(text: str) -> bytes:
    """``text`` without the punctuation around its words; words of nothing else stay."""
    return " ".join(re.sub(r"^\W+|\W+$", "", w) or w for w in text.split()).encode("utf-8")


def last_sentence(text: str) -> str:
    """The last sentence of three words or more; without one, the last sentence."""
    sentences = re.split(r"(?<=[.!?])\s+", text.strip())
    return next((s for s in reversed(sentences) if len(s.split()) >= 3), sentences[-1])


def word_starts(text: bytes) -> np.ndarray:
    """Where each word of a text starts, and the text's end."""
    space = SPACES[np.frombuffer(text, np.uint8)]
    return np.append(np.flatnonzero(~space & np.append(True, space[:-1])), len(text))


def latent_terms(texts: DataFrame, rank: int = 96, spare: int = 16) -> np.ndarray:
    """A latent vector for every term, weighted, from all passages of the collection.

    Every passage is added, with a random sign, to one of ``rank`` + ``spare`` rows; the rows'
    span holds the leading right singular vectors of the passage matrix. Terms are weighted
    by their inverse frequency once the rows are summed, so one pass over the texts counts
    and projects. The sum over all tasks has a fixed size, whatever the input.
    """
    size, rows = 1 << TERM_BITS, rank + spare
    schema = "part int, sums binary"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(), np.zeros((rows + 1) * size, np.float64)  # last: all words
        for batch in batches:
            for low in range(0, batch.num_rows, 1_000):
                cells, signs = [np.zeros(0, np.int64)], [np.zeros(0)]
                for text in batch.column(1).slice(low, 1_000):
                    words = hasher(text.as_py())[0]
                    first = mixed(words[::PASSAGE_WORDS] + np.uint64(1))  # draws the passage's row
                    passage = np.arange(len(words)) // PASSAGE_WORDS
                    sign = 1 - 2 * (first >> np.uint64(63)).astype(np.float64)
                    own = terms(words)
                    total[rows * size :] += np.bincount(own, minlength=size)
                    cells.append((first % np.uint64(rows)).astype(np.int64)[passage] * size + own)
                    signs.append(sign[passage])
                total[: rows * size] += np.bincount(np.concatenate(cells), np.concatenate(signs), rows * size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(rows + 1), pa.int32()), pa.array([zlib.compress(r.astype(np.float32).tobytes(), 1) for r in total.reshape(-1, size)], pa.binary())],
            names=["part", "sums"],
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.frombuffer(zlib.decompress(packed.as_py()), np.float32).astype(np.float64)
                sums[part] = sums[part] + own if part in sums else own
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
            names=["part", "sums"],
        )

    found = texts.mapInArrow(sketch, schema).repartition("part").mapInArrow(add, schema).collect()
    matrix = np.zeros((rows + 1, size))
    for r in found:
        matrix[r["part"]] = np.frombuffer(r["sums"])
    weights = np.log((matrix[-1].sum() + 1) / (matrix[-1] + 1))
    _, strength, vectors = np.linalg.svd(matrix[:-1] * weights, full_matrices=False)
    # Folding in divides by the singular values, so that no common theme outweighs the rest.
    scale = np.where(strength > 1e-6 * max(strength[0], 1e-30), 1 / np.maximum(strength, 1e-30), 0)
    vectors = (vectors * scale[:, None] * max(strength[0], 1e-30))[:rank]
    return np.ascontiguousarray((vectors * weights).T, np.float32)


@dataclass
class Item:
    """A benchmark item: its words as bit masks for the subsequence test, and its bare answer."""

    key: int
    words: np.ndarray
    answer: np.ndarray

    def __post_init__(self) -> None:
        self.holds = np.zeros(1 << TERM_BITS, bool)  # no text has more in common than these
        self.holds[terms(self.words)] = True
        self.masks: dict[int, int] = {}
        for k, w in enumerate(self.words.tolist()):
            self.masks[w] = self.masks.get(w, 0) | 1 << k

    def common(self, words: list[int]) -> float:
        """Share of the item in its longest common subsequence with ``words``."""
        full = left = (1 << len(self.words)) - 1
        for w in words:
            if mask := self.masks.get(w):
                hit = left & mask
                left = ((left + hit) | (left & ~mask)) & full
        return 1 - left.bit_count() / len(self.words)

    def answered(self, words: np.ndarray) -> bool:
        """Whether the answer stands in ``words``, word for word."""
        n = len(self.answer)
        if not n or len(words) < n:
            return False
        return bool((np.lib.stride_tricks.sliding_window_view(words, n) == self.answer).all(axis=1).any())


def window_of(n_words: int) -> int:
    """Length of the text windows that an item is compared with: 8, 12, 16, 24, 32, 48, ..."""
    size = SHORTEST_WINDOW
    while size < n_words:
        size = size * 3 // 2 if size & (size - 1) == 0 else size * 4 // 3
    return size


def alike(own: np.ndarray, close: np.ndarray, step: int, size: int, holds: np.ndarray, least: np.ndarray) -> np.ndarray:
    """(window, item) of those in ``close`` that share enough terms for a long common subsequence.

    ``own`` are the text's terms. ``close`` numbers windows and items, row by row; a window is
    taken with a step of words on either side. ``holds`` says which terms each item has, with
    one more that stands for no word, and ``least`` how many words must be among them.
    """
    if not len(close):
        return np.zeros((0, 2), np.int64)
    padded = np.full(len(own) + 2 * size + 2 * step, holds.shape[1] - 1)
    padded[step : step + len(own)] = own
    region, kept = np.arange(size + 2 * step), []
    for low in range(0, len(close), 4_096):  # bounds what many close windows take
        at, k = np.divmod(close[low : low + 4_096], len(holds))
        places = padded[(at * step)[:, None] + region] + (k * holds.shape[1])[:, None]
        enough = np.count_nonzero(holds.take(places), axis=1) >= least[k]
        kept.append(np.column_stack([at[enough], k[enough]]))
    return np.concatenate(kept)


def _search(texts: DataFrame, items: list[Item], latent: np.ndarray, cosine: float, common: float, paraphrase: float) -> DataFrame:
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)
    sizes: dict[int, list[Item]] = {}
    for item in items:
        sizes.setdefault(window_of(len(item.words)), []).append(item)
    holds = {w: np.stack([np.append(i.holds, False) for i in own]) for w, own in sizes.items()}
    least = {w: np.array([paraphrase * len(i.words) for i in own]) for w, own in sizes.items()}
    queries = {w: unit(np.stack([latent[terms(i.words)].sum(axis=0) for i in own])) for w, own in sizes.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, longest = WordHasher(), max(sizes)
        for batch in batches:
            best: dict[tuple, tuple] = {}
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, starts = text.as_py(), None
                words = hasher(data)[0]
                for low in range(0, len(words), STRETCH_WORDS):  # bounds what a long text takes
                    stretch = words[low : low + STRETCH_WORDS + longest]
                    single = np.zeros((len(stretch) + 2 * longest, latent.shape[1]), np.float32)
                    own = terms(stretch)
                    single[: len(stretch)] = latent[own]
                    pairs = single[:-1:2] + single[1::2]
                    for size in sizes:
                        # Windows of four steps each; the last ones reach past the end.
                        step = size // 4
                        source, k = (single, step) if step % 2 else (pairs, step // 2)
                        n = -(-len(stretch) // step) + 3
                        steps = sum((source[i : i + n * k : k] for i in range(1, k)), source[: n * k : k])
                        windows = steps[:-3] + steps[1:-2] + steps[2:-1] + steps[3:]
                        near = windows @ queries[size].T
                        reach = np.sqrt(np.einsum("ij,ij->i", windows, windows)) + 1e-12
                        close = np.flatnonzero(near >= cosine * reach[:, None])
                        for at, k in alike(own, close, step, size, holds[size], least[size]).tolist():
                            item = sizes[size][k]
                            a = at * step
                            begin, end = max(0, a - step), min(a + size + step, len(stretch))
                            part = item.common(stretch[begin:end].tolist())
                            if part < paraphrase:
                                continue
                            if starts is None:
                                starts = word_starts(data)
                            region = data[starts[low + begin] : starts[low + end]].decode("utf-8", "replace")
                            answer = item.answered(hasher(bare(region))[0])
                            if part >= common or answer:
                                row = (part, float(near[at, k] / reach[at]), answer, low + a)
                                key = (doc, item.key)
                                best[key] = max(best.get(key, row), row)
            rows = [(*key, *row) for key, row in best.items()]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                names=["id", "item", "common", "cosine", "answer", "first_word"],
            )

    return texts.mapInArrow(run, "id long, item long, common double, cosine double, answer boolean, first_word long")


def benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    cosine: float = 0.45,
    common: float = 0.8,
    paraphrase: float = 0.6,
    items_at_once: int = 2_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """(id, item, common, cosine, answer, first_word) per document and item found in it.

    An item is found where a window of the text has a latent cosine of ``cosine`` or more
    with it and either ``common`` of its words, in order, or ``paraphrase`` of them together
    with its answer, word for word but for punctuation around words. The answer is
    ``answer_col``, however short, or else the item's last sentence of three words or more.
    Every window of every text is compared with every item, ``items_at_once`` in one
    pass over the texts. first_word is where the best window starts.

    Null and empty texts and items match nothing; items under five words need all of them.
    Repeated items are reported each under its own key, rows with one id together.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    chosen = items.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"), answer.alias("answer")
    )
    hasher, blocks = WordHasher(), [[]]
    for row in chosen.toLocalIterator():
        words = hasher(row["text"].encode("utf-8"))[0]
        if len(words):
            if len(blocks[-1]) == items_at_once:
                blocks.append([])
            own = (row["answer"] or "") if answer_col else last_sentence(row["text"])
            blocks[-1].append(Item(row["item"], words, hasher(bare(own))[0]))
    if not blocks[0]:
        blocks = []
    latent = latent_terms(texts) if blocks else None
    found = [_search(texts, own, latent, cosine, common, paraphrase) for own in blocks]
    schema = "id long, item long, common double, cosine double, answer boolean, first_word long"
    result = docs.sparkSession.createDataFrame([], schema)
    for part in found:
        result = result.union(part)
    best = F.max(F.struct("common", "cosine", "answer", "first_word")).alias("best")
    return result.groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "best.*"
    )
