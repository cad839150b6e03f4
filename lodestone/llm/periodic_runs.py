"""Finding and collapsing periodic runs of words: stretches that repeat what stood just before.

Generated pages, tables of links and stuck models repeat a few words over and over. A run is
a longest stretch in which words one period apart are equal. Every run of period q covers a
point of the grid of step q, so comparing the words at those points, for all periods, finds
all runs: n/1 + n/2 + n/3 + ... comparisons. Where they agree, a longest common extension to
both sides gives the run. Extensions compare a few words until both sides stand at sampled
positions, and then read the rest from sorted suffixes. Of any two positions, a difference
cover samples both after fewer than COVER steps, so less than a third of the suffixes are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

COVER = 13
SAMPLED = (0, 1, 3, 9)  # every difference modulo COVER lies between two of these
BATCH_WORDS = 250_000  # of short texts, handled together
GRID_POINTS = 2_000_000  # compared at a time


class Extensions:
    """Longest common extensions between positions of an array of codes that ends in unique ones."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = np.append(codes, np.full(COVER, -1, codes.dtype))
        self.at = np.flatnonzero(np.isin(np.arange(len(codes)) % COVER, SAMPLED))
        self.index = np.full(len(self.codes) + 1, -1)
        self.index[self.at] = np.arange(len(self.at))
        # Steps until a position and one that lies d later (modulo COVER) are both sampled.
        self.steps = np.zeros((COVER, COVER), np.int64)
        for i in range(COVER):
            for d in range(COVER):
                self.steps[i, d] = next(s for s in range(COVER) if (i + s) % COVER in SAMPLED and (i + d + s) % COVER in SAMPLED)
        self._sort()

    def _sort(self) -> None:
        """Rank the sampled suffixes and store common lengths of neighbours for range minima."""
        blocks = np.ascontiguousarray(self.codes[self.at[:, None] + np.arange(COVER)])
        rank = np.unique(blocks.view(f"V{blocks.itemsize * COVER}").ravel(), return_inverse=True)[1].astype(np.int64)
        ranks, reach = [rank], COVER
        while len(rank) and rank.max() + 1 < len(rank):  # twice as many words each time
            later = self.index[np.minimum(self.at + reach, len(self.codes))]
            rank = np.unique(rank * (len(rank) + 1) + np.where(later < 0, 0, rank[later] + 1), return_inverse=True)[1]
            ranks.append(rank)
            reach *= 2
        order = np.argsort(rank)
        self.place = np.empty(len(rank), np.int64)
        self.place[order] = np.arange(len(rank))
        a, b = self.at[order[:-1]], self.at[order[1:]]
        common = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            i, j = (self.index[np.minimum(x + common, len(self.codes))] for x in (a, b))
            same = (i >= 0) & (j >= 0) & (ranks[level][i] == ranks[level][j])
            common += same * (COVER << level)
        common += self._few(a + common, b + common, np.full(len(a), COVER))
        self.minima = [common]
        while len(self.minima[-1]) > 1 << (len(self.minima) - 1):
            half = 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def _few(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words agree from a and b on, up to ``most`` each (COVER at most)."""
        agreed, on = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(COVER):
            on = on[most[on] > step]
            on = on[self.codes[a[on] + step] == self.codes[b[on] + step]]
            if not len(on):
                break
            agreed[on] += 1
        return agreed

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common beginning of the suffixes at a and b (a < b)."""
        steps = self.steps[a % COVER, (b - a) % COVER]
        found = self._few(a, b, steps)
        far = np.flatnonzero(found == steps)
        i, j = (self.place[self.index[x[far] + steps[far]]] for x in (a, b))
        low, high = np.minimum(i, j), np.maximum(i, j)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            own = level == k
            table = self.minima[k]
            found[far[own]] += np.minimum(table[low[own]], table[high[own] - (1 << int(k))])
        return found


def _grid(sizes: np.ndarray, starts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position, period) of all grid points of texts that start at ``starts``, some at a time.

    A run of period q has ``least`` words and 2q at least, so q words or more of it, and
    least - q, are equal to the word a period later. One of them lies on the grid of that step.
    """
    for first in range(0, int(sizes.max(initial=0)) // 2, 1024):
        text, period = np.nonzero(sizes[:, None] >= np.maximum(2 * np.arange(first + 1, first + 1025), least))
        period += first + 1
        step = np.maximum(period, least - period)
        points = -(-(sizes[text] - period) // step)
        cuts = np.searchsorted(np.cumsum(points), np.arange(GRID_POINTS, points.sum() + GRID_POINTS, GRID_POINTS), "right")
        for low, high in zip(np.append(0, cuts[:-1]), cuts):
            some = slice(low, max(high, low + 1))
            n = points[some]
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield np.repeat(starts[text[some]], n) + k * np.repeat(step[some], n), np.repeat(period[some], n)


def periodic_runs(codes: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
    """Rows (start, end, period) of all runs in texts that stand one after the other.

    Equal words have equal codes, 0 or more; ``sizes`` are the texts' lengths. Rows come sorted.
    """
    # A unique code after every text keeps extensions inside it.
    starts = np.cumsum(sizes + 1) - sizes - 1
    own = np.full(len(codes) + len(sizes), True)
    own[starts + sizes] = False
    walled = np.empty(len(own), np.int64)
    walled[own] = codes
    walled[~own] = -2 - np.arange(len(sizes))
    hits = []
    for at, period in _grid(sizes, starts, least):
        equal = walled[at] == walled[at + period]
        hits.append(np.stack([at[equal], period[equal]]))
    at, period = np.concatenate([np.zeros((2, 0), np.int64), *hits], axis=1)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    end = at + period + Extensions(walled)(at, at + period)
    # To the left, the same in the reversed text; the first position has nothing before it.
    back = np.append(walled[::-1], -1 - len(walled))
    left = Extensions(back)(len(walled) - at - period, len(walled) - at)
    start = at - left
    long = end - start >= np.maximum(least, 2 * period)
    found = np.stack([start, end, period], axis=1)[long]
    found = found[np.lexsort(found.T[::-1])]
    # A stretch shows up with multiples of its period too; the smallest comes first.
    found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[: len(found)]]
    before = np.searchsorted(starts, found[:, 0], "right") - 1
    return found - np.stack([before, before, np.zeros_like(before)], axis=1)


def collapse_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, runs, kept) per row: periodic runs of words, and the text with one period of each.

    ``runs`` lists (start, length, period) by start, then period: every stretch of ``least``
    words and two periods or more in which words one period apart are equal, as long as it
    can be, with its smallest period. ``kept`` are the words, joined by single spaces in
    UTF-8, without those that a run holds after its first period. Words are runs of characters
    other than ASCII white space, compared exactly. Null texts have no words. Rows with a
    null or repeated id are texts like any other. The texts are read once and not moved.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            while low < batch.num_rows:
                words, held, high = [], 0, low
                while high < batch.num_rows and held < BATCH_WORDS:
                    words.append((batch.column(1)[high].as_py() or b"").split())
                    held += len(words[-1])
                    high += 1
                yield described(batch.column(0).slice(low, high - low), words)
                low = high

    def described(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        number: dict[bytes, int] = {}
        new = count()
        sizes = np.array([len(words) for words in texts], np.int64)
        codes = np.fromiter((number.setdefault(w, next(new)) for words in texts for w in words), np.int64, sizes.sum())
        found = periodic_runs(codes, sizes, least)
        edges = np.bincount(found[:, 0] + found[:, 2], minlength=len(codes) + 1) - np.bincount(found[:, 1], minlength=len(codes) + 1)
        gone = np.cumsum(edges) > 0
        first = np.cumsum(sizes) - sizes
        cuts = np.searchsorted(found[:, 0], np.append(first, len(codes)))
        kept = [
            b" ".join([words[i] for i in np.flatnonzero(~gone[a : a + len(words)])] if low < high else words)
            for words, a, low, high in zip(texts, first, cuts, cuts[1:])
        ]
        start = found[:, 0] - np.repeat(first, np.diff(cuts))
        runs = pa.StructArray.from_arrays(
            [pa.array(start), pa.array(found[:, 1] - found[:, 0]), pa.array(found[:, 2])], names=["start", "length", "period"]
        )
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs), pa.array(kept, pa.binary())],
            names=[id_col, "n_words", "runs", "kept"],
        )

    run = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
    schema = StructType([
        StructField(id_col, docs.schema[id_col].dataType),
        StructField("n_words", LongType()),
        StructField("runs", ArrayType(run)),
        StructField("kept", BinaryType()),
    ])
    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("binary")).mapInArrow(search, schema)
