"""Near copies by SimHash: fingerprints, and links between those that differ in few bits."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.components import connected_components
from lodestone.llm.exchange import (
    PACKED_SCHEMA, deal, gather, partitions, same_key_pairs, scatter,
)

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
CELL = np.dtype([("cell", "<u8"), ("print", "<u8")])


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included.

    A-Z are lower-cased, words part at ASCII white space, a shorter text is one shingle. A
    bit is set when more than half of the shingles' XXH64 values (seed 42) have it.
    """
    from xxhash import xxh64_intdigest

    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[: len(words) - k] + 1]).tolist()
    half, counts = len(starts), np.zeros(64, np.int64)
    hashes = np.array(
        [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[k - 1 :].tolist())], ">u8"
    )
    for at in range(0, half, 65_536):
        some = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > half).tobytes(), "big")


def fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, print) per row; print is the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            signed = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], names=["id", "print"])

    return docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")
    ).mapInArrow(run, "id long, print long")


def bit_counts(prints: np.ndarray) -> np.ndarray:
    """Segment counts of fingerprints: how many of each two neighbouring bits are set.

    A count of 0, 1 or 2 is written as that many ones, so the number of differing bits
    between two results is the Manhattan distance of their counts. It never exceeds the
    number of bits in which the fingerprints differ.
    """
    high, low = (prints >> np.uint64(1)), prints
    odd = np.uint64(0x5555555555555555)
    return (((high & low) & odd) << np.uint64(1)) | ((high | low) & odd)


def grid_masks(max_bits: int, spare: int = 2) -> list[int]:
    """Masks of the grid's cells, each over ``spare`` of ``max_bits + spare`` coordinate blocks.

    Counts at a distance of ``max_bits`` or less differ in at most that many blocks, so
    they agree in full on ``spare`` blocks at least and share one of the cells.
    """
    n = max_bits + spare
    cuts = [2 * round(32 * k / n) for k in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, spare)]


def join_trees(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> list[tuple[int, int]]:
    """Link i and j in the forest ``roots`` (parent of each node); the pairs that joined trees."""

    def top(x: np.ndarray) -> np.ndarray:
        while True:
            up = roots[x]
            if np.array_equal(up, x):
                return x
            x = up

    a, b = top(i), top(j)
    roots[i], roots[j] = a, b
    apart = a != b
    joined = []
    for x, y, p, q in zip(a[apart].tolist(), b[apart].tolist(), i[apart].tolist(), j[apart].tolist()):
        while roots[x] != x:
            x = int(roots[x])
        while roots[y] != y:
            y = int(roots[y])
        if x != y:
            roots[max(x, y)] = min(x, y)
            joined.append((p, q))
    return joined


def near_prints(prints: DataFrame, max_bits: int, spare: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    A range join on a grid: fingerprints meet in the cells of their segment counts; pairs
    there must be near by the counts' Manhattan distance, which costs as little as the exact
    test on all bits that follows. A cell emits only links that join groups still apart in
    it, so a large group of near copies gives a tree, not all its pairs. More ``spare``
    blocks make cells smaller and more numerous.
    """
    parts = partitions(prints.sparkSession)
    masks = [np.uint64(m) for m in grid_masks(max_bits, spare)]

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            records = np.empty(len(own) * len(masks), CELL)
            counts = bit_counts(own)
            for k, mask in enumerate(masks):
                # The cell's number goes into the key: equal coordinates elsewhere don't meet.
                key = (counts & mask) * np.uint64(2 * k + 0x9E3779B97F4A7C15)
                records["cell"][k * len(own) : (k + 1) * len(own)] = key + np.uint64(k)
                records["print"][k * len(own) : (k + 1) * len(own)] = own
            if len(records):
                yield scatter(records, "cell", parts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = gather(batches, CELL)
        records = records[np.argsort(records["cell"], kind="stable")]
        cells, own = np.ascontiguousarray(records["cell"]), np.ascontiguousarray(records["print"])
        counts = bit_counts(own)
        roots, found = np.arange(len(own)), []
        for i, j in same_key_pairs(cells):
            near = np.bitwise_count(counts[i] ^ counts[j]) <= max_bits
            i, j = i[near], j[near]
            near = np.bitwise_count(own[i] ^ own[j]) <= max_bits
            found += join_trees(roots, i[near], j[near])
        pairs = own[np.array(found, np.int64).reshape(-1, 2)].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    cells = prints.select("print").where("print is not null").distinct().mapInArrow(to_cells, PACKED_SCHEMA)
    return deal(cells, parts).mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, print, component_id) per row: component_id is the least id reachable by links.

    Texts link when their fingerprints differ in ``max_bits`` bits or fewer. Null, empty and
    blank texts have fingerprint zero and link like any other. Equal fingerprints are
    compared once, whatever their number. A null id belongs to its component but never names
    it unless all its ids are null.
    """
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    parts = connected_components(near_prints(prints, max_bits))
    classes = prints.groupBy("print").agg(F.min("id").alias("least"))
    named = classes.join(parts, classes["print"] == parts["node"], "left").select(
        "print", "least", F.coalesce("component", "print").alias("component")
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = named.join(least, "component").select("print", "component_id")
    return prints.join(of_print, "print").select(F.col("id").alias(id_col), "print", "component_id")
