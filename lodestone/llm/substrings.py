"""Removing byte strings that an earlier document holds, by sorting suffixes.

Sorting every suffix of a large collection would move each byte many times over, so
suffixes first find their possible equals. Of every string of ``length`` bytes the least
hash of its 16-byte parts is its key; equal strings have equal keys, and neighbouring
strings mostly share theirs. Only the runs of strings whose key occurs in two documents are
sent on, to one task per key, which sorts their suffixes and finds the equal ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.exchange import PACKED_SCHEMA, by_document, deal, gather, partitions, scatter, without_doc
from lodestone.llm.suffixes import sort_windows

PART = 16
USE = np.dtype([("key", "<u8"), ("doc", "<i8")])
SPAN = np.dtype([("doc", "<i8"), ("start", "<i8"), ("end", "<i8"), ("row", "<u4")])


def string_keys(data: bytes, length: int) -> np.ndarray:
    """The key of the string of ``length`` bytes at each position of ``data``."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    least = (eight[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    least ^= least >> np.uint64(29)
    least *= np.uint64(0xBF58476D1CE4E5B9)
    least ^= least >> np.uint64(32)
    width, parts = 1, length - PART + 1
    while width < parts:  # the least of ever wider stretches
        step = min(width, parts - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    # Chance repeats only cost a comparison; 52 bits are enough to keep them rare.
    return least >> np.uint64(12)


def runs(keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches of equal keys, none longer than ``most``."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(keys))[: len(starts)]
    if len(starts) and (ends - starts).max() > most:
        starts = np.concatenate([np.arange(a, b, most) for a, b in zip(starts, ends)])
        ends = np.append(starts[1:], len(keys))
    return starts, ends


def _record(length: int) -> np.dtype:
    most = length - PART + 1
    return np.dtype([("key", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("row", "<u4"), ("n", "<u4"),
                     ("bytes", "u1", (length + most - 1,))])


def repeated_windows(records: np.ndarray, length: int) -> np.ndarray:
    """Per record and string in it, whether a document with a smaller id holds the string too."""
    most = length - PART + 1
    covered = np.zeros((len(records), most), bool)
    if not len(records):
        return covered
    content = np.ascontiguousarray(records["bytes"])
    whole = content.view(f"V{content.shape[1]}").ravel()
    # Records come sorted by document, so the first of equal runs has the least id.
    seen: dict[bytes, int] = {}
    first = np.array([seen.setdefault(x.tobytes(), i) for i, x in enumerate(whole)])
    own = np.flatnonzero(first == np.arange(len(records)))
    inside = np.arange(most) < records["n"][:, None]
    row, at = np.nonzero(inside[own])
    strings = np.lib.stride_tricks.sliding_window_view(content[own], length, axis=1)[row, at]
    order, group = sort_windows(strings)
    docs = records["doc"][own][row]
    least = np.full(len(order), np.iinfo(np.int64).max)
    np.minimum.at(least, group, docs[order])
    covered[own[row[order]], at[order]] = least[group] < docs[order]
    repeated = records["doc"][first] < records["doc"]
    return (covered[first] | repeated[:, None]) & inside


def repeated_spans(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, text, spans): the UTF-8 bytes of every text with what an earlier document holds.

    ``spans`` holds packed records: stretches from start to end, ``row`` being a checksum of the text
    they belong to, so that rows with one id and different texts stay apart.
    """
    if length < 2 * PART:
        raise ValueError(f"length must be {2 * PART} at least")
    parts = partitions(docs.sparkSession)
    record, most = _record(length), length - PART + 1
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    # Both joins below read this one exchange.
    by_id = texts.repartition(parts, "id")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2_000):
                some, found = batch.slice(low, 2_000), []
                for doc, text in zip(some.column(0).to_pylist(), some.column(1)):
                    own = string_keys(text.as_py(), length)
                    own = np.unique(own[runs(own, most)[0]])
                    uses = np.empty(len(own), USE)
                    uses["key"], uses["doc"] = own, doc
                    found.append(uses)
                uses = np.concatenate(found)
                if len(uses):
                    yield scatter(uses, "key", parts)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = gather(batches, USE)
        uses = uses[np.argsort(uses["key"], kind="stable")]
        if len(uses):
            cuts = np.flatnonzero(np.append(True, uses["key"][1:] != uses["key"][:-1]))
            several = np.minimum.reduceat(uses["doc"], cuts) < np.maximum.reduceat(uses["doc"], cuts)
            uses = uses[np.repeat(several, np.diff(np.append(cuts, len(uses))))]
        if len(uses):
            yield scatter(uses[np.argsort(uses["doc"], kind="stable")], "doc", parts)

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                some, found = batch.slice(low, 500), []
                for doc, text, uses in zip(some.column(0).to_pylist(), some.column(1), some.column(2).to_pylist()):
                    if uses is None:
                        continue
                    data = text.as_py()
                    own = string_keys(data, length)
                    starts, ends = runs(own, most)
                    chosen = np.isin(own[starts], np.frombuffer(uses, "<u8"))
                    starts, ends = starts[chosen], ends[chosen]
                    out = np.zeros(len(starts), record)
                    out["key"], out["doc"], out["row"] = own[starts], doc, zlib.crc32(data)
                    out["start"], out["n"] = starts, ends - starts
                    padded = np.frombuffer(data + bytes(length + most), np.uint8)
                    out["bytes"] = padded[starts[:, None] + np.arange(length + most - 1)]
                    out["bytes"][np.arange(length + most - 1) >= (out["n"] + length - 1)[:, None]] = 0
                    found.append(out)
                records = np.concatenate([np.zeros(0, record), *found])
                if len(records):
                    yield scatter(records, "key", parts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = gather(batches, record)
        records = records[np.lexsort((records["doc"], records["key"]))]
        at = 0
        while at < len(records):  # some keys at a time, each whole
            to = min(at + 20_000, len(records))
            to = int(np.searchsorted(records["key"], records["key"][to - 1], "right"))
            some = records[at:to]
            some = some[np.argsort(some["doc"], kind="stable")]
            which, first = np.nonzero(repeated_windows(some, length))
            if len(which):
                start = some["start"][which] + first
                breaks = np.append(True, (which[1:] != which[:-1]) | (start[1:] != start[:-1] + 1))
                heads, tails = np.flatnonzero(breaks), np.flatnonzero(np.append(breaks[1:], True))
                spans = np.empty(len(heads), SPAN)
                spans["start"], spans["end"] = start[heads], start[tails] + length
                spans["row"], spans["doc"] = some["row"][which[heads]], some["doc"][which[heads]]
                yield scatter(spans, "doc", parts)
            at = to

    found = deal(texts.where("id is not null").mapInArrow(keys, PACKED_SCHEMA), parts)
    wanted = by_document(found.mapInArrow(shared, PACKED_SCHEMA), parts, USE, "keys")
    # An outer join, as the last one is: an inner join would filter the texts before their
    # exchange, which the two could then not share.
    runs_of = by_id.join(wanted, "id", "left").select("id", "text", "keys").mapInArrow(contents, PACKED_SCHEMA)
    spans = by_document(deal(runs_of, parts).mapInArrow(compare, PACKED_SCHEMA), parts, SPAN, "spans")
    return by_id.join(spans, "id", "left")


def remove_repeated(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) per row; kept is what remains, as bytes.

    A byte goes when a string of ``length`` bytes around it also starts in a document with a
    smaller id. Overlaps count, and strings are judged on the texts as given. Null texts
    count as empty. Texts under ``length`` bytes and rows with a null id stay whole. Repeated
    ids are one document: their rows don't remove from each other.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1_000):
                some, rows = batch.slice(low, 1_000), []
                for text, found in zip(some.column(1), some.column(2).to_pylist()):
                    data = text.as_py()
                    spans = np.frombuffer(found or b"", without_doc(SPAN))
                    spans = np.sort(spans[spans["row"] == zlib.crc32(data)], order="start") if len(spans) else spans
                    if not len(spans):
                        rows.append((len(data), 0, 0, data))
                        continue
                    reach = np.maximum.accumulate(spans["end"])
                    heads = np.append(True, spans["start"][1:] > reach[:-1])
                    starts, ends = spans["start"][heads], reach[np.append(heads[1:], True)]
                    kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)]))
                    rows.append((len(data), len(data) - len(kept), len(starts), kept))
                sizes, removed, n, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(n, pa.int64()), pa.array(kept, pa.binary())],
                    names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    spans = repeated_spans(docs, length, id_col, text_col).select("id", "text", "spans")
    return spans.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
