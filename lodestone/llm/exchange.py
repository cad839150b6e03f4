"""Shuffling numpy records as binary columns.

Operators that compare billions of small records (hashes with a position) would spend most
of their time on Spark's rows. A task instead packs the records bound for one partition
into one binary value; Spark shuffles those values as it does any row, and the receiving
task reads them back as an array.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PACKED_SCHEMA = "part int, records binary"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a multiplicative hash); one to one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def partitions(spark: SparkSession) -> int:
    """How many partitions a shuffle of this session has."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def planes(records: np.ndarray, width: int) -> bytes:
    """The records' first bytes, then their second bytes and so on, for ``width`` bytes; then the rest.

    Small, rising and repeated numbers compress well so; text does as it stands.
    """
    rows = records.view(np.uint8).reshape(len(records), -1)
    return np.ascontiguousarray(rows[:, :width].T).tobytes() + rows[:, width:].tobytes()


def unplaned(data: bytes, dtype: np.dtype, width: int) -> np.ndarray:
    """The records of ``planes``."""
    flat = np.frombuffer(data, np.uint8)
    n = len(flat) // dtype.itemsize
    rows = np.empty((n, dtype.itemsize), np.uint8)
    rows[:, :width] = flat[: n * width].reshape(width, n).T
    rows[:, width:] = flat[n * width :].reshape(n, -1)
    return rows.view(dtype).ravel()


def number_bytes(dtype: np.dtype) -> int:
    """Bytes of a record before its text, a field named bytes."""
    return dtype.fields["bytes"][1] if "bytes" in dtype.names else dtype.itemsize


def scatter(records: np.ndarray, key: str, parts: int) -> pa.RecordBatch:
    """Pack and compress ``records`` by the partition of their field ``key`` (64-bit)."""
    import zstandard

    pack, width = zstandard.ZstdCompressor(level=1), number_bytes(records.dtype)
    part = (mixed(records[key]) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    part, records = part[order], records[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(cuts[1:], len(part))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(part[cuts], pa.int32()),
            pa.array([pack.compress(planes(records[a:b], width)) for a, b in zip(cuts, ends)], pa.binary()),
        ],
        names=["part", "records"],
    )


def deal(packed: DataFrame, parts: int) -> DataFrame:
    """Send packed records to their partitions."""
    return packed.repartitionById(parts, "part").select("records")


def gather(batches: Iterable[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    """All records that reached this task."""
    import zstandard

    unpack = zstandard.ZstdDecompressor()
    width = number_bytes(dtype)
    found = [unplaned(unpack.decompress(x.as_buffer()), dtype, width) for b in batches for x in b.column(0)]
    return np.concatenate(found) if found else np.zeros(0, dtype)


def without_doc(dtype: np.dtype) -> np.dtype:
    """The fields that ``by_document`` keeps."""
    return np.dtype([f for f in dtype.descr if f[0] != "doc"])


def by_document(packed: DataFrame, parts: int, dtype: np.dtype, name: str) -> DataFrame:
    """(id, ``name``): one row per document of packed records, whose field ``doc`` holds its id.

    The row holds the document's records without that field.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = gather(batches, dtype)
        records = records[np.argsort(records["doc"], kind="stable")]
        cuts = np.flatnonzero(np.append(True, records["doc"][1:] != records["doc"][:-1])) if len(records) else np.zeros(0, int)
        ends = np.append(cuts[1:], len(records))
        own = np.empty(len(records), without_doc(dtype))
        for field in own.dtype.names:
            own[field] = records[field]
        for low in range(0, len(cuts), 10_000):
            some = slice(low, low + 10_000)
            lists = [own[a:b].tobytes() for a, b in zip(cuts[some], ends[some])]
            yield pa.RecordBatch.from_arrays([pa.array(records["doc"][cuts[some]]), pa.array(lists, pa.binary())], names=["id", name])

    return deal(packed, parts).mapInArrow(merge, f"id long, {name} binary")


def same_key_pairs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j, with equal keys in a sorted array, one distance at a time.

    Every pair comes once; nothing larger than the array is held.
    """
    i = np.arange(len(keys) - 1)
    step = 1
    while len(i):
        i = i[: np.searchsorted(i, len(keys) - step)]
        i = i[keys[i] == keys[i + step]]
        if len(i):
            yield i, i + step
        step += 1
