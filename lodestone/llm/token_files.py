"""Token ids on disk: byte planes of fixed-size id blocks, compressed, with a chunk index.

The files are Parquet, written by Spark, so that any store works and a lost task leaves no
half-written file. A row is a chunk of whole documents in ascending id order:

  shard        number of the file's id range; shards ascend with the document ids
  shard_start  ids in the shard before this chunk
  first_doc, last_doc   range of document ids in the chunk, for skipping
  doc_ids, lengths      the chunk's index: its documents and their numbers of ids
  n_planes     bytes kept per id; higher bytes are zero in the whole chunk
  planes       per block of ``BLOCK_IDS`` ids, ``n_planes`` zstandard frames, lowest byte first
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.encoder import load_definition, worker_encoder

BLOCK_IDS = 65_536
CHUNK_IDS = 4 * BLOCK_IDS

CHUNK_SCHEMA = (
    "shard int, shard_start long, first_doc long, last_doc long, doc_ids array<long>,"
    " lengths array<long>, n_planes int, planes array<binary>"
)


def to_planes(ids: np.ndarray, level: int = 3) -> tuple[int, list[bytes]]:
    """Split unsigned 32-bit ids into compressed byte planes, block by block."""
    import zstandard

    top = int(ids.max()) if len(ids) else 0
    n_planes = max(1, (top.bit_length() + 7) // 8)
    pack = zstandard.ZstdCompressor(level=level)
    planes = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [pack.compress(np.ascontiguousarray(block[:, k]).tobytes()) for k in range(n_planes)]
    return n_planes, planes


def from_planes(n_planes: int, planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    import zstandard

    unpack = zstandard.ZstdDecompressor()
    blocks = []
    for at in range(0, len(planes), n_planes):
        columns = [np.frombuffer(unpack.decompress(p), np.uint8) for p in planes[at : at + n_planes]]
        block = np.zeros((len(columns[0]), 4), np.uint8)
        for k, column in enumerate(columns):
            block[:, k] = column
        blocks.append(block.view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text, append ``end_id`` to each and write all ids in ascending id order.

    Null texts count as empty: they hold the end id alone. Repeated ids keep one entry per
    row. Rows with a null id come first. An empty table writes no chunk.
    """
    definition = load_definition(tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        encoder = worker_encoder(definition)
        schema = pa.schema([
            ("shard", pa.int32()), ("shard_start", pa.int64()), ("first_doc", pa.int64()),
            ("last_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())), ("n_planes", pa.int32()),
            ("planes", pa.list_(pa.binary())),
        ])

        def chunk(doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
            n_planes, planes = to_planes(np.frombuffer(b"".join(parts), "<u4"))
            own = [x for x in doc_ids if x is not None]
            row = [shard, start, min(own, default=None), max(own, default=None), doc_ids,
                   [len(p) // 4 for p in parts], n_planes, planes]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        doc_ids: list = []
        parts: list[bytes] = []
        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                ids, texts = some.column(0).to_pylist(), some.column(1).to_pylist()
                for doc_id, part in zip(ids, encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    parts.append(part + end)
                    size += len(part) // 4 + 1
                    if size >= CHUNK_IDS:
                        yield chunk(doc_ids, parts)
                        start, size, doc_ids, parts = start + size, 0, [], []
        if parts:
            yield chunk(doc_ids, parts)

    (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(encode, CHUNK_SCHEMA)
        .write.option("compression", "none")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: (id, start, ids), ids as little-endian unsigned 32-bit.

    ``start`` counts the ids of all documents before it, over all shards.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["n_planes"], row["planes"]).tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["shard"]] * len(ends), pa.int32()),
                    pa.array(starts + row["shard_start"], pa.int64()),
                    pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                ], names=["id", "shard", "shard_start", "ids"])

    # One total per shard; there are as many shards as files, so a literal map holds them.
    totals = chunks.groupBy("shard").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")
    )
    before, offsets = 0, []
    for shard, n in sorted(totals.collect()):
        offsets.append((shard, before))
        before += n
    shards = spark.createDataFrame(offsets, "shard int, before long")
    return (
        chunks.mapInArrow(decode, "id long, shard int, shard_start long, ids binary")
        .join(F.broadcast(shards), "shard")  # else all ids would be exchanged
        .select(F.col("id").alias(id_col), (F.col("before") + F.col("shard_start")).alias("start"), "ids")
    )
