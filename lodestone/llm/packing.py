"""Training sequences of bounded length, filled by vector best fit."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.encoder import load_definition, worker_encoder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
NAME_BITS = 36


class OpenSequences:
    """Sequences with room left for tokens, documents and attention cost (sum of squares).

    They are kept by token room, then document room, then attention cost used, so the best
    fit is found without looking at each; all stay open until one of their rooms is used up.
    """

    def __init__(self, capacity: tuple[int, int, int], weights: tuple[float, float, float]):
        self.capacity = capacity
        self.weights = [w / c**2 for w, c in zip(weights, capacity)]
        self.rooms: list[int] = []  # token rooms that occur, ascending
        self.held: dict[int, dict[int, list[int]]] = {}  # cost used and name, in one number
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece where the weighted norm of the room left is smallest; (sequence, offset)."""
        tokens, documents, cost = self.capacity
        by_tokens, by_documents, by_cost = self.weights
        most = cost - length * length  # what a sequence may have used
        best, least = None, math.inf
        for k in range(bisect_left(self.rooms, length), len(self.rooms)):
            room = self.rooms[k]
            norm = by_tokens * (room - length) ** 2
            if norm >= least:
                break
            for left, own in self.held[room].items():
                at = bisect_left(own, (most + 1) << NAME_BITS) - 1
                if at >= 0:
                    whole = norm + by_documents * (left - 1) ** 2 + by_cost * (most - (own[at] >> NAME_BITS)) ** 2
                    if whole < least:
                        best, least = (room, left, at), whole
        if best:
            room, left, at = best
            used, name = divmod(self.held[room][left].pop(at), 1 << NAME_BITS)
            if not self.held[room][left]:
                del self.held[room][left]
            if not self.held[room]:
                del self.held[room]
                self.rooms.pop(bisect_left(self.rooms, room))
        else:
            room, left, used, name = tokens, documents, 0, self.opened
            self.opened += 1
        self._keep(room - length, left - 1, used + length * length, name)
        return name, tokens - room

    def _keep(self, room: int, left: int, used: int, name: int) -> None:
        if room and left and used < self.capacity[2]:
            if room not in self.held:
                self.held[room] = {}
                insort(self.rooms, room)
            insort(self.held[room].setdefault(left, []), used << NAME_BITS | name)


def pack_lengths(lengths: np.ndarray, sequences: OpenSequences) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, longest first, into new and open sequences; (sequence, offset) of each."""
    placed = np.empty((len(lengths), 2), np.int64)
    for at in np.argsort(-lengths, kind="stable"):
        placed[at] = sequences.place(int(lengths[at]))
    return placed[:, 0], placed[:, 1]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int = 2048,
    max_docs: int = 2048,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001),
    id_col: str = "doc_id",
    text_col: str = "text",
    buffer_pieces: int = 8192,
) -> DataFrame:
    """Encode and pack all documents; one row per piece, with its ids and its place.

    A document is its ids and ``end_id``. Documents over ``max_tokens`` are cut so that all
    pieces but the first are full. A sequence holds at most ``max_tokens`` tokens,
    ``max_docs`` pieces and ``max_attention`` attention cost, the sum of squared piece
    lengths (by default what one full piece costs, which any packing meets).

    Each task packs what it reads, ``buffer_pieces`` at a time, so nothing is shuffled;
    sequences with room stay open for its next pieces. Only a task's last few sequences
    stay part empty. Null texts count as empty and take one token; repeated ids are packed
    row by row; an empty table gives no row.
    """
    definition = load_definition(tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()
    capacity = (max_tokens, max_docs, max_attention or max_tokens**2)
    if capacity[2] < max_tokens**2:
        raise ValueError("max_attention must allow one full piece of max_tokens")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        sequences = OpenSequences(capacity, weights)
        first = TaskContext.get().partitionId() << NAME_BITS
        pieces: list[tuple] = []

        def placed() -> pa.RecordBatch:
            names, offsets = pack_lengths(np.array([p[3] for p in pieces], np.int64), sequences)
            doc_ids, numbers, starts, lengths, ids = zip(*pieces)
            return pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array(numbers, pa.int32()),
                pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                pa.array(ids, pa.binary()), pa.array(names + first, pa.int64()),
                pa.array(offsets, pa.int64()),
            ], names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    cuts = [0, *range(total % max_tokens or max_tokens, total + 1, max_tokens)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        pieces.append((doc_id, k, a, b - a, ids[4 * a : 4 * b]))
                if len(pieces) >= buffer_pieces:
                    yield placed()
                    pieces.clear()
        if pieces:
            yield placed()

    packed = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, PIECE_SCHEMA)
    return packed.withColumnRenamed("doc_id", id_col)
