"""Removing passages of many words that occur more than once, by recompression.

Texts are held in blocks of some megabytes. In a first exchange every block names its
symbols (see ``recompression``) and asks, once for each name, whether it occurs elsewhere.
A window of text that holds a symbol found nowhere else can't be repeated. In a second
exchange the remaining windows, now named by all their words, are asked for in the same
way. An answer is one bit per name, in the order of the question, so it takes next to no
room, and a passage that a third of all texts share is asked for once a block, not once a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from lodestone.llm.exchange import mixed, partitions
from lodestone.llm.recompression import recompress
from lodestone.llm.words import WordHasher, window_hashes

ROUNDS = 4  # symbols then span three words on average, and windows of some 25 words fix one
BLOCK_BYTES = 8 << 20
PART_BYTES = 64 << 20  # of texts, for each task that compares names
_PLACE = [("block", pa.int64()), ("step", pa.int32()), ("part", pa.int32())]
QUESTION = pa.schema([*_PLACE, ("names", pa.binary()), ("more", pa.binary()), ("twice", pa.binary())])
ANSWER = pa.schema([*_PLACE, ("shared", pa.binary())])


def _by_part(answers: pa.Table, step: int) -> dict[int, bytes]:
    return {row["part"]: row["shared"] for row in answers.to_pylist() if row["step"] == step}


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


class Words:
    """The words of a block's texts, one after the other with a wall around each text."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        hasher = WordHasher(fold=False)
        found = [np.zeros(1, np.uint64)]
        self.counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = hasher.starts(text.as_py())[0]
            self.counts[i] = len(own)
            found += [own, np.zeros(1, np.uint64)]
        self.names = np.concatenate(found)
        self.starts = 1 + np.cumsum(self.counts + 1) - self.counts - 1
        self.wall = np.zeros(len(self.names), bool)
        self.wall[0] = True
        self.wall[self.starts + self.counts] = True

    def windows(self, length: int) -> np.ndarray:
        """Whether a window of ``length`` words starts at each place."""
        fits = np.zeros(len(self.names) + 1, np.int64)
        long = self.counts >= length
        np.add.at(fits, self.starts[long], 1)
        np.add.at(fits, (self.starts + self.counts - length + 1)[long], -1)
        return np.cumsum(fits[:-1]) > 0


def _covering(size: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in a stretch from low up to, not including, high."""
    edges = np.bincount(low, minlength=size + 1) - np.bincount(high, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


class Names:
    """The names in use in a block, each once, and which of them each place has."""

    def __init__(self, name: np.ndarray, more: np.ndarray, parts: int) -> None:
        """``more`` holds further bits of each name, or nothing."""
        part = (mixed(name) % np.uint64(parts)).astype(np.int32)
        order = np.lexsort((more, name, part) if len(more) else (name, part))
        name, more, part = name[order], more[order] if len(more) else more, part[order]
        new = np.append(True, name[1:] != name[:-1])[: len(name)]
        if len(more):
            new[1:] |= more[1:] != more[:-1]
        heads = np.flatnonzero(new)
        self.name, self.more, self.part = name[heads], more[heads] if len(more) else more, part[heads]
        self.twice = np.diff(np.append(heads, len(name))) > 1
        self.of = np.empty(len(name), np.int64)
        self.of[order] = np.cumsum(new) - 1

    def questions(self, block: int, step: int) -> list[tuple]:
        cuts = np.flatnonzero(np.diff(self.part, prepend=-1))
        return [
            (block, step, int(self.part[a]), self.name[a:b].tobytes(), self.more[a:b].tobytes(), np.packbits(self.twice[a:b]).tobytes())
            for a, b in zip(cuts, np.append(cuts[1:], len(self.part)))
        ]

    def shared(self, answers: dict[int, bytes]) -> np.ndarray:
        """Whether the name at each place occurs more than once anywhere."""
        bits = [
            np.unpackbits(np.frombuffer(answers[part], np.uint8), count=n)
            for part, n in zip(*np.unique(self.part, return_counts=True))
        ]
        return np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)[self.of]


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit for each name asked for: does it occur twice, in one block or in several?"""
    asked = [row for b in batches for row in b.to_pylist()]
    if not asked:
        return
    names = [np.frombuffer(row["names"], np.uint64) for row in asked]
    twice = np.concatenate([np.unpackbits(np.frombuffer(row["twice"], np.uint8), count=len(n)) for row, n in zip(asked, names)])
    cuts = np.cumsum([len(n) for n in names])[:-1]
    name = np.concatenate(names)
    more = np.frombuffer(b"".join(row["more"] for row in asked), np.uint32)
    order = np.lexsort((more, name)) if len(more) else np.argsort(name)
    same = name[order][1:] == name[order][:-1]
    if len(more):
        same &= more[order][1:] == more[order][:-1]
    shared = np.empty(len(name), bool)
    shared[order] = np.append(same, False) | np.append(False, same)
    shared |= twice > 0
    bits = [np.packbits(x).tobytes() for x in np.split(shared, cuts)]
    yield from _table([(r["block"], r["step"], r["part"], b) for r, b in zip(asked, bits)], ANSWER).to_batches()


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_words, n_removed, kept) per row; kept is what remains, in UTF-8, joined by single spaces.

    A word goes when it lies in ``window`` consecutive words of its text that also start
    anywhere else, in another text or the same. Every copy goes, also the first. Windows are
    judged on the texts as given. Words are runs of characters other than ASCII white space,
    compared exactly. Null texts have no words. Ids don't matter: rows with a null or
    repeated id are texts like any other.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(partitions(docs.sparkSession), 1 + size // PART_BYTES)
    block = F.pmod(F.xxhash64(F.col(f"`{id_col}`"), text), F.lit(1 + size // BLOCK_BYTES))
    blocks = docs.select(block.alias("block"), F.col(f"`{id_col}`").alias("id"), text.alias("text"))

    def symbols(words: Words) -> tuple[Names, np.ndarray, np.ndarray]:
        found = recompress(words.names, words.wall, ROUNDS)
        # Only symbols that some window of one text fixes say anything about windows.
        walls = np.cumsum(words.wall)
        fixed = ~found.wall & (found.high - found.low <= window) & (walls[found.low] == walls[found.high - 1]) & ~words.wall[found.low]
        name = found.name[fixed]
        return Names(name, np.zeros(0, np.uint32), parts), found.low[fixed], found.high[fixed]

    def candidates(words: Words, answers: dict[int, bytes]) -> np.ndarray:
        """Starts of windows all of whose symbols occur elsewhere."""
        names, low, high = symbols(words)
        lone = ~names.shared(answers)
        single = _covering(len(words.names), np.maximum(high[lone] - window, 0), low[lone] + 1)
        return np.flatnonzero(words.windows(window) & ~single)

    def window_names(words: Words, at: np.ndarray) -> Names:
        # 96 bits, so that even among trillions of windows no two different ones have one name.
        more = window_hashes(~words.names, at, window) >> np.uint64(32)
        return Names(window_hashes(words.names, at, window), more.astype(np.uint32), parts)

    def ask_symbols(table: pa.Table) -> pa.Table:
        names, _, _ = symbols(Words(table["text"]))
        return _table(names.questions(table["block"][0].as_py(), 0), QUESTION)

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _table([], QUESTION)
        words = Words(table["text"])
        names = window_names(words, candidates(words, _by_part(answers, 0)))
        return _table(names.questions(table["block"][0].as_py(), 1), QUESTION)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = Words(table["text"])
        at = candidates(words, _by_part(answers, 0))
        at = at[window_names(words, at).shared(_by_part(answers, 1))]
        gone = _covering(len(words.names), at, at + window)
        kept, removed = [], []
        for text, start, n in zip(table["text"], words.starts, words.counts):
            own = gone[start : start + n]
            removed.append(int(own.sum()))
            words_of = text.as_py().split()
            kept.append(b" ".join([words_of[i] for i in np.flatnonzero(~own)] if removed[-1] else words_of))
        return pa.Table.from_arrays(
            [table["id"], pa.array(words.counts), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
            names=[id_col, "n_words", "n_removed", "kept"],
        )

    def answers(asked: DataFrame) -> DataFrame:
        return asked.repartitionById(parts, "part").mapInArrow(_answer, from_arrow_schema(ANSWER))

    question = from_arrow_schema(QUESTION)
    known = answers(blocks.groupBy("block").applyInArrow(ask_symbols, question))
    asked = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(ask_windows, question)
    known = known.unionByName(answers(asked))
    schema = StructType([
        StructField(id_col, docs.schema[id_col].dataType),
        StructField("n_words", LongType()),
        StructField("n_removed", LongType()),
        StructField("kept", BinaryType()),
    ])
    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(cut, schema)
