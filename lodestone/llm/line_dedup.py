"""Lines that nearly repeat an earlier line: an exact set-similarity join on their words.

A line is its set of words. Two lines are alike when their sets' Jaccard similarity reaches
a threshold. Sorted by rarity over the whole collection, alike lines share one of their first
words, so lines meet by those only. Length, position and counts of the words by class rule
out nearly all others without losing lines that are alike; the rest are
compared word by word. Equal sets meet by
a hash of the set, so the shortest lines, which are alike only when equal, need no more.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from lodestone.llm.components import connected_components
from lodestone.llm.exchange import PACKED_SCHEMA, by_document, deal, gather, mixed, partitions, scatter, without_doc
from lodestone.llm.simhash import join_trees
from lodestone.llm.words import WordHasher
from lodestone.session import new_work_dir

RARITY_BITS = 20
CHUNKS = 64
BUNCH_BYTES = 1 << 18
PLACE = np.dtype([("doc", "<i8"), ("place", "<i8")])
LINE = np.dtype([("line", "<u8"), *PLACE.descr])
MEMBER = np.dtype([("line", "<u8"), ("family", "<i8")])
WANTED = np.dtype([*PLACE.descr, ("family", "<i8")])
PREFIX = np.dtype([("word", "<u4"), ("line", "<u8"), ("low", "<u8"), ("high", "<u8"), ("n", "<u4"), ("at", "<u4")])


def bunches(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts of a column, about ``BUNCH_BYTES`` at a time, after the first's index."""
    first, texts, size = 0, [], 0
    for k, text in enumerate(column):
        texts.append(text.as_py())
        size += len(texts[-1])
        if size >= BUNCH_BYTES:
            yield first, texts
            first, texts, size = k + 1, [], 0
    if texts:
        yield first, texts


class Lines:
    """The distinct words of each line of some texts that has any, line by line.

    Per line: ``text``, the index of its text, ``number`` in that text, ``n`` words, ``name`` (a
    hash of the set). Per word, in order of lines: ``words`` and ``of``, the index of its line.
    """

    def __init__(self, hasher: WordHasher, texts: list[bytes]):
        words, lines = hasher(b"\n".join(texts))
        # One sort by line, then by as much of the word's hash as fits beside it.
        bits = line_bits(lines)
        order = np.argsort((lines.astype(np.uint64) << (64 - bits)) | (words >> bits))
        words, lines = words[order], lines[order]
        new_line = np.append(True, lines[1:] != lines[:-1])[: len(words)]
        fresh = new_line | np.append(True, words[1:] != words[:-1])[: len(words)]
        self.words, lines, new_line = words[fresh], lines[fresh], new_line[fresh]
        self.heads = np.flatnonzero(new_line)
        self.n = np.diff(self.heads, append=len(self.words))
        self.of = np.repeat(np.arange(len(self.n)), self.n)
        at = lines[self.heads]
        self.name = mixed(np.add.reduceat(mixed(self.words), self.heads)) if len(self.n) else self.words
        starts = np.cumsum([0] + [t.count(b"\n") + 1 for t in texts])
        self.text = np.searchsorted(starts, at, "right") - 1
        self.number = at - starts[self.text]


def line_bits(lines: np.ndarray) -> np.uint64:
    """Bits that hold the largest, and last, of these ascending indexes."""
    return np.uint64(max(1, int(lines[-1]).bit_length()) if len(lines) else 1)


def places(text: bytes, numbers: np.ndarray) -> np.ndarray:
    """Lines of a text as numbers that differ between texts with the same id."""
    return (np.int64(zlib.crc32(text)) << np.int64(31)) | numbers.astype(np.int64)


def survey(texts: DataFrame) -> DataFrame:
    """(part, records) of every line, packed by name; and (place, counts): how many lines hold a word.

    Both come from one pass over the texts. Words are counted by the top ``RARITY_BITS`` of
    their hash, so the counts have one size whatever the input; ``place`` numbers their parts.
    """
    parts = partitions(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(), np.zeros(1 << RARITY_BITS, np.int64)
        names = ["part", "records", "place", "counts"]
        for batch in batches:
            ids, found = batch.column(0).to_numpy(zero_copy_only=False), []
            for first, some in bunches(batch.column(1)):
                x = Lines(hasher, some)
                np.add.at(counts, x.words >> np.uint64(64 - RARITY_BITS), 1)
                sums = np.array([zlib.crc32(t) for t in some], np.int64)
                lines = np.empty(len(x.n), LINE)
                lines["line"], lines["doc"] = x.name, ids[first + x.text]
                lines["place"] = (sums[x.text] << np.int64(31)) | x.number
                found.append(lines)
            packed = scatter(np.concatenate([np.empty(0, LINE), *found]), "line", parts)
            none = len(packed)
            yield pa.RecordBatch.from_arrays([*packed.columns, pa.nulls(none, pa.int64()), pa.nulls(none, pa.binary())], names=names)
        packed = [zlib.compress(p.tobytes(), 1) for p in counts.reshape(CHUNKS, -1)]
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(CHUNKS, pa.int32()), pa.nulls(CHUNKS, pa.binary()), pa.array(range(CHUNKS), pa.int64()), pa.array(packed)], names=names
        )

    return texts.mapInArrow(run, "part int, records binary, place long, counts binary")


def rarity_ranks(surveyed: DataFrame) -> np.ndarray:
    """Places of words, by the top bits of their hash, in the order from rare to frequent.

    Words that only one line holds get 0, all others 1 or more. Words that share an entry only make the order less
    sharp; any fixed order gives the same result.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = np.frombuffer(zlib.decompress(packed.as_py()), np.int64)
                sums[part] = sums[part] + counts if part in sums else counts
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
            names=["place", "counts"],
        )

    counted = surveyed.where("counts is not null").select("place", "counts")
    rows = counted.repartition("place").mapInArrow(add, "place long, counts binary").collect()
    counts = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r["counts"], np.int64) for r in sorted(rows))])
    ranks = np.empty(len(counts), np.uint32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(1, len(counts) + 1)
    ranks[counts <= 1] = 0
    return ranks


def class_counts(words: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per set of words, how many fall into each of 32 classes: two times 16 counts of 4 bits, modulo 16."""
    of = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(words)))
    cells = (of << 5) | (mixed(words) >> np.uint64(59)).astype(np.int64)
    counts = np.bincount(cells, minlength=32 * len(heads)).astype(np.uint64).reshape(-1, 2, 16) & np.uint64(15)
    packed = (counts << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
    return packed[:, 0], packed[:, 1]


def least_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Words by which sets with these 16 packed counts differ at least.

    That is the sum of the counts' distances, each taken the shorter way round modulo 16. All
    16 are worked out at once within the 64-bit values.
    """
    tops, bytes_low = np.uint64(0x8888888888888888), np.uint64(0x0F0F0F0F0F0F0F0F)
    apart = ((a | tops) - (b & ~tops)) ^ ((a ^ ~b) & tops)
    negative = (apart & tops) >> np.uint64(3)
    apart = (apart ^ (negative * np.uint64(15))) + negative
    sums = (apart & bytes_low) + ((apart >> np.uint64(4)) & bytes_low)
    return ((sums * np.uint64(0x0101010101010101)) >> np.uint64(56)).astype(np.int64)


def pairs_of_like_length(words: np.ndarray, n: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j, of records with one word, sorted by word and length n.

    Leaves out pairs whose lengths alone make them unlike. Every other pair comes once, one distance at a time.
    """
    new = np.append(True, words[1:] != words[:-1])[: len(words)]
    group = np.cumsum(new) << 32
    longest = np.minimum(np.floor(n / similarity + 1e-9), (1 << 32) - 1).astype(np.int64)
    last = np.searchsorted(group | n, group | longest, "right") - 1
    i, step = np.arange(len(words)), 1
    while len(i := i[i + step <= last[i]]):
        yield i, i + step
        step += 1


def least_overlap(total: np.ndarray, similarity: float) -> np.ndarray:
    """Words that two sets of ``total`` words together share at least when they are alike."""
    return np.ceil(similarity / (1 + similarity) * total - 1e-9).astype(np.int64)


def candidate_links(texts: DataFrame, ranks: np.ndarray, similarity: float) -> DataFrame:
    """Links (a, b) between names of lines; lines that are alike are connected by them.

    Lines that are alike lack at most n - similarity * n of each other's words, so they share
    one among the rarest that many and one more.
    """
    parts = partitions(texts.sparkSession)
    # Shorter lines are alike to equal sets only.
    least_words = similarity / (1 - similarity) - 1e-9 if similarity < 1 else math.inf
    shared = texts.sparkSession.sparkContext.broadcast(ranks)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, ranks = WordHasher(), shared.value
        top, rest = np.uint64(64 - RARITY_BITS), np.uint64(RARITY_BITS)
        for batch in batches:
            for low in range(0, batch.num_rows, 1_000):
                found = []
                for _, some in bunches(batch.column(1).slice(low, 1_000)):
                    x = Lines(hasher, some)
                    rank = ranks[x.words >> top].astype(np.uint64)
                    # By line, then rank, then as much of the word's hash as fits beside them.
                    # Ranks take one bit more than RARITY_BITS, as they start at 1.
                    bits = line_bits(x.of)
                    order = np.argsort(
                        (x.of.astype(np.uint64) << (np.uint64(64) - bits))
                        | (rank << (top - np.uint64(1) - bits)) | ((x.words << rest) >> (rest + np.uint64(1) + bits))
                    )
                    at = np.arange(len(order)) - x.heads[x.of]
                    reach = x.n - np.ceil(similarity * x.n - 1e-9) + 1
                    # A word that one line alone holds can't be shared.
                    chosen = (at < reach[x.of]) & (x.n >= least_words)[x.of] & (rank[order] > 0)
                    out = np.empty(int(chosen.sum()), PREFIX)
                    of = x.of[chosen]
                    # Words that share these bits only make more lines meet.
                    out["word"], out["at"] = x.words[order][chosen] & np.uint64(0xFFFFFFFF), at[chosen]
                    low, high = class_counts(x.words, x.heads)
                    out["line"], out["n"], out["low"], out["high"] = x.name[of], x.n[of], low[of], high[of]
                    found.append(out)
                records = np.concatenate([np.empty(0, PREFIX), *found])
                if len(records):
                    yield scatter(records, "word", parts)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = gather(batches, PREFIX)
        x = x[np.lexsort((x["at"], x["line"], x["n"], x["word"]))]
        x = x[np.append(True, (x["word"][1:] != x["word"][:-1]) | (x["line"][1:] != x["line"][:-1]))[: len(x)]]
        names, node = np.unique(x["line"], return_inverse=True)
        roots, found = np.arange(len(names)), []
        n, left = x["n"].astype(np.int64), x["n"].astype(np.int64) - x["at"]
        low, high = np.ascontiguousarray(x["low"]), np.ascontiguousarray(x["high"])
        for i, j in pairs_of_like_length(x["word"], n, similarity):
            total = n[i] + n[j]
            need = least_overlap(total, similarity)
            # Unequal sets of one size lack a word each, and enough words must be left from
            # where the lines first meet.
            alike = (n[i] - (n[i] == n[j]) >= need) & (np.minimum(left[i], left[j]) >= need)
            i, j, most = i[alike], j[alike], (total - 2 * need)[alike]
            alike = least_difference(low[i], low[j]) + least_difference(high[i], high[j]) <= most
            found += join_trees(roots, node[i[alike]], node[j[alike]])
        pairs = names[np.array(found, np.int64).reshape(-1, 2)].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return deal(texts.mapInArrow(prefixes, PACKED_SCHEMA), parts).mapInArrow(meet, "a long, b long")


def placed_lines(surveyed: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Packed by document: PLACE of lines that equal an earlier one, and WANTED first lines of families.

    ``groups`` has the family (component) of each line (node) that may be alike to another.
    """
    parts = partitions(surveyed.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = np.empty(len(batch), MEMBER)
            members["line"] = batch.column(0).to_numpy().view(np.uint64)
            members["family"] = batch.column(1).to_numpy()
            yield scatter(members, "line", parts)

    def sorted_lines(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(lines in order, index of the first line equal to each, family members)"""
        batches = list(batches)
        lines, members = (
            gather([b.filter(pc.equal(b.column(1), grouped)) for b in batches], dtype)
            for grouped, dtype in ((False, LINE), (True, MEMBER))
        )
        lines = lines[np.lexsort((lines["place"], lines["doc"], lines["line"]))]
        new = np.append(True, lines["line"][1:] != lines["line"][:-1])[: len(lines)]
        return lines, np.flatnonzero(new)[np.cumsum(new) - 1] if len(lines) else np.zeros(0, int), members

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, first, _ = sorted_lines(batches)
        # A whole row given twice is one document.
        later = (lines["doc"] != lines["doc"][first]) | (lines["place"] != lines["place"][first])
        out = np.empty(int(later.sum()), PLACE)
        out["doc"], out["place"] = lines["doc"][later], lines["place"][later]
        yield scatter(out, "doc", parts)

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, first, members = sorted_lines(batches)
        lines = lines[np.unique(first)]
        at = np.searchsorted(lines["line"], members["line"])
        out = np.empty(len(members), WANTED)
        for name in PLACE.names:
            out[name] = lines[name][at]
        out["family"] = members["family"]
        yield scatter(out, "doc", parts)

    held = surveyed.where("records is not null").select("part", "records", F.lit(False).alias("grouped"))
    packed = groups.select("node", "component").mapInArrow(pack, PACKED_SCHEMA).withColumn("grouped", F.lit(True))
    dealt = held.unionByName(packed).repartitionById(parts, "part").select("records", "grouped")
    return dealt.mapInArrow(repeats, PACKED_SCHEMA), dealt.mapInArrow(firsts, PACKED_SCHEMA)


def alike_earlier(sets: list[frozenset], similarity: float) -> list[bool]:
    """Per set, in order, whether one before it is alike.

    Sets meet by their rarest words among ``sets``, of which alike ones share one.
    """
    often = Counter(word for own in sets for word in own)
    by_word: dict[int, list[int]] = defaultdict(list)

    def alike(a: frozenset, b: frozenset) -> bool:
        if min(len(a), len(b)) < similarity * max(len(a), len(b)) - 1e-9:
            return False
        both = len(a & b)
        return both >= similarity * (len(a) + len(b) - both) - 1e-9

    found = []
    for k, own in enumerate(sets):
        first = sorted(own, key=lambda w: (often[w], w))[: len(own) - math.ceil(similarity * len(own) - 1e-9) + 1]
        tried: set[int] = set()
        hit = False
        for word in first:
            for j in by_word[word]:
                if j not in tried:
                    tried.add(j)
                    if hit := alike(own, sets[j]):
                        break
            if hit:
                break
        found.append(hit)
        for word in first:
            by_word[word].append(k)
    return found


def drop_repeated_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with its texts freed of lines that an earlier line matches.

    All columns stay; n_lines and n_removed, counted on the text as given, are added and
    replace columns of that name.

    Lines are compared over all documents, in order of document id and place. A line goes
    when the word sets of it and of any earlier line have a Jaccard similarity of
    ``similarity`` or more; earlier lines count whether they stay or not. Lines without words
    stay.

    A null text stays null, with no lines; rows with a null id stay whole. Rows equal in id
    and text are one document; rows that share an id alone are ordered by a checksum.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0, up to 1")
    parts = partitions(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("binary").alias("text"),
        F.struct(F.lit(0).alias("c"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text_col]).alias("rest"),
    )
    usable = texts.where("id is not null and text is not null").select("id", "text")

    # Written, as it is read twice; the texts are hashed twice in all.
    path = new_work_dir(docs.sparkSession, "lines")
    survey(usable).write.parquet(path)
    surveyed = docs.sparkSession.read.parquet(path)
    groups = connected_components(candidate_links(usable, rarity_ranks(surveyed), similarity))
    repeated, firsts = placed_lines(surveyed, groups)
    wanted = by_document(firsts, parts, WANTED, "lines")
    by_id = texts.repartition(parts, "id")
    out = StructType([
        StructField("text", BinaryType()), StructField("n_lines", LongType()), StructField("n_removed", LongType()),
        texts.schema["rest"],
    ])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in (b.slice(at, 1_000) for b in batches for at in range(0, b.num_rows, 1_000)):
            found, texts = [], []
            for doc, text, chosen in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                if chosen is None:
                    continue
                data = text.as_py()
                own = data.split(b"\n")
                at = dict(zip(places(data, np.arange(len(own))).tolist(), own))
                for place, family in np.frombuffer(chosen, without_doc(WANTED)).tolist():
                    if place in at:
                        found.append((family, doc, place))
                        texts.append(at[place])
            rows = []
            for first, some in bunches(pa.array(texts, pa.binary())):
                x = Lines(hasher, some)
                for k, head, n in zip(x.text.tolist(), x.heads.tolist(), x.n.tolist()):
                    rows.append((*found[first + k], x.words[head : head + n].tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["family", "id", "place", "words"]
            )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lost(family: list[tuple]) -> list[tuple]:
            alike = alike_earlier([f[2] for f in family], similarity)
            return [f[:2] for f, gone in zip(family, alike) if gone]

        def packed(gone: list[tuple]) -> pa.RecordBatch:
            return scatter(np.array(gone, PLACE), "doc", parts)

        current, family = None, []
        for batch in batches:
            gone = []
            for own, doc, place, words in zip(*(c.to_pylist() for c in batch.columns)):
                if own != current:
                    gone += lost(family)
                    current, family = own, []
                if family and family[-1][:2] == (doc, place):
                    continue  # a whole row given twice is one document
                family.append((doc, place, frozenset(np.frombuffer(words, np.uint64).tolist())))
            yield packed(gone)
        yield packed(lost(family))

    # An outer join with all columns, as the last one is, so that both read one exchange of
    # the texts.
    similar = (
        by_id.join(wanted, "id", "left")
        .select("id", "text", "lines", "rest")
        .mapInArrow(sets, "family long, id long, place long, words binary")
        .repartition(parts, "family")
        .sortWithinPartitions("family", "id", "place")
        .mapInArrow(verify, PACKED_SCHEMA)
    )
    removed = by_document(repeated.unionByName(similar), parts, PLACE, "gone")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1_000) for b in batches for at in range(0, b.num_rows, 1_000)):
            texts, totals, counts = [], [], []
            for text, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                own = text.split(b"\n") if text is not None else []
                if gone:
                    lost = set(np.frombuffer(gone, "<i8").tolist())
                    where = places(text, np.arange(len(own))).tolist()
                    kept = [line for line, p in zip(own, where) if p not in lost]
                    text = b"\n".join(kept)
                    counts.append(len(own) - len(kept))
                else:
                    counts.append(0)
                texts.append(text)
                totals.append(len(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.binary()), pa.array(totals, pa.int64()), pa.array(counts, pa.int64()), batch.column(3)],
                names=["text", "n_lines", "n_removed", "rest"],
            )

    added = ("n_lines", "n_removed")
    return (
        by_id.join(removed, "id", "left")
        .select("id", "text", "gone", "rest")
        .mapInArrow(cut, out)
        .select(
            *[F.col("text").cast("string").alias(c) if c == text_col else F.col("rest")[f"c{i}"].alias(c)
              for i, c in enumerate(docs.columns) if c not in added],
            *added,
        )
    )
