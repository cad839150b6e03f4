"""The prefix trie of a collection of conversations, by truncation peeling.

Conversations that begin with the same turns could share the work done for those turns (a
cached prompt, packed training examples). The trie has one node for every distinct
beginning. Only digests of turns are moved: conversations are sorted by their turns'
digests and cut into ranges, so that one popular beginning spreads over many tasks.

A task peels its range from the deepest turn up: at each depth the conversations that end
there join the nodes that survived from below, all are grouped by their beginning, and
stripping the last turn gives the members of the next depth. Every node is complete once its
depth has been grouped, except those that may continue in a neighbouring range: the beginnings
of a range's first and last conversation. These few are put together in one more peel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NODE = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
# What a node that may continue in another range needs for being put together.
PART = NODE + ", complete boolean, words long, first_end long, ends string"
# Ids listed in one row of such a node, so that no row grows with a group of equal conversations.
ENDS_A_ROW = 100_000
TURN = 32  # characters of a turn's digest


class Node:
    """One beginning: its members so far and the sums over what lies below it."""

    def __init__(self, key: bytes, parent: bytes | None, depth: int, words: int) -> None:
        self.key, self.parent, self.depth, self.words = key, parent, depth, words
        self.conv: int | None = None
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends: list[int] = []

    def add(self, conv: int | None, convs: int) -> None:
        if conv is not None:
            self.conv = conv if self.conv is None else min(conv, self.conv)
        self.convs += convs

    def adopt(self, child: Node) -> None:
        """Take in a finished child."""
        self.add(child.conv, child.convs)
        self.children += 1
        self.leaves += child.leaves
        self.saved += child.saved

    def finish(self) -> None:
        """Count the node itself, once all its members are known."""
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.words

    def row(self, parent_conv: int | None, digest: str | None) -> tuple:
        return (self.key, self.parent, self.conv, self.depth, parent_conv, self.convs, self.children,
                self.leaves, self.saved, digest)


def beginnings(path: str) -> list[bytes]:
    """A key for each beginning of a conversation, from none of its turns to all of them."""
    keys = [b""]
    for at in range(0, len(path), TURN):
        keys.append(blake2b(keys[-1] + path[at : at + TURN].encode(), digest_size=16).digest())
    return keys


def peel(conversations: Iterable[tuple[int, str, list[int]]]) -> Iterator[tuple]:
    """Rows of PART for conversations (id, path, words by turn), sorted by path and id."""
    ending: dict[int, list[tuple[int, list[bytes], list[int]]]] = {}
    before, keys, edges = None, [b""], {b""}
    for conv, path, words in conversations:
        if path != before:
            keys = beginnings(path)
            if before is None:
                edges.update(keys)
            before = path
        ending.setdefault(len(words), []).append((conv, keys, words))
    edges.update(keys)  # beginnings of the first and the last conversation may go on elsewhere

    survivors: dict[bytes, tuple[Node, list[bytes], list[int]]] = {}
    for depth in range(max(ending, default=-1), -1, -1):
        nodes: dict[bytes, tuple[Node, list[bytes], list[int]]] = {}

        def at(keys: list[bytes], words: list[int]) -> Node:
            if keys[depth] not in nodes:
                parent, last = (keys[depth - 1], words[depth - 1]) if depth else (None, 0)
                nodes[keys[depth]] = Node(keys[depth], parent, depth, last), keys, words
            return nodes[keys[depth]][0]

        for conv, keys, words in ending.get(depth, ()):
            node = at(keys, words)
            node.add(conv, 1)
            node.ends.append(conv)
        for child, keys, words in survivors.values():
            node = at(keys, words)
            if child.key not in edges:
                node.adopt(child)
        for child, keys, _ in survivors.values():
            if child.key not in edges:
                parent = nodes[child.parent][0]
                digest = sha256(",".join(map(str, child.ends)).encode()).hexdigest()
                yield *child.row(None if parent.key in edges else parent.conv, digest), True, None, None, None
        for node, _, _ in nodes.values():
            if node.key not in edges:
                node.finish()
                continue
            for low in range(0, max(1, len(node.ends)), ENDS_A_ROW):
                some = node.ends[low : low + ENDS_A_ROW]
                yield *node.row(None, None), False, node.words, some[0] if some else None, ",".join(map(str, some))
                node.convs = node.children = node.leaves = node.saved = 0
        survivors = nodes


def put_together(parts: Iterable[dict]) -> Iterator[tuple]:
    """Rows of NODE from the parts of nodes, sorted from the deepest up, by key and first end."""
    done: dict[bytes, tuple[Node, str]] = {}
    waiting: dict[bytes, list[Node]] = {}
    for key, same in groupby(parts, key=lambda part: part["key"]):
        node, digest, any_end = None, sha256(), False
        for part in same:
            if node is None:
                node = Node(key, part["parent_key"], part["depth"], part["words"])
            node.add(part["conv_id"], part["n_convs"])
            node.children += part["n_children"]
            node.leaves += part["n_leaves"]
            node.saved += part["saved_tokens"]
            if part["ends"]:
                digest.update(("," * any_end + part["ends"]).encode())
                any_end = True
        for child in waiting.pop(key, ()):
            node.adopt(child)
        node.finish()
        waiting.setdefault(node.parent, []).append(node)
        done[key] = node, digest.hexdigest()
    for node, digest in done.values():
        yield node.row(done[node.parent][0].conv if node.depth else None, digest)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, 5_000)):
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*some), schema)], schema=schema)


def conversation_trie(
    turns: DataFrame,
    ids: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (a row per turn).

    conv_id is the smallest id of a conversation that begins so and names the node together
    with depth, its number of turns; parent_conv_id does so for the beginning without its
    last turn. n_convs counts the conversations, n_children the distinct next turns, n_leaves
    the beginnings below that nothing follows, the node itself included. saved_tokens is what
    sharing saves here and below: words of the last turn for each conversation but one.
    ends_sha256 digests the ascending ids of conversations that end here, joined by commas.

    Turns are ordered by ``turn_col``, nulls first, equal ones by content; repeated rows are
    repeated turns. A null role or text is an empty one. Rows with a null id are left out.
    ``ids`` may list further conversations, which have no turns. No conversation gives no row.
    The turns of one conversation are held in one row.
    """
    role, text = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(
        F.col(f"`{turn_col}`").alias("turn"),
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    told = turns.select(F.col(f"`{id_col}`").cast("long").alias("conv_id"), turn.alias("one"))
    if ids is not None:
        silent = ids.select(F.col(f"`{id_col}`").cast("long").alias("conv_id"), F.lit(None).cast(told.schema["one"].dataType).alias("one"))
        told = told.unionByName(silent)
    whole = told.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    paths = whole.select("conv_id", F.array_join("all.digest", "").alias("path"), F.col("all.words").alias("words"))

    part_schema, node_schema = (to_arrow_schema(StructType.fromDDL(s)) for s in (PART, NODE))

    def peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        return _batches(peel(rows), part_schema)

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(put_together(part for b in batches for part in b.to_pylist()), node_schema)

    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = sorted_paths.mapInArrow(peel_range, PART).checkpoint()
    # At most two conversations' beginnings a range, however many conversations there are.
    shared = found.where("not complete").repartition(1).sortWithinPartitions(F.desc("depth"), "key", "first_end")
    shared = shared.mapInArrow(put, NODE).checkpoint()
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    inside = found.where("complete").join(F.broadcast(above), "parent_key", "left")
    inside = inside.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = [c for c in shared.columns if not c.endswith("key")]
    return inside.select(columns).unionByName(shared.select(columns))
