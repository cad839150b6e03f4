"""Repeated passages, periodic runs and shared beginnings, each against a plain version."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestone.llm import passages
from lodestone.llm.conversations import conversation_trie
from lodestone.llm.passages import remove_repeated_passages
from lodestone.llm.periodic_runs import COVER, SAMPLED, collapse_runs, periodic_runs
from lodestone.llm.recompression import recompress
from tests.llm.odd_rows import no_documents, odd_documents


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_equal_stretches_have_equal_symbols():
    draw = np.random.default_rng(2)
    stretch = draw.integers(1, 9, 60).astype(np.uint64)
    found = []
    for _ in range(40):
        around = [draw.integers(1, 9, draw.integers(0, 9)).astype(np.uint64) for _ in range(2)]
        text = np.concatenate([[0], around[0], stretch, around[1], [0]]).astype(np.uint64)
        wall = np.arange(len(text)) % (len(text) - 1) == 0
        symbols = recompress(text, wall, 4)
        first = 1 + len(around[0])
        inside = (symbols.low >= first) & (symbols.high <= first + len(stretch))
        found.append((symbols.name[inside].tolist(), (symbols.low[inside] - first).tolist()))
    assert len(found[0][0]) > 3
    assert all(f == found[0] for f in found)


@pytest.mark.parametrize("window, block_bytes", [(5, 1 << 9), (12, 1 << 23)])
def test_repeated_passages_against_all_windows(spark, monkeypatch, window, block_bytes):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)  # many blocks, then one
    docs = odd_documents(spark, seed=window)
    rows = [(r.doc_id, words(r.text)) for r in docs.collect()]
    seen = Counter(tuple(w[i : i + window]) for _, w in rows for i in range(len(w) - window + 1))
    want = []
    for doc_id, w in rows:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        want.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    found = remove_repeated_passages(docs, window).collect()
    assert sum(w[2] for w in want) > 0
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept.decode()) for r in found) == sorted(want)


def test_a_passage_repeated_inside_one_text_goes_everywhere(spark):
    rows = [(None, "a b c d x a b c d"), (None, "a b c y"), (3, "Q a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = remove_repeated_passages(docs, window=4).collect()
    assert sorted(r.kept.decode() for r in found) == ["Q", "a b c y", "x"]


def test_operators_on_no_rows(spark):
    docs = no_documents(spark)
    assert remove_repeated_passages(docs).collect() == []
    assert collapse_runs(docs).collect() == []
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie(turns).collect() == []


def test_sampled_positions_cover_all_differences():
    assert {(a - b) % COVER for a in SAMPLED for b in SAMPLED} == set(range(COVER))


def plain_runs(w: list, least: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch by trying each period at each word."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(w) // 2 + 1):
        i = 0
        while i + period < len(w):
            j = i
            while j + period < len(w) and w[j] == w[j + period]:
                j += 1
            if j > i and j + period - i >= max(least, 2 * period):
                found.setdefault((i, j + period), period)
            i = max(j, i) + 1
    return sorted((a, b, q) for (a, b), q in found.items())


def test_periodic_runs_against_every_period():
    draw = random.Random(4)
    for _ in range(150):
        texts = []
        for _ in range(draw.randint(0, 5)):
            letters = draw.choice([1, 2, 3, 9])
            text = [draw.randrange(letters) for _ in range(draw.randint(0, 90))]
            if text and draw.random() < 0.6:  # let the end repeat itself
                a = draw.randrange(len(text))
                period = 1 + draw.randrange(1 + (len(text) - a) // 3)
                text[a:] = [text[a + i % period] for i in range(len(text) - a)]
            texts.append(text)
        least, want, first = draw.choice([12, 4, 2]), [], 0
        for text in texts:
            want += [(a + first, b + first, q) for a, b, q in plain_runs(text, least)]
            first += len(text)
        codes = np.array([x for text in texts for x in text], np.int64)
        found = periodic_runs(codes, np.array([len(t) for t in texts], np.int64), least)
        assert [tuple(row) for row in found.tolist()] == want


def test_collapsed_texts(spark):
    docs = odd_documents(spark, seed=3).withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.repeat("text", 3)).otherwise(F.col("text")))
    docs = docs.where("length(text) < 5000 or text is null")
    found = {(r.doc_id, r.n_words): r for r in collapse_runs(docs).collect()}
    for r in docs.collect():
        w = words(r.text)
        runs = plain_runs(w, 12)
        gone = {i for a, b, q in runs for i in range(a + q, b)}
        own = found[r.doc_id, len(w)]
        assert [(x.start, x.start + x.length, x.period) for x in own.runs] == runs
        assert own.kept.decode() == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert any(r.runs for r in found.values())


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    rows, sums = set(), {}
    for path in sorted(nodes, key=len, reverse=True):
        below = [sums[p] for p in nodes if p and p[:-1] == path]
        saved = (len(nodes[path]) - 1) * len(words(path[-1][1])) if path else 0
        sums[path] = sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)
        ends = ",".join(str(c) for c in sorted(nodes[path]) if len(conversations[c]) == len(path))
        parent = min(nodes[path[:-1]]) if path else None
        rows.add((min(nodes[path]), len(path), parent, len(nodes[path]), len(below), *sums[path], sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_conversation_trie_against_a_plain_one(spark, seed):
    # Made-up chat turns; few different ones, so that many beginnings are shared.
    draw = random.Random(seed)
    turns = [("user", "Hi there"), ("user", None), (None, "Hi  there\n now"), ("assistant", "One two three"), ("ab", "c"), ("a", "bc")]
    conversations = {c: [draw.choice(turns) for _ in range(draw.choice([1, 1, 2, 3, 5, 30]))] for c in range(-3, 60)}
    for c in range(60, 90):  # a third are equal
        conversations[c] = conversations[7]
    rows = [(c, t or None, *turn) for c, all_turns in conversations.items() for t, turn in enumerate(all_turns)]
    draw.shuffle(rows)
    rows.append((None, 0, "user", "no conversation"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("path", F.lit("x"))
    silent = {200: [], 201: []}
    found = conversation_trie(table, spark.createDataFrame([(c,) for c in (*conversations, *silent)], "conv_id long"))
    clear = {c: [(role or "", text or "") for role, text in t] for c, t in (conversations | silent).items()}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_trie(clear)
