"""Duplicate search against plain comparisons of all pairs."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256

import numpy as np
import pytest

from lodestone.llm.components import connected_components
from lodestone.llm.exact_dedup import exact_duplicates
from lodestone.llm.jobs import exact_duplicate_documents
from lodestone.llm.line_dedup import (
    candidate_links, class_counts, drop_repeated_lines, least_difference, pairs_of_like_length, rarity_ranks, survey,
)
from lodestone.llm.simhash import bit_counts, fingerprint, grid_masks, near_duplicates, near_prints
from lodestone.llm.substrings import remove_repeated
from lodestone.llm.suffixes import BlindTrie, sort_windows
from tests.llm.odd_rows import folded, no_documents, odd_documents


def test_exact_duplicates_keep_the_largest_id(spark):
    docs = odd_documents(spark)
    groups: dict[str, list[int]] = {}
    for r in docs.collect():
        groups.setdefault(folded(r.text), []).append(r.doc_id)
    text = {r.doc_id: folded(r.text) for r in docs.collect()}
    found = exact_duplicates(docs, prefix_chars=8).collect()
    assert len(found) == docs.count()
    for r in found:
        own = groups[text[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))


def test_digests_stay_with_their_rows(spark, tmp_path):
    rows = [(1, "One"), (1, "two"), (1, "one"), (None, "three"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = exact_duplicate_documents(spark, str(tmp_path)).collect()
    want = [(i, sha256(folded(t).encode()).hexdigest()) for i, t in rows]
    assert sorted((str(r.doc_id), r.text_sha256) for r in found) == sorted((str(i), d) for i, d in want)


def test_fingerprint_matches_its_definition():
    from xxhash import xxh64_intdigest

    for text in ("One two THREE four five two three", "ab", "", "a\x85b c\x0bd É"):
        words = re.findall(r"[^\x20\x09-\x0D]+", folded(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode(), 4) == want


def test_near_prints_share_a_cell_of_the_grid():
    draw = np.random.default_rng(5)
    for _ in range(300):
        a = draw.integers(0, 1 << 63, dtype=np.uint64)
        b = a
        for bit in draw.choice(64, 4, replace=False):
            b ^= np.uint64(1) << np.uint64(bit)
        ca, cb = bit_counts(np.array([a])), bit_counts(np.array([b]))
        assert np.bitwise_count(ca ^ cb)[0] <= 4
        assert any((ca & np.uint64(m))[0] == (cb & np.uint64(m))[0] for m in grid_masks(4))


def _components(nodes, links):
    root = {n: n for n in nodes}
    for a, b in links:
        ra, rb = (next(iter([n])) for n in (a, b))
        while root[ra] != ra:
            ra = root[ra]
        while root[rb] != rb:
            rb = root[rb]
        root[max(ra, rb)] = min(ra, rb)
    for n in nodes:
        while root[root[n]] != root[n]:
            root[n] = root[root[n]]
    return {n: root[n] for n in nodes}


def test_links_connect_all_near_prints(spark):
    draw = np.random.default_rng(8)
    prints = [int(x) for x in draw.integers(-(1 << 63), 1 << 63, 150)]
    for x in prints[:60]:  # chains of near copies
        for _ in range(3):
            x ^= 1 << int(draw.integers(0, 63)) | 1 << int(draw.integers(0, 63))
            prints.append(x)
    prints = list(dict.fromkeys(prints))
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    links = near_prints(spark.createDataFrame([(p,) for p in prints], "print long"), 4)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = _components(prints, near)
    assert {p: got.get(p, p) for p in prints} == want


def test_near_duplicates_cover_all_rows(spark):
    docs = odd_documents(spark)
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    blank = {r.component_id for r in found if r["print"] == 0}
    assert len(blank) == 1


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(200)] + [(500, 500)], "a long, b long")
    found = connected_components(chain).collect()
    assert len(found) == 201 and {r.component for r in found} == {0}


def test_repeated_lines_go(spark):
    docs = odd_documents(spark)
    rows = {r.doc_id: r for r in docs.collect()}
    earlier, want = [], {}
    for doc_id in sorted(rows):
        kept = []
        for line in (rows[doc_id].text or "").split("\n"):
            words = set(folded(line).encode().split())
            alike = any(len(words & e) >= 0.8 * len(words | e) for e in earlier)
            if not words or not alike:
                kept.append(line)
            if words:
                earlier.append(words)
        want[doc_id] = "\n".join(kept) if rows[doc_id].text is not None else None
    found = drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_removed"]
    found = found.collect()
    assert len(found) == docs.count()
    for r in found:
        assert r.text == want[r.doc_id]
        assert (r.id, r.lang, r["keys"]) == (rows[r.doc_id].id, rows[r.doc_id].lang, "k")


def test_class_counts_never_overstate_a_difference():
    draw = np.random.default_rng(3)
    for n in (1, 5, 40, 300, 2_000):
        a = draw.integers(0, 1 << 63, n, dtype=np.uint64)
        for changed in (0, 1, n // 10, n):
            b = np.append(a[changed:], draw.integers(0, 1 << 63, changed, dtype=np.uint64))
            low, high = class_counts(np.append(a, b), np.array([0, n]))
            found = sum(int(least_difference(x[:1], x[1:])[0]) for x in (low, high))
            assert found <= 2 * changed
            assert found > 0 or changed < max(1, n // 10)


def test_pairs_of_like_length_are_complete():
    draw = np.random.default_rng(4)
    rows = sorted(zip(draw.integers(0, 4, 60).tolist(), draw.integers(1, 30, 60).tolist()))
    words, n = np.array(rows).T
    found = [(int(a), int(b)) for i, j in pairs_of_like_length(words, n, 0.8) for a, b in zip(i, j)]
    want = [
        (i, j) for i in range(60) for j in range(i + 1, 60)
        if words[i] == words[j] and n[i] >= 0.8 * n[j] - 1e-9
    ]
    assert sorted(found) == want


def test_long_unlike_lines_are_not_connected(spark):
    draw = np.random.default_rng(6)
    rows = [(k, " ".join(f"w{x}" for x in draw.choice(3_000, 150, replace=False))) for k in range(150)]
    rows.append((150, rows[0][1] + " more"))
    texts = spark.createDataFrame(rows, "id long, text string").selectExpr("id", "cast(text as binary) text")
    assert candidate_links(texts, rarity_ranks(survey(texts)), 0.8).distinct().count() == 1


def test_only_words_of_one_line_have_no_rank(spark):
    packed = [(k, zlib.compress(np.array(c, np.int64).tobytes())) for k, c in enumerate([[5, 2], [3, 9]])]
    assert rarity_ranks(spark.createDataFrame(packed, "place long, counts binary")).tolist() == [3, 1, 2, 4]
    packed[0] = (0, zlib.compress(np.array([1, 0], np.int64).tobytes()))
    ranks = rarity_ranks(spark.createDataFrame(packed, "place long, counts binary")).tolist()
    assert ranks[:2] == [0, 0] and 0 < ranks[2] < ranks[3]


def test_short_lines_go_too(spark):
    texts = ["Les.\nall rights are reserved\n\none two", "les.\n\nnow all rights are reserved\ntwo one\none three",
             "all rights\nmay all rights are reserved here\nnot all your rights reserved"]
    found = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {0: texts[0], 1: "\none three", 2: texts[2]}


def test_repeated_strings_go(spark):
    docs = odd_documents(spark, seed=3)
    rows = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    first: dict[bytes, int] = {}
    for doc_id in sorted(rows):
        for i in range(len(rows[doc_id]) - 39):
            first.setdefault(rows[doc_id][i : i + 40], doc_id)
    found = remove_repeated(docs, length=40).collect()
    assert len(found) == docs.count()
    for r in found:
        data = rows[r.doc_id]
        gone = bytearray(len(data))
        for i in range(len(data) - 39):
            if first[data[i : i + 40]] < r.doc_id:
                gone[i : i + 40] = b"\x01" * 40
        assert bytes(r.kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert (r.n_bytes, r.n_removed) == (len(data), sum(gone))
        assert r.n_spans == len(re.findall(b"\x01+", bytes(gone)))


def test_deep_shallow_sort_orders_windows():
    draw = np.random.default_rng(2)
    windows = draw.integers(97, 99, (400, 50)).astype(np.uint8)
    windows[:300, :44] = 97  # prefixes longer than the shallow depth
    windows[100:200] = windows[:100]
    order, group = sort_windows(windows)
    rows = [windows[i].tobytes() for i in order]
    assert rows == sorted(rows)
    assert all((a == b) == (g == h) for a, b, g, h in zip(rows, rows[1:], group, group[1:]))


def test_blind_trie_orders_strings():
    draw = np.random.default_rng(4)
    strings = [bytes(draw.integers(0, 3, 12).astype(np.uint8)) for _ in range(500)]
    trie = BlindTrie()
    for s in strings:
        trie.insert(s)
    assert list(trie.ranks()) == sorted(set(strings))


@pytest.mark.parametrize("run", [exact_duplicates, near_duplicates, drop_repeated_lines, remove_repeated])
def test_empty_table(spark, run):
    assert run(no_documents(spark)).count() == 0
