"""Sorting suffixes that are compared over a fixed number of bytes, deep-shallow."""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 5


class BlindTrie:
    """Orders strings of one length that share a long prefix.

    Inner nodes hold only the position where their strings part and a branch per byte; the
    bytes skipped on the way down are checked once, against one leaf.
    """

    def __init__(self) -> None:
        self.root: tuple[int, dict] | bytes | None = None
        self.known: set[bytes] = set()

    def insert(self, s: bytes) -> None:
        if s in self.known:
            return
        self.known.add(s)
        if self.root is None:
            self.root = s
            return
        node = self.root
        while not isinstance(node, bytes):  # any leaf below shares what the path skipped
            node = node[1].get(s[node[0]]) or next(iter(node[1].values()))
        part = next(i for i, (a, b) in enumerate(zip(s, node)) if a != b)
        other, above, node = node[part], None, self.root
        while not isinstance(node, bytes) and node[0] < part:
            above, node = node, node[1][s[node[0]]]
        if not isinstance(node, bytes) and node[0] == part:
            node[1][s[part]] = s
            return
        fresh = (part, {other: node, s[part]: s})
        if above is None:
            self.root = fresh
        else:
            above[1][s[above[0]]] = fresh

    def ranks(self) -> dict[bytes, int]:
        """The strings in order, each with its rank."""
        ranks: dict[bytes, int] = {}
        stack = [self.root] if self.root is not None else []
        while stack:
            node = stack.pop()
            if isinstance(node, bytes):
                ranks[node] = len(ranks)
            else:
                stack += [node[1][b] for b in sorted(node[1], reverse=True)]
        return ranks


def sort_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the rows of a byte matrix; (order, group), equal rows share a group number.

    A multikey quicksort takes eight bytes as one character and splits groups until
    ``SHALLOW_WORDS`` of them are compared. What still ties shares a long prefix, where
    further passes would gain little: a blind trie orders each such group.
    """
    n, width = windows.shape
    order, group = np.arange(n), np.zeros(n, np.int64)
    tied = np.ones(n, bool) if n > 1 else np.zeros(n, bool)
    depth = 0
    while depth < min(SHALLOW_WORDS * 8, width) and tied.any():
        at = np.flatnonzero(tied)
        word = np.zeros((len(at), 8), np.uint8)
        taken = windows[order[at], depth : depth + 8]
        word[:, : taken.shape[1]] = taken
        word = word.view(">u8").ravel().astype(np.uint64)
        # Ties lie together, so sorting them by (group, word) keeps every group in its place.
        by = np.lexsort((word, group[at]))
        order[at], word, old = order[at][by], word[by], group[at][by]
        first = np.ones(len(at), bool)
        first[1:] = (old[1:] != old[:-1]) | (word[1:] != word[:-1])
        group[at] = at[np.flatnonzero(first)][np.cumsum(first) - 1]
        last = np.append(first[1:], True)
        tied[at] = ~(first & last)
        depth += 8
    if depth < width and tied.any():
        at = np.flatnonzero(tied)
        cuts = np.append(np.flatnonzero(np.diff(group[at], prepend=-1)), len(at))
        rows = np.ascontiguousarray(windows[order[at], depth:])
        # Groups that are equal to the end need no trie.
        flat = rows.view(f"V{width - depth}").ravel()
        mixed = np.zeros(len(cuts) - 1, bool)
        if len(at) > 1:
            differs = np.append(False, (rows[1:] != rows[:-1]).any(axis=1))
            differs[cuts[:-1]] = False
            mixed = np.logical_or.reduceat(differs, cuts[:-1])
        for a, b in zip(cuts[:-1][mixed].tolist(), cuts[1:][mixed].tolist()):
            strings = [x.tobytes() for x in flat[a:b]]
            trie = BlindTrie()
            for s in strings:
                trie.insert(s)
            ranks = trie.ranks()
            rank = np.array([ranks[s] for s in strings])
            by = np.argsort(rank, kind="stable")
            order[at[a:b]] = order[at[a:b]][by]
            rank = rank[by]
            group[at[a:b]] = at[a] + np.searchsorted(rank, rank)
    return order, group
