"""Words of whole texts as 64-bit hashes, computed on arrays of bytes."""

from __future__ import annotations

import string

import numpy as np

from lodestone.llm.exchange import mixed

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
SPACES = np.isin(np.arange(256), list(string.whitespace.encode()))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def window_hashes(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` values from each start on."""
    powers, inverses = (np.full(len(values), base, np.uint64) for base in (BASE, INVERSE))
    powers[:1] = inverses[:1] = 1
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mixed(values) * np.cumprod(powers, dtype=np.uint64), out=sums[1:])
    return mixed((sums[starts + length] - sums[starts]) * np.cumprod(inverses, dtype=np.uint64)[starts])


class WordHasher:
    """Hashes the words of a text: runs of characters other than ASCII white space.

    A-Z count as lower case unless ``fold`` is false. A word's hash is a polynomial of its bytes, taken from running sums over the text, so all
    words of a text cost a few array operations.
    """

    def __init__(self, fold: bool = True) -> None:
        self.fold = fold
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, 2 * len(self.powers), 1 << 14)
            for name, base in (("powers", BASE), ("inverses", INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def starts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """(hash of each word, position of its first byte)."""
        data = np.frombuffer(text.translate(LOWER) if self.fold else text, np.uint8)
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._reach(len(data))
        edges = np.diff(SPACES[data].astype(np.int8), prepend=1, append=1)
        starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * self.inverses[starts])
        return hashes, starts

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """(hash of each word, number of the line that holds it)."""
        hashes, starts = self.starts(text)
        return hashes, np.searchsorted(np.flatnonzero(np.frombuffer(text, np.uint8) == 10), starts)
