"""Recompression: naming ever longer pieces of a text so that equal text gets equal names.

A round names every run of one symbol, then every pair of neighbours of which the first
belongs to the left half of the symbols and the second to the right half; both become single
symbols. Halves and names follow from the symbols alone, so all tasks of all machines give
equal pieces one name without sharing a table. Inside two equal stretches the symbols are
the same, except near the edges, where a symbol may have joined with what stands outside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lodestone.llm.exchange import mixed


@dataclass
class Symbols:
    """Symbols in text order; ``low`` to ``high`` are the words that fix each one.

    Any stretch that holds those words has the symbol too, whatever surrounds it.
    """

    name: np.ndarray
    low: np.ndarray
    high: np.ndarray
    wall: np.ndarray  # separates texts; joins with nothing

    def take(self, at: np.ndarray) -> Symbols:
        return Symbols(self.name[at], self.low[at], self.high[at], self.wall[at])


def _runs(s: Symbols) -> Symbols:
    heads = np.flatnonzero(np.append(True, (s.name[1:] != s.name[:-1]) | s.wall[1:] | s.wall[:-1]))
    ends = np.append(heads[1:], len(s.name))
    count = (ends - heads).astype(np.uint64)
    found = s.take(heads)
    found.name = np.where(count > 1, mixed(found.name + count * np.uint64(0xD6E8FEB86659FD93)), found.name)
    # Where a run ends shows only from the symbols beside it.
    found.low, found.high = s.low[np.maximum(heads - 1, 0)], s.high[np.minimum(ends, len(s.name) - 1)]
    return found


def _pairs(s: Symbols, turn: int) -> Symbols:
    right = (mixed(s.name + np.uint64(turn)) & np.uint64(1)).astype(bool)
    joins = np.append(~right[:-1] & right[1:] & ~s.wall[:-1] & ~s.wall[1:], False)
    joined = np.append(False, joins[:-1])
    n = np.arange(len(s.name))
    # A symbol of the left half stays single only because of the next one, others because of the last.
    low = np.where(right, s.low[np.maximum(n - 1, 0)], s.low)
    high = np.where(right, s.high, s.high[np.minimum(n + 1, len(n) - 1)])
    after = np.append(s.name[1:], np.uint64(0))
    name = np.where(joins, mixed(s.name * np.uint64(0x9E3779B97F4A7C15) + mixed(after)), s.name)
    return Symbols(name, low, high, s.wall).take(~joined)


def recompress(words: np.ndarray, wall: np.ndarray, rounds: int) -> Symbols:
    """Symbols of ``words`` (64-bit names) after some rounds; walls stand between texts and at both ends."""
    at = np.arange(len(words))
    symbols = Symbols(words, at, at + 1, wall)
    for turn in range(rounds):
        symbols = _pairs(_runs(symbols), turn)
    return symbols
