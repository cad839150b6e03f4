"""Token ids of whole texts with a public tokenizer file, word by word from a cache."""

from __future__ import annotations

import hashlib
import os
import re
import sys
import types
from array import array

import numpy as np

# Letters that neither composition nor lower-casing joins to a character after them.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁ"
# Words, numbers and punctuation, each with a space before it. The supported tokenizers never
# join characters across the start of such a piece, so a text's ids are its pieces' ids. An
# apostrophe can belong to either side, and other characters can combine with the one before
# them: with one of those next, a piece reaches to the next white space.
def _pieces(letters: str) -> re.Pattern:
    return re.compile(
        rf" ?(?:[{letters}]++|[0-9]++|[!-&(-/:-@\[-`{{-~]++)(?![^ \n!-&(-~{letters}])"
        r"| ?[^ \n]+|[ \n]+(?![^ \n])|[ \n]"
    )


PIECE = _pieces(LETTERS)
ASCII_PIECE = _pieces("A-Za-z")  # gives ASCII texts the same pieces, in less time
# Other white space can merge with a neighbouring space; such texts are encoded whole.
OTHER_SPACE = re.compile(
    r"[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering words it has seen."""

    def __init__(self, definition: str, cache_words: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # Pieces would cut added tokens apart, so texts that hold one are encoded whole.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Words put in a row must not make up an added token.
        self.joins = not any(a.replace(" ", "").isalnum() for a in self.added)
        self.cache_words = cache_words
        self.known: dict[str, bytes] = {}
        self.again: set[str] = set()  # of the known words, those seen in more than one call

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; null and empty texts have none."""
        pieces = [
            [] if not t
            else [t] if OTHER_SPACE.search(t) or any(a in t for a in self.added)
            else (ASCII_PIECE if t.isascii() else PIECE).findall(t)
            for t in texts
        ]
        if len(self.known) > self.cache_words:
            # Words that came again are likely to come once more; most others never do.
            lasting = self.again if len(self.again) <= self.cache_words // 2 else ()
            self.known, self.again = {p: self.known[p] for p in lasting}, set()
        known = self.known
        seen = set().union(*pieces)
        new = list(seen.difference(known))
        self.again |= seen.difference(new)
        self._learn(new)
        out = [b"".join(map(known.__getitem__, ps)) for ps in pieces]
        for p in new:
            if len(p) > 100:  # whole texts and the like won't come again
                del known[p]
        return out

    def _learn(self, new: list[str]) -> None:
        """Encode ``new`` pieces. Plain words go through the tokenizer's steps in a row, without
        the record of positions and texts that it makes of every other piece."""
        words, others = [], []
        for p in new:
            (words if self.joins and p[0] == " " and p[1:].isalpha() else others).append(p)
        normalizer, tokenize = self.tokenizer.normalizer, self.tokenizer.model.tokenize
        for at in range(0, len(words), 500):
            part = words[at : at + 500]
            text = "".join(part)
            cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)
            if len(cut) == len(part):  # each word is one unit, as none gives less than that
                self.known.update((p, array("I", [t.id for t in tokenize(c)]).tobytes()) for p, (c, _) in zip(part, cut))
            else:  # the tokenizer takes some word apart
                others += part
        for at in range(0, len(others), 10_000):
            part = others[at : at + 10_000]
            for p, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[p] = np.array(e.ids, "<u4").tobytes()


def load_definition(path: str) -> str:
    """Read a tokenizer file on the driver; tasks get its content, not its path."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def worker_encoder(definition: str) -> Encoder:
    """The encoder of this Python worker. Workers serve many tasks, so it is kept between
    them, in a module of its own: functions shipped with a task get fresh globals."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    kept = sys.modules.setdefault("lodestone_worker_state", types.ModuleType("lodestone_worker_state"))
    key = hashlib.sha256(definition.encode()).hexdigest()
    if getattr(kept, "key", None) != key:
        kept.key, kept.encoder = key, Encoder(definition)
    return kept.encoder
