"""Small made-up documents with the rows that tend to break operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, id long, keys string, part string"


def odd_documents(spark, seed: int = 1, n: int = 40):
    """Random texts of few words, with copies, near copies, nulls, blanks and a long text.

    The extra columns carry names that operators use inside.
    """
    draw = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in "kaz mir tol ven Éra sud".split() for b in "en or ith us al".split()]
    texts: list[str | None] = []
    for _ in range(n):
        lines = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 18))) for _ in range(draw.randint(1, 5))]
        if texts and draw.random() < 0.5:
            earlier = draw.choice([t for t in texts if t])
            words = earlier.split(" ")
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
            lines.insert(draw.randint(0, len(lines)), " ".join(words))
        texts.append("\n".join(lines))
    texts += [None, "", " \n\t ", texts[0], texts[0].upper(), None, "é" * 60, " ".join(draw.choices(vocabulary, k=30_000))]
    rows = [(i, t, None if i % 7 == 0 else "xx", i, "k", None) for i, t in enumerate(texts)]
    rows += [rows[3]]  # a whole row twice
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def folded(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})
