"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, lang string, quality_score string, mixing int, spans string"


def texts(seed: int = 3, n: int = 60) -> list[str | None]:
    """Random texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=45))
    found: list[str | None] = [None, "", " \t\n", "one", "One  two", "one two", "Été \x1c.", "aa" * 300, " ".join(["x"] * 500)]
    for _ in range(n):
        own = rng.choices(words, k=rng.choice([3, 30, 120, 200]))
        if rng.random() < 0.3:
            own[len(own) // 2 : len(own) // 2] = [passage]
        found.append(rng.choice([" ", " ", "\n", "  "]).join(own))
        for _ in range(rng.choice([0, 0, 1, 4])):  # near copies: one or several words differ
            near = list(own)
            for _ in range(rng.choice([0, 1, 3, 9])):
                near[rng.randrange(len(near))] = rng.choice(words)
            found.append(" ".join(near))
    found.append(" ".join(rng.choices(words, k=60_000)))
    rng.shuffle(found)
    return found


def documents(spark, rows: list[str | None] | None = None):
    """The texts as documents; some columns have the names of results."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "s" if i % 3 else None, "en", "x", 1, "y") for i, t in enumerate(rows)], SCHEMA).repartition(4)
