"""Removal of repeated word windows against a plain version."""

from __future__ import annotations

import re

import numpy as np
import pytest
from corpus import SCHEMA, documents, texts
from pyspark.sql import functions as F

from stockflow.llm import queries, repeated_phrases

DOCS = texts(seed=8, n=40)


def plain(rows: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, int, str]]:
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        removed = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                removed |= set(range(i, i + length))
            seen.add(window)
        found[doc_id] = len(words), len(removed), " ".join(w for i, w in enumerate(words) if i not in removed)
    return found


@pytest.mark.parametrize(("length", "frequent"), [(20, 10_000), (20, 2), (5, 1)])
def test_equals_plain_version(spark, length, frequent):
    found = repeated_phrases.remove_repeated_phrases(documents(spark, DOCS), length, frequent=frequent).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == plain(list(enumerate(DOCS)), length)
    assert any(r["n_removed"] for r in found) and len(found) == len(DOCS)


def test_odd_rows(spark):
    line = " ".join(f"w{i}" for i in range(25))
    rows = [(None, line), (7, line), (7, line), (3, f"{line}\x0b{line}"), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "s", "en", "x", 1, "y") for i, t in rows], SCHEMA)
    found = sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], r["text"]) for r in repeated_phrases.remove_repeated_phrases(docs).collect())
    expected = [("3", 50, 25, line), ("4", 0, 0, ""), ("5", 0, 0, ""), ("7", 25, 25, ""), ("7", 25, 25, ""), ("None", 25, 25, "")]
    assert found == expected
    assert repeated_phrases.remove_repeated_phrases(docs.limit(0)).collect() == []


def test_subtree_nodes_are_repeated_windows():
    rng = np.random.default_rng(2)
    words, sizes = rng.integers(0, 2, 300), np.array([100, 1, 199])
    left = np.concatenate([np.arange(n, 0, -1) for n in sizes])
    for length in (1, 2, 3, 7, 12):
        seen, expected = set(), []
        for i in range(len(words)):
            window = tuple(words[i : i + length]) if left[i] >= length else None
            expected.append(window is not None and window in seen)
            seen.add(window)
        assert repeated_phrases.repeated_suffixes(words, left, length).tolist() == expected


def test_query_columns(spark, small_dir):
    found = {r["doc_id"]: r for r in queries.repeated_phrases(spark, small_dir).collect()}
    rows = [tuple(r) for r in queries.read_table(spark, small_dir, "documents").select("doc_id", "text").collect()]
    digest = spark.createDataFrame([(i, n, m, t) for i, (n, m, t) in plain(rows, 20).items()], "doc_id long, n long, m long, t string")
    for r in digest.select("doc_id", "n", "m", F.sha2("t", 256)).collect():
        assert tuple(found[r["doc_id"]]) == tuple(r)
    assert len(found) == len(rows)
