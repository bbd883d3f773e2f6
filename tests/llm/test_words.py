"""Word splitting and hashing."""

from __future__ import annotations

import re

import pyarrow as pa
from corpus import documents

from stockflow.llm import language_model, ngram_join
from stockflow.llm import text as tx


def regular_word(swap: bool = False) -> str:
    """1,024 letters in the pattern that cancels out in polynomials modulo powers of two."""
    return "".join("ab"[(i.bit_count() + swap) % 2] for i in range(1024))


def test_words_differ_in_hash_exactly_if_they_differ(monkeypatch):
    monkeypatch.setattr(tx, "_PIECE", 600)
    texts = ["", f"{regular_word()} {regular_word(True)}\tx {regular_word().upper()}", "y" * 5000, " ".join(f"w{i} W{i % 7}é" for i in range(900))]
    for fold in (False, True):
        chunks = list(tx.chunks(pa.array(texts)))
        found = [h for c in chunks for h in tx.words(c, fold_case=fold).hashes.tolist()]
        words = re.findall(r"[^\x20\x09-\x0D]+", " ".join(texts).lower() if fold else " ".join(texts))
        assert len(found) == len(words) and len(set(zip(found, words, strict=True))) == len(set(found)) == len(set(words))


def test_regular_words_are_neither_linked_nor_counted_together(spark):
    docs = documents(spark, [regular_word(), regular_word(True)])
    assert {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(docs).collect()} == {0: 0, 1: 1}
    scored = {r["doc_id"]: r["n_known"] for r in language_model.score_documents(docs, docs["doc_id"] == 0).collect()}
    assert scored == {0: 2, 1: 1}
