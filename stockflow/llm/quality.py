"""Document quality by logistic regression over hashed word n-grams.

Words and runs of punctuation, alone and in pairs, are hashed into a weight
vector. Training follows the regularised leader (per-coordinate FTRL-proximal)
on shards of labelled documents whose weights are then averaged; a score is a
sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm import text as tx

BITS = 18
#: Labelled documents used for training, over all shards. The weights settle
#: long before, so more documents would only cost time.
TRAINING_ROWS = 32_000
SHARDS = 8
#: A word followed by itself is the same pair whatever the word.
_AGAIN = np.uint64(0xA0761D6478BD642F)


def _features(chunk: tx.TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of a chunk, and where each document's begin."""
    words = tx.words(chunk, tx.PUNCTUATED, fold_case=False)
    document = np.repeat(np.arange(chunk.size), words.counts)
    follows = document[1:] == document[:-1]
    pairs = tx.mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])
    pairs[words.hashes[1:] == words.hashes[:-1]] = _AGAIN
    pairs = pairs[follows]
    slots = np.concatenate([words.hashes, pairs]) >> np.uint64(64 - BITS)
    document = np.concatenate([document, document[1:][follows]])
    order = np.argsort(document, kind="stable")
    return slots[order].astype(np.int64), np.searchsorted(document[order], np.arange(chunk.size + 1))


def _train(texts: pa.Array, labels: np.ndarray, alpha=0.5, beta=1.0, l1=0.001, l2=0.01, epochs=2) -> np.ndarray:
    """FTRL-proximal weights; the last one is the intercept."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) > l1, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for _ in range(epochs):
        for chunk in tx.chunks(texts):
            slots, begins = _features(chunk)
            for row in range(chunk.size):
                own = slots[begins[row] : begins[row + 1]]
                at, counts = np.unique(own, return_counts=True)
                at, x = np.append(at, 1 << BITS), np.append(counts / np.sqrt(max(len(own), 1)), 1.0)
                w = weights(at)
                g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[chunk.first + row]) * x
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
                n[at] += g * g
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, label: str, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """Fit weights that predict the 0/1 column ``label`` of ``labels``.

    Uses at most ``TRAINING_ROWS`` labelled documents, chosen by a hash of
    their id. Null labels, null ids and documents whose repeated labels
    disagree are not used. Without labelled documents all weights are 0, so
    every score is 0.5.
    """
    chosen = (
        labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.min(label).alias("y"), F.max(label).alias("most"))
        .where("y = most")
        .orderBy(F.xxhash64("id"), "id")
        .select("id", F.col("y").cast("double").alias("y"))
        .limit(TRAINING_ROWS)
    )
    rows = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .join(F.broadcast(chosen), "id")  # at most TRAINING_ROWS rows of two numbers
        .select("text", "y", (F.abs(F.xxhash64("id", F.lit(1))) % SHARDS).alias("shard"))
    )

    def fit(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        w = _train(table.column("text").chunk(0), table.column("y").to_numpy())
        return pa.table({"n": [table.num_rows], "weights": [w.astype("<f4").tobytes()]})

    shards = rows.groupBy("shard").applyInArrow(fit, "n long, weights binary").collect()
    if not shards:
        return np.zeros((1 << BITS) + 1, np.float32)
    return np.average([np.frombuffer(s["weights"], "<f4") for s in shards], axis=0, weights=[s["n"] for s in shards])


def with_score(
    docs: DataFrame, weights: np.ndarray, keep: list[str] | None = None, text_column: str = "text", result: str = "quality_score"
) -> DataFrame:
    """Add ``result``, the probability (0 to 1) of label 1, to the columns ``keep``.

    A column of that name is replaced. Null and empty texts have no words, so
    their score is the model's intercept.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != result]
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))  # 1 MB at any size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            logits = [np.zeros(0)]
            for chunk in tx.chunks(batch.column(text_column)):
                slots, begins = _features(chunk)
                sums = np.append(0.0, np.cumsum(w[slots], dtype=np.float64))
                sizes = np.maximum(np.diff(begins), 1)
                logits.append((sums[begins[1:]] - sums[begins[:-1]]) / np.sqrt(sizes) + w[-1])
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate(logits), -35, 35)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(scores)], [*keep, result])

    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(result, T.DoubleType())])
    read = keep if text_column in keep else [*keep, text_column]
    return docs.select(*read).mapInArrow(score, schema)
