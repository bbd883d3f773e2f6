"""Corpus-wide counts for the hashed keys of each block of documents.

A corpus has far more distinct words, pairs or shingles than a machine can
hold. So each block sends its distinct keys, sorted, to the shards of the key
space; a shard adds up what all blocks sent and returns the sums in the order
of each request. Every block learns the totals of exactly the keys it holds,
and a key that is in every document costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text per block; bounds the memory of a task.
BLOCK_BYTES = 8_000_000
#: Stands for a sum that needs more than 32 bits.
_WIDE = 2**32 - 1
#: Requests of blocks, and answers to them.
COUNTS = "block long, shard int, kind int, keys binary, counts binary"


def block_count(docs: DataFrame, text_column: str, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks, and shards, the texts need."""
    size = docs.agg(F.sum(F.octet_length(text_column)).alias("n")).first()["n"] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // block_bytes + 1)


def block_of(id_column: str, text_column: str, blocks: int) -> Column:
    """The block of a document, the same in every evaluation."""
    return F.pmod(F.xxhash64(F.col(id_column), F.octet_length(text_column)), F.lit(blocks))


def table(rows: list[tuple], schema: str) -> pa.Table:
    """Rows as an Arrow table with a schema given as for Spark."""
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.table({name: pa.array(column, types[kind]) for (name, kind), column in zip(fields, columns, strict=True)})


def packed(keys: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each key."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    """The keys that :func:`packed` wrote."""
    keys = np.zeros((len(data) // width, 8), np.uint8)
    keys[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return keys.view("<u8").ravel()


def shard_slices(keys: np.ndarray, shards: int, width: int = 8) -> Iterator[tuple[int, slice]]:
    """Where the keys of each shard lie in sorted keys; shards are equal ranges of keys."""
    shard = ((keys >> np.uint64(8 * width - 32)) * np.uint64(shards)) >> np.uint64(32)
    bounds = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
    for own in np.flatnonzero(np.diff(bounds)).tolist():
        yield own, slice(bounds[own], bounds[own + 1])


def requests(block: int, keys: np.ndarray, weights: np.ndarray, kind: int, shards: int, width: int = 8) -> Iterator[tuple]:
    """Distinct keys below ``256**width`` with their summed weights, one row per shard."""
    distinct, places = np.unique(keys, return_inverse=True)
    sums = np.bincount(places, weights, len(distinct)).astype("<u4")
    for own, part in shard_slices(distinct, shards, width):
        yield block, own, kind, packed(distinct[part], width), sums[part].tobytes()


def merged(requested: pa.Table, widths: Sequence[int] = (8,)) -> Iterator[tuple[int, list[int], list[np.ndarray], np.ndarray, np.ndarray]]:
    """Per kind in a shard: blocks, the keys of each, all distinct keys and their sums."""
    rows = requested.to_pydict()
    for kind in sorted(set(rows["kind"])):
        own = [i for i, k in enumerate(rows["kind"]) if k == kind]
        keys = [unpacked(rows["keys"][i], widths[kind]) for i in own]
        together = np.concatenate(keys)
        order = np.argsort(together)
        together = together[order]
        counts = np.concatenate([np.frombuffer(rows["counts"][i], "<u4") for i in own])[order]
        first = np.flatnonzero(np.append(True, together[1:] != together[:-1]))
        yield kind, [rows["block"][i] for i in own], keys, together[first], np.add.reduceat(counts.astype(np.int64), first)


def replies(requested: pa.Table, widths: Sequence[int]) -> pa.Table:
    """A shard's answers: ``counts`` holds the sums for a request's keys in their order.

    Sums take 32 bits; those that need more are marked there and follow each
    other in ``keys`` with 64 bits. ``widths`` gives the bytes per key of each kind.
    """
    shard, rows = requested.column("shard")[0].as_py(), []
    for kind, blocks, keys, distinct, sums in merged(requested, widths):
        for block, own in zip(blocks, keys, strict=True):
            told = sums[np.searchsorted(distinct, own)]
            wide = told[told >= _WIDE].astype("<i8").tobytes()
            rows.append((block, shard, kind, wide, np.minimum(told, _WIDE).astype("<u4").tobytes()))
    return table(rows, COUNTS)


def answers(asked: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Answer the requests of all blocks, each shard as in :func:`replies`."""
    return asked.groupBy("shard").applyInArrow(lambda requested: replies(requested, widths), COUNTS)


def answered(replies: pa.Table, keys: np.ndarray, kind: int) -> np.ndarray:
    """The corpus-wide sum for each of a block's keys, repeated keys included."""
    rows, parts = replies.sort_by("shard").to_pydict(), [np.zeros(0, np.int64)]
    for wide, told, own in zip(rows["keys"], rows["counts"], rows["kind"], strict=True):
        if own == kind:
            sums = np.frombuffer(told, "<u4").astype(np.int64)
            sums[sums == _WIDE] = np.frombuffer(wide, "<i8")
            parts.append(sums)
    _, places = np.unique(keys, return_inverse=True)
    return np.concatenate(parts)[places]
