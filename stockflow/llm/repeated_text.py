"""Removal of long passages that occurred earlier in the corpus.

Every position of a text starts a suffix, and two passages are equal when
their suffixes agree for long enough. Suffixes are hashed from prefix
polynomial hashes, so comparing or sorting them costs the same at any length.
Sorting all of them would move many times the corpus; so suffixes are first
sorted at anchors, positions that any two equal passages share. Neighbouring
passages with one anchor form a stretch, and equal stretches settle all their
passages at once. Only where stretches with equal anchors differ, at the edges
of repeated text, are single passages sorted.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm import counts
from stockflow.llm import text as tx

#: Bytes that an anchor is chosen by.
ANCHOR = 32
#: Bytes of text per block: positions take more memory than words.
BLOCK_BYTES = 3_000_000
_WIDTH = 6
_ASKED = "block long, shard int, kind int, keys binary, contents binary, owners binary"
_TOLD = "block long, shard int, kind int, flags binary"
_STRETCHES, _PASSAGES = 0, 1
_EARLIER, _EDGE = 1, 2


@dataclass
class Block:
    """Documents of a block in id order, and the stretches of passages in them.

    A stretch is a run of ``sizes`` passages from position ``starts`` of
    document ``document``; ``anchors`` and ``contents`` are its hashes.
    """

    ids: np.ndarray
    chunks: list[tx.TextChunk]
    chunk: np.ndarray
    document: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray


def _stretches(chunk: tx.TextChunk, length: int) -> tuple[np.ndarray, ...]:
    """Document, first passage, passages, anchor hash and content hash of each stretch."""
    n = len(chunk.data) - length + 1
    ends = chunk.offsets[1:]
    lengths = np.maximum(np.diff(chunk.offsets) - length + 1, 0)
    if n <= 0 or not lengths.any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums, inverse = tx.prefix_hashes(chunk.data), tx.powers(len(chunk.data) + 1)[1]
    grams = tx.mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(sums) - ANCHOR])
    # The least hash in a passage, leftmost if repeated, marks its anchor.
    bits = np.uint64((1 << int(len(grams)).bit_length()) - 1)
    least, reach = (grams & ~bits) | np.arange(len(grams), dtype=np.uint64), 1
    while reach < length - ANCHOR + 1:
        step = min(reach, length - ANCHOR + 1 - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    anchor = (least & bits).astype(np.int64)
    inside = np.zeros(n + 1, np.int8)  # passages do not reach over the end of their document
    has = lengths > 0
    inside[chunk.offsets[:-1][has]] = 1
    inside[(ends - length + 1)[has]] -= 1
    inside = np.cumsum(inside[:n]).astype(bool)
    change = np.append(True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]))
    change[chunk.offsets[:-1][chunk.offsets[:-1] < n]] = True
    starts = np.flatnonzero(change)
    sizes = np.diff(np.append(starts, n))[inside[starts]]
    starts = starts[inside[starts]]
    contents = tx.mix((sums[starts + sizes + length - 1] - sums[starts]) * inverse[starts] + sizes.astype(np.uint64))
    return np.searchsorted(ends, starts, "right"), starts, sizes, grams[anchor[starts]], contents


def _block(table: pa.Table, length: int) -> Block:
    table = table.sort_by("doc_id").combine_chunks()
    ids = pc.fill_null(table.column("doc_id"), np.iinfo(np.int64).max).to_numpy()
    chunks = list(tx.chunks(table.column("text").chunk(0), 1 << 18)) if len(table) else []
    parts = [_stretches(c, length) for c in chunks]
    columns = [np.concatenate(p) for p in zip(*parts, strict=True)]
    chunk = np.repeat(np.arange(len(chunks)), [len(p[0]) for p in parts])
    columns[0] += np.array([c.first for c in chunks])[chunk]
    return Block(ids, chunks, chunk, *columns)


def _firsts(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first of each group of equal keys, groups sorted, and each item's group."""
    order = np.lexsort(keys[::-1])
    fresh = np.append(True, np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0))[: len(order)]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(fresh) - 1
    return order[fresh], group


def _ask(block: int, kind: int, shards: int, keys: np.ndarray, contents: np.ndarray, owners: np.ndarray) -> pa.Table:
    """Sorted keys and the first document of each, one row per shard."""
    width = _WIDTH if kind == _STRETCHES else 8
    rows = [
        (block, shard, kind, counts.packed(keys[s], width), counts.packed(contents[s], _WIDTH), owners[s].astype("<i8").tobytes())
        for shard, s in counts.shard_slices(keys, shards, width)
    ]
    return counts.table(rows, _ASKED)


def _tell(asked: pa.Table) -> pa.Table:
    """For each key of a request: is it in an earlier document, and do stretches of its anchor differ?"""
    rows, kind = asked.to_pydict(), asked.column("kind")[0].as_py()
    width = _WIDTH if kind == _STRETCHES else 8
    keys = [counts.unpacked(k, width) for k in rows["keys"]]
    contents = np.concatenate([counts.unpacked(c, _WIDTH) for c in rows["contents"]])
    owners = np.concatenate([np.frombuffer(o, "<i8") for o in rows["owners"]])
    together = np.concatenate(keys)
    order = np.lexsort((owners, contents, together))
    k, c, o = together[order], contents[order], owners[order]
    fresh = np.append(True, (k[1:] != k[:-1]) | (c[1:] != c[:-1]))
    flags = np.zeros(len(k), np.uint8)
    flags[order] = (o > o[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]) * _EARLIER
    if kind == _STRETCHES:
        begins = np.flatnonzero(np.append(True, k[1:] != k[:-1]))
        several = np.add.reduceat(fresh.astype(np.int64), begins) > 1
        flags[order] |= np.repeat(several, np.diff(np.append(begins, len(k)))).astype(np.uint8) * np.uint8(_EDGE)
    ends = np.cumsum([len(x) for x in keys])
    parts = [flags[e - len(x) : e].tobytes() for e, x in zip(ends, keys, strict=True)]
    return counts.table(list(zip(rows["block"], rows["shard"], rows["kind"], parts, strict=True)), _TOLD)


def _flags(told: pa.Table, kind: int) -> np.ndarray:
    rows = told.sort_by("shard").to_pydict()
    parts = [np.frombuffer(f, np.uint8) for f, k in zip(rows["flags"], rows["kind"], strict=True) if k == kind]
    return np.concatenate([np.zeros(0, np.uint8), *parts])


def _ask_stretches(table: pa.Table, length: int, shards: int) -> pa.Table:
    b = _block(table, length)
    keys, contents = b.anchors >> np.uint64(64 - 8 * _WIDTH), b.contents >> np.uint64(64 - 8 * _WIDTH)
    first, _ = _firsts(keys, contents)
    return _ask(table.column("block")[0].as_py(), _STRETCHES, shards, keys[first], contents[first], b.ids[b.document[first]])


def _settle(b: Block, told: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which stretches are repeated whole; stretch, position and hash of passages still open."""
    first, group = _firsts(b.anchors >> np.uint64(64 - 8 * _WIDTH), b.contents >> np.uint64(64 - 8 * _WIDTH))
    flags = _flags(told, _STRETCHES)
    repeated = np.ones(len(group), bool)
    repeated[first] = flags & _EARLIER > 0
    edge = np.flatnonzero(~repeated & (flags[group] & _EDGE > 0))
    stretch = np.repeat(edge, b.sizes[edge])
    at = b.starts[stretch] + np.arange(len(stretch)) - np.repeat(np.cumsum(b.sizes[edge]) - b.sizes[edge], b.sizes[edge])
    hashes = np.zeros(len(at), np.uint64)
    for number in np.unique(b.chunk[edge]).tolist():
        own = b.chunk[stretch] == number
        data = b.chunks[number].data
        sums, inverse = tx.prefix_hashes(data), tx.powers(len(data) + 1)[1]
        hashes[own] = tx.mix((sums[at[own] + length] - sums[at[own]]) * inverse[at[own]])
    return repeated, stretch, at, hashes


def _ask_passages(table: pa.Table, told: pa.Table, length: int, shards: int) -> pa.Table:
    b = _block(table, length)
    _, stretch, _, hashes = _settle(b, told, length)
    first, _ = _firsts(hashes)
    owners = b.ids[b.document[stretch[first]]]
    return _ask(table.column("block")[0].as_py(), _PASSAGES, shards, hashes[first], np.zeros(len(first), np.uint64), owners)


def _remove(table: pa.Table, told: pa.Table, length: int) -> pa.Table:
    b = _block(table, length)
    repeated, stretch, at, hashes = _settle(b, told, length)
    first, _ = _firsts(hashes)
    again = np.ones(len(at), bool)
    again[first] = _flags(told, _PASSAGES) & _EARLIER > 0
    rows = []
    for number, chunk in enumerate(b.chunks):
        own = repeated & (b.chunk == number)
        single = at[again & (b.chunk[stretch] == number)]
        change = np.zeros(len(chunk.data) + 1, np.int64)
        np.add.at(change, np.concatenate([b.starts[own], single]), 1)
        np.add.at(change, np.concatenate([b.starts[own] + b.sizes[own] - 1, single]) + length, -1)
        removed = np.cumsum(change[:-1]) > 0
        kept = chunk.data[~removed].tobytes()
        totals = np.append(0, np.cumsum(removed))
        begins = removed & ~np.append(False, removed[:-1])
        begins[chunk.offsets[:-1][chunk.offsets[:-1] < len(removed)]] |= removed[chunk.offsets[:-1][chunk.offsets[:-1] < len(removed)]]
        spans = np.flatnonzero(begins)
        # A span ends before the next kept byte or with its document.
        stops = np.flatnonzero(removed & np.append(~removed[1:] | begins[1:], True)[: len(removed)]) + 1
        at_span = np.searchsorted(spans, chunk.offsets)
        for i, (s, e) in enumerate(zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist(), strict=True)):
            own_spans = slice(at_span[i], at_span[i + 1])
            text = kept[s - totals[s] : e - totals[e]]
            found = np.stack([spans[own_spans], stops[own_spans]], 1) - s
            rows.append((e - s, int(totals[e] - totals[s]), found.tolist(), hashlib.sha256(text).hexdigest()))
    names = ["n_bytes", "n_removed", "spans", "kept_sha256"]
    types = [pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.string()]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.table([table.sort_by("doc_id").column("doc_id"), *columns], names=["doc_id", *names])


def repeated_passages(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the bytes of each text that lie in a passage seen earlier.

    A passage is ``length`` bytes of UTF-8 within one document; it is repeated
    when the same bytes also start earlier, in a document with a smaller
    integer id or before it in its own, overlaps included. Returns one row per
    document: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (byte ranges to
    remove, end exclusive) and ``kept_sha256`` of the bytes that remain.

    Null and empty texts have no bytes. Rows with a null id come after all
    others. Of equal rows one counts as the earlier. An empty table gives no
    rows. Other columns are not read.
    """
    blocks = counts.block_count(docs, text_column, BLOCK_BYTES)
    blocked = docs.select(
        counts.block_of(id_column, text_column, blocks).alias("block"),
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).alias("text"),
    )
    by_block = blocked.groupBy("block")

    def ask_stretches(table: pa.Table) -> pa.Table:
        return _ask_stretches(table, length, blocks)

    def ask_passages(table: pa.Table, told: pa.Table) -> pa.Table:
        return _ask_passages(table, told, length, blocks)

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        return _remove(table, told, length)

    stretches = by_block.applyInArrow(ask_stretches, _ASKED).groupBy("shard").applyInArrow(_tell, _TOLD)
    asked = by_block.cogroup(stretches.groupBy("block")).applyInArrow(ask_passages, _ASKED)
    told = stretches.union(asked.groupBy("shard").applyInArrow(_tell, _TOLD))
    result = "doc_id long, n_bytes long, n_removed long, spans array<array<long>>, kept_sha256 string"
    return by_block.cogroup(told.groupBy("block")).applyInArrow(remove, result)
