"""Removal of long word sequences that occurred earlier in the corpus.

Equal windows of words are leaves below one deep node of the corpus's suffix
tree. The tree is never built whole: its suffixes are dealt out by a prefix, and
each group grows a subtree of its own. Suffixes start at anchors, word n-grams
that any two equal windows share, so an anchor that occurs once rules out all
windows around it and only text near repeated anchors moves. An anchor with too
many occurrences for one group is replaced by a longer prefix, the whole window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm import counts
from stockflow.llm import text as tx

#: Words of an anchor, if a window has as many.
ANCHOR_WORDS = 8
#: Occurrences of an anchor that one group takes; more are split by longer prefixes.
FREQUENT = 10_000
#: Bytes of an anchor's hash that it is counted by. Equal hashes only cost a look at the words.
_WIDTH = 6
_PIECES = "shard int, block long, piece long, doc_id long, text string"
_REPEATS = "block long, shard int, kind int, keys binary, counts binary, piece long, repeated binary"


@dataclass
class Block:
    """The words of some documents in id order, and the stretches of windows in them.

    A stretch is a run of ``sizes`` windows from word ``firsts`` on that share
    one anchor, whose hash is in ``anchors``.
    """

    ids: pa.Array
    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray


def _joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` words in a row."""
    n = max(0, len(hashes) - size + 1)
    result = np.zeros(n, np.uint64)
    for k in range(size):
        result = tx.mix(result * np.uint64(3) + hashes[k : k + n])
    return result


def _stretches(hashes: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, windows and anchor hash of each stretch."""
    n, reach, size = len(hashes) - length + 1, 1, min(ANCHOR_WORDS, length)
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = _joined(hashes, size)
    # The least hash in a window, leftmost if repeated, marks its anchor.
    places = np.uint64((1 << len(grams).bit_length()) - 1)
    least = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    while reach < length - size + 1:
        step = min(reach, length - size + 1 - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    anchor = (least & places).astype(np.int64)
    document = np.repeat(np.arange(len(sizes)), sizes)
    change = np.append(True, (anchor[1:] != anchor[:-1]) | (document[1:n] != document[: n - 1]))
    # Windows that reach over the end of their document end the stretch before them.
    inside = document[:n] == document[length - 1 :]
    change[1:] |= inside[1:] != inside[:-1]
    firsts = np.flatnonzero(change)
    lengths = np.diff(np.append(firsts, n))
    own = inside[firsts]
    return firsts[own], lengths[own], grams[anchor[firsts[own]]]


def _block(table: pa.Table, length: int) -> Block:
    # Rows that share an id are ordered by text, so every step numbers them alike.
    table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    parts, base = [], 0
    for chunk in (c for column in table.column("text").chunks for c in tx.chunks(column)):
        words = tx.words(chunk, fold_case=False)
        parts.append((chunk.data, words.hashes, words.starts + base, words.ends + base, words.counts))
        base += len(chunk.data)
    data, hashes, starts, ends, sizes = (np.concatenate(p) for p in zip(*parts, strict=True))
    return Block(table.column("doc_id").combine_chunks(), data, hashes, starts, ends, sizes, *_stretches(hashes, sizes, length))


def _pieces(b: Block, told: pa.Table, length: int, frequent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Text around repeated anchors: first window, windows, prefix hash, text, and the first piece with that text."""
    known = counts.answered(told.filter(pc.equal(told.column("kind"), 0)), b.anchors >> np.uint64(64 - 8 * _WIDTH), 0)
    few, many = (known > 1) & (known <= frequent), np.flatnonzero(known > frequent)
    sizes = b.sizes[many]
    single = np.repeat(b.firsts[many] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    firsts = np.concatenate([b.firsts[few], single])
    windows = np.concatenate([b.sizes[few], np.ones(len(single), np.int64)])
    longer = np.zeros(len(single), np.uint64)
    for k in range(length if len(single) else 0):
        longer = tx.mix(longer * np.uint64(3) + b.hashes[single + k])
    prefixes = np.concatenate([b.anchors[few], longer])
    order = np.argsort(firsts)
    firsts, windows, prefixes = firsts[order], windows[order], prefixes[order]
    data, begins, stops = b.data.tobytes(), b.starts[firsts].tolist(), b.ends[firsts + windows + length - 2].tolist()
    text = pa.array([data[s:e] for s, e in zip(begins, stops, strict=True)], pa.binary())
    codes = text.dictionary_encode().indices.to_numpy()
    _, first, group = np.unique(codes, return_index=True, return_inverse=True)
    return firsts, windows, prefixes, text, first[group]


def _send(table: pa.Table, told: pa.Table, length: int, frequent: int, shards: int) -> pa.Table:
    """The distinct pieces of a block, each for the group of its prefix."""
    b = _block(table, length)
    firsts, _, prefixes, text, first = _pieces(b, told, length, frequent)
    own = np.flatnonzero(first == np.arange(len(first)))
    document = np.searchsorted(np.cumsum(b.counts), firsts[own], "right")
    block = table.column("block")[0].as_py()
    return pa.table(
        {
            "shard": pa.array((tx.mix(prefixes[own]) % np.uint64(shards)).astype(np.int32)),
            "block": pa.array(np.full(len(own), block, np.int64)),
            "piece": pa.array(own.astype(np.int64)),
            "doc_id": b.ids.take(pa.array(document)),
            "text": text.take(pa.array(own)).cast(pa.string()),
        }
    )


def repeated_suffixes(words: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """Suffixes whose first ``length`` words also start at an earlier position.

    ``words`` holds word codes of texts one after another and ``left`` how many
    words each text still has from there on. The suffix tree grows from its
    root in steps that double its depth; a suffix alone in its node is a leaf
    and takes no further part. Deep nodes with several suffixes are repeats.
    """
    node, depth = words.astype(np.int64), 1
    while True:
        # Number the nodes of this depth; -1 marks leaves.
        open_ = np.flatnonzero(node >= 0)
        _, first, group, size = np.unique(node[open_], return_index=True, return_inverse=True, return_counts=True)
        node = np.full(len(words), -1)
        node[open_] = np.where(size[group] > 1, group, -1)
        if depth == length:
            break
        step = min(depth, length - depth)
        after = np.full(len(words), -1)
        after[: len(words) - step] = node[step:]
        grows = (node >= 0) & (after >= 0) & (left >= depth + step)
        node, depth = np.where(grows, node * (len(size) + 1) + after, -1), depth + step
    repeated = node >= 0
    repeated[open_[first]] = False
    return repeated


def _grow(pieces: pa.Table, length: int) -> pa.Table:
    """Grow the subtree of a group; returns for each piece which of its windows occurred earlier."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("block", "ascending"), ("piece", "ascending")])
    split = pc.ascii_split_whitespace(pieces.column("text").combine_chunks())
    split = split.combine_chunks() if isinstance(split, pa.ChunkedArray) else split
    ends = np.asarray(split.offsets)[1:].astype(np.int64)
    words = split.flatten().dictionary_encode().indices.to_numpy()
    sizes = np.diff(ends, prepend=0)
    repeated = repeated_suffixes(words, np.repeat(ends, sizes) - np.arange(len(words)), length)
    flags, found = repeated.astype(np.uint8).tobytes(), np.flatnonzero(np.add.reduceat(repeated, ends - sizes))
    own = pieces.select(["block", "piece"]).take(pa.array(found))
    spans = zip((ends - sizes)[found].tolist(), (ends - length + 1)[found].tolist(), strict=True)
    none = pa.nulls(len(found), pa.binary())
    kind = pa.array(np.ones(len(found), np.int32))
    columns = [own.column("block"), kind, kind, none, none, own.column("piece"), pa.array([flags[s:e] for s, e in spans], pa.binary())]
    return pa.table(columns, names=[f.split()[0] for f in _REPEATS.split(", ")])


def _kept_texts(b: Block, removed: np.ndarray) -> pa.Array:
    """The remaining words of each document, joined by one space."""
    kept = np.flatnonzero(~removed)
    ends = np.cumsum(b.counts)
    document = np.searchsorted(ends, kept, "right")
    last = np.append(document[1:] != document[:-1], True)[: len(kept)]
    change = np.zeros(len(b.data) + 2, np.int8)
    change[b.starts[kept]] += 1
    change[b.ends[kept] + ~last] -= 1  # with the blank that follows, except after the last word
    inside = np.cumsum(change[: len(b.data)], dtype=np.int8).astype(bool)
    text = np.where(tx.WHITE[b.data], np.uint8(32), b.data)[inside].tobytes()
    sizes = np.bincount(document, b.ends[kept] - b.starts[kept] + ~last, len(b.counts)).astype(np.int64)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(text)]).cast(pa.string())


def _remove(table: pa.Table, told: pa.Table, length: int, frequent: int) -> pa.Table:
    b = _block(table, length)
    firsts, windows, _, _, first = _pieces(b, told, length, frequent)
    again = np.zeros(len(b.hashes) + 1, np.int64)
    copies = first != np.arange(len(first))
    whole = np.repeat(firsts[copies], windows[copies]) + np.arange(windows[copies].sum())
    whole -= np.repeat(np.cumsum(windows[copies]) - windows[copies], windows[copies])
    told = told.filter(pc.equal(told.column("kind"), 1))
    flags = [np.flatnonzero(np.frombuffer(f, np.uint8)) for f in told.column("repeated").to_pylist()]
    single = np.repeat(firsts[told.column("piece").to_numpy()], [len(f) for f in flags]) + np.concatenate([np.zeros(0, np.int64), *flags])
    for at in (whole, single):
        np.add.at(again, at, 1)
        np.add.at(again, at + length, -1)
    removed = np.cumsum(again[:-1]) > 0
    before = np.append(0, np.cumsum(removed))
    ends = np.cumsum(b.counts)
    columns = [b.ids, pa.array(b.counts), pa.array(before[ends] - before[ends - b.counts]), _kept_texts(b, removed)]
    return pa.table(columns, names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_phrases(
    docs: DataFrame, length: int = 20, id_column: str = "doc_id", text_column: str = "text", frequent: int = FREQUENT
) -> DataFrame:
    """Remove the words of each text that lie in a window seen earlier.

    Words are runs without ASCII white space, compared as they are. A window is
    ``length`` consecutive words of one document; it is repeated when the same
    words also start earlier, in a document with a smaller integer id or before
    it in its own, overlaps included. Returns one row per document: ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the remaining words joined by one
    space.

    Anchors with more than ``frequent`` occurrences get a longer prefix, which
    changes where work is done but no result. Null and empty texts have no
    words. Rows with a null id come after all others; of rows that share an id any one may count as the earlier. An empty
    table gives no rows. Other columns are not read.
    """
    blocks = counts.block_count(docs, text_column)
    blocked = docs.select(
        counts.block_of(id_column, text_column, blocks).alias("block"),
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).alias("text"),
    )
    by_block = blocked.groupBy("block")

    def ask(table: pa.Table) -> pa.Table:
        keys = _block(table, length).anchors >> np.uint64(64 - 8 * _WIDTH)
        return counts.table(list(counts.requests(table.column("block")[0].as_py(), keys, np.ones(len(keys)), 0, blocks, _WIDTH)), counts.COUNTS)

    def send(table: pa.Table, told: pa.Table) -> pa.Table:
        return _send(table, told, length, frequent, blocks)

    def grow(pieces: pa.Table) -> pa.Table:
        return _grow(pieces, length)

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        return _remove(table, told, length, frequent)

    anchors = counts.answers(by_block.applyInArrow(ask, counts.COUNTS), [_WIDTH])
    pieces = by_block.cogroup(anchors.groupBy("block")).applyInArrow(send, _PIECES)
    repeats = pieces.groupBy("shard").applyInArrow(grow, _REPEATS)
    told = anchors.unionByName(repeats, allowMissingColumns=True).groupBy("block")
    return by_block.cogroup(told).applyInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
