"""Token ids of a corpus in packed binary files.

Documents are ordered by id, tokenized in parallel and written as pages: each
page packs the ids of consecutive documents with :mod:`stockflow.llm.simple8b`.
A page also holds its place in its part, so a document's position in the whole
token stream follows from one small table of part totals.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm import simple8b

#: Ids after which a page ends with the current document.
PAGE_IDS = 1 << 17
PAGES = (
    "part long, first long, n_ids long, doc_ids array<{id}>, lengths array<long>, words binary, blocks binary, escaped binary"
)
#: Text that is encoded and cached at once, in bytes.
CHUNK_BYTES = 1 << 21
_SPACE = "\u0120"  # how byte-level vocabularies write a space
_LETTERS, _SIGNS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", r"!-&(-/:;=>?@\[-`{-~"
# Pieces of letters, digits, signs and single line breaks. Apostrophes (contractions) and "<" (special tokens) are left out.
_PLAIN = re.compile(f"[{_LETTERS}{_SIGNS}0-9]+(?:\n[{_LETTERS}{_SIGNS}0-9]+)*")
_RUNS = re.compile(f"[{_LETTERS}]+|[0-9]+|[{_SIGNS}]+|\n")
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: Byte-level vocabularies write other bytes as the characters from 256 on.
_AS_WRITTEN = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _PRINTED))}


class PieceEncoder:
    """Encodes texts, keeping the ids of pieces seen before.

    A text is cut before single spaces. The tokenizer never joins a space with
    the word before it, so pieces that start at a space after a non-space
    encode as they do in the whole text. Pieces are kept without that space.
    Beyond ``limit`` pieces only the half that most texts had lately is kept.
    """

    def __init__(self, path: str, end_id: int, limit: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self.codes: dict = {None: 0}  # None ends a document
        self.ids = np.array([end_id], np.uint32)
        self.starts, self.sizes, self.uses = np.array([0]), np.array([1]), np.array([0])

    def _forget(self) -> None:
        """Drop the pieces that were used in the fewest calls since the last time."""
        self.uses[0] = self.uses.max() + 1
        half = min(self.limit, len(self.codes)) // 2
        bar = np.partition(self.uses, -half)[-half]
        kept = np.flatnonzero(self.uses > bar)
        keys = list(self.codes)
        self.codes = {keys[i]: code for code, i in enumerate(kept.tolist())}
        self.ids, ends = self._ids_of(kept)
        self.sizes = self.sizes[kept]
        self.starts, self.uses = ends - self.sizes, np.zeros(len(kept), np.int64)

    def _add(self, keys: list, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.codes.update(zip(keys, range(len(self.codes), len(self.codes) + len(keys)), strict=True))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes, self.ids = np.append(self.sizes, sizes), np.append(self.ids, ids)
        self.uses = np.append(self.uses, np.zeros(len(keys), np.int64))

    def _ids_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of coded pieces in a row, and where each piece ends."""
        sizes = self.sizes[codes]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[codes] - ends + sizes, sizes) + np.arange(sizes.sum())], ends

    def _learn(self, keys: list) -> None:
        """Encode pieces: str keys follow a space, bytes keys do not.

        Runs of letters, digits or signs are merged on their own, so plain
        pieces are put together from runs, which repeat more often.
        """
        runs, mixed, parts, counts, other = [], [], [], [], []  # flat lists: one per key would keep the garbage collector busy
        for key in keys:
            text = key if isinstance(key, str) else key.decode()
            if text.isascii() and text.isalpha():
                runs.append(key)
            elif _PLAIN.fullmatch(text):
                first, *more = _RUNS.findall(text)
                parts.append(first if isinstance(key, str) else first.encode())
                if more:
                    parts += map(str.encode, more)
                    mixed.append(key)
                    counts.append(1 + len(more))
                else:
                    runs.append(parts.pop())
            else:
                other.append(key)
        runs = list({*runs, *parts}.difference(self.codes))
        merge, merged, sizes = self.tokenizer.model.tokenize, [], []
        for run in runs:
            if isinstance(run, str):
                tokens = merge(_SPACE + (run if run.isascii() else run.encode().decode("latin-1").translate(_AS_WRITTEN)))
            else:
                tokens = merge(run.decode("latin-1").translate(_AS_WRITTEN))
            merged += [t.id for t in tokens]
            sizes.append(len(tokens))
        self._add(runs, np.array(merged, np.uint32), np.array(sizes, np.int64))
        if mixed:
            ids, ends = self._ids_of(np.fromiter(map(self.codes.__getitem__, parts), np.int64, len(parts)))
            self._add(mixed, ids, np.diff(ends[np.cumsum(counts) - 1], prepend=0))
        texts = [f" {k}" if isinstance(k, str) else k.decode() for k in other]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if found:
            self._add(other, np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text ended by the end id, and ids per text. Null counts as empty."""
        if len(self.codes) > self.limit or len(self.ids) > 8 * self.limit:
            self._forget()
        split = pc.split_pattern(pc.fill_null(texts, ""), " ")
        firsts = np.asarray(split.offsets)[:-1].astype(np.int64)
        coded = split.flatten().dictionary_encode()
        pieces, places = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), np.asarray(coded.indices)
        # A space after a space or another blank belongs to the piece before it.
        blank = np.fromiter((not p or p[-1].isspace() for p in pieces), bool, len(pieces))
        begins = np.append(True, ~blank[places[:-1]]) if len(places) else np.zeros(0, bool)
        begins[firsts] = True
        begins = np.flatnonzero(begins)
        ends = np.append(begins[1:], len(places))
        leading = np.isin(begins, firsts)
        special = np.flatnonzero(leading | (ends - begins > 1))
        joined = [" ".join([pieces[p] for p in places[b:e]]) for b, e in zip(begins[special], ends[special], strict=True)]
        joined = [k.encode() if first else k for k, first in zip(joined, leading[special], strict=True)]
        usual = np.ones(len(begins), bool)
        usual[special] = False
        used = np.zeros(len(pieces), bool)
        used[places[begins[usual]]] = True
        single = [pieces[i] for i in np.flatnonzero(used)]
        if new := list({*single, *joined}.difference(self.codes)):
            self._learn(new)
        known = np.zeros(len(pieces), np.int64)
        known[used] = np.fromiter(map(self.codes.__getitem__, single), np.int64, len(single))
        codes = known[places[begins]]
        codes[special] = np.fromiter(map(self.codes.__getitem__, joined), np.int64, len(joined))
        used = np.zeros(len(self.codes), bool)
        used[codes] = True
        self.uses += used
        stops = np.append(np.flatnonzero(leading)[1:], len(codes))[: len(texts)]
        ids, ends = self._ids_of(np.insert(codes, stops, 0))
        return ids, np.diff(ends[stops + np.arange(len(stops))], prepend=0)


def chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch after every ``CHUNK_BYTES`` of text; longer texts stand alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


@lru_cache(maxsize=1)
def _encoder(path: str, end_id: int) -> PieceEncoder:
    return PieceEncoder(path, end_id)


def _page(part: int, first: int, doc_ids: list, lengths: list[int], ids: np.ndarray, kind: pa.DataType) -> pa.RecordBatch:
    packed = simple8b.encode(ids)
    values = [part, first, len(ids), doc_ids, lengths]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(kind), pa.list_(pa.int64())]
    values += [packed.words.astype("<u8").tobytes(), packed.blocks.astype("<u8").tobytes(), packed.escaped.astype("<u8").tobytes()]
    names = ["part", "first", "n_ids", "doc_ids", "lengths", "words", "blocks", "escaped"]
    arrays = [pa.array([v], t) for v, t in zip(values, [*types, *[pa.binary()] * 3], strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Tokenize documents and write their ids to new files under ``path``.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library that
    every executor can open. Documents are written in ascending id order, null
    ids first, each followed by ``end_id``; a null text counts as empty and
    repeated ids are written once per row. An empty table gives no pages.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = _encoder(tokenizer, end_id), TaskContext.get().partitionId(), 0
        doc_ids, lengths, held, kind = [], [], [], None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for own in chunks(batch):
                ids, sizes = encoder.encode(own.column("text"))
                doc_ids += own.column("doc_id").to_pylist()
                lengths += sizes.tolist()
                held.append(ids)
                if sum(map(len, held)) >= PAGE_IDS:
                    ids = np.concatenate(held)
                    yield _page(part, written, doc_ids, lengths, ids, kind)
                    written += len(ids)
                    doc_ids, lengths, held = [], [], []
        if doc_ids:
            yield _page(part, written, doc_ids, lengths, np.concatenate(held), kind)
        pa.default_memory_pool().release_unused()  # the worker lives on

    ordered = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = ordered.schema["doc_id"].dataType.simpleString()
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, PAGES.format(id=kind)).write.parquet(path)


def page_ids(page: dict) -> np.ndarray:
    """The token ids of one page, given as a mapping of its columns."""
    words, blocks, escaped = (np.frombuffer(page[c], "<u8") for c in ("words", "blocks", "escaped"))
    return simple8b.decode(simple8b.Packed(page["n_ids"], words, blocks.astype(np.int64), escaped)).astype("<u4")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages under ``path`` with ``start``, the number of ids before each page."""
    pages = spark.read.parquet(path)
    totals = pages.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    # One row for each written part: few enough for a single ordered pass.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))
    return pages.join(F.broadcast(bases), "part").withColumn("start", F.col("part_start") + F.col("first"))


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: where each document starts, its length and checksum.

    Returns ``doc_id``, ``start`` (ids before the document), ``n_tokens``
    (with the end id) and ``ids_crc32`` of its ids as little-endian 32-bit
    integers.
    """
    pages = read_pages(spark, path)
    kind = pages.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                data, lengths = page_ids(page).tobytes(), np.array(page["lengths"])
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), page["lengths"], strict=True)]
                columns = [
                    pa.array(page["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                    pa.array(page["start"] + ends - lengths, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(sums, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return pages.mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
