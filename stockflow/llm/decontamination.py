"""Benchmark decontamination with one Aho-Corasick automaton.

Every word of the benchmark gets a character of its own, so a window of words
is a short string and a document, words outside the benchmark folded into one
character, is scanned once with one automaton step per word. Word positions
lead back to character offsets of the original text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stockflow.llm.folders import stored

WINDOW_WORDS = 13
#: Words of benchmark items held by one automaton; more items take more scans.
BLOCK_WORDS = 500_000

#: Lower-cases A-Z, keeps digits, a-z and bytes of non-ASCII characters, and
#: blanks the rest, so that splitting on white space yields the words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_OTHER = "\0"

OVERLAP = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("item_ids", T.ArrayType(T.StringType())),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    ]
)


def split_words(text: str | None) -> list[bytes]:
    """Normalised words of a text: ASCII letters lower-cased, other ASCII but digits dropped."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _character(index: int) -> str:
    code = index + 1
    return chr(code if code < 0xD800 else code + 0x800)  # surrogates are no characters


@lru_cache(maxsize=1)
def _automaton(key: str, items: Broadcast):
    """Word characters, the automaton, and its windows as (length, item ids)."""
    characters: dict[bytes, str] = {}
    windows: dict[str, set[str]] = {}
    for item_id, text in items.value:
        line = "".join([characters.setdefault(w, _character(len(characters))) for w in split_words(text)])
        for start in range(max(1, len(line) - WINDOW_WORDS + 1) if line else 0):
            ids = windows.setdefault(line[start : start + WINDOW_WORDS], set())
            if item_id is not None:
                ids.add(item_id)
    automaton = ahocorasick.Automaton()
    for number, window in enumerate(windows):
        automaton.add_word(window, number)
    automaton.make_automaton()
    return characters, automaton, [(len(w), ids) for w, ids in windows.items()]


def _spans(text: str, hit: bytearray) -> list[list[int]]:
    """Character ranges, end exclusive, of the runs of hit words."""
    runs = [m.span() for m in re.finditer(rb"\x01+", hit)]
    found, words, seen = [], _WORD.finditer(text), 0
    for first, last in runs:
        start = next(islice(words, first - seen, None))
        end = next(islice(words, last - first - 2, None)) if last - first > 1 else start
        found.append([start.start(), end.end()])
        seen = last
    return found


def _scan(text: str | None, earlier: dict | None, machine) -> dict:
    characters, automaton, windows = machine
    words = split_words(text)
    get = characters.get
    line = "".join([get(w, _OTHER) for w in words])
    hit, items = bytearray(), set()
    for end, number in automaton.iter(line) if len(automaton) else ():
        if not hit:
            hit = bytearray(len(words))
        length, ids = windows[number]
        hit[end - length + 1 : end + 1] = b"\1" * length
        items |= ids
    if earlier and earlier["n_hit"]:
        hit = hit or bytearray(len(words))
        for i, m in enumerate(_WORD.finditer(text)):
            hit[i] |= any(s <= m.start() < e for s, e in earlier["spans"])
        items.update(earlier["item_ids"])
    return {"n_words": len(words), "n_hit": hit.count(1), "item_ids": sorted(items), "spans": _spans(text, hit) if hit else []}


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[str | None, str]]]:
    """Benchmark items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    for item_id, text in benchmark.selectExpr(f"CAST(`{item_column}` AS STRING)", f"`{text_column}`").toLocalIterator():
        block.append((item_id, text or ""))
        size += len(text or "") // 2 + 1
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str] | None = None,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    result: str = "benchmark_overlap",
) -> DataFrame:
    """Mark the words of documents that repeat windows of benchmark items.

    A window is 13 consecutive words of an item; a shorter item is one window.
    Returns the columns ``keep`` (all by default) and a struct ``result``:
    ``n_words``, ``n_hit`` (words inside occurring windows), ``item_ids``
    (items with an occurring window, sorted as strings) and ``spans``
    (character ranges of the hits in the original text). A column of the name
    ``result`` is replaced. Null and empty texts have no words; items without
    words match nothing; an item without an id marks words but is not listed;
    repeated items count once; an empty benchmark hits nothing.

    Benchmarks are read in blocks of bounded size, each scanned against all
    documents, so neither the driver nor a task ever holds more than one block.
    """
    spark = docs.sparkSession
    keep = [c for c in (docs.columns if keep is None else keep) if c != result]
    out = T.StructType([docs.schema[c] for c in keep] + [T.StructField(result, OVERLAP)])

    def scanned(df: DataFrame, items: list[tuple[str | None, str]], columns: list[str], again: bool) -> DataFrame:
        key, shared = uuid.uuid4().hex, spark.sparkContext.broadcast(items)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            machine = _automaton(key, shared)
            for batch in batches:
                earlier = batch.column(result).to_pylist() if again else [None] * batch.num_rows
                texts = (text.as_py() for text in batch.column(text_column))
                found = [_scan(text, before, machine) for text, before in zip(texts, earlier, strict=True)]
                kept = [batch.column(c) for c in columns]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(found, _OVERLAP_ARROW)], [*columns, result])

        schema = T.StructType([df.schema[c] for c in columns] + [T.StructField(result, OVERLAP)])
        return df.mapInArrow(scan, schema)

    blocks = _blocks(benchmark, item_column, item_text_column)
    block, following = next(blocks, []), next(blocks, None)
    needed = keep if text_column in keep else [*keep, text_column]
    df = docs.select(*needed)
    again = False
    while following is not None:
        df = stored(scanned(df, block, needed, again), "benchmark-overlap")
        block, following, again = following, next(blocks, None), True
    return scanned(df, block, keep, again).select(*out.names)


_OVERLAP_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(pa.list_(pa.int64()))),
    ]
)
