"""Scoring documents with a weighted backoff automaton of the corpus itself.

The states of the automaton are the histories seen in training: no word, one
word, or two words that occur together at least ``STATE_COUNT`` times. An arc
leaves a state for each word seen after it. The failure arc of a state leads to
the state without the oldest word, and its weight is the probability that the
state leaves to words not seen after it. A text is read from left to right; the
score adds up the logarithms of the arcs taken.

A state with ``c`` occurrences gives its failure arc ``m / (c + m)``. One ``m``
for each length of history is estimated from the counts of the whole corpus, so
that the failure arcs expect as many new words as there are words seen only
once after their history.

The automaton of a whole corpus fits on no machine. Each block of documents
builds the part that its texts can reach: it asks for the counts of its words
and word pairs, then for those of the word triples that can leave one of
its two-word states. The state after a word depends on the last two words alone, so
the walk takes all steps of a block at once.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm import counts
from stockflow.llm import text as tx

#: Occurrences from which two words are a state of their own.
STATE_COUNT = 2

_BEGIN, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_WORDS, _PAIRS, _TRIPLES, _TALLIES = range(4)
_WIDTHS = (8, 8, 8)
_TALLY = "kind int, bits int, keys long, total long"


def _planes(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones; equal high bytes compress to almost nothing."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: str) -> np.ndarray:
    """The numbers that :func:`_planes` wrote."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _gaps(keys: bytes) -> bytes:
    """Sorted keys as the gaps between them. The low five bytes of a gap are random, the others mostly small."""
    planes = _planes(np.diff(np.frombuffer(keys, "<u8"), prepend=np.uint64(0)))
    random = len(planes) // 8 * 5
    return zlib.compress(planes[random:], 1) + planes[:random]


def _from_gaps(data: bytes) -> bytes:
    high = zlib.decompressobj()
    small = high.decompress(data)
    return np.cumsum(_numbers(high.unused_data + small, "<u8"), dtype=np.uint64).tobytes()


def _small(numbers: bytes) -> bytes:
    """Counts, most of which are tiny, in a few bits each."""
    return zlib.compress(_planes(np.frombuffer(numbers, "<u4")), 1)


def _from_small(data: bytes) -> bytes:
    return _numbers(zlib.decompress(data), "<u4").tobytes()


def _recoded(table: pa.Table, **columns: Callable[[bytes], bytes]) -> pa.Table:
    """The table with each value of the named columns recoded."""
    for name, recode in columns.items():
        values = pa.array([recode(v) for v in table.column(name).to_pylist()], pa.binary())
        table = table.set_column(table.schema.get_field_index(name), name, values)
    return table


class _Steps:
    """The tokens of a block and the word pairs and triples that they end."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        tokens, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for column in texts.chunks:
            for chunk in tx.chunks(column):
                words = tx.words(chunk)
                own = np.full(len(words.hashes) + chunk.size, _END)
                own[np.arange(len(words.hashes)) + np.repeat(np.arange(chunk.size), words.counts)] = words.hashes
                tokens.append(own)
                sizes.append(words.counts + 1)
        self.words, self.sizes = np.concatenate(tokens), np.concatenate(sizes)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.pairs = self._longer(self.words)
        self.triples = self._longer(self.pairs)

    def before(self, values: np.ndarray, first: np.ndarray | np.uint64 | float) -> np.ndarray:
        """The value of the step before each step; ``first`` where a text begins."""
        moved = np.roll(values, 1)
        moved[self.starts] = first
        return moved

    def _longer(self, histories: np.ndarray) -> np.ndarray:
        return tx.mix(self.before(histories, _BEGIN) * np.uint64(3) + self.words)


def _may_have_arc(history: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Where two words are a state and the pair that comes next was seen; no triple outlives its pairs."""
    return (history >= STATE_COUNT) & (pairs > 0)


def _tally(requested: pa.Table) -> pa.Table:
    """How many distinct keys of a shard have a count of so many bits, and the sum of these counts."""
    rows = []
    for kind, _, _, _, sums in counts.merged(_recoded(requested, keys=_from_gaps, counts=_from_small), _WIDTHS):
        bits = np.frexp(sums[sums > 0].astype(np.float64))[1]
        keys, total = np.bincount(bits), np.bincount(bits, sums[sums > 0])
        rows += [(kind, b, int(keys[b]), int(total[b])) for b in np.flatnonzero(keys).tolist()]
    return counts.table(rows, _TALLY)


def _reply(requested: pa.Table) -> pa.Table:
    return _recoded(counts.replies(_recoded(requested, keys=_from_gaps, counts=_from_small), _WIDTHS), counts=_small)


def failure_mass(histories: list[tuple[int, int]], new: int) -> float:
    """The ``m`` for which failure arcs of ``m / (c + m)`` expect ``new`` new words.

    ``histories`` lists groups of states as their number and the sum of their counts.
    """
    states, total = np.array(histories, np.float64).reshape(-1, 2).T
    mean, low, high = total / states, -6.0, 12.0
    for _ in range(60):
        m = 10 ** ((low + high) / 2)
        low, high = (np.log10(m), high) if (total * m / (mean + m)).sum() < new else (low, np.log10(m))
    return 10**low


def _scores(docs: pa.Table, answers: pa.Table) -> pa.Table:
    steps = _Steps(docs.column("text"))
    told = answers.column("kind").to_numpy() == _TALLIES
    tallies = [tuple(t[c] for c in ("kind", "bits", "keys", "total")) for t in json.loads(answers.filter(told).column("keys")[0].as_py())]
    answers = _recoded(answers.filter(~told), counts=_from_small)
    tokens_all = sum(total for kind, _, _, total in tallies if kind == _WORDS)
    distinct = sum(keys for kind, _, keys, _ in tallies if kind == _WORDS)

    seen = counts.answered(answers, steps.words, _WORDS).astype(np.float64)
    pairs = counts.answered(answers, steps.pairs, _PAIRS).astype(np.float64)
    one = steps.before(seen, seen[steps.ends - 1])  # a text begins as often as one ends
    two = steps.before(pairs, 0.0)
    two[two < STATE_COUNT] = 0
    triples = np.zeros(len(two))
    possible = _may_have_arc(two, pairs)
    triples[possible] = counts.answered(answers, steps.triples[possible], _TRIPLES)

    single = (seen + 0.5) / (tokens_all + 0.5 * (distinct + 1))
    walked = single
    for kind, least, state, arc in ((_WORDS, 1, one, pairs), (_PAIRS, STATE_COUNT, two, triples)):
        # Bits tell counts of one apart from larger ones.
        histories = [(keys, total) for k, bits, keys, total in tallies if k == kind and bits >= least]
        m = failure_mass(histories, sum(keys for k, bits, keys, _ in tallies if k == kind + 1 and bits == 1))
        walked = arc / (state + m) + m / (state + m) * walked
    return pa.table(
        {
            "doc_id": docs.column("doc_id"),
            "n_tokens": steps.sizes,
            "n_known": np.add.reduceat((seen > 0).astype(np.int64), steps.starts),
            "train_tokens": np.full(len(steps.sizes), tokens_all, np.int64),
            "base_score": np.add.reduceat(np.log10(single), steps.starts),
            "score": np.add.reduceat(np.log10(walked), steps.starts),
        }
    )


def score_documents(docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of each text under a model of the rows where ``train`` holds.

    Words are runs without ASCII white space, A-Z lower-cased; each text ends
    with an end token. Returns one row per document: ``doc_id``, ``n_tokens``
    (with the end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single-word model with add-half smoothing) and ``score``.

    Null and empty texts are a lone end. A null ``train`` is false. Repeated
    rows count and are scored each. Without training rows every token has
    probability 1. An empty table gives no rows.
    """
    blocks = counts.block_count(docs, text_column)
    by_block = docs.select(
        counts.block_of(id_column, text_column, blocks).alias("block"),
        F.col(id_column).alias("doc_id"),
        F.col(text_column).alias("text"),
        F.coalesce(train, F.lit(False)).alias("train"),
    ).groupBy("block")

    def asked(own: pa.Table, steps: _Steps, kinds: dict[int, np.ndarray], where: np.ndarray | slice = slice(None)) -> pa.Table:
        trained = np.repeat(own.column("train").to_numpy(), steps.sizes).astype(np.float64)[where]
        block = own.column("block")[0].as_py()
        rows = [row for kind, keys in kinds.items() for row in counts.requests(block, keys[where], trained, kind, blocks)]
        return _recoded(counts.table(rows, counts.COUNTS), keys=_gaps, counts=_small)

    def ask(own: pa.Table) -> pa.Table:
        steps = _Steps(own.column("text"))
        return asked(own, steps, {_WORDS: steps.words, _PAIRS: steps.pairs})

    def ask_arcs(own: pa.Table, answers: pa.Table) -> pa.Table:
        steps = _Steps(own.column("text"))
        pairs = counts.answered(_recoded(answers, counts=_from_small), steps.pairs, _PAIRS)
        return asked(own, steps, {_TRIPLES: steps.triples}, _may_have_arc(steps.before(pairs, 0), pairs))

    short = by_block.applyInArrow(ask, counts.COUNTS).groupBy("shard")
    states = short.applyInArrow(_reply, counts.COUNTS)
    long = by_block.cogroup(states.groupBy("block")).applyInArrow(ask_arcs, counts.COUNTS).groupBy("shard")

    tallies = short.applyInArrow(_tally, _TALLY).unionAll(long.applyInArrow(_tally, _TALLY)).groupBy("kind", "bits")
    tallies = tallies.agg(F.sum("keys").alias("keys"), F.sum("total").alias("total"))
    every_block = tallies.agg(F.to_json(F.collect_list(F.struct("*"))).alias("told")).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.lit(0).alias("shard"),
        F.lit(_TALLIES).alias("kind"),
        F.encode("told", "utf-8").alias("keys"),
        F.lit(b"").alias("counts"),
    )
    answers = states.unionAll(long.applyInArrow(_reply, counts.COUNTS)).unionAll(every_block)
    kind = docs.select(id_column).schema[0].dataType.simpleString()
    result = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(_scores, result)
