"""Hard negatives for training embeddings, from exact integer scores.

Scores are inner products of quantised vectors. Matrix products in 32-bit
floats are fast but exact only below 2**24, so they run modulo several small
primes, where no sum can grow that far, and the residues of a score are put
together by the Chinese remainder theorem. Equal scores are then truly equal,
and a result never depends on the order of additions. Anchors and candidates
meet in pairs of blocks, and only the best of each block go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.folders import stored

#: Candidates and anchors of one task.
CANDIDATES, ANCHORS = 50_000, 4_096
#: Scores computed at once.
_TILE = 1 << 21
#: Sums of integers in 32-bit floats are exact below this.
_EXACT = 1 << 24
#: Components multiplied at once; longer vectors take several products.
_SLICE = 4_096


def primes_for(components: int, largest: int) -> list[int]:
    """Odd primes that keep products of residues exact and together tell scores up to ``largest`` apart."""
    half = int(((_EXACT - 1) / max(1, min(components, _SLICE))) ** 0.5)
    sieve = np.ones(min(2 * half + 2, 1 << 12), bool)
    for p in range(2, int(len(sieve) ** 0.5) + 1):
        sieve[p * p :: p] = False
    chosen, product = [], 1
    for p in np.flatnonzero(sieve[3:])[::-1].tolist():
        if product > 2 * largest:
            break
        chosen.append(p + 3)
        product *= p + 3
    return chosen


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Whole numbers modulo an odd prime, from minus half of it to half."""
    rest = np.fmod(values, prime)
    return rest - prime * np.rint(rest / prime)


def residues(matrix: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [centred(matrix, p).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """All inner products of two matrices given by their residues."""
    scores, base = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for a, b, prime in zip(left, right, primes, strict=True):
        rest = np.zeros(scores.shape)
        for start in range(0, a.shape[1], _SLICE):
            rest += a[:, start : start + _SLICE] @ b[:, start : start + _SLICE].T
        # The next digit in the number system of the primes; centred digits carry the sign.
        digit = centred(centred(rest - scores % prime, prime) * pow(base, -1, prime), prime)
        scores += digit.astype(np.int64) * base
        base *= prime
    return scores


def quantised(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with zeros."""
    vectors = column.combine_chunks()
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(sizes), max(1, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(matrix * scale)


def _best(group: np.ndarray, place: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` highest scores of each group, the smaller place first of equal ones."""
    order = np.lexsort((place, -scores, group))
    own = group[order]
    rank = np.arange(len(own)) - np.searchsorted(own, own)
    order = order[rank < count]
    return group[order], place[order], scores[order]


def _nearest(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of the highest allowed scores of each row."""
    least = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, least)
    if masked.shape[1] > count:
        allowed = allowed & (masked >= np.partition(masked, -count, axis=1)[:, -count, None])
    row, column = np.nonzero(allowed)
    return _best(row, column, scores[row, column], count)


def _in_windows(
    scores: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window, column and score of the highest allowed scores from ``low`` to ``high`` in the row ``anchor`` of each window."""
    floor, top = np.full(len(scores), np.iinfo(np.int64).max), np.full(len(scores), np.iinfo(np.int64).min)
    np.minimum.at(floor, anchor, low)
    np.maximum.at(top, anchor, high)
    row, column = np.nonzero(allowed & (scores >= floor[:, None]) & (scores <= top[:, None]))
    found = scores[row, column]
    order = np.lexsort((column, -found, row))
    row, column, found = row[order], column[order], found[order]
    # Ranks of scores, highest first, make one sorted key of row and score.
    levels = np.unique(-np.append(found, high))
    keys = row * len(levels) + np.searchsorted(levels, -found)
    first = np.searchsorted(keys, anchor * len(levels) + np.searchsorted(levels, -high))
    at = first[:, None] + np.arange(count)
    window = np.broadcast_to(np.arange(len(anchor))[:, None], at.shape)
    inside = at < len(row)
    at, window = at[inside], window[inside]
    inside = (row[at] == anchor[window]) & (found[at] >= low[window])
    return window[inside], column[at[inside]], found[at[inside]]


def _tiles(anchors: pa.Table, candidates: pa.Table, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scores of all anchors with some candidates at a time, and which of them share a label."""
    left, right = quantised(anchors.column("vector"), scale), quantised(candidates.column("vector"), scale)
    width = max(left.shape[1], right.shape[1])
    left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
    largest = np.prod([np.sqrt(np.square(m).sum(1).max()) for m in (left, right)]) * (1 + 1e-9) + 1
    if not largest < 2**62:
        raise OverflowError("the scores of these vectors need more than 62 bits")
    primes = primes_for(width, int(largest))
    own, labels = residues(left, primes), [t.column("label").to_numpy() for t in (anchors, candidates)]
    step = max(1, _TILE // len(left))
    for start in range(0, len(right), step):
        part = slice(start, start + step)
        yield start, exact_scores(own, residues(right[part], primes), primes), labels[0][:, None] == labels[1][part]


def _merged(found: list[tuple[np.ndarray, ...]], new: tuple[np.ndarray, ...], start: int, count: int) -> list[tuple[np.ndarray, ...]]:
    """Keep the best of what was found so far and in one more tile."""
    parts = [*found, (new[0], new[1] + start, new[2])]
    return [_best(*(np.concatenate(p) for p in zip(*parts, strict=True)), count)]


def _blocks(anchors: DataFrame, candidates: DataFrame, sizes: tuple[int, int]) -> Callable:
    """Bring each block of anchors together with each block of candidates."""
    groups, blocks = max(1, -(-sizes[0] // ANCHORS)), max(candidates.sparkSession.sparkContext.defaultParallelism, sizes[1] // CANDIDATES + 1)

    def placed(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>")))

    left = placed(anchors, "anchor_block", groups, "block", blocks).groupBy("anchor_block", "block")
    return left.cogroup(placed(candidates, "block", blocks, "anchor_block", groups).groupBy("anchor_block", "block")).applyInArrow


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and positive, the rows of other labels that score nearly as high.

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product with the anchor. Higher scores come first, ties by smaller
    id. The positives of an anchor, a row where ``anchors`` holds, are its first
    rows of the same label. Negatives score from ``least_percent`` hundredths of
    the positive's score up to that score. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; fewer rows where there are fewer.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part. Shorter vectors count as filled up with zeros.
    Rows that share an id are rows of their own, but no positives of each other.
    An empty table gives no rows; other columns are not read. Fails if scores
    need more than 62 bits.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.col(vector_column).isNotNull() & finite
    columns = [F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")]
    candidates = vectors.where(whole).select(*columns)
    chosen = vectors.where(whole & anchors).select(F.monotonically_increasing_id().alias("anchor"), *columns)
    chosen = stored(chosen, "anchors")
    sizes = chosen.count(), candidates.count()

    def find_positives(own: pa.Table, others: pa.Table) -> pa.Table:
        others, found = others.sort_by("id"), []
        ids = others.column("id").to_numpy()
        for start, scores, same in _tiles(own, others, scale) if len(own) and len(others) else ():
            other = own.column("id").to_numpy()[:, None] != ids[start : start + scores.shape[1]]
            found = _merged(found, _nearest(scores, same & other, positives), start, positives)
        anchor, place, score = found[0] if found else [np.zeros(0, np.int64)] * 3
        return pa.table({"anchor": own.column("anchor").to_numpy()[anchor], "id": ids[place], "score": score})

    def find_negatives(own: pa.Table, others: pa.Table) -> pa.Table:
        others, found = others.sort_by("id"), []
        ids = others.column("id").to_numpy()
        lists = own.column("positives").to_pylist()
        anchor = np.repeat(np.arange(len(own)), [len(p) for p in lists])
        high = np.array([s for p in lists for s in p], np.int64)
        number = np.array([i for p in lists for i in range(len(p))], np.int64)
        low = -(-high * least_percent // 100)
        for start, scores, same in _tiles(own, others, scale) if len(own) and len(others) else ():
            found = _merged(found, _in_windows(scores, ~same, anchor, low, high, negatives), start, negatives)
        window, place, score = found[0] if found else [np.zeros(0, np.int64)] * 3
        return pa.table({"anchor": own.column("anchor").to_numpy()[anchor[window]], "number": number[window], "id": ids[place], "score": score})

    def first(df: DataFrame, keys: list[str], count: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
        return df.withColumn("rank", rank).where(F.col("rank") <= count)

    near = _blocks(chosen, candidates, sizes)(find_positives, "anchor long, id long, score long")
    near = stored(first(near, ["anchor"], positives).withColumn("number", F.col("rank").cast("long") - 1), "positives")
    lists = near.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(F.struct("number", "score"))), lambda p: p["score"]).alias("positives"))
    windows = _blocks(chosen.join(lists, "anchor"), candidates, sizes)(find_negatives, "anchor long, number long, id long, score long")
    mined = first(windows, ["anchor", "number"], negatives).alias("n")
    named = near.join(chosen.select("anchor", F.col("id").alias("anchor_id")), "anchor").alias("p")
    return mined.join(named, ["anchor", "number"]).select(
        "p.anchor_id",
        F.col("p.id").alias("positive_id"),
        "n.rank",
        F.col("n.id").alias("negative_id"),
        F.col("p.score").alias("positive_score"),
        F.col("n.score").alias("negative_score"),
    )
