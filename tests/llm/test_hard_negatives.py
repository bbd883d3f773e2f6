"""Hard-negative mining against plain integer arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from stockflow.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<double>, score string, id string, anchor int"


def plain(rows: list[tuple], every: int, scale: int = 256) -> set[tuple]:
    whole = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
    ints = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in whole]
    found = set()
    for anchor, label, own in ints:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, other, v in ints)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            near = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:5]
            found |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return found


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("size", [1.0, 3e5])
def test_equals_plain_version(spark, size):
    rng = np.random.default_rng(7)
    centre = rng.normal(size=12)
    rows = [(i, int(rng.integers(0, 3)), (size * (centre + rng.normal(size=12) * 0.4)).tolist()) for i in range(260)]
    rows += [(i, i % 2, rows[5][2]) for i in range(300, 340)]  # many equal scores
    rows += [(400, None, rows[0][2]), (401, 1, None), (402, 1, [*rows[0][2][:-1], None]), (403, 1, [math.nan] * 12), (404, 1, [math.inf] * 12)]
    rows += [(None, 1, rows[0][2]), (405, 2, []), (406, 2, rows[0][2][:5])]
    found = H.hard_negatives(frame(spark, rows), F.col("vec_id") % 20 == 0).collect()
    assert {tuple(r) for r in found} == plain(rows, 20) and len(found) == len({tuple(r) for r in found}) > 100


def test_tiny_and_empty_tables(spark):
    anchors = F.col("vec_id") % 20 == 0
    assert H.hard_negatives(frame(spark, []), anchors).collect() == []
    assert H.hard_negatives(frame(spark, [(0, 1, [1.0])]), anchors).collect() == []
    repeated = [(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.9]), (2, 2, [0.9])]
    found = sorted(tuple(r) for r in H.hard_negatives(frame(spark, repeated), anchors).collect())
    assert found == sorted([(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 2, 65536, 58880)] * 2)
    with pytest.raises(PythonException, match="62 bits"):
        H.hard_negatives(frame(spark, [(0, 1, [1e9]), (1, 1, [1e9])]), anchors).collect()


def test_scores_are_exact():
    rng = np.random.default_rng(3)
    for width, size in ((1, 2**30), (64, 256), (64, 2**27), (9000, 2**20)):
        a, b = (rng.integers(-size, size + 1, (n, width)) for n in (5, 9))
        largest = int(np.abs(a).max()) * int(np.abs(b).max()) * width
        primes = H.primes_for(width, largest)
        assert math.prod(primes) > 2 * largest
        found = H.exact_scores(H.residues(a.astype(float), primes), H.residues(b.astype(float), primes), primes)
        assert (found == a @ b.T).all()
