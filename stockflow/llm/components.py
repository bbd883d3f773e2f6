"""Connected components of a graph given as edges between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.folders import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Least reachable id of every node that has one below itself.

    ``edges`` has ``a`` and ``b`` in any order. Returns ``a`` and ``b``, its
    component's least id; a node that is the least of its component is not
    listed. Each round links every node to its least neighbour and hands its
    other neighbours on to that one, so long chains fold in half and the number
    of edges never grows.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = stored(edges, "components")
    before, now = None, _state(edges)
    while now != before:
        around = edges.union(edges.select("b", "a"))
        least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        raised = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = raised.groupBy("a").agg(F.min("b").alias("least"))
        handed = raised.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(handed.union(least).where("a <> b").distinct(), "components")
        before, now = now, _state(edges)
    return edges
