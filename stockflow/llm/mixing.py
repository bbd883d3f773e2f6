"""Mixing sources to target weights by iterative proportional fitting.

Token counts per combination of groups (source, language, topic) are raked
until the share of every group meets its target; a document is then kept with
a probability in proportion to the raked weight of its combination, so that the
sample has a given number of tokens.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.folders import stored

ROUNDS = 30
TOLERANCE = 1e-4


def tempered_targets(cells: DataFrame, group: str, temperature: float) -> DataFrame:
    """Target shares proportional to each group's own share to the power ``temperature``.

    1 keeps the corpus as it is, 0 makes all groups equal.
    """
    sums = cells.groupBy(group).agg(F.sum("tokens").alias("tokens"))
    power = F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(temperature))).otherwise(0.0)
    return sums.select(group, power.alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Fit a ``weight`` to each cell so that every group's weights sum to its target.

    ``cells`` has one row per combination of the groups named in ``targets``,
    with ``tokens``; each target table has the group's column and ``target``,
    in any unit. A group without a target gets none. Targets that no weights
    can meet together leave the closest fit of the last round.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for group, target in targets.items():
        total = target.agg(F.sum("target").alias("all")).first()["all"] or 1.0
        share = target.select(F.col(group).alias("_group"), (F.col("target") / total).alias(f"_{group}"))
        matched = fitted[group].eqNullSafe(F.col("_group"))
        fitted = fitted.join(share, matched, "left").drop("_group").fillna(0.0, [f"_{group}"])
    fitted = stored(fitted, "mixing")
    for _ in range(ROUNDS):
        gap = F.lit(0.0)
        for group in targets:
            own = F.sum("weight").over(Window.partitionBy(group))
            fitted = fitted.withColumn("_own", own)
            factor = F.when(F.col("_own") > 0, F.col(f"_{group}") / F.col("_own")).otherwise(0.0)
            fitted = fitted.withColumn(f"_gap_{group}", F.abs(F.col("_own") - F.col(f"_{group}")))
            fitted = fitted.withColumn("weight", F.col("weight") * factor)
            gap = F.greatest(gap, F.col(f"_gap_{group}"))
        fitted = stored(fitted.withColumn("_gap", gap), "mixing")
        if (fitted.agg(F.max("_gap").alias("gap")).first()["gap"] or 0.0) < TOLERANCE:
            break
        fitted = fitted.select(*cells.columns, "weight", *[f"_{group}" for group in targets])
    return fitted.select(*cells.columns, "weight")


def scale_for(rated: DataFrame, budget: float) -> float:
    """The scale at which ``min(1, scale * weight)`` of each cell's tokens add up to ``budget``.

    ``rated`` has ``tokens`` and ``weight`` per cell. Newton's steps from below
    reach the scale exactly, as the sum is concave and made of straight pieces.
    If the cells with a weight hold less than the budget, all of them are kept.
    """
    scale = 0.0
    while True:
        whole = F.col("weight") * scale >= 1
        full, rest = rated.agg(
            F.sum(F.when(whole, F.col("tokens")).otherwise(0)),
            F.sum(F.when(whole, 0.0).otherwise(F.col("tokens") * F.col("weight"))),
        ).first()
        larger = (budget - full) / rest if rest else scale
        if larger <= scale * (1 + 1e-12):
            return scale
        scale = larger


def mixture(
    docs: DataFrame,
    groups: Mapping[str, Column],
    temperatures: Mapping[str, float],
    tokens: Column,
    budget: float | None = None,
    id_column: str = "doc_id",
    seed: int = 17,
    result: str = "mixing",
) -> DataFrame:
    """Sample documents so that token shares meet the targets in expectation.

    ``groups`` names the group columns and how to compute them, ``temperatures``
    sets each group's targets (see :func:`tempered_targets`). Adds a struct
    ``result``, replacing a column of that name: ``tokens``, the raked
    ``weight`` of a token of the document's combination (its target share over
    its own share), the ``probability`` to keep it, the ``shortfall`` and ``kept``.

    ``budget`` is the share of all tokens to keep. No document is repeated, so
    a combination with fewer tokens than its target asks for is kept whole, the
    others fill the budget, and ``shortfall`` is the share of the tokens asked
    for that it lacks. Without a budget the sample is the largest one in which
    no combination falls short; one rare combination can make that very small.

    Whether a document is kept depends on its id and the seed alone: repeated
    rows are kept or dropped together. Null groups form a group of their own;
    a null token count is 0. An empty table stays empty.
    """
    names = {group: f"_mix_{group}" for group in groups}
    tagged = docs.withColumns({names[g]: c for g, c in groups.items()})
    tagged = tagged.withColumn("_mix_tokens", F.coalesce(tokens.cast("long"), F.lit(0))).drop(result)
    cells = stored(tagged.groupBy(*names.values()).agg(F.sum("_mix_tokens").alias("tokens")), "mixing")
    fitted = rake(cells, {names[g]: tempered_targets(cells, names[g], temperatures[g]) for g in groups})
    all_tokens = fitted.agg(F.sum("tokens").alias("n")).first()["n"] or 1
    ratio = F.when(F.col("tokens") > 0, F.col("weight") * all_tokens / F.col("tokens")).otherwise(1.0)
    rated = stored(fitted.select(*[F.col(n).alias(f"{n}_") for n in names.values()], "tokens", ratio.alias("weight")), "mixing")
    if budget is None:
        scale = 1 / (rated.agg(F.max("weight").alias("most")).first()["most"] or 1.0)
    else:
        scale = scale_for(rated, budget * all_tokens)
    rated = rated.drop("tokens").withColumnRenamed("weight", "_mix_weight")
    uniform = (F.xxhash64(F.col(id_column), F.lit(seed)).bitwiseAND((1 << 52) - 1)) / float(1 << 52)
    same = [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names.values()]
    asked = F.col("_mix_weight") * scale
    probability = F.least(asked, F.lit(1.0))
    chosen = F.struct(
        F.col("_mix_tokens").alias("tokens"),
        F.col("_mix_weight").alias("weight"),
        probability.alias("probability"),
        (1 - 1 / F.greatest(asked, F.lit(1.0))).alias("shortfall"),
        (uniform < probability).alias("kept"),
    )
    kept = [c for c in docs.columns if c != result]
    return tagged.join(rated, same, "left").select(*kept, chosen.alias(result))
