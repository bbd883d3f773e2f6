"""Croston's method for intermittent demand.

Serialised SKUs sell a unit now and then, which breaks the normal-demand
assumption behind the safety-stock formula. Croston's method smooths the
demand sizes on demand days and the intervals between demand days
separately, each by exponential smoothing with factor ``alpha``; the rate
per day is smoothed size over smoothed interval.

Exponential smoothing started at the first value has a closed form:
after ``n`` demand days the smoothed value is
``(1-a)^(n-1) * x_1 + sum_{k=2..n} a * (1-a)^(n-k) * x_k``. Each term only
needs the demand day's rank ``k`` and the count ``n``, so the estimate is a
plain weighted sum per SKU: no per-row recursion and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow import schema as S
from stockflow.operators.policy import with_positions

DEFAULT_ALPHA = 0.1
DEFAULT_CYCLE_SERVICE = 0.95
# Size and interval assumed for a SKU that nobody wanted in the window.
IDLE_SIZE = 1.0
IDLE_INTERVAL = 1000.0


def croston_demand_rate(series: DataFrame, dim_sku: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Croston rate per serialised SKU from its dense daily series.

    The first interval runs from the day before the series starts to the
    first demand day. Columns: ``sku_id``, ``n_days`` (series length),
    ``n_demand_days``, ``mean_rate`` (plain mean demand per day),
    ``smoothed_size``, ``smoothed_interval`` and ``croston_rate``
    (NULL when the SKU had no demand day).
    """
    serial = dim_sku.where(F.col("tracking_type") == F.lit(S.SERIALISED)).select("sku_id")
    days = series.join(serial, "sku_id", "left_semi").withColumn(
        "_start", F.min("date").over(Window.partitionBy("sku_id"))
    )
    totals = days.groupBy("sku_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_days"),
        (F.sum(F.col("demand_units").cast("double")) / F.count(F.lit(1))).alias("mean_rate"),
    )
    w = Window.partitionBy("sku_id").orderBy("date")
    hits = days.where(F.col("demand_units") > 0).withColumn(
        "_prev", F.coalesce(F.lag("date").over(w), F.date_sub(F.col("_start"), 1))
    )
    hits = hits.withColumn("_k", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("sku_id"))
    )
    keep = F.lit(1.0 - alpha)
    weight = F.when(F.col("_k") == 1, F.pow(keep, F.col("_n") - 1)).otherwise(
        F.lit(alpha) * F.pow(keep, F.col("_n") - F.col("_k"))
    )
    interval = F.datediff("date", "_prev").cast("double")
    smoothed = hits.groupBy("sku_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_demand_days"),
        F.sum(weight * F.col("demand_units").cast("double")).alias("smoothed_size"),
        F.sum(weight * interval).alias("smoothed_interval"),
    )
    out = totals.join(smoothed, "sku_id", "left")
    return out.select(
        "sku_id",
        "n_days",
        F.coalesce(F.col("n_demand_days"), F.lit(0)).cast("long").alias("n_demand_days"),
        "mean_rate",
        "smoothed_size",
        "smoothed_interval",
        (F.col("smoothed_size") / F.col("smoothed_interval")).alias("croston_rate"),
    )


def poisson_quantile(mean: Column, probability: float) -> Column:
    """The smallest count that a Poisson variable of this mean does not
    exceed with at least the given probability.

    Counts up to ``mean + 5 * sqrt(mean) + 1`` are tried: by Cantelli's
    inequality less than 4% lies beyond, so probabilities to 0.96 are safe.
    """
    counts = F.sequence(F.lit(0), F.ceil(mean + 5 * F.sqrt(mean) + 1).cast("int"))
    start = F.struct((-mean).alias("log_p"), F.lit(0.0).alias("total"), F.lit(0).alias("n_below"))

    def add(acc: Column, k: Column) -> Column:
        log_p = F.when(k == 0, acc["log_p"]).otherwise(acc["log_p"] + F.log(mean / F.greatest(k, F.lit(1))))
        total = acc["total"] + F.exp(log_p)
        below = acc["n_below"] + (total < probability).cast("int")
        return F.struct(log_p.alias("log_p"), total.alias("total"), below.alias("n_below"))

    return F.aggregate(counts, start, add, lambda acc: acc["n_below"])


def croston_levels(
    series: DataFrame,
    dim_sku: DataFrame,
    alpha: float = DEFAULT_ALPHA,
    review_days: int = S.DEFAULT_REVIEW_DAYS,
    window: int = S.DEFAULT_POLICY_WINDOW,
) -> DataFrame:
    """Reorder levels from the sizes and intervals of a SKU's first ``window``
    days: enough typical demands to cover the number that 95% of lead times
    stay within, demand days arriving as a Poisson process.

    Size and interval are smoothed day by day, not as a weighted sum, so that
    a SKU always wanted one unit at a time gets whole levels, which its stock
    meets exactly.
    """
    wanted = (F.col("_pos") <= window) & (F.col("demand_units") > 0)
    hit = F.when(wanted, F.struct("_pos", F.col("demand_units").cast("double").alias("units")))
    hits = with_positions(series).groupBy("sku_id").agg(F.array_sort(F.collect_list(hit)).alias("_hits"))
    none = F.lit(None).cast("double")
    start = F.struct(none.alias("size"), none.alias("interval"), F.lit(0).alias("last"))

    def smooth(acc: Column, hit: Column) -> Column:
        gap = (hit["_pos"] - acc["last"]).cast("double")
        return F.struct(
            F.coalesce(acc["size"] + alpha * (hit["units"] - acc["size"]), hit["units"]).alias("size"),
            F.coalesce(acc["interval"] + alpha * (gap - acc["interval"]), gap).alias("interval"),
            hit["_pos"].alias("last"),
        )

    smoothed = hits.select("sku_id", F.aggregate("_hits", start, smooth).alias("_c")).select(
        "sku_id",
        F.coalesce("_c.size", F.lit(IDLE_SIZE)).alias("size"),
        F.coalesce("_c.interval", F.lit(IDLE_INTERVAL)).alias("interval"),
    )
    rate = F.col("size") / F.col("interval")
    n_demands = poisson_quantile(F.col("lead_time_days") / F.col("interval"), DEFAULT_CYCLE_SERVICE)
    reorder_point = F.col("size") * n_demands
    # Smoothing leaves noise in the last digits, which must not decide whether whole stock meets a level.
    return smoothed.join(dim_sku.select("sku_id", "lead_time_days"), "sku_id").select(
        "sku_id",
        rate.alias("croston_rate"),
        F.round(reorder_point, 9).alias("reorder_point"),
        F.round(F.greatest(reorder_point + review_days * rate, F.lit(1.0)), 9).alias("order_up_to_level"),
    )
