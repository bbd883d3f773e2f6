"""Static (s, S) reorder policy per SKU.

Fitted once from a window of the daily series (by default its first 120
days) and never revised:

- ``avg_daily = max(window mean, 0.001)``; ``std_daily`` = population
  deviation of the window.
- ``safety_stock = z * std_daily * sqrt(max(L, 1))`` with ``L`` the lead time.
- ``reorder_point = avg_daily * L + safety_stock`` (s).
- ``order_up_to_level = reorder_point + review * avg_daily`` (S), at least 1
  for serialised SKUs, which are stocked in whole units.
- ``target_days = L + review``; ``overstock_days = target_days + buffer``.

For whole-number demand the deviation is ``sqrt(n * sum(d^2) - sum(d)^2) / n``.
Both sums are exact integers, so the fit is the same on every engine and
under any partitioning, and a threshold such as ``stock <= s`` never flips on
rounding noise. For fractional demand that difference would lose digits, so
it is the plain population deviation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from stockflow import schema as S


def is_whole(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.IntegralType)


def mean_and_std(
    demand_col: str, dtype: T.DataType, in_window: Column | None = None, over: WindowSpec | None = None
) -> tuple[Column, Column]:
    """Mean daily demand (floored at the minimum) and population deviation
    of the rows that ``in_window`` selects, as aggregates or over a window."""
    chosen = in_window if in_window is not None else F.lit(True)

    def total(aggregate: Column) -> Column:
        return aggregate if over is None else aggregate.over(over)

    d = F.when(chosen, F.col(demand_col).cast("long" if is_whole(dtype) else "double"))
    n = F.nullif(total(F.count(d)), F.lit(0))
    mean = total(F.sum(d)).cast("double") / n
    if is_whole(dtype):
        spread = (n * total(F.sum(d * d)) - total(F.sum(d)) * total(F.sum(d))).cast("double")
        std = F.sqrt(F.greatest(spread, F.lit(0.0))) / n
    else:
        std = total(F.stddev_pop(d))
    return F.greatest(mean, F.lit(S.MIN_AVG_DAILY)), std


def policy_levels(
    avg_daily: Column,
    std_daily: Column,
    lead_time: Column,
    tracking_type: Column,
    z: float | Column = S.DEFAULT_Z,
    review_days: int | Column = S.DEFAULT_REVIEW_DAYS,
    buffer_days: int = S.DEFAULT_OVERSTOCK_BUFFER_DAYS,
) -> dict[str, Column]:
    """Safety stock, s, S and cover targets from the fitted moments.

    ``z`` and ``review_days`` may be numbers or columns, so one plan can
    size many parameter pairs at once.
    """
    z_col = z if isinstance(z, Column) else F.lit(float(z))
    review = review_days if isinstance(review_days, Column) else F.lit(int(review_days))
    known = lead_time.isNotNull()
    safety = F.when(known, z_col.cast("double") * std_daily * F.sqrt(F.greatest(lead_time, F.lit(1)).cast("double")))
    reorder_point = avg_daily * lead_time.cast("double") + safety
    raw_up_to = reorder_point + avg_daily * review.cast("double")
    serialised = F.coalesce(tracking_type == F.lit(S.SERIALISED), F.lit(False))
    up_to = F.when(known & serialised, F.greatest(raw_up_to, F.lit(1.0))).otherwise(raw_up_to)
    target = (lead_time + review).cast("int")
    return {
        "safety_stock": safety,
        "reorder_point": reorder_point,
        "order_up_to_level": up_to,
        "target_days": target,
        "overstock_days": (target + F.lit(buffer_days)).cast("int"),
    }


def with_positions(series: DataFrame) -> DataFrame:
    """Add the day position from the start (``_pos``) and from the end
    (``_pos_from_end``) of each SKU's series."""
    w = Window.partitionBy("sku_id").orderBy("date")
    w_desc = Window.partitionBy("sku_id").orderBy(F.col("date").desc())
    return series.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_pos_from_end", F.row_number().over(w_desc)
    )


def fit_policy(
    series: DataFrame,
    dim_sku: DataFrame,
    z: float = S.DEFAULT_Z,
    review_days: int = S.DEFAULT_REVIEW_DAYS,
    buffer_days: int = S.DEFAULT_OVERSTOCK_BUFFER_DAYS,
    window: int = S.DEFAULT_POLICY_WINDOW,
    from_end: bool = False,
    demand_col: str = "demand_units",
) -> DataFrame:
    """One policy row per SKU that is in ``dim_sku`` and has series rows.

    ``from_end`` fits on the last ``window`` days instead of the first.
    Values are unrounded.
    """
    in_window = F.col("_pos_from_end" if from_end else "_pos") <= F.lit(window)
    mean, deviation = mean_and_std(demand_col, series.schema[demand_col].dataType, in_window)
    moments = with_positions(series).groupBy("sku_id").agg(mean.alias("avg_daily"), deviation.alias("std_daily"))
    avg, std = F.col("avg_daily"), F.col("std_daily")
    fitted = moments.join(dim_sku.select("sku_id", "lead_time_days", "tracking_type"), "sku_id", "inner")
    levels = policy_levels(avg, std, F.col("lead_time_days"), F.col("tracking_type"), z, review_days, buffer_days)
    return fitted.select(
        "sku_id",
        F.col("lead_time_days").cast("int").alias("lead_time_days"),
        "avg_daily",
        "std_daily",
        levels["safety_stock"].alias("safety_stock"),
        levels["reorder_point"].alias("reorder_point"),
        levels["order_up_to_level"].alias("order_up_to_level"),
        levels["target_days"].alias("target_days"),
        levels["overstock_days"].alias("overstock_days"),
    )


def demand_drift(series: DataFrame, window: int = S.DEFAULT_POLICY_WINDOW, demand_col: str = "demand_units") -> DataFrame:
    """Mean daily demand over the first and the last ``window`` series days
    of each SKU, and their ratio (NULL if the first mean is 0)."""
    d = F.col(demand_col).cast("long" if is_whole(series.schema[demand_col].dataType) else "double")
    positioned = with_positions(series)
    first_in = F.col("_pos") <= F.lit(window)
    last_in = F.col("_pos_from_end") <= F.lit(window)
    agg = positioned.groupBy("sku_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        (F.sum(F.when(first_in, d)).cast("double") / F.count(F.when(first_in, F.lit(1)))).alias("first_avg"),
        (F.sum(F.when(last_in, d)).cast("double") / F.count(F.when(last_in, F.lit(1)))).alias("last_avg"),
    )
    return agg.select(
        "sku_id",
        "n_days",
        "first_avg",
        "last_avg",
        F.when(F.col("first_avg") != F.lit(0.0), F.col("last_avg") / F.col("first_avg")).alias("drift_ratio"),
    )


def reorder_point_refit(
    series: DataFrame,
    dim_sku: DataFrame,
    latest_ledger_rows: DataFrame,
    z: float = S.DEFAULT_Z,
    review_days: int = S.DEFAULT_REVIEW_DAYS,
    window: int = S.DEFAULT_POLICY_WINDOW,
) -> DataFrame:
    """Refreshed levels fitted on each SKU's latest ``window`` days, next to
    the levels on its latest loaded ledger row."""
    refit = fit_policy(series, dim_sku, z=z, review_days=review_days, window=window, from_end=True)
    current = latest_ledger_rows.select(
        "sku_id",
        F.col("reorder_point").cast("double").alias("current_reorder_point"),
        F.col("order_up_to_level").cast("double").alias("current_order_up_to_level"),
    )
    return refit.join(current, "sku_id", "left").select(
        "sku_id",
        "avg_daily",
        "std_daily",
        "safety_stock",
        "reorder_point",
        "order_up_to_level",
        "current_reorder_point",
        "current_order_up_to_level",
        (F.col("reorder_point") - F.col("current_reorder_point")).alias("reorder_point_change"),
    )
