"""Core reports over a stock ledger: fill rate, revenue, ABC class and the
action list.

All take a ledger with the ``fact_inventory`` columns (loaded and cleaned,
or built by a backtest) and return lazy DataFrames. Sums of two-decimal
columns are exact decimal sums; percentages are rounded half away from
zero from whole numbers (see :mod:`stockflow.functions.numeric`). Ties in
top-k reports are broken by ``sku_id`` and then ``date``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow import schema as S
from stockflow.functions.numeric import pct_of_decimal_sums, pct_half_up, round_whole_half_up


def fill_rate(sold_sum: Column, demand_sum: Column) -> Column:
    """``100 * sold / demand`` to 1 decimal, NULL when demand is 0 or NULL."""
    return pct_of_decimal_sums(sold_sum, demand_sum, 1)


def service_level(ledger: DataFrame) -> DataFrame:
    """Warehouse fill rate over the whole ledger, one row. Each sum skips
    NULLs on its own."""
    return ledger.agg(fill_rate(F.sum("units_sold"), F.sum("demand_units").cast("long")).alias("service_level_pct"))


def sku_service_level(ledger: DataFrame) -> DataFrame:
    """Fill rate, demand, stockout days and lost sales per SKU."""
    g = ledger.groupBy("sku_id").agg(
        F.sum("demand_units").cast("long").alias("total_demand"),
        F.sum("units_sold").alias("units_sold"),
        F.count_if(F.col("is_stockout") == 1).cast("long").alias("stockout_days"),
        F.sum("lost_sales_value").alias("total_lost_sales"),
    )
    return g.select(
        "sku_id",
        "total_demand",
        "units_sold",
        fill_rate(F.col("units_sold"), F.col("total_demand")).alias("service_level_pct"),
        "stockout_days",
        "total_lost_sales",
    )


def worst_served_skus(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the lowest rounded fill rate; SKUs without demand
    (NULL rate) first, ties by ``sku_id``."""
    per_sku = sku_service_level(ledger).select("sku_id", "service_level_pct", "total_demand")
    return per_sku.orderBy(F.col("service_level_pct").asc_nulls_first(), F.col("sku_id").asc()).limit(k)


def sku_revenue(ledger: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Units sold times unit price per SKU, rounded to a whole number.

    SKUs without ledger rows are absent; a row with a NULL factor adds
    nothing, and revenue is NULL if no row adds anything.
    """
    joined = ledger.select("sku_id", "units_sold").join(dim_sku.select("sku_id", "unit_price"), "sku_id", "inner")
    return joined.groupBy("sku_id").agg(
        round_whole_half_up(F.sum(F.col("units_sold") * F.col("unit_price"))).alias("revenue")
    )


def running_total_desc(df: DataFrame, value: str, out: str = "running_total", grand: str | None = None) -> DataFrame:
    """Sum of ``value`` over all rows whose value is greater than or equal
    to the row's own (a RANGE frame: ties share one total). NULL values are
    skipped by the sums and get the grand total. With ``grand`` set, the
    grand total is added as that column.

    A window ordered over the whole table would run in one task. Instead
    equal values are summed first, and each value falls in a bucket computed
    from the value alone, so every evaluation agrees on it. Windows run
    within buckets, and the sums of the buckets above come from a table with
    one row per bucket, a few thousand at most.
    """
    v = F.col("_value")
    values = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("_value")).agg(F.sum(value).alias("_sum"))
    values = values.withColumn("_bucket", F.floor(F.signum(v) * F.log1p(F.abs(v.cast("double"))) * 64))
    above = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = values.groupBy("_bucket").agg(F.sum("_sum").alias("_total"))
    offsets = totals.select("_bucket", F.coalesce(F.sum("_total").over(above), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_bucket").orderBy(v.desc())
    running = values.withColumn("_local", F.sum("_sum").over(local)).join(F.broadcast(offsets), "_bucket")
    running = running.select("_value", (F.col("_local") + F.col("_offset")).alias("_running"))
    everything = F.broadcast(totals.agg(F.sum("_total").alias("_grand")))  # one row
    joined = df.join(running, df[value] == F.col("_value"), "left").crossJoin(everything)
    extra = [F.col("_grand").alias(grand)] if grand else []
    return joined.select(*[df[c] for c in df.columns], F.coalesce("_running", "_grand").alias(out), *extra)


def abc_class(revenue: DataFrame, cut_a: float = S.ABC_CUT_A, cut_b: float = S.ABC_CUT_B) -> DataFrame:
    """ABC class by cumulative share of revenue, by falling revenue.

    ``cum_pct`` is the running total (ties share one) over the grand total,
    rounded to 1 decimal; the cuts apply to the rounded share, own revenue
    included. NULL ``cum_pct`` (zero grand total) gives C.
    """
    joined = running_total_desc(revenue, "revenue", grand="grand_total")
    cum_pct = pct_half_up(F.col("running_total").cast("long"), F.col("grand_total").cast("long"), 1)
    classified = joined.select(
        "sku_id",
        "revenue",
        F.col("running_total").cast("double").alias("running_total"),
        F.col("grand_total").cast("double").alias("grand_total"),
        cum_pct.alias("cum_pct"),
    ).withColumn(
        "abc_class",
        F.when(F.col("cum_pct") <= F.lit(cut_a), F.lit("A"))
        .when(F.col("cum_pct") <= F.lit(cut_b), F.lit("B"))
        .otherwise(F.lit("C")),
    )
    return classified.orderBy(F.col("revenue").desc_nulls_last(), F.col("sku_id"))


def latest_state(ledger: DataFrame) -> DataFrame:
    """Each SKU's own latest ledger row, all columns unchanged.

    A max-by-date aggregate per SKU: it combines map-side, so no SKU's
    history is sorted or gathered in one place.
    """
    others = [c for c in ledger.columns if c not in ("sku_id", "date")]
    return ledger.groupBy("sku_id").agg(F.max("date").alias("date"), *[F.max_by(c, "date").alias(c) for c in others])


def period_lost_sales(ledger: DataFrame) -> DataFrame:
    """Lost-sales value per SKU over all days, rounded to a whole number."""
    return ledger.groupBy("sku_id").agg(round_whole_half_up(F.sum("lost_sales_value")).alias("total_lost_sales"))


def action_list(ledger: DataFrame, dim_sku: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """SKUs stocked out or overstocked on their own latest day, by falling
    money at stake.

    Impact is the SKU's whole-period lost sales if stocked out that day,
    else that day's overstock value. Latest row and period total come from
    one aggregation pass per SKU. ``by`` names extra keys of a ledger that
    holds several backtests (such as ``policy_set``): each is ranked on its
    own, in order of those keys.
    """
    keys = [*by, "sku_id"]
    cols = ["on_hand_units", "reorder_point", "overstock_value", "is_stockout", "is_overstock"]
    flat = ledger.groupBy(*keys).agg(
        *[F.max_by(c, "date").alias(c) for c in cols],
        round_whole_half_up(F.sum("lost_sales_value")).alias("total_lost_sales"),
    )
    flagged = flat.where((F.col("is_stockout") == 1) | (F.col("is_overstock") == 1))
    joined = flagged.join(dim_sku.select("sku_id", "sku_name", "category"), "sku_id", "inner")
    impact = F.when(F.col("is_stockout") == 1, F.col("total_lost_sales")).otherwise(
        F.col("overstock_value").cast("double")
    )
    return joined.select(
        *by,
        "sku_id",
        "sku_name",
        "category",
        "on_hand_units",
        "reorder_point",
        "overstock_value",
        "total_lost_sales",
        "is_stockout",
        "is_overstock",
        impact.alias("impact_value"),
    ).orderBy(*[F.col(k) for k in by], F.col("impact_value").desc_nulls_last(), F.col("sku_id"))


def top_lost_sales(ledger: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` SKUs with the largest lost-sales totals, flagged or not."""
    return (
        period_lost_sales(ledger)
        .select("sku_id", F.col("total_lost_sales").alias("lost"))
        .orderBy(F.col("lost").desc_nulls_last(), F.col("sku_id"))
        .limit(k)
    )


def top_flag_days(ledger: DataFrame, flag: str, units: str, value: str, k: int = 3) -> DataFrame:
    """The ``k`` flagged SKU-days with the highest ``value``."""
    return (
        ledger.where(F.col(flag) == 1)
        .select("sku_id", "date", units, value)
        .orderBy(F.col(value).desc_nulls_last(), F.col("sku_id"), F.col("date"))
        .limit(k)
    )


def top_stockout_days(ledger: DataFrame, k: int = 3) -> DataFrame:
    return top_flag_days(ledger, "is_stockout", "stockout_units", "lost_sales_value", k)


def top_overstock_days(ledger: DataFrame, k: int = 3) -> DataFrame:
    return top_flag_days(ledger, "is_overstock", "overstock_units", "overstock_value", k)
