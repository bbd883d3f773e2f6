"""Approximate health overviews: sketches that merge map-side, so one
large group never needs its values gathered or sorted in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.dates import month_start

# Relative rank accuracy of the quantile sketch is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def cover_quantiles_approx(latest: DataFrame, dim_sku: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of latest days of cover per
    category (NULL category is one group), with the exact count."""
    joined = latest.select("sku_id", F.col("days_of_cover").cast("double").alias("cover")).where(
        F.col("cover").isNotNull()
    ).join(dim_sku.select("sku_id", "category"), "sku_id", "inner")
    g = joined.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("n_skus"),
        F.percentile_approx("cover", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("category", "n_skus", F.col("_q")[0].alias("p50_cover"), F.col("_q")[1].alias("p90_cover"))


def stockout_skus_per_month_approx(ledger: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct SKUs stocked out at least once per month; a
    month without stockouts shows exactly 0."""
    return (
        ledger.groupBy(month_start(F.col("date")).alias("month"))
        .agg(F.approx_count_distinct(F.when(F.col("is_stockout") == 1, F.col("sku_id")), rsd).cast("long").alias("n_stockout_skus"))
        .orderBy("month")
    )
