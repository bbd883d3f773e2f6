"""Order-line feed reports: late arrivals and lines that cannot count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.dates import utc_day


def late_line_report(lines: DataFrame) -> DataFrame:
    """Per UTC order day: lines, lines that reached the feed on a later day,
    their quantity, and the longest delay in hours. Each ``line_id`` counts
    once."""
    one_per_line = lines.dropDuplicates(["line_id"]).select(
        utc_day(F.col("ordered_at")).alias("date"),
        (utc_day(F.col("received_at")) > utc_day(F.col("ordered_at"))).alias("_late"),
        "quantity",
        ((F.unix_micros("received_at") - F.unix_micros("ordered_at")).cast("double") / F.lit(3_600_000_000.0)).alias("_hours"),
    )
    return one_per_line.groupBy("date").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_if(F.col("_late")).cast("long").alias("n_late"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("quantity"))), F.lit(0.0)).alias("late_quantity"),
        F.max("_hours").alias("max_delay_hours"),
    ).orderBy("date")


def demand_line_quarantine(lines: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """One row per ``line_id`` that cannot count toward SKU demand or was
    re-sent, with the first reason that applies: ``null_sku``,
    ``unknown_sku`` (ids match exactly), ``null_quantity`` or ``resent``.

    Copies are grouped by ``line_id`` with a map-side combining aggregate,
    so a line re-sent many times costs no single task more than others.
    """
    per_line = lines.groupBy("line_id").agg(
        F.first("sku_id", ignorenulls=False).alias("sku_id"),
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.count_if(F.col("quantity").isNull()).alias("_null_qty"),
    )
    known = dim_sku.select("sku_id", F.lit(True).alias("_known"))
    judged = per_line.join(known, "sku_id", "left").withColumn(
        "reason",
        F.when(F.col("sku_id").isNull(), F.lit("null_sku"))
        .when(F.col("_known").isNull(), F.lit("unknown_sku"))
        .when(F.col("_null_qty") > 0, F.lit("null_quantity"))
        .when(F.col("copies") > 1, F.lit("resent")),
    )
    return judged.where(F.col("reason").isNotNull()).select("line_id", "sku_id", "copies", "reason")
