"""The tables behind the stock-health dashboard, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow import schema as S
from stockflow.functions.numeric import round_whole_half_up
from stockflow.operators import reports, summaries
from stockflow.plans import loading
from stockflow.session import output_root
from stockflow.sources.published import publish, read_published


def overview(ledger: DataFrame) -> DataFrame:
    """Service level, flag rates and money totals of the whole warehouse, in one row."""
    figures = [reports.service_level(ledger), summaries.flag_rates(ledger), summaries.money_totals(ledger)]
    first, *others = [df.withColumn("_row", F.lit(1)) for df in figures]
    for other in others:
        first = first.join(other, "_row")
    return first.drop("_row")


def impact_ranks(actions: DataFrame) -> DataFrame:
    """``actions`` with ``impact_rank``: 1 for the largest impact, ties by ``sku_id``, NULL last.

    Rows are numbered within ranges of the impact, and each range goes on
    from the count of rows above it, so no task orders the whole list.
    """
    impact = F.col("impact_value")
    # NULL impacts make up the lowest range: logarithms of doubles stay above -1000.
    ranges = F.coalesce(F.floor(F.signum(impact) * F.log1p(F.abs(impact)) * 64), F.lit(-100_000))
    ranged = actions.withColumn("_range", ranges)
    above = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))  # a few thousand rows at most
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(impact.desc_nulls_last(), "sku_id"))
    numbered = ranged.withColumn("_within", within).join(F.broadcast(offsets), "_range")
    return numbered.withColumn("impact_rank", (F.col("_above") + F.col("_within")).cast("int")).drop("_range", "_within", "_above")


def sku_detail(ledger: DataFrame, dim_sku: DataFrame, abc: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per SKU of the catalogue: class, service, latest stock and what to act on.

    Columns from the ledger are NULL for SKUs without ledger rows; direction,
    impact and rank are NULL for SKUs that need no action.
    """
    per_sku = ledger.groupBy("sku_id").agg(
        reports.fill_rate(F.sum("units_sold"), F.sum("demand_units").cast("long")).alias("service_level_pct"),
        round_whole_half_up(F.sum("lost_sales_value")).alias("total_lost_sales"),
        *[F.max_by(c, "date").alias(c) for c in ("on_hand_units", "days_of_cover", "reorder_point")],
    )
    ranked = impact_ranks(summaries.action_direction(actions)).select("sku_id", "direction", "impact_value", "impact_rank")
    joined = dim_sku.join(per_sku, "sku_id", "left").join(abc.select("sku_id", "abc_class"), "sku_id", "left")
    return joined.join(ranked, "sku_id", "left").select(
        "sku_id",
        "sku_name",
        "category",
        "tracking_type",
        "abc_class",
        "service_level_pct",
        "total_lost_sales",
        "on_hand_units",
        "days_of_cover",
        (F.col("lead_time_days") + S.DEFAULT_REVIEW_DAYS).cast("int").alias("target_days"),
        "reorder_point",
        "direction",
        "impact_value",
        "impact_rank",
    )


def dashboard_publish(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the star, publish the dashboard's four tables from it and return the per-SKU detail.

    ``overview``, ``abc_summary``, ``sku_detail`` and ``action_list`` become
    current together, or not at all.
    """
    root = out_root or f"{output_root(spark)}/dashboard"
    loading.star_load(spark, data_dir, f"{root}/star")
    star = loading.read_star(spark, f"{root}/star")
    ledger, dim = star[S.FACT_INVENTORY], star[S.DIM_SKU]
    abc = reports.abc_class(reports.sku_revenue(ledger, dim))
    actions = reports.action_list(ledger, dim)
    detail = sku_detail(ledger, dim, abc, actions)
    tables = {"overview": overview(ledger), "abc_summary": summaries.abc_summary(abc), "sku_detail": detail, "action_list": actions}
    run_id = publish(tables, root)
    return read_published(spark, root, "sku_detail", schema=detail.schema, run_id=run_id)
