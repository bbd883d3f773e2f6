"""Summaries over the ledger, the catalogue and the core reports.

Grouped summaries that need a per-SKU attribute (supplier, category, stock
class, ABC class) first aggregate the ledger per SKU, then join the small
per-SKU result to the catalogue and aggregate again: the large side never
shuffles more than once, and a group holding a third of all SKUs is
combined map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow import schema as S
from stockflow.functions.dates import month_start
from stockflow.functions.numeric import pct_half_up, share_of_decimal_sums
from stockflow.operators.reports import fill_rate


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows in each table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sku_mix(dim_sku: DataFrame) -> DataFrame:
    """Catalogue SKUs, split into exactly ``serialised`` and all others."""
    g = dim_sku.agg(
        F.count(F.lit(1)).alias("n_skus"),
        F.count_if(F.col("tracking_type") == F.lit(S.SERIALISED)).alias("n_serialised"),
    )
    return g.select(
        F.col("n_skus").cast("long"),
        F.col("n_serialised").cast("long"),
        (F.col("n_skus") - F.col("n_serialised")).cast("long").alias("n_non_serialised"),
    )


def demand_days(daily_demand: DataFrame) -> DataFrame:
    """Distinct days in the demand fact."""
    return daily_demand.agg(F.count_distinct("date").cast("long").alias("n_days"))


def flag_rates(ledger: DataFrame) -> DataFrame:
    """Stockout and overstock SKU-days, as counts and as a percent of all
    ledger rows (NULL flags count in the total only)."""
    g = ledger.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("is_stockout") == 1).alias("stockout_days"),
        F.count_if(F.col("is_overstock") == 1).alias("overstock_days"),
    )
    return g.select(
        F.col("stockout_days").cast("long"),
        pct_half_up(F.col("stockout_days"), F.col("_n"), 1).alias("stockout_pct"),
        F.col("overstock_days").cast("long"),
        pct_half_up(F.col("overstock_days"), F.col("_n"), 1).alias("overstock_pct"),
    )


def money_totals(ledger: DataFrame) -> DataFrame:
    """Total lost-sales value and total overstock value.

    The overstock total adds a daily balance over days: it is money times
    days, not capital held at one moment.
    """
    return ledger.agg(
        F.sum("lost_sales_value").alias("total_lost_sales"),
        F.sum("overstock_value").alias("total_overstock_value"),
    )


def _per_sku_totals(ledger: DataFrame) -> DataFrame:
    """Per-SKU partial sums that grouped summaries combine again."""
    return ledger.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("units_sold").alias("_sold"),
        F.sum("demand_units").cast("long").alias("_demand"),
        F.sum("lost_sales_value").alias("_lost"),
        F.sum("overstock_value").alias("_over"),
        F.count_if(F.col("is_stockout") == 1).alias("_stockout_days"),
    )


def _grouped_service(per_sku: DataFrame, group: str) -> DataFrame:
    return per_sku.groupBy(group).agg(
        F.count(F.lit(1)).cast("long").alias("n_skus"),
        fill_rate(F.sum("_sold"), F.sum("_demand")).alias("service_level_pct"),
        F.sum("_lost").cast("decimal(24,2)").alias("lost_sales"),
        F.sum("_over").cast("decimal(24,2)").alias("overstock_value"),
        F.sum("_stockout_days").cast("long").alias("stockout_days"),
        F.avg("lead_time_days").alias("avg_lead_time_days") if "lead_time_days" in per_sku.columns else F.lit(None).alias("avg_lead_time_days"),
    )


def serialised_overstock_share(ledger: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Share of overstock value held in serialised SKUs, whole percent."""
    per_sku = ledger.groupBy("sku_id").agg(F.sum("overstock_value").alias("_over"))
    joined = per_sku.join(dim_sku.select("sku_id", "tracking_type"), "sku_id", "left")
    g = joined.agg(
        F.coalesce(F.sum(F.when(F.col("tracking_type") == F.lit(S.SERIALISED), F.col("_over"))), F.lit(0)).cast("decimal(24,2)").alias("serialised_value"),
        F.coalesce(F.sum("_over"), F.lit(0)).cast("decimal(24,2)").alias("total_value"),
    )
    return g.select(
        "serialised_value",
        "total_value",
        share_of_decimal_sums(F.col("serialised_value"), F.col("total_value"), 0).alias("share_pct"),
    )


def stock_class_summary(ledger: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Service level, lost sales and overstock value, serialised against
    all others (NULL and off-list tracking types are non-serialised)."""
    per_sku = _per_sku_totals(ledger).join(dim_sku.select("sku_id", "tracking_type"), "sku_id", "left")
    typed = per_sku.withColumn(
        "tracking_type",
        F.when(F.col("tracking_type") == F.lit(S.SERIALISED), F.lit(S.SERIALISED)).otherwise(F.lit(S.NON_SERIALISED)),
    )
    g = _grouped_service(typed, "tracking_type")
    return g.select("tracking_type", "service_level_pct", "lost_sales", "overstock_value")


def category_summary(ledger: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Service level, money and stockout days per category (NULL is one
    group; SKUs missing from the catalogue fall in it too)."""
    per_sku = _per_sku_totals(ledger).join(dim_sku.select("sku_id", "category"), "sku_id", "left")
    g = _grouped_service(per_sku, "category")
    return g.select("category", "n_skus", "service_level_pct", "lost_sales", "overstock_value", "stockout_days")


def supplier_summary(ledger: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Service level and money per supplier, next to the mean lead time of
    its SKUs (each SKU counted once)."""
    per_sku = _per_sku_totals(ledger).join(dim_sku.select("sku_id", "supplier", "lead_time_days"), "sku_id", "left")
    g = _grouped_service(per_sku, "supplier")
    return g.select("supplier", "n_skus", "avg_lead_time_days", "service_level_pct", "lost_sales", "overstock_value")


def abc_service_level(ledger: DataFrame, abc: DataFrame) -> DataFrame:
    """Service level and money per ABC class; ledger SKUs without a class
    are left out."""
    per_sku = _per_sku_totals(ledger).join(abc.select("sku_id", "abc_class"), "sku_id", "inner")
    g = _grouped_service(per_sku, "abc_class")
    return g.select("abc_class", "n_skus", "service_level_pct", "lost_sales", "overstock_value")


def monthly_service_level(ledger: DataFrame) -> DataFrame:
    """Warehouse service level, stockout days and money per calendar month."""
    g = ledger.groupBy(month_start(F.col("date")).alias("month")).agg(
        fill_rate(F.sum("units_sold"), F.sum("demand_units").cast("long")).alias("service_level_pct"),
        F.count_if(F.col("is_stockout") == 1).cast("long").alias("stockout_days"),
        F.sum("lost_sales_value").cast("decimal(24,2)").alias("lost_sales"),
        F.sum("overstock_value").cast("decimal(24,2)").alias("overstock_value"),
    )
    return g.orderBy("month")


def daily_stock_value(ledger: DataFrame) -> DataFrame:
    """Warehouse totals per day: SKUs with rows, capital in stock,
    overstock value and flagged SKUs."""
    g = ledger.groupBy("date").agg(
        F.count(F.lit(1)).cast("long").alias("n_skus"),
        F.sum("on_hand_value").cast("decimal(24,2)").alias("on_hand_value"),
        F.sum("overstock_value").cast("decimal(24,2)").alias("overstock_value"),
        F.count_if(F.col("is_stockout") == 1).cast("long").alias("n_stockout"),
        F.count_if(F.col("is_overstock") == 1).cast("long").alias("n_overstock"),
    )
    return g.orderBy("date")


def status_episodes(ledger: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days with a stockout (or an
    overstock) flag per SKU, with their length and money.

    Gaps and islands: within a run, date minus the row's rank among the
    SKU's flagged days is constant. The window holds one SKU's flagged
    days, at most one row per day.
    """
    kinds = F.explode(
        F.array(
            F.when(F.col("is_stockout") == 1, F.struct(F.lit("stockout").alias("kind"), F.col("lost_sales_value").alias("value"))),
            F.when(F.col("is_overstock") == 1, F.struct(F.lit("overstock").alias("kind"), F.col("overstock_value").alias("value"))),
        )
    ).alias("_k")
    flagged = ledger.select("sku_id", "date", kinds).where(F.col("_k").isNotNull()).select(
        "sku_id", "date", F.col("_k.kind").alias("kind"), F.col("_k.value").alias("value")
    )
    w = Window.partitionBy("sku_id", "kind").orderBy("date")
    islands = flagged.withColumn("_island", F.date_sub(F.col("date"), F.row_number().over(w)))
    g = islands.groupBy("sku_id", "kind", "_island").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.sum("value").cast("decimal(24,2)").alias("value"),
    )
    return g.select(
        "sku_id",
        "kind",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + F.lit(1)).cast("int").alias("n_days"),
        "value",
    )


def replenishment_summary(ledger: DataFrame) -> DataFrame:
    """Orders placed and receipts per SKU."""
    g = ledger.groupBy("sku_id").agg(
        F.count_if(F.col("order_placed_units") > 0).cast("long").alias("n_orders"),
        F.coalesce(F.sum("order_placed_units"), F.lit(0)).cast("decimal(22,2)").alias("ordered_units"),
        F.count_if(F.col("received_units") > 0).cast("long").alias("n_receipts"),
        F.coalesce(F.sum("received_units"), F.lit(0)).cast("decimal(22,2)").alias("received_units"),
    )
    return g.withColumn(
        "avg_order_units",
        F.when(F.col("n_orders") > 0, F.col("ordered_units").cast("double") / F.col("n_orders").cast("double")),
    )


def inventory_turns(ledger: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """Annualised stock turns per SKU: cost of units sold over the mean
    stock value, scaled to 365 days of ledger rows."""
    joined = ledger.select("sku_id", "units_sold", "on_hand_value").join(
        dim_sku.select("sku_id", "unit_cost"), "sku_id", "inner"
    )
    g = joined.groupBy("sku_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_days"),
        F.sum(F.col("units_sold") * F.col("unit_cost")).cast("double").alias("cost_of_sales"),
        (F.sum("on_hand_value").cast("double") / F.count("on_hand_value").cast("double")).alias("avg_stock_value"),
    )
    turns = F.when(
        F.col("avg_stock_value").isNotNull() & (F.col("avg_stock_value") != 0),
        F.col("cost_of_sales") / F.col("avg_stock_value") * F.lit(365.0) / F.col("n_days").cast("double"),
    )
    return g.withColumn("turns_per_year", turns)


def abc_summary(abc: DataFrame) -> DataFrame:
    """SKU count, SKU share and revenue share of each ABC class, always all
    three classes."""
    classes = abc.sparkSession.createDataFrame([("A",), ("B",), ("C",)], "abc_class string")
    per_class = abc.groupBy("abc_class").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("revenue").alias("_rev"),
    )
    joined = classes.join(per_class, "abc_class", "left")
    # Totals over the (at most three) class rows, so the ABC plan runs once.
    everything = Window.partitionBy()
    n_all = F.coalesce(F.sum("_n").over(everything), F.lit(0))
    grand = F.sum("_rev").over(everything)
    return joined.select(
        "abc_class",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_skus"),
        pct_half_up(F.coalesce(F.col("_n"), F.lit(0)), n_all, 1).alias("sku_pct"),
        pct_half_up(F.coalesce(F.col("_rev"), F.lit(0.0)).cast("long"), grand.cast("long"), 1).alias("revenue_pct"),
    ).orderBy("abc_class")


def action_direction(actions: DataFrame) -> DataFrame:
    return actions.withColumn(
        "direction", F.when(F.col("is_stockout") == 1, F.lit("stockout")).otherwise(F.lit("overstock"))
    )


def action_summary(actions: DataFrame) -> DataFrame:
    """SKUs and impact per action direction."""
    return action_direction(actions).groupBy("direction").agg(
        F.count(F.lit(1)).cast("long").alias("n_skus"),
        F.sum("impact_value").alias("impact_value"),
    )


def abc_action_matrix(abc: DataFrame, actions: DataFrame) -> DataFrame:
    """Where the money at stake sits: actions per ABC class and direction."""
    joined = action_direction(actions).join(abc.select("sku_id", "abc_class"), "sku_id", "inner")
    return joined.groupBy("abc_class", "direction").agg(
        F.count(F.lit(1)).cast("long").alias("n_skus"),
        F.sum("impact_value").alias("impact_value"),
    )


def sku_health(latest: DataFrame, dim_sku: DataFrame, review_days: int = S.DEFAULT_REVIEW_DAYS) -> DataFrame:
    """Latest cover against the cover target, reorder point and flags."""
    joined = latest.join(dim_sku.select("sku_id", "lead_time_days"), "sku_id", "inner")
    return joined.select(
        "sku_id",
        "days_of_cover",
        (F.col("lead_time_days") + F.lit(review_days)).cast("int").alias("target_days"),
        "reorder_point",
        "is_stockout",
        "is_overstock",
    )
