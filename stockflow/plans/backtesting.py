"""Policy and backtest jobs over a landed data folder.

Each job takes ``(spark, data_dir)`` plus keyword parameters whose
defaults are the standard policy rules (z = 1.65, 7 review days, a 21-day
overstock buffer, a 120-day fitting window and a 28-day recent mean).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow import schema as S
from stockflow.functions.numeric import pct_of_decimal_sums
from stockflow.operators import cleaning, reports, shortfalls
from stockflow.operators.croston import croston_levels
from stockflow.operators.ledger import ledger_from_series, replay_fitted_policy, replay_policies, value_ledger, with_recent_avg
from stockflow.operators.policy import (
    fit_policy,
    mean_and_std,
    policy_levels,
    reorder_point_refit as _refit,
)
from stockflow.operators.replay import least_reorder_point
from stockflow.operators.replay import policy_replay as _replay
from stockflow.operators.series import demand_calendar as _calendar
from stockflow.operators.series import dated_lines, demand_series, spread_by_sku
from stockflow.plans import inputs
from stockflow.session import output_root
from stockflow.sources import raw
from stockflow.sources.published import publish, read_published


def sku_policy(spark: SparkSession, data_dir: str, z: float = S.DEFAULT_Z, review_days: int = S.DEFAULT_REVIEW_DAYS) -> DataFrame:
    """The static (s, S) policy of each SKU, fitted on its first 120 days."""
    dim = inputs.dim_sku(spark, data_dir)
    return fit_policy(inputs.series(spark, data_dir, dim), dim, z=z, review_days=review_days)


def recent_demand(spark: SparkSession, data_dir: str, window: int = S.DEFAULT_RECENT_WINDOW) -> DataFrame:
    """Trailing 28-day mean demand per SKU and series day."""
    staged = with_recent_avg(inputs.series(spark, data_dir), window)
    return staged.select("sku_id", "date", "demand_units", "recent_avg")


def policy_replay(spark: SparkSession, data_dir: str, policy: DataFrame | None = None) -> DataFrame:
    """Replay each SKU's demand under ``policy`` (by default its fitted
    policy): one row per SKU-day with sales, losses, stock, open order,
    orders and receipts, unrounded.

    ``policy`` needs ``sku_id``, ``reorder_point`` and ``order_up_to_level``.
    """
    dim = inputs.dim_sku(spark, data_dir)
    series = inputs.series(spark, data_dir, dim)
    levels = policy if policy is not None else fit_policy(series, dim)
    levels = levels.select("sku_id", "reorder_point", "order_up_to_level").hint("shuffle_hash")
    staged = series.join(levels, "sku_id", "inner").join(
        dim.select("sku_id", "lead_time_days", "tracking_type"), "sku_id", "inner"
    )
    replayed = _replay(staged, ["sku_id"])
    return replayed.select(
        "sku_id",
        "date",
        F.col("demand_units").cast("int").alias("demand_units"),
        "units_sold",
        "stockout_units",
        "on_hand_units",
        "in_transit_units",
        "order_placed_units",
        "received_units",
    )


def build_backtest_ledger(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The 19-column backtest ledger, lazily, without writing it."""
    dim = inputs.dim_sku(spark, data_dir)
    return ledger_from_series(inputs.series(spark, data_dir, dim), dim, **params)


def ledger_backtest(spark: SparkSession, data_dir: str, out_root: str | None = None, **params) -> DataFrame:
    """Build the backtest ledger, publish it as ``fact_inventory`` and
    return the published table.

    The ledger is written once, sorted by SKU and date within files, and
    reports read the written table rather than recomputing the replay.
    """
    root = out_root or f"{output_root(spark)}/ledger_backtest"
    ledger = build_backtest_ledger(spark, data_dir, **params)
    run_id = publish({S.FACT_INVENTORY: ledger}, root, sort_within={S.FACT_INVENTORY: ["sku_id", "date"]})
    return read_published(spark, root, S.FACT_INVENTORY, schema=S.FACT_INVENTORY_SCHEMA, run_id=run_id)


def demand_calendar(
    spark: SparkSession, data_dir: str, start: str = S.DEFAULT_SPAN_START, end: str = S.DEFAULT_SPAN_END
) -> DataFrame:
    """Daily demand from order lines per catalogue SKU over a fixed span."""
    return _calendar(raw.read_demand_lines(spark, data_dir), inputs.dim_sku(spark, data_dir), start, end)


def _lines_series(lines: DataFrame, dim_sku: DataFrame, start: str, end: str) -> DataFrame:
    """Daily demand from order lines, negative daily totals as 0."""
    return spread_by_sku(_calendar(lines, dim_sku, start, end)).withColumn(
        "demand_units", F.when(F.col("demand_units") < 0, F.lit(0.0)).otherwise(F.col("demand_units"))
    )


def lines_ledger(
    spark: SparkSession, data_dir: str, start: str = S.DEFAULT_SPAN_START, end: str = S.DEFAULT_SPAN_END, **params
) -> DataFrame:
    """The backtest ledger on daily demand built from order lines: every
    catalogue SKU over the whole span, negative daily totals as 0,
    fractional totals kept."""
    dim = inputs.dim_sku(spark, data_dir)
    series = _lines_series(raw.read_demand_lines(spark, data_dir), dim, start, end)
    return ledger_from_series(series, dim, demand_type="double", **params)


def order_shortfalls(
    spark: SparkSession, data_dir: str, start: str = S.DEFAULT_SPAN_START, end: str = S.DEFAULT_SPAN_END
) -> DataFrame:
    """The customer orders that stockouts under the fitted policy would
    have left short, with the units and margin missed."""
    lines, dim = raw.read_demand_lines(spark, data_dir), inputs.dim_sku(spark, data_dir)
    replayed = replay_fitted_policy(_lines_series(lines, dim, start, end), dim)
    return shortfalls.order_shortfalls(dated_lines(lines, start, end, ("order_ref", "ordered_at")), replayed, dim)


def lines_backtest(
    spark: SparkSession, data_dir: str, start: str = S.DEFAULT_SPAN_START, end: str = S.DEFAULT_SPAN_END
) -> DataFrame:
    """The whole backtest from order lines, ending in the action list of
    the latest day."""
    dim = inputs.dim_sku(spark, data_dir)
    return reports.action_list(lines_ledger(spark, data_dir, start, end), dim)


def latest_policies(policies: DataFrame, dim_sku: DataFrame) -> DataFrame:
    """The policy in force per (policy_set, sku_id): latest ``created_at``,
    ties to the smallest ``policy_id``. Pairs with a NULL level, S below s
    or a SKU missing from the catalogue are skipped."""
    order = F.struct(F.col("created_at"), (-F.col("policy_id")).alias("_neg_id"))
    chosen = policies.groupBy("policy_set", "sku_id").agg(
        F.max_by(F.struct("reorder_point", "order_up_to_level"), order).alias("_p")
    )
    valid = chosen.select("policy_set", "sku_id", "_p.reorder_point", "_p.order_up_to_level").where(
        F.col("reorder_point").isNotNull()
        & F.col("order_up_to_level").isNotNull()
        & (F.col("order_up_to_level") >= F.col("reorder_point"))
    )
    return valid.join(dim_sku.select("sku_id"), "sku_id", "left_semi")


def _pair_outcomes(ledger: DataFrame, keys: list[str]) -> DataFrame:
    """Demand, sales, service level, flagged days and money per group."""
    g = ledger.groupBy(*keys).agg(
        F.sum("demand_units").cast("long").alias("total_demand"),
        F.sum("units_sold").alias("_sold"),
        F.count_if(F.col("is_stockout") == 1).cast("long").alias("n_stockout_days"),
        F.count_if(F.col("is_overstock") == 1).cast("long").alias("n_overstock_days"),
        F.sum("lost_sales_value").alias("_lost"),
        F.sum("overstock_value").alias("_over"),
    )
    return g.select(
        *keys,
        "total_demand",
        F.col("_sold").cast("double").alias("units_sold"),
        pct_of_decimal_sums(F.col("_sold"), F.col("total_demand"), 1).alias("service_level_pct"),
        "n_stockout_days",
        "n_overstock_days",
        F.col("_lost").cast("double").alias("lost_sales_value"),
        F.col("_over").cast("double").alias("overstock_value"),
    )


def policy_set_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of every candidate policy set against actual demand,
    keyed by ``policy_set``, ``sku_id`` and ``date``."""
    dim = inputs.dim_sku(spark, data_dir)
    policies = latest_policies(raw.read_reorder_policies(spark, data_dir), dim)
    sized = policies.join(dim.select("sku_id", "lead_time_days"), "sku_id", "inner").select(
        "policy_set",
        "sku_id",
        "reorder_point",
        "order_up_to_level",
        F.lit(None).cast("double").alias("safety_stock"),
        (F.col("lead_time_days") + F.lit(S.DEFAULT_REVIEW_DAYS + S.DEFAULT_OVERSTOCK_BUFFER_DAYS)).cast("int").alias("overstock_days"),
    ).drop("lead_time_days")
    series = with_recent_avg(inputs.series(spark, data_dir, dim)).drop("_pos")
    return replay_policies(series, sized, dim, ["policy_set"])


def policy_set_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service level and money per candidate policy set and SKU."""
    return _pair_outcomes(policy_set_ledger(spark, data_dir), ["policy_set", "sku_id"])


def policy_set_action_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action list of each candidate policy set: SKUs stocked out or
    overstocked on their latest backtest day under that set, by falling
    money at stake, so planners can see what each set would leave to fix."""
    return reports.action_list(policy_set_ledger(spark, data_dir), inputs.dim_sku(spark, data_dir), by=["policy_set"])


def policy_set_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse-wide outcome per candidate policy set."""
    pairs = policy_set_backtest(spark, data_dir)
    g = pairs.groupBy("policy_set").agg(
        F.count(F.lit(1)).cast("long").alias("n_skus"),
        F.sum(F.col("units_sold").cast("decimal(22,2)")).alias("_sold"),
        F.sum("total_demand").cast("long").alias("_demand"),
        F.sum(F.col("lost_sales_value").cast("decimal(24,2)")).alias("_lost"),
        F.sum(F.col("overstock_value").cast("decimal(24,2)")).alias("_over"),
    )
    return g.select(
        "policy_set",
        "n_skus",
        pct_of_decimal_sums(F.col("_sold"), F.col("_demand"), 1).alias("service_level_pct"),
        F.col("_lost").cast("double").alias("lost_sales_value"),
        F.col("_over").cast("double").alias("overstock_value"),
        (F.col("_lost") + F.col("_over")).cast("double").alias("money_at_stake"),
    ).orderBy(F.col("money_at_stake").asc(), F.col("policy_set"))


DEFAULT_SWEEP_Z = (1.28, 1.65, 2.05, 2.33)
DEFAULT_SWEEP_REVIEW_DAYS = (7, 14)


def policy_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    z_values: Sequence[float] = DEFAULT_SWEEP_Z,
    review_days: Sequence[int] = DEFAULT_SWEEP_REVIEW_DAYS,
) -> DataFrame:
    """Warehouse-wide service level and money for each (z, review days)
    pair of the fitted policy.

    The window moments are computed once per SKU; the parameter grid is
    attached to each SKU's moments as a literal array and exploded, so no
    join with a parameter table is needed. Each (z, review, SKU) is one
    replay group.
    """
    dim = inputs.dim_sku(spark, data_dir)
    staged = with_recent_avg(inputs.series(spark, data_dir, dim))
    avg, std = mean_and_std("demand_units", staged.schema["demand_units"].dataType, F.col("_pos") <= F.lit(S.DEFAULT_POLICY_WINDOW))
    moments = staged.groupBy("sku_id").agg(avg.alias("avg_daily"), std.alias("std_daily"))
    series = staged.drop("_pos")
    grid = F.array(*[F.struct(F.lit(float(z)).alias("z"), F.lit(int(r)).alias("review_days")) for z in z_values for r in review_days])
    per_pair = moments.join(dim.select("sku_id", "lead_time_days", "tracking_type"), "sku_id", "inner").select(
        "*", F.explode(grid).alias("_p")
    ).select("*", F.col("_p.z").alias("z"), F.col("_p.review_days").alias("review_days"))
    levels = policy_levels(
        F.col("avg_daily"), F.col("std_daily"), F.col("lead_time_days"), F.col("tracking_type"), F.col("z"), F.col("review_days")
    )
    policies = per_pair.select(
        "z",
        "review_days",
        "sku_id",
        levels["reorder_point"].alias("reorder_point"),
        levels["order_up_to_level"].alias("order_up_to_level"),
        levels["safety_stock"].alias("safety_stock"),
        levels["overstock_days"].alias("overstock_days"),
    )
    ledger = replay_policies(series, policies, dim, ["z", "review_days"])
    g = ledger.groupBy("z", "review_days").agg(
        reports.fill_rate(F.sum("units_sold"), F.sum("demand_units").cast("long")).alias("service_level_pct"),
        F.sum("lost_sales_value").cast("double").alias("total_lost_sales"),
        F.sum("overstock_value").cast("double").alias("total_overstock_value"),
        F.count_if(F.col("is_stockout") == 1).cast("long").alias("stockout_days"),
        F.count_if(F.col("is_overstock") == 1).cast("long").alias("overstock_days"),
    )
    return g.orderBy("z", "review_days")


def reorder_point_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels refitted on each SKU's latest 120 days, next to the levels
    on its latest loaded ledger row."""
    dim = inputs.dim_sku(spark, data_dir)
    latest = reports.latest_state(inputs.ledger(spark, data_dir, dim))
    return _refit(inputs.series(spark, data_dir, dim), dim, latest)


PAIR_MEASURES = ("service_level_pct", "lost_sales_value", "overstock_value")


def _side_by_side(outcomes: DataFrame, keys: list[str], policies: tuple[str, str]) -> DataFrame:
    """One row per ``keys`` and total demand, each measure once per policy."""
    return outcomes.groupBy(*keys, "total_demand").agg(
        *[F.max(F.when(F.col("policy") == p, F.col(m))).alias(f"{p}_{m}") for m in PAIR_MEASURES for p in policies]
    )


def croston_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialised SKUs, those of the equipment desk included, replayed under
    the static policy and under one sized by Croston's method.

    The static policy assumes steady demand; capital units sell now and then.
    The result shows what sizing them by how often and how much they are
    wanted would change in service, lost sales and overstock.
    """
    dim = cleaning.clean_dim_sku(raw.read_in_order(spark, data_dir, [S.RAW_SKU_MASTER, S.RAW_EQUIPMENT_MASTER]))
    demand = cleaning.clean_daily_demand(raw.read_in_order(spark, data_dir, [S.RAW_DAILY_DEMAND, S.RAW_EQUIPMENT_DEMAND]), dim)
    serialised = dim.where(F.col("tracking_type") == S.SERIALISED)
    series = demand_series(demand.join(serialised.select("sku_id"), "sku_id", "left_semi"))
    static = fit_policy(series, serialised)
    croston = croston_levels(series, serialised)
    cover = F.col("lead_time_days") + S.DEFAULT_REVIEW_DAYS + S.DEFAULT_OVERSTOCK_BUFFER_DAYS
    levels = ("sku_id", "reorder_point", "order_up_to_level")
    policies = (
        static.select(F.lit("static").alias("policy"), *levels)
        .unionByName(croston.select(F.lit("croston").alias("policy"), *levels))
        .join(serialised.select("sku_id", cover.cast("int").alias("overstock_days")), "sku_id")
        .withColumn("safety_stock", F.lit(None).cast("double"))
    )
    ledger = replay_policies(with_recent_avg(series).drop("_pos"), policies, serialised, ["policy"])
    compared = _side_by_side(_pair_outcomes(ledger, ["policy", "sku_id"]), ["sku_id"], ("static", "croston"))
    return (
        compared.join(static.select("sku_id", F.col("reorder_point").alias("static_reorder_point")), "sku_id")
        .join(croston.select("sku_id", "croston_rate", F.col("reorder_point").alias("croston_reorder_point")), "sku_id")
        .select(
            "sku_id",
            "total_demand",
            "croston_rate",
            "static_reorder_point",
            "croston_reorder_point",
            *[f"{p}_{m}" for m in PAIR_MEASURES for p in ("static", "croston")],
        )
    )


def revised_policy_backtest(spark: SparkSession, data_dir: str, every: int = 30) -> DataFrame:
    """What fitting the policy anew every ``every`` days, on the 120 days
    before, would have changed against the policy that is never revised.

    Both start with the same levels; revisions begin once the first fitting
    window has passed. Stock and open orders carry over.
    """
    window = S.DEFAULT_POLICY_WINDOW
    dim = inputs.dim_sku(spark, data_dir)
    lookup = dim.select("sku_id", "lead_time_days", "tracking_type", "unit_cost", "unit_price")
    days = with_recent_avg(inputs.series(spark, data_dir, dim).join(lookup, "sku_id"))
    sku = Window.partitionBy("sku_id")
    so_far = sku.orderBy("date")
    demand_type = days.schema["demand_units"].dataType
    first = mean_and_std("demand_units", demand_type, F.col("_pos") <= window, sku)
    before = mean_and_std("demand_units", demand_type, over=so_far.rowsBetween(-window, -1))
    revised = (F.col("_pos") > window) & ((F.col("_pos") - window - 1) % every == 0)
    fitted = days.select(
        "*",
        F.struct(first[0].alias("avg"), first[1].alias("std")).alias("_static"),
        F.when(revised, F.struct(before[0].alias("avg"), before[1].alias("std"))).alias("_fit"),
    ).select(
        "*",
        F.coalesce(F.last("_fit", ignorenulls=True).over(so_far), F.col("_static")).alias("_revised"),
        F.count("_fit").over(sku).cast("int").alias("n_revisions"),
    )
    policies = F.array(*[F.struct(F.lit(p).alias("policy"), F.col(f"_{p}").alias("fit")) for p in ("static", "revised")])
    both = fitted.withColumn("_p", F.explode(policies)).withColumn("policy", F.col("_p.policy"))
    levels = policy_levels(F.col("_p.fit.avg"), F.col("_p.fit.std"), F.col("lead_time_days"), F.col("tracking_type"))
    staged = both.withColumns({k: levels[k] for k in ("safety_stock", "reorder_point", "order_up_to_level", "overstock_days")})
    replayed = _replay(staged.drop("_static", "_fit", "_revised", "_p", "_pos"), ["policy", "sku_id"])
    outcomes = _pair_outcomes(value_ledger(replayed, keep=["policy", "n_revisions"]), ["policy", "sku_id", "n_revisions"])
    compared = _side_by_side(outcomes, ["sku_id", "n_revisions"], ("static", "revised"))
    return compared.select("sku_id", "total_demand", "n_revisions", *[f"{p}_{m}" for m in PAIR_MEASURES for p in ("static", "revised")])


def reorder_point_fix(spark: SparkSession, data_dir: str, share: float = 0.95) -> DataFrame:
    """The lowest reorder point that would have met ``share`` of each SKU's
    demand, next to the fitted one, with the service and the average stock
    value of both."""
    dim = inputs.dim_sku(spark, data_dir)
    series = inputs.series(spark, data_dir, dim)
    static = fit_policy(series, dim)
    # Rounded first: a mean such as 1/7 a day must not ask for a unit more.
    above = F.ceil(F.round(F.col("avg_daily") * S.DEFAULT_REVIEW_DAYS, 9))
    levels = static.select("sku_id", "lead_time_days", above.alias("above")).join(dim.select("sku_id", "tracking_type"), "sku_id")
    needed = least_reorder_point(series, levels, share).join(levels.select("sku_id", "above"), "sku_id")
    policies = static.select(F.lit("static").alias("policy"), "sku_id", "reorder_point", "order_up_to_level").unionByName(
        needed.select(
            F.lit("needed").alias("policy"),
            "sku_id",
            F.col("reorder_point").cast("double"),
            (F.col("reorder_point") + F.col("above")).cast("double").alias("order_up_to_level"),
        )
    )
    lookup = dim.select("sku_id", "lead_time_days", "tracking_type", "unit_cost")
    replayed = _replay(series.join(policies.hint("shuffle_hash"), "sku_id").join(lookup, "sku_id"), ["policy", "sku_id"])
    sold_pct = F.round(100 * F.round(F.sum("units_sold"), 6) / F.nullif(F.sum("demand_units"), F.lit(0)), 1)
    outcomes = replayed.groupBy("policy", "sku_id").agg(
        F.first("reorder_point").alias("reorder_point"),
        sold_pct.alias("service_level_pct"),
        (F.avg("on_hand_units") * F.first("unit_cost")).alias("avg_stock_value"),
    )
    measures = ("reorder_point", "service_level_pct", "avg_stock_value")
    compared = outcomes.groupBy("sku_id").agg(
        *[F.max(F.when(F.col("policy") == p, F.col(m))).alias(f"{p}_{m}") for m in measures for p in ("static", "needed")]
    )
    return compared.withColumn("needed_reorder_point", F.col("needed_reorder_point").cast("long"))
