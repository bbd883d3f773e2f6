"""The daily stock ledger a SKU would have had under a policy.

Composes the series, the fitted policy, the trailing demand mean, the
replay, cover and overstock, status flags and money into the 19 columns of
``fact_inventory``:

- ``r = max(recent_avg, 0.1)``; ``days_of_cover = on_hand / r``;
  ``overstock_units = max(0, on_hand - overstock_days * r)``, stock beyond
  recent demand rather than beyond S.
- Flags come from the unrounded units, so a row can be flagged with 0.00
  units.
- Units and policy levels are then rounded half to even to 2 decimals,
  cover to 1. Lost sales are valued at margin (price - cost), stock and
  overstock at cost, each from the rounded units and rounded to 2 decimals.

Plan shape: one shuffle by ``sku_id`` carries the series; the policy fit,
the trailing mean and the replay all run on that partitioning, and the
catalogue lookup joins on the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow import schema as S
from stockflow.functions.numeric import round_half_even
from stockflow.operators.policy import mean_and_std, policy_levels
from stockflow.operators.replay import policy_replay
from stockflow.operators.series import demand_series


def with_recent_avg(series: DataFrame, window: int = S.DEFAULT_RECENT_WINDOW, demand_col: str = "demand_units") -> DataFrame:
    w = Window.partitionBy("sku_id").orderBy("date")
    return series.withColumn(
        "recent_avg", F.avg(F.col(demand_col).cast("double")).over(w.rowsBetween(-(window - 1), 0))
    ).withColumn("_pos", F.row_number().over(w))


def value_ledger(
    replayed: DataFrame, demand_col: str = "demand_units", demand_type: str = "int", keep: list[str] | None = None
) -> DataFrame:
    """Cover, overstock, flags, rounding and money for replayed rows.

    Needs the replay columns plus ``recent_avg``, ``overstock_days``, the
    three policy levels and ``unit_cost`` and ``unit_price``. ``keep``
    columns are carried in front of the 19 ledger columns.
    """
    r = F.greatest(F.col("recent_avg"), F.lit(S.MIN_RECENT_AVG))
    on_hand = F.col("on_hand_units")
    over = F.greatest(F.lit(0.0), on_hand - F.col("overstock_days").cast("double") * r)
    staged = replayed.withColumns(
        {
            "overstock_units": over,
            "days_of_cover": on_hand / r,
            "is_stockout": (F.col("stockout_units") > 0).cast("short"),
            "is_overstock": (over > 0).cast("short"),
        }
    )
    rounded = {c: round_half_even(F.col(c), 2) for c in (*S.LEDGER_UNIT_COLUMNS, *S.LEDGER_POLICY_COLUMNS)}
    rounded["days_of_cover"] = round_half_even(F.col("days_of_cover"), 1)
    staged = staged.withColumns(rounded)
    cost = F.col("unit_cost").cast("double")
    price = F.col("unit_price").cast("double")
    money = {
        "lost_sales_value": round_half_even(F.col("stockout_units") * (price - cost), 2),
        "on_hand_value": round_half_even(F.col("on_hand_units") * cost, 2),
        "overstock_value": round_half_even(F.col("overstock_units") * cost, 2),
    }
    staged = staged.withColumns(money)
    cols = [F.col(k) for k in (keep or [])]
    for f in S.FACT_INVENTORY_SCHEMA.fields:
        if f.name == "demand_units":
            cols.append(F.col(demand_col).cast(demand_type).alias("demand_units"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return staged.select(*cols)


def replay_fitted_policy(
    series: DataFrame,
    dim_sku: DataFrame,
    z: float = S.DEFAULT_Z,
    review_days: int = S.DEFAULT_REVIEW_DAYS,
    buffer_days: int = S.DEFAULT_OVERSTOCK_BUFFER_DAYS,
    window: int = S.DEFAULT_POLICY_WINDOW,
    recent_window: int = S.DEFAULT_RECENT_WINDOW,
    demand_col: str = "demand_units",
) -> DataFrame:
    """Replay a dense daily series under the policy fitted on its first
    ``window`` days, unrounded, with the levels, the recent mean and the
    catalogue's cost and price. Only SKUs of ``dim_sku`` appear."""
    lookup = dim_sku.select("sku_id", "lead_time_days", "tracking_type", "unit_cost", "unit_price")
    staged = with_recent_avg(series.join(lookup, "sku_id", "inner"), recent_window, demand_col)
    avg, std = mean_and_std(
        demand_col, staged.schema[demand_col].dataType, F.col("_pos") <= F.lit(window), Window.partitionBy("sku_id")
    )
    staged = staged.withColumns({"_avg": avg, "_std": std})
    levels = policy_levels(
        F.col("_avg"), F.col("_std"), F.col("lead_time_days"), F.col("tracking_type"), z, review_days, buffer_days
    )
    staged = staged.withColumns({k: levels[k] for k in ("safety_stock", "reorder_point", "order_up_to_level", "overstock_days")})
    return policy_replay(staged.drop("_avg", "_std", "_pos"), ["sku_id"], demand_col=demand_col)


def ledger_from_series(
    series: DataFrame, dim_sku: DataFrame, *fit, demand_col: str = "demand_units", demand_type: str = "int", **params
) -> DataFrame:
    """The 19-column ledger of a dense daily series under its fitted
    policy; further parameters are those of :func:`replay_fitted_policy`."""
    return value_ledger(replay_fitted_policy(series, dim_sku, *fit, demand_col=demand_col, **params), demand_col, demand_type)


_OPENING = T.StructType(
    [T.StructField("stock", T.DoubleType()), T.StructField("on_order", T.DoubleType()), T.StructField("due", T.DateType())]
)
#: What a SKU's ledger needs to go on with its next day.
LEDGER_STATE = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("n_days", T.LongType()),
        T.StructField("opening", _OPENING),
        T.StructField("recent", T.ArrayType(T.DoubleType())),
        T.StructField("safety_stock", T.DoubleType()),
        T.StructField("reorder_point", T.DoubleType()),
        T.StructField("order_up_to_level", T.DoubleType()),
        T.StructField("overstock_days", T.IntegerType()),
    ]
)
_LEVELS = ("safety_stock", "reorder_point", "order_up_to_level", "overstock_days")


def ledger_state(replayed: DataFrame, before: DataFrame | None = None, recent_window: int = S.DEFAULT_RECENT_WINDOW) -> DataFrame:
    """The state of each SKU after its last replayed day, as ``LEDGER_STATE``.

    ``before`` is the state that the replay continued, if any: an order may
    still be open from then, and older days still count in the recent mean.
    """
    days = F.array_sort(F.collect_list(F.struct("date", F.col("demand_units").cast("double").alias("units"))))
    placed = F.max(F.when(F.col("order_placed_units") > 0, F.col("date")))
    last = replayed.groupBy("sku_id").agg(
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.max_by(F.struct(F.col("on_hand_units").alias("stock"), F.col("in_transit_units").alias("on_order")), "date").alias("_end"),
        F.date_add(placed, F.max("lead_time_days").cast("int")).alias("_due"),
        F.transform(days, lambda d: d["units"]).alias("recent"),
        *[F.first(c).alias(c) for c in _LEVELS],
    )
    if before is not None:
        last = last.join(before.select("sku_id", F.struct("n_days", "opening", "recent").alias("_before")), "sku_id").withColumns(
            {
                "n_days": F.col("n_days") + F.col("_before.n_days"),
                "_due": F.coalesce("_due", "_before.opening.due"),
                "recent": F.concat("_before.recent", "recent"),
            }
        )
    held = F.slice("recent", F.greatest(F.size("recent") - recent_window + 2, F.lit(1)), recent_window)
    opening = F.struct("_end.stock", "_end.on_order", F.when(F.col("_end.on_order") > 0, F.col("_due")).alias("due"))
    return last.withColumns({"recent": held, "opening": opening}).select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_STATE])


def continue_replay(state: DataFrame, daily_demand: DataFrame, dim_sku: DataFrame, recent_window: int = S.DEFAULT_RECENT_WINDOW) -> DataFrame:
    """Replay only the days after each SKU's ``state``, as
    :func:`replay_fitted_policy` would have gone on.

    ``daily_demand`` has cleaned demand of later days; days without are idle.
    The levels are those of the state, so its policy must be fully fitted.
    """
    back = F.size("recent") - 1 - F.col("_at")
    held = state.select("sku_id", "last_date", "recent", F.posexplode("recent").alias("_at", "demand_units"))
    held = held.select("sku_id", F.date_sub("last_date", back).alias("date"), F.col("demand_units").cast("int"))
    series = demand_series(held.unionByName(daily_demand.join(state.select("sku_id"), "sku_id", "left_semi")))
    lookup = dim_sku.select("sku_id", "lead_time_days", "tracking_type", "unit_cost", "unit_price")
    staged = with_recent_avg(series.join(lookup, "sku_id"), recent_window).drop("_pos")
    staged = staged.join(state.select("sku_id", "last_date", "opening", *_LEVELS), "sku_id").where("date > last_date").drop("last_date")
    return policy_replay(staged, ["sku_id"], opening="opening")


def build_ledger(
    dim_sku: DataFrame,
    daily_demand: DataFrame,
    z: float = S.DEFAULT_Z,
    review_days: int = S.DEFAULT_REVIEW_DAYS,
    buffer_days: int = S.DEFAULT_OVERSTOCK_BUFFER_DAYS,
    window: int = S.DEFAULT_POLICY_WINDOW,
    recent_window: int = S.DEFAULT_RECENT_WINDOW,
) -> DataFrame:
    """The backtest ledger from the cleaned catalogue and demand fact."""
    return ledger_from_series(
        demand_series(daily_demand), dim_sku, z, review_days, buffer_days, window, recent_window
    )


def replay_policies(
    series_with_recent: DataFrame,
    policies: DataFrame,
    dim_sku: DataFrame,
    policy_keys: list[str],
) -> DataFrame:
    """Replay and value many policies per SKU at once.

    ``series_with_recent`` has ``sku_id, date, demand_units, recent_avg``;
    ``policies`` has ``policy_keys`` (without ``sku_id``), ``sku_id``,
    ``reorder_point``, ``order_up_to_level``, ``safety_stock`` and
    ``overstock_days``. Each policy joins its SKU's series on ``sku_id``,
    so a SKU's days are repeated once per policy of that SKU, and each
    policy and SKU is one replay group. Returns ``policy_keys`` and the 19
    ledger columns.

    The policies side is hashed to the series' SKU partitioning (a shuffled
    hash join built on the policies), so the series never moves again and
    is never broadcast, and the replay keeps the series' parallelism.
    """
    lookup = dim_sku.select("sku_id", "lead_time_days", "tracking_type", "unit_cost", "unit_price")
    staged = series_with_recent.join(policies.hint("shuffle_hash"), "sku_id", "inner").join(lookup, "sku_id", "inner")
    replayed = policy_replay(staged, [*policy_keys, "sku_id"])
    return value_ledger(replayed, keep=policy_keys)
