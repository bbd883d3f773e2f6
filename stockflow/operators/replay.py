"""Day-by-day backtest of an (s, S) policy.

Rules, for each SKU (or each policy and SKU) in date order:

- Opening stock is S, rounded half to even for serialised SKUs; no order is
  open.
- Receive the order due today, if any; it can be sold today.
- Sell ``min(stock, demand)``; the rest is lost, never back-ordered.
- If no order is open and ``stock <= s``, order ``max(0, S - stock)``,
  rounded up for serialised SKUs, due ``L`` days later if positive.
- Emit closing stock; units in transit include today's order.

Today's order depends on stock, which depends on earlier orders and lost
sales, so no window function can express this recurrence. Each group's days
are gathered into one row, bounded by the calendar and not by the data
volume, and an Arrow function replays all groups of a batch together: it
loops over days, with arrays across groups. The state between days is never
rounded.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers need not have this package installed: the replay
# functions travel with the job, by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLAY_COLUMNS = (
    "units_sold",
    "stockout_units",
    "on_hand_units",
    "in_transit_units",
    "order_placed_units",
    "received_units",
)
_REPLAYED_TYPE = pa.list_(pa.struct([(c, pa.float64()) for c in REPLAY_COLUMNS]))
REPLAYED_DAYS = f"array<struct<{', '.join(f'{c}: double' for c in REPLAY_COLUMNS)}>>"


def replay_days(
    demand: np.ndarray,
    s: np.ndarray,
    up_to: np.ndarray,
    lead: np.ndarray,
    serialised: np.ndarray,
    opening: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Replay many groups' daily demand under (s, S, L), a day at a time.

    ``demand``, ``s`` and ``up_to`` have one row per day and one column per
    group, ``lead`` and ``serialised`` one value per group. ``opening`` has the
    stock (NaN to open at S), the open order and the day it is due of each
    group. Returns the replay columns along a new first axis.
    """
    if (lead < 1).any():
        raise ValueError(f"lead time must be at least 1 day, got {lead.min()}")
    out = np.zeros((len(REPLAY_COLUMNS), *demand.shape))
    stock = np.where(serialised, np.rint(up_to[0]), up_to[0])
    on_order = np.zeros(len(lead))
    due = np.full(len(lead), -1)
    if opening is not None:
        carried = ~np.isnan(opening[0])
        stock, on_order, due = (np.where(carried, own, new) for own, new in zip(opening, (stock, on_order, due)))
    for day, wanted in enumerate(demand):
        received = np.where(due == day, on_order, 0.0)
        on_order = on_order - received
        stock = stock + received
        sold = np.minimum(stock, wanted)
        stock = stock - sold
        gap = np.maximum(up_to[day] - stock, 0.0)
        gap = np.where(serialised, np.ceil(gap), gap)
        ordered = np.where((on_order == 0.0) & (stock <= s[day]), gap, 0.0)
        due = np.where(ordered > 0.0, day + lead, due)
        on_order = on_order + ordered
        out[:, day] = sold, wanted - sold, stock, on_order, ordered, received
    return out


#: SKU-days replayed at once: memory depends neither on the batch nor on the calendar.
CELLS = 1_000_000


def _replay_batch(*columns: pa.Array) -> pa.Array:
    """Replay one group per row, as many at a time as ``CELLS`` allows."""
    step = max(1, CELLS // max(1, pc.max(pc.list_value_length(columns[0])).as_py() or 1))
    parts = [_replay_groups(*(c.slice(start, step) for c in columns)) for start in range(0, len(columns[0]), step)]
    return pa.concat_arrays(parts) if parts else pa.array([], _REPLAYED_TYPE)


def _replay_groups(
    demand: pa.Array, s: pa.Array, up_to: pa.Array, lead: pa.Array, serialised: pa.Array, stock: pa.Array, on_order: pa.Array, due: pa.Array
) -> pa.Array:
    """Replay one group per row; shorter groups are padded with idle days."""
    n_days = pc.list_value_length(demand).to_numpy(zero_copy_only=False)
    real = np.arange(n_days.max(initial=1)) < n_days[:, None]

    def by_day(lists: pa.Array) -> np.ndarray:
        padded = np.zeros(real.shape)
        padded[real] = lists.flatten().to_numpy(zero_copy_only=False)
        return np.ascontiguousarray(padded.T)

    out = replay_days(
        by_day(demand),
        by_day(s),
        by_day(up_to),
        lead.to_numpy(zero_copy_only=False),
        serialised.to_numpy(zero_copy_only=False).astype(bool),
        (stock.to_numpy(zero_copy_only=False).astype(float), *(pc.fill_null(c, -1).to_numpy(zero_copy_only=False) for c in (on_order, due))),
    )
    days = pa.StructArray.from_arrays([pa.array(values.T[real]) for values in out], names=list(REPLAY_COLUMNS))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_days)), pa.int32()), days)


def policy_replay(
    series: DataFrame,
    group_keys: list[str],
    reorder_point: str = "reorder_point",
    order_up_to_level: str = "order_up_to_level",
    lead_time: str = "lead_time_days",
    tracking_type: str = "tracking_type",
    demand_col: str = "demand_units",
    opening: str | None = None,
) -> DataFrame:
    """Backtest per group of ``group_keys`` (which include ``sku_id``).

    ``series`` has one row per group and day with the demand and the
    policy in force that day; other columns pass through unchanged. Levels
    may change from day to day: stock and an open order carry over. ``opening``
    names a column, equal on all days of a group, with the ``stock``,
    ``on_order`` units and their ``due`` day at the end of an earlier replay that
    this one continues; NULL starts anew, at S. Adds the six replay columns, unrounded. A NULL lead time or one below 1 fails
    the job.
    """
    L = F.col(lead_time)
    checked_lead = F.when(L.isNull() | (L < 1), F.raise_error(F.concat(F.lit("lead time below 1 day for SKU "), F.col("sku_id")))).otherwise(L)
    passed = [c for c in series.columns if c not in group_keys and c not in ("date", opening)]
    state = F.max(opening) if opening else F.lit(None).cast("struct<stock: double, on_order: double, due: date>")
    day = F.struct(
        "date",
        *passed,
        F.col(demand_col).cast("double").alias("_demand"),
        F.col(reorder_point).cast("double").alias("_s"),
        F.col(order_up_to_level).cast("double").alias("_up_to"),
    )
    groups = series.groupBy(*group_keys).agg(
        F.array_sort(F.collect_list(day)).alias("_day"),
        F.max(checked_lead.cast("int")).alias("_lead"),
        F.max(F.coalesce(F.col(tracking_type) == F.lit("serialised"), F.lit(False))).alias("_serialised"),
        F.min("date").alias("_first"),
        state.alias("_state"),
    )
    state_args = [F.col("_state.stock"), F.col("_state.on_order"), F.date_diff("_state.due", "_first")]
    def batch(
        demand: pa.Array, s: pa.Array, up_to: pa.Array, lead: pa.Array, serialised: pa.Array, stock: pa.Array, on_order: pa.Array, due: pa.Array
    ) -> pa.Array:
        return _replay_batch(demand, s, up_to, lead, serialised, stock, on_order, due)

    replay = F.arrow_udf(batch, REPLAYED_DAYS)
    replayed = groups.withColumn("_replayed", replay("_day._demand", "_day._s", "_day._up_to", "_lead", "_serialised", *state_args))
    days = replayed.select(*group_keys, F.explode(F.arrays_zip("_day", "_replayed")).alias("_both"))
    return days.select(
        *[F.col(c) if c in group_keys else F.col(f"_both._day.{c}").alias(c) for c in series.columns if c != opening],
        *[F.col(f"_both._replayed.{c}").alias(c) for c in REPLAY_COLUMNS],
    )


TRIED_TOGETHER = 256


def least_order_up_to(demand: np.ndarray, lead: int, share: float) -> int:
    """No smaller whole S can sell ``share`` of the whole-number demand.

    Stock and open order together never exceed S, and what is ordered within
    ``lead`` days arrives after them, so no ``lead`` days in a row sell more
    than S. That bounds the sales of the whole series for each way to cut it
    into such spans; S must be enough for all of them.
    """
    least, total = 0, demand.sum()
    for start in range(min(lead, len(demand))):
        spans = np.sort(np.add.reduceat(demand, np.unique(np.append(0, np.arange(start, len(demand), lead)))))
        before = np.cumsum(spans) - spans
        # With S between two span totals, smaller spans sell out and the others sell S each.
        sold = before + spans * np.arange(len(spans), 0, -1)
        i = int(np.searchsorted(sold, share * total))
        if i < len(spans):
            least = max(least, int(np.ceil((share * total - before[i]) / (len(spans) - i) - 1e-6)))
    return least


def least_level_for_losses(demand: np.ndarray, above: int, lead: int, share: float) -> int:
    """No smaller s can sell ``share`` of the whole-number demand, S being ``s + above``.

    No order brings more than S, so many are needed. After each, at most s is
    sold for ``lead - 1`` days, so each loses what these days want beyond s.
    Both fall as s rises.
    """
    total, days = demand.sum(), np.append(0, np.cumsum(demand))
    wanted = (days[lead - 1 :] - days[: len(days) - lead + 1]).min() if len(demand) >= lead else 0
    low, high = 0, int(wanted)
    while low < high:
        s = (low + high) // 2
        orders = max(0.0, np.ceil((share * total - 1e-6) / max(s + above, 1)) - 1)
        low, high = (s + 1, high) if orders * (wanted - s) > (1 - share) * total + 1e-6 else (low, s)
    return low


def _least_level(demand: np.ndarray, above: int, lead: int, serialised: bool, share: float) -> int:
    """The smallest whole s that sells ``share`` of the demand, S being
    ``s + above``. A larger s may sell less, so none above the proven lower
    bound is skipped; the search ends at the total demand at the latest, where
    stock never runs out."""
    first = max(least_order_up_to(demand, lead, share) - above, least_level_for_losses(demand, above, lead, share)) if lead > 0 else 0
    while True:
        s = np.arange(first, first + TRIED_TOGETHER, dtype=float)
        levels = np.broadcast_to(s, (len(demand), len(s)))
        wanted = np.broadcast_to(demand[:, None], levels.shape)
        out = replay_days(wanted, levels, levels + above, np.full(len(s), lead), np.full(len(s), serialised))
        enough = out[0].sum(axis=0) >= share * demand.sum()
        if enough.any():
            return first + int(enough.argmax())
        first += TRIED_TOGETHER


def least_reorder_point(series: DataFrame, levels: DataFrame, share: float) -> DataFrame:
    """The smallest whole reorder point with which each SKU sells at least
    ``share`` of its whole-number demand; 0 for a SKU without demand.

    ``levels`` has, per SKU, ``lead_time_days``, ``tracking_type`` and
    ``above``: by how many whole units S exceeds s.
    """

    def search(demand: pa.Array, above: pa.Array, lead: pa.Array, serialised: pa.Array) -> pa.Array:
        rows = zip(demand, above.to_pylist(), lead.to_pylist(), serialised.to_pylist())
        return pa.array([_least_level(d.values.to_numpy(), a, n, w, share) for d, a, n, w in rows], pa.int64())

    day = F.struct("date", F.col("demand_units").cast("double").alias("units"))
    days = series.groupBy("sku_id").agg(F.array_sort(F.collect_list(day)).alias("_day"))
    found = F.arrow_udf(search, "bigint")(
        "_day.units", F.col("above").cast("int"), F.col("lead_time_days").cast("int"), F.col("tracking_type").eqNullSafe("serialised")
    )
    return days.join(levels, "sku_id").select("sku_id", found.alias("reorder_point"))
