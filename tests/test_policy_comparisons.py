"""Backtests that compare two policies, against a plain day-by-day
calculation over the cleaned demand."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from compare import duckdb_rows
from one_sku import replay_one
from pyspark.sql import functions as F

from stockflow import schema as S
from stockflow.operators.croston import poisson_quantile
from stockflow.plans import backtesting, inputs, loading


@pytest.fixture(scope="module")
def skus(spark, small_dir):
    return {r.sku_id: r for r in inputs.dim_sku(spark, small_dir).collect()}


@pytest.fixture(scope="module")
def demand(spark, small_dir):
    days = defaultdict(list)
    for r in inputs.series(spark, small_dir).orderBy("sku_id", "date").collect():
        days[r.sku_id].append(r.demand_units)
    return dict(days)


def fitted(values, sku):
    mean = max(sum(values) / len(values), 0.001)
    deviation = math.sqrt(len(values) * sum(v * v for v in values) - sum(values) ** 2) / len(values)
    s = mean * sku.lead_time_days + 1.65 * deviation * math.sqrt(sku.lead_time_days)
    up_to = s + 7 * mean
    return mean, s, max(up_to, 1.0) if sku.tracking_type == S.SERIALISED else up_to


@pytest.mark.parametrize("mean", [0.004, 0.05, 0.3, 1.0, 7.5, 60.0, 900.0])
def test_poisson_quantile(spark, mean):
    n, total = 0, math.exp(-mean)
    while total < 0.95:
        n += 1
        total += math.exp(-mean + n * math.log(mean) - math.lgamma(n + 1))
    assert spark.range(1).select(poisson_quantile(F.lit(mean), 0.95)).first()[0] == n


def test_lowest_reorder_point(spark, small_dir, skus, demand):
    rows = backtesting.reorder_point_fix(spark, small_dir).collect()
    assert {r.sku_id for r in rows} == set(demand)
    for r in rows:
        days, sku = demand[r.sku_id], skus[r.sku_id]
        serialised = sku.tracking_type == S.SERIALISED
        mean, static_s, static_up_to = fitted(days[:120], sku)
        above = math.ceil(round(7 * mean, 9))

        def sold(s):
            return replay_one(days, s, s + above, sku.lead_time_days, serialised)[0].sum()

        needed = r.needed_reorder_point
        assert sold(needed) >= 0.95 * sum(days)
        assert all(sold(s) < 0.95 * sum(days) for s in range(needed))
        assert math.isclose(r.static_reorder_point, static_s, rel_tol=1e-9)
        static = replay_one(days, static_s, static_up_to, sku.lead_time_days, serialised)
        if sku.unit_cost is not None:
            assert math.isclose(r.static_avg_stock_value, static[2].mean() * float(sku.unit_cost), rel_tol=1e-9)


def test_revisions_hold_from_their_day_on(spark, small_dir, skus, demand):
    rows = backtesting.revised_policy_backtest(spark, small_dir).collect()
    assert {r.sku_id for r in rows} == set(demand)
    for r in rows:
        days, sku = demand[r.sku_id], skus[r.sku_id]
        levels, n_revisions = [], 0
        for day in range(len(days)):
            if day == 0:
                level = fitted(days[:120], sku)[1:]
            elif day >= 120 and (day - 120) % 30 == 0:
                level = fitted(days[day - 120 : day], sku)[1:]
                n_revisions += 1
            levels.append(level)
        s, up_to = ([[v] for v in column] for column in zip(*levels))
        sold = replay_one(days, s, up_to, sku.lead_time_days, sku.tracking_type == S.SERIALISED)[0].sum()
        assert (r.n_revisions, r.total_demand) == (n_revisions, sum(days))
        assert r.revised_service_level_pct == pytest.approx(100 * sold / sum(days), abs=0.06)


def test_croston_levels_of_single_units(spark):
    # Wanted one unit every tenth day: size 1, interval 10.
    days = spark.range(1, 121).select(
        F.lit("A").alias("sku_id"),
        F.date_add(F.lit("2025-01-01").cast("date"), F.col("id").cast("int")).alias("date"),
        (F.col("id") % 10 == 0).cast("int").alias("demand_units"),
    )
    dim = spark.createDataFrame([("A", 20)], "sku_id string, lead_time_days int")
    row = backtesting.croston_levels(days, dim).first()
    # A Poisson count of mean 2 stays within 5 with probability 0.983, within 4 with 0.947.
    assert (row.croston_rate, row.reorder_point, row.order_up_to_level) == (0.1, 5.0, 5.7)


def test_croston_backtest_covers_both_desks(spark, small_dir):
    rows = backtesting.croston_policy_backtest(spark, small_dir).collect()
    _, expected = duckdb_rows(small_dir, f"""
        WITH skus AS (SELECT * FROM sku_master UNION ALL SELECT * FROM '{small_dir}/equipment_master.parquet'),
             first AS (SELECT sku_id, arg_min(tracking_type, src_line) AS tracking FROM skus GROUP BY sku_id)
        SELECT sku_id FROM first WHERE tracking = 'serialised' AND sku_id IN (
            SELECT sku_id FROM daily_demand UNION SELECT sku_id FROM '{small_dir}/equipment_demand.parquet')""")
    assert sorted(r.sku_id for r in rows) == sorted(r[0] for r in expected)


def test_sql_over_published_star(spark, small_dir, tmp_path):
    root = str(tmp_path / "star")
    rows = loading.published_star_sql(spark, small_dir, star_root=root).collect()
    star = {name: df.toPandas() for name, df in loading.read_star(spark, root).items()}
    sales = star[S.FACT_DAILY_DEMAND].merge(star[S.DIM_SKU][["sku_id", "category"]], on="sku_id")
    assert sum(r.demand_units for r in rows) == sales.demand_units.sum()
    months = {(c, d.replace(day=1)) for c, d in zip(sales.category, sales.date)}
    assert len(rows) == len({(r.category, r.month) for r in rows}) == len(months)
    counted = loading.query_tables(spark, loading.read_star(spark, root), "SELECT count(*) AS n FROM fact_inventory")
    assert counted.first().n == len(star[S.FACT_INVENTORY])
