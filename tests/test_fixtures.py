"""Hand-worked cases for cleaning, policy, replay, cover and reports."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from one_sku import replay_one
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stockflow import schema as S
from stockflow.functions import numeric
from stockflow.operators import cleaning, reports, summaries, validation
from stockflow.operators.ledger import ledger_from_series, value_ledger, with_recent_avg
from stockflow.operators.policy import fit_policy
from stockflow.operators.replay import policy_replay

D = dt.date


def _sku_rows(rows):
    """(sku_id, tracking_type, cost, price, lead_time, src_line) to raw catalogue rows."""
    return [(s, f"name {s}", "cat", t, "sup", c, p, lt, None, None, None, None, src) for s, t, c, p, lt, src in rows]


def raw_skus(spark, rows):
    return spark.createDataFrame(_sku_rows(rows), S.RAW_SKU_MASTER_SCHEMA)


# ---------------------------------------------------------------- cleaning


def test_cleaning_keeps_first_row_and_clips(spark):
    skus = raw_skus(spark, [("A", S.NON_SERIALISED, 60.0, 100.0, 2, 1), ("A", S.NON_SERIALISED, 99.0, 100.0, 2, 2), ("B", S.SERIALISED, 40.0, 50.0, 2, 3)])
    dim = cleaning.clean_dim_sku(skus)
    got = {r.sku_id: float(r.unit_cost) for r in dim.collect()}
    assert got == {"A": 60.0, "B": 40.0}
    demand = spark.createDataFrame(
        [
            ("A", "2026-01-01 08:00:00", 5.0, 1),
            ("A", "2026-01-01 17:00:00", 9.0, 2),
            ("A", "2026-01-02 00:00:00", -4.0, 3),
            ("B", "2026-01-01T00:00:00", 3.9, 4),
            ("Z", "2026-01-01 00:00:00", 7.0, 5),
        ],
        S.RAW_DAILY_DEMAND_SCHEMA,
    )
    clean = sorted(tuple(r) for r in cleaning.clean_daily_demand(demand, dim).collect())
    assert clean == [("A", D(2026, 1, 1), 5), ("A", D(2026, 1, 2), 0), ("B", D(2026, 1, 1), 3)]


def test_cleaning_ignores_read_order(spark):
    skus = raw_skus(spark, [("A", S.NON_SERIALISED, 99.0, 100.0, 2, 2), ("A", S.NON_SERIALISED, 60.0, 100.0, 2, 1)])
    dim = cleaning.clean_dim_sku(skus.repartition(3))
    assert [float(r.unit_cost) for r in dim.collect()] == [60.0]


def _raw_ledger_row(sku, date, on_hand, stockout, value, src):
    row = {f.name: None for f in S.RAW_STOCK_LEDGER_SCHEMA.fields}
    row.update(sku_id=sku, date=date, on_hand_units=on_hand, stockout_units=stockout, on_hand_value=value, src_line=src)
    return tuple(row[f.name] for f in S.RAW_STOCK_LEDGER_SCHEMA.fields)


def test_ledger_clip_keeps_null_and_values(spark):
    skus = raw_skus(spark, [("A", S.NON_SERIALISED, 60.0, 100.0, 2, 1)])
    dim = cleaning.clean_dim_sku(skus)
    raw = spark.createDataFrame(
        [_raw_ledger_row("A", "2026-01-01", -2.0, -1.0, -120.0, 1), _raw_ledger_row("A", "2026-01-02", None, None, None, 2)],
        S.RAW_STOCK_LEDGER_SCHEMA,
    )
    rows = {r.date: r for r in cleaning.clean_ledger(raw, dim).collect()}
    first = rows[D(2026, 1, 1)]
    assert first.on_hand_units == Decimal("0.00") and first.stockout_units == Decimal("0.00")
    assert first.on_hand_value == Decimal("-120.00")
    assert rows[D(2026, 1, 2)].on_hand_units is None


def test_bad_date_fails(spark):
    dim = cleaning.clean_dim_sku(raw_skus(spark, [("A", S.NON_SERIALISED, 1.0, 2.0, 2, 1)]))
    demand = spark.createDataFrame([("A", "2026-02-30", 1.0, 1)], S.RAW_DAILY_DEMAND_SCHEMA)
    with pytest.raises(PySparkException):
        cleaning.clean_daily_demand(demand, dim).collect()


def test_null_demand_fails(spark):
    dim = cleaning.clean_dim_sku(raw_skus(spark, [("A", S.NON_SERIALISED, 1.0, 2.0, 2, 1)]))
    demand = spark.createDataFrame([("A", "2026-01-01", None, 1)], S.RAW_DAILY_DEMAND_SCHEMA)
    with pytest.raises(PySparkException):
        cleaning.clean_daily_demand(demand, dim).collect()


def test_null_demand_of_a_dropped_row_does_not_fail(spark):
    dim = cleaning.clean_dim_sku(raw_skus(spark, [("A", S.NON_SERIALISED, 1.0, 2.0, 2, 1)]))
    demand = spark.createDataFrame([("A", "2026-01-01", 4.0, 1), ("A", "2026-01-01", None, 2), ("Z", "2026-01-01", None, 3)], S.RAW_DAILY_DEMAND_SCHEMA)
    assert [r.demand_units for r in cleaning.clean_daily_demand(demand, dim).collect()] == [4]


def test_column_problems():
    problems = validation.column_problems(
        {
            S.RAW_SKU_MASTER: ["sku_id", "category", "tracking_type", "unit_cost", "unit_price", "lead_time_days", "colour"],
            S.RAW_DAILY_DEMAND: ["sku_id", "date", "src_line"],
            S.RAW_STOCK_LEDGER: ["sku_id", "date", "on_hand_units", "stockout_units", "Units_Sold"],
        }
    )
    assert sorted(problems) == [
        ("daily_demand", "demand_units", "missing"),
        ("sku_master", "colour", "unknown"),
        ("stock_ledger", "Units_Sold", "unknown"),
    ]


# ------------------------------------------------------------------ policy


def _series(spark, sku, values, start=D(2025, 1, 1)):
    return spark.createDataFrame(
        [(sku, start + dt.timedelta(days=i), int(v)) for i, v in enumerate(values)],
        "sku_id string, date date, demand_units int",
    )


@pytest.mark.parametrize(
    "values, tracking, lead, mu, sigma, ss, s, up_to, target, over",
    [
        ([2, 6] * 60 + [100] * 30, S.NON_SERIALISED, 4, 4.0, 2.0, 6.6, 22.6, 50.6, 11, 32),
        ([0] * 50, S.SERIALISED, 9, 0.001, 0.0, 0.0, 0.009, 1.0, 16, 37),
        ([0] * 50, S.NON_SERIALISED, 9, 0.001, 0.0, 0.0, 0.009, 0.016, 16, 37),
        ([0] * 9 + [10], S.NON_SERIALISED, 1, 1.0, 3.0, 4.95, 5.95, 12.95, 8, 29),
    ],
)
def test_policy_fit(spark, values, tracking, lead, mu, sigma, ss, s, up_to, target, over):
    dim = cleaning.clean_dim_sku(raw_skus(spark, [("A", tracking, 1.0, 2.0, lead, 1)]))
    row = fit_policy(_series(spark, "A", values), dim).collect()[0]
    for got, want in [(row.avg_daily, mu), (row.std_daily, sigma), (row.safety_stock, ss), (row.reorder_point, s), (row.order_up_to_level, up_to)]:
        assert math.isclose(got, want, abs_tol=1e-9), (got, want)
    assert (row.target_days, row.overstock_days) == (target, over)


def test_recent_mean(spark):
    values = [28] + [0] * 40
    rows = sorted(with_recent_avg(_series(spark, "A", values)).collect(), key=lambda r: r.date)
    assert [rows[i].recent_avg for i in (0, 1, 27, 28)] == [28.0, 14.0, 1.0, 0.0]


# ------------------------------------------------------------------ replay

NON_SERIAL_CASE = [
    (3, 0, 3, 0, 7.5, 0, 0),
    (3, 0, 3, 0, 4.5, 6, 6),
    (4, 0, 4, 0, 0.5, 0, 6),
    (2, 6, 2, 0, 4.5, 6, 6),
    (0, 0, 0, 0, 4.5, 0, 6),
    (12, 6, 10.5, 1.5, 0, 10.5, 10.5),
    (1, 0, 0, 1, 0, 0, 10.5),
    (1, 10.5, 1, 0, 9.5, 0, 0),
]
SERIAL_CASE = [(1, 0, 1, 0, 1, 0, 0), (1, 0, 1, 0, 0, 3, 3), (1, 0, 0, 1, 0, 0, 3), (0, 3, 0, 0, 3, 0, 0)]


@pytest.mark.parametrize("case, s, up_to, lead, serial", [(NON_SERIAL_CASE, 4.5, 10.5, 2, False), (SERIAL_CASE, 0.6, 2.5, 2, True)])
def test_replay_cases(case, s, up_to, lead, serial):
    demand = [row[0] for row in case]
    sold, lost, on_hand, transit, ordered, received = replay_one(demand, s, up_to, lead, serial)
    for i, (_, rec, sd, so, oh, od, tr) in enumerate(case):
        got = (received[i], sold[i], lost[i], on_hand[i], ordered[i], transit[i])
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(got, (rec, sd, so, oh, od, tr))), (i, got)


def test_replay_on_spark_matches_case(spark):
    series = _series(spark, "A", [r[0] for r in NON_SERIAL_CASE]).select(
        "*",
        F.lit(4.5).alias("reorder_point"),
        F.lit(10.5).alias("order_up_to_level"),
        F.lit(2).alias("lead_time_days"),
        F.lit(S.NON_SERIALISED).alias("tracking_type"),
    )
    rows = sorted(policy_replay(series, ["sku_id"]).collect(), key=lambda r: r.date)
    assert [r.on_hand_units for r in rows] == [r[4] for r in NON_SERIAL_CASE]
    assert [r.in_transit_units for r in rows] == [r[6] for r in NON_SERIAL_CASE]


def test_replay_rejects_short_lead_time(spark):
    with pytest.raises(ValueError):
        replay_one([1.0, 2.0], 1.0, 3.0, 0, False)
    series = _series(spark, "A", [1, 2]).select(
        "*", F.lit(1.0).alias("reorder_point"), F.lit(3.0).alias("order_up_to_level"), F.lit(0).alias("lead_time_days"), F.lit("x").alias("tracking_type")
    )
    with pytest.raises(PySparkException):
        policy_replay(series, ["sku_id"]).collect()


# ------------------------------------------------------- cover, flags, value


def _valued(spark, on_hand, recent, lead, stockout=0.0, cost=60.0, price=100.0):
    row = {
        "sku_id": "A",
        "date": D(2026, 1, 1),
        "demand_units": 0,
        "units_sold": 0.0,
        "stockout_units": stockout,
        "on_hand_units": on_hand,
        "in_transit_units": 0.0,
        "order_placed_units": 0.0,
        "received_units": 0.0,
        "recent_avg": recent,
        "overstock_days": lead + S.DEFAULT_REVIEW_DAYS + S.DEFAULT_OVERSTOCK_BUFFER_DAYS,
        "reorder_point": 1.0,
        "order_up_to_level": 2.0,
        "safety_stock": 0.5,
        "unit_cost": cost,
        "unit_price": price,
    }
    df = spark.createDataFrame([tuple(row.values())], list(row.keys()))
    return value_ledger(df).collect()[0]


@pytest.mark.parametrize(
    "on_hand, recent, lead, cover, over, flag",
    [(4.0, 0.0, 2, "40.0", "1.00", 1), (60.0, 2.0, 2, "30.0", "0.00", 0), (60.004, 2.0, 2, "30.0", "0.00", 1), (51.0, 34 / 28, 14, "42.0", "0.00", 1)],
)
def test_cover_and_flags(spark, on_hand, recent, lead, cover, over, flag):
    row = _valued(spark, on_hand, recent, lead)
    assert (row.days_of_cover, row.overstock_units, row.is_overstock) == (Decimal(cover), Decimal(over), flag)


def test_valuation(spark):
    lost = _valued(spark, 0.0, 1.0, 2, stockout=1.5)
    assert lost.lost_sales_value == Decimal("60.00") and lost.is_stockout == 1
    stock = _valued(spark, 4.5, 1.0, 2)
    assert stock.on_hand_value == Decimal("270.00")
    over = _valued(spark, 4.0, 0.0, 2)
    assert over.overstock_value == Decimal("60.00")


# ---------------------------------------------------------------- reports

REPORT_LEDGER = [
    ("A", D(2026, 1, 1), 6, 5, 1, 0, 40, 0),
    ("A", D(2026, 1, 2), 5, 3, 1, 0, 80, 0),
    ("B", D(2026, 1, 1), 4, 3, 1, 0, 10, 0),
    ("B", D(2026, 1, 2), 0, 0, 0, 1, 0, 80),
    ("C", D(2026, 1, 1), 4, 2, 1, 0, 10, 0),
    ("C", D(2026, 1, 2), 3, 3, 0, 0, 0, 0),
    ("D", D(2026, 1, 1), 0, 0, 0, 1, 0, 20),
    ("D", D(2026, 1, 2), 0, 0, 0, 1, 0, 20),
]


@pytest.fixture(scope="module")
def report_star(spark):
    skus = raw_skus(
        spark,
        [("A", S.NON_SERIALISED, 60.0, 100.0, 2, 1), ("B", S.SERIALISED, 40.0, 50.0, 2, 2), ("C", S.NON_SERIALISED, 5.0, 10.0, 2, 3), ("D", S.NON_SERIALISED, 10.0, 20.0, 2, 4)],
    )
    dim = cleaning.clean_dim_sku(skus)
    rows = []
    for sku, day, demand, sold, so, ov, lost, over_value in REPORT_LEDGER:
        row = {f.name: None for f in S.FACT_INVENTORY_SCHEMA.fields}
        row.update(
            sku_id=sku,
            date=day,
            demand_units=demand,
            units_sold=Decimal(sold),
            is_stockout=so,
            is_overstock=ov,
            lost_sales_value=Decimal(lost),
            overstock_value=Decimal(over_value),
        )
        rows.append(tuple(row[f.name] for f in S.FACT_INVENTORY_SCHEMA.fields))
    return dim, spark.createDataFrame(rows, S.FACT_INVENTORY_SCHEMA)


def test_service_levels(report_star):
    dim, led = report_star
    assert reports.service_level(led).collect()[0].service_level_pct == 72.7
    worst = [(r.sku_id, r.service_level_pct) for r in reports.worst_served_skus(led).collect()]
    assert worst == [("D", None), ("C", 71.4), ("A", 72.7), ("B", 75.0)]
    classes = {r.tracking_type: r.service_level_pct for r in summaries.stock_class_summary(led, dim).collect()}
    assert classes == {"serialised": 75.0, "non-serialised": 72.2}


def test_revenue_and_abc(report_star):
    dim, led = report_star
    revenue = reports.sku_revenue(led, dim)
    assert {r.sku_id: r.revenue for r in revenue.collect()} == {"A": 800.0, "B": 150.0, "C": 50.0, "D": 0.0}
    abc = reports.abc_class(revenue).collect()
    assert [(r.sku_id, r.cum_pct, r.abc_class) for r in abc] == [("A", 80.0, "A"), ("B", 95.0, "B"), ("C", 100.0, "C"), ("D", 100.0, "C")]
    summary = {r.abc_class: (r.n_skus, r.sku_pct, r.revenue_pct) for r in summaries.abc_summary(reports.abc_class(revenue)).collect()}
    assert summary == {"A": (1, 25.0, 80.0), "B": (1, 25.0, 15.0), "C": (2, 50.0, 5.0)}


def test_actions_and_top_k(report_star):
    dim, led = report_star
    actions = reports.action_list(led, dim)
    assert [(r.sku_id, r.impact_value) for r in actions.collect()] == [("A", 120.0), ("B", 80.0), ("D", 20.0)]
    assert {r.direction: r.n_skus for r in summaries.action_summary(actions).collect()} == {"stockout": 1, "overstock": 2}
    assert [(r.sku_id, r.lost) for r in reports.top_lost_sales(led).collect()] == [("A", 120.0), ("B", 10.0), ("C", 10.0), ("D", 0.0)]
    assert [(r.sku_id, r.date.day) for r in reports.top_stockout_days(led).collect()] == [("A", 2), ("A", 1), ("B", 1)]
    assert [(r.sku_id, r.date.day) for r in reports.top_overstock_days(led).collect()] == [("B", 2), ("D", 1), ("D", 2)]


def test_summaries(report_star):
    dim, led = report_star
    assert tuple(summaries.sku_mix(dim).collect()[0]) == (4, 1, 3)
    assert tuple(summaries.flag_rates(led).collect()[0]) == (4, 50.0, 3, 37.5)
    assert tuple(summaries.money_totals(led).collect()[0]) == (Decimal("140.00"), Decimal("120.00"))
    share = summaries.serialised_overstock_share(led, dim).collect()[0]
    assert (share.serialised_value, share.total_value, share.share_pct) == (Decimal("80.00"), Decimal("120.00"), 67.0)


@pytest.mark.parametrize(
    "revenues, cum, classes",
    [
        ([70, 10, 10, 10], [70.0, 100.0, 100.0, 100.0], ["A", "C", "C", "C"]),
        ([8004, 1996], [80.0, 100.0], ["A", "C"]),
        ([8005, 1995], [80.1, 100.0], ["B", "C"]),
        ([85, 15], [85.0, 100.0], ["B", "C"]),
        ([0, 0], [None, None], ["C", "C"]),
    ],
)
def test_abc_edges(spark, revenues, cum, classes):
    revenue = spark.createDataFrame([(f"S{i}", float(v)) for i, v in enumerate(revenues)], "sku_id string, revenue double")
    rows = reports.abc_class(revenue).collect()
    assert [r.cum_pct for r in rows] == cum
    assert [r.abc_class for r in rows] == classes


def test_running_total_spans_partitions(spark):
    values = [float(v % 37) for v in range(500)]
    df = spark.createDataFrame([(f"S{i:04d}", v) for i, v in enumerate(values)], "sku_id string, revenue double")
    got = {r.sku_id: r.running_total for r in reports.running_total_desc(df, "revenue").collect()}
    for i, v in enumerate(values):
        assert got[f"S{i:04d}"] == sum(x for x in values if x >= v)


def test_ledger_from_series_flags_fixture_shape(spark):
    dim = cleaning.clean_dim_sku(raw_skus(spark, [("A", S.NON_SERIALISED, 60.0, 100.0, 2, 1)]))
    ledger = ledger_from_series(_series(spark, "A", [3, 3, 4, 2, 0, 12, 1, 1]), dim).collect()
    assert len(ledger) == 8
    assert all(not (r.is_stockout == 1 and r.is_overstock == 1) for r in ledger)


def test_running_total_of_a_large_catalogue(spark):
    """Totals equal a plain ordered window over 400,000 SKUs with a long tail and ties."""
    revenue = spark.range(400_000).selectExpr("id AS sku_id", "CAST(floor(pow(id % 300000, 1.7) / 7) AS DOUBLE) AS revenue").toPandas()
    got = reports.running_total_desc(spark.createDataFrame(revenue), "revenue").toPandas().set_index("sku_id")["running_total"]
    by_value = revenue.groupby("revenue")["revenue"].sum().sort_index(ascending=False).cumsum()
    assert (got.sort_index().to_numpy() == revenue["revenue"].map(by_value).to_numpy()).all()


@pytest.mark.parametrize("broadcast", ["-1", "10485760"])
def test_bad_date_of_unknown_sku_fails(spark, broadcast):
    """A bad date fails whether or not the catalogue can be broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        dim = spark.createDataFrame([("A-1",)], "sku_id string")
        rows = [("A-1", "2024-06-01", 1.0, 1), ("Z-9", "2024-06-31", 1.0, 2)]
        with pytest.raises(Exception, match="date"):
            cleaning.clean_daily_demand(spark.createDataFrame(rows, "sku_id string, date string, demand_units double, src_line long"), dim).collect()
        rows = [("A-1", "2024-06-01", 1.0, 1), ("Z-9", "2024-06-30", None, 2)]
        kept = cleaning.clean_daily_demand(spark.createDataFrame(rows, "sku_id string, date string, demand_units double, src_line long"), dim)
        assert kept.count() == 1
        rows[1] = ("A-1", "2024-06-30", None, 2)
        bad = cleaning.clean_daily_demand(spark.createDataFrame(rows, "sku_id string, date string, demand_units double, src_line long"), dim)
        with pytest.raises(Exception, match="NULL demand_units"):
            bad.select("date").distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("total", [5 * 10**15, 10**18])
def test_percentages_of_very_large_totals(spark, total):
    df = spark.createDataFrame([(total // 2000, total)], "part long, whole long")
    got = df.select(numeric.pct_half_up(F.col("part"), F.col("whole"), 1), numeric.pct_half_up(F.col("whole"), F.col("whole"), 1)).first()
    assert tuple(got) == (0.1, 100.0)  # 0.05 is a tie and rounds away from zero
