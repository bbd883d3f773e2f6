"""Croston's method against a direct recursion, and order-line jobs on
small made-up lines."""

from __future__ import annotations

import datetime as dt
import math

from stockflow import schema as S
from stockflow.operators import cleaning, series
from stockflow.operators.croston import croston_demand_rate
from stockflow.operators.lines import demand_line_quarantine, late_line_report
from stockflow.operators.series import demand_calendar, demand_series


def croston_by_recursion(values, alpha):
    size = interval = None
    last = -1
    for day, v in enumerate(values):
        if v > 0:
            gap = day - last
            last = day
            if size is None:
                size, interval = float(v), float(gap)
            else:
                size += alpha * (v - size)
                interval += alpha * (gap - interval)
    return size, interval


def test_croston_matches_recursion(spark):
    series = {
        "A": [0, 0, 3, 0, 0, 0, 1, 0, 2, 0, 0, 0, 0, 5, 0, 1],
        "B": [1, 1, 1, 1],
        "C": [0, 0, 0],
    }
    skus = [(k, "n", "c", S.SERIALISED, "s", 1.0, 2.0, 3, None, None, None, None, i) for i, k in enumerate(series)]
    skus.append(("D", "n", "c", S.NON_SERIALISED, "s", 1.0, 2.0, 3, None, None, None, None, 9))
    dim = cleaning.clean_dim_sku(spark.createDataFrame(skus, S.RAW_SKU_MASTER_SCHEMA))
    start = dt.date(2025, 1, 1)
    rows = [(k, start + dt.timedelta(days=i), v) for k, vals in series.items() for i, v in enumerate(vals)]
    rows.append(("D", start, 4))
    demand = spark.createDataFrame(rows, S.FACT_DAILY_DEMAND_SCHEMA)
    got = {r.sku_id: r for r in croston_demand_rate(demand_series(demand), dim, alpha=0.2).collect()}
    assert set(got) == {"A", "B", "C"}
    for k, vals in series.items():
        size, interval = croston_by_recursion(vals, 0.2)
        if size is None:
            assert got[k].croston_rate is None and got[k].n_demand_days == 0
        else:
            assert math.isclose(got[k].smoothed_size, size, rel_tol=1e-12)
            assert math.isclose(got[k].smoothed_interval, interval, rel_tol=1e-12)
            assert math.isclose(got[k].croston_rate, size / interval, rel_tol=1e-12)


def _lines(spark, rows):
    return spark.createDataFrame(rows, S.RAW_DEMAND_LINES_SCHEMA)


def _ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def test_calendar_and_quarantine(spark):
    dim = cleaning.clean_dim_sku(
        spark.createDataFrame([("A", "n", "c", S.NON_SERIALISED, "s", 1.0, 2.0, 3, None, None, None, None, 1)], S.RAW_SKU_MASTER_SCHEMA)
    )
    # Made up for the test: an original and a re-sent copy, a return, a NULL
    # quantity, a lower-cased id, a NULL id and a line ordered before the span.
    lines = _lines(
        spark,
        [
            (1, "SO-1", "A", _ts(1, 23), _ts(3, 1), 2.0, "web", None),
            (1, "SO-1", "A", _ts(1, 23), _ts(3, 1), 2.0, "web", None),
            (2, "SO-2", "A", _ts(1, 5), _ts(1, 6), -1.0, "edi", "return"),
            (3, "SO-3", "A", _ts(2, 5), _ts(2, 6), None, "field", None),
            (4, "SO-4", "a", _ts(2, 5), _ts(2, 6), 9.0, "field", None),
            (5, "SO-5", None, _ts(2, 5), _ts(2, 6), 9.0, "field", None),
            (6, "SO-6", "A", dt.datetime(2025, 12, 31, 12, tzinfo=dt.timezone.utc), _ts(1, 1), 7.0, "web", None),
        ],
    )
    cal = {r.date.day: r.demand_units for r in demand_calendar(lines, dim, "2026-01-01", "2026-01-03").collect()}
    assert cal == {1: 1.0, 2: 0.0, 3: 0.0}
    quarantine = {r.line_id: (r.copies, r.reason) for r in demand_line_quarantine(lines, dim).collect()}
    assert quarantine == {1: (2, "resent"), 3: (1, "null_quantity"), 4: (1, "unknown_sku"), 5: (1, "null_sku")}
    late = {r.date.day: (r.n_lines, r.n_late, r.late_quantity) for r in late_line_report(lines).collect() if r.date.year == 2026}
    assert late[1] == (2, 1, 2.0)


def test_order_lines_never_meet_in_fewer_tasks_than_they_need(spark, monkeypatch):
    monkeypatch.setattr(series, "LINES_PER_PARTITION", 100)
    rows = [(i % 1500, "SO-1", "A", dt.datetime(2026, 1, 1 + i % 3, 9, tzinfo=dt.timezone.utc), None, 1.0, "web", None) for i in range(3000)]
    lines = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.RAW_DEMAND_LINES_SCHEMA))
    assert series.line_partitions(lines) == 31
    found = demand_calendar(lines, spark.createDataFrame([("A",)], "sku_id string"), "2026-01-01", "2026-01-04")
    assert sorted(r.demand_units for r in found.collect()) == [0.0, 500.0, 500.0, 500.0]
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
