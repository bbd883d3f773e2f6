"""Order shortfalls on order lines made up for the tests, against serving them one by one."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from stockflow import schema as S
from stockflow.operators import cleaning
from stockflow.operators.shortfalls import order_shortfalls

DAY = dt.date(2026, 1, 5)
LINES = "line_id long, sku_id string, date date, quantity double, order_ref string, ordered_at timestamp"


def catalogue(spark):
    rows = [(k, "n", "c", S.NON_SERIALISED, "s", cost, 5.0, 3, None, None, None, None, i) for i, (k, cost) in enumerate({"A": 2.0, "B": None}.items())]
    return cleaning.clean_dim_sku(spark.createDataFrame(rows, S.RAW_SKU_MASTER_SCHEMA))


def served_one_by_one(lines, supply):
    left, orders = dict(supply), defaultdict(lambda: [0, 0, 0.0, None])
    for _, sku, day, quantity, _, _ in lines:
        if quantity is not None and quantity < 0 and (sku, day) in left:
            left[sku, day] -= quantity
    for _, sku, day, quantity, order, _ in sorted(lines, key=lambda r: (r[5], r[0])):
        if sku not in "AB" or quantity is None or quantity <= 0:
            continue
        own = orders[order]
        own[0] += 1
        if (sku, day) in left:
            given = min(quantity, left[sku, day])
            left[sku, day] -= given
            if quantity - given >= 0.005:
                own[1] += 1
                own[2] += quantity - given
                if sku == "A":
                    own[3] = (own[3] or 0.0) + 3.0 * (quantity - given)
    return {k: v for k, v in orders.items() if v[1]}


def test_lines_are_served_first_come_first_served(spark):
    rng = random.Random(1)
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    lines = []
    for i in range(400):
        day = rng.randrange(2)
        at = start + dt.timedelta(days=day, minutes=rng.randrange(12), seconds=rng.randrange(3))
        quantity = rng.choice([None, 0.0, -2.5, 1.0, 3.0, 0.25, 7.0])
        lines.append((i, rng.choice("AAABZ"), DAY + dt.timedelta(days=day), quantity, f"SO-{rng.randrange(90)}", at))
    # The second day of A has no stockout; what B could supply ends within a line.
    supply = {("A", DAY): 120.5, ("B", DAY): 10.0, ("B", DAY + dt.timedelta(days=1)): 0.0}
    replayed = [(k, d, units, 1.0) for (k, d), units in supply.items()] + [("A", DAY + dt.timedelta(days=1), 999.0, 0.0)]
    frame = spark.createDataFrame(replayed, "sku_id string, date date, units_sold double, stockout_units double")
    found = order_shortfalls(spark.createDataFrame(lines, LINES), frame, catalogue(spark)).collect()
    expected = served_one_by_one(lines, supply)
    assert {r["order_ref"]: list(r)[1:] for r in found} == {k: pytest.approx(v) for k, v in expected.items()}
    assert any(r["lost_sales_value"] is None for r in found) and len(found) > 20


def test_nothing_short(spark):
    frame = spark.createDataFrame([], "sku_id string, date date, units_sold double, stockout_units double")
    assert order_shortfalls(spark.createDataFrame([], LINES), frame, catalogue(spark)).collect() == []


def test_copies_are_dropped_in_the_only_shuffle_of_whole_lines(spark):
    at = dt.datetime(2026, 1, 5, 9, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([(i % 20, "A", DAY, 2.0, f"SO-{i % 4}", at) for i in range(60)], LINES)
    frame = spark.createDataFrame([("A", DAY, 30.0, 10.0)], "sku_id string, date date, units_sold double, stockout_units double")
    found = order_shortfalls(lines, frame, catalogue(spark))
    assert sum(r["short_units"] for r in found.collect()) == 10.0 and sum(r["n_lines"] for r in found.collect()) == 20
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    dealt = [x for x in plan.splitlines() if "REPARTITION_BY_NUM" in x]
    assert sorted("ReusedExchange" in x for x in dealt) == [False, True]
