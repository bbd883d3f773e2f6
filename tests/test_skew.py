"""Cleaning with one hot key: a (SKU, day) holding a third of all raw rows,
spread over many partitions, still keeps exactly the first row of every
key, and the plan combines rows map-side before the shuffle."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from stockflow import schema as S
from stockflow.operators import cleaning


def _demand_rows(seed: int = 7) -> list[tuple]:
    """Made up for the test: 40 SKUs over 28 days with re-sent copies, one
    hot key holding a third of all rows (half of them with a time of day),
    negative and fractional demand, and NULL demand only in later copies."""
    rng = random.Random(seed)
    rows = []
    position = 0
    for sku in range(40):
        for day in range(1, 29):
            position += rng.randint(1, 5)
            rows.append((f"S{sku:02d}", f"2025-01-{day:02d}", float(rng.randint(-3, 40)) + 0.5, position))
    n_base = len(rows)
    for i in range(n_base // 4):
        sku, day, _, first = rows[rng.randrange(n_base)]
        later = first + rng.randint(1, 10_000)
        rows.append((sku, day, None if i % 3 == 0 else float(rng.randint(0, 9)), later))
    hot = []
    n_hot = len(rows) // 2
    for j, hot_position in enumerate(rng.sample(range(1, 10 * n_base), n_hot)):
        time_of_day = " 08:00:00" if j % 2 else ""
        hot.append(("HOT", f"2025-02-01{time_of_day}", float(j % 50), hot_position))
    rows.extend(hot)
    rng.shuffle(rows)
    return rows


def _brute_force(rows: list[tuple], known: set[str]) -> dict[tuple, int]:
    df = pd.DataFrame(rows, columns=["sku_id", "date", "demand_units", "src_line"])
    df["date"] = df["date"].str.slice(0, 10)
    first = df.sort_values("src_line", kind="stable").drop_duplicates(["sku_id", "date"], keep="first")
    first = first[first["sku_id"].isin(known)]
    return {(r.sku_id, r.date): int(max(r.demand_units, 0.0)) for r in first.itertuples()}


def test_hot_key_keeps_first_rows(spark):
    rows = _demand_rows()
    assert sum(r[0] == "HOT" for r in rows) * 3 >= len(rows)
    known = {f"S{i:02d}" for i in range(0, 40, 2)} | {"HOT"}
    expected = _brute_force(rows, known)
    catalogue = spark.createDataFrame([(k, i) for i, k in enumerate(sorted(known))], "sku_id string, src_line long")
    dim = cleaning.clean_dim_sku(
        catalogue.select(
            *[
                F.col(f.name) if f.name in catalogue.columns else F.lit(None).cast(f.dataType).alias(f.name)
                for f in S.RAW_SKU_MASTER_SCHEMA.fields
            ]
        )
    )
    raw = spark.createDataFrame(rows, "sku_id string, date string, demand_units double, src_line long").repartition(16)
    cleaned = cleaning.clean_daily_demand(raw, dim)
    got = {(r.sku_id, r.date.isoformat()): r.demand_units for r in cleaned.collect()}
    assert got == expected
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan
