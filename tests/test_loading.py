"""Star load, CSV export round trip and quarantine tables."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest

from stockflow import schema as S
from stockflow.operators import cleaning
from stockflow.plans import loading
from stockflow.sources.published import put_in_place, read_published


def test_star_load_publishes_and_reruns(spark, data_dir, tmp_path):
    root = str(tmp_path / "star")
    first = {r.table_name: r.n_rows for r in loading.star_load(spark, data_dir, root).collect()}
    second = {r.table_name: r.n_rows for r in loading.star_load(spark, data_dir, root).collect()}
    assert first == second
    star = loading.read_star(spark, root)
    assert {k: v.count() for k, v in star.items()} == first
    assert star[S.FACT_INVENTORY].schema == S.FACT_INVENTORY_SCHEMA


def test_star_load_refuses_and_keeps_earlier_star(spark, data_dir, tmp_path):
    root = str(tmp_path / "star")
    loading.star_load(spark, data_dir, root)
    before = loading.read_star(spark, root)[S.FACT_DAILY_DEMAND].count()
    broken = tmp_path / "broken"
    broken.mkdir()
    for table in (S.RAW_SKU_MASTER, S.RAW_STOCK_LEDGER):
        shutil.copy(os.path.join(data_dir, f"{table}.parquet"), broken / f"{table}.parquet")
    # Made up for the test: a demand extract without its demand column.
    spark.read.parquet(os.path.join(data_dir, "daily_demand.parquet")).drop("demand_units").write.parquet(str(broken / "daily_demand.parquet"))
    with pytest.raises(loading.StarLoadError):
        loading.star_load(spark, str(broken), root)
    assert loading.read_star(spark, root)[S.FACT_DAILY_DEMAND].count() == before


def test_odd_demand_fails_cleaning(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    with pytest.raises(Exception):
        loading.clean_daily_demand(spark, odd).collect()
    assert loading.clean_ledger(spark, odd).count() > 0
    audit = {(r.table_name, r.rule): r.violations for r in loading.constraint_audit(spark, odd).collect()}
    assert len(audit) == 10 and audit[("fact_daily_demand", "not_null_demand_units")] > 0


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made up for the test: names with commas, quotes, line breaks, spaces
    # and non-ASCII text, an empty string and a NULL.
    names = ['Filter, "heavy"', "two\nlines", "  padded  ", "Ölfilter – 油", "", None]
    rows = [
        (f"S{i}", n, "cat", "serialised", None, 1.5, 2.25, 3, None, None, None, None, i)
        for i, n in enumerate(names)
    ]
    dim = cleaning.clean_dim_sku(spark.createDataFrame(rows, S.RAW_SKU_MASTER_SCHEMA))
    demand = spark.createDataFrame([("S0", dt.date(2026, 1, 1), 4)], S.FACT_DAILY_DEMAND_SCHEMA)
    ledger = spark.createDataFrame([], S.FACT_INVENTORY_SCHEMA)
    root = str(tmp_path / "csv")
    loading.export_star_csv(spark, {S.DIM_SKU: dim, S.FACT_DAILY_DEMAND: demand, S.FACT_INVENTORY: ledger}, root)
    back = {r.sku_id: r for r in loading.read_star_csv(spark, root, S.DIM_SKU).collect()}
    assert [back[f"S{i}"].sku_name for i in range(len(names))] == names
    assert back["S0"].unit_price == Decimal("2.25")
    assert [tuple(r) for r in loading.read_star_csv(spark, root, S.FACT_DAILY_DEMAND).collect()] == [("S0", dt.date(2026, 1, 1), 4)]


def test_star_csv_export_replaces_the_earlier_one(spark, data_dir, small_dir, tmp_path):
    root = tmp_path / "export"
    loading.star_csv_export(spark, small_dir, str(root))
    counts = {r.table_name: r.n_rows for r in loading.star_csv_export(spark, data_dir, str(root)).collect()}
    assert counts[S.DIM_SKU] == loading.clean_dim_sku(spark, data_dir).count()
    assert counts[S.FACT_INVENTORY] == loading.clean_ledger(spark, data_dir).count()
    assert sorted(os.listdir(root)) == sorted(S.STAR_TABLES)
    assert {t: loading.read_star_csv(spark, str(root), t).count() for t in S.STAR_TABLES} == counts


def test_a_failed_csv_export_leaves_the_earlier_one(spark, small_dir, tmp_path):
    root = str(tmp_path / "export")
    loading.star_csv_export(spark, small_dir, root)
    before = loading.read_star_csv(spark, root, S.DIM_SKU).count()
    with pytest.raises(Exception):  # the demand extract of this folder has a first row without demand
        loading.star_csv_export(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), root)
    assert loading.read_star_csv(spark, root, S.DIM_SKU).count() == before
    with pytest.raises(Exception, match="not-there"):
        put_in_place(spark, str(tmp_path / "not-there"), root)
    assert loading.read_star_csv(spark, root, S.DIM_SKU).count() == before


def test_quarantine_tables_are_published(spark, data_dir, tmp_path):
    root = str(tmp_path / "q")
    rejected = loading.rejected_demand_rows(spark, data_dir, root)
    assert rejected.count() == read_published(spark, root, "rejected_demand_rows").count()
    kept = loading.clean_daily_demand(spark, data_dir).count()
    raw_lines = spark.read.parquet(os.path.join(data_dir, "daily_demand.parquet")).select("src_line").distinct().count()
    assert kept + rejected.count() == raw_lines


def test_raw_read_fills_absent_optional_columns_and_refuses_other_types(spark, data_dir, tmp_path):
    from stockflow.sources import raw

    landed = spark.read.parquet(os.path.join(data_dir, "sku_master.parquet"))
    thin = tmp_path / "thin"
    thin.mkdir()
    # Made up for the test: a catalogue landed without two optional columns.
    landed.drop("supplier", "noise_cv").write.parquet(str(thin / "sku_master.parquet"))
    read = raw.read_sku_master(spark, str(thin))
    assert read.schema == S.RAW_SKU_MASTER_SCHEMA
    rows = read.collect()
    assert len(rows) == landed.count()
    assert all(r.supplier is None and r.noise_cv is None for r in rows)
    assert sum(r.unit_cost is not None for r in rows) == landed.where("unit_cost IS NOT NULL").count()

    retyped = tmp_path / "retyped"
    retyped.mkdir()
    # Made up for the test: lead times landed as text.
    landed.withColumn("lead_time_days", landed["lead_time_days"].cast("string")).write.parquet(
        str(retyped / "sku_master.parquet")
    )
    with pytest.raises(Exception):
        raw.read_sku_master(spark, str(retyped)).collect()
