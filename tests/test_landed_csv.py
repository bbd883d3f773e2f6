"""Landed CSV reader: header checks, by-name conforming and exact source
positions across files and splits."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from stockflow import schema as S
from stockflow.operators import cleaning
from stockflow.sources import raw
from stockflow.sources.landed_csv import LandedColumnsError, conform_schema, read_landed_csv


def _raw_frame(spark, data_dir, table) -> pd.DataFrame:
    return raw.read_raw(spark, data_dir, table).toPandas().sort_values(S.SOURCE_POSITION).reset_index(drop=True)


def test_catalogue_round_trip_cleans_the_same(spark, data_dir, tmp_path):
    landed = _raw_frame(spark, data_dir, S.RAW_SKU_MASTER)
    path = str(tmp_path / "skus.csv")
    landed.drop(columns=[S.SOURCE_POSITION]).to_csv(path, index=False)
    got = read_landed_csv(spark, path, S.RAW_SKU_MASTER)
    positions = [r.src_line for r in got.orderBy(S.SOURCE_POSITION).collect()]
    assert positions == list(range(1, len(landed) + 1))
    from_csv = cleaning.clean_dim_sku(got).orderBy("sku_id").collect()
    from_parquet = cleaning.clean_dim_sku(raw.read_sku_master(spark, data_dir)).orderBy("sku_id").collect()
    assert from_csv == from_parquet


def test_positions_follow_files_then_lines_across_splits(spark, data_dir, tmp_path):
    landed = _raw_frame(spark, data_dir, S.RAW_DAILY_DEMAND).drop(columns=[S.SOURCE_POSITION])
    folder = tmp_path / "demand"
    folder.mkdir()
    parts = [landed.iloc[i::3] for i in range(3)]
    expected = {}
    position = 0
    for i, part in enumerate(parts):
        part.to_csv(folder / f"part-{i}.csv", index=False)
        for row in part.itertuples(index=False):
            position += 1
            expected[position] = (row.sku_id, row.date)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_landed_csv(spark, str(folder), S.RAW_DAILY_DEMAND)
        got = {r.src_line: (r.sku_id, r.date) for r in df.collect()}
        n_splits = df.rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert n_splits > 3
    assert got == expected


def test_odd_rows_and_column_order(spark, tmp_path):
    path = tmp_path / "odd.csv"
    # Made up for the test: quoted commas and quotes, an empty field, a
    # repeated key, columns out of order and optional columns left out.
    path.write_text(
        "unit_price,sku_id,tracking_type,category,unit_cost,lead_time_days,sku_name\n"
        '10.5,A-1,serialised,"Fans, desk",4.25,3,"The ""big"" fan"\n'
        "7,B-2,non-serialised,Heaters,,5,\n"
        "8,A-1,serialised,Fans,4.0,2,copy\n"
    )
    rows = read_landed_csv(spark, str(path), S.RAW_SKU_MASTER).orderBy(S.SOURCE_POSITION).collect()
    assert [r.src_line for r in rows] == [1, 2, 3]
    assert rows[0].category == "Fans, desk" and rows[0].sku_name == 'The "big" fan'
    assert rows[1].unit_cost is None and rows[1].sku_name is None and rows[1].supplier is None
    assert rows[0].lead_time_days == 3 and rows[0].unit_price == 10.5
    dim = cleaning.clean_dim_sku(read_landed_csv(spark, str(path), S.RAW_SKU_MASTER))
    assert {r.sku_id: r.lead_time_days for r in dim.collect()} == {"A-1": 3, "B-2": 5}


def test_quoted_line_breaks_with_multi_line(spark, tmp_path):
    path = tmp_path / "names.csv"
    # Made up for the test: a product name spanning two lines.
    path.write_text(
        "sku_id,sku_name,category,tracking_type,unit_cost,unit_price,lead_time_days\n"
        'A-1,"two\nlines",Fans,serialised,1,2,3\n'
        "B-2,plain,Fans,serialised,1,2,3\n"
    )
    rows = read_landed_csv(spark, str(path), S.RAW_SKU_MASTER, multi_line=True).orderBy(S.SOURCE_POSITION).collect()
    assert [(r.sku_id, r.sku_name, r.src_line) for r in rows] == [("A-1", "two\nlines", 1), ("B-2", "plain", 2)]


def test_missing_and_unknown_columns_fail_by_name(spark, tmp_path):
    missing = tmp_path / "missing.csv"
    missing.write_text("sku_id,date\nA-1,2024-06-01\n")
    with pytest.raises(LandedColumnsError, match="demand_units"):
        read_landed_csv(spark, str(missing), S.RAW_DAILY_DEMAND)
    unknown = tmp_path / "unknown.csv"
    unknown.write_text("sku_id,date,demand_units,colour\nA-1,2024-06-01,3,red\n")
    with pytest.raises(LandedColumnsError, match="colour"):
        read_landed_csv(spark, str(unknown), S.RAW_DAILY_DEMAND)


def test_missing_file_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_landed_csv(spark, os.path.join(str(tmp_path), "absent.csv"), S.RAW_DAILY_DEMAND)


def test_conform_schema_keeps_given_positions(spark):
    df = spark.createDataFrame([("3", "A-1", "2024-06-01", "7")], "src_line string, sku_id string, date string, demand_units string")
    row = conform_schema(df, S.RAW_DAILY_DEMAND).collect()[0]
    assert (row.sku_id, row.date, row.demand_units, row.src_line) == ("A-1", "2024-06-01", 7.0, 3)


def test_star_load_from_csv_matches_parquet_load(spark, data_dir, tmp_path):
    from stockflow.plans import loading

    csv_dir = tmp_path / "landed"
    csv_dir.mkdir()
    for table in loading.STAR_RAW_TABLES:
        frame = _raw_frame(spark, data_dir, table).drop(columns=[S.SOURCE_POSITION])
        frame.to_csv(csv_dir / f"{table}.csv", index=False)
    from_csv = {r.table_name: r.n_rows for r in loading.star_load_csv(spark, str(csv_dir), str(tmp_path / "a")).collect()}
    from_parquet = {r.table_name: r.n_rows for r in loading.star_load(spark, data_dir, str(tmp_path / "b")).collect()}
    assert from_csv == from_parquet
    a = loading.read_star(spark, str(tmp_path / "a"))
    b = loading.read_star(spark, str(tmp_path / "b"))
    for name in S.STAR_TABLES:
        assert a[name].exceptAll(b[name]).count() == 0 and b[name].exceptAll(a[name]).count() == 0


def test_whole_numbers_with_a_decimal_point_load_and_fractions_fail(spark):
    df = spark.createDataFrame([("A-1", "2024-06-01", "315.0", "2")], "sku_id string, date string, demand_units string, src_line string")
    schema_only = conform_schema(df, S.RAW_DAILY_DEMAND)
    assert schema_only.collect()[0].src_line == 2
    ledger = spark.createDataFrame(
        [("A-1", "2024-06-01", "315.0", "1", "0"), ("A-1", "2024-06-02", None, "1", "0")],
        "sku_id string, date string, demand_units string, on_hand_units string, stockout_units string",
    )
    assert [r.demand_units for r in conform_schema(ledger, S.RAW_STOCK_LEDGER).collect()] == [315, None]
    bad = spark.createDataFrame([("A-1", "2024-06-01", "3.7", "1", "0")], ledger.schema)
    with pytest.raises(Exception, match="not a whole number"):
        conform_schema(bad, S.RAW_STOCK_LEDGER).collect()


def test_part_files_with_other_column_orders_fail(spark, tmp_path):
    folder = tmp_path / "parts"
    folder.mkdir()
    # Made up for the test: two part files of one extract, columns swapped.
    (folder / "part-0.csv").write_text("sku_id,date,demand_units\nA-1,2024-06-01,3\n")
    (folder / "part-1.csv").write_text("date,sku_id,demand_units\n2024-06-02,A-1,4\n")
    with pytest.raises(Exception, match="(?i)header|CSV_HEADER"):
        read_landed_csv(spark, str(folder), S.RAW_DAILY_DEMAND).collect()
