"""Streaming jobs: late rows, re-sent lines and restarts give the batch
result, with nothing lost or counted twice."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from stockflow import schema as S
from stockflow.operators.cleaning import clean_daily_demand, clean_dim_sku, clean_ledger
from stockflow.operators.ledger import build_ledger
from stockflow.operators.reports import sku_service_level
from stockflow.operators.series import lines_daily_totals
from stockflow.sources import raw
from stockflow.streaming import jobs


def _land_in_chunks(spark, df, folder, n_chunks, order):
    """Write ``df`` as ``n_chunks`` parquet folders in arrival order; return
    their paths."""
    ranked = df.withColumn("_chunk", F.ntile(n_chunks).over(Window.orderBy(order)))
    paths = []
    for k in range(1, n_chunks + 1):
        path = os.path.join(folder, f"part-{k:03d}")
        ranked.where(F.col("_chunk") == k).drop("_chunk").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _stream_source(folder):
    return os.path.join(folder, "arrived")


def test_ledger_stream_with_restart_equals_batch(spark, data_dir, tmp_path):
    demand = raw.read_daily_demand(spark, data_dir)
    skus = raw.read_sku_master(spark, data_dir)
    chunks = _land_in_chunks(spark, demand, str(tmp_path / "chunks"), 4, "src_line")
    arrived = _stream_source(str(tmp_path))
    state_dir = str(tmp_path / "state")
    for i, chunk in enumerate(chunks):
        spark.read.parquet(chunk).write.parquet(os.path.join(arrived, f"batch-{i}"))
        if i in (1, 3):
            # Stop after two chunks, restart on the same state after the rest.
            query = jobs.start_ledger_stream(spark, arrived + "/*", skus, state_dir, max_files_per_trigger=1)
            query.awaitTermination()
            assert query.exception() is None
    streamed = jobs.current_ledger(spark, state_dir)
    dim = clean_dim_sku(skus)
    expected = build_ledger(dim, clean_daily_demand(demand, dim))
    assert _rows(streamed) == _rows(expected)


def test_ledger_stream_waits_for_a_missing_demand(spark, tmp_path):
    skus = spark.createDataFrame(
        [(k, k, "c", S.NON_SERIALISED, "s", 1.0, 2.0, 3, None, None, None, None, i) for i, k in enumerate("AB")], S.RAW_SKU_MASTER_SCHEMA
    )
    # The copy without a demand arrives first, the valid first row of that day after it.
    batches = [
        [("A", "2025-01-01", 4.0, 1), ("A", "2025-01-02", None, 3), ("B", "2025-01-01", 2.0, 4)],
        [("A", "2025-01-02", 5.0, 2)],
    ]
    arrived, state_dir = _stream_source(str(tmp_path)), str(tmp_path / "state")
    seen = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, S.RAW_DAILY_DEMAND_SCHEMA).write.parquet(os.path.join(arrived, f"batch-{i}"))
        query = jobs.start_ledger_stream(spark, arrived + "/*", skus, state_dir)
        query.awaitTermination()
        assert query.exception() is None
        seen.append(_rows(jobs.current_ledger(spark, state_dir)))
        assert _rows(jobs.waiting_skus(spark, state_dir)) == [[("A",)], []][i]
    demand = spark.createDataFrame(sum(batches, []), S.RAW_DAILY_DEMAND_SCHEMA)
    dim = clean_dim_sku(skus)
    assert {row[0] for row in seen[0]} == {"B"}
    assert seen[1] == _rows(build_ledger(dim, clean_daily_demand(demand, dim)))


def test_ledger_stream_continues_from_its_state(spark, data_dir, tmp_path):
    demand = raw.read_daily_demand(spark, data_dir)
    skus = raw.read_sku_master(spark, data_dir)
    day = F.to_date(F.substring("date", 1, 10))
    # Three feeds by calendar day; one row of the first span comes with the last feed.
    span = F.when(day < "2025-06-01", 0).when(day < "2025-06-03", 1).otherwise(2)
    late = demand.where(day == "2025-03-03").agg(F.min("src_line")).first()[0]
    parts = demand.withColumn("part", F.when(F.col("src_line") == late, 2).otherwise(span))
    arrived, state_dir = _stream_source(str(tmp_path)), str(tmp_path / "state")
    for i in range(3):
        parts.where(F.col("part") == i).drop("part").write.parquet(os.path.join(arrived, f"batch-{i}"))
        query = jobs.start_ledger_stream(spark, arrived + "/*", skus, state_dir)
        query.awaitTermination()
        assert query.exception() is None
    dim = clean_dim_sku(skus)
    expected = build_ledger(dim, clean_daily_demand(demand, dim))
    assert _rows(jobs.current_ledger(spark, state_dir)) == _rows(expected)
    # Only SKUs with late rows, or a short history, wrote days that an earlier batch had written.
    written = spark.read.parquet(f"{state_dir}/{jobs.RESULTS}")
    again = written.groupBy("sku_id", "date").count().where("count > 1").select("sku_id").distinct().count()
    last = written.where("batch_id = 1").groupBy("sku_id").count()
    assert again < last.count() / 2 and last.where("count <= 2").count() > last.count() / 2


def test_sku_service_stream_equals_batch(spark, data_dir, tmp_path):
    ledger = raw.read_stock_ledger(spark, data_dir)
    skus = raw.read_sku_master(spark, data_dir)
    chunks = _land_in_chunks(spark, ledger, str(tmp_path / "chunks"), 3, "src_line")
    arrived = _stream_source(str(tmp_path))
    state_dir = str(tmp_path / "state")
    for i, chunk in enumerate(chunks):
        spark.read.parquet(chunk).write.parquet(os.path.join(arrived, f"batch-{i}"))
        query = jobs.start_sku_service_stream(spark, arrived + "/*", skus, state_dir, max_files_per_trigger=1)
        query.awaitTermination()
    expected = sku_service_level(clean_ledger(ledger, clean_dim_sku(skus)))
    assert _rows(jobs.current_sku_service(spark, state_dir)) == _rows(expected)


def test_daily_demand_stream_counts_lines_once(spark, data_dir, tmp_path):
    lines = raw.read_demand_lines(spark, data_dir)
    # Arrival order is received_at: late lines come last, re-sent copies
    # may arrive in a later batch than the original.
    chunks = _land_in_chunks(spark, lines, str(tmp_path / "chunks"), 3, "received_at")
    arrived = _stream_source(str(tmp_path))
    state_dir = str(tmp_path / "state")
    for i, chunk in enumerate(chunks):
        spark.read.parquet(chunk).write.parquet(os.path.join(arrived, f"batch-{i}"))
        query = jobs.start_daily_demand_stream(spark, arrived + "/*", state_dir, max_files_per_trigger=1)
        query.awaitTermination()
    # Re-running on the same state adds nothing.
    query = jobs.start_daily_demand_stream(spark, arrived + "/*", state_dir)
    query.awaitTermination()
    expected = lines_daily_totals(lines)
    got = jobs.current_daily_demand(spark, state_dir)
    assert _rows(got) == _rows(expected.select("sku_id", "date", "n_lines", "demand_units"))
    assert got.where(F.col("sku_id").isNull()).count() == 0


def test_stream_glob_matches_one_table(data_dir):
    glob = raw.stream_glob(data_dir, S.RAW_DAILY_DEMAND)
    assert glob.endswith("daily_demand.parque[t]")
