"""Plan shape: Python only in the replay, no window over a whole table,
filters and column pruning reaching the scans."""

from __future__ import annotations

import re

import pytest

from stockflow.plans import backtesting, loading, reporting

REPLAY_JOBS = {"policy_replay", "build_backtest_ledger", "lines_backtest", "policy_set_backtest", "policy_parameter_sweep"}
PLAIN_JOBS = [
    (reporting, "service_level"),
    (reporting, "action_list"),
    (reporting, "abc_class"),
    (reporting, "status_episodes"),
    (reporting, "category_summary"),
    (reporting, "ledger_consistency_audit"),
    (reporting, "cover_quantiles_approx"),
    (reporting, "croston_demand_rate"),
    (backtesting, "sku_policy"),
    (backtesting, "demand_calendar"),
    (loading, "constraint_audit"),
    (loading, "clean_ledger"),
]
REPLAY = [(backtesting, name) for name in sorted(REPLAY_JOBS)]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if re.search(r"Window \[.*\], \[\], \[", line)]


@pytest.mark.parametrize("module, name", PLAIN_JOBS + REPLAY)
def test_plan_shape(spark, data_dir, module, name):
    plan = plan_text(getattr(module, name)(spark, data_dir))
    assert "BatchEvalPython" not in plan and "InPandas" not in plan
    assert plan.count("ArrowEvalPython") == (1 if name in REPLAY_JOBS else 0)
    for line in unpartitioned_windows(plan):
        # Only the table of per-partition totals (one row per partition) is
        # windowed as a whole.
        assert "_part" in line, line


def test_report_scans_only_needed_columns(spark, data_dir):
    plan = plan_text(reporting.service_level(spark, data_dir))
    ledger_scan = [line for line in plan.splitlines() if "FileScan" in line and "stock_ledger" in line][0]
    read = re.search(r"FileScan parquet \[([^\]]*)\]", ledger_scan).group(1)
    assert sorted(f.split("#")[0] for f in read.split(",")) == ["date", "demand_units", "sku_id", "src_line", "units_sold"]


def test_replay_input_is_not_reshuffled(spark, data_dir):
    plan = plan_text(backtesting.build_backtest_ledger(spark, data_dir))
    below = plan[plan.index("ArrowEvalPython"):]
    first_exchange = below[below.index("Exchange"):].splitlines()[0]
    assert "REPARTITION_BY_NUM" in first_exchange


@pytest.mark.parametrize("name", ["abc_class", "abc_summary", "abc_service_level", "abc_action_matrix"])
def test_abc_reports_build_without_running_jobs(spark, data_dir, name):
    # Totals are part of the plan, so the ledger is not aggregated once per
    # total before the report itself runs.
    tracker = spark.sparkContext.statusTracker()
    group = f"build-{name}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        getattr(reporting, name)(spark, data_dir)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tracker.getJobIdsForGroup(group) == []


def test_audit_scans_each_fact_table_once(spark, data_dir):
    plan = plan_text(loading.constraint_audit(spark, data_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert [sum(table in line for line in scans) for table in ("daily_demand", "stock_ledger")] == [1, 1]
