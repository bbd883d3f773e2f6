"""Each job against its DuckDB SQL equivalent over the same raw tables."""

from __future__ import annotations

import pytest
from compare import compare_rows, duckdb_rows

from stockflow.plans import backtesting, loading, reporting, sql_equivalents
from stockflow.streaming import jobs as streaming

JOB_MODULES = (reporting, backtesting, loading, streaming)
ORDERED = {"abc_class", "action_list", "worst_served_skus", "top_lost_sales", "top_stockout_days", "top_overstock_days", "policy_set_action_list"}


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(sql_equivalents.ALL))
def test_job_matches_sql(spark, data_dir, name):
    df = job(name)(spark, data_dir)
    rows = df.collect()
    cols, expected = duckdb_rows(data_dir, sql_equivalents.ALL[name])
    problems = compare_rows(df.columns, rows, cols, expected, ordered=name in ORDERED, abs_tol=1e-6)
    assert not problems, problems
