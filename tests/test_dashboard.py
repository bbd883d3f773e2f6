"""The dashboard tables against the reports they are built from."""

from __future__ import annotations

from stockflow.plans import dashboard, inputs, reporting
from stockflow.sources.published import read_published


def by_sku(df, *columns):
    return {r["sku_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_published_tables_agree_with_reports(spark, data_dir, tmp_path):
    root = str(tmp_path / "dashboard")
    detail = dashboard.dashboard_publish(spark, data_dir, root)
    rows = {r["sku_id"]: r for r in detail.collect()}
    assert len(rows) == detail.count() == inputs.dim_sku(spark, data_dir).count()
    for report, columns in [
        (reporting.abc_class, ["abc_class"]),
        (reporting.sku_service_level, ["service_level_pct"]),
        (reporting.period_lost_sales, ["total_lost_sales"]),
        (reporting.latest_state, ["on_hand_units", "days_of_cover", "reorder_point"]),
        (reporting.sku_health, ["target_days"]),
    ]:
        expected = by_sku(report(spark, data_dir), *columns)
        assert {k: tuple(rows[k][c] for c in columns) for k in expected} == expected
        if columns != ["target_days"]:
            assert all(rows[k][c] is None for k in rows.keys() - expected.keys() for c in columns)
    actions = reporting.action_list(spark, data_dir).collect()
    ranked = sorted((r for r in rows.values() if r["impact_rank"]), key=lambda r: r["impact_rank"])
    assert [(r["sku_id"], r["impact_value"]) for r in ranked] == [(r["sku_id"], r["impact_value"]) for r in actions]
    assert [r["impact_rank"] for r in ranked] == list(range(1, len(actions) + 1))
    assert read_published(spark, root, "action_list").count() == len(actions)
    overview = read_published(spark, root, "overview").collect()
    assert len(overview) == 1
    assert overview[0]["service_level_pct"] == reporting.service_level(spark, data_dir).first()[0]
    assert read_published(spark, root, "abc_summary").count() == 3


def test_ranks_with_ties_and_nulls(spark):
    impacts = {"a": 5.0, "b": None, "c": 1e9, "d": 5.0, "e": 0.0, "f": -3.0, "g": None, "h": 5.1}
    ranked = dashboard.impact_ranks(spark.createDataFrame(list(impacts.items()), "sku_id string, impact_value double"))
    assert [r["sku_id"] for r in sorted(ranked.collect(), key=lambda r: r["impact_rank"])] == list("chadefbg")
