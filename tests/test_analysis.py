"""The SQL entry point and the dashboard refresh."""

from __future__ import annotations

from plateledger.operators import reports
from plateledger.plans import analysis, cleaning
from tests.helpers import bag


def test_run_sql_returns_result_or_error(spark, medium_tables):
    rows = cleaning.snapshots(spark, medium_tables).cache()
    ok = analysis.run_sql(rows, "SELECT scraped_date, rows_count FROM daily_summary;", preview_rows=5)
    assert ok.error is None and ok.columns == ["scraped_date", "rows_count"]
    assert ok.row_count == reports.daily_summary(rows).count() and len(ok.preview) == 5
    assert ok.elapsed_ms > 0
    bad = analysis.run_sql(rows, "SELECT no_such_column FROM snapshots")
    assert bad.frame is None and "no_such_column" in bad.error
    default = analysis.run_sql(rows, analysis.DEFAULT_QUERY, preview_rows=0)
    assert bag(default.frame.collect()) == bag(reports.final_prices(rows).collect())


def test_dashboard_panels(spark, medium_tables):
    rows = cleaning.snapshots(spark, medium_tables)
    panels = {}
    for r in analysis.dashboard_refresh(rows).collect():
        panels.setdefault(r.panel, []).append(r)
    head = {r.label: (r.value, r.text) for r in panels["headline"]}
    metrics = reports.headline_metrics(rows).first()
    assert head["rows_count"][0] == metrics.rows_count and head["unique_plates"][0] == metrics.unique_plates
    assert len(panels["final_prices"]) == 120 and len(panels["top_latest"]) <= 15
    assert len(panels["daily_max_offer"]) == reports.daily_max_offer(rows).count()
    assert sorted(r.position for r in panels["final_prices"]) == list(range(1, 121))
