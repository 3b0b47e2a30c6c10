"""Physical plans: Python runs only for page parsing, windows are partitioned, scans are pruned."""

from __future__ import annotations

import re

import pytest

from plateledger.plans import analysis, cleaning, history, pages, reports

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = {
    "build_snapshots": cleaning.run_build_snapshots,
    "data_quality_report": cleaning.run_data_quality_report,
    "daily_summary": reports.run_daily_summary,
    "final_prices": reports.run_final_prices,
    "site_daily_summary": reports.run_site_daily_summary,
    "top_offers_per_day": reports.run_top_offers_per_day,
    "plate_current_state": reports.run_plate_current_state,
    "listing_episodes": history.run_listing_episodes,
    "price_change_events": history.run_price_change_events,
    "capture_diff": history.run_capture_diff,
    "approx_unique_plates_daily": analysis.run_approx_unique_plates_daily,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    """The formatted explain text, which lists each scan's read schema."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def window_partitions(plan: str) -> list[str]:
    """The partition-spec list of every physical Window node."""
    specs = []
    for line in plan.splitlines():
        m = re.search(r"Window \[.*\], \[(.*?)\], \[", line)
        if m:
            specs.append(m.group(1))
    return specs


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_partitioned_windows(spark, medium_tables, name):
    plan = plan_text(JOBS[name](spark, medium_tables))
    assert not any(node in plan for node in PYTHON_NODES)
    assert all(spec.strip() for spec in window_partitions(plan))


def test_page_parsing_is_the_python_step(spark, medium_tables):
    plan = plan_text(pages.run_extract_auctions_a(spark, medium_tables))
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan


def test_final_prices_reads_only_needed_columns(spark, medium_tables):
    # Cached builds from other tests would stand in for the scan; plan from the files.
    spark.catalog.clearCache()
    df = reports.run_final_prices(spark, medium_tables)
    plan = plan_text(df)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", formatted(df))
    assert schemas and all("time_to_go" not in s and "min_increment" not in s for s in schemas)
    assert "TakeOrderedAndProject" in plan
    assert "WindowGroupLimit" in plan


def test_newest_capture_is_a_broadcast_semi_join(spark, medium_tables):
    plan = plan_text(reports.run_top_latest(spark, medium_tables))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
