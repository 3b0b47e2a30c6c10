"""Reports whose row order is part of the result."""

from __future__ import annotations

from plateledger.plans import reports, store


def _sorted(values, key):
    return values == sorted(values, key=key)


def test_final_prices_order(spark, medium_tables):
    rows = reports.run_final_prices(spark, medium_tables).collect()
    assert len(rows) == 120
    key = lambda r: (r.final_price is None, -(r.final_price or 0), r.plate_number)
    assert _sorted(rows, key)


def test_latest_snapshot_order_and_position(spark, medium_tables):
    rows = reports.run_latest_snapshot(spark, medium_tables).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    key = lambda r: (
        r.current_offer is None, -(r.current_offer or 0),
        r.starting_price is None, -(r.starting_price or 0), r.plate_number,
    )
    assert _sorted(rows, key)
    assert len({r.scraped_at for r in rows}) == 1


def test_daily_reports_ascending(spark, medium_tables):
    for job in (reports.run_daily_summary, reports.run_daily_max_offer):
        days = [r.scraped_date for r in job(spark, medium_tables).collect()]
        assert days == sorted(days)


def test_top_latest_prices_descending(spark, medium_tables):
    prices = [r.price for r in reports.run_top_latest(spark, medium_tables).collect()]
    assert len(prices) <= 15
    assert prices == sorted(prices, key=lambda p: (p is None, -(p or 0)))


def test_export_lines_follow_capture_time_then_plate(spark, medium_tables):
    rows = sorted(store.run_export_merged_csv(spark, medium_tables).collect(), key=lambda r: r.export_line)
    assert [r.export_line for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.scraped_at, r.plate_number) for r in rows]
    assert keys == sorted(keys)
