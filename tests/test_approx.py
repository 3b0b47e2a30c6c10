"""Approximate reports stay within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from plateledger.operators import approx, reports
from plateledger.plans.cleaning import snapshots


def test_unique_plates_within_five_percent_and_small_days_exact(spark, medium_tables):
    rows = snapshots(spark, medium_tables).cache()
    exact = {r.scraped_date: r.unique_plates for r in reports.daily_summary(rows).collect()}
    sketched = {r.scraped_date: r.unique_plates_estimate for r in approx.approx_unique_plates_daily(rows).collect()}
    assert all(abs(sketched[d] - n) <= 0.05 * n for d, n in exact.items())
    assert all(sketched[d] == n for d, n in exact.items() if n <= 100)


def test_quantiles_within_rank_tolerance(spark, medium_tables):
    rows = snapshots(spark, medium_tables)
    price = F.coalesce("current_offer", "starting_price")
    values = {
        r.scraped_date: r.v
        for r in rows.where(price.isNotNull()).groupBy("scraped_date").agg(F.sort_array(F.collect_list(price)).alias("v")).collect()
    }
    for r in approx.approx_price_quantiles_daily(rows).collect():
        v = values[r.scraped_date]
        n = len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            tolerance = math.ceil(0.01 * n) if n > 100 else 0
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tolerance


def test_frequent_plates(spark, medium_tables):
    rows = snapshots(spark, medium_tables)
    n = rows.count()
    counts = {r.plate_number: r["count"] for r in rows.groupBy("plate_number").count().collect()}
    got = {r.plate_number: r.rows_estimate for r in approx.approx_frequent_plates(rows).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.005 * n and abs(got[p] - counts[p]) <= 0.005 * n for p in got)
