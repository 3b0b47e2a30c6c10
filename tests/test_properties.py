"""Results do not depend on input order or partitioning; deduplication is idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F

from plateledger.operators import clean, reports
from plateledger.plans import cleaning
from tests.helpers import bag


def test_build_ignores_order_and_partitioning(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/capture_rows.parquet")
    shuffled = lines.repartition(13).orderBy(F.rand(7)).repartition(5)
    assert bag(clean.build_snapshots(shuffled).collect()) == bag(clean.build_snapshots(lines).collect())
    assert bag(reports.daily_summary(clean.build_snapshots(shuffled)).collect()) == bag(
        reports.daily_summary(clean.build_snapshots(lines)).collect()
    )


def test_dedupe_is_idempotent(spark, medium_tables):
    once = cleaning.run_dedupe_per_capture(spark, medium_tables)
    twice = clean.dedupe_per_capture(once)
    assert bag(twice.collect()) == bag(once.collect())


def test_daily_counts_add_up(spark, medium_tables):
    for r in reports.daily_summary(cleaning.snapshots(spark, medium_tables)).collect():
        assert r.auction_rows + r.fixed_price_rows == r.rows_count
