"""Laws of the history reports, and independence from the scan's chunk size."""

from __future__ import annotations

from pyspark.sql import functions as F

from plateledger.operators import history, sequence
from plateledger.plans.reports import snapshots_with_site
from tests.helpers import bag


def test_episode_captures_sum_to_sightings(spark, medium_tables):
    rows = snapshots_with_site(spark, medium_tables)
    episodes = history.listing_episodes(rows)
    summed = episodes.groupBy("site_code", "plate_number").agg(F.sum("captures").alias("n"))
    seen = rows.groupBy("site_code", "plate_number").agg(F.count(F.lit(1)).alias("n"))
    assert bag(summed.collect()) == bag(seen.collect())


def test_results_do_not_depend_on_chunk_size(spark, medium_tables, monkeypatch):
    rows = snapshots_with_site(spark, medium_tables).cache()
    jobs = [history.price_change_events, history.plate_state_history, history.listing_episodes, history.bid_activity_daily]
    default = [bag(job(rows).collect()) for job in jobs]
    monkeypatch.setattr(sequence, "CAPTURE_CHUNK", 3)
    monkeypatch.setattr(history, "capture_chunk", lambda col="capture_idx": sequence.capture_chunk(col, 3))
    assert [bag(job(rows).collect()) for job in jobs] == default


def test_state_history_versions_chain(spark, medium_tables):
    versions = history.plate_state_history(snapshots_with_site(spark, medium_tables)).collect()
    current = {}
    for v in versions:
        if v.is_current:
            key = (v.site_code, v.plate_number)
            assert key not in current
            current[key] = v
        else:
            assert v.valid_to > v.valid_from


def test_runs_shuffle_the_sightings_once_and_go_on_across_chunks(spark, monkeypatch):
    """The sightings are summed up where they were put together; a run may span several chunks of captures."""
    monkeypatch.setattr(history, "capture_chunk", lambda col="capture_idx": sequence.capture_chunk(col, 3))
    seen = {"1": range(1, 11), "2": (1, 2, 4, 5, 6, 9), "3": (3, 10)}
    rows = spark.createDataFrame(
        [("s", plate, f"s_{i:02}", 100, i, i, i, "auction", i) for plate, at in seen.items() for i in at],
        "site_code string, plate_number string, source_file string, starting_price int, current_offer int,"
        " offers_number int, time_to_go_seconds int, listing_type string, day int",
    ).selectExpr("*", "make_timestamp_ntz(2026, 1, day, 8, 0, 0) AS scraped_at").drop("day")
    closed = history.auction_closing_offers(rows)
    got = sorted((r.plate_number, r.first_seen.day, r.last_seen.day, r.captures, r.closing_offer) for r in closed.collect())
    assert got == [("2", 1, 2, 2, 2), ("2", 4, 6, 3, 6), ("2", 9, 9, 1, 9), ("3", 3, 3, 1, 3)]
    assert closed._jdf.queryExecution().optimizedPlan().toString().count("row_number()") == 1
