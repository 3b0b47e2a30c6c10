"""Readers and reports against rows worked out by hand; all captures are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plateledger.functions.paths import capture_time, path_of_uri
from plateledger.operators import clean, deliveries, estimate, history, reports
from plateledger.schema import LINE_SCHEMA, SNAPSHOT_SCHEMA
from plateledger.session import new_work_folder
from plateledger.sinks.snapshot_store import export_merged_csv, scan_merged_csv

HEADER = "plate_number,starting_price,min_increment,current_offer,time_to_go,offers_number"
MORNING, EVENING, NEXT = "/c/s1_20260105_080000.csv", "/c/s1_20260105_200000.csv", "/c/s2_20260106_080000.csv"


@pytest.fixture(scope="module")
def snapshots(spark):
    rows = [
        (MORNING, 1, "7", "100", "50", "1'000", "1 giorni 00:00:00", "3"),
        (MORNING, 2, "8", "400", "N/A", "N/A", "N/A", "N/A"),
        (MORNING, 3, "7", "1", "1", "9'999", "1 giorni 00:00:00", "3"),
        (EVENING, 1, "7", "100", "50", "1'500", "0 giorni 12:00:00", "4"),
        (NEXT, 1, "9", "2'000", "N/A", "N/A", "N/A", "N/A"),
        (NEXT, 2, None, "1", "1", "1", "1", "1"),
        ("/c/no_stamp.csv", 1, "5", "1", "1", "1", "1", "1"),
    ]
    return clean.build_snapshots(spark.createDataFrame(rows, LINE_SCHEMA)).cache()


def test_daily_summary(snapshots):
    assert [tuple(r) for r in reports.daily_summary(snapshots).collect()] == [
        (dt.date(2026, 1, 5), 3, 2, 2, 1, 1250.0, 1500),
        (dt.date(2026, 1, 6), 1, 1, 0, 1, None, None),
    ]


def test_daily_max_offer_falls_back_to_the_starting_price(snapshots):
    assert [tuple(r) for r in reports.daily_max_offer(snapshots).collect()] == [(dt.date(2026, 1, 5), 1500), (dt.date(2026, 1, 6), 2000)]


def test_final_prices_and_newest_capture(snapshots):
    assert reports.final_prices(snapshots).first().asDict() == {"plate_number": "7", "final_price": 1500}
    assert [r.plate_number for r in reports.latest_snapshot(snapshots).collect()] == ["9"]


def test_stamps_and_addresses(spark):
    rows = [("s_20260105_080060.csv", "file:///x/a+b%20c.csv"), ("s_20260105_080059.csv", "hdfs://h/x")]
    df = spark.createDataFrame(rows, "path string, uri string")
    assert [tuple(r) for r in df.select(capture_time("path"), path_of_uri("uri")).collect()] == [
        (None, "/x/a+b c.csv"), (dt.datetime(2026, 1, 5, 8, 0, 59), "hdfs://h/x"),
    ]


def test_lag_counts_fractions_of_a_second(spark):
    files = spark.createDataFrame(
        [(1, "s_20260105_080000.csv", "2026-01-06 08:00:00.9"), (2, "s_20260106_070000.csv", "2026-01-06 08:00:00")],
        "file_id long, path string, at string",
    ).selectExpr("file_id", "path", "CAST(at AS TIMESTAMP_NTZ) AS modified_at")
    row = deliveries.arrival_lag_monitor(files).first()
    assert (row.files, row.late_files) == (2, 1)
    assert row.avg_lag_hours == pytest.approx((24 + 0.9 / 3600 + 1) / 2, abs=1e-9)


def test_export_keeps_line_breaks_in_labels(spark):
    at = dt.datetime(2026, 1, 5, 8)
    row = ("7", 1, 1, 1, 1, "two\nlines", 5, "auction", "s.csv", at, at.date())
    folder = new_work_folder(spark, "export")
    export_merged_csv(spark.createDataFrame([row], SNAPSHOT_SCHEMA), folder)
    assert [tuple(r) for r in scan_merged_csv(spark, folder).collect()] == [row]


def test_newest_rows_from_files_with_several_stamps(spark):
    """Two folders with stamps of their own hold a file of one name; the first line of a plate decides its time."""
    old, new, other = "/20260101_000000/x.csv", "/20260109_000000/x.csv", "/c/s_20260105_080000.csv"
    cells = ("1", "1", "1", "1", "1")
    rows = [(old, 1, "7", *cells), (new, 2, "7", *cells), (other, 1, "8", *cells), ("/c/s_20260104_080000.csv", 1, "9", *cells)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    candidates = clean.newest_captures(lines)
    assert {r.plate_number for r in candidates.collect()} == {"7", "8"}
    got = reports.latest_snapshot(candidates).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in reports.latest_snapshot(clean.build_snapshots(lines)).collect()]
    assert [r.plate_number for r in got] == ["8"]
    assert clean.newest_captures(lines.where("false")).count() == 0


@pytest.mark.parametrize("filtered", [0, 1000])
def test_newest_rows_lie_behind_files_without_valid_lines(spark, monkeypatch, filtered):
    """The newest files of a site may hold no plate at all; then older ones count."""
    monkeypatch.setattr(clean, "PATHS_IN_FILTER", filtered)
    cells = ("1", "1", "5", "scaduto", "1")
    rows = [(f"/c/{site}_202601{day:02}_080000.csv", 1, str(day) if day < last else "--", *cells) for site, last in (("a", 30), ("b", 4), ("c", 1)) for day in range(1, 16)]
    lines, sites = spark.createDataFrame(rows, LINE_SCHEMA), spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "site_code string")
    newest = clean.newest_captures(lines, sites).groupBy(F.left("source_file", F.lit(1))).agg(F.max("scraped_date")).collect()
    assert sorted((site, day.day) for site, day in newest) == [("a", 15), ("b", 3)]
    assert {r.plate_number for r in reports.latest_snapshot(clean.newest_captures(lines)).collect()} == {"15"}


def test_captures_follow_each_other(spark):
    """Site s is captured three times; plate 7 is gone in the second capture, plate 8 in the last."""
    def path(day):
        return f"/c/s_2026010{day}_080000.csv"

    cells = ("1", "1", "5", "1", "1")
    lines = spark.createDataFrame([(path(d), i, p, *cells) for d, plates in ((5, "78"), (6, "8"), (7, "7")) for i, p in enumerate(plates, 1)], LINE_SCHEMA)
    rows = clean.build_snapshots(lines).withColumn("site_code", F.lit("s"))
    changes = [(r.source_file[7:10], r.change, r.plate_number) for r in history.capture_diff(rows).collect()]
    assert sorted(changes) == [("105", "added", "7"), ("105", "added", "8"), ("106", "removed", "7"), ("107", "added", "7"), ("107", "removed", "8")]
    episodes = [(r.plate_number, r.first_seen.day, r.last_seen.day, r.captures) for r in history.listing_episodes(rows).collect()]
    assert sorted(episodes) == [("7", 5, 5, 1), ("7", 7, 7, 1), ("8", 5, 6, 2)]
    assert sorted((r.plate_number, r.last_seen.day, r.closing_offer) for r in history.auction_closing_offers(rows).collect()) == [("7", 5, 5), ("8", 6, 5)]


def test_both_spellings_of_a_plate_share_a_side(spark, snapshots):
    rows = spark.createDataFrame([(p, 5) for n in range(50) for p in (str(n), f"TI {n}")] + [("ABC", 1)], "plate_number string, current_offer int")
    table = {r.plate_number: r for r in estimate.plate_table(rows).collect()}
    assert all(table[str(n)].held_out == table[f"TI {n}"].held_out for n in range(50))
    assert table["ABC"].repeated_digits == 0
