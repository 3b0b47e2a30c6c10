"""Capture health, open auctions, price index and plate alerts; all captures are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from plateledger.operators import capture_health, history, price_index
from plateledger.schema import CAPTURE_FILE_SCHEMA, LINE_SCHEMA, SNAPSHOT_SCHEMA
from plateledger.session import new_work_folder
from plateledger.streaming import plate_alerts

START = dt.datetime(2026, 1, 5, 8)


def snapshot(plate="7", start=None, offer=None, label="N/A", kind="auction", file="s_1.csv", at=START):
    return (plate, start, None, offer, 1, label, None, kind, file, at, at.date())


def test_cadence_quartiles(spark):
    rng = random.Random(2)
    times = [START + dt.timedelta(seconds=x) for x in sorted(rng.sample(range(900_000), 60))]
    rows = [("a", t) for t in times + times[:9]] + [("b", START), (None, START), ("a", None)]
    sites = spark.createDataFrame([("a",), ("b",), ("c",)], "site_code string")
    got = {r.site_code: tuple(r)[1:] for r in capture_health.site_capture_cadence(spark.createDataFrame(rows, "site_code string, scraped_at timestamp_ntz"), sites).collect()}
    low, mid, high = np.percentile([(b - a).total_seconds() / 3600 for a, b in zip(times, times[1:])], [25, 50, 75])
    assert got["a"] == pytest.approx((60, low, mid, high, high + 3 * (high - low)))
    assert got["b"] == (1, None, None, None, None) and got["c"] == (0, None, None, None, None)


def test_silent_failures_at_every_cut(spark, monkeypatch):
    """The stretches that a site's captures are cut into do not show in the result."""
    monkeypatch.setattr(capture_health, "CAPTURE_CHUNK", 7)
    rng = random.Random(3)
    held = [(f"p{i:02}", rng.choice([0, 0, 1, 2, 5]), rng.choice([0, 3])) for i in range(40)]
    captures = [(p, "s", START + dt.timedelta(hours=i // 2)) for i, (p, _, _) in enumerate(held)]
    lines = [(p, k, "1", "1", None, offer, None, None) for p, auctions, fixed in held for k, offer in enumerate(["5"] * auctions + ["N/A"] * fixed)]
    got = capture_health.silent_capture_failures(spark.createDataFrame(captures, "path string, site_code string, scraped_at timestamp_ntz"), spark.createDataFrame(lines, LINE_SCHEMA), previous=4)
    want = set()
    for i, row in enumerate(held):
        for k, kind in ((1, "auction"), (2, "fixed_price")):
            before = [h[k] for h in held[max(0, i - 4) : i]]
            if row[k] == 0 and before and statistics.median(before) > 0:
                want.add((row[0], kind, float(statistics.median(before))))
    assert want and {(r.path, r.listing_type, r.usual_lines) for r in got.collect()} == want


def test_open_auctions(spark):
    labels = ["1 giorno 00:00:30", "2 giorni", "01:00:00", "06.01.2026", "04.01.2026", "31.02.2026", "scaduto", "Scaduto", None, "9999999 giorni", "99999999999 giorni"]
    rows = [snapshot(str(i), offer=5, label=x) for i, x in enumerate(labels)]
    rows += [snapshot("old", file="s_0.csv", at=START - dt.timedelta(days=1)), snapshot("fixed", kind="fixed_price"), snapshot("t", file="t_1.csv", label="00:59:59", at=START - dt.timedelta(hours=1)), snapshot("none", file="x.csv")]
    df = spark.createDataFrame(rows, SNAPSHOT_SCHEMA).selectExpr("*", "IF(source_file = 'x.csv', NULL, left(source_file, 1)) AS site_code")
    got = {r.plate_number: (r.ends_at, r.ends_on) for r in history.open_auctions(df).collect()}
    nothing = (None, None)
    assert got == {
        "0": (dt.datetime(2026, 1, 6, 8, 0, 30), dt.date(2026, 1, 6)), "1": (dt.datetime(2026, 1, 7, 8), dt.date(2026, 1, 7)), "2": (dt.datetime(2026, 1, 5, 9), START.date()),
        "3": (None, dt.date(2026, 1, 6)), "5": nothing, "8": nothing, "9": nothing, "10": nothing,
    }


def test_price_index_ignores_the_mix(spark):
    """Prices double in week 2 and halve in week 3, while ever more short and dear plates are on offer."""
    rows = []
    for week, level, short in ((0, 100, 1), (1, 200, 4), (2, 50, 9)):
        at = START + dt.timedelta(weeks=week)
        rows += [snapshot(str(k), offer=level * 40, at=at) for k in range(short)] + [snapshot(str(1000 + k), offer=level, at=at) for k in range(6)]
    rows += [snapshot("5555555", offer=9, at=START + dt.timedelta(weeks=3)), snapshot("1", at=START + dt.timedelta(weeks=4)), snapshot("0", offer=1, at=START)]
    got = [tuple(r) for r in price_index.weekly_price_index(spark.createDataFrame(rows, SNAPSHOT_SCHEMA)).collect()]
    weeks = [START.date() + dt.timedelta(weeks=k) for k in range(4)]
    assert [r[:2] for r in got] == list(zip(weeks, [7, 10, 15, 1]))
    assert [r[2] for r in got[:3]] == pytest.approx([100, 200, 50]) and got[3][2] is None
    assert price_index.weekly_price_index(spark.createDataFrame([], SNAPSHOT_SCHEMA)).count() == 0


def test_week_effects_equal_a_regression_on_all_rows():
    rng = np.random.default_rng(4)
    week, segment, value = rng.integers(0, 5, 200), rng.integers(0, 4, 200), rng.normal(size=200)
    design = np.hstack([np.eye(5)[week], np.eye(4)[segment]])
    want = np.linalg.lstsq(design, value, rcond=None)[0][:5]
    counts, sums = np.zeros((2, 5, 4))
    np.add.at(counts, (week, segment), 1)
    np.add.at(sums, (week, segment), value)
    got = price_index.week_effects(counts, sums)
    assert got - got[0] == pytest.approx(want - want[0])


def test_comparable_weeks_may_be_linked_through_others():
    assert price_index.comparable(np.array([[1, 0, 0], [0, 1, 0], [2, 3, 0], [0, 0, 1]])).tolist() == [True, True, True, False]


def test_each_plate_is_alerted_once(spark):
    head = "plate_number,starting_price,current_offer\n"
    files = [
        (2, "/c/s_20260106_080000.csv", START, head + "--,1,1\nTI 7,100,N/A\nTI 7,1,1\n"),
        (1, "/c/s_20260107_080000.csv", START, head + "8,5,50\n"),
        (3, "/c/nostamp.csv", START, head + "9,5,50\n"),
        (4, "/c/s_20260101_080000.csv", START + dt.timedelta(hours=1), head + "7,1,9\n8,1,9\n9,4,N/A\n"),
    ]
    folder, root = new_work_folder(spark, "files"), new_work_folder(spark, "alerts")
    for arrived in (files[:3], files[3:], files[:1]):
        spark.createDataFrame(arrived, CAPTURE_FILE_SCHEMA).write.mode("append").parquet(folder)
        plate_alerts.run_plate_alerts(spark.readStream.schema(CAPTURE_FILE_SCHEMA).parquet(folder), root)
    got = sorted((r.plate_id, r.plate_number, r.listing_type, r.price, r.file_id) for r in plate_alerts.read_alerts(spark, root).collect())
    assert got == [("7", "TI 7", "fixed_price", 100, 2), ("8", "8", "auction", 50, 1), ("9", "9", "fixed_price", 4, 4)]
