"""Cell-level cleaning rules on hand-built values, odd ones included.

The plates, amounts, countdowns and paths are made up for the test; some are
deliberately malformed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.operators import clean
from plateledger.plans import cleaning
from plateledger.schema import LINE_SCHEMA


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_plate_key(spark):
    values = [" ti-321 ", "--", "TI • 321", "TI\u00a0566", "１２３", "", None, "abc DEF 9"]
    assert one_column(spark, values, PF.plate_key) == ["ti321", None, "TI  321", "TI566", None, None, None, "abc DEF 9"]


def test_plate_key_is_idempotent(spark):
    values = [" ti-321 ", "TI • 321", "x\ty", "  a  b  "]
    once = one_column(spark, values, PF.plate_key)
    assert one_column(spark, once, PF.plate_key) == once


def test_plate_label(spark):
    values = ["TI • 321", None, "  TI\u00a0\u00a0566 ", "ti-321", "TI\t•\n7"]
    got = one_column(spark, values, PF.plate_label)
    assert got == ["TI 321", "", "TI 566", "ti-321", "TI 7"]
    assert one_column(spark, got, PF.plate_label) == got


def test_sentinels(spark):
    values = ["n/a", "NA", "Null", "none", "", " N/A ", None, "0", "pending"]
    assert one_column(spark, values, PF.is_sentinel) == [True] * 7 + [False, False]


def test_amounts(spark):
    values = ["SFr. 7'900", "007", "0", "12.50", "-5", "abc", "2147483648", "CHF 1’200", "12 offerte", " 3 ", "—", "N/A", None]
    assert one_column(spark, values, PF.parse_amount) == [7900, 7, 0, 1250, 5, None, None, 1200, 12, 3, None, None, None]


def test_countdown(spark):
    labels = ["4 giorni 01:02:03", "2 giorni", "1:02:03", "1 giorno 00:00:30", " 20.01.2024", "N/A", "scaduto", "", "99999 giorni"]
    df = spark.createDataFrame([(v,) for v in labels], "time_to_go string")
    rows = clean.parse_countdown(df).collect()
    assert [r.time_to_go_seconds for r in rows] == [349323, 172800, 3723, 30, 0, None, 0, None, None]
    assert [r.time_to_go_label for r in rows][4:6] == ["20.01.2024", "N/A"]


def test_classify(spark):
    assert one_column(spark, ["N/A", "0", "pending", None, " na "], PF.classify_listing) == [
        "fixed_price", "auction", "auction", "fixed_price", "fixed_price"
    ]


def test_capture_time_is_zone_free(spark):
    paths = ["/x/cap_20240331_023000.csv", "/20230101_000000/cap_20240105_080000.csv", "/x/nostamp.csv",
             "/x/cap_20240431_010000.csv", "/x/cap_20240101_240000.csv", "D:\\c\\cap_20260105_091640.csv"]
    expected = [dt.datetime(2024, 3, 31, 2, 30), dt.datetime(2023, 1, 1), None, None, None, dt.datetime(2026, 1, 5, 9, 16, 40)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Zurich", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one_column(spark, paths, PF.capture_time) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_base_name(spark):
    paths = ["/a/b/c.csv", "D:\\x\\y.csv", "plain.csv", "/a/b\\c.csv", "/a/"]
    assert one_column(spark, paths, PF.base_name) == ["c.csv", "y.csv", "plain.csv", "c.csv", ""]


def test_build_drops_invalid_and_keeps_first_line(spark):
    lines = spark.createDataFrame(
        [
            ("/c/cap_20240105_080000.csv", 2, "3-21", "1", None, "10", "N/A", "1"),
            ("/c/cap_20240105_080000.csv", 1, "321", "2", None, "20", "N/A", "2"),
            ("/c/cap_20240105_080000.csv", 1, "321", "2", None, "20", "N/A", "2"),
            ("/c/cap_20240105_080000.csv", 3, "--", "3", None, "30", "N/A", "3"),
            ("/c/nostamp.csv", 1, "999", "4", None, "40", "N/A", "4"),
        ],
        "source_path string, row_pos int, plate_number string, starting_price string, min_increment string,"
        " current_offer string, time_to_go string, offers_number string",
    )
    rows = clean.build_snapshots(lines).collect()
    assert [(r.plate_number, r.current_offer, r.source_file) for r in rows] == [("321", 20, "cap_20240105_080000.csv")]
    reasons = sorted(r.reason for r in clean.quarantine_invalid_rows(lines).collect())
    assert reasons == ["no_capture_time", "no_plate"]
    report = {r.source_file: r for r in clean.data_quality_report(lines).collect()}
    cap = report["cap_20240105_080000.csv"]
    assert (cap.lines, cap.no_plate, cap.duplicates, cap.snapshot_rows) == (4, 1, 2, 1)
    assert cap.lines == cap.snapshot_rows + cap.duplicates + cap.no_plate


def test_first_nonempty_text(spark):
    df = spark.createDataFrame([("", " 7 ", "8"), (" ", "7", None), (None, "", " 9\t")], "a string, b string, c string")
    got = [r[0] for r in df.select(PF.first_nonempty_text("a", "b", "c")).collect()]
    assert got == ["7", "", "9"]


def test_quoted_price_is_the_first_cell_with_a_price(spark, tmp_path):
    offers = [("10", " 1'200 "), ("10", "N/A"), (" CHF 5", None), ("10", ""), ("na", "-"), ("N/A", " ")]
    rows = [("/c/a.csv", i, "7", start, None, offer, None, None) for i, (start, offer) in enumerate(offers)]
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(str(tmp_path / "capture_rows.parquet"))
    got = cleaning.run_quoted_price_text(spark, str(tmp_path)).orderBy("row_pos").collect()
    assert [r.price_text for r in got] == ["1'200", "10", "CHF 5", "10", "-", None]


def test_singular_day_and_strict_build(spark):
    import pytest

    df = spark.createDataFrame([("1 giorno 00:00:30",)], "time_to_go string")
    assert clean.parse_countdown(df, count_singular_day=True).first().time_to_go_seconds == 86430
    lines = spark.createDataFrame(
        [("/c/nostamp.csv", 1, "1", "2", None, "3", "N/A", "0")],
        "source_path string, row_pos int, plate_number string, starting_price string, min_increment string,"
        " current_offer string, time_to_go string, offers_number string",
    )
    assert clean.build_snapshots(lines).count() == 0
    with pytest.raises(clean.MissingCaptureTime):
        clean.build_snapshots(lines, strict=True)
