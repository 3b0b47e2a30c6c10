"""The stored snapshot table: replacement, partition rewrites, fallback, merges.

The capture lines and delivered files built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plateledger.operators import clean
from plateledger.plans import store
from plateledger.session import new_work_folder
from plateledger.sinks.snapshot_store import (
    export_merged_csv,
    materialize_snapshots,
    read_snapshot_table,
    replace_partitions,
    scan_merged_csv,
)
from tests.helpers import bag

LINE_DDL = ("source_path string, row_pos int, plate_number string, starting_price string, min_increment string,"
            " current_offer string, time_to_go string, offers_number string")


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE_DDL)


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_materialize_replaces_whole_table(spark):
    table = new_work_folder(spark, "t")
    old = clean.build_snapshots(lines(spark, [("/c/a_20240101_080000.csv", 1, "1", "5", None, "N/A", "N/A", "N/A")]))
    new = clean.build_snapshots(lines(spark, [("/c/a_20240202_080000.csv", 1, "2", "6", None, "N/A", "N/A", "N/A")]))
    materialize_snapshots(old, table)
    materialize_snapshots(new, table)
    rows = read_snapshot_table(spark, table).collect()
    assert [r.plate_number for r in rows] == ["2"]
    assert not os.path.exists(os.path.join(local(table), "scraped_date=2024-01-01"))


def test_replace_partitions_touches_only_listed_dates(spark):
    table = new_work_folder(spark, "t")
    base = clean.build_snapshots(lines(spark, [
        ("/c/a_20240101_080000.csv", 1, "1", "5", None, "N/A", "N/A", "N/A"),
        ("/c/a_20240102_080000.csv", 1, "2", "6", None, "N/A", "N/A", "N/A"),
        ("/c/a_20240103_080000.csv", 1, "3", "7", None, "N/A", "N/A", "N/A"),
    ]))
    materialize_snapshots(base, table)
    untouched = sorted(os.listdir(os.path.join(local(table), "scraped_date=2024-01-03")))
    new_rows = clean.build_snapshots(lines(spark, [("/c/b_20240101_090000.csv", 1, "9", "1", None, "N/A", "N/A", "N/A")]))
    dates = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 2),)], "scraped_date date")
    replace_partitions(spark, table, new_rows, dates)
    rows = sorted((r.scraped_date.isoformat(), r.plate_number) for r in read_snapshot_table(spark, table).collect())
    assert rows == [("2024-01-01", "9"), ("2024-01-03", "3")]
    assert sorted(os.listdir(os.path.join(local(table), "scraped_date=2024-01-03"))) == untouched


def test_upsert_replaces_source_file_and_is_idempotent(spark):
    table = new_work_folder(spark, "t")
    materialize_snapshots(clean.build_snapshots(lines(spark, [
        ("/c/a_20240101_080000.csv", 1, "1", "5", None, "N/A", "N/A", "N/A"),
        ("/c/b_20240105_080000.csv", 1, "2", "6", None, "N/A", "N/A", "N/A"),
    ])), table)
    files = spark.createDataFrame([
        (1, "/new/a_20240101_080000.csv", dt.datetime(2024, 1, 2), "plate_number,starting_price\n7,70\n"),
        (2, "/new/b_20240105_080000.csv", dt.datetime(2024, 1, 6), "plate_number,starting_price\n--,1\n"),
    ], "file_id long, path string, modified_at timestamp_ntz, content string")
    work = os.path.dirname(local(table))
    before = {f for f in os.listdir(work) if f.startswith("partition-stage")}
    store.upsert_by_capture(spark, table, files)
    assert {f for f in os.listdir(work) if f.startswith("partition-stage")} == before
    once = bag(read_snapshot_table(spark, table).collect())
    assert [(r[0], r[1]) for r in once] == [("7", 70)]
    store.upsert_by_capture(spark, table, files)
    assert bag(read_snapshot_table(spark, table).collect()) == once


def test_load_falls_back_to_merged_csv(spark):
    rows = clean.build_snapshots(lines(spark, [
        ("/c/a_20240101_080000.csv", 1, "1, x", "5", None, "N/A", "N/A", "N/A"),
        ("/c/a_20240101_080000.csv", 2, "TI 2", "N/A", None, "SFr. 9", " 01.02.2024", "0"),
    ]))
    root = new_work_folder(spark, "s")
    export_merged_csv(rows, f"{root}/csv", single_file=True)
    loaded, source = store.load_snapshots(spark, f"{root}/missing_table", f"{root}/csv")
    assert source == "merged_csv"
    assert bag(loaded.collect()) == bag(rows.collect())
    assert bag(spark.table("daily_summary").collect())[0][1] == 2
    materialize_snapshots(rows, f"{root}/table")
    loaded, source = store.load_snapshots(spark, f"{root}/table", f"{root}/csv")
    assert source == "table" and bag(loaded.collect()) == bag(rows.collect())
    inferred = scan_merged_csv(spark, f"{root}/csv", infer=True)
    assert bag(inferred.collect()) == bag(rows.collect())


def test_build_refuses_empty_input_and_keeps_old_output(spark):
    root = new_work_folder(spark, "s")
    built = store.build_snapshot_store(spark, lines(spark, [("/c/a_20240101_080000.csv", 1, "1", "5", None, "N/A", "N/A", "N/A")]), root)
    assert built.report.rows_count == 1
    with pytest.raises(store.EmptyInput):
        store.build_snapshot_store(spark, spark.createDataFrame([], LINE_DDL), root)
    assert read_snapshot_table(spark, built.table_dir).count() == 1


def test_backfill_equals_batch_build(spark, medium_tables):
    files = spark.read.parquet(f"{medium_tables}/capture_files.parquet")
    table = new_work_folder(spark, "t")
    cutoff = files.agg(F.percentile_approx(F.unix_micros(F.col("modified_at").cast("timestamp")), 0.8)).first()[0]
    store.backfill_late_files(spark, table, files, dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=cutoff))
    want = clean.build_snapshots(store.lines_from_files(files))
    assert bag(read_snapshot_table(spark, table).collect()) == bag(want.collect())


def test_merge_reads_each_delivered_text_once(spark):
    table = new_work_folder(spark, "t")
    materialize_snapshots(clean.build_snapshots(lines(spark, [("/c/a_20240101_080000.csv", 1, "1", "5", None, "N/A", "N/A", "N/A")])), table)
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(path):
        reads.add(1)
        return "plate_number,starting_price,current_offer,time_to_go,offers_number\n7,9,N/A,N/A,N/A\n"

    delivered = spark.range(1, 4).selectExpr(
        "id AS file_id", "concat('/c/a_2024010', id, '_080000.csv') AS path", "timestamp '2024-01-05' AS modified_at"
    )
    store.upsert_by_capture(spark, table, delivered.withColumn("content", text("path")))
    assert reads.value == 3
    assert [r.plate_number for r in read_snapshot_table(spark, table).collect()] == ["7"] * 3
