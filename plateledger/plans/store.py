"""Building, loading and updating the stored snapshot table.

``build_snapshot_store`` is the whole build: it refuses empty input before
touching any output, replaces the stored table, defines the views, exports
the merged CSV and reports counts. ``load_snapshots`` is the reading entry
point, with a fallback to the export. ``upsert_by_capture`` and
``backfill_late_files`` change only the date partitions new files touch.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.operators import clean, reports
from plateledger.plans.cleaning import snapshots
from plateledger.session import new_work_folder, passing_folder, staged
from plateledger.sinks.snapshot_store import (
    PARTITION,
    export_merged_csv,
    materialize_snapshots,
    number_export_lines,
    read_snapshot_table,
    replace_partitions,
    scan_merged_csv,
)
from plateledger.sources.capture_csv import parse_capture_text, read_capture_texts
from plateledger.sources.tables import capture_files, capture_lines

log = logging.getLogger(__name__)


class EmptyInput(ValueError):
    """Raised when a build is given no capture line at all."""


def register_views(snapshot_rows: DataFrame) -> None:
    """Registers ``snapshots``, ``latest_snapshot`` and ``daily_summary`` as temp views."""
    snapshot_rows.createOrReplaceTempView("snapshots")
    reports.latest_snapshot(snapshot_rows).createOrReplaceTempView("latest_snapshot")
    reports.daily_summary(snapshot_rows).createOrReplaceTempView("daily_summary")


def latest_deliveries(files: DataFrame, key: str = "path") -> DataFrame:
    """The last delivery (by arrival time, then file id) of each ``key`` value.

    The winner is chosen by an aggregate over ids and times only, then the
    files are kept by a semi-join on the winning id, so file texts are not
    carried through the aggregation.
    """
    winners = files.groupBy(key).agg(
        F.max_by("file_id", F.struct("modified_at", "file_id")).alias("file_id")
    )
    return files.join(winners.select("file_id"), "file_id", "left_semi")


def lines_from_files(files: DataFrame, one_delivery_per_path: bool = True) -> DataFrame:
    """Capture lines of delivered files.

    With ``one_delivery_per_path`` each distinct path is read once, from its
    last delivery. Builds can skip that step: deliveries of one path carry
    the same text, so their lines are exact copies that the build's own
    deduplication collapses, and no extra shuffle is spent on file texts.
    """
    chosen = latest_deliveries(files) if one_delivery_per_path else files
    return parse_capture_text(chosen.select(F.col("path").alias("source_path"), "content"))


@dataclass
class StoreBuild:
    """What a build produced: where, the stored rows, and the printed counts."""

    table_dir: str
    export_dir: str
    snapshots: DataFrame
    report: Row


def build_store_from_folder(
    spark: SparkSession, folder: str, store_dir: str, pattern: str = "*.csv", path_of: Callable[[str], Column] | None = None
) -> StoreBuild:
    """The whole build from a folder of CSV captures with mixed headers.

    Fails before writing anything when the folder holds no capture file. Files
    with a header alone are no fault and give no rows. Where a file's address is not
    the path its capture is known by, ``path_of`` derives that from the address.
    """
    files = read_capture_texts(spark, folder, pattern)
    if path_of:
        files = files.withColumn("source_path", path_of("source_path"))
    return build_snapshot_store(spark, parse_capture_text(files), store_dir, files)


def build_snapshot_store(spark: SparkSession, lines: DataFrame, store_dir: str, files: DataFrame | None = None) -> StoreBuild:
    """The whole build from raw capture lines.

    Fails before writing anything when there is neither a line nor, where the
    ``files`` that the lines come from are given, a file. Otherwise the
    table at ``store_dir/snapshots`` is replaced (partitioned by date), the
    views are registered over it, the merged CSV goes to
    ``store_dir/merged_csv`` and the counts are logged and returned.
    """
    if lines.isEmpty() and (files is None or files.isEmpty()):
        raise EmptyInput("no capture line to build from; the stored table is left as it was")
    table_dir = f"{store_dir}/snapshots"
    export_dir = f"{store_dir}/merged_csv"
    materialize_snapshots(clean.build_snapshots(lines), table_dir)
    stored = read_snapshot_table(spark, table_dir)
    register_views(stored)
    export_merged_csv(stored, export_dir)
    report = reports.build_report(stored).first()
    log.info(
        "Built %s: rows %s, unique plates %s, snapshots %s",
        table_dir, report.rows_count, report.plates_count, report.snapshots_count,
    )
    return StoreBuild(table_dir, export_dir, stored, report)


def load_snapshots(spark: SparkSession, table_dir: str, csv_dir: str) -> tuple[DataFrame, str]:
    """Opens the stored table, probing it with a count; on any error reads the export.

    Registers the three views either way and returns the rows with the name
    of the source used ('table' or 'merged_csv').
    """
    try:
        rows = read_snapshot_table(spark, table_dir)
        rows.count()
        source = "table"
    except Exception as err:
        log.warning("Snapshot table at %s unusable (%s); reading the merged CSV", table_dir, err)
        rows = scan_merged_csv(spark, csv_dir)
        source = "merged_csv"
    register_views(rows)
    log.info("Loaded snapshots from %s", source)
    return rows, source


def upsert_by_capture(spark: SparkSession, table_dir: str, files: DataFrame) -> None:
    """Merges delivered files into the stored table; a file replaces its source_file's rows.

    Deliveries are applied as one merge: for each source_file only its last
    delivery (by arrival time, then file id) counts, which is what applying
    them one by one in arrival order leaves behind. A file whose lines are
    all invalid still removes its source_file's stored rows. Only the date
    partitions holding replaced or new rows are rewritten.
    """
    named = files.withColumn("source_file", PF.base_name("path"))
    last = latest_deliveries(named, key="source_file")
    lines = parse_capture_text(last.select(F.col("path").alias("source_path"), "content"))
    # The merge reads each of these several times.
    with passing_folder(spark, "merge") as meanwhile:
        replaced = staged(last.select("source_file"), "replaced-files", meanwhile)
        new_rows = staged(clean.build_snapshots(lines), "new-rows", meanwhile)
        stored = read_snapshot_table(spark, table_dir)
        hit = stored.join(replaced, "source_file", "left_semi")
        dates = staged(hit.select(PARTITION).union(new_rows.select(PARTITION)).distinct(), "dates", meanwhile)
        kept = stored.join(dates, PARTITION, "left_semi").join(replaced, "source_file", "left_anti")
        replace_partitions(spark, table_dir, kept.unionByName(new_rows), dates)


def backfill_late_files(spark: SparkSession, table_dir: str, files: DataFrame, cutoff) -> None:
    """Builds the table from files that arrived before ``cutoff``, then adds the later ones.

    Each date partition that a late file's valid lines fall on is rebuilt
    from all files so far; other partitions keep their files.
    """
    early = files.where(F.col("modified_at") < F.lit(cutoff))
    late = files.where(F.col("modified_at") >= F.lit(cutoff))
    materialize_snapshots(clean.build_snapshots(lines_from_files(early, one_delivery_per_path=False)), table_dir)
    late_valid = clean.filter_valid(clean.keyed_lines(lines_from_files(late, one_delivery_per_path=False)))
    dates = late_valid.select(F.to_date("scraped_at").alias(PARTITION)).distinct()
    # A file's date is in its path, so only the files of those dates are parsed.
    dated = files.withColumn(PARTITION, F.to_date(PF.capture_time("path"))).join(dates, PARTITION, "left_semi")
    on_dates = lines_from_files(dated, one_delivery_per_path=False)
    replace_partitions(spark, table_dir, clean.build_snapshots(on_dates), dates)


def run_materialize_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the snapshot table and reads it back."""
    table_dir = new_work_folder(spark, "snapshot-table")
    materialize_snapshots(snapshots(spark, tables_dir), table_dir)
    return read_snapshot_table(spark, table_dir)


def run_export_merged_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the snapshot rows as ordered CSV and reads the export back, numbered."""
    folder = new_work_folder(spark, "merged-csv")
    export_merged_csv(snapshots(spark, tables_dir), folder)
    return number_export_lines(spark, folder)


def run_scan_merged_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads the merged export back as a typed snapshot table."""
    folder = new_work_folder(spark, "merged-csv")
    export_merged_csv(snapshots(spark, tables_dir), folder)
    return scan_merged_csv(spark, folder)


def run_load_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the table and the export, then loads through the reading entry point."""
    store = new_work_folder(spark, "snapshot-store")
    rows = snapshots(spark, tables_dir)
    materialize_snapshots(rows, f"{store}/snapshots")
    export_merged_csv(read_snapshot_table(spark, f"{store}/snapshots"), f"{store}/merged_csv")
    loaded, _ = load_snapshots(spark, f"{store}/snapshots", f"{store}/merged_csv")
    return loaded


def run_build_snapshot_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole build over the capture lines and every delivered capture file."""
    files = capture_files(spark, tables_dir)
    delivered = lines_from_files(files, one_delivery_per_path=False)
    lines = clean.union_by_name([capture_lines(spark, tables_dir), delivered])
    return build_snapshot_store(spark, lines, new_work_folder(spark, "snapshot-store"), files).snapshots


def run_snapshot_upsert_by_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the build over capture lines, then merges every delivered file into it."""
    table_dir = new_work_folder(spark, "snapshot-table")
    materialize_snapshots(snapshots(spark, tables_dir), table_dir)
    upsert_by_capture(spark, table_dir, capture_files(spark, tables_dir))
    return read_snapshot_table(spark, table_dir)


# Files arriving within this many days of the newest arrival count as late.
LATE_WINDOW_DAYS = 21


def run_late_capture_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds from files that arrived before a cutoff, then backfills the later ones."""
    files = capture_files(spark, tables_dir)
    newest = files.agg(F.max("modified_at").alias("m")).first().m
    if newest is None:
        raise EmptyInput("no delivered capture file")
    cutoff = newest - datetime.timedelta(days=LATE_WINDOW_DAYS)
    table_dir = new_work_folder(spark, "snapshot-table")
    backfill_late_files(spark, table_dir, files, cutoff)
    return read_snapshot_table(spark, table_dir)
