"""Jobs over the raw capture lines table: each step of the cleaning, and the build.

Each job takes a session and the folder holding the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.operators import clean
from plateledger.schema import AMOUNT_CELLS
from plateledger.session import new_work_folder
from plateledger.sources.tables import capture_lines


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot table built from the raw capture lines."""
    return clean.build_snapshots(capture_lines(spark, tables_dir))


def run_build_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, validated, per-capture deduplicated snapshot rows."""
    return snapshots(spark, tables_dir)


def run_sanitize_plate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plate key of every capture line."""
    lines = capture_lines(spark, tables_dir)
    return lines.select("source_path", "row_pos", PF.plate_key("plate_number").alias("plate_key"))


def run_normalize_plate_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plate label of every capture line as layout B's capture writes it."""
    lines = capture_lines(spark, tables_dir)
    return lines.select("source_path", "row_pos", PF.plate_label("plate_number").alias("plate_label"))


def run_parse_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices and bid count of every capture line as whole numbers."""
    lines = capture_lines(spark, tables_dir)
    return lines.select("source_path", "row_pos", *[PF.parse_amount(c).alias(c) for c in AMOUNT_CELLS])


def run_parse_countdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countdown label and remaining seconds of every capture line."""
    lines = clean.parse_countdown(capture_lines(spark, tables_dir))
    return lines.select("source_path", "row_pos", "time_to_go_label", "time_to_go_seconds")


def run_capture_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture time and date of each distinct capture file path."""
    paths = capture_lines(spark, tables_dir).select("source_path").distinct()
    return clean.capture_time(paths)


def run_file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base name of each distinct capture file path."""
    paths = capture_lines(spark, tables_dir).select("source_path").distinct()
    return clean.file_lineage(paths)


def run_classify_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auction or fixed price for every capture line."""
    lines = capture_lines(spark, tables_dir)
    return lines.select("source_path", "row_pos", PF.classify_listing("current_offer").alias("listing_type"))


def run_quoted_price_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price each capture line quotes, as its site wrote it: the current offer, else the starting price."""
    lines = clean.sentinels_to_null(capture_lines(spark, tables_dir), ["current_offer", "starting_price"])
    return clean.first_nonempty_text(lines, ["current_offer", "starting_price"], "price_text").select("source_path", "row_pos", "price_text")


def run_dedupe_per_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surviving line of each (capture file, plate key)."""
    keyed = clean.keyed_lines(capture_lines(spark, tables_dir)).where(F.col("plate_key").isNotNull())
    survivors = clean.dedupe_per_capture(keyed.select("source_file", "plate_key", "row_pos", "source_path"))
    return survivors.select("source_file", "plate_key", "source_path", "row_pos")


def run_quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the build drops, with the reason, written to their own table.

    The quarantine table is written under the shared work folder and the
    returned DataFrame reads it back.
    """
    rows = clean.quarantine_invalid_rows(capture_lines(spark, tables_dir))
    target = new_work_folder(spark, "quarantine")
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def run_data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture file, lines kept, dropped and merged, and unparseable cells."""
    return clean.data_quality_report(capture_lines(spark, tables_dir))
