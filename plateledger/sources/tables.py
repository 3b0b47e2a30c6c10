"""Reading the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Session setting: over how many partitions to deal a table's rows after reading it.
INPUT_PARTITIONS = "spark.plateledger.inputPartitions"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads ``<tables_dir>/<name>.parquet``; column pruning and filters reach the scan.

    The reader's own partitions are kept unless the session sets
    ``spark.plateledger.inputPartitions``, which helps with tables stored as a
    few row groups too large to split.
    """
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    return table.repartition(int(partitions)) if partitions else table


def capture_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw capture lines: source_path, row_pos and the six cells as text."""
    return read_table(spark, tables_dir, "capture_rows")


def capture_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listing site with its file-name prefix and layout."""
    return read_table(spark, tables_dir, "capture_sites")


def capture_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered capture files: file_id, path, modified_at and the whole text."""
    return read_table(spark, tables_dir, "capture_files")


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved listing pages: page_id, path, url and the page source."""
    return read_table(spark, tables_dir, "listing_pages")
