"""Jobs over delivered capture files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateledger import functions as PF
from plateledger.operators import capture_health, deliveries
from plateledger.operators.sites import with_site
from plateledger.plans.store import lines_from_files
from plateledger.sources.tables import capture_files, capture_lines, capture_sites


def run_capture_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header, layout, line ending, BOM, data lines and capture time of each delivered file."""
    return deliveries.capture_file_inventory(capture_files(spark, tables_dir))


def run_duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture files delivered more than once, and whether the copies agree."""
    return deliveries.duplicate_delivery_report(capture_files(spark, tables_dir), capture_lines(spark, tables_dir))


def run_arrival_lag_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, files arrived and how late they were."""
    return deliveries.arrival_lag_monitor(capture_files(spark, tables_dir))


def run_silent_capture_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered captures that lack all auctions, or all fixed prices, though their site usually has some."""
    files = capture_files(spark, tables_dir)
    paths = files.select("path", PF.base_name("path").alias("source_file"), PF.capture_time("path").alias("scraped_at")).distinct()
    captures = with_site(paths, capture_sites(spark, tables_dir)).drop("source_file").dropna()
    return capture_health.silent_capture_failures(captures, lines_from_files(files), previous=10)
