"""Report jobs: snapshot rows built from the raw lines, then one report each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateledger.operators import clean, reports
from plateledger.operators.sites import with_site
from plateledger.plans.cleaning import snapshots
from plateledger.sources.tables import capture_lines, capture_sites


def snapshots_with_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows with the ``site_code`` of their capture file."""
    return with_site(snapshots(spark, tables_dir), capture_sites(spark, tables_dir))


def newest_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows of the newest capture files only, stored once; one page per site at most."""
    return clean.newest_captures(capture_lines(spark, tables_dir))


def run_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the newest capture time, highest offers first."""
    return reports.latest_snapshot(newest_snapshots(spark, tables_dir))


def run_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture day: observations, distinct plates, rows per type, offer stats."""
    return reports.daily_summary(snapshots(spark, tables_dir))


def run_headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: rows, distinct plates, distinct capture times, newest capture time."""
    return reports.headline_metrics(snapshots(spark, tables_dir))


def run_daily_max_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture day, the highest effective price."""
    return reports.daily_max_offer(snapshots(spark, tables_dir))


def run_final_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest offer each plate reached, highest first, top 120."""
    return reports.final_prices(snapshots(spark, tables_dir), k=120)


def run_top_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates and effective prices of the newest capture, top 15."""
    return reports.top_latest(newest_snapshots(spark, tables_dir), k=15)


def run_site_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary split by listing site."""
    return reports.site_daily_summary(snapshots_with_site(spark, tables_dir))


def run_top_offers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the plates with the three highest offers, ties included."""
    return reports.top_offers_per_day(snapshots(spark, tables_dir), k=3)


def run_weekly_rollup_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly totals for every combination of week, site and listing type."""
    return reports.weekly_rollup_cube(snapshots_with_site(spark, tables_dir))


def run_price_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, rows in fixed effective-price bands."""
    return reports.price_band_histogram(snapshots(spark, tables_dir))


def run_plate_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plate's newest observed state across all sites."""
    return reports.plate_current_state(snapshots_with_site(spark, tables_dir))


def run_plate_length_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices by number of digits in the plate, per listing type."""
    return reports.plate_length_price_stats(snapshots(spark, tables_dir))


def run_cross_layout_plate_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates recorded under both the digits-only and the 'TI ' key."""
    return reports.cross_layout_plate_aliases(snapshots(spark, tables_dir))


def run_final_prices_unified_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest offer per plate with both spellings merged, top 120."""
    return reports.final_prices_unified_plates(snapshots(spark, tables_dir), k=120)


def run_plate_cross_site_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, plates quoted at two or more sites, with their price spread."""
    return reports.plate_cross_site_spread(snapshots_with_site(spark, tables_dir))
