"""History jobs: how listings change from one capture of a site to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateledger import functions as PF
from plateledger.operators import capture_health, clean, cross_site, history, listing_time, plate_patterns, price_index
from plateledger.operators.sites import with_site
from plateledger.plans import reports
from plateledger.session import staged
from plateledger.sources.tables import capture_lines, capture_sites


SIGHTING = ("site_code", "plate_number", "source_file", "scraped_at")
PRICES = ("starting_price", "current_offer")


def snapshots_with_site(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """A sighting's key columns and the given others, stored in the shared folder.

    Each history report reads these rows several times (capture index,
    sightings, chunk offsets); storing just its columns builds them once.
    """
    return staged(reports.snapshots_with_site(spark, tables_dir).select(*SIGHTING, *columns), "sightings")


def run_listing_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of consecutive captures in which a listing appears."""
    return history.listing_episodes(snapshots_with_site(spark, tables_dir, *PRICES, "offers_number", "listing_type"))


def run_auction_closing_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last offer of each auction run that closed before its site's newest capture."""
    return history.auction_closing_offers(snapshots_with_site(spark, tables_dir, *PRICES, "offers_number", "time_to_go_seconds", "listing_type"))


def run_stale_fixed_price_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-price listings unchanged for ten or more sightings."""
    return history.stale_fixed_price_listings(snapshots_with_site(spark, tables_dir, *PRICES, "listing_type", "scraped_date"), min_sightings=10)


def run_price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a listing's effective price between consecutive sightings."""
    return history.price_change_events(snapshots_with_site(spark, tables_dir, *PRICES, "scraped_date"))


def run_capture_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates added and removed since the previous capture of the same site."""
    return history.capture_diff(snapshots_with_site(spark, tables_dir))


def run_listing_type_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that moved between auction and fixed price."""
    return history.listing_type_switches(snapshots_with_site(spark, tables_dir, *PRICES, "listing_type", "scraped_date"))


def run_bid_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture day, bids added since each auction's previous sighting."""
    return history.bid_activity_daily(snapshots_with_site(spark, tables_dir, "offers_number", "listing_type", "scraped_date"))


def run_plate_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned listing states with validity intervals."""
    return history.plate_state_history(snapshots_with_site(spark, tables_dir, *PRICES, "listing_type", "scraped_date"))


def run_countdown_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auction sightings whose countdown disagrees with the time elapsed."""
    return history.countdown_consistency_check(snapshots_with_site(spark, tables_dir, "time_to_go_seconds", "time_to_go_label", "listing_type", "scraped_date"))


def run_open_auctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auctions still running in each site's newest capture."""
    sites = capture_sites(spark, tables_dir)
    return history.open_auctions(with_site(clean.newest_captures(capture_lines(spark, tables_dir), sites), sites))


def site_capture_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site and capture time of every distinct capture path."""
    paths = capture_lines(spark, tables_dir).select("source_path").distinct()
    times = paths.select(
        PF.base_name("source_path").alias("source_file"), PF.capture_time("source_path").alias("scraped_at")
    )
    return with_site(times, capture_sites(spark, tables_dir))


def run_capture_gaps_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of more than 36 hours without a capture of a site."""
    return history.capture_gaps_per_site(site_capture_times(spark, tables_dir), threshold_hours=36.0)


def run_site_capture_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each site is captured, and from which gap on a capture is overdue."""
    return capture_health.site_capture_cadence(site_capture_times(spark, tables_dir), capture_sites(spark, tables_dir))


def run_listing_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long listings stay on offer, those still on offer included."""
    return listing_time.listing_survival(snapshots_with_site(spark, tables_dir, *PRICES, "offers_number", "listing_type"))


def run_concurrent_auctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most auctions that were open at each site at once, and when."""
    return listing_time.concurrent_auctions(snapshots_with_site(spark, tables_dir, "time_to_go_label", "listing_type"))


def run_price_elsewhere(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At each sighting of a plate, its last known price at any other site."""
    return cross_site.price_elsewhere(reports.snapshots_with_site(spark, tables_dir))


def run_misread_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates seen once that are one character off a regular plate."""
    return plate_patterns.misread_plates(snapshots_with_site(spark, tables_dir))


def run_price_level_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weeks in which a site's price level shifted."""
    return price_index.price_level_breaks(reports.snapshots_with_site(spark, tables_dir))
