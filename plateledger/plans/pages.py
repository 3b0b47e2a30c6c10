"""Jobs over saved listing pages: extraction, page checks and the capture job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateledger.operators import clean, extract, page_drift
from plateledger.schema import RAW_CELLS
from plateledger.session import new_work_folder, staged
from plateledger.sinks.capture_csv import write_capture_csv
from plateledger.sources.tables import listing_pages


def parsed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page facts and extracted section rows of every saved page."""
    return extract.parse_pages(listing_pages(spark, tables_dir))


def run_extract_auctions_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout A auction rows."""
    return extract.extract_auctions_a(parsed_pages(spark, tables_dir))


def run_extract_fixed_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout A fixed-price cards."""
    return extract.extract_fixed_a(parsed_pages(spark, tables_dir))


def run_extract_auctions_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout B auction rows, at most five per page."""
    return extract.extract_auctions_b(parsed_pages(spark, tables_dir))


def run_extract_fixed_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout B fixed-price rows."""
    return extract.extract_fixed_b(parsed_pages(spark, tables_dir))


def run_page_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, URL, size, marker presence and layout of every saved page."""
    return extract.page_health(parsed_pages(spark, tables_dir))


def run_extraction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auction rows and all rows extracted per page."""
    return extract.extraction_counts(parsed_pages(spark, tables_dir))


def run_truncated_auction_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout B pages listing more than five auctions."""
    return extract.truncated_auction_pages(parsed_pages(spark, tables_dir))


def run_scan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved pages with their capture time and size."""
    return extract.scan_pages(listing_pages(spark, tables_dir))


def page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture lines assembled from the saved pages, keyed by page path."""
    pages = listing_pages(spark, tables_dir)
    return extract.capture_lines_from_pages(pages, extract.parse_pages(pages))


def run_pages_to_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows cleaned from the lines extracted out of saved pages."""
    lines = page_lines(spark, tables_dir).select(
        extract.page_capture_path("page_path").alias("source_path"), "row_pos", *RAW_CELLS
    )
    return clean.build_snapshots(lines)


def capture_pages_to_csv(pages: DataFrame, folder: str) -> DataFrame:
    """The capture job over saved pages.

    Parses each page once (the parsed table is stored, so the page
    checks, the CSV write and the returned lines reuse it), writes page
    health and per-page counts as tables, and writes one CSV per capture
    named with the page's stamp, with the layout's header. Returns the
    extracted lines, read back from the stored line table.
    """
    parsed = staged(extract.parse_pages(pages), "parsed-pages")
    extract.page_health(parsed).write.mode("overwrite").parquet(f"{folder}/page_health")
    extract.extraction_counts(parsed).write.mode("overwrite").parquet(f"{folder}/extraction_counts")
    lines = extract.capture_lines_from_pages(pages, parsed)
    lines.write.mode("overwrite").parquet(f"{folder}/lines")
    stored = pages.sparkSession.read.schema(lines.schema).parquet(f"{folder}/lines")
    named = stored.withColumn("_capture", F.regexp_extract(extract.page_capture_path("page_path"), r"([^/\\]*)$", 1))
    write_capture_csv(named, f"{folder}/csv", capture_col="_capture", layout_col="layout")
    return stored


def run_capture_pages_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract every saved page's listings and write one raw CSV per capture."""
    return capture_pages_to_csv(listing_pages(spark, tables_dir), new_work_folder(spark, "page-captures"))


def run_page_layout_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose markup differs from that of the pages saved before them."""
    return page_drift.page_layout_drift(listing_pages(spark, tables_dir))
