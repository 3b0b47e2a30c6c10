"""Listings from saved pages: extraction, page health and capture lines.

Parsing runs once per page on executors through ``mapInArrow`` (Arrow
batches in and out, no per-row serialisation), and yields a long table of
page facts and section rows. Every report below is a projection or a small
aggregation of that table, done by Spark.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.operators import page_parse
from plateledger.schema import RAW_CELLS
from plateledger.session import bound_python_batches

# Ship the parser to executors by value, so they need no installed package.
cloudpickle.register_pickle_by_value(page_parse)

MISSING = "N/A"


def parse_pages(
    pages: DataFrame,
    stride: int = page_parse.AUCTION_STRIDE_A,
    max_auctions_b: int = page_parse.MAX_AUCTIONS_B,
    marker: str = "tabContent",
) -> DataFrame:
    """One 'page' row per page plus one row per extracted listing.

    ``stride`` picks layout A's auction rows (1, 1 + stride, ...);
    ``max_auctions_b`` caps layout B's auctions per page. Each row carries its
    page's path, layout and counts, and the page row its URL, its length and
    whether the source holds ``marker``, so every report below is a single
    pass over this table, with no join back to the pages.

    Workers get the pages a few MB at a time, for which the session's limit
    on batches is set if it has none.
    """
    bound_python_batches(pages.sparkSession)

    def run(batches):
        return page_parse.extract_batches(batches, stride, max_auctions_b)

    path, url = (F.col(c) if c in pages.columns else F.lit(None).cast("string").alias(c) for c in ("path", "url"))
    size, marked = F.length("html").cast("int").alias("html_chars"), F.col("html").contains(marker).alias("has_marker")
    return pages.select("page_id", path, "html", url, size, marked).mapInArrow(run, page_parse.OUTPUT_DDL)


def extract_auctions_a(parsed: DataFrame) -> DataFrame:
    """Layout A auction rows (every 7th table row from the first)."""
    return parsed.where(F.col("kind") == "auction_a").select(
        "page_id", F.col("pos").alias("auction_pos"), F.col("plate").alias("plate_number"),
        "starting_price", "min_increment", "current_offer", "time_to_go", "offers_number",
    )


def extract_fixed_a(parsed: DataFrame) -> DataFrame:
    """Layout A fixed-price cards."""
    return parsed.where(F.col("kind") == "fixed_a").select(
        "page_id", F.col("pos").alias("card_pos"), F.col("plate").alias("plate_number"), "price"
    )


def extract_auctions_b(parsed: DataFrame) -> DataFrame:
    """Layout B auction rows, at most five per page; the plate as written."""
    return parsed.where(F.col("kind") == "auction_b").select(
        "page_id", F.col("pos").alias("auction_pos"), F.col("plate").alias("plate_label"),
        "time_to_go", "current_offer", "offers_number",
    )


def extract_fixed_b(parsed: DataFrame) -> DataFrame:
    """Layout B fixed-price rows, all of them; the plate as written."""
    return parsed.where(F.col("kind") == "fixed_b").select(
        "page_id", F.col("pos").alias("row_pos"), F.col("plate").alias("plate_label"), "price"
    )


def page_health(parsed: DataFrame) -> DataFrame:
    """Per page: title, URL, size, marker presence and layout."""
    pages = parsed.where(F.col("kind") == "page")
    return pages.select("page_id", "title", "url", "html_chars", "has_marker", "layout")


def extraction_counts(parsed: DataFrame) -> DataFrame:
    """Per page, extracted auction rows and all rows; zero for empty pages.

    Every page, outage pages included, has its 'page' row with both counts.
    """
    return parsed.where(F.col("kind") == "page").select("page_id", "auction_rows", "total_rows")


def truncated_auction_pages(parsed: DataFrame, max_rows: int = page_parse.MAX_AUCTIONS_B) -> DataFrame:
    """Layout B pages listing more auctions than the capture keeps."""
    return parsed.where((F.col("kind") == "page") & (F.col("auctions_listed") > max_rows)).select(
        "page_id",
        "auctions_listed",
        F.col("auctions_kept_b").alias("auctions_kept"),
        (F.col("auctions_listed") - F.col("auctions_kept_b")).cast("int").alias("auctions_missed"),
    )


def assemble_listings(parsed: DataFrame) -> DataFrame:
    """Raw capture lines per page, as the capture writes them.

    Auctions first, then fixed prices, numbered from 1. Fields that do not
    apply are 'N/A'; layout B has no min_increment column (null) and its
    plates are normalised (separator dot to space, white space collapsed).
    Only the sections of the page's own layout count, so outage pages give
    no lines.
    """
    rows = parsed.where(
        ((F.col("layout") == "A") & F.col("kind").isin("auction_a", "fixed_a"))
        | ((F.col("layout") == "B") & F.col("kind").isin("auction_b", "fixed_b"))
    )
    na = F.lit(MISSING)
    auction = F.col("kind").startswith("auction")
    is_b = F.col("layout") == "B"
    return rows.select(
        "page_id",
        F.col("path").alias("page_path"),
        "layout",
        (F.when(auction, F.col("pos")).otherwise(F.col("page_auctions") + F.col("pos"))).cast("int").alias("row_pos"),
        F.when(is_b, PF.plate_label("plate")).otherwise(F.col("plate")).alias("plate_number"),
        F.when(auction, F.when(is_b, na).otherwise(F.col("starting_price"))).otherwise(F.col("price")).alias("starting_price"),
        F.when(is_b, F.lit(None).cast("string")).when(auction, F.col("min_increment")).otherwise(na).alias("min_increment"),
        F.when(auction, F.col("current_offer")).otherwise(na).alias("current_offer"),
        F.when(auction, F.col("time_to_go")).otherwise(na).alias("time_to_go"),
        F.when(auction, F.col("offers_number")).otherwise(na).alias("offers_number"),
    )


def capture_lines_from_pages(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Assembled capture lines keyed by the page path (``page_path``)."""
    return assemble_listings(parsed).select("page_path", "layout", "row_pos", *RAW_CELLS)


def page_capture_path(page_path: str = "page_path"):
    """The CSV path of a page's capture: the page path with '.html' replaced by '.csv'."""
    return F.regexp_replace(F.col(page_path), r"\.html$", ".csv")


def scan_pages(pages: DataFrame) -> DataFrame:
    """One row per saved page with its capture time and size."""
    return pages.select(
        "page_id",
        "path",
        "url",
        PF.capture_time("path").alias("scraped_at"),
        F.length("html").cast("int").alias("html_chars"),
        "html",
    )
