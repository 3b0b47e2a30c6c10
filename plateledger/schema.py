"""Column names, schemas and fixed values shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The six raw cells of a capture line, in layout A header order.
RAW_CELLS = (
    "plate_number",
    "starting_price",
    "min_increment",
    "current_offer",
    "time_to_go",
    "offers_number",
)

# Raw cells that hold whole numbers (three prices and the bid count).
AMOUNT_CELLS = ("starting_price", "min_increment", "current_offer", "offers_number")

# Header lines written by the two capture layouts. Layout B has no min_increment.
HEADER_A = "plate_number,starting_price,min_increment,current_offer,time_to_go,offers_number"
HEADER_B = "plate_number,starting_price,current_offer,time_to_go,offers_number"

# Cell texts that mean "no value", compared after trimming and upper-casing.
SENTINELS = ("", "N/A", "NA", "NULL", "NONE")

# Values of listing_type.
AUCTION = "auction"
FIXED_PRICE = "fixed_price"

LINE_SCHEMA = T.StructType(
    [T.StructField("source_path", T.StringType()), T.StructField("row_pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in RAW_CELLS]
)

SNAPSHOT_COLUMNS = (
    "plate_number",
    "starting_price",
    "min_increment",
    "current_offer",
    "offers_number",
    "time_to_go_label",
    "time_to_go_seconds",
    "listing_type",
    "source_file",
    "scraped_at",
    "scraped_date",
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("plate_number", T.StringType()),
        T.StructField("starting_price", T.IntegerType()),
        T.StructField("min_increment", T.IntegerType()),
        T.StructField("current_offer", T.IntegerType()),
        T.StructField("offers_number", T.IntegerType()),
        T.StructField("time_to_go_label", T.StringType()),
        T.StructField("time_to_go_seconds", T.IntegerType()),
        T.StructField("listing_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
        T.StructField("scraped_date", T.DateType()),
    ]
)

CAPTURE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)
