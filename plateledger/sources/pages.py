"""Reading saved listing pages from a folder of HTML files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateledger.functions.paths import path_of_uri


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.html`` under ``folder`` as a page row: page_id, path, url, html.

    Each file is read whole by one task. The page id is a 64-bit hash of the
    path, so re-reading the same folder gives the same ids; the URL is not
    stored in a saved page and is null.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.html")
        .text(folder, wholetext=True)
        .select(path_of_uri("_metadata.file_path").alias("path"), F.col("value").alias("html"))
    )
    return raw.select(
        F.xxhash64("path").alias("page_id"), "path", F.lit(None).cast("string").alias("url"), "html"
    )
