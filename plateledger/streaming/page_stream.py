"""Extracting listings from saved pages as they arrive.

Each micro-batch of pages is parsed once (on executors), its capture lines
are stored partitioned by batch id and written as one CSV per capture under
a batch folder. A retried batch overwrites exactly its own outputs, and the
streaming checkpoint makes a restart continue with the next pages, so every
page is processed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateledger.operators import extract
from plateledger.schema import RAW_CELLS
from plateledger.session import passing_folder, path_exists, small_file_tasks, staged
from plateledger.sinks.capture_csv import write_capture_csv

LINES = ", ".join(["page_path string", "layout string", "row_pos int", *(f"{c} string" for c in RAW_CELLS), "batch int"])


class PageExtraction:
    """The foreachBatch body of the page stream."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Parsing costs far more than moving a page, and arrivals may lie in very few files.
        pages = batch.select("page_id", "path", "html").repartition(small_file_tasks(batch.sparkSession))
        with passing_folder(batch.sparkSession, "page-batch") as meanwhile:
            parsed = staged(extract.parse_pages(pages), "parsed", meanwhile)
            lines = extract.capture_lines_from_pages(pages, parsed).withColumn("batch", F.lit(batch_id))
            (
                lines.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(f"{self.root}/lines")
            )
        stored = batch.sparkSession.read.schema(LINES).parquet(f"{self.root}/lines").where(F.col("batch") == batch_id)
        if stored.isEmpty():
            return
        named = stored.withColumn(
            "_capture", F.regexp_extract(extract.page_capture_path("page_path"), r"([^/\\]*)$", 1)
        )
        write_capture_csv(named, f"{self.root}/csv/batch={batch_id}", capture_col="_capture", layout_col="layout")


def run_page_extraction(pages: DataFrame, root: str) -> None:
    """Processes every page available now, resuming from the checkpoint under ``root``."""
    query = (
        pages.writeStream.foreachBatch(PageExtraction(root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_extracted_lines(spark: SparkSession, root: str) -> DataFrame:
    """All capture lines extracted so far, keyed by page path and row_pos; none before the first page with listings."""
    stored = spark.read.schema(LINES).parquet(f"{root}/lines") if path_exists(spark, f"{root}/lines") else spark.createDataFrame([], LINES)
    return stored.select("page_path", "layout", "row_pos", *RAW_CELLS)
