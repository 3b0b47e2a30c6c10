"""One alert for each plate, when it is offered for the first time in a stream of capture files.

Files count in the order in which they arrive (``modified_at``, then ``file_id``),
whatever their capture time. Each micro-batch finds the first offer of each of its
plates and keeps those of plates without an alert. A batch that is run again
replaces exactly its own alerts; no other is ever changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.operators import clean
from plateledger.operators.reports import unified_plate_id
from plateledger.sources.capture_csv import parse_capture_text
from plateledger.streaming.capture_stream import earlier_batches, write_batch

ALERT = "plate_id string, plate_number string, listing_type string, price int, file_id bigint, source_file string, scraped_at timestamp_ntz"


def first_offers(files: DataFrame) -> DataFrame:
    """Per plate, its first valid line in the order of the files' arrival."""
    lines = parse_capture_text(files, path_col="path", carry=["file_id", "modified_at"])
    lines = clean.filter_valid(clean.keyed_lines(lines, "file_id", "modified_at")).withColumn("plate_id", unified_plate_id("plate_key"))
    offer = F.struct("plate_key", "starting_price", "current_offer", "file_id", "source_file", "scraped_at")
    first = lines.groupBy("plate_id").agg(F.min_by(offer, F.struct("modified_at", "file_id", "row_pos")).alias("o"))
    price = PF.effective_price(PF.parse_amount("o.current_offer"), PF.parse_amount("o.starting_price"))
    return first.select(
        "plate_id", F.col("o.plate_key").alias("plate_number"), PF.classify_listing("o.current_offer").alias("listing_type"),
        price.alias("price"), "o.file_id", "o.source_file", "o.scraped_at",
    )


def run_plate_alerts(files: DataFrame, root: str) -> None:
    """Processes every file available now, resuming from the checkpoint under ``root``."""

    def alert(batch: DataFrame, batch_id: int) -> None:
        known = earlier_batches(batch.sparkSession, f"{root}/alerts", f"{ALERT}, batch long", batch_id)
        new = first_offers(batch).join(known.select("plate_id"), "plate_id", "left_anti")
        write_batch(new.withColumn("batch", F.lit(batch_id).cast("long")), f"{root}/alerts", ["batch"])

    stream = files.writeStream.foreachBatch(alert).option("checkpointLocation", f"{root}/checkpoint")
    stream.trigger(availableNow=True).start().awaitTermination()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far."""
    return earlier_batches(spark, f"{root}/alerts", f"{ALERT}, batch long").drop("batch")
