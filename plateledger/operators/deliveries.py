"""Reports on delivered capture files: what arrived, when, and how often."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.schema import RAW_CELLS
from plateledger.sources.capture_csv import file_inventory


def capture_file_inventory(files: DataFrame) -> DataFrame:
    """Per delivered file: header, layout, line ending, BOM, data lines, capture time."""
    return file_inventory(files).withColumn("scraped_at", PF.capture_time("path"))


def duplicate_delivery_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Paths delivered more than once, from the file table and from the line table.

    Files compare by a SHA-256 digest of their text, so the shuffle carries
    digests, not contents. Lines compare per (source_path, row_pos): the
    number of copies and whether all copies carry the same cells.
    """
    from_files = (
        files.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            (F.count_distinct(F.sha2("content", 256)) == 1).alias("identical"),
        )
        .where(F.col("deliveries") >= 2)
        .select(F.lit("files").alias("origin"), "path", "deliveries", "identical")
    )
    # Nearly every line is a group of its own, so grouping before the shuffle would only fill memory:
    # a capture's lines are brought together first, in a set number of parts, since parts of the usual
    # size in bytes would hold too many of these well compressed rows. Two 64-bit hashes stand for the cells.
    cells = F.to_json(F.struct(*[F.col(c) for c in RAW_CELLS]))
    hashed = lines.select("source_path", "row_pos", F.xxhash64(cells).alias("_h"), F.xxhash64(F.lit(1), cells).alias("_k"))
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = hashed.repartition(parts, "source_path").groupBy("source_path", "row_pos").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.when((F.min("_h") == F.max("_h")) & (F.min("_k") == F.max("_k")), 1).otherwise(2).alias("_variants"),
    )
    from_rows = (
        pairs.groupBy("source_path")
        .agg(F.max("_copies").alias("deliveries"), F.max("_variants").alias("_variants"))
        .where(F.col("deliveries") > 1)
        .select(
            F.lit("rows").alias("origin"),
            F.col("source_path").alias("path"),
            "deliveries",
            (F.col("_variants") == 1).alias("identical"),
        )
    )
    return from_files.unionByName(from_rows)


def arrival_lag_monitor(files: DataFrame) -> DataFrame:
    """Per arrival day: files, redeliveries, mean lag in hours, late files, unstamped files.

    Redeliveries are numbered per path by a window over the deliveries of
    that one path, which stays small.
    """
    stamped = files.withColumn("_scraped_at", PF.capture_time("path"))
    valid = F.col("_scraped_at").isNotNull()
    order = Window.partitionBy("path").orderBy("modified_at", "file_id")
    rows = stamped.withColumn("_nth", F.row_number().over(order))
    lag_hours = F.timestamp_diff("MICROSECOND", F.col("_scraped_at"), F.col("modified_at")) / F.lit(3.6e9)
    return (
        rows.groupBy(F.to_date("modified_at").alias("arrival_date"))
        .agg(
            F.count_if(valid).alias("files"),
            F.count_if(valid & (F.col("_nth") > 1)).alias("redeliveries"),
            F.avg(F.when(valid, lag_hours)).alias("avg_lag_hours"),
            F.count_if(valid & (lag_hours > 24)).alias("late_files"),
            F.count_if(~valid).alias("no_stamp_files"),
        )
        .where(F.col("files") > 0)
    )
