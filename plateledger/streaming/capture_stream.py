"""Keeping the snapshot table, daily summary and newest capture current from a stream.

Capture files arrive as a stream of (source_path, content). Each micro-batch
touches only what it brings:

1. files whose path is stored already are left out, so a path delivered again
   changes nothing; the others are parsed and cleaned, and their rows appended
   under (scraped_date, batch);
2. the daily summary is kept as additive per-batch partials (rows, rows per
   listing type, offer sum, count and maximum) plus the (day, plate) pairs
   seen for the first time; reading the summary adds the partials up and
   counts the pairs, so distinct plates stay exact without re-reading a day;
3. the newest capture's rows are carried from the previous batch and merged
   with the batch's fresh rows: a newer stamp replaces them, an equal stamp
   joins them, an older (late) file leaves them.

Now and then a file has the name of a stored one but lies in another folder. Both
then count as one capture, of whose lines for a plate the first one stays, as in
the batch build. The days that they touch are written anew, and what earlier
batches stored for those days no longer counts.

Every write goes under the batch id with a dynamic partition overwrite, so
a retried batch replaces exactly its own output; lookups of earlier state
exclude the running batch. Progress lives in the streaming checkpoint, so a
restart resumes with the next unprocessed files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.functions.paths import path_of_uri
from plateledger.operators import clean
from plateledger.schema import AUCTION, FIXED_PRICE, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from plateledger.session import passing_folder, path_exists, staged
from plateledger.sources.capture_csv import parse_capture_text

DAY = "scraped_date"
# The list of stored files is cut by file name, so that a batch reads only a part of it.
FILE_BUCKETS = 64
LINE = ("source_path", "row_pos")

COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SNAPSHOT_SCHEMA.fields)
SNAPSHOTS = f"{COLUMNS}, source_path string, row_pos int, batch long"
FILES = "source_path string, source_file string, bucket int, batch long"
PLATES = f"plate_number string, {DAY} date, batch long"
PARTIALS = f"{DAY} date, rows_count long, auction_rows long, fixed_price_rows long, offer_sum long, offer_count long, max_current_offer int, batch long"


@dataclass(frozen=True)
class RefreshLayout:
    """Where a stream refresh keeps its tables, all under one folder."""

    root: str

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def files(self) -> str:
        return f"{self.root}/files"

    @property
    def day_partials(self) -> str:
        return f"{self.root}/day_partials"

    @property
    def day_plates(self) -> str:
        return f"{self.root}/day_plates"

    @property
    def days_anew(self) -> str:
        return f"{self.root}/days_anew"

    @property
    def latest(self) -> str:
        return f"{self.root}/latest_snapshot"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def capture_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of CSV capture files landing under ``folder``: (source_path, content)."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.text(folder, wholetext=True)
    return raw.select(path_of_uri("_metadata.file_path").alias("source_path"), F.col("value").alias("content"))


def write_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Stores a batch's rows, replacing what an earlier try of that batch left.

    Rows of one folder meet in few tasks, so that a batch leaves few small files.
    """
    (
        df.hint("rebalance", partitions[0])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def earlier_batches(spark: SparkSession, path: str, schema: str, batch_id: int = -1) -> DataFrame:
    """Stored state without what batch ``batch_id`` wrote; empty when there is none."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("batch") != batch_id)


def current(spark: SparkSession, layout: RefreshLayout, path: str, schema: str, batch_id: int = -1) -> DataFrame:
    """Stored rows that count: those of a day that was written anew count from that batch on."""
    rows = earlier_batches(spark, path, schema, batch_id)
    if not path_exists(spark, layout.days_anew):
        return rows
    anew = earlier_batches(spark, layout.days_anew, f"{DAY} date, batch long", batch_id)
    rows = rows.join(anew.groupBy(DAY).agg(F.max("batch").alias("since")), DAY, "left")
    return rows.where(F.col("since").isNull() | (F.col("batch") >= F.col("since"))).drop("since")


class SnapshotRefresh:
    """The foreachBatch body that keeps the refresh tables current."""

    def __init__(self, layout: RefreshLayout):
        self.layout = layout

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Stores what a batch brings; copies that are needed only meanwhile go with the batch."""
        with passing_folder(batch.sparkSession, "stream-batch") as meanwhile:
            self._store(batch, batch_id, meanwhile)

    def _store(self, batch: DataFrame, batch_id: int, meanwhile: str) -> None:
        spark, layout = batch.sparkSession, self.layout
        this_batch = F.lit(batch_id).cast("long").alias("batch")
        name = PF.base_name("source_path")
        bucket = F.pmod(F.xxhash64(name), F.lit(FILE_BUCKETS)).cast("int")
        arrived = staged(batch.select("source_path", "content", name.alias("source_file"), bucket.alias("bucket")), "files", meanwhile)
        buckets = [r.bucket for r in arrived.select("bucket").distinct().collect()]
        stored = earlier_batches(spark, layout.files, FILES, batch_id).where(F.col("bucket").isin(buckets))
        files = arrived.join(stored.select("source_path"), "source_path", "left_anti")
        built = staged(clean.build_snapshots(parse_capture_text(files), keep=LINE), "rows", meanwhile)

        names = files.join(stored.select("source_file"), "source_file", "left_semi").select("source_file").distinct()
        rows, anew = self._merged(spark, built, staged(names, "shared-names", meanwhile), batch_id, meanwhile)
        write_batch(files.select("source_path", "source_file", "bucket", this_batch).distinct(), layout.files, ["bucket", "batch"])
        if rows.isEmpty():
            return
        days = [r[DAY] for r in rows.select(DAY).distinct().collect()]
        write_batch(rows.select(*SNAPSHOT_COLUMNS, *LINE, this_batch), layout.snapshots, [DAY, "batch"])

        partials = rows.groupBy(DAY).agg(
            F.count(F.lit(1)).alias("rows_count"),
            F.count_if(F.col("listing_type") == AUCTION).alias("auction_rows"),
            F.count_if(F.col("listing_type") == FIXED_PRICE).alias("fixed_price_rows"),
            F.sum(F.col("current_offer").cast("long")).alias("offer_sum"),
            F.count("current_offer").alias("offer_count"),
            F.max("current_offer").alias("max_current_offer"),
        )
        write_batch(partials.select("*", this_batch), layout.day_partials, ["batch"])

        known = current(spark, layout, layout.day_plates, PLATES, batch_id).where(F.col(DAY).isin(days) & ~F.col(DAY).isin(anew))
        new_pairs = rows.select(DAY, "plate_number").distinct().join(known, [DAY, "plate_number"], "left_anti")
        write_batch(new_pairs.select("*", this_batch), layout.day_plates, [DAY, "batch"])

        # Rows of the newest capture may have gone with a day that is written anew.
        before = current(spark, layout, layout.snapshots, SNAPSHOTS, batch_id).where(~F.col(DAY).isin(anew)) if anew else _latest_before(spark, layout, batch_id)
        candidates = before.select(*SNAPSHOT_COLUMNS).unionByName(rows.select(*SNAPSHOT_COLUMNS))
        newest = candidates.agg(F.max("scraped_at").alias("scraped_at"))
        latest = candidates.join(F.broadcast(newest), "scraped_at", "left_semi").select(*SNAPSHOT_COLUMNS)
        write_batch(latest.select("*", this_batch), layout.latest, ["batch"])
        if anew:
            write_batch(spark.createDataFrame([(d, batch_id) for d in anew], f"{DAY} date, batch long"), layout.days_anew, ["batch"])

    def _merged(self, spark: SparkSession, built: DataFrame, names: DataFrame, batch_id: int, meanwhile: str) -> tuple[DataFrame, list]:
        """The rows to store, and the days for which they replace all that is stored.

        ``names`` are the file names that the batch shares with stored files.
        """
        if names.isEmpty():
            return built, []
        kept = current(spark, self.layout, self.layout.snapshots, SNAPSHOTS, batch_id).drop("batch")
        both = kept.unionByName(built)
        anew = [r[DAY] for r in both.join(names, "source_file", "left_semi").select(DAY).distinct().collect()]
        together = kept.where(F.col(DAY).isin(anew)).unionByName(built)
        first = clean.dedupe_per_capture(together, keys=("source_file", "plate_number"))
        return staged(first, "days-anew", meanwhile), anew


def _latest_before(spark: SparkSession, layout: RefreshLayout, batch_id: int) -> DataFrame:
    """The newest-capture rows as the last batch before ``batch_id`` left them."""
    earlier = earlier_batches(spark, layout.latest, f"{COLUMNS}, batch long", batch_id).where(F.col("batch") < batch_id)
    last = earlier.agg(F.max("batch").alias("batch"))
    return earlier.join(F.broadcast(last), "batch", "left_semi").select(*SNAPSHOT_COLUMNS)


def run_refresh(files: DataFrame, layout: RefreshLayout) -> None:
    """Processes every file available now, resuming from the layout's checkpoint."""
    query = (
        files.writeStream.foreachBatch(SnapshotRefresh(layout))
        .option("checkpointLocation", layout.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_daily_summary(spark: SparkSession, layout: RefreshLayout) -> DataFrame:
    """The maintained daily summary: partials added up, first-seen plates counted."""
    parts = current(spark, layout, layout.day_partials, PARTIALS).groupBy(DAY).agg(
        F.sum("rows_count").cast("bigint").alias("rows_count"),
        F.sum("auction_rows").cast("bigint").alias("auction_rows"),
        F.sum("fixed_price_rows").cast("bigint").alias("fixed_price_rows"),
        F.try_divide(F.sum("offer_sum").cast("double"), F.sum("offer_count")).alias("avg_current_offer"),
        F.max("max_current_offer").alias("max_current_offer"),
    )
    plates = current(spark, layout, layout.day_plates, PLATES).groupBy(DAY).agg(F.count(F.lit(1)).alias("unique_plates"))
    return parts.join(plates, DAY).select(
        DAY, "rows_count", "unique_plates", "auction_rows", "fixed_price_rows", "avg_current_offer", "max_current_offer"
    )


def read_latest_snapshot(spark: SparkSession, layout: RefreshLayout) -> DataFrame:
    """The maintained rows of the newest capture time."""
    stored = earlier_batches(spark, layout.latest, f"{COLUMNS}, batch long")
    last = stored.agg(F.max("batch").alias("batch"))
    return stored.join(F.broadcast(last), "batch", "left_semi").select(*SNAPSHOT_COLUMNS)


def read_snapshots(spark: SparkSession, layout: RefreshLayout) -> DataFrame:
    """The maintained snapshot table."""
    return current(spark, layout, layout.snapshots, SNAPSHOTS).select(*SNAPSHOT_COLUMNS)
