"""The stored snapshot table and the merged CSV export.

The table is Parquet partitioned by ``scraped_date``. A full build replaces
it wholly; merges and backfills rewrite only the date partitions they touch
(dynamic partition overwrite), after staging the new partition contents
under the shared work folder so that the write never reads the files it is
replacing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plateledger.operators.sequence import ordered_scan
from plateledger.schema import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from plateledger.session import passing_folder

PARTITION = "scraped_date"

# Formats of the merged CSV export.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
MERGED_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}


def _clustered_by_date(rows: DataFrame) -> DataFrame:
    """Range-partitions rows by (date, file) so each task writes few date folders.

    Adding the file name to the range key lets a date that holds a large
    share of the rows spread over several tasks instead of one.
    """
    return rows.repartitionByRange(PARTITION, "source_file")


def materialize_snapshots(snapshots: DataFrame, table_dir: str) -> None:
    """Writes the snapshot table, wholly replacing whatever was at ``table_dir``."""
    (
        _clustered_by_date(snapshots.select(*SNAPSHOT_COLUMNS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION)
        .parquet(table_dir)
    )


def read_snapshot_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored snapshot table with the eleven columns and their types."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(table_dir).select(*SNAPSHOT_COLUMNS)


def export_merged_csv(snapshots: DataFrame, folder: str, single_file: bool = False) -> None:
    """Exports all snapshot rows as CSV ordered by capture time, then plate.

    The global sort range-partitions the rows, so part files taken in name
    order hold the rows in order; every part starts with the header. With
    ``single_file`` the sorted partitions are concatenated by one task.
    """
    ordered = snapshots.select(*SNAPSHOT_COLUMNS).orderBy("scraped_at", "plate_number", "source_file")
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("overwrite").options(**MERGED_CSV_OPTIONS).csv(folder)


def scan_merged_csv(spark: SparkSession, folder: str, infer: bool = False) -> DataFrame:
    """Reads the merged export back as a typed snapshot table.

    By default the fixed snapshot schema is used (no inference pass). With
    ``infer`` the types are inferred from the data, as a generic CSV reader
    would, and then cast to the snapshot types.
    """
    reader = spark.read.options(**MERGED_CSV_OPTIONS, multiLine="true")
    if not infer:
        return reader.schema(SNAPSHOT_SCHEMA).csv(folder).select(*SNAPSHOT_COLUMNS)
    inferred = reader.option("inferSchema", "true").csv(folder)
    return inferred.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SNAPSHOT_SCHEMA.fields])


def number_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The export read back with ``export_line``, its 1-based data line across parts.

    Lines are numbered per part (a part is read by one task in file order)
    and offset by the line counts of earlier parts, taken in part
    name order; no task ever numbers the whole export.
    """
    rows = (
        spark.read.options(**MERGED_CSV_OPTIONS, multiLine="true")
        .schema(SNAPSHOT_SCHEMA)
        .csv(folder)
        .withColumn("_block", F.struct(F.col("_metadata.file_name"), F.col("_metadata.file_block_start")))
        .withColumn("_id", F.monotonically_increasing_id())
    )
    numbered = ordered_scan(rows, [], "_block", ["_id"], carry=["_id"])
    return numbered.select(*SNAPSHOT_COLUMNS, F.col("seq").alias("export_line"))


def _snapshot_catalog_table(spark: SparkSession, table_dir: str) -> str:
    """Registers the stored table in the session catalog and returns its name."""
    name = f"plateledger_snapshots_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SNAPSHOT_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({PARTITION}) LOCATION '{table_dir}'"
    )
    return name


def replace_partitions(spark: SparkSession, table_dir: str, rows: DataFrame, dates: DataFrame) -> None:
    """Replaces exactly the ``dates`` partitions of the stored table with ``rows``.

    ``rows`` may be computed from the table itself: they are staged under the
    shared work folder first. Dates with rows are written in one dynamic
    partition overwrite; a listed date left without rows is emptied by an
    overwrite of that one static partition. Partitions of other dates are
    not touched.
    """
    # The dates are resolved before anything is written: they may be derived
    # from the table being rewritten. There is one per capture day, so the
    # list stays small.
    days = sorted({r[PARTITION] for r in dates.select(PARTITION).distinct().collect() if r[PARTITION] is not None})
    if not days:
        return
    with passing_folder(spark, "partition-stage") as stage:
        _clustered_by_date(rows.select(*SNAPSHOT_COLUMNS)).write.partitionBy(PARTITION).parquet(stage)
        staged = read_snapshot_table(spark, stage)
        staged_days = {r[PARTITION] for r in staged.select(PARTITION).distinct().collect()}
        if staged_days:
            (
                staged.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION)
                .parquet(table_dir)
            )
    emptied = [d for d in days if d not in staged_days]
    if emptied:
        table = _snapshot_catalog_table(spark, table_dir)
        nothing = f"{table}_nothing"
        fields = [f for f in SNAPSHOT_SCHEMA.fields if f.name != PARTITION]
        spark.createDataFrame([], StructType(fields)).createOrReplaceTempView(nothing)
        try:
            for day in emptied:
                spark.sql(
                    f"INSERT OVERWRITE TABLE {table} PARTITION ({PARTITION} = DATE'{day.isoformat()}') "
                    f"SELECT * FROM {nothing}"
                )
        finally:
            spark.catalog.dropTempView(nothing)
            spark.sql(f"DROP TABLE IF EXISTS {table}")
