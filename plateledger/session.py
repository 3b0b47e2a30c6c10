"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "plateledger") -> SparkSession:
    """A session tuned for these jobs: adaptive execution, skew handling, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach: the session's checkpoint folder.

    A cluster names it in spark.checkpoint.dir. Where neither that setting nor
    the session names one, the checkpoint folder is put under the warehouse,
    which executors share too.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        context.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/plateledger/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A fresh folder under the shared folder that is removed when the block ends."""
    folder = new_work_folder(spark, purpose)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        yield folder
    finally:
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def small_file_tasks(spark: SparkSession) -> int:
    """How many tasks share very many small files, whose cost lies in their number and not in their size."""
    return spark.sparkContext.defaultParallelism * 4


# Rows go to Python in batches of about so many bytes, a longer row by itself.
PYTHON_BATCH_BYTES = 4 * 2**20


def bound_python_batches(spark: SparkSession) -> None:
    """Limits the bytes of a batch that Python workers get, unless the session has a limit of its own.

    Spark otherwise counts rows only, 10,000 a batch, and a worker's memory
    grows with the length of the rows.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(limit, spark.conf.get(limit, str(PYTHON_BATCH_BYTES)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)


def staged(df: DataFrame, purpose: str, within: str | None = None) -> DataFrame:
    """Computes the rows once, writes them under the shared folder and reads them back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    The files go when the Spark application ends, or with the :func:`passing_folder`
    that ``within`` names.
    """
    spark = df.sparkSession
    folder = f"{within}/{purpose}" if within else new_work_folder(spark, purpose)
    df.write.parquet(folder)
    if not within:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
