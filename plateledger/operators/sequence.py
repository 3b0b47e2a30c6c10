"""Ordered scans over groups that may be very large.

A window partitioned only by a group key puts the whole group in one task:
a plate listed in almost every capture of a busy site, or a site's whole
capture list, would then be sorted by a single core. The scan here splits
each group into chunks of a column that grows with the order (a capture
index bucket, or a date), runs the windows per (group, chunk), and stitches
chunk boundaries from a small per-chunk table: its row counts give each
chunk's offset, and its first and last rows give the neighbours across the
boundary. No task ever holds more than one chunk of one group, and the
per-chunk table is a factor of the chunk size smaller than the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Captures per chunk when a sequence is cut by capture index.
CAPTURE_CHUNK = 512


def capture_chunk(index_col: str = "capture_idx", size: int = CAPTURE_CHUNK) -> Column:
    """Bucket of a capture index: consecutive runs of ``size`` captures."""
    return F.floor(F.col(index_col) / F.lit(size)).cast("long")


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other (null-safe equality).

    Group keys such as a site code may be null; such rows still form a group.
    The right side's key columns are dropped from the result.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        test = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = test if cond is None else cond & test
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


def _default_of(dtype: T.DataType) -> Column | None:
    """A non-null stand-in value of the type, or None if the type has none here."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01 00:00:00").cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return None


def _plain_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replaces each nullable key by a non-null value column and an is-null flag.

    Windows and the stitching join then use plain equality on the same
    columns, so the join reuses the windows' partitioning instead of
    shuffling the rows again on rewritten null-safe keys. Null keys still
    form their own group, distinct from any real value.
    """
    out: list[str] = []
    for i, k in enumerate(keys):
        field = df.schema[k]
        default = _default_of(field.dataType)
        if not field.nullable or default is None:
            out.append(k)
            continue
        df = df.withColumn(f"_kv{i}", F.coalesce(F.col(k), default)).withColumn(f"_kn{i}", F.col(k).isNull())
        out += [f"_kv{i}", f"_kn{i}"]
    return df, out


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: Sequence[str],
    carry: Sequence[str],
    with_next: bool = False,
) -> DataFrame:
    """Numbers rows within each group and links each to its neighbours.

    ``chunk`` must never decrease along ``order`` within a group, and must
    not be null. Adds: ``seq`` (1-based position in the group), ``prev``
    (struct of the ``carry`` columns of the previous row, null for the
    first) and, when ``with_next`` is set, ``next`` (the same for the
    following row).
    """
    df, plain = _plain_keys(df, keys)
    kc = plain + [chunk]
    carried = F.struct(*[F.col(c) for c in carry])
    ordering = F.struct(*[F.col(c) for c in order])
    w = Window.partitionBy(*kc).orderBy(*order)
    rows = df.withColumn("_pos", F.row_number().over(w)).withColumn("_prev_in", F.lag(carried).over(w))
    if with_next:
        rows = rows.withColumn("_next_in", F.lead(carried).over(w))

    aggs = [F.count(F.lit(1)).alias("_n"), F.max_by(carried, ordering).alias("_last")]
    if with_next:
        aggs.append(F.min_by(carried, ordering).alias("_first"))
    wc = Window.partitionBy(*plain).orderBy(chunk)
    chunks = (
        rows.groupBy(*kc)
        .agg(*aggs)
        .withColumn("_before", F.coalesce(F.sum("_n").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_prev_last", F.lag("_last").over(wc))
    )
    picked = [*kc, "_before", "_prev_last"]
    if with_next:
        chunks = chunks.withColumn("_next_first", F.lead("_first").over(wc))
        picked.append("_next_first")

    out = rows.join(chunks.select(*picked), kc).withColumn("seq", (F.col("_before") + F.col("_pos")).cast("long"))
    out = out.withColumn("prev", F.when(F.col("_pos") == 1, F.col("_prev_last")).otherwise(F.col("_prev_in")))
    if with_next:
        out = out.withColumn("next", F.coalesce(F.col("_next_in"), F.col("_next_first")))
        out = out.drop("_next_in", "_next_first")
    stand_ins = [c for c in plain if c not in keys]
    return out.drop("_pos", "_prev_in", "_before", "_prev_last", *stand_ins)


RUNNING = {"sum": F.sum, "max": F.max, "last": lambda c: F.last(c, ignorenulls=True)}


def running(
    df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str], value: str, how: str, out: str, before: bool = False
) -> DataFrame:
    """Adds ``out``: the sum, the maximum or the last known ``value`` of each group, up to and including each row.

    ``chunk`` and ``order`` are as in :func:`ordered_scan`; ``order`` must tell all rows of
    a group apart. With ``before`` the row itself does not count. What earlier chunks add
    comes from a table with one row per chunk.
    """
    df, plain = _plain_keys(df, keys)
    kc, agg = [*plain, chunk], RUNNING[how]
    frame = Window.partitionBy(*kc).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    rows = df.withColumn("_here", agg(value).over(frame))
    ordering = F.when(F.col(value).isNotNull(), F.struct(*order))
    whole = F.max_by(value, ordering) if how == "last" else agg(value)
    earlier = Window.partitionBy(*plain).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = df.groupBy(*kc).agg(whole.alias("_whole")).withColumn("_earlier", agg("_whole").over(earlier)).drop("_whole")
    combined = {
        "sum": F.coalesce("_here", F.lit(0)) + F.coalesce("_earlier", F.lit(0)),
        "max": F.greatest("_here", "_earlier"),
        "last": F.coalesce("_here", "_earlier"),
    }[how]
    stand_ins = [c for c in plain if c not in keys]
    return rows.join(chunks, kc).withColumn(out, combined).drop("_here", "_earlier", *stand_ins)
