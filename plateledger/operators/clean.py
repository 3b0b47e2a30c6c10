"""The cleaning job: raw capture lines to typed, deduplicated snapshot rows.

Input lines carry ``source_path``, ``row_pos`` and the six raw cells as text
(see :data:`plateledger.schema.LINE_SCHEMA`). Every step is a DataFrame
transform built from JVM-side expressions; the whole job has a single
shuffle, the deduplication, which keeps only the first line per key within
each task before it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.operators.sites import with_site
from plateledger.schema import AMOUNT_CELLS, RAW_CELLS, SNAPSHOT_COLUMNS
from plateledger.session import staged


def file_lineage(lines: DataFrame, path_col: str = "source_path") -> DataFrame:
    """Adds ``source_file``: the base name of the capture file's path."""
    return lines.withColumn("source_file", PF.base_name(path_col))


def sanitize_plate_key(lines: DataFrame, col: str = "plate_number", out: str = "plate_key") -> DataFrame:
    """Adds the plate key derived from the raw plate label."""
    return lines.withColumn(out, PF.plate_key(col))


def first_nonempty_text(lines: DataFrame, cols: Iterable[str], out: str) -> DataFrame:
    """Adds ``out``: the first non-empty of the candidate texts, stripped."""
    return lines.withColumn(out, PF.first_nonempty_text(*cols))


def normalize_plate_label(lines: DataFrame, col: str = "plate_number", out: str = "plate_label") -> DataFrame:
    """Adds the plate label as layout B's capture writes it."""
    return lines.withColumn(out, PF.plate_label(col))


def blank_to_null(lines: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trims the given cells and turns empty ones into null."""
    return lines.withColumns({c: PF.blank_to_null(c) for c in cols})


def sentinels_to_null(lines: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turns sentinel cells (N/A, NA, NULL, NONE, blank) into null."""
    return lines.withColumns({c: PF.sentinel_to_null(c) for c in cols})


def parse_amounts(lines: DataFrame, cols: Iterable[str] = AMOUNT_CELLS) -> DataFrame:
    """Replaces the price and bid cells with whole numbers."""
    return lines.withColumns({c: PF.parse_amount(c) for c in cols})


def parse_countdown(lines: DataFrame, col: str = "time_to_go", count_singular_day: bool = False) -> DataFrame:
    """Adds ``time_to_go_label`` and ``time_to_go_seconds`` from the countdown cell.

    Only the plural 'giorni' counts days by default, so '1 giorno 00:01:25'
    gives 85 seconds, as the stored history has always been computed;
    ``count_singular_day`` also counts the singular 'giorno'. Each regular
    expression runs once per line: the day count and the clock are
    extracted into their own columns before the arithmetic uses them.
    """
    day_word = r"giorn[io]" if count_singular_day else "giorni"
    label = F.col("time_to_go_label")
    parts = (
        lines.withColumn("time_to_go_label", PF.countdown_label(col))
        .withColumn("_days", F.regexp_extract(label, r"(\d+)\s+" + day_word, 1))
        .withColumn("_clock", F.split(F.regexp_extract(label, r"\d{1,2}:\d{2}:\d{2}", 0), ":"))
    )
    days = F.when(F.col("_days") == "", F.lit(0).cast("bigint")).otherwise(F.col("_days").try_cast("bigint"))

    def clock(i: int):
        return F.when(F.size("_clock") == 3, F.element_at("_clock", i).cast("bigint")).otherwise(F.lit(0).cast("bigint"))

    parts = parts.withColumn("_d", days).withColumn(
        "_total",
        F.when(F.col("_d") <= PF.MAX_COUNTDOWN_DAYS, F.col("_d") * 86400 + clock(1) * 3600 + clock(2) * 60 + clock(3)),
    )
    seconds = F.when(~PF.is_sentinel(label) & (F.col("_total") <= PF.INT_MAX), F.col("_total").cast("int"))
    return parts.withColumn("time_to_go_seconds", seconds).drop("_days", "_clock", "_d", "_total")


def classify_listing(lines: DataFrame, col: str = "current_offer") -> DataFrame:
    """Adds ``listing_type`` from the raw current offer."""
    return lines.withColumn("listing_type", PF.classify_listing(col))


def capture_time(lines: DataFrame, path_col: str = "source_path") -> DataFrame:
    """Adds ``scraped_at`` and ``scraped_date`` from the path's capture stamp.

    The stamp is extracted once into its own column; the date and time
    fields are then cut from it.
    """
    return (
        lines.withColumn("_stamp", PF.capture_stamp_text(path_col))
        .withColumn("scraped_at", PF.stamp_to_time("_stamp"))
        .withColumn("scraped_date", F.to_date("scraped_at"))
        .drop("_stamp")
    )


def filter_valid(lines: DataFrame, plate_col: str = "plate_key", time_col: str = "scraped_at") -> DataFrame:
    """Keeps lines that have both a plate key and a capture time."""
    return lines.where(F.col(plate_col).isNotNull() & F.col(time_col).isNotNull())


def dedupe_per_capture(
    lines: DataFrame,
    keys: tuple[str, ...] = ("source_file", "plate_key"),
    order_by: tuple[str, ...] = ("row_pos", "source_path"),
) -> DataFrame:
    """One whole line per key: the first by ``order_by`` (lowest row_pos).

    Lines equal in (source_path, row_pos) are copies of one line, so that
    order decides the survivor completely and the result does not depend on
    input order or partitioning. As a ``row_number() = 1`` filter, Spark
    keeps only the first line per key within each task before the shuffle
    (a partial window-group limit), and columns no consumer reads are
    pruned all the way to the scan.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return lines.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def keyed_lines(lines: DataFrame, *carry: str) -> DataFrame:
    """Raw lines with the derived key columns the build needs to validate them, and the columns of ``carry``."""
    keyed = (
        lines.select("source_path", "row_pos", *RAW_CELLS, *carry)
        .withColumn("source_file", PF.base_name("source_path"))
        .withColumn("plate_key", PF.plate_key("plate_number"))
    )
    return capture_time(keyed).drop("scraped_date")


class MissingCaptureTime(ValueError):
    """Raised in strict builds when a line's path carries no valid capture stamp."""


def build_snapshots(
    lines: DataFrame, strict: bool = False, count_singular_day: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """The whole cleaning job, giving the eleven snapshot columns and those of ``keep``.

    ``keep`` may name ``source_path`` and ``row_pos``, the place of a row's line.

    Lines without a plate or a valid capture time are dropped before
    deduplication; one row per (source_file, plate key) survives, the first
    in the file; then only the survivors' cells are typed.

    Validity leads the ordering of each (file, plate key) group, so the
    first line of a group is a valid one whenever the group has any, and
    groups without one are dropped after the window. Filtering first would
    give the same rows, but Catalyst would push that filter (on derived
    columns) below their projection and evaluate the regular expressions
    twice.

    With ``strict`` a line whose path has no valid stamp is an error instead
    of being dropped (this runs one extra pass over the lines).
    """
    keyed = keyed_lines(lines).drop("plate_number")
    keyed = keyed.withColumn("_valid", F.col("plate_key").isNotNull() & F.col("scraped_at").isNotNull())
    if strict:
        bad = keyed.where(F.col("scraped_at").isNull()).select("source_path").limit(1).collect()
        if bad:
            raise MissingCaptureTime(f"no valid capture stamp in {bad[0].source_path!r}")
    survivors = dedupe_per_capture(
        keyed, keys=("source_file", "plate_key"), order_by=(F.col("_valid").desc(), "row_pos", "source_path")
    ).where(F.col("_valid"))
    typed = parse_countdown(survivors, count_singular_day=count_singular_day)
    return typed.select(
        F.col("plate_key").alias("plate_number"),
        *[PF.parse_amount(c).alias(c) for c in AMOUNT_CELLS[:3]],
        PF.parse_amount("offers_number").alias("offers_number"),
        "time_to_go_label",
        "time_to_go_seconds",
        PF.classify_listing("current_offer").alias("listing_type"),
        "source_file",
        "scraped_at",
        F.to_date("scraped_at").alias("scraped_date"),
        *keep,
    ).select(*SNAPSHOT_COLUMNS, *keep)


# So many capture paths at most are named in a filter, which can skip parts of the stored lines.
PATHS_IN_FILTER = 1000


def newest_captures(lines: DataFrame, sites: DataFrame | None = None) -> DataFrame:
    """Snapshot rows of the newest capture files, those of each site if ``sites`` is given.

    Holds all rows of the newest capture time (of each site), and maybe some older ones.
    Only paths are read to find the newest files; then their lines alone are cleaned. Where
    these files hold no valid line, more of them are taken until a row is as new as the
    oldest file that was taken.
    """

    def sited(rows: DataFrame) -> DataFrame:
        return with_site(rows, sites) if sites is not None else rows.withColumn("site_code", F.lit(None).cast("string"))

    paths = capture_time(file_lineage(lines.select("source_path").distinct())).withColumnRenamed("scraped_at", "at")
    # A row's time may be that of any path with its file's name.
    files = paths.groupBy("source_file").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set(F.when(F.col("at").isNotNull(), F.col("source_path"))).alias("paths"))
    files = staged(sited(files.where(F.col("first").isNotNull())), "capture-files")
    newest = Window.partitionBy("site_code").orderBy(F.desc("first"), "source_file")
    taken = 1
    while True:
        ranked = files.select("site_code", "first", F.row_number().over(newest).alias("n")).where(F.col("n") <= taken)
        # One row per site, and there are few sites.
        since = ranked.groupBy("site_code").agg(F.min("first").alias("first"), F.max("n").alias("n")).collect()
        recent = reduce(or_, (F.col("site_code").eqNullSafe(F.lit(r.site_code)) & (F.col("last") >= F.lit(r["first"]).cast("timestamp_ntz")) for r in since), F.lit(False))
        chosen = files.where(recent).select(F.explode("paths").alias("source_path"))
        few = [r.source_path for r in chosen.limit(PATHS_IN_FILTER + 1).collect()]
        held = lines.where(F.col("source_path").isin(few)) if len(few) <= PATHS_IN_FILTER else lines.join(chosen, "source_path", "left_semi")
        rows = staged(build_snapshots(held), "newest-captures")
        reached = {r.site_code: r.at for r in sited(rows).groupBy("site_code").agg(F.max("scraped_at").alias("at")).collect()}
        if all(r.n < taken or (r.site_code in reached and reached[r.site_code] >= r["first"]) for r in since):
            return rows
        taken *= 8


def quarantine_invalid_rows(lines: DataFrame) -> DataFrame:
    """Lines the build drops before deduplication, with the reason.

    reason is 'no_plate', 'no_capture_time' or 'no_plate_and_capture_time'.
    Raw cells are carried unchanged; repeated lines stay repeated.
    """
    keyed = keyed_lines(lines)
    no_plate = F.col("plate_key").isNull()
    no_time = F.col("scraped_at").isNull()
    reason = (
        F.when(no_plate & no_time, "no_plate_and_capture_time")
        .when(no_plate, "no_plate")
        .when(no_time, "no_capture_time")
    )
    return keyed.where(no_plate | no_time).select("source_path", "row_pos", *RAW_CELLS, reason.alias("reason"))


def data_quality_report(lines: DataFrame) -> DataFrame:
    """Per capture file: lines kept, dropped and merged, and unparseable cells.

    One aggregation keyed by source file; snapshot_rows is the number of
    distinct plate keys among the file's valid lines, which is exactly what
    deduplication keeps.
    """
    keyed = keyed_lines(lines)
    no_plate = F.col("plate_key").isNull()
    no_time = F.col("scraped_at").isNull()
    bad_cells = sum(
        (F.when(~PF.is_sentinel(c) & PF.parse_amount(c).isNull(), 1).otherwise(0) for c in AMOUNT_CELLS),
        F.lit(0),
    )
    valid = ~no_plate & ~no_time
    return (
        keyed.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(no_plate).alias("no_plate"),
            F.count_if(no_time).alias("no_capture_time"),
            F.count_if(valid).alias("_valid"),
            F.sum(bad_cells).cast("bigint").alias("bad_amounts"),
            F.count_distinct(F.when(valid, F.col("plate_key"))).alias("snapshot_rows"),
        )
        .withColumn("duplicates", F.col("_valid") - F.col("snapshot_rows"))
        .select("source_file", "lines", "no_plate", "no_capture_time", "duplicates", "bad_amounts", "snapshot_rows")
    )


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Unions line sets by column name, keeping duplicates.

    Absent cells are null-filled; the result is projected onto the line
    columns (source_path, row_pos and the six raw cells).
    """
    frames = list(frames)
    if not frames:
        raise ValueError("union_by_name needs at least one input")
    out = frames[0]
    for nxt in frames[1:]:
        out = out.unionByName(nxt, allowMissingColumns=True)
    for c in RAW_CELLS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out.select(F.col("source_path"), F.col("row_pos").cast("int"), *RAW_CELLS)
