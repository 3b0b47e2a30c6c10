"""Market reports over the snapshot table.

Every report is an aggregation, a top-k or a filter over snapshot rows.
Aggregations run in two phases (partial on the map side, final after the
shuffle), so a plate or a day that holds a large share of the rows never
lands whole in one task. Top-k reports use ``orderBy(...).limit(k)``, which
Spark runs as a per-partition top-k followed by a merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.schema import AUCTION, FIXED_PRICE


def _newest_capture(snapshots: DataFrame) -> DataFrame:
    """Rows of the globally newest capture time; files sharing it all count.

    The newest time is a one-row aggregate, so broadcasting it is bounded.
    The join also matches ``scraped_date``, which lets a table stored
    partitioned by date prune every other partition at run time.
    """
    newest = snapshots.agg(F.max("scraped_at").alias("_max_at")).where(F.col("_max_at").isNotNull())
    newest = newest.select("_max_at", F.to_date("_max_at").alias("_max_date"))
    cond = (F.col("scraped_at") == F.col("_max_at")) & (F.col("scraped_date") == F.col("_max_date"))
    return snapshots.join(F.broadcast(newest), cond, "left_semi")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """All rows of the newest capture time, highest offers first, with ``position``.

    Ordered by current offer, then starting price (both descending, nulls
    last), then plate as text. The rows of a single capture time are few
    (one page per site), so numbering them in one ordered window is bounded.
    """
    order = [
        F.col("current_offer").desc_nulls_last(),
        F.col("starting_price").desc_nulls_last(),
        F.col("plate_number").asc(),
        F.col("source_file").asc(),
    ]
    rows = _newest_capture(snapshots)
    return rows.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint")).orderBy("position")


def daily_summary(snapshots: DataFrame) -> DataFrame:
    """Per capture day: observations, distinct plates, rows per listing type, offer stats.

    Rows are first reduced to one per (day, plate) with additive partials
    (counts, offer sum and count, highest offer), combined map-side; the
    day totals then add the partials up and count the (day, plate) rows,
    which is the exact number of distinct plates. This avoids the row
    duplication of a distinct aggregate mixed with ordinary ones.
    """
    per_plate = snapshots.groupBy("scraped_date", "plate_number").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("listing_type") == AUCTION).alias("_auction"),
        F.count_if(F.col("listing_type") == FIXED_PRICE).alias("_fixed"),
        F.sum(F.col("current_offer").cast("long")).alias("_offer_sum"),
        F.count("current_offer").alias("_offer_n"),
        F.max("current_offer").alias("_offer_max"),
    )
    return (
        per_plate.groupBy("scraped_date")
        .agg(
            F.sum("_n").cast("bigint").alias("rows_count"),
            F.count(F.lit(1)).alias("unique_plates"),
            F.sum("_auction").cast("bigint").alias("auction_rows"),
            F.sum("_fixed").cast("bigint").alias("fixed_price_rows"),
            F.try_divide(F.sum("_offer_sum").cast("double"), F.sum("_offer_n")).alias("avg_current_offer"),
            F.max("_offer_max").alias("max_current_offer"),
        )
        .orderBy("scraped_date")
    )


def headline_metrics(snapshots: DataFrame) -> DataFrame:
    """One row: rows, distinct plates, distinct capture times, newest capture time."""
    return snapshots.agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.count_distinct("plate_number").alias("unique_plates"),
        F.count_distinct("scraped_at").alias("snapshots_count"),
        F.max("scraped_at").alias("latest_snapshot"),
    )


def build_report(snapshots: DataFrame) -> DataFrame:
    """The counts a build prints: rows, distinct plates and distinct capture times."""
    return headline_metrics(snapshots).select(
        "rows_count", F.col("unique_plates").alias("plates_count"), "snapshots_count"
    )


def daily_max_offer(snapshots: DataFrame) -> DataFrame:
    """Per capture day, the highest effective price (fixed prices count)."""
    return (
        snapshots.groupBy("scraped_date")
        .agg(F.max(PF.effective_price()).alias("max_offer"))
        .orderBy("scraped_date")
    )


def final_prices(snapshots: DataFrame, k: int = 120) -> DataFrame:
    """Per plate, the highest offer over all captures; highest first, top ``k``.

    Plates never auctioned keep a null price and sort last; ties fall to the
    plate as text.
    """
    return (
        snapshots.groupBy("plate_number")
        .agg(F.max("current_offer").alias("final_price"))
        .orderBy(F.col("final_price").desc_nulls_last(), F.col("plate_number").asc())
        .limit(k)
    )


def top_latest(snapshots: DataFrame, k: int = 15) -> DataFrame:
    """Plates and effective prices in the newest capture; highest first, top ``k``."""
    return (
        _newest_capture(snapshots)
        .select("plate_number", PF.effective_price().alias("price"), "source_file")
        .orderBy(F.col("price").desc_nulls_last(), F.col("plate_number").asc(), F.col("source_file").asc())
        .limit(k)
        .select("plate_number", "price")
    )


def site_daily_summary(snapshots_with_site: DataFrame) -> DataFrame:
    """Daily summary per (site, day), plus the number of distinct capture files.

    A site is captured a few times a day, so its files are gathered as a set;
    that leaves one distinct count, which Spark computes from partial results per
    plate without repeating any row.
    """
    return (
        snapshots_with_site.groupBy("site_code", "scraped_date")
        .agg(
            F.size(F.collect_set("source_file")).cast("bigint").alias("captures"),
            F.count(F.lit(1)).alias("rows_count"),
            F.count_distinct("plate_number").alias("unique_plates"),
            F.count_if(F.col("listing_type") == AUCTION).alias("auction_rows"),
            F.count_if(F.col("listing_type") == FIXED_PRICE).alias("fixed_price_rows"),
            F.avg("current_offer").alias("avg_current_offer"),
            F.max("current_offer").alias("max_current_offer"),
        )
        .orderBy("site_code", "scraped_date")
    )


def top_offers_per_day(snapshots: DataFrame, k: int = 3) -> DataFrame:
    """Per day, the plates with the ``k`` highest offers, ties included.

    ``rank`` is 1 plus the number of plates with a strictly higher offer that
    day. A rank filter over a window partitioned by day lets Spark keep only
    the top rows of each day before the shuffle.
    """
    per_plate = (
        snapshots.where((F.col("listing_type") == AUCTION) & F.col("current_offer").isNotNull())
        .groupBy("scraped_date", "plate_number")
        .agg(F.max("current_offer").alias("day_offer"))
    )
    w = Window.partitionBy("scraped_date").orderBy(F.col("day_offer").desc())
    return (
        per_plate.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select("scraped_date", "plate_number", "day_offer", F.col("rank").cast("int"))
    )


def weekly_rollup_cube(snapshots_with_site: DataFrame) -> DataFrame:
    """Weekly totals for every combination of week, site and listing type.

    ``level`` adds 1 when week_start is rolled up, 2 for site_code and 4 for
    listing_type; rolled-up columns are null. Rows are first reduced to one
    per (week, site, type, plate) with their count and highest price, so
    the cube's eight-way expansion runs over distinct plates, not over rows;
    row counts add up and the highest price is a maximum of maxima.
    """
    rows = snapshots_with_site.withColumn("week_start", F.date_trunc("week", "scraped_date").cast("date"))
    per_plate = rows.groupBy("week_start", "site_code", "listing_type", "plate_number").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(PF.effective_price()).alias("_max")
    )
    return (
        per_plate.cube("week_start", "site_code", "listing_type")
        .agg(
            (F.grouping("week_start") + 2 * F.grouping("site_code") + 4 * F.grouping("listing_type"))
            .cast("int")
            .alias("level"),
            F.sum("_rows").cast("bigint").alias("rows_count"),
            F.count_distinct("plate_number").alias("unique_plates"),
            F.max("_max").alias("max_price"),
        )
        .select("level", "week_start", "site_code", "listing_type", "rows_count", "unique_plates", "max_price")
    )


# Lower bounds, in francs, of the effective-price bands of the histogram.
PRICE_BANDS = (0, 500, 1000, 2000, 5000, 10000, 50000)


def price_band(price: str = "price"):
    """The band label of a price: its band's lower bound as text, 'unknown' for null."""
    p = F.col(price)
    expr = F.when(p.isNull(), F.lit("unknown"))
    bounds = list(PRICE_BANDS)
    for lo, hi in zip(bounds, bounds[1:] + [None]):
        test = p >= lo if hi is None else (p >= lo) & (p < hi)
        expr = expr.when(test, F.lit(str(lo)))
    return expr


def price_band_histogram(snapshots: DataFrame) -> DataFrame:
    """Per capture day, rows and auction rows per effective-price band."""
    return (
        snapshots.withColumn("price", PF.effective_price())
        .withColumn("band", price_band("price"))
        .where(F.col("band").isNotNull())
        .groupBy("scraped_date", "band")
        .agg(
            F.count(F.lit(1)).alias("rows_count"),
            F.count_if(F.col("listing_type") == AUCTION).alias("auction_rows"),
        )
    )


def plate_current_state(snapshots_with_site: DataFrame) -> DataFrame:
    """Each plate's newest state with first and last sighting and counts.

    The state at last_seen is picked by ``max_by`` over the capture time, an
    aggregate that combines map-side like the others.
    """
    state = F.struct(
        "listing_type", PF.effective_price().alias("price"), "source_file"
    )
    return (
        snapshots_with_site.groupBy("plate_number")
        .agg(
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
            F.count(F.lit(1)).alias("sightings"),
            F.count_distinct("site_code").alias("sites"),
            F.max_by(state, F.struct("scraped_at", "source_file")).alias("_last"),
        )
        .select(
            "plate_number", "first_seen", "last_seen", "sightings", "sites",
            F.col("_last.listing_type").alias("last_listing_type"),
            F.col("_last.price").alias("last_price"),
            F.col("_last.source_file").alias("last_source_file"),
        )
    )


def plate_length_price_stats(snapshots: DataFrame) -> DataFrame:
    """Prices by number of digits in the plate, per listing type."""
    digits = F.length(F.regexp_replace("plate_number", "[^0-9]", "")).cast("int")
    return (
        snapshots.withColumn("digits", digits)
        .withColumn("price", PF.effective_price())
        .groupBy("digits", "listing_type")
        .agg(
            F.count_distinct("plate_number").alias("plates"),
            F.count(F.lit(1)).alias("rows_count"),
            F.avg("price").alias("avg_price"),
            F.max("price").alias("max_price"),
        )
    )


def _plate_totals(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("plate_number").agg(
        F.count(F.lit(1)).alias("rows"), F.max("current_offer").alias("max_offer")
    )


def cross_layout_plate_aliases(snapshots: DataFrame) -> DataFrame:
    """Plates recorded both as digits only and as 'TI ' plus the same digits.

    Both sides are per-plate aggregates, joined on the digit string.
    """
    totals = _plate_totals(snapshots)
    digits = totals.where(F.col("plate_number").rlike("^[0-9]+$")).select(
        F.col("plate_number").alias("plate_digits"),
        F.col("rows").alias("digits_rows"),
        F.col("max_offer").alias("digits_max_offer"),
    )
    prefixed = totals.where(F.col("plate_number").rlike("^TI [0-9]+$")).select(
        F.substr("plate_number", F.lit(4)).alias("plate_digits"),
        F.col("rows").alias("prefixed_rows"),
        F.col("max_offer").alias("prefixed_max_offer"),
    )
    return digits.join(prefixed, "plate_digits").select(
        "plate_digits", "digits_rows", "prefixed_rows", "digits_max_offer", "prefixed_max_offer"
    )


def unified_plate_id(plate: str = "plate_number"):
    """The plate with a leading 'TI ' dropped when only digits follow."""
    p = F.col(plate)
    return F.when(p.rlike("^TI [0-9]+$"), F.substr(p, F.lit(4))).otherwise(p)


def final_prices_unified_plates(snapshots: DataFrame, k: int = 120) -> DataFrame:
    """Highest offer per plate with both layouts' spellings merged; top ``k``."""
    return (
        snapshots.withColumn("plate_id", unified_plate_id())
        .groupBy("plate_id")
        .agg(
            F.max("current_offer").alias("final_price"),
            F.count_distinct("plate_number").alias("keys"),
        )
        .orderBy(F.col("final_price").desc_nulls_last(), F.col("plate_id").asc())
        .limit(k)
    )


def plate_cross_site_spread(snapshots_with_site: DataFrame) -> DataFrame:
    """Per day, plates quoted at two or more sites, with the spread of their prices.

    Plates are compared by :func:`unified_plate_id`, so both layouts'
    spellings of a plate meet. The list of sites per plate and day is
    bounded by the number of sites.
    """
    rows = snapshots_with_site.where(F.col("site_code").isNotNull()).withColumn("plate_id", unified_plate_id())
    return (
        rows.groupBy("scraped_date", "plate_id")
        .agg(
            F.count_distinct("site_code").alias("sites"),
            F.min(PF.effective_price()).alias("min_price"),
            F.max(PF.effective_price()).alias("max_price"),
            F.array_join(F.array_sort(F.collect_set("site_code")), ",").alias("site_codes"),
        )
        .where(F.col("sites") >= 2)
        .withColumn("spread", F.col("max_price") - F.col("min_price"))
        .select("scraped_date", "plate_id", "sites", "min_price", "max_price", "spread", "site_codes")
    )


def effective_price(snapshots: DataFrame) -> DataFrame:
    """Adds ``price``: the current offer, or else the starting price."""
    return snapshots.withColumn("price", PF.effective_price())


__all__ = [
    "build_report",
    "cross_layout_plate_aliases",
    "daily_max_offer",
    "daily_summary",
    "effective_price",
    "final_prices",
    "final_prices_unified_plates",
    "headline_metrics",
    "latest_snapshot",
    "plate_cross_site_spread",
    "plate_current_state",
    "plate_length_price_stats",
    "price_band_histogram",
    "site_daily_summary",
    "top_latest",
    "top_offers_per_day",
    "weekly_rollup_cube",
]
