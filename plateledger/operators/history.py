"""How listings evolve from one capture of a site to the next.

A site's captures are its distinct capture files, ordered by capture time
and then file name; a listing is a (site, plate) pair, seen at most once per
capture. Reports about consecutive captures (episodes, capture diffs,
closing offers) number each site's captures first; reports about a
listing's previous sighting scan the rows in capture order directly. Both
use :func:`plateledger.operators.sequence.ordered_scan`, so no site or
plate is ever sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.operators.sequence import capture_chunk, join_on, ordered_scan
from plateledger.schema import AUCTION, FIXED_PRICE
from plateledger.session import staged


def capture_index(snapshots_with_site: DataFrame) -> DataFrame:
    """One row per capture of a site: its 1-based ``capture_idx``, and the site's captures before and after it.

    Stored once, so that each report joins a small finished table, which Spark
    broadcasts where its size allows.
    """
    captures = snapshots_with_site.groupBy("site_code", "source_file").agg(
        F.min("scraped_at").alias("capture_at")
    ).withColumn("capture_date", F.to_date("capture_at"))
    scanned = ordered_scan(
        captures, ["site_code"], "capture_date", ["capture_at", "source_file"], carry=["source_file", "capture_at"], with_next=True
    )
    numbered = scanned.select("source_file", F.col("seq").alias("capture_idx"), F.col("prev.source_file").alias("previous_file"), F.col("next").alias("next_capture"))
    return staged(numbered, "capture-index")


def sightings(snapshots_with_site: DataFrame) -> DataFrame:
    """Snapshot rows with their capture index, next capture and index bucket."""
    rows = snapshots_with_site.join(capture_index(snapshots_with_site), "source_file")
    return rows.withColumn("capture_chunk", capture_chunk("capture_idx"))


def _listing_scan(rows: DataFrame, carry: list[str], with_next: bool = False) -> DataFrame:
    return ordered_scan(rows, ["site_code", "plate_number"], "capture_chunk", ["capture_idx"], carry, with_next)


def _priced(snapshots_with_site: DataFrame) -> DataFrame:
    """Snapshot rows with their effective price."""
    return snapshots_with_site.withColumn("price", PF.effective_price())


def _sighting_scan(rows: DataFrame, carry: list[str], with_next: bool = False) -> DataFrame:
    """Previous (and next) sighting of each listing, in capture order.

    Capture order is capture time, then file name, and the capture day
    never decreases along it, so the day chunks the scan: no join with the
    capture index and no extra shuffle of the rows. A listing is seen a few
    times a day at most, so each window stays small.
    """
    return ordered_scan(
        rows, ["site_code", "plate_number"], "scraped_date", ["scraped_at", "source_file"], carry, with_next
    )


def listing_episodes(snapshots_with_site: DataFrame) -> DataFrame:
    """Unbroken runs of consecutive captures of a site that contain a plate."""
    return episodes(snapshots_with_site).drop("next_capture")


def _runs(rows: DataFrame, first: Sequence[str], last: Sequence[str], most: Sequence[str] = ()) -> DataFrame:
    """One row per unbroken run of captures: its times, its captures, and the named values.

    ``first`` and ``last`` name columns taken from the run's first and last sighting,
    ``most`` those whose largest value counts. The sightings are shuffled once and summed
    up per chunk of captures, where capture index minus position is constant within a run.
    Only runs that touch a chunk's border may go on in the next chunk; those of a listing,
    two per chunk at most, are then put together.
    """
    listing, idx = ["site_code", "plate_number"], F.col("capture_idx")

    def summed(groups: GroupedData, start: str, end: str, times: tuple[str, str], captures: Column) -> DataFrame:
        return groups.agg(
            F.min(start).alias("_start"),
            F.max(end).alias("_end"),
            F.min(times[0]).alias("first_seen"),
            F.max(times[1]).alias("last_seen"),
            captures.alias("captures"),
            *(F.min_by(c, start).alias(c) for c in first),
            *(F.max_by(c, end).alias(c) for c in last),
            *(F.max(c).alias(c) for c in most),
        )

    rows = rows.select(*listing, "capture_chunk", "capture_idx", "scraped_at", *first, *last, *most)
    position = F.row_number().over(Window.partitionBy(*listing, "capture_chunk").orderBy("capture_idx"))
    here = rows.withColumn("_run", idx - position).groupBy(*listing, "capture_chunk", "_run")
    pieces = summed(here, "capture_idx", "capture_idx", ("scraped_at", "scraped_at"), F.count(F.lit(1)))

    pieces = pieces.withColumn("_before", F.col("_start") - 1).withColumn("_after", F.col("_end") + 1)
    inside = (capture_chunk("_before") == F.col("capture_chunk")) & (capture_chunk("_after") == F.col("capture_chunk"))
    pieces = pieces.withColumn("_alone", F.when(inside, F.col("_start"))).drop("_before", "_after")
    along = Window.partitionBy(*listing, "_alone").orderBy("_start")
    pieces = pieces.withColumn("_starts", F.coalesce(F.lag("_end").over(along) + 1 != F.col("_start"), F.lit(True)).cast("int"))
    whole = pieces.withColumn("_run", F.sum("_starts").over(along)).groupBy(*listing, "_alone", "_run")
    return summed(whole, "_start", "_end", ("first_seen", "last_seen"), F.sum("captures")).drop("_alone", "_run", "_start", "_end")


def episodes(snapshots_with_site: DataFrame) -> DataFrame:
    """Listing episodes, each with the site's capture after its last one, null where there is none."""
    rows = _priced(sightings(snapshots_with_site)).withColumns({
        "first_price": F.col("price"),
        "last_price": F.col("price"),
        "max_offer": F.col("current_offer"),
        "last_listing_type": F.col("listing_type"),
        "last_offers_number": F.col("offers_number"),
    })
    last = ["last_price", "last_listing_type", "last_offers_number", "next_capture"]
    return _runs(rows, ["first_price"], last, ["max_offer"]).select(
        "site_code", "plate_number", "first_seen", "last_seen", "captures", "first_price", "last_price",
        "max_offer", "last_listing_type", "last_offers_number", "next_capture",
    )


def auction_closing_offers(snapshots_with_site: DataFrame) -> DataFrame:
    """Closing-price estimates: auction runs that ended before their site's newest capture.

    A run (as in :func:`listing_episodes`) whose last sighting is an auction
    and which is absent from the site's next capture has closed; its last
    offer, bid count and remaining seconds are the best evidence of the
    sale price the captures hold. Runs still listed in the site's newest
    capture are open and left out.
    """
    rows = sightings(snapshots_with_site).withColumns({
        # A flag instead of the next capture's name and time, which would be shuffled with every sighting.
        "closed": (F.col("listing_type") == AUCTION) & F.col("next_capture").isNotNull(),
        "closed_at": F.col("scraped_at"),
    })
    last = ["closed", "closed_at", "current_offer", "offers_number", "time_to_go_seconds"]
    return _runs(rows, ["starting_price"], last).where("closed").select(
        "site_code",
        "plate_number",
        "first_seen",
        F.col("closed_at").alias("last_seen"),
        "captures",
        "starting_price",
        F.col("current_offer").alias("closing_offer"),
        F.col("offers_number").alias("closing_bids"),
        F.col("time_to_go_seconds").alias("seconds_left"),
    )


def price_change_events(snapshots_with_site: DataFrame) -> DataFrame:
    """Every change of a listing's effective price between consecutive sightings."""
    rows = _sighting_scan(_priced(snapshots_with_site), carry=["price"])
    prev = F.col("prev.price")
    changed = F.col("prev").isNotNull() & ~F.col("price").eqNullSafe(prev)
    return rows.where(changed).select(
        "site_code",
        "plate_number",
        F.col("scraped_at").alias("changed_at"),
        "source_file",
        prev.alias("previous_price"),
        F.col("price").alias("new_price"),
        (F.col("price") - prev).alias("change"),
    )


def listing_type_switches(snapshots_with_site: DataFrame) -> DataFrame:
    """Listings that moved between auction and fixed price across consecutive sightings."""
    rows = _sighting_scan(_priced(snapshots_with_site), carry=["listing_type"])
    prev = F.col("prev.listing_type")
    return rows.where(F.col("prev").isNotNull() & (F.col("listing_type") != prev)).select(
        "site_code",
        "plate_number",
        "source_file",
        F.col("scraped_at").alias("switched_at"),
        prev.alias("from_type"),
        F.col("listing_type").alias("to_type"),
    )


def capture_diff(snapshots_with_site: DataFrame) -> DataFrame:
    """Plates added and removed between each capture and the site's previous one.

    One ordered scan of each listing's sightings tells both: a gap before a
    sighting means that its capture added the plate, a gap after it that the
    site's next capture removed it.
    """
    rows = _listing_scan(sightings(snapshots_with_site), carry=["capture_idx"], with_next=True)
    idx = F.col("capture_idx")
    added = F.coalesce(F.col("prev.capture_idx") < idx - 1, F.lit(True))
    removed = F.col("next_capture").isNotNull() & F.coalesce(F.col("next.capture_idx") > idx + 1, F.lit(True))
    changes = F.array(
        F.when(added, F.struct("source_file", "scraped_at", F.lit("added").alias("change"))),
        F.when(removed, F.struct("next_capture.source_file", F.col("next_capture.capture_at").alias("scraped_at"), F.lit("removed").alias("change"))),
    )
    changed = rows.select("site_code", "plate_number", F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c"))
    return changed.select("site_code", "c.source_file", "c.scraped_at", "c.change", "plate_number")


def auction_ends(auctions: DataFrame) -> DataFrame:
    """Adds when an auction ends, as its label says: ``ends_at`` from a countdown, and the day ``ends_on``.

    Both are null where the label names no end, or one after year 9999.
    """
    label = F.coalesce("time_to_go_label", F.lit(""))
    days, clock = F.regexp_extract(label, r"(\d+)\s+giorn[io]", 1), F.regexp_extract(label, CLOCK_PATTERN, 0)
    hms = F.split(clock, ":")
    seconds = F.when(clock == "", 0).otherwise(F.get(hms, F.lit(0)).try_cast("int") * 3600 + F.get(hms, F.lit(1)).try_cast("int") * 60 + F.get(hms, F.lit(2)).try_cast("int"))
    # More days than these end after year 9999 from any capture time.
    whole_days = F.when(days == "", 0).otherwise(days.try_cast("int"))
    whole_days = F.when(whole_days < 3_652_060, whole_days)
    end = F.timestamp_add("SECOND", seconds, F.timestamp_add("DAY", whole_days, F.col("scraped_at")))
    counted = (days != "") | (clock != "")
    date = F.regexp_extract(label, r"\d{2}\.\d{2}\.\d{4}", 0)
    named_day = F.concat_ws("-", F.substring(date, 7, 4), F.substring(date, 4, 2), F.substring(date, 1, 2)).try_cast("date")
    rows = auctions.withColumn("ends_at", F.when(counted & (F.year(end) <= 9999), end))
    return rows.withColumn("ends_on", F.when(counted, F.to_date("ends_at")).otherwise(named_day))


def open_auctions(snapshots_with_site: DataFrame) -> DataFrame:
    """Auctions still running in each site's newest capture, with their price, bids and end.

    A countdown ('1 giorno 00:00:30') gives the moment, a date label only the day.
    Auctions labelled as expired are left out, and so are those whose end lies before
    the newest capture of all sites; those with an unknown end stay.
    """
    now = snapshots_with_site.agg(F.max("scraped_at").cast("string")).first()[0]
    now = F.lit(now).cast("timestamp_ntz")
    captures = snapshots_with_site.where("site_code IS NOT NULL").groupBy("site_code")
    newest = captures.agg(F.max_by("source_file", F.struct("scraped_at", "source_file")).alias("source_file"))
    rows = snapshots_with_site.where(F.col("listing_type") == AUCTION).join(newest, ["site_code", "source_file"])

    rows = auction_ends(rows)
    label = F.coalesce("time_to_go_label", F.lit(""))
    over = (F.lower(F.trim(label)) == "scaduto") | (F.col("ends_at") < now) | (F.col("ends_on") < F.to_date(now))
    return rows.where(~F.coalesce(over, F.lit(False))).select(
        "site_code", "plate_number", "current_offer", "offers_number", "ends_at", "ends_on", "scraped_at", "source_file"
    )


def bid_activity_daily(snapshots_with_site: DataFrame) -> DataFrame:
    """Per capture day, bids added since each auction's previous sighting at its site."""
    auctions = snapshots_with_site.where(F.col("listing_type") == AUCTION)
    rows = _sighting_scan(auctions, carry=["offers_number"])
    prev = F.col("prev.offers_number")
    considered = rows.where(F.col("offers_number").isNotNull() & F.col("prev").isNotNull() & prev.isNotNull())
    considered = considered.withColumn("_new", F.greatest(F.col("offers_number") - prev, F.lit(0)))
    listing = F.struct("site_code", "plate_number")
    return considered.groupBy("scraped_date").agg(
        F.sum("_new").cast("bigint").alias("new_bids"),
        F.count_distinct(F.when(F.col("_new") > 0, listing)).alias("auctions_with_bids"),
        F.count(F.lit(1)).alias("sightings"),
    )


def plate_state_history(snapshots_with_site: DataFrame) -> DataFrame:
    """Versions of each listing's (listing type, effective price) with validity intervals.

    A version starts at a listing's first sighting and wherever its state
    differs from the previous sighting's; its validity ends where the next
    version starts. Both links come from ordered scans.
    """
    rows = _sighting_scan(_priced(snapshots_with_site), carry=["listing_type", "price"])
    same = F.col("listing_type").eqNullSafe(F.col("prev.listing_type")) & F.col("price").eqNullSafe(F.col("prev.price"))
    starts = rows.where(F.col("prev").isNull() | ~same).select(
        "site_code", "plate_number", "scraped_date", "scraped_at", "source_file", "listing_type", "price"
    )
    versions = _sighting_scan(starts, carry=["scraped_at"], with_next=True)
    return versions.select(
        "site_code",
        "plate_number",
        F.col("scraped_at").alias("valid_from"),
        F.col("next.scraped_at").alias("valid_to"),
        "listing_type",
        "price",
        F.col("next").isNull().alias("is_current"),
    )


def stale_fixed_price_listings(snapshots_with_site: DataFrame, min_sightings: int = 10) -> DataFrame:
    """Fixed-price listings whose current price has held for ``min_sightings`` sightings or more.

    The current version of each listing (as in :func:`plate_state_history`)
    starts at position ``seq`` among the listing's sightings; the sightings
    since then are the listing's total minus ``seq`` plus one.
    """
    rows = _sighting_scan(_priced(snapshots_with_site), carry=["listing_type", "price"])
    same = F.col("listing_type").eqNullSafe(F.col("prev.listing_type")) & F.col("price").eqNullSafe(F.col("prev.price"))
    starts = rows.where(F.col("prev").isNull() | ~same).select(
        "site_code", "plate_number", "scraped_date", "scraped_at", "source_file", "listing_type", "price", "seq"
    )
    current = _sighting_scan(starts.withColumnRenamed("seq", "start_seq"), carry=["scraped_at"], with_next=True).where(
        F.col("next").isNull()
    )
    totals = rows.groupBy("site_code", "plate_number").agg(
        F.count(F.lit(1)).alias("_total"), F.max("scraped_at").alias("last_seen")
    )
    held = join_on(current, totals, ["site_code", "plate_number"]).withColumn(
        "sightings", F.col("_total") - F.col("start_seq") + 1
    )
    return held.where((F.col("listing_type") == FIXED_PRICE) & (F.col("sightings") >= min_sightings)).select(
        "site_code",
        "plate_number",
        "price",
        F.col("scraped_at").alias("unchanged_since"),
        "last_seen",
        "sightings",
    )


CLOCK_PATTERN = r"\d{1,2}:\d{2}:\d{2}"


def countdown_consistency_check(snapshots_with_site: DataFrame, tolerance_seconds: int = 120) -> DataFrame:
    """Auction sightings whose remaining time disagrees with the time elapsed.

    Between consecutive countdown sightings of a listing, the remaining
    seconds should fall by the seconds elapsed; drift is how far they miss.
    """
    rows = snapshots_with_site.where(
        (F.col("listing_type") == AUCTION)
        & F.col("time_to_go_label").rlike(CLOCK_PATTERN)
        & F.col("time_to_go_seconds").isNotNull()
    )
    scanned = _sighting_scan(rows, carry=["scraped_at", "time_to_go_seconds"])
    elapsed = F.timestamp_diff("SECOND", F.col("prev.scraped_at"), F.col("scraped_at"))
    drift = F.col("time_to_go_seconds").cast("bigint") - (F.col("prev.time_to_go_seconds").cast("bigint") - elapsed)
    return (
        scanned.where(F.col("prev").isNotNull())
        .select(
            "site_code",
            "plate_number",
            "source_file",
            "scraped_at",
            F.col("prev.time_to_go_seconds").alias("previous_seconds"),
            F.col("time_to_go_seconds").alias("seconds"),
            elapsed.alias("elapsed_seconds"),
            drift.alias("drift"),
        )
        .where(F.abs(F.col("drift")) > tolerance_seconds)
    )


def capture_gaps_per_site(capture_times: DataFrame, threshold_hours: float = 36.0) -> DataFrame:
    """Stretches longer than ``threshold_hours`` between consecutive captures of a site.

    Input: rows with ``site_code`` and ``scraped_at`` (repeats allowed).
    """
    times = (
        capture_times.where(F.col("site_code").isNotNull() & F.col("scraped_at").isNotNull())
        .select("site_code", "scraped_at")
        .distinct()
        .withColumn("_day", F.to_date("scraped_at"))
    )
    scanned = ordered_scan(times, ["site_code"], "_day", ["scraped_at"], carry=["scraped_at"])
    gap_seconds = F.timestamp_diff("SECOND", F.col("prev.scraped_at"), F.col("scraped_at"))
    return (
        scanned.where(F.col("prev").isNotNull())
        .select(
            "site_code",
            F.col("prev.scraped_at").alias("gap_start"),
            F.col("scraped_at").alias("gap_end"),
            (gap_seconds / F.lit(3600.0)).alias("gap_hours"),
        )
        .where(F.col("gap_hours") > threshold_hours)
    )
