"""How long listings stay on offer, and how many auctions are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateledger.operators.history import auction_ends, episodes
from plateledger.operators.sequence import running
from plateledger.schema import AUCTION
from plateledger.session import staged


def listing_survival(snapshots_with_site: DataFrame) -> DataFrame:
    """Per listing type, the share of listings that stay on offer longer than so many days.

    The estimate (Kaplan and Meier) counts a listing that is still on offer for as long as
    it has been seen. An episode has ended when its site has a later capture without it.
    Spark reduces the episodes to counts per length; what is left is as long as the calendar.
    """
    length = F.timestamp_diff("DAY", F.col("first_seen"), F.col("last_seen")).cast("int")
    found = episodes(snapshots_with_site).select(F.col("last_listing_type").alias("listing_type"), length.alias("days"), F.col("next_capture").isNotNull().alias("over"))
    counts = found.groupBy("listing_type", "days").agg(F.count("*").alias("n"), F.count_if("over").alias("ended"))
    by_type = Window.partitionBy("listing_type").orderBy("days")
    at_risk = F.sum("n").over(by_type.rowsBetween(0, Window.unboundedFollowing))
    lived = counts.withColumn("at_risk", at_risk).where("ended > 0")
    return lived.select("listing_type", "days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(by_type).alias("survival"))


def concurrent_auctions(snapshots_with_site: DataFrame) -> DataFrame:
    """Per site, the highest number of auctions open at one moment, and the first such moment.

    A sighting shows its plate open until its stated end, between captures too; one with an
    unknown or past end only at the moment itself. A plate counts once, however many
    sightings show it. Every stretch in which a plate is open adds one at its begin and takes
    one away at its end; the running sum of these steps, cut into days, gives the number open.
    """
    rows = auction_ends(snapshots_with_site.where(F.col("site_code").isNotNull() & (F.col("listing_type") == AUCTION)))
    rows = rows.where(F.lower(F.trim(F.coalesce("time_to_go_label", F.lit("")))) != "scaduto")
    start = F.col("scraped_at")
    end = F.coalesce("ends_at", F.date_add("ends_on", 1).cast("timestamp_ntz"))
    # Times are whole microseconds, so nothing else begins or ends within the one that follows a moment.
    end = F.when(end > start, end).otherwise(F.timestamp_add("MICROSECOND", F.lit(1), start))
    spans = rows.groupBy("site_code", "plate_number", start.alias("start")).agg(F.max(end).alias("end"))

    # A stretch begins where everything before it has ended.
    listing = ["site_code", "plate_number"]
    spans = running(spans.withColumn("day", F.to_date("start")), listing, "day", ["start"], "end", "max", "open_until", before=True)
    begins = F.col("open_until").isNull() | (F.col("start") > F.col("open_until"))
    spans = staged(spans.withColumn("first", F.when(begins, F.col("start"))), "open-auctions")
    stretches = running(spans, listing, "day", ["start"], "first", "last", "begin").groupBy(*listing, "begin").agg(F.max("end").alias("end"))

    step = F.explode(F.array(F.struct(F.col("begin").alias("moment"), F.lit(1).alias("change")), F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change"))))
    steps = stretches.select("site_code", step.alias("s")).groupBy("site_code", "s.moment").agg(F.sum("s.change").alias("change"))
    steps = running(staged(steps.withColumn("day", F.to_date("moment")), "auction-steps"), ["site_code"], "day", ["moment"], "change", "sum", "open")
    peaks = steps.groupBy("site_code", "open").agg(F.min("moment").alias("moment"))
    return peaks.groupBy("site_code").agg(F.max("open").alias("peak_auctions"), F.max_by("moment", "open").alias("peak_at"))
