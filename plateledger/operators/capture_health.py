"""Whether captures come as often, and hold as much, as their site lets expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.operators.sequence import CAPTURE_CHUNK, ordered_scan
from plateledger.schema import AUCTION, FIXED_PRICE


def site_capture_cadence(capture_times: DataFrame, sites: DataFrame, k: float = 3.0) -> DataFrame:
    """Per site, the quartiles of the hours between captures and a threshold for gaps.

    ``capture_times`` has ``site_code`` and ``scraped_at``, repeats allowed. The
    threshold lies ``k`` times the distance between the quartiles above the upper
    one. Quartiles are exact and interpolated, null with fewer than two capture
    times. Equal intervals are counted before they meet in one task.
    """
    times = capture_times.select("site_code", "scraped_at", F.to_date("scraped_at").alias("day")).dropna().distinct()
    scanned = ordered_scan(times, ["site_code"], "day", ["scraped_at"], carry=["scraped_at"])
    interval = F.timestamp_diff("SECOND", F.col("prev.scraped_at"), F.col("scraped_at"))
    counted = scanned.groupBy("site_code", interval.alias("seconds")).agg(F.count("*").alias("n"))
    quartiles = F.percentile("seconds", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n"))
    found = counted.groupBy("site_code").agg(F.sum("n").alias("capture_times"), quartiles.alias("q"))
    p25, median, p75 = (F.get("q", F.lit(i)) / 3600 for i in range(3))
    return sites.select("site_code").join(found, "site_code", "left").select(
        "site_code",
        F.coalesce("capture_times", F.lit(0)).cast("bigint").alias("capture_times"),
        p25.alias("p25_hours"),
        median.alias("median_hours"),
        p75.alias("p75_hours"),
        (p75 + k * (p75 - p25)).alias("threshold_hours"),
    )


def silent_capture_failures(captures: DataFrame, lines: DataFrame, previous: int = 10) -> DataFrame:
    """Captures without any auction, or any fixed price, though the site usually lists some.

    ``captures`` has ``path, site_code, scraped_at``, one row each; ``lines`` are their
    raw capture lines. ``usual_lines`` is the median over the site's last ``previous``
    captures before this one. A site's captures are cut into stretches, each with
    the few captures before it, so no task holds all of a site.
    """
    kinds = (AUCTION, FIXED_PRICE)
    kind = PF.classify_listing("current_offer")
    counts = lines.groupBy(F.col("source_path").alias("path")).agg(*[F.count_if(kind == k).alias(k) for k in kinds])
    known = captures.join(counts, "path", "left").fillna(0, kinds).withColumn("day", F.to_date("scraped_at"))
    numbered = ordered_scan(known, ["site_code"], "day", ["scraped_at", "path"], carry=["path"]).drop("prev")

    stretch = F.floor(F.col("seq") / CAPTURE_CHUNK)
    later = F.floor((F.col("seq") + previous) / CAPTURE_CHUNK)
    spread = numbered.withColumn("own", stretch).withColumn("stretch", F.explode(F.sequence(stretch, later)))
    before = Window.partitionBy("site_code", "stretch").orderBy("seq").rowsBetween(-previous, -1)
    gathered = spread.select("*", *[F.sort_array(F.collect_list(k).over(before)).alias(f"{k}_before") for k in kinds])

    def usual(of: str):
        values, n = F.col(f"{of}_before"), F.size(f"{of}_before")
        return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2

    each = F.array(*[F.struct(F.lit(k).alias("listing_type"), F.col(k).alias("n"), usual(k).alias("usual_lines")) for k in kinds])
    listed = gathered.where("own = stretch").select("path", "site_code", "scraped_at", F.explode(each).alias("x"))
    return listed.where("x.n = 0 AND x.usual_lines > 0").select("path", "x.listing_type", "site_code", "scraped_at", "x.usual_lines")
