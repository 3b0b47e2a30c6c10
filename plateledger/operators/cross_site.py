"""What other sites ask for a plate at the time of a sighting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.operators.reports import unified_plate_id
from plateledger.session import staged

def _two_latest(rows: DataFrame, within: Sequence[str], order: str) -> DataFrame:
    """Adds ``best`` and ``second`` as known at each row: the last quote, and the last one of any other site.

    ``best`` and ``other`` hold what a row itself adds: its own quote and that of a second site, null if none.
    """
    so_far = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.last(F.when(F.col("best").isNotNull(), F.struct("best", "other")), ignorenulls=True).over(earlier))
    # Where the row before has a quote of another site, that is the second one; else the second one stays.
    before = F.when(F.col("_before.best.site_code") != F.col("best.site_code"), F.col("_before.best")).otherwise(F.col("_before.other"))
    second = F.when(F.col("best").isNotNull(), F.coalesce("other", before))
    rows = rows.withColumn("second", F.last(second, ignorenulls=True).over(so_far))
    return rows.withColumn("best", F.last("best", ignorenulls=True).over(so_far)).drop("_before", "other")


def price_elsewhere(snapshots_with_site: DataFrame) -> DataFrame:
    """Each sighting with the plate's last known price at any other site.

    Both spellings of a plate count as one. Of prices known at the same time the lowest
    counts, then the first site. Rows of no known site are left out.

    All that is known at a moment fits into two quotes: the last one of all sites, and the
    last one of the sites that the first does not come from. A row takes the one that is not
    its own site's. So a plate's moments are scanned once, day by day, however many there are;
    what earlier days add comes from a table with one row per plate and day.
    """
    rows = snapshots_with_site.where("site_code IS NOT NULL").select(
        "source_file", "plate_number", "site_code", "scraped_at", PF.effective_price().alias("price"), unified_plate_id().alias("plate_id")
    )
    rows = staged(rows, "quotes")
    quote = F.when(F.col("price").isNotNull(), F.struct("price", "site_code", F.col("scraped_at").alias("seen_at")))
    # A plate has few rows with one capture time: one per site and spelling.
    together = rows.withColumn("day", F.to_date("scraped_at")).repartition("plate_id", "day")
    moments = together.groupBy("plate_id", "day", "scraped_at").agg(F.sort_array(F.collect_set(quote)).alias("quotes"))
    moments = moments.withColumn("best", F.get("quotes", F.lit(0)))
    other = F.get(F.filter("quotes", lambda q: q["site_code"] != F.col("best.site_code")), F.lit(0))
    moments = staged(_two_latest(moments.withColumn("other", other).drop("quotes"), ["plate_id", "day"], "scraped_at"), "moments")

    last = F.max_by(F.struct("best", "second"), "scraped_at").alias("last")
    days = moments.groupBy("plate_id", "day").agg(last).select("plate_id", "day", "last.best", F.col("last.second").alias("other"))
    known = F.lag(F.struct("best", "second")).over(Window.partitionBy("plate_id").orderBy("day"))
    days = _two_latest(days, ["plate_id"], "day").select("plate_id", "day", known.alias("earlier"))

    def elsewhere(quotes: str) -> Column:
        best, second = F.col(f"{quotes}best"), F.col(f"{quotes}second")
        return F.when(best["site_code"] == F.col("site_code"), second).otherwise(best)

    # What the day itself has told of other sites is newer than all that was known before.
    found = rows.withColumn("day", F.to_date("scraped_at")).join(moments.drop("day"), ["plate_id", "scraped_at"])
    found = found.join(days, ["plate_id", "day"]).withColumn("elsewhere", F.coalesce(elsewhere(""), elsewhere("earlier.")))
    return found.select(
        "source_file", "plate_number", "site_code", "scraped_at", "price",
        F.col("elsewhere.price").alias("other_price"), F.col("elsewhere.site_code").alias("other_site_code"), F.col("elsewhere.seen_at").alias("other_seen_at"),
    )
