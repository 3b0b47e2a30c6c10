"""Approximate reports: bounded-memory sketches instead of exact distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.session import staged

# Base-2 logarithm of the number of buckets in a distinct-count sketch.
DISTINCT_LOG_SIZE = 14
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_unique_plates_daily(snapshots: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Estimated distinct plates per capture day.

    One pass builds a HyperLogLog sketch per day, merged map-side and a few
    kilobytes in size whatever the volume. Days of up to a hundred plates are exact.
    """
    sketch = F.hll_sketch_agg("plate_number", log_size)
    return snapshots.groupBy("scraped_date").agg(F.hll_sketch_estimate(sketch).cast("double").alias("unique_plates_estimate"))


def approx_price_quantiles_daily(snapshots: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of effective prices per day, from a quantile sketch."""
    price = PF.effective_price()
    q = F.percentile_approx(price, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        snapshots.where(price.isNotNull())
        .groupBy("scraped_date")
        .agg(q.alias("_q"))
        .select(
            "scraped_date",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def approx_frequent_plates(snapshots: DataFrame, share: float = 0.01) -> DataFrame:
    """Plates holding at least ``share`` of all rows, with their row counts.

    One grouped count, stored, gives both the plates' rows and their total.
    """
    counted = staged(snapshots.groupBy("plate_number").agg(F.count(F.lit(1)).alias("rows_estimate")), "plate-counts")
    total = counted.agg(F.sum("rows_estimate")).first()[0] or 0
    return counted.where(F.col("rows_estimate") >= total * share)
