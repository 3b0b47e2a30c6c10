"""Approximate reports, the price model, the dashboard refresh and ad-hoc SQL."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateledger.operators import approx, estimate, plate_patterns, price_index, reports
from plateledger.plans.cleaning import snapshots
from plateledger.plans.store import register_views
from plateledger.session import staged

log = logging.getLogger(__name__)


def run_approx_unique_plates_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct plates per capture day."""
    return approx.approx_unique_plates_daily(snapshots(spark, tables_dir))


def run_approx_price_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of effective prices per day."""
    return approx.approx_price_quantiles_daily(snapshots(spark, tables_dir))


def run_approx_frequent_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates with at least 1% of all snapshot rows."""
    return approx.approx_frequent_plates(snapshots(spark, tables_dir), share=0.01)


def run_weekly_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly price level of the market, adjusted for the mix of plates on offer."""
    return price_index.weekly_price_index(snapshots(spark, tables_dir))


def run_repeat_listing_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly price level from listings compared only with themselves."""
    return price_index.repeat_listing_index(snapshots(spark, tables_dir))


def run_premium_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digit patterns that are over-represented among dear plates."""
    return plate_patterns.premium_patterns(snapshots(spark, tables_dir))


def run_plate_price_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated price of every plate from a model trained on past highest offers."""
    scored, fitted = estimate.plate_price_estimate(snapshots(spark, tables_dir).select("plate_number", "current_offer"))
    if fitted:
        log.info("Price model held-out RMSE (log francs) %.3f vs mean baseline %.3f",
                 fitted.holdout_rmse_log, fitted.baseline_rmse_log)
    return scored


def dashboard_panels(snapshot_rows: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's four panels over one snapshot table."""
    return {
        "headline": reports.headline_metrics(snapshot_rows),
        "daily_max_offer": reports.daily_max_offer(snapshot_rows),
        "top_latest": reports.top_latest(snapshot_rows, k=15),
        "final_prices": reports.final_prices(snapshot_rows, k=120),
    }


def dashboard_refresh(snapshot_rows: DataFrame) -> DataFrame:
    """All four panels as one long table: panel, position, label, value.

    Their columns of the snapshot rows are stored once, so the four panels read the
    same materialised table instead of rebuilding it four times.
    """
    rows = staged(snapshot_rows.select("plate_number", "starting_price", "current_offer", "source_file", "scraped_at", "scraped_date"), "dashboard-rows")
    p = dashboard_panels(rows)
    h = p["headline"]
    def metric(position: int, label: str, value, text):
        return F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("label"),
            value.cast("bigint").alias("value"),
            text.cast("string").alias("text"),
        )

    none = F.lit(None)
    headline = h.select(
        F.inline(
            F.array(
                metric(1, "rows_count", F.col("rows_count"), none),
                metric(2, "unique_plates", F.col("unique_plates"), none),
                metric(3, "snapshots_count", F.col("snapshots_count"), none),
                metric(4, "latest_snapshot", none, F.col("latest_snapshot")),
            )
        )
    ).withColumn("panel", F.lit("headline"))
    daily = p["daily_max_offer"].select(
        F.row_number().over(_by("scraped_date")).alias("position"),
        F.col("scraped_date").cast("string").alias("label"),
        F.col("max_offer").cast("bigint").alias("value"),
        F.lit(None).cast("string").alias("text"),
    ).withColumn("panel", F.lit("daily_max_offer"))
    top = p["top_latest"].select(
        F.row_number().over(_by(F.col("price").desc_nulls_last(), "plate_number")).alias("position"),
        F.col("plate_number").alias("label"),
        F.col("price").cast("bigint").alias("value"),
        F.lit(None).cast("string").alias("text"),
    ).withColumn("panel", F.lit("top_latest"))
    finals = p["final_prices"].select(
        F.row_number().over(_by(F.col("final_price").desc_nulls_last(), "plate_number")).alias("position"),
        F.col("plate_number").alias("label"),
        F.col("final_price").cast("bigint").alias("value"),
        F.lit(None).cast("string").alias("text"),
    ).withColumn("panel", F.lit("final_prices"))
    cols = ["panel", "position", "label", "value", "text"]
    return headline.select(*cols).unionByName(daily.select(*cols)).unionByName(top.select(*cols)).unionByName(finals.select(*cols))


def _by(*order):
    """Numbering within a panel; each panel holds a bounded number of rows (days or top-k)."""
    return Window.orderBy(*order)


def run_dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline metrics, daily maximum price, newest top prices and highest offers."""
    return dashboard_refresh(snapshots(spark, tables_dir))


# The SQL box's default statement: the highest offer each plate reached.
DEFAULT_QUERY = """SELECT plate_number, MAX(current_offer) AS final_price
FROM snapshots
GROUP BY plate_number
ORDER BY final_price DESC NULLS LAST, plate_number
LIMIT 120"""


@dataclass
class SqlResult:
    """Outcome of one statement: the result, its shape and time, or the error."""

    statement: str
    frame: DataFrame | None = None
    columns: list[str] = field(default_factory=list)
    row_count: int = 0
    elapsed_ms: float = 0.0
    preview: list = field(default_factory=list)
    error: str | None = None


def run_sql(snapshot_rows: DataFrame, statement: str, preview_rows: int = 200) -> SqlResult:
    """Runs one Spark SQL statement over ``snapshots`` and its two views.

    The views are registered first. The statement runs on the cluster; the
    row count comes from Spark and only ``preview_rows`` rows are brought to
    the driver for display. Errors are returned, not raised. Spark SQL runs
    DDL too, so this is for trusted callers.
    """
    register_views(snapshot_rows)
    spark = snapshot_rows.sparkSession
    started = time.perf_counter()
    try:
        frame = spark.sql(statement.strip().rstrip(";"))
        count = frame.count()
        preview = frame.limit(preview_rows).collect() if preview_rows else []
    except Exception as err:
        return SqlResult(statement, error=str(err), elapsed_ms=(time.perf_counter() - started) * 1000)
    elapsed = (time.perf_counter() - started) * 1000
    return SqlResult(statement, frame, frame.columns, count, elapsed, preview)


def run_default_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL box's default statement over the snapshot rows; returns its result."""
    result = run_sql(snapshots(spark, tables_dir), DEFAULT_QUERY, preview_rows=0)
    if result.error:
        raise RuntimeError(result.error)
    log.info("%s rows in %.1f ms", result.row_count, result.elapsed_ms)
    return result.frame
