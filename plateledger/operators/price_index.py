"""Weekly price levels that do not move when only the mix of plates on offer does, and their breaks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.session import staged

SCHEMA = "week_start date, observations bigint, price_index double"


def comparable(cells: np.ndarray) -> np.ndarray:
    """Which weeks (rows) are linked with the first through segments (columns) they share."""
    weeks, reached = np.zeros(len(cells), bool), 0
    weeks[:1] = True
    while weeks.sum() > reached:
        reached = weeks.sum()
        weeks = (cells[:, (cells[weeks] > 0).any(axis=0)] > 0).any(axis=1)
    return weeks


def week_effects(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Week effects of the least-squares fit ``value = week effect + segment effect``.

    ``counts`` and ``sums`` hold, by week and segment, the number of values and their
    sum, which is all that the fit depends on.
    """
    by_week, by_segment = counts.sum(axis=1), counts.sum(axis=0)
    normal = np.block([[np.diag(by_week), counts], [counts.T, np.diag(by_segment)]])
    return np.linalg.lstsq(normal, np.concatenate([sums.sum(axis=1), sums.sum(axis=0)]), rcond=None)[0][: len(counts)]


def weekly_prices(snapshots: DataFrame) -> DataFrame:
    """One row per week, plate and listing type with its highest price above 0."""
    week = F.date_trunc("week", "scraped_date").cast("date").alias("week_start")
    price = F.max(PF.effective_price()).alias("price")
    return snapshots.where(PF.effective_price() > 0).groupBy(week, "plate_number", "listing_type").agg(price)


def weekly_price_index(snapshots: DataFrame) -> DataFrame:
    """Per week, the price level at an equal mix of plates; the earliest week has 100.

    A plate counts once per week and listing type, with its highest price. A segment is
    a listing type with a number of digits. Spark reduces all observations to a count and
    a sum per week and segment; this table, as large as the calendar is long, is what the
    fit needs. The index is null for weeks that share no segment with the earliest one,
    not even through other weeks. Prices of 0 and missing ones are ignored.
    """
    seen = weekly_prices(snapshots)
    digits = F.length(F.regexp_replace("plate_number", "[^0-9]", "")).alias("digits")
    cells = seen.groupBy("week_start", "listing_type", digits).agg(F.count("*").alias("n"), F.sum(F.log("price")).alias("total")).collect()

    weeks = sorted({c.week_start for c in cells})
    segments = sorted({(c.listing_type, c.digits) for c in cells})
    counts, sums = np.zeros((2, len(weeks), len(segments)))
    for c in cells:
        at = weeks.index(c.week_start), segments.index((c.listing_type, c.digits))
        counts[at], sums[at] = c.n, c.total
    linked = comparable(counts)
    used = counts[linked].any(axis=0)
    level = np.full(len(weeks), np.nan)
    if weeks:
        effects = week_effects(counts[linked][:, used], sums[linked][:, used])
        level[linked] = 100 * np.exp(effects - effects[0])
    rows = [(w, int(n), None if np.isnan(x) else float(x)) for w, n, x in zip(weeks, counts.sum(axis=1), level)]
    return snapshots.sparkSession.createDataFrame(rows, SCHEMA)


def repeat_listing_index(snapshots: DataFrame) -> DataFrame:
    """Weekly price level from listings compared only with themselves in other weeks; the earliest week has 100.

    The level is that of the least-squares fit ``log price = week effect + listing effect``,
    with one effect for each plate and listing type. A listing's own effect is its mean
    residual, so it drops out of the equations: what is left has one unknown per week. Each
    task adds up the equations of its listings, in a table as large as the calendar squared.
    The index is null for weeks that no chain of shared listings links with the earliest one.
    """
    spark = snapshots.sparkSession
    seen = staged(weekly_prices(snapshots).select("week_start", "plate_number", "listing_type", F.log("price").alias("value")), "weekly-prices")
    weeks = [r.week_start for r in seen.select("week_start").distinct().orderBy("week_start").collect()]
    if not weeks:
        return spark.createDataFrame([], "week_start date, repeated_listings bigint, price_index double")
    first, span = weeks[0], (weeks[-1] - weeks[0]).days // 7 + 1
    number = (F.datediff("week_start", F.lit(first)) / 7).cast("int")
    listings = seen.groupBy("plate_number", "listing_type").agg(F.collect_list(F.struct(number.alias("week"), "value")).alias("seen")).where("size(seen) > 1").select("seen")

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normal, right, repeated = np.zeros((span, span)), np.zeros(span), np.zeros(span, np.int64)
        for batch in batches:
            column = batch.column("seen")
            week, value = (column.flatten().field(k).to_numpy() for k in (0, 1))
            ends = np.cumsum(column.value_lengths().to_numpy())
            for a, b in zip([0, *ends], ends):
                own, prices = week[a:b], value[a:b]
                normal[np.ix_(own, own)] -= 1 / (b - a)
                normal[own, own] += 1
                right[own] += prices - prices.mean()
                repeated[own] += 1
        at = np.flatnonzero(repeated)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(list(normal[at]), pa.list_(pa.float64())), pa.array(right[at]), pa.array(repeated[at])], ["week", "row", "right", "repeated"])

    sums = listings.mapInArrow(equations, "week int, row array<double>, right double, repeated long")
    entries = sums.select("week", F.posexplode("row").alias("other", "x")).where("x <> 0").groupBy("week", "other").agg(F.sum("x").alias("x")).toPandas()
    totals = sums.groupBy("week").agg(F.sum("right").alias("right"), F.sum("repeated").alias("repeated")).toPandas()
    normal, right, repeated = np.zeros((span, span)), np.zeros(span), np.zeros(span, np.int64)
    normal[entries["week"], entries["other"]] = entries["x"]
    right[totals["week"]], repeated[totals["week"]] = totals["right"], totals["repeated"]

    linked = np.arange(span) == 0
    while (linked != (more := linked | (normal[linked] != 0).any(axis=0))).any():
        linked = more
    effects = np.linalg.lstsq(normal[np.ix_(linked, linked)], right[linked], rcond=None)[0]
    level = np.full(span, np.nan)
    level[linked] = 100 * np.exp(effects - effects[0])
    rows = [(w, int(repeated[k]), None if np.isnan(level[k]) else float(level[k])) for w in weeks for k in [(w - first).days // 7]]
    return spark.createDataFrame(rows, "week_start date, repeated_listings bigint, price_index double")


def cut_points(values: np.ndarray) -> list[int]:
    """Where the segments of a series begin that explain it best, for a price per cut.

    The price is twice the noise, half the mean squared step between neighbours, times the
    logarithm of the length. Among equal sums the one with fewer cuts wins, then the earliest.
    """
    n = len(values)
    price = np.mean(np.diff(values) ** 2) * np.log(n) if n > 1 else 0.0
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (centred, centred**2))
    tolerance = 1e-12 * (1 + squares[-1])
    best: list[tuple[float, list[int]]] = [(-price, [])]
    for end in range(1, n + 1):
        start = np.arange(end)
        misfit = np.maximum(squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start), 0)
        costs = np.array([b for b, _ in best]) + misfit + price
        ties = np.flatnonzero(costs <= costs.min() + tolerance)
        best.append((costs.min(), min((best[k][1] + [int(k)] for k in ties), key=lambda cuts: (len(cuts), cuts))))
    return best[-1][1]


def price_level_breaks(snapshots_with_site: DataFrame) -> DataFrame:
    """Per site and week the price level, and the weeks in which it shifted by more than its ordinary ups and downs.

    Spark reduces the rows to one mean log price per site and week. A site's weeks, a short
    series, are then cut where that pays off exactly.
    """
    week = F.date_trunc("week", "scraped_date").cast("date").alias("week_start")
    priced = snapshots_with_site.where(F.col("site_code").isNotNull() & (PF.effective_price() > 0))
    weekly = priced.groupBy("site_code", week).agg(F.round(F.avg(F.log(PF.effective_price())), 9).alias("y"))

    def segments(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week_start", ignore_index=True)
        starts = cut_points(rows["y"].to_numpy())
        segment = np.searchsorted(starts, np.arange(len(rows)), side="right")
        level = np.exp(rows.groupby(segment)["y"].transform("mean"))
        return pd.DataFrame({"site_code": rows["site_code"], "week_start": rows["week_start"], "week_level": np.exp(rows["y"]), "segment_level": level, "is_break": rows.index.isin(starts[1:])})

    return weekly.groupBy("site_code").applyInPandas(segments, "site_code string, week_start date, week_level double, segment_level double, is_break boolean")
