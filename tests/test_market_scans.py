"""Survival, open auctions, prices elsewhere, plate look-alikes, price levels and overdue sites against plain Python.

All captures are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from plateledger.operators import cross_site, history, listing_time, plate_patterns, price_index
from plateledger.schema import SNAPSHOT_SCHEMA

START = dt.datetime(2026, 1, 5, 8)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
SITED = "*", "IF(source_file LIKE 'x%', NULL, left(source_file, 1)) AS site_code"


def captures(seed: int, days: int = 25) -> list[tuple]:
    """Snapshot rows of four sites, one of them unknown, with plates that come and go."""
    rng, rows = random.Random(seed), []
    for site in "abcx":
        on = set()
        for k in range(days * 2):
            at = START + k * 12 * HOUR + rng.choice([0, 0, 1]) * HOUR
            on ^= {p for p in [*"123456789", "TI 3", "TI 12", "12"] if rng.random() < 0.15}
            for plate in on:
                auction = rng.random() < 0.6
                label = rng.choice([f"{rng.randint(0, 3)} giorni 0{rng.randint(0, 9)}:00:00", (at + rng.randint(-1, 3) * DAY).strftime("%d.%m.%Y"), "scaduto", None]) if auction else None
                price = rng.choice([None, 0, *range(100, 900, 100)])
                rows.append((plate, None if auction else price, None, price if auction else None, 1, label, None, "auction" if auction else "fixed_price", f"{site}_{k:03}.csv", at, at.date()))
    return rows


@pytest.fixture(scope="module", params=[1, 2])
def market(spark, request):
    rows = captures(request.param)
    fields = SNAPSHOT_SCHEMA.fieldNames()
    plain = [dict(zip(fields, r)) | {"site": None if r[8][0] == "x" else r[8][0]} for r in rows]
    return plain, spark.createDataFrame(rows, SNAPSHOT_SCHEMA).selectExpr(*SITED).repartition(4).cache()


def price_of(row):
    return row["current_offer"] if row["current_offer"] is not None else row["starting_price"]


def plain_id(plate):
    return plate[3:] if plate.startswith("TI ") else plate


def test_price_elsewhere_sorts_the_moments_of_a_plate_once(market):
    """Each further scan would hold another sorted copy of the moments in a task's memory."""
    _, df = market
    plan = cross_site.price_elsewhere(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") <= 3 and "row_number()" not in plan


def test_price_elsewhere(market):
    rows, df = market
    got = {(r.source_file, r.plate_number): (r.price, r.other_price, r.other_site_code, r.other_seen_at) for r in cross_site.price_elsewhere(df).collect()}
    want = {}
    for r in rows:
        if r["site"]:
            known = [(o["scraped_at"], -price_of(o), -ord(o["site"])) for o in rows if o["site"] not in (None, r["site"]) and plain_id(o["plate_number"]) == plain_id(r["plate_number"]) and o["scraped_at"] <= r["scraped_at"] and price_of(o) is not None]
            at, price, site = max(known, default=(None, None, None))
            want[r["source_file"], r["plate_number"]] = (price_of(r), None if at is None else -price, None if at is None else chr(-site), at)
    assert got == want


def test_listing_survival(market):
    rows, df = market
    files = defaultdict(set)
    for r in rows:
        files[r["site"]].add((r["scraped_at"], r["source_file"]))
    order = {f: (i, i + 1 == len(fs)) for fs in files.values() for i, (_, f) in enumerate(sorted(fs))}
    seen = defaultdict(list)
    for r in rows:
        seen[r["site"], r["plate_number"]].append((order[r["source_file"]], r["scraped_at"], r["listing_type"]))
    lengths = defaultdict(list)
    for sightings in seen.values():
        sightings.sort()
        for _, run in itertools.groupby(enumerate(sightings), key=lambda x: x[1][0][0] - x[0]):
            run = [s for _, s in run]
            lengths[run[-1][2]].append(((run[-1][1] - run[0][1]).days, not run[-1][0][1]))
    want = {}
    for kind, all_lengths in lengths.items():
        left = 1.0
        for days in sorted({d for d, over in all_lengths if over}):
            at_risk, ended = sum(d >= days for d, _ in all_lengths), sum(d == days and over for d, over in all_lengths)
            left *= 1 - ended / at_risk
            want[kind, days] = (at_risk, ended, pytest.approx(left))
    assert {(r.listing_type, r.days): (r.at_risk, r.ended, r.survival) for r in listing_time.listing_survival(df).collect()} == want


def test_concurrent_auctions(market):
    rows, df = market
    spans = defaultdict(list)
    for r in rows:
        if not r["site"] or r["listing_type"] != "auction" or r["time_to_go_label"] == "scaduto":
            continue
        label, at, end = r["time_to_go_label"], r["scraped_at"], None
        if label and "giorni" in label:
            days, _, clock = label.split()
            end = at + int(days) * DAY + int(clock[:2]) * HOUR
        elif label:
            end = dt.datetime.strptime(label, "%d.%m.%Y") + DAY
        spans[r["site"]].append((r["plate_number"], at, end if end and end > at else None))
    want = {}
    for site, own in spans.items():
        open_at = {m: len({p for p, a, b in own if a == m or (b and a <= m < b)}) for m in {a for _, a, _ in own}}
        peak = max(open_at.values())
        want[site] = (peak, min(m for m, n in open_at.items() if n == peak))
    assert {r.site_code: (r.peak_auctions, r.peak_at) for r in listing_time.concurrent_auctions(df).collect()} == want


def one_off(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_misread_plates(spark):
    """One misread label stands in for its plate; others are near it by chance or not at all."""
    rows = []
    for k in range(14):
        plates = ["TI 566", "8888"]
        plates += {3: ["TI566"], 5: ["TI 56", "88 88"], 9: ["TI 666", "9"], 12: ["TI 5667"]}.get(k, [])
        if k in (3, 9, 13):
            plates.remove("TI 566")
        rows += [(p, 1, None, None, 1, None, None, "fixed_price", f"{'x' if k == 12 else 's'}_{k:02}.csv", START + k * DAY, (START + k * DAY).date()) for p in plates]
    df = spark.createDataFrame(rows, SNAPSHOT_SCHEMA).selectExpr(*SITED)
    counts, file_of = Counter(r[0] for r in rows), {r[0]: r[8] for r in rows}
    want = {(a, b, file_of[a], counts[b], (a, b) in {("TI566", "TI 566"), ("TI 666", "TI 566")}) for a in counts for b in counts if counts[a] == 1 and counts[b] >= 10 and one_off(a, b)}
    assert len(want) == 5 and {tuple(r) for r in plate_patterns.misread_plates(df).collect()} == want


def test_premium_patterns(spark):
    rng = random.Random(4)
    plates = {f"{rng.randrange(10**n):0{n}}" for n in (2, 3, 4) for _ in range(400)} | {f"7{i:02}7" for i in range(100)}
    price = {p: 5000 + rng.randrange(9) if p[0] == p[-1] == "7" else rng.randrange(1, 300) * 10 for p in plates}
    rows = [(prefix + p, None, None, x, 1, None, None, "auction", "s_1.csv", START, START.date()) for p, x in price.items() for prefix in (["", "TI "] if x % 3 == 0 else [""])]
    got = {r.pattern: (r.plates, r.dear_plates, r.lift) for r in plate_patterns.premium_patterns(spark.createDataFrame([*rows, ("TI X", *rows[0][1:])], SNAPSHOT_SCHEMA), min_dear=8).collect()}
    want = {}
    for n in (2, 3, 4):
        own = [p for p in plates if len(p) == n]
        dear = {p for p in own if sum(price[o] > price[p] for o in own) < 0.1 * len(own)}
        fits = lambda p: {"".join(c if keep else "*" for c, keep in zip(p, mask)) for mask in itertools.product([0, 1], repeat=n) if any(mask)}
        all_fit, dear_fit = (Counter(x for p in group for x in fits(p)) for group in (own, dear))
        for x, d in dear_fit.items():
            lift = (d / len(dear)) / (all_fit[x] / len(own))
            if d >= 8 and lift > 1:
                want[x] = (all_fit[x], d, pytest.approx(lift))
    assert "7**7" in want and got == want
    assert plate_patterns.premium_patterns(spark.createDataFrame([], SNAPSHOT_SCHEMA)).count() == 0


def test_repeat_listing_index(spark):
    """Equal to a least-squares fit with one column per week and listing; new plates cannot move it."""
    rng = random.Random(5)
    value = {p: rng.choice([100, 900, 40_000]) for p in range(30)}
    seen = {(w, p): round(value[p] * (1 + 0.03 * w) * rng.uniform(0.9, 1.1)) for w in (0, 1, 2, 4, 5) for p in range(30) if rng.random() < 0.3}
    seen |= {(8, 100): 50, (9, 100): 70, (1, 200): 10**8}
    rows = [(str(p), None, None, x, 1, None, None, "auction", "s_1.csv", START + w * 7 * DAY, (START + w * 7 * DAY).date()) for (w, p), x in seen.items()]
    df = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    got = {(r.week_start - START.date()).days // 7: (r.repeated_listings, r.price_index) for r in price_index.repeat_listing_index(df).collect()}
    weeks, plates = sorted({w for w, _ in seen}), sorted({p for _, p in seen})
    design = np.zeros((len(seen), len(weeks) + len(plates)))
    for i, (w, p) in enumerate(seen):
        design[i, weeks.index(w)] = design[i, len(weeks) + plates.index(p)] = 1
    effects = np.linalg.lstsq(design, np.log([float(x) for x in seen.values()]), rcond=None)[0]
    times = Counter(p for _, p in seen)
    for k, w in enumerate(weeks):
        repeated = sum(times[p] > 1 for x, p in seen if x == w)
        assert got[w] == (repeated, None if w >= 8 else pytest.approx(100 * math.exp(effects[k] - effects[0])))
    assert price_index.repeat_listing_index(df.where("false")).count() == 0


def test_cut_points_are_the_best_of_all():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 6, 10, 10, 10):
        y = np.round(np.repeat(rng.normal(size=n), 2)[:n] * rng.choice([0, 1, 5]) + rng.normal(size=n) * 0.2 * rng.choice([0, 1]), 9)
        price = np.mean(np.diff(y) ** 2) * math.log(n) if n > 1 else 0

        def cost(cuts):
            return sum(((part - part.mean()) ** 2).sum() for part in np.split(y, cuts)) + price * len(cuts)

        every = [c for k in range(n) for c in itertools.combinations(range(1, n), k)]
        least = min(map(cost, every))
        want = next(c for c in every if cost(c) <= least + 1e-12)
        assert price_index.cut_points(y) == [0, *want]


def test_price_level_breaks(spark):
    rows = [(str(p), None, None, 100 if w < 6 else 900, 1, None, None, "auction", f"{site}_1.csv", START + w * 7 * DAY, (START + w * 7 * DAY).date()) for site in "abx" for w in range(12 if site == "a" else 1) for p in range(3)]
    got = price_index.price_level_breaks(spark.createDataFrame(rows, SNAPSHOT_SCHEMA).selectExpr(*SITED)).collect()
    assert len(got) == 13 and {r.site_code for r in got} == {"a", "b"}
    assert [(r.site_code, r.week_start) for r in got if r.is_break] == [("a", (START + 42 * DAY).date())]
    assert all(r.week_level == pytest.approx(r.segment_level) for r in got)


def test_copied_lines_are_grouped_in_many_small_parts(spark):
    """Copies that differ in which cell is missing disagree; no task groups lines before they are dealt out."""
    from plateledger.operators.deliveries import duplicate_delivery_report

    cells = "plate_number string, starting_price string, min_increment string, current_offer string, time_to_go string, offers_number string"
    same, moved = ("1", "2", None, "3", None, None), ("1", None, "2", "3", None, None)
    lines = spark.createDataFrame([("a", 1, *same), ("a", 1, *same), ("b", 1, *same), ("b", 1, *moved), ("c", 1, *same)], f"source_path string, row_pos int, {cells}")
    files = spark.createDataFrame([], "file_id long, path string, content string")
    report = duplicate_delivery_report(files, lines)
    assert sorted(map(tuple, report.collect())) == [("rows", "a", 2, True), ("rows", "b", 2, False)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [source_path" in plan
