"""Markup changes against plain Python, on pages made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from plateledger.operators import page_drift
from plateledger.schema import PAGE_SCHEMA

START = dt.datetime(2026, 3, 1, 6)


def test_element_paths():
    """Only which paths there are matters; childless tags, stray ends and text change nothing."""
    page = '<html><DIV id="CAR"><br><p>a<p>b</div><img src="x"/><span>&amp; c</span></html>'
    same = '<html><div ID="CAR" class="y"><p>x<p><br></p></p></div></b><img><span></span><span>d</span></html>'
    assert page_drift.shape(page)[1] == "B" and page_drift.shape("")[1] == "outage"
    assert len(page_drift.shape(page)[0]) == 7
    assert set(page_drift.shape(same)[0]) - set(page_drift.shape(page)[0]) == set(page_drift.shape('<html><div id="CAR"><p><p><br>')[0]) - set(page_drift.shape(page)[0])
    assert page_drift.shape("<div><b></b></div>") != page_drift.shape("<div></div><b></b>")


@pytest.mark.parametrize("stretch", [4, 512])
def test_drift(spark, monkeypatch, stretch):
    monkeypatch.setattr(page_drift, "STRETCH", stretch)
    rng, rows, parts = random.Random(8), [], {}
    for site in "ab":
        for k in range(60):
            tags = {"p", "h1", *rng.sample(["b", "i", "u"], rng.choice([1, 3, 3]))} | ({"table"} if k > 30 else set())
            sound = rng.random() > 0.15
            page_id, at = len(rows), START + dt.timedelta(hours=7 * (k // 2))
            parts[page_id] = ({"div", *tags}, sound, site, at)
            body = "".join(f"<{t}>{k}</{t}>" for t in tags)
            rows.append((page_id, f"/p/{site}_{at:%Y%m%d_%H%M%S}.html", site, f"<div id='{'CAR' if sound else 'x'}'></div><div></div>{body}"))
    rows.append((len(rows), "/p/unstamped.html", "a", "<new></new>"))
    earlier, want = defaultdict(list), {}
    for page_id, (tags, sound, site, _) in sorted(parts.items(), key=lambda x: (x[1][3], x[0])):
        tags = tags | {f"div#{'CAR' if sound else 'x'}"}
        last = earlier[site][-5:]
        if len(last) == 5:
            new, lost = len(tags - set.union(*last)), len(set.intersection(*last) - tags)
            if new or lost:
                want[page_id] = (new, lost, "B" if sound else "outage")
        if sound:
            earlier[site].append(tags)
    got = page_drift.page_layout_drift(spark.createDataFrame(rows, PAGE_SCHEMA).repartition(3), previous=5).collect()
    assert {r.page_id: (r.new_paths, r.lost_paths, r.layout) for r in got} == want and len(want) > 10
