"""The chunked ordered scan must agree with a plain window over the whole group (on random rows made up for the test)."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from plateledger.operators.sequence import join_on, ordered_scan


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    for key in ["hot", "cold", None]:
        n = 200 if key == "hot" else 7
        idx = sorted(rng.sample(range(1, 1000), n))
        for i in idx:
            rows.append((key, i, rng.choice([None, 1, 2, 3])))
    rng.shuffle(rows)
    return rows


def test_scan_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(1), "k string, i int, v int").repartition(5)
    for size in (1, 3, 64, 5000):
        chunked = df.withColumn("c", F.floor(F.col("i") / size))
        got = ordered_scan(chunked, ["k"], "c", ["i"], ["v", "i"], with_next=True)
        got = {(r.k, r.i): (r.seq, r.prev, r.next) for r in got.collect()}
        w = Window.partitionBy("k").orderBy("i")
        want = df.select(
            "k", "i",
            F.row_number().over(w).alias("seq"),
            F.lag(F.struct("v", "i")).over(w).alias("prev"),
            F.lead(F.struct("v", "i")).over(w).alias("next"),
        )
        want = {(r.k, r.i): (r.seq, r.prev, r.next) for r in want.collect()}
        assert got == want, f"chunk size {size}"


def test_null_keys_form_one_group(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("a", 20), ("b", 30)], "k string, y int")
    got = sorted(((r.k, r.x, r.y) for r in join_on(left, right, ["k"]).collect()), key=repr)
    assert got == sorted([(None, 1, 10), ("a", 2, 20)], key=repr)
    anti = join_on(right, left, ["k"], "left_anti").collect()
    assert [r.k for r in anti] == ["b"]
