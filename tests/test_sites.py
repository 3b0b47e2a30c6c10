"""Files find their listing site by name (site codes and file names made up for the test)."""

from __future__ import annotations

from plateledger.operators.sites import with_site


def test_the_longest_code_wins(spark):
    sites = spark.createDataFrame([("targhe_side",), ("targhe_side_lugano",), ("targhe_asta",), ("x",), (None,)], "site_code string")
    want = {
        "targhe_side_lugano_20260105_080000.csv": "targhe_side_lugano",
        "targhe_side_20260105_080000.csv": "targhe_side",
        "targhe_asta_nord_20260105_080000.csv": "targhe_asta",
        "other_20260105_080000.csv": None,
        "x_1.csv": "x",
        "": None,
        None: None,
    }
    files = spark.createDataFrame([(f,) for f in want], "source_file string")
    assert {r.source_file: r.site_code for r in with_site(files, sites).collect()} == want
