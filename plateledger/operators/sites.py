"""Assigning each capture file to its listing site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_site(rows: DataFrame, sites: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Adds ``site_code`` to rows that carry a file name.

    A file's site is the longest ``site_code`` that, followed by '_', begins its
    name; null when none does. The sites table has one row per listing site and
    does not grow with the captures, so its codes become one CASE expression,
    evaluated in place without a join or a shuffle of the rows.
    """
    codes = {r.site_code for r in sites.select("site_code").distinct().collect()} - {None}
    site = F.lit(None).cast("string")
    # The longest code is tested first.
    for code in sorted(codes, key=lambda c: (len(c), c)):
        site = F.when(F.col(file_col).startswith(f"{code}_"), code).otherwise(site)
    return rows.withColumn("site_code", site)
