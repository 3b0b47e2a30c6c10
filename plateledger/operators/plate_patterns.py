"""Plates that look like others: misread labels, and the digit patterns of dear plates."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateledger import functions as PF
from plateledger.operators.history import capture_index
from plateledger.operators.reports import unified_plate_id
from plateledger.session import staged


def _shortened(plate: str):
    """The text, and the text without each of its characters in turn, as hashes."""
    at = F.sequence(F.lit(1), F.length(plate))
    cuts = F.transform(at, lambda i: F.xxhash64(F.concat(F.substring(F.col(plate), F.lit(1), i - 1), F.substring(F.col(plate), i + 1, F.length(plate)))))
    return F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(F.col(plate))), cuts)))


def misread_plates(snapshots_with_site: DataFrame, regular: int = 10) -> DataFrame:
    """Plates seen once that are one character off a plate with at least ``regular`` rows.

    Two texts that differ by one inserted, deleted or replaced character have a text in
    common that each becomes by losing one character at most. Plates meet on these, so no
    plate is compared with all others. ``fills_gap`` tells that the capture lacks the regular
    plate, though those right before and after it at the site hold it.
    """
    plates = staged(snapshots_with_site.groupBy("plate_number").agg(F.count("*").alias("n"), F.min("source_file").alias("source_file")), "plate-counts")
    single = plates.where("n = 1").select("plate_number", "source_file", _shortened("plate_number").alias("code"))
    known = plates.where(F.col("n") >= regular).select(F.col("plate_number").alias("regular_plate"), F.col("n").alias("regular_rows"))
    known = known.select("*", _shortened("regular_plate").alias("code"))
    near = single.join(known, "code").where(F.levenshtein("plate_number", "regular_plate") == 1).drop("code").distinct()

    captures = capture_index(snapshots_with_site.where("site_code IS NOT NULL"))
    pairs = staged(near.join(captures.select("source_file", "previous_file", F.col("next_capture.source_file").alias("next_file")), "source_file", "left"), "misread-plates")
    around = F.explode(F.filter(F.array("source_file", "previous_file", "next_file"), lambda f: f.isNotNull()))
    wanted = pairs.select("plate_number", "regular_plate", "source_file", around.alias("file"))
    seen = snapshots_with_site.select(F.col("source_file").alias("file"), F.col("plate_number").alias("regular_plate")).distinct()
    held = wanted.distinct().join(seen, ["file", "regular_plate"]).groupBy("plate_number", "regular_plate").agg(
        F.count_if(F.col("file") == F.col("source_file")).alias("here"), F.count_if(F.col("file") != F.col("source_file")).alias("beside")
    )
    found = pairs.join(held, ["plate_number", "regular_plate"], "left")
    fills = F.coalesce((F.col("here") == 0) & (F.col("beside") == 2), F.lit(False))
    return found.select("plate_number", "regular_plate", "source_file", "regular_rows", fills.alias("fills_gap"))


def dear_plates(snapshots: DataFrame, share: float = 0.1) -> DataFrame:
    """``plate, digits, dear``: plates of digits only, and whether fewer than a ``share`` of those as long cost more.

    Plates are counted by price first; the ranking sees each price of a length once.
    """
    priced = snapshots.select(unified_plate_id().alias("plate"), PF.effective_price().alias("price")).where("plate RLIKE '^[0-9]+$' AND price IS NOT NULL")
    plates = staged(priced.groupBy("plate").agg(F.max("price").alias("price")).withColumn("digits", F.length("plate")), "plate-prices")
    by_length = Window.partitionBy("digits")
    dearer = F.coalesce(F.sum("n").over(by_length.orderBy(F.desc("price")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    prices = plates.groupBy("digits", "price").agg(F.count("*").alias("n")).withColumn("dear", dearer < share * F.sum("n").over(by_length))
    return plates.join(prices, ["digits", "price"]).select("plate", "digits", "dear")


def premium_patterns(snapshots: DataFrame, min_dear: int = 10) -> DataFrame:
    """Digit patterns such as '7**7' that dear plates fit more often than all plates of their length do.

    Each digit at its place is an item, so the patterns that ``min_dear`` dear plates fit are
    the frequent item sets of the dear plates. Only the places that these patterns fill are
    then counted over all plates. ``lift`` is the pattern's share of the dear plates divided
    by its share of all plates; patterns with more than 1 are returned.
    """
    spark = snapshots.sparkSession
    plates = staged(dear_plates(snapshots), "dear-plates")
    totals = plates.groupBy("digits").agg(F.count("*").alias("all_plates"), F.count_if("dear").alias("all_dear"))
    place = F.sequence(F.lit(1), F.col("digits"))
    items = F.transform(place, lambda i: F.concat_ws(":", "digits", i, F.substring("plate", i, F.lit(1))))
    baskets = plates.where("dear").select(items.alias("items"))
    n_dear = baskets.count()
    if n_dear < min_dear:
        return spark.createDataFrame([], "pattern string, plates bigint, dear_plates bigint, lift double")
    frequent = FPGrowth(minSupport=(min_dear - 0.5) / n_dear).fit(baskets).freqItemsets
    parts = F.transform("items", lambda x: F.split(x, ":"))
    given = F.map_from_entries(F.transform(parts, lambda x: F.struct(x[1].cast("int"), x[2])))
    frequent = frequent.select(parts[0][0].cast("int").alias("digits"), given.alias("given"), F.col("freq").alias("dear_plates"))

    def drawn(digit):
        return F.array_join(F.transform(place, digit), "")

    patterns = frequent.select("digits", "dear_plates", F.sort_array(F.map_keys("given")).alias("places"), drawn(lambda i: F.coalesce(F.try_element_at("given", i), F.lit("*"))).alias("pattern"))
    patterns = staged(patterns, "dear-patterns")
    fitting = plates.join(patterns.select("digits", "places").distinct(), "digits")
    pattern = drawn(lambda i: F.when(F.array_contains("places", i), F.substring("plate", i, F.lit(1))).otherwise("*"))
    counts = fitting.groupBy(pattern.alias("pattern")).agg(F.count("*").alias("plates"))
    lift = (F.col("dear_plates") / F.col("all_dear")) / (F.col("plates") / F.col("all_plates"))
    found = patterns.join(counts, "pattern").join(totals, "digits").withColumn("lift", lift)
    return found.where("lift > 1").select("pattern", "plates", "dear_plates", "lift")
