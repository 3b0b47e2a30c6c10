"""Dealing documents into shards of nearly equal size, equal texts together.

Longest-processing-time scheduling takes groups by falling size and gives each to
the shard with the least so far. Groups of more than a fraction of a shard are few,
however large the corpus, and are placed one by one. The rest are first dealt into
a fixed number of bins by a hash of their text; the bins are then placed like groups.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.session import staged


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """A shard for each size: the largest first, always to the least loaded shard."""
    heap = [(0, k) for k in range(shards)]
    placed = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, placed[i] = heap[0]
        heapq.heapreplace(heap, (load + sizes[i], placed[i]))
    return placed


def pack_shards(docs: DataFrame, shards: int = 8, bins: int = 4096, runs: int = 256, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    A document's size is its text in UTF-8 bytes plus one. Equal texts share a shard,
    null and empty ones included. Shards differ by about the size of a bin, unless one
    group of equal texts is larger than a shard should be. ``slot`` numbers a shard's
    documents from 0 without a gap. At most ``bins`` bins and as many large groups are
    placed on the driver. Repeated rows each get a slot of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
    rows = staged(rows.withColumn("bin", F.pmod("h1", F.lit(bins)).cast("int")), "shard-rows")

    groups = rows.groupBy("bin", "h1", "h2").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    # No more than ``bins`` groups can be as large as this.
    large = groups.where(F.col("size") * bins > total).select("h1", "h2", "size")
    alone = large.collect()
    binned = groups.where(F.col("size") * bins <= total).groupBy("bin").agg(F.sum("size").alias("size")).collect()
    placed = least_loaded([r["size"] for r in alone + binned], shards)
    spark = docs.sparkSession
    of_group = spark.createDataFrame([(r["h1"], r["h2"], k) for r, k in zip(alone, placed)], "h1 long, h2 long, own int")
    of_bin = spark.createDataFrame([(r["bin"], k) for r, k in zip(binned, placed[len(alone) :])], "bin int, shared int")
    dealt = rows.join(F.broadcast(of_group), ["h1", "h2"], "left").join(F.broadcast(of_bin), "bin", "left")
    dealt = dealt.select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"), F.pmod(F.xxhash64("doc_id", "h1"), F.lit(runs)).cast("int").alias("run"))

    # Documents are numbered within runs; a run begins where those before it end.
    counts = dealt.groupBy("shard", "run").agg(F.count("*").alias("n")).collect()
    begins, at = [], {}
    for shard, run, n in sorted(counts):
        begins.append((shard, run, at.get(shard, 0)))
        at[shard] = at.get(shard, 0) + n
    offsets = spark.createDataFrame(begins, "shard int, run int, begin long")
    within = F.expr("row_number() OVER (PARTITION BY shard, run ORDER BY doc_id)")
    return dealt.withColumn("place", within).join(F.broadcast(offsets), ["shard", "run"]).select("doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("place") - 1).alias("slot"))
