"""Exact duplicates through a minimal perfect hash over the digests already seen.

The distinct digests of a history are dealt into buckets. Each bucket gets a
hash function that sends its n digests to the slots 0 to n-1 without a clash. A
slot holds the whole digest and the document that stands for it. A new
document's digest is looked up in one slot and compared byte by byte: it is a
repeat only if all bytes agree. Digests that the history lacks are grouped among
themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.session import staged

WIDTH = 32
SLACK = 1.5
NO_ID = -(1 << 63)


def normalised(text_col: str = "text"):
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, digest``: SHA-256 of every whole normalised text."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.sha2(normalised(text_col), 256)).alias("digest"))


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level of the hash function sends each digest, given as four 64-bit words."""
    mixed = (words[:, 0] + np.uint64(level) * words[:, 1]) ^ (words[:, 2] >> np.uint64(7))
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) % np.uint64(size)


def perfect_hash(words: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash over distinct digests.

    A digest belongs to the first level at which it has a place to itself; the
    rest go on to the next, smaller level. Each level is a boolean array of places.
    """
    levels: list[np.ndarray] = []
    while len(words):
        size = int(len(words) * SLACK) + 1
        at = _positions(words, len(levels), size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(alone)
        words = words[~alone[at]]
    return levels


def slots(levels: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """The slot of each digest; a digest outside the set gets -1 or some member's slot."""
    found, open_, before = np.full(len(words), -1, np.int64), np.arange(len(words)), 0
    for k, taken in enumerate(levels):
        at = _positions(words[open_], k, len(taken))
        hit, rank = taken[at], np.cumsum(taken)
        found[open_[hit]] = before + rank[at[hit]] - 1
        open_, before = open_[~hit], before + int(rank[-1])
    return found


def _bytes(column: pa.ChunkedArray) -> np.ndarray:
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.uint8).reshape(-1, WIDTH)


def _words(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view("<u8")


def _groups(marked: DataFrame, buckets: int) -> DataFrame:
    """Distinct digests with their smallest document, their number of rows and their bucket."""
    grouped = marked.groupBy("digest").agg(F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("keep_id"), F.count("*").alias("n"))
    return grouped.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))


def build_index(history: DataFrame, buckets: int) -> DataFrame:
    """The index of a history ``doc_id, digest``: one row per bucket, with its hash function and slots."""

    def build(groups: pa.Table) -> pa.Table:
        rows = _bytes(groups["digest"])
        levels = perfect_hash(_words(rows))
        order = np.argsort(slots(levels, _words(rows)))
        lists = lambda values: pa.array([values], pa.list_(pa.int64()))
        return pa.table({
            "bucket": groups["bucket"].slice(0, 1), "sizes": lists([len(x) for x in levels]),
            "taken": pa.array([np.packbits(np.concatenate(levels)).tobytes()], pa.binary()), "digests": pa.array([rows[order].tobytes()], pa.binary()),
            "keep_ids": lists(groups["keep_id"].to_numpy()[order]), "counts": lists(groups["n"].to_numpy()[order]),
        })

    return _groups(history, buckets).groupBy("bucket").applyInArrow(build, "bucket long, sizes array<long>, taken binary, digests binary, keep_ids array<long>, counts array<long>")


def group_with_index(new: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """All groups of equal texts in the history and in new rows ``doc_id, digest``: ``digest, keep_id, group_size``."""

    def look_up(groups: pa.Table, stored: pa.Table) -> pa.Table:
        rows, keep, n = _bytes(groups["digest"]), groups["keep_id"].to_numpy().copy(), groups["n"].to_numpy().copy()
        if stored.num_rows:
            sizes = stored["sizes"][0].values.to_numpy()
            taken = np.unpackbits(np.frombuffer(stored["taken"][0].as_py(), np.uint8), count=int(sizes.sum())).astype(bool)
            known = np.frombuffer(stored["digests"][0].as_py(), np.uint8).reshape(-1, WIDTH)
            known_keep, known_n = (stored[x][0].values.to_numpy().copy() for x in ("keep_ids", "counts"))
            at = slots(np.split(taken, np.cumsum(sizes)[:-1]), _words(rows))
            member = (at >= 0) & (known[at] == rows).all(axis=1)
            known_n[at[member]] += n[member]
            old, came = known_keep[at[member]], keep[member]
            known_keep[at[member]] = np.where(old == NO_ID, came, np.where(came == NO_ID, old, np.minimum(old, came)))
            rows, keep, n = np.concatenate([known, rows[~member]]), np.concatenate([known_keep, keep[~member]]), np.concatenate([known_n, n[~member]])
        return pa.table({"digest": pa.array([x.tobytes() for x in rows], pa.binary()), "keep_id": keep, "group_size": n})

    found = _groups(new, buckets).groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(look_up, "digest binary, keep_id long, group_size long")
    return found.withColumn("keep_id", F.nullif("keep_id", F.lit(NO_ID)))


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_bucket: int = 50_000) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are once runs of white space are single spaces; null
    counts as empty. Of equal texts the smallest ``doc_id`` stays. The lower half
    of the range of ``doc_id`` serves as the history, the upper half as what came
    after it. Rows that repeat ``doc_id`` and text are all marked kept. Rows
    without ``doc_id`` stay only where no equal text has one.
    """
    marked = staged(digests(docs, id_col, text_col), "digests")
    n, low, high = marked.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    buckets = n // per_bucket + 1
    earlier = F.coalesce(F.col("doc_id") <= F.lit(None if low is None else (low + high) // 2).cast("long"), F.lit(False))
    index = staged(build_index(marked.where(earlier), buckets), "digest-index")
    groups = group_with_index(marked.where(~earlier), index, buckets)
    return marked.join(groups, "digest").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, of which no equal text with a smaller ``doc_id`` exists.

    Of rows that repeat both ``doc_id`` and text, one stays.
    """
    marked = staged(equal_texts(docs, id_col, text_col), "copies")
    keys = [F.col("doc_id").alias("copy_id"), F.col("text_sha256").alias("copy_digest")]
    gone = marked.where("NOT kept").select(*keys).distinct()
    again = staged(marked.where("kept").groupBy(*keys).count().where("count > 1").drop("count"), "repeated-rows")
    digest = F.lower(F.sha2(normalised(text_col), 256))
    same = lambda rows: docs[id_col].cast("long").eqNullSafe(rows["copy_id"]) & (digest == rows["copy_digest"])
    special = gone.unionByName(again)
    once = docs.join(special, same(special), "left_anti")
    if again.isEmpty():
        return once
    repeated = docs.join(again, same(again), "left_semi")
    first = repeated.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), digest.alias("digest")).dropDuplicates(["id", "digest"])
    return once.unionByName(first.select("row.*"))
