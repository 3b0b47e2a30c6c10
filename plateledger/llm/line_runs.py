"""Removing lines that many documents share, with an index of line hashes in sorted runs.

The index takes documents in batches. A batch's line hashes are merge-joined
with the runs that are already there. Hashes that no run holds form a new run;
for the others only the new counts are noted. Once a level holds several runs
they are merged into one run of the next level, so that a hash is moved few times
and few runs have to be read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateledger.session import staged

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["h1", "h2"]


class LineRuns:
    """Line hashes with the number of documents that hold them and the last such document."""

    def __init__(self, fan_in: int = 3) -> None:
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []
        self.again: list[DataFrame] = []

    def runs(self) -> list[DataFrame]:
        """All runs; no hash is in two of them."""
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Takes in a batch of lines ``h1, h2, doc_id``; a document must not be in two batches."""
        counted = lines.select(*KEY, "doc_id").distinct().groupBy(*KEY).agg(F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if not self.runs():
            self._put(0, counted)
            return
        counted = staged(counted, "line-batch")
        held = reduce(DataFrame.unionByName, self.runs()).select(*KEY).hint("merge")
        self.again.append(staged(counted.join(held, KEY, "left_semi"), "line-repeats"))
        self._put(0, counted.join(held, KEY, "left_anti"))

    def _put(self, level: int, rows: DataFrame) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(staged(rows.repartition(*KEY).sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(self.levels[level]) >= self.fan_in:
            merged, self.levels[level] = reduce(DataFrame.unionByName, self.levels[level]), []
            self._put(level + 1, merged)

    def shared(self, min_docs: int) -> DataFrame:
        """Hashes that at least ``min_docs`` documents hold: ``h1, h2, last_doc``."""
        every = reduce(DataFrame.unionByName, [*self.runs(), *self.again])
        totals = every.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        return totals.where(F.col("n_docs") >= min_docs).drop("n_docs")


def line_key(line: Column) -> Column:
    """What lines are compared by: no white space around them, A-Z as a-z."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.translate(bare, UPPER, LOWER)


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without its shared lines: ``doc_id, kept_text, n_lines, n_dropped``.

    A line of at least ``min_chars`` characters that ``min_docs`` documents hold
    stays only in the one with the largest ``doc_id``, as often as it is there. Null
    and empty texts are one empty line. Rows that repeat a ``doc_id`` are one document
    for the counts, and each gets its row. Rows without ``doc_id`` count for nothing and
    lose what others share.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("text_code", F.xxhash64("text"))
    lines = texts.select("doc_id", "text_code", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.char_length("line") >= min_chars)
    keyed = lines.select("doc_id", "text_code", "at", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    # Two hashes from different seeds: 128 bits tell apart any number of lines.
    hashed = staged(keyed.select("doc_id", "text_code", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")), "lines")

    low, high = hashed.agg(F.min("doc_id"), F.max("doc_id")).first()
    index = LineRuns()
    if low is not None:
        edges = [low + (high + 1 - low) * k // batches for k in range(batches + 1)]
        for a, b in zip(edges, edges[1:]):
            if a < b:
                index.add(hashed.where((F.col("doc_id") >= a) & (F.col("doc_id") < b)))
        # Stored first, so that the join can split the rows of a line that very many documents hold.
        found = hashed.join(staged(index.shared(min_docs), "shared-lines"), KEY).where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
    else:
        found = hashed.limit(0)
    gone = found.groupBy(F.col("doc_id").alias("id"), F.col("text_code").alias("code")).agg(F.sort_array(F.collect_set("at")).alias("gone"))

    joined = texts.join(gone, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_code") == F.col("code")), "left")
    joined = joined.select("doc_id", "text", F.coalesce("gone", F.array().cast("array<int>")).alias("gone"), F.split("text", "\n").alias("lines"))
    # What lies between two dropped lines stays as it is.
    begins = F.concat(F.array(F.lit(0)), F.transform("gone", lambda x: x + 1))
    ends = F.concat("gone", F.array(F.size("lines")))
    cut = joined.select("doc_id", "text", "lines", F.size("lines").cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_dropped"), F.arrays_zip(begins.alias("a"), ends.alias("b")).alias("stretches"))
    rest = F.array_join(F.flatten(F.transform("stretches", lambda s: F.slice("lines", s["a"] + 1, s["b"] - s["a"]))), "\n")
    return cut.select("doc_id", F.when(F.col("n_dropped") == 0, F.col("text")).otherwise(rest).alias("kept_text"), "n_lines", "n_dropped")
