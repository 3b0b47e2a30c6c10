"""SimHash near-duplicates through a hierarchical index in Gray order.

Texts become 64-bit fingerprints. Two fingerprints that differ in at most
``d`` bits agree on at least one of ``d + 1`` blocks of bits, so each
fingerprint goes to one task per block. There the fingerprints are sorted by
Gray rank, which brings similar ones together, and a tree is built over them: a
node holds the bits that all fingerprints below it share. Two nodes whose shared
bits already differ too much are passed over with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.llm.components import smallest_reachable
from plateledger.llm.tables import portions
from plateledger.session import staged

BITS = 64
FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 17
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64 bits that more than half of the text's shingle hashes have set.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle; a
    text without words has the fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    cuts = map(slice, starts[:n].tolist(), ends[len(words) - n :].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(42)), np.uint64, n)
    by_byte = np.bincount((hashes.astype("<u8").view(np.uint8).reshape(n, 8) + np.arange(8) * 256).ravel(), minlength=2048)
    ones = (by_byte.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, bits``: the fingerprint of every whole text, as a signed long."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = np.array([fingerprint(x.as_py() or "", shingle_words) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return source.mapInArrow(digest, f"doc_id {id_type}, bits long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of each ``a`` and ``b``; a group's label is its first member."""
    while True:
        of_a, of_b = labels[a], labels[b]
        apart = of_a != of_b
        if not apart.any():
            return
        a, b, of_a, of_b = a[apart], b[apart], of_a[apart], of_b[apart]
        np.minimum.at(labels, np.maximum(of_a, of_b), np.minimum(of_a, of_b))
        while (labels != (up := labels[labels])).any():
            labels[:] = up


def linked_groups(codes: np.ndarray, routes: np.ndarray, max_distance: int) -> np.ndarray:
    """For codes sorted by route and Gray rank, the index of the first code of each one's group.

    Codes of one route are grouped when a chain of codes, each within
    ``max_distance`` bits of the next, connects them.
    """
    labels = np.arange(len(codes))
    levels = [(codes, np.full(len(codes), ~np.uint64(0)), routes, routes)]
    while len(levels[-1][0]) > FAN_OUT:
        pattern, mask, low, high = levels[-1]
        at = np.arange(0, len(pattern), FAN_OUT)
        ones, zeros = np.bitwise_and.reduceat(pattern & mask, at), np.bitwise_and.reduceat(~pattern & mask, at)
        levels.append((ones, ones | zeros, low[at], high[np.minimum(at + FAN_OUT, len(pattern)) - 1]))
    top = np.arange(len(levels[-1][0]))
    a, b = (x.ravel() for x in np.meshgrid(top, top, indexing="ij"))
    waiting = [(len(levels) - 1, a[a <= b], b[a <= b])]
    while waiting:
        level, a, b = waiting.pop()
        pattern, mask, low, high = levels[level]
        near = (high[a] >= low[b]) & (np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b]) <= max_distance)
        a, b = a[near], b[near]
        if level == 0:
            merge_labels(labels, a, b)
            continue
        child, below = np.arange(FAN_OUT), len(levels[level - 1][0])
        step = max(1, PAIRS_AT_ONCE // FAN_OUT**2)
        for i in range(0, len(a), step):
            x = np.broadcast_to((a[i : i + step, None] * FAN_OUT + child)[:, :, None], (len(a[i : i + step]), FAN_OUT, FAN_OUT)).ravel()
            y = np.broadcast_to((b[i : i + step, None] * FAN_OUT + child)[:, None, :], (len(b[i : i + step]), FAN_OUT, FAN_OUT)).ravel()
            real = (x <= y) & (y < below)
            waiting.append((level - 1, x[real], y[real]))
    return labels


def finer_masks(mask: int, blocks: int) -> list[int]:
    """The mask with one more block of bits each time, the bits outside it being cut into ``blocks`` blocks."""
    free = [k for k in range(BITS) if not mask >> k & 1]
    edges = [len(free) * k // blocks for k in range(blocks + 1)]
    return [mask | sum(1 << k for k in free[a:b]) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (mask >> (BITS - 1) << BITS)


def routes(distinct: DataFrame, max_distance: int, crowded: int) -> DataFrame:
    """``bits, mask, value``: fingerprints within ``max_distance`` share a mask and the value of their bits under it.

    Where over ``crowded`` fingerprints share both, they differ only in the bits outside the
    mask. These are cut into blocks again, one of which two near fingerprints must share too.
    """
    done, waiting = [], distinct.select("bits", F.lit(0).cast("long").alias("mask"))
    masks = [0]
    while True:
        finer = [(_signed(m), _signed(f)) for m in masks for f in finer_masks(m, max_distance + 1)]
        children = F.create_map(*[F.lit(x) for m in masks for x in (_signed(m), [f for old, f in finer if old == _signed(m)])])
        routed = waiting.select("bits", F.explode(F.element_at(children, F.col("mask")).cast("array<long>")).alias("mask"))
        routed = routed.withColumn("value", F.col("bits").bitwiseAND(F.col("mask")))
        # With so few bits left, all that share a value are near each other, and they are few.
        splits = BITS - F.bit_count("mask") > max_distance
        full = staged(routed.groupBy("mask", "value").agg(F.count("*").alias("n")).where((F.col("n") > crowded) & splits).select("mask", "value"), "crowded-fingerprints")
        masks = [r["mask"] % (1 << BITS) for r in full.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, [*done, routed])
        done.append(routed.join(full, ["mask", "value"], "left_anti"))
        waiting = staged(routed.join(full, ["mask", "value"], "left_semi").select("bits", "mask"), "crowded-routes")


def fingerprint_links(distinct: DataFrame, max_distance: int = 2, crowded: int = 20_000) -> DataFrame:
    """Links ``a, b`` between the distinct fingerprints in column ``bits``, enough to connect each group.

    No task searches more than about ``crowded`` fingerprints that share a route.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in batches if b.num_rows]
        if not got:
            return
        table = pa.Table.from_batches(got)
        codes, mask, value = (table[c].to_numpy().view(np.uint64) for c in ("bits", "mask", "value"))
        order = np.lexsort([gray_rank(codes), value, mask])
        codes, mask, value = codes[order], mask[order], value[order]
        route = np.cumsum(np.concatenate([[0], (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])]))
        labels = linked_groups(codes, route, max_distance)
        other = np.flatnonzero(labels != np.arange(len(labels)))
        yield pa.RecordBatch.from_arrays([pa.array(codes[other].view(np.int64)), pa.array(codes[labels[other]].view(np.int64))], ["a", "b"])

    return routes(distinct, max_distance, crowded).repartition("mask", "value").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest
    ``doc_id`` that can be reached over fingerprints at most ``max_distance``
    bits apart, the document's own included. Null texts count as empty; all texts
    without words share the fingerprint 0. Repeated rows each get their row. A row
    without ``doc_id`` is linked like the others, but gives a component its name
    only (as null) where no row has one.
    """
    marked = staged(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    firsts = staged(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = smallest_reachable(fingerprint_links(firsts.select("bits"), max_distance))
    named = firsts.join(roots, firsts["bits"] == roots["node"], "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    components = named.join(names, "root").select("bits", "component_id")
    return marked.join(components, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
