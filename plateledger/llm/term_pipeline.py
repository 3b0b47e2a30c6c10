"""Ranked lexical search, evaluated term by term in a pipeline.

Every term has an owner; rare terms, which weigh most, belong to the first owner. The
items to search for travel in bundles from owner to owner, and with them the scores
that the documents have gathered so far. Each owner adds what its own terms are worth.
On the way on, a bundle leaves behind the documents that can no longer come among the
first, whatever the terms still ahead would add.

Documents are cut into blocks, and a bundle is at work on all blocks at once. Weights
and scores are whole numbers, so the result does not depend on the order of the work.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateledger.llm.tables import portions
from plateledger.session import staged

#: Of UTF-8 text: ASCII letters and digits and all bytes of other characters are parts of terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: No term can add more than this times its weight to a document's score.
MOST = 1_000_000


def terms(text: str) -> list[bytes]:
    """The terms of a text, A-Z as a-z."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class Bundle:
    """Items with their terms: ``words`` has each term's number, ``items`` each item's distinct terms."""

    words: dict[bytes, int]
    item_ids: pa.Array
    items: list[np.ndarray]


def read_bundles(items: DataFrame, id_col: str, text_col: str, terms_at_once: int) -> Iterator[Bundle]:
    """The items in bundles of about ``terms_at_once`` terms, so that each fits into every task."""
    source = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    id_type = source.schema["item_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = [sorted(set(terms(x))) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(pa.binary()))], ["item_id", "terms"])

    cut_items = source.mapInArrow(cut, f"item_id {id_type}, terms array<binary>").where("size(terms) > 0")
    numbered = staged(cut_items.withColumn("row", F.monotonically_increasing_id()), "search-items")
    bundles = -(-(numbered.agg(F.sum(F.size("terms"))).first()[0] or 0) // terms_at_once)
    for k in range(bundles):
        table = numbered.where(F.pmod(F.xxhash64("row"), F.lit(bundles)) == k).orderBy("row").toArrow()
        found = table["terms"].to_pylist()
        words = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(found)))}
        yield Bundle(words, table["item_id"].combine_chunks(), [np.array([words[w] for w in x]) for x in found])


def count_terms(docs: DataFrame, words: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with a term: its length, and how often it holds which of ``words``."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    id_type = source.schema["doc_id"].dataType.simpleString()
    known = source.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known.value
        for batch in portions(batches):
            lengths, found, counts = [], [], []
            for text in batch.column("text"):
                held = Counter(terms(text.as_py()))
                wanted = held.keys() & words.keys()
                lengths.append(held.total())
                found.append([words[w] for w in wanted])
                counts.append([held[w] for w in wanted])
            whole = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, whole), pa.array(counts, whole)], ["doc_id", "n", "terms", "counts"])

    return source.mapInArrow(count, f"doc_id {id_type}, n long, terms array<int>, counts array<int>").where("n > 0")


def term_weights(counted: DataFrame, n_words: int, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Each term's weight, and the number of documents that hold it."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_words, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_words)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    rows = counted.select("terms").mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    held_by = np.zeros(n_words, np.int64)
    held_by[rows["term"]] = rows["n"]
    return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held_by + 1))).astype(np.int64), held_by


def owners_of(weights: np.ndarray, held_by: np.ndarray, owners: int) -> np.ndarray:
    """The owner of each term: the heaviest terms go to the first, and all owners get about as many entries."""
    order = np.argsort(-weights, kind="stable")
    passed = np.cumsum(held_by[order]) - held_by[order]
    owner = np.empty(len(weights), np.int64)
    owner[order] = passed * owners // max(1, held_by.sum())
    return owner


@dataclass(frozen=True)
class Route:
    """What all owners know: each term's weight and owner, the items, and how documents are cut."""

    weights: np.ndarray
    owner: np.ndarray
    owners: int
    bundle: Bundle
    group_items: int
    block_docs: int
    k: int

    def ahead(self, item: np.ndarray, owner: int) -> int:
        """The most that the owners after this one can still add for an item."""
        return MOST * int(self.weights[item[self.owner[item] > owner]].sum())


def index_blocks(counted: DataFrame, route, n_docs: int, n_terms: int, block_entries: int = 1 << 21) -> DataFrame:
    """The index: per block of documents and owner one row with the owner's entries, sorted by term.

    ``gains`` is what a term with weight 1 adds to the document at ``places``. The last
    owner also has the documents' ids.
    """
    id_type = counted.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, entries = TaskContext.get().partitionId() << 32, [], 0
        for batch in portions(batches, min(256, route.value.block_docs)):
            more = len(batch.column("terms").flatten())
            if waiting and (sum(b.num_rows for b in waiting) + batch.num_rows > route.value.block_docs or entries + more > block_entries):
                yield from block(number, waiting)
                number, waiting, entries = number + 1, [], 0
            waiting.append(batch)
            entries += more
        if waiting:
            yield from block(number, waiting)

    def block(number: int, batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        found, n = table["terms"].combine_chunks(), table["n"].to_numpy()
        term, count = found.flatten().to_numpy(), table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        place = np.repeat(np.arange(len(n)), found.value_lengths().to_numpy())
        length = 10 + 90 * n * n_docs // n_terms
        gain = 1_000_000_000 * count // (1000 * count + 8 * length[place])
        owner, ids = route.value.owner[term], table["doc_id"].combine_chunks()
        for k in range(route.value.owners):
            own = np.flatnonzero(owner == k)
            own = own[np.argsort(term[own], kind="stable")]
            lists = [pa.array([x[own].astype(np.int32)], pa.list_(pa.int32())) for x in (term, place, gain)]
            docs = pa.ListArray.from_arrays([0, len(ids)], ids) if k == route.value.owners - 1 else pa.nulls(1, pa.list_(ids.type))
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([k], pa.int32()), *lists, docs], ["block", "owner", "terms", "places", "gains", "doc_ids"])

    return counted.mapInArrow(index, f"block long, owner int, terms array<int>, places array<int>, gains array<int>, doc_ids array<{id_type}>")


#: A group of items at a block of documents: the items, how many documents each has, and these with their scores.
TRAVELLING = "item_group int, block long, items array<int>, sizes array<int>, places array<int>, scores array<long>"


def _at_owner(route, k: int, last_schema: pa.Schema | None) -> Callable:
    """What owner ``k`` does with the bundles that reach it; the last one, which has a schema, names the documents."""

    def scores(group: int, travelling: pa.Table, owned: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Item, documents and their scores, without those that cannot come among the first."""
        way = route.value
        carried = {}
        if len(travelling):
            places, gathered = (travelling[c].combine_chunks().flatten().to_numpy() for c in ("places", "scores"))
            ends = np.cumsum(travelling["sizes"].combine_chunks().flatten().to_numpy())
            carried = {i: slice(b - n, b) for i, n, b in zip(travelling["items"][0].as_py(), travelling["sizes"][0].as_py(), ends)}
        term, place, gain = (owned[c].combine_chunks().flatten().to_numpy() for c in ("terms", "places", "gains"))
        for i in range(group * way.group_items, min((group + 1) * way.group_items, len(way.bundle.items))):
            item = way.bundle.items[i]
            total = np.zeros(way.block_docs, np.int64)
            if i in carried:
                total[places[carried[i]]] = gathered[carried[i]]
            here = item[way.owner[item] == k]
            for t, a, b in zip(here, np.searchsorted(term, here), np.searchsorted(term, here, side="right")):
                total[place[a:b]] += way.weights[t] * gain[a:b]
            found = np.flatnonzero(total)
            if len(found) > way.k:
                enough = np.partition(total[found], -way.k)[-way.k]
                found = found[total[found] + way.ahead(item, k) >= enough]
            if len(found):
                yield i, found, total[found]

    def pass_on(key: tuple, travelling: pa.Table, owned: pa.Table) -> pa.Table:
        group, block = (x.as_py() for x in key)
        rows = list(scores(group, travelling, owned))
        items, sizes = [i for i, _, _ in rows], [len(x) for _, x, _ in rows]
        lists = [np.concatenate([np.zeros(0, np.int64), *(r[c] for r in rows)]) for c in (1, 2)]
        return pa.table([[group], [block], [items], [sizes], [lists[0].astype(np.int32)], [lists[1]]], schema=pa.schema([("item_group", pa.int32()), ("block", pa.int64()), *((c, pa.list_(pa.int32())) for c in ("items", "sizes", "places")), ("scores", pa.list_(pa.int64()))]))

    def name(key: tuple, travelling: pa.Table, owned: pa.Table) -> pa.Table:
        ids, firsts = owned["doc_ids"].combine_chunks().flatten(), []
        for i, found, total in scores(key[0].as_py(), travelling, owned):
            n = len(found)
            item = [pa.array([i] * n, pa.int32()), route.value.bundle.item_ids.take(pa.array([i] * n))]
            rows = pa.table([*item, ids.take(pa.array(found)), pa.array(total)], schema=last_schema)
            firsts.append(rows.sort_by([("score", "descending"), ("doc_id", "ascending")]).slice(0, route.value.k))
        return pa.concat_tables(firsts) if firsts else last_schema.empty_table()

    return name if last_schema else pass_on


def search(
    docs: DataFrame, items: DataFrame, k: int = 10, owners: int = 4, group_items: int = 256, block_docs: int = 4096, terms_at_once: int = 1 << 20,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that fit each item best: ``item_id, rank, doc_id, score``.

    A document scores for each distinct term of the item that it holds: more for rare
    terms, for repeated ones, and in short documents. Equal scores go to the smaller
    ``doc_id``; a missing one comes last. Null texts and texts without a term are neither
    found nor counted, and such items have no rows. Repeated documents are ranked each for
    itself, and repeated items are answered each for itself.

    ``terms_at_once`` bounds what is sent to all tasks; items with more terms in total take
    more than one pass over the documents. The index is shuffled once per ``group_items`` items.
    """
    spark = docs.sparkSession
    types = {"item_id": items.schema[item_id_col].dataType.simpleString(), "doc_id": docs.schema[id_col].dataType.simpleString()}
    answers = []
    for bundle in read_bundles(items, item_id_col, item_text_col, terms_at_once):
        counted = staged(count_terms(docs, bundle.words, id_col, text_col), "term-counts")
        n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        weights, held_by = term_weights(counted, len(bundle.words), n_docs)
        route = spark.sparkContext.broadcast(Route(weights, owners_of(weights, held_by, owners), owners, bundle, group_items, block_docs, k))
        groups = F.sequence(F.lit(0), F.lit((len(bundle.items) - 1) // group_items))
        index = staged(index_blocks(counted, route, n_docs, n_terms), "term-index").withColumn("item_group", F.explode(groups))
        last_schema = pa.schema([("item", pa.int32()), ("item_id", bundle.item_ids.type), ("doc_id", counted.select("doc_id").limit(0).toArrow().schema.field("doc_id").type), ("score", pa.int64())])
        found = spark.createDataFrame([], TRAVELLING)
        for owner in range(owners):
            last = owner == owners - 1
            there = index.where(F.col("owner") == owner).groupBy("item_group", "block")
            schema = f"item int, item_id {types['item_id']}, doc_id {types['doc_id']}, score long" if last else TRAVELLING
            found = found.groupBy("item_group", "block").cogroup(there).applyInArrow(_at_owner(route, owner, last_schema if last else None), schema)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        answers.append(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
    if not answers:
        return spark.createDataFrame([], f"item_id {types['item_id']}, rank int, doc_id {types['doc_id']}, score long")
    return reduce(DataFrame.unionByName, answers)
