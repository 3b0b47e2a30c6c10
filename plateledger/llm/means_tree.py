"""Approximate nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample and then takes in every vector. A query walks it
best bin first: a priority queue holds the branches seen so far, and the one whose
centre is nearest comes next. How many leaves a query has to visit is found out
beforehand: some queries are answered by comparing them with every vector, and the
visits widen until the leaves hold enough of what was found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateledger.session import staged

#: Queries that are compared with one block of vectors at a time.
QUERIES_AT_ONCE = 512


def k_means(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Number of the cluster of every vector; empty clusters get no number."""
    centres = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(rounds):
        _, own = np.unique(nearest_centre(vectors, centres), return_inverse=True)
        sums = np.zeros((own.max() + 1, vectors.shape[1]))
        np.add.at(sums, own, vectors)
        centres = sums / np.bincount(own)[:, None]
    return own


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the centre with the smallest distance to each vector."""
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


@dataclass(frozen=True)
class MeansTree:
    """The centre of each node, its children, and its number among the leaves (-1 for a branch)."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, fan_out: int = 16, leaf_rows: int = 32) -> MeansTree:
        """Splits the sample into ``fan_out`` clusters, and these again, until at most ``leaf_rows`` are left."""
        rng = np.random.default_rng(1)
        centres, children = [sample.mean(axis=0)], [np.zeros(0, np.int64)]
        waiting = [(0, sample)]
        while waiting:
            node, rows = waiting.pop()
            if len(rows) <= leaf_rows:
                continue
            own = k_means(rows, fan_out, rng)
            if own.max() == 0:  # All rows are alike.
                continue
            children[node] = len(centres) + np.arange(own.max() + 1)
            for k, child in enumerate(children[node]):
                centres.append(rows[own == k].mean(axis=0))
                children.append(np.zeros(0, np.int64))
                waiting.append((child, rows[own == k]))
        ends = np.array([not len(c) for c in children])
        return MeansTree(np.array(centres), children, np.where(ends, np.cumsum(ends) - 1, -1))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        at = np.zeros(len(vectors), np.int64)
        while (self.leaf[at] < 0).any():
            for node in np.unique(at[self.leaf[at] < 0]):
                here = np.flatnonzero(at == node)
                at[here] = self.children[node][nearest_centre(vectors[here], self.centres[self.children[node]])]
        return self.leaf[at]

    def visits(self, queries: np.ndarray, most: int) -> list[list[int]]:
        """The first ``most`` leaves that each query reaches, best bin first."""
        found = []
        for nearness in queries @ self.centres.T:
            queue, leaves = [(-nearness[0], 0)], []
            while queue and len(leaves) < most:
                _, node = heapq.heappop(queue)
                if self.leaf[node] >= 0:
                    leaves.append(int(self.leaf[node]))
                for child in self.children[node]:
                    heapq.heappush(queue, (-nearness[child], child))
            found.append(leaves)
        return found


def visits_needed(tree: MeansTree, queries: np.ndarray, holding: list[np.ndarray], recall: float) -> int:
    """How many leaves to visit so that they hold a share of ``recall`` of the true neighbours.

    ``holding`` has the leaves of each query's true neighbours.
    """
    orders = tree.visits(queries, tree.leaf.max() + 1)
    places = []
    for order, leaves in zip(orders, holding):
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        places.append(place[leaves])
    at = np.sort(np.concatenate(places))
    return int(at[int(np.ceil(recall * len(at))) - 1]) + 1 if len(at) else 1


def _vectors(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, open_to: np.ndarray | None, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest inner products of each query: its row, the vector's row and the product.

    A vector with the query's own id is none of its neighbours. ``open_to`` tells which
    vectors a query may see. Equal products go to the smaller id.
    """
    rough = queries @ vectors.T
    allowed = query_ids[:, None] != ids
    if open_to is not None:
        allowed &= open_to
    rough[~allowed] = -np.inf
    last = -np.partition(-rough, k - 1, axis=1)[:, k - 1 : k] if rough.shape[1] > k else np.full((len(rough), 1), -np.inf)
    # A matrix product may round equal vectors differently, so all near the last place are measured again.
    slack = 1e-9 * np.sqrt((queries**2).sum(axis=1, keepdims=True) * (vectors**2).sum(axis=1).max(initial=0))
    row, at = np.nonzero((rough >= last - slack) & allowed)
    exact = np.zeros(len(row))
    for of_query, of_vector in zip(queries.T, vectors.T):
        exact += of_query[row] * of_vector[at]
    order = np.lexsort([ids[at], -exact, row])
    row, at, exact = row[order], at[order], exact[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], at[first], exact[first]


def _usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the rows that have an id and a finite vector other than zero."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _top(rows: DataFrame, by: str, k: int) -> DataFrame:
    order = Window.partitionBy(by).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _true_neighbours(index: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """The leaves that hold the nearest of all vectors to a few queries."""
    held = index.sparkSession.sparkContext.broadcast((ids, queries))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = held.value
        for batch in batches:
            row, at, score = best(queries, ids, _vectors(batch.column("vector")), batch.column("id").to_numpy(), None, k)
            yield pa.RecordBatch.from_arrays([pa.array(row), *(batch.column(c).take(pa.array(at)) for c in ("id", "leaf")), pa.array(score)], ["query", "vec_id", "leaf", "score"])

    rows = _top(index.mapInArrow(compare, "query long, vec_id long, leaf int, score double"), "query", k).select("query", "leaf").toPandas()
    return [rows["leaf"][rows["query"] == i].to_numpy() for i in range(len(queries))]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, sample_rows: int = 16_384, leaf_rows: int = 128,
    calibration_queries: int = 256, part_rows: int = 16_384, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the largest inner product to each query: ``query_id, rank, vec_id, score``.

    The tree is fitted on about ``sample_rows`` vectors and its leaves are calibrated with
    about ``calibration_queries`` queries, so that they hold a share of ``recall`` of the
    true neighbours; every vector is in the index. Equal scores go to the smaller id. A
    vector is never its own neighbour, nor is another row with its id. Rows without an id,
    and vectors that are null, zero, not finite or of another length than most, take no part.
    Repeated rows are vectors, and queries, of their own.

    Vectors are dealt in the order of their leaves to parts of about ``part_rows``, so
    that a crowded leaf spreads over several. A part's vectors are held while its queries
    stream past them.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors, id_col, vector_col)
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, n = lengths
    usable = usable.where(F.size("vector") == length)
    asked = _usable(queries, id_col, vector_col).where(F.size("vector") == length)

    def some(rows: DataFrame, of: int, most: int) -> pa.Table:
        return rows.sample(min(1.0, most / max(1, of)), seed=3).limit(2 * most).toArrow()

    sample = some(usable, n, sample_rows)
    sample = sample if len(sample) else usable.limit(1).toArrow()
    tree = MeansTree.fit(_vectors(sample["vector"].combine_chunks()), leaf_rows=leaf_rows)
    held_tree = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = held_tree.value.leaves_of(_vectors(batch.column("vector"))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], ["id", "vector", "leaf"])

    kind = usable.schema["vector"].dataType.simpleString()
    placed = usable.mapInArrow(place, f"id long, vector {kind}, leaf int").withColumn("row", F.monotonically_increasing_id())
    index = staged(placed, "vector-index")

    trial = some(asked, asked.count(), calibration_queries)
    trial_vectors = _vectors(trial["vector"].combine_chunks()) if len(trial) else np.zeros((0, length))
    most = visits_needed(tree, trial_vectors, _true_neighbours(index, trial["id"].to_numpy(), trial_vectors, k), recall) if len(trial) else len(tree.leaf)

    sizes = np.zeros(tree.leaf.max() + 1, np.int64)
    for leaf, size in index.groupBy("leaf").count().collect():
        sizes[leaf] = size
    before = np.cumsum(sizes) - sizes
    parts = max(16, n // part_rows)
    found = _dealt(index, sizes, before, parts, n).unionByName(_sent(asked, held_tree, most, sizes, before, parts, n))
    found = found.repartition("part").sortWithinPartitions("part", "is_query", "leaf").mapInArrow(_search(k), "query long, query_id long, vec_id long, score double")
    return _top(found, "query", k).select("query_id", "rank", "vec_id", "score")


def _dealt(index: DataFrame, sizes: np.ndarray, before: np.ndarray, parts: int, n: int) -> DataFrame:
    """The vectors with their part. Those of a leaf lie side by side, in no order."""
    leaves = index.sparkSession.createDataFrame([(i, int(a), int(b)) for i, (a, b) in enumerate(zip(before, sizes))], "leaf int, before long, size long")
    place = F.col("before") + F.pmod(F.xxhash64("row"), F.greatest("size", F.lit(1)))
    # One row per leaf of the tree, whose size the sample bounds.
    return index.join(F.broadcast(leaves), "leaf").select(_part(place, parts, n).alias("part"), F.lit(False).alias("is_query"), "row", "id", "vector", "leaf", F.lit(None).cast("array<int>").alias("leaves"))


def _part(place: Column, parts: int, n: int) -> Column:
    return F.floor(place / (n / parts)).cast("int")


def _sent(asked: DataFrame, tree, most: int, sizes: np.ndarray, before: np.ndarray, parts: int, n: int) -> DataFrame:
    """Each query once for every part that holds some of its leaves, with those leaves."""
    first, last = (before / (n / parts)).astype(int), ((before + sizes - 1) / (n / parts)).astype(int)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERIES_AT_ONCE):
                some = batch.slice(at, QUERIES_AT_ONCE)
                origin, part, leaves = [], [], []
                for i, order in enumerate(tree.value.visits(_vectors(some.column("vector")), most)):
                    wanted: dict[int, list[int]] = {}
                    for leaf in order:
                        for p in range(first[leaf], last[leaf] + 1):
                            wanted.setdefault(p, []).append(leaf)
                    origin += [i] * len(wanted)
                    part += wanted
                    leaves += wanted.values()
                rows = [some.column(c).take(pa.array(origin, pa.int64())) for c in ("row", "id", "vector")]
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *rows, pa.array(leaves, pa.list_(pa.int32()))], ["part", "row", "id", "vector", "leaves"])

    numbered = staged(asked.withColumn("row", F.monotonically_increasing_id()), "vector-queries")
    kind = asked.schema["vector"].dataType.simpleString()
    sent = numbered.select("row", "id", "vector").mapInArrow(send, f"part int, row long, id long, vector {kind}, leaves array<int>")
    return sent.withColumn("is_query", F.lit(True)).withColumn("leaf", F.lit(None).cast("int"))


def _search(k: int):
    """Compares each part's queries with its vectors, which come first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, pieces, block = None, [], None
        for batch in batches:
            runs = np.stack([batch.column("part").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)])
            edges = [0, *(np.flatnonzero((runs[:, 1:] != runs[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                run = batch.slice(a, b - a)
                if runs[0, a] != part:
                    part, pieces, block = runs[0, a], [], None
                if not runs[1, a]:
                    pieces.append((_vectors(run.column("vector")), run.column("id").to_numpy(), run.column("leaf").to_numpy()))
                    continue
                if block is None and pieces:
                    block = [np.concatenate(x) for x in zip(*pieces)]
                if block is None:
                    continue
                vectors, ids, leaf = block
                for at in range(0, b - a, QUERIES_AT_ONCE):
                    some = run.slice(at, QUERIES_AT_ONCE)
                    visited = some.column("leaves")
                    low = leaf[0]
                    sees = np.zeros((len(some), leaf[-1] - low + 1), bool)
                    wanted = visited.flatten().to_numpy()
                    sees[np.repeat(np.arange(len(some)), visited.value_lengths().to_numpy()), np.clip(wanted - low, 0, leaf[-1] - low)] = True
                    row, found, score = best(_vectors(some.column("vector")), some.column("id").to_numpy(), vectors, ids, sees[:, leaf - low], k)
                    columns = [some.column(c).take(pa.array(row)) for c in ("row", "id")]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(ids[found]), pa.array(score)], ["query", "query_id", "vec_id", "score"])

    return search
