"""The prefix trie of all conversations, built as a burst trie.

Conversations that begin alike wait together in a container, each as the turns that
follow what they share. A container that grows too large bursts: the turns that all in
it share become heads of the trie, and the conversations move on to new containers by
their next turn. The containers that are left each fit into a task. There they are
sorted and swept once, which yields their nodes; heads add up what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateledger.session import staged

#: Bytes that stand for one turn in a path.
TURN = 16
NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, path_id binary"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, turn_col: str = "turn") -> DataFrame:
    """``conv_id, path, words``: a digest of 16 bytes for each turn in order, and the turns' numbers of words.

    ``conversations`` may name conversations without any turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("int")
    turn = F.struct(F.col(turn_col).alias("turn"), digest.alias("digest"), words.alias("words"))
    # Only digests meet in one task, not the texts.
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).alias("t")))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return gathered.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.words").alias("words"))


def _turn_at(path: Column, depth: Column) -> Column:
    return F.substring(path, depth * TURN + 1, F.lit(TURN))


def _head(box: Column, depth: Column) -> Column:
    return F.concat_ws(":", F.hex(box), depth)


def burst(paths: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame | None]:
    """The containers' contents, and the heads above them.

    ``paths`` has ``path, words, n_convs, conv_id``, every path once. A container ``box``
    lies at ``depth``; ``above`` lists the heads over it, from the root on.
    """
    open_boxes = paths.withColumns({"box": F.unhex(F.lit("")), "depth": F.lit(0), "above": F.array().cast("array<string>")})
    closed, heads = [], []
    while True:
        # The smallest and the largest path of a container share what all in it share.
        size = open_boxes.groupBy("box").agg(F.count("*").alias("size"), F.min("path").alias("low"), F.max("path").alias("high"), F.sum("n_convs").alias("total"), F.min("conv_id").alias("first"))
        large = staged(size.where(F.col("size") > capacity), "large-containers")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, [*closed, open_boxes]), reduce(DataFrame.unionByName, heads) if heads else None
        closed.append(open_boxes.join(large.select("box"), "box", "left_anti"))
        shorter = F.least(F.length("low"), F.length("high")) / TURN
        same = F.transform(F.sequence(F.lit(0), shorter.cast("int")), lambda i: (i < shorter) & (_turn_at(F.col("low"), i) == _turn_at(F.col("high"), i)))
        shared = large.select("box", "low", "total", "first", (F.array_position(same, F.lit(False)) - 1).cast("int").alias("shared"))
        inside = open_boxes.join(shared, "box").withColumn("run", F.transform(F.sequence("depth", "shared"), lambda d: _head(F.col("box"), d)))

        # Every head once: from the container's smallest path, which has all shared turns.
        first_rows = inside.where("path = low").select("*", F.explode(F.sequence("depth", "shared")).alias("at"))
        above = F.concat("above", F.slice("run", F.lit(1), F.col("at") - F.col("depth")))
        heads.append(staged(first_rows.select(
            _head(F.col("box"), F.col("at")).alias("head"), above.alias("above"), F.col("at").alias("depth"), F.col("first").alias("conv_id"), F.col("total").alias("n_convs"),
            F.when(F.col("at") > 0, F.get("words", F.col("at") - 1)).otherwise(0).alias("words"),
            F.when(F.length("path") == F.col("at") * TURN, F.unhex(F.md5("path"))).alias("path_id"),
        ), "trie-heads"))
        moved = inside.where(F.length("path") > F.col("shared") * TURN).select(
            "path", "words", "n_convs", "conv_id", F.unhex(F.md5(F.concat("box", _turn_at(F.col("path"), F.col("shared"))))).alias("box"),
            (F.col("shared") + 1).alias("depth"), F.concat("above", "run").alias("above"),
        )
        open_boxes = staged(moved, "burst-containers")


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted containers: the columns of ``NODE``, and ``above`` for each container's top node.

    Only the nodes on the way to the current path, and finished ones whose parent is not, are held.
    """
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "path_id", "above"]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.binary(), pa.list_(pa.string())]
    done: list[tuple] = []
    way: list[dict] = []
    box, above, before = None, None, b""

    def close() -> None:
        node = way.pop()
        node["leaves"] += not node["children"]
        node["saved"] += (node["n"] - 1) * node["words"]
        done.extend((*head, node["first"], *rest, None) for head, rest in node["below"])
        finished = (node["first"], node["depth"]), (node["n"], node["children"], node["leaves"], node["saved"], node["path_id"])
        if not way:
            done.append((*finished[0], None, *finished[1], above))
            return
        parent = way[-1]
        parent["below"].append(finished)
        parent["children"] += 1
        parent["first"] = min(parent["first"], node["first"])
        for count in ("n", "leaves", "saved"):
            parent[count] += node[count]

    def rows() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
        done.clear()
        return out

    for batch in batches:
        for path, words, n, first, next_box, top, next_above in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "n_convs", "conv_id", "box", "depth", "above"))):
            depth, shared = len(path) // TURN, top
            if next_box != box:
                while way:
                    close()
                box, above, shared = next_box, next_above, top - 1
            else:
                most = min(len(path), len(before)) // TURN
                while shared < most and path[shared * TURN : (shared + 1) * TURN] == before[shared * TURN : (shared + 1) * TURN]:
                    shared += 1
                while way[-1]["depth"] > shared:
                    close()
            for d in range(shared + 1, depth + 1):
                way.append({"depth": d, "first": first, "n": 0, "words": words[d - 1] if d else 0, "children": 0, "leaves": 0, "saved": 0, "path_id": None, "below": []})
            way[-1]["n"] += n
            way[-1]["path_id"] = hashlib.md5(path).digest()
            before = path
            if len(done) >= 10_000:
                yield rows()
    while way:
        close()
    if done:
        yield rows()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, capacity: int = 4096) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and for each conversation the node where it ends.

    ``turns`` has ``conv_id, turn, role, text``. Turns follow each other by ``turn``, a null
    one first, equal ones in a fixed order; null roles and texts are empty. Rows without
    ``conv_id`` are left out. ``conversations`` may add ids without turns.

    A node stands for each distinct beginning of a conversation, the empty one included:
    ``depth``, its number of turns; ``conv_id``, the smallest of the ``n_convs``
    conversations that begin so; ``parent_conv_id``; ``n_children``; ``n_leaves``, the
    childless nodes from here down; and ``saved_tokens``, the words that need not be read
    again from here down if each node is read once. ``path_id`` is null where no conversation ends.
    The second table, ``path_id, conv_id``, has every conversation. No conversations give no nodes.

    A container holds at most ``capacity`` distinct conversations.
    """
    whole = staged(conversation_paths(turns, conversations), "conversation-paths")
    distinct = whole.groupBy("path").agg(F.any_value("words").alias("words"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    contents, heads = burst(staged(distinct, "distinct-conversations"), capacity)
    swept = contents.repartition("box").sortWithinPartitions("box", "path").mapInArrow(sweep, f"{NODE}, above array<string>")
    ends = whole.select(F.unhex(F.md5("path")).alias("path_id"), "conv_id")
    if heads is None:
        return swept.drop("above"), ends

    nodes = staged(swept, "trie-nodes")
    heads = staged(heads, "trie-heads")
    own = heads.select(F.concat("above", F.array("head")).alias("over"), F.element_at(F.concat(F.array(F.lit(None).cast("string")), "above"), -1).alias("parent"), F.lit(0).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    tops = nodes.where("above IS NOT NULL").select(F.col("above").alias("over"), F.element_at("above", -1).alias("parent"), "n_leaves", "saved_tokens")
    below = own.unionByName(tops).select("parent", "n_leaves", "saved_tokens", F.explode("over").alias("head"))
    sums = below.groupBy("head").agg(F.count_if(F.col("parent") == F.col("head")).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    parents = heads.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    upper = heads.withColumn("parent", F.element_at(F.concat(F.array(F.lit(None).cast("string")), "above"), -1)).join(sums, "head").join(parents, "parent", "left")
    named = nodes.where("above IS NOT NULL").withColumn("parent", F.element_at("above", -1)).drop("parent_conv_id").join(parents, "parent")
    columns = [c.split()[0] for c in NODE.split(", ")]
    return reduce(DataFrame.unionByName, [nodes.where("above IS NULL").select(columns), named.select(columns), upper.select(columns)]), ends


def digests_of_lists(members: DataFrame, key: str, value: str) -> DataFrame:
    """SHA-256 of each key's values, ascending and joined by commas: ``key, sha256``.

    A key may have any number of values. They are joined in stretches first, over many tasks;
    then the stretches of a key pass through one digest, one after another.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = (batch.column(c).to_pylist() for c in ("key", "value"))
            edges = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
            texts = [",".join(map(str, values[a:b])) for a, b in zip(edges, [*edges[1:], len(keys)])]
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(edges, pa.int64())) for c in ("key", "value")] + [pa.array(texts)], ["key", "value", "text"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            ready = []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                if state is not None and key == last:
                    state.update(b",")
                else:
                    if state is not None:
                        ready.append((last, state.hexdigest()))
                    last, state = key, hashlib.sha256()
                state.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in ready], t) for i, t in enumerate((batch.schema.field("key").type, pa.string()))], ["key", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], batch.schema.field("key").type), pa.array([state.hexdigest()])], ["key", "sha256"])

    pairs = members.select(F.col(key).alias("key"), F.col(value).cast("long").alias("value"))
    kind = pairs.schema["key"].dataType.simpleString()
    stretches = pairs.repartitionByRange("key", "value").sortWithinPartitions("key", "value").mapInArrow(join, f"key {kind}, value long, text string")
    whole = stretches.repartition("key").sortWithinPartitions("key", "value").mapInArrow(digest, f"key {kind}, sha256 string")
    return whole.withColumnRenamed("key", key)
