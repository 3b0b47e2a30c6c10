"""Vector search, lexical search and the conversation trie against plain Python, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from plateledger.llm import conversation_trie, means_tree, queries, term_pipeline

VECTORS = "vec_id long, embedding array<float>, score string, rank int"


def clustered(n, seed=0, dims=12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, dims))
    return (centres[rng.integers(0, 20, n)] + rng.normal(scale=0.4, size=(n, dims))).astype(np.float32)


def vector_table(spark, rows):
    return spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], "x", 1) for i, v in rows], VECTORS).repartition(5)


def test_nearest_vectors_reach_the_recall(spark):
    points = clustered(3000)
    table = vector_table(spark, enumerate(points))
    got = defaultdict(list)
    for r in means_tree.nearest(table, table.where("vec_id % 10 = 0"), k=15, leaf_rows=40, part_rows=200).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    exact = points.astype(float)
    hits = 0
    for q in range(0, 3000, 10):
        products = exact @ exact[q]
        products[q] = -np.inf
        hits += len({i for i, _ in got[q]} & set(np.argsort(-products)[:15]))
        assert len(got[q]) == 15 and all(math.isclose(s, products[i], rel_tol=1e-12) for i, s in got[q])
        assert got[q] == sorted(got[q], key=lambda x: (-x[1], x[0]))
    assert hits / (300 * 15) >= 0.9


def test_nearest_vectors_with_odd_rows(spark):
    """Ties go to the smaller id; unusable vectors and rows without an id take no part."""
    same = [1.0, 2.0, 3.0]
    odd = [(50, None), (51, [0, 0, 0]), (52, [1, None, 1]), (53, [1, float("nan"), 1]), (54, [1, float("inf"), 1]), (55, [9, 9]), (None, same), (56, [])]
    table = vector_table(spark, [(i, same) for i in range(30)] + [(40, [2.0, 4.0, 6.0])] + odd)
    rows = means_tree.nearest(table, table.where("vec_id IN (0, 3, 50, 51, 55)"), k=4, leaf_rows=4).collect()
    got = sorted(((r.query_id, r["rank"], r.vec_id, r.score) for r in rows))
    assert got == [(0, 1, 40, 28.0), (0, 2, 1, 14.0), (0, 3, 2, 14.0), (0, 4, 3, 14.0), (3, 1, 40, 28.0), (3, 2, 0, 14.0), (3, 3, 1, 14.0), (3, 4, 2, 14.0)]
    few = vector_table(spark, [(1, same), (2, same)])
    assert [(r.query_id, r.vec_id) for r in means_tree.nearest(few, few.where("vec_id = 1")).collect()] == [(1, 2)]
    assert means_tree.nearest(few, few.where("false")).count() == 0
    assert means_tree.nearest(few.where("false"), few.where("false")).count() == 0


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")]


def plain_search(docs, items, k):
    held = [(i, Counter(plain_terms(t))) for i, t in docs if plain_terms(t)]
    n, total = len(held), sum(c.total() for _, c in held)
    df = Counter(w for _, c in held for w in c)
    for item_id, text in items:
        found = []
        for i, c in held:
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(plain_terms(text)) if c[w])
            if score > 0:
                found.append((-score, math.inf if i is None else i))
        yield from ((item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1))


@pytest.mark.parametrize("owners", [1, 3])
def test_lexical_search(spark, owners):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Élan", "ÉLAN", "a_b", "x-Y", "漢字", "7"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randint(0, 40)))) for i in range(500)]
    docs += [(500 + i, docs[7][1]) for i in range(40)] + [(600, None), (601, ""), (602, "?!"), (603, "w3 " * 30_000), (None, docs[7][1]), (8, "w1 w2")]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(25)] + [(30, docs[7][1]), (31, None), (32, "..."), (33, "nowhere")]
    doc_table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item_id string, rank int").repartition(3)
    item_table = spark.createDataFrame(items, "item_id long, text string")
    got = term_pipeline.search(doc_table, item_table, k=6, owners=owners, group_items=10, block_docs=64, terms_at_once=100).collect()
    assert sorted((r.item_id, r["rank"], math.inf if r.doc_id is None else r.doc_id, r.score) for r in got) == sorted(plain_search(docs, items, 6))
    assert term_pipeline.search(doc_table.where("false"), item_table).count() == 0
    assert term_pipeline.search(doc_table, item_table.where("false")).count() == 0


def plain_trie(rows, others=()):
    turns = defaultdict(list, {c: [] for c in others})
    for c, turn, role, text in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(v)) for c, v in turns.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        n_words = len(node[-1][1].split()) if node else 0
        below[node] = (max(1, sum(below[x][0] for x in children[node])), (len(members[node]) - 1) * n_words + sum(below[x][1] for x in children[node]))
    for node, m in members.items():
        ends = ",".join(map(str, sorted(c for c in m if len(paths[c]) == len(node))))
        yield min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()


@pytest.mark.parametrize("capacity", [1, 5, 4096])
def test_conversation_trie(spark, monkeypatch, capacity):
    """Many conversations share long beginnings, and some are copies or beginnings of others."""
    rng = random.Random(6)
    start = [("system", "Be brief"), ("user", "Hello there you"), ("assistant", "Hi")]
    rows = []
    for c in range(150):
        path = start[: rng.choice([0, 1, 3, 3, 3])] + [("user", rng.choice("a b,c c,d d e,f".split(","))) for _ in range(rng.randint(0, 4))]
        rows += [(c, i or None, *turn) for i, turn in enumerate(path)]
    rows += [(200, i, "user", "again and again") for i in range(300)] + [(201, 1, None, None), (201, 1, "a", "b"), (None, 1, "a", "b")]
    whole = conversation_trie.prefix_trie
    monkeypatch.setattr(conversation_trie, "prefix_trie", lambda turns, others: whole(turns, others, capacity))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    others = spark.createDataFrame([(300,), (301,), (None,)], "conv_id long")
    got = queries.conversation_trie_nodes(table, others).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_trie(rows, (300, 301))))
    assert queries.conversation_trie_nodes(table.where("false"), others.where("false")).count() == 0
