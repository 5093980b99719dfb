"""Connected components on chains, stars and odd edges, against union-find."""

from __future__ import annotations

import random

from refilens.operators import components
from refilens.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in list(parent)}


def found(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    stored = []
    store = components.Scratch.store
    monkeypatch.setattr(components.Scratch, "store", lambda self, df, name: stored.append(name) or store(self, df, name))
    ids = list(range(1, 2000))
    smallest_last = list(zip(ids, ids[1:])) + [(ids[-1], 0)]
    shuffled = random.Random(3).sample(range(10_000, 12_000), 2000)
    edges = smallest_last + list(zip(shuffled, shuffled[1:]))
    assert found(spark, edges) == union_find(edges)
    assert sum(name.startswith("trees") for name in stored) < 20


def test_all_rounds_together_store_little_more_than_the_first(spark, monkeypatch):
    rows = []
    store = components.Scratch.store

    def counted(self, df, name):
        stored = store(self, df, name)
        rows.append(stored.count())
        return stored

    monkeypatch.setattr(components.Scratch, "store", counted)
    pick = random.Random(11)
    edges = [(pick.randrange(3000), pick.randrange(3000)) for _ in range(3000)]
    assert found(spark, edges) == union_find(edges)
    assert sum(rows) < 5 * len(edges)


def test_random_graph_with_repeats_loops_and_null_ends(spark):
    pick = random.Random(5)
    edges = [(pick.randrange(600), pick.randrange(600)) for _ in range(280)] + [(7, 7), (-4, 9), (9, -4)]
    assert found(spark, edges + [(None, 3), (5, None)]) == union_find(edges)


def test_no_edges(spark):
    assert found(spark, []) == {}
