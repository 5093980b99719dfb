"""Mined negatives against scoring every pair of rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from refilens.llm import hard_negatives as H

FIELDS = "vec_id long, embedding array<float>, label int"


def defined(rows, step=10):
    kept = {i: ([math.floor(256 * float(x)) for x in v], label) for i, v, label in rows}
    answer = set()
    for anchor, (v, label) in kept.items():
        if anchor % step:
            continue
        scored = sorted(((-sum(a * b for a, b in zip(v, w)), i) for i, (w, _) in kept.items() if i != anchor))
        same = [(i, -s) for s, i in scored if kept[i][1] == label][:5]
        other = [(i, -s) for s, i in scored if kept[i][1] != label]
        for positive, p in same:
            inside = [(i, n) for i, n in other if 30 * p <= 100 * n <= 90 * p][:10]
            answer |= {(anchor, positive, rank + 1, i, p, n) for rank, (i, n) in enumerate(inside)}
    return answer


def made_up_rows(count, size, seed=3):
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(6, size))
    vectors = centres[pick.integers(0, 6, count)] * 0.2 + pick.normal(size=(count, size)) * 0.1
    vectors[count // 2:count // 2 + count // 8] = vectors[0]  # many equal rows
    return [(i, [float(np.float32(x)) for x in v], int(label)) for i, (v, label) in
            enumerate(zip(vectors, pick.integers(0, 4, count)))]


def test_negatives_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(H, "SHARD_ROWS", 300)
    monkeypatch.setattr(H, "ANCHOR_ROWS", 50)
    rows = made_up_rows(1200, 9)
    got = [tuple(r) for r in H.hard_negatives(spark.createDataFrame(rows, FIELDS), F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == defined(rows)


def test_walk_bounds_hold_and_leave_cells_out():
    rows = np.floor(np.random.default_rng(5).normal(size=(3000, 8)) * 100)
    rows[:1500, :4] += 900
    index = H.MultiIndex(rows, [rows[::200, :4], rows[::200, 4:]])
    anchor = rows[0]
    seen = np.zeros(len(rows), bool)
    for found, left in index.walk(anchor):
        assert not seen[found].any()
        seen[found] = True
        assert (rows[~seen] @ anchor <= left).all()
    assert seen.all()
    ids, labels = np.arange(len(rows)), np.zeros(len(rows))
    read = []
    walk = index.walk
    index.walk = lambda a: (read.append(len(x[0])) or x for x in walk(a))
    H.best_positives(index, ids, labels, anchor, 0, 0, 5)
    assert sum(read) < len(rows) / 2


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [0.5, 0.5, 0.1], 1), (10, [0.5, 0.4, 0.0], 1), (20, [0.3, 0.3, 0.0], 2), (31, [0.5, 0.5, 0.1], 2)]
    odd = [(40, None, 1), (50, [0.1, nan, 0.2], 1), (60, [inf, 0.1, 0.2], 2), (70, [0.1, None, 0.2], 2), (80, [0.5, 0.5, 0.1], None),
           (90, [], 1), (None, [0.5, 0.5, 0.1], 1), (100, [0.5, 0.5], 1)]
    table = spark.createDataFrame([(*r, "clash") for r in good + odd + good[:2]], FIELDS + ", rank string")
    assert {tuple(r) for r in H.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()} == defined(good)
    assert H.hard_negatives(table.where("vec_id = -1"), F.col("vec_id") % 10 == 0).collect() == []
