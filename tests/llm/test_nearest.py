"""Nearest neighbours against comparing every query with every vector."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from refilens.llm.nearest import CentroidGraph, lists_read, nearest_neighbours
from refilens.sources.tables import read_table


def plainly(rows, queries, k=10):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], float)
    out = {}
    for q, v in queries:
        far = np.sqrt(((vectors - np.array(v, float)) ** 2).sum(1))
        order = np.lexsort((ids, far))
        out[q] = [(int(ids[i]), float(far[i])) for i in order if ids[i] != q][:k]
    return out


def by_query(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r["query_id"], r["rank"])):
        found = out.setdefault(r["query_id"], [])
        assert r["rank"] == len(found) + 1
        found.append((r["vec_id"], r["score"]))
    return out


def test_recall_on_stored_embeddings(spark):
    table = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "embeddings")
    got = by_query(nearest_neighbours(table, F.col("vec_id") % 20 == 0))
    rows = [(r["vec_id"], r["embedding"]) for r in table.select("vec_id", "embedding").collect()]
    want = plainly(rows, [r for r in rows if r[0] % 20 == 0])
    assert set(got) == set(want)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_recall_with_many_lists(spark, scratch_dir):
    vectors = np.random.default_rng(4).normal(size=(100_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    path = os.path.join(scratch_dir, "vectors.parquet")
    pq.write_table(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}), path, row_group_size=10_000)
    got = by_query(nearest_neighbours(spark.read.parquet(path), F.col("vec_id") % 500 == 0))
    far = ((vectors[::500] ** 2).sum(1)[:, None] + (vectors ** 2).sum(1) - 2 * vectors[::500] @ vectors.T)
    want = {500 * q: set(near[1:].tolist()) for q, near in enumerate(np.argsort(far, 1)[:, :11])}
    assert sum(len({i for i, _ in got[q]} & want[q]) for q in want) >= 0.9 * 10 * len(want)


def test_copies_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(100 + i, [1.0, float(i)]) for i in range(1, 5)]
    odd = [(200, None), (202, [0.0, 0.0]), (204, [nan, 1.0]), (206, [inf, 1.0]), (208, [None, 1.0]), (210, []),
           (212, [1.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:5]],
                                  "vec_id long, embedding array<float>, score int")
    got = by_query(nearest_neighbours(table, F.col("vec_id") % 2 == 0))
    want = plainly(rows, [r for r in rows if r[0] % 2 == 0])
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i, _ in f] for q, f in want.items()}
    few = by_query(nearest_neighbours(table.where("vec_id in (1, 102, 103)"), F.lit(True)))
    assert {q: [i for i, _ in f] for q, f in few.items()} == {1: [102, 103], 102: [103, 1], 103: [102, 1]}
    assert nearest_neighbours(table.where("vec_id = -1"), F.lit(True)).collect() == []


def test_walks_find_the_nearest_centroids():
    pick = np.random.default_rng(8)
    for total in (1, 3, 40, 700, 3000):
        centroids = pick.normal(size=(max(1, total // 20), 24))[pick.integers(0, max(1, total // 20), total)]
        centroids = centroids + 0.5 * pick.normal(size=centroids.shape)
        rows = centroids[pick.integers(0, total, 50)] + 0.2 * pick.normal(size=(50, 24))
        exact = np.sqrt(((rows[:, None] - centroids) ** 2).sum(2))
        for count in (4, lists_read(total)):
            found, far = CentroidGraph.of(centroids).nearest(rows, count)
            count = min(count, total)
            assert found.shape == (50, count) and (np.diff(far, axis=1) >= 0).all()
            assert np.allclose(far, exact[np.arange(50)[:, None], found])
            want = np.argsort(exact, 1)[:, :count]
            hits = sum(len(set(a) & set(b)) for a, b in zip(found.tolist(), want.tolist()))
            assert hits >= 0.97 * 50 * count
