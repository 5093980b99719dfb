"""Approximate nearest neighbours over balanced posting lists.

Centroids are trained on a bounded sample, with a charge on crowded ones so that
their lists come out alike in size. Every vector is filed under its nearest
centroid, and under further ones when they are almost as near, so that a search
close to a boundary finds it from either side. The centroids themselves are
searched by walking a graph of their neighbours. A query then reads only the
lists whose centroid is not much farther away than the nearest one. The more
lists there are, the more of them share a query's neighbours, so the number it
may read grows with theirs.

Equal vectors are indexed once with their smallest ids, lists longer than a limit
are split, and each part of a list is searched as one matrix product, so neither
a crowded spot nor a repeated vector burdens one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refilens.sources.storage import Scratch
from refilens.sources.tables import read_table

NEIGHBOURS = 10
SAMPLE_ROWS = 50_000
LIST_ROWS = 100
MOST_CENTROIDS = 5_000
COPIES = 4  # lists that one vector may be filed under
COPY_RATIO = 1.1
LEAST_LISTS_READ = 48
READ_RATIO = 1.6
PART_ROWS = 5_000
WALK_WIDTH = 48  # best centroids that a walk keeps at least
QUERY_STEP = 100


def lists_read(lists: int) -> int:
    """How many lists a query may read; this keeps recall above 0.9 even for vectors without any clusters."""
    return max(LEAST_LISTS_READ, math.ceil(lists ** (2 / 3)))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def balanced_centroids(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means in which a crowded centroid costs extra."""
    pick = np.random.default_rng(0)
    centroids = sample[pick.choice(len(sample), count, replace=False)].copy()
    sizes = np.full(count, len(sample) / count)
    for _ in range(rounds):
        nearest = np.empty(len(sample), np.int64)
        for i in range(0, len(sample), 1000):
            far = _distances(sample[i:i + 1000], centroids)
            charge = far.min(1).mean() * 0.1 * (sizes * count / len(sample) - 1)
            nearest[i:i + 1000] = (far + charge).argmin(1)
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        filled = sizes > 0
        centroids[filled] = sums[filled] / sizes[filled, None]
    return centroids


@dataclass
class CentroidGraph:
    """Centroids with links to their nearest others, searched by always walking on from the best found.

    A walk follows the links of each centroid once and ends when those of all the best
    found have been followed, so it costs at most one look at each centroid.
    """

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, degree: int = 16) -> "CentroidGraph":
        """Links go to the nearest centroids, and to ever farther ones, so that walks leave closed groups."""
        ranks = [*range(1, degree + 1)]
        while 2 * ranks[-1] < len(centroids):
            ranks.append(2 * ranks[-1])
        ranks = [r for r in ranks if r < len(centroids)]
        links = [np.argsort(_distances(centroids[i:i + 500], centroids), 1, kind="stable")[:, ranks]
                 for i in range(0, len(centroids), 500)]
        entries = np.linspace(0, len(centroids) - 1, min(64, len(centroids))).astype(np.int64)
        return cls(centroids, np.concatenate(links), entries)

    def nearest(self, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Per row the numbers of the ``count`` nearest centroids found, and their distances; -1 fills up."""
        total, everyone = len(self.centroids), np.arange(len(rows))[:, None]
        count = min(count, total)
        width = min(max(count, WALK_WIDTH), total)
        far = np.full((len(rows), total), np.inf)
        far[:, self.entries] = _distances(rows, self.centroids[self.entries])
        followed = np.zeros(far.shape, bool)
        while True:
            best = np.argpartition(far, width - 1, 1)[:, :width]
            row, place = np.nonzero(~followed[everyone, best] & np.isfinite(far[everyone, best]))
            if not len(row):
                break
            centroid = best[row, place]
            followed[row, centroid] = True
            reached = np.unique((row[:, None] * total + self.links[centroid]).ravel())
            reached = reached[np.isinf(far.ravel()[reached])]
            row, centroid = reached // total, reached % total
            far[row, centroid] = ((self.centroids[centroid] - rows[row]) ** 2).sum(1)
        best = np.argsort(far, 1, kind="stable")[:, :count]
        far = np.sqrt(far[everyone, best])
        return np.where(np.isinf(far), -1, best), far

    def lists_for(self, rows: np.ndarray, most: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and centroid numbers: for each row the centroids within ``ratio`` of its nearest."""
        found = [np.zeros((2, 0), np.int64)]
        step = max(1, 2_000 // max(most, WALK_WIDTH))  # bounds the distances held at a time
        for i in range(0, len(rows), step):
            best, far = self.nearest(rows[i:i + step], most)
            row, column = np.nonzero((best >= 0) & (far <= far[:, :1] * ratio + 1e-12))
            found.append(np.stack([row + i, best[row, column]]))
        return tuple(np.concatenate(found, 1))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector`` of rows with an id and a finite vector that is not all zero, in doubles."""
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is larger than infinity
    return (vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & vector.isNotNull() & F.coalesce(finite, F.lit(False))
                   & F.exists(vector, lambda x: x != 0))
            .select("vec_id", F.transform(vector, lambda x: x + F.lit(0.0)).alias("vector")))  # -0.0 becomes 0.0


def train_graph(distinct: DataFrame, sample_rows: int = SAMPLE_ROWS) -> CentroidGraph | None:
    """Centroids from at most ``sample_rows`` distinct vectors; None for an empty table."""
    total = distinct.count()
    if not total:
        return None
    draw = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) / float(1 << 30)
    rows = distinct.where(draw <= 0.8 * sample_rows / total).select("vector").limit(sample_rows).collect()
    rows = rows or distinct.select("vector").limit(1).collect()
    sample = np.array(sorted(r[0] for r in rows))
    count = min(MOST_CENTROIDS, -(-total // LIST_ROWS), len(sample))
    return CentroidGraph.of(balanced_centroids(sample, count))


def _filed(rows: DataFrame, graph: CentroidGraph, most: int, ratio: float) -> DataFrame:
    """Each row once for every list it belongs to."""
    shared = rows.sparkSession.sparkContext.broadcast(graph)

    def lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                row, centroid = shared.value.lists_for(np.stack(frame["vector"].to_numpy()), most, ratio)
                yield frame.iloc[row].assign(list=centroid)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInPandas(lists, f"{fields}, list long")


def _search_part(neighbours: int):
    def search(queries: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(filed):
            members = np.stack(filed["vector"].to_numpy())
            ids = filed["ids"].to_numpy()
            for at in range(0, len(queries), 500):
                block = queries.iloc[at:at + 500]
                wanted = np.stack(block["vector"].to_numpy())
                rough = _distances(wanted, members)
                keep = min(2 * neighbours + 10, len(members))
                near = np.argpartition(rough, keep - 1, 1)[:, :keep]
                for query, vector, columns in zip(block["query"], wanted, near):
                    exact = np.sqrt(((members[columns] - vector) ** 2).sum(1))
                    pairs = sorted((d, i) for d, c in zip(exact.tolist(), columns) for i in ids[c].tolist())
                    found += [(query, i, d) for d, i in pairs[:neighbours + 1]]
        return pd.DataFrame(found, columns=["query", "vec_id", "score"]).astype(
            {"query": "int64", "vec_id": "int64", "score": "float64"})

    return search


def nearest_neighbours(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", *,
                       neighbours: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row its nearest others by Euclidean distance.

    ``is_query`` is a condition on ``vec_id``. Ties go to the smaller id. Rows
    without an id and vectors that are null, zero or hold null or non-finite
    components take no part, nor do those of another length than most. Rows
    repeated under one id count once.
    """
    scratch = Scratch(vectors.sparkSession, "nearest")
    rows = usable(vectors, id_col, vector_col)
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.where(F.size("vector") == (lengths[0]["n"] if lengths else 0)).distinct()
    # Of equal vectors the first neighbours + 1 ids can ever be reported; each task drops the others before the shuffle.
    order = Window.partitionBy("vector").orderBy("vec_id")
    distinct = scratch.store(
        rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct")
    queries = scratch.store(rows.where(is_query).select("vec_id", F.xxhash64("vector").alias("key"), "vector"), "queries")
    graph = train_graph(distinct)
    if graph is None:
        return queries.selectExpr("vec_id as query_id", "0 as rank", "vec_id", "0.0D as score").limit(0)

    filed = scratch.store(_filed(distinct, graph, COPIES, COPY_RATIO), "lists")
    parts = filed.groupBy("list").count().select("list", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts"))
    parts = scratch.store(parts, "parts")
    filed = filed.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("vector"), "parts").cast("int"))
    # Equal queries are searched once, under their smallest id.
    asked = scratch.store(queries.groupBy("vector").agg(F.min("vec_id").alias("query")), "asked")
    sent = (_filed(asked, graph, lists_read(len(graph.centroids)), READ_RATIO).join(parts, "list")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    found = (sent.select("list", "part", "query", "vector").groupBy("list", "part")
             .cogroup(filed.select("list", "part", "ids", "vector").groupBy("list", "part"))
             .applyInPandas(_search_part(neighbours), "query long, vec_id long, score double"))
    best = (found.groupBy("query")
            .agg(F.slice(F.sort_array(F.collect_set(F.struct("score", "vec_id"))), 1, neighbours + 1).alias("found")))
    answers = scratch.store(best.join(asked, "query").select("vector", "found"), "answers")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, neighbours)
    return (queries.select(F.col("vec_id").alias("query_id"), "vector").join(answers, "vector")
            .select("query_id", F.posexplode(others).alias("place", "other"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "other.vec_id", "other.score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
