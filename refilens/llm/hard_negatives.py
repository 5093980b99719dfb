"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Scores are integer inner products, so results are exact and ties are real. Each
shard of the table gets an inverted multi-index: a codebook for the first half of the
components and one for the second, which together file every vector in a cell. For an
anchor, a half's codeword bounds the half-scores of its members from above by the
score of the codeword plus the anchor's length times the members' largest distance
from it. A heap walks the cells from the highest sum of two half-bounds downwards.
The walk ends when no cell left can hold a row that would still change the answer:
the windows of scores are then certified.

All anchors meet all shards, in blocks of bounded size. Shards are dealt by the hash of
ids, so equal vectors or one frequent label fill no single task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refilens.llm.nearest import balanced_centroids
from refilens.sources.storage import Scratch

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)  # percent of the positive's score
SAMPLE_ROWS = 20_000
CODEWORDS = 16
SHARD_ROWS = 10_000
ANCHOR_ROWS = 10_000
_ROWS_AT_ONCE = 256


class MultiIndex:
    """Rows of integer vectors filed in cells of two half-space codewords."""

    def __init__(self, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.vectors, self.codebooks = vectors, codebooks
        self.cut = codebooks[0].shape[1]
        numbers, self.radii = [], []
        for half, codebook in zip((vectors[:, :self.cut], vectors[:, self.cut:]), codebooks):
            far = np.stack([((half - codeword) ** 2).sum(1) for codeword in codebook], 1)
            nearest = far.argmin(1)
            radius = np.full(len(codebook), -np.inf)  # unused codewords never come up
            np.maximum.at(radius, nearest, np.sqrt(far[np.arange(len(half)), nearest]))
            numbers.append(nearest)
            self.radii.append(radius)
        cells = numbers[0] * len(codebooks[1]) + numbers[1]
        self.order = np.argsort(cells, kind="stable")
        self.starts = np.searchsorted(cells[self.order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def walk(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Row numbers of some cells at a time, best cells first, with an upper bound for the scores of all later rows."""
        bounds, orders = [], []
        for part, codebook, radius in zip((anchor[:self.cut], anchor[self.cut:]), self.codebooks, self.radii):
            reach = np.sqrt((part ** 2).sum())
            bound = np.where(np.isinf(radius), -np.inf, codebook @ part + reach * np.where(np.isinf(radius), 0, radius))
            order = np.argsort(-bound, kind="stable")[:int((~np.isinf(bound)).sum())]
            bounds.append(bound[order].tolist())
            orders.append(order.tolist())
        (first, second), heap, rows, held = bounds, [(-(bounds[0][0] + bounds[1][0]), 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))
            if j + 1 < len(second):
                heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
            cell = orders[0][i] * len(self.codebooks[1]) + orders[1][j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if end > start:
                rows.append(self.order[start:end])
                held += end - start
            if rows and (held >= _ROWS_AT_ONCE or not heap):
                left = -heap[0][0] if heap else -np.inf
                yield np.concatenate(rows), left + 1e-9 * abs(left) + 1e-6 if heap else left
                rows, held = [], 0


def _scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point serves as long as it holds them exactly."""
    if np.abs(vectors).max(initial=0) * np.abs(anchor).max(initial=0) * len(anchor) < 2 ** 53:
        return (vectors @ anchor).astype(np.int64)
    return vectors.astype(np.int64) @ anchor.astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:count]


def best_positives(index: MultiIndex, ids: np.ndarray, labels: np.ndarray, anchor: np.ndarray, anchor_id: int, label,
                   count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the shard's best rows with the anchor's label, without the anchor itself."""
    found = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for rows, left in index.walk(anchor):
        rows = rows[(labels[rows] == label) & (ids[rows] != anchor_id)]
        found = (np.concatenate([found[0], ids[rows]]),
                 np.concatenate([found[1], _scores(index.vectors[rows], anchor)]))
        keep = _best(found[1], found[0], count)
        found = found[0][keep], found[1][keep]
        if len(keep) == count and found[1][-1] > left:
            break
    return found


def best_negatives(index: MultiIndex, ids: np.ndarray, labels: np.ndarray, anchor: np.ndarray, label,
                   positive_scores: list[int], count: int, window: tuple[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each positive's score, ids and scores of the shard's best rows of another label inside the window below it."""
    low, high = window
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in positive_scores]
    for rows, left in index.walk(anchor):
        rows = rows[labels[rows] != label]
        scores = _scores(index.vectors[rows], anchor)
        certified = True
        for k, positive in enumerate(positive_scores):
            inside = (100 * scores >= low * positive) & (100 * scores <= high * positive)
            near = np.concatenate([found[k][0], ids[rows[inside]]]), np.concatenate([found[k][1], scores[inside]])
            keep = _best(near[1], near[0], count)
            found[k] = near[0][keep], near[1][keep]
            full = len(keep) == count and found[k][1][-1] > left
            certified &= full or 100 * left < low * positive or positive < 0
        if certified:
            break
    return found


def usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``vec_id, vector, label`` of rows with an id, a label and finite components, as whole numbers ``floor(scale * x)``."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is larger than infinity
    return (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                   & (F.size("vector") > 0) & F.coalesce(finite, F.lit(False)))
            .select("vec_id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"), "label"))


def _codebooks(rows: DataFrame, total: int) -> list[np.ndarray]:
    """One codebook for each half of the components, from a sample of at most ``SAMPLE_ROWS`` rows."""
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw <= 0.8 * SAMPLE_ROWS / total).select("vector").limit(SAMPLE_ROWS).collect()
    sample = np.array(sorted(r[0] for r in sample or rows.select("vector").limit(1).collect()))
    cut = -(-sample.shape[1] // 2)
    return [balanced_centroids(half, min(CODEWORDS, len(half))) for half in (sample[:, :cut], sample[:, cut:])]


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", *, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a condition on ``vec_id``. An anchor's positives are its best
    ``positives`` other rows of the same label. For each of them the best ``negatives``
    rows of another label are given whose score is within ``window`` percent of the
    positive's. Ties go to the smaller id; scores must fit 64 bits.

    Rows without an id or label take no part, nor do vectors that are null, empty, hold
    null or non-finite components, or have another length than most. Of rows repeated
    under one id, one counts. An empty table gives an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    given = usable(vectors, id_col, vector_col, label_col, scale)
    lengths = given.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = scratch.store(given.where(F.size("vector") == (lengths[0]["n"] if lengths else 0))
                         .groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row"))
                         .select("vec_id", "row.*"), "rows")
    total = rows.count()
    shards = max(1, -(-total // SHARD_ROWS))
    blocks = max(1, -(-rows.where(is_anchor).count() // ANCHOR_ROWS))
    codebooks = _codebooks(rows, total) if total else []

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt = (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
             .withColumn("block", numbers(blocks)).groupBy("shard", "block"))

    def search(anchors: DataFrame, in_shard, schema: str) -> DataFrame:
        """``in_shard(index, ids, labels, anchor row)`` gives result rows for each anchor and shard."""

        def visit(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(asked) and len(held):
                index = MultiIndex(np.stack(held["vector"].to_numpy()), codebooks)
                ids, labels = held["vec_id"].to_numpy(np.int64), held["label"].to_numpy()
                for anchor in asked.itertuples(index=False):
                    found += in_shard(index, ids, labels, anchor)
            columns = [field.split()[0] for field in schema.split(", ")]
            return pd.DataFrame(found, columns=columns).astype("int64")

        sent = (anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn("shard", numbers(shards)).groupBy("shard", "block"))
        return sent.cogroup(dealt).applyInPandas(visit, schema)

    def positives_in(index, ids, labels, anchor):
        near = best_positives(index, ids, labels, anchor.vector, anchor.vec_id, anchor.label, positives)
        return [(anchor.vec_id, i, s) for i, s in zip(*(x.tolist() for x in near))]

    def negatives_in(index, ids, labels, anchor):
        near = best_negatives(index, ids, labels, anchor.vector, anchor.label, anchor.positive_scores.tolist(),
                              negatives, window)
        return [(anchor.vec_id, p, s, i, n) for p, s, (found, scores) in zip(
            anchor.positive_ids.tolist(), anchor.positive_scores.tolist(), near)
            for i, n in zip(found.tolist(), scores.tolist())]

    anchors = rows.where(is_anchor)
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (search(anchors, positives_in, "anchor_id long, positive_id long, positive_score long")
              .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= positives)
              .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("p")))
    with_positives = scratch.store(
        anchors.join(chosen, F.col("vec_id") == F.col("anchor_id"))
        .select("vec_id", "vector", "label", F.col("p.positive_id").alias("positive_ids"),
                F.col("p.positive_score").alias("positive_scores")), "positives")
    found = search(with_positives, negatives_in, "anchor_id long, positive_id long, positive_score long, "
                                                 "negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
