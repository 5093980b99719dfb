"""Joining documents by the Jaccard similarity of their word n-grams, with adaptive prefixes.

All n-grams stand in one order, rare ones first. If two sets are similar, so many of
their members are shared that even their prefixes in that order must share some. Only
prefixes are joined, therefore, and a pair is compared in full only if it shares as many
prefix members as a similar pair must.

How long a prefix is best depends on the document. With a longer one, pairs must share
correspondingly more members, so fewer are compared in vain; but it may reach common
n-grams, which meet those of many others. Each document weighs this by the estimated
frequency of its own n-grams. Frequencies
are counted over all texts in a table of fixed size, which n-grams share by their hash.
It only decides the order and the lengths, so sharing never costs a link.

Documents with equal sets are merged first. Large groups of similar ones are tied
together by a link of each document to the hub that its prefix leads to: the document
whose own prefix others share most, as a text does that the others were made from.
After that only pairs between different groups are sought.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.llm.batches import in_small_batches
from refilens.llm.meetings import meetings
from refilens.operators.components import connected_components
from refilens.sources.storage import Scratch
from refilens.sources.tables import read_table

SHINGLE_WORDS = 4
PERCENT = 85
COUNTERS = 1 << 20
COUNTERS_A_ROW = 64
MARKS = 1 << 24
COMPARING = 20  # what a comparison in full costs, in rows of the join
UNSEEN = 0.25  # other sets with a rare n-gram, beyond what the counters show
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


class _Powers:
    """Powers of an odd factor and of its inverse modulo 2^64, as far as texts have needed them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            size = max(count, 2 * len(self.up), 1 << 16)
            self.up, self.down = (np.multiply.accumulate(np.concatenate(
                [np.ones(1, np.uint64), np.full(size - 1, factor, np.uint64)])) for factor in (_FACTOR, _INVERSE))
        return self.up, self.down


_POWERS = _Powers()


def shingle_set(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a UTF-8 text.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words is
    one n-gram; one without words, or null, has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    plain = np.frombuffer(b" ".join(words), np.uint8)
    gaps = np.flatnonzero(plain == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.append(gaps, len(plain))[min(shingle_words, len(starts)) - 1:]
    starts = starts[:len(ends)]
    # The difference of two running sums is the polynomial of the bytes between, moved to place 0 by the inverse.
    up, down = _POWERS.upto(len(plain) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((plain + np.uint64(1)) * up[:len(plain)], dtype=np.uint64)))
    hashes = (sums[ends] - sums[starts]) * down[starts]
    for shift in (32, 29):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(hashes ^ hashes >> np.uint64(32))


def _summaries(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, content``: the size of each document's set, and a checksum of the set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "content"])

    return docs.mapInArrow(rows, "doc_id long, n_shingles long, content binary")


def _frequencies(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """How many n-grams of all texts fall to each of ``COUNTERS`` counters."""
    names = [f"c{i}" for i in range(COUNTERS_A_ROW)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                np.add.at(counts, _slot(shingle_set(text, shingle_words)), 1)
        table = counts.reshape(-1, COUNTERS_A_ROW)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table))), *map(pa.array, table.T.copy())],
                                         names=["number", *names])

    found = (docs.select("text").mapInArrow(rows, "number long, " + ", ".join(f"{n} long" for n in names))
             .groupBy("number").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    counts = np.zeros((COUNTERS // COUNTERS_A_ROW, COUNTERS_A_ROW), np.int64)
    counts[found["number"].to_numpy()] = found[names].to_numpy()
    return counts.reshape(-1)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def prefix_of(hashes: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set, rarest members first, and how many of them a similar pair must share.

    Two similar sets share at least so many members that, of the first ones they share,
    the n-th stands at most n places behind the members that one set may have alone. The
    number of sets that share n members of a prefix is at most the sum of their frequencies
    divided by n, which bounds the comparisons to expect.
    """
    size = len(hashes)
    frequency = counts[_slot(hashes)]
    # The hashes are sorted, so members of equal frequency come in the same order everywhere.
    order = np.argsort(frequency, kind="stable")
    shared_by_any = -(-percent * size // 100)
    shared_by_equal = -(-2 * percent * size // (100 + percent))
    shares = np.arange(1, min(8 + size // 12, shared_by_any) + 1)
    read = np.cumsum(np.maximum(frequency[order] - usual, 0))[size - shared_by_equal + shares - 1]
    met = read + UNSEEN * (size - shared_by_equal + shares)
    share = int(shares[(shares + read + COMPARING * met / shares).argmin()])
    return hashes[order[:size - shared_by_any + share]], share


def _prefixes(docs: DataFrame, counts: np.ndarray, shingle_words: int, percent: int) -> DataFrame:
    """``key, id, place, share``: one row for each prefix member, with its place from 1 and ``share`` of ``prefix_of``."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    mean = counts.mean()
    usual = mean + 3 * mean ** 0.5  # what other n-grams add to a counter

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                sets = [shingle_set(text, shingle_words) for text in part.column("text").to_pylist()]
                keys, shares = zip(*[prefix_of(s, shared.value, usual, percent) if len(s) else (s, 0) for s in sets])
                lengths = np.array([len(k) for k in keys])
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(ids, lengths)),
                     pa.array(np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in lengths])),
                     pa.array(np.repeat(shares, lengths).astype(np.int32))],
                    names=["key", "id", "place", "share"])

    return docs.select("doc_id", "text").mapInArrow(rows, "key long, id long, place int, share int")


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents that may be among ``ids``; what is left out need not be shuffled.

    Ids are marked in a table of fixed size by their hash. Others that share a mark
    stay, so a large table may keep everything, but nothing is lost.
    """
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS)).cast("int")
    words = (ids.select(mark.alias("mark")).groupBy(F.expr("mark >> 6 AS word"))
             .agg(F.expr("bit_or(1L << (mark & 63)) AS bits")).toPandas())
    table = np.zeros(MARKS >> 6, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def is_marked(marks: pd.Series) -> pd.Series:
        marks = marks.to_numpy(np.int64)
        return pd.Series((shared.value[marks >> 6] >> (marks & 63) & 1).astype(bool))

    return docs.withColumn("id", F.col("doc_id")).where(is_marked(mark)).select("id", "text")


def _similar(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of the stored candidate pairs ``a, b`` whose whole sets are similar."""

    @F.pandas_udf("boolean")
    def similar(one: pd.Series, other: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(one, other):
            a, b = shingle_set(x, shingle_words), shingle_set(y, shingle_words)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * both >= percent * (len(a) + len(b) - both) > 0)
        return pd.Series(found, dtype=bool)

    texts = _marked(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    # Merged at every size, so that the work of small tables tells that of large ones.
    with_texts = (pairs.hint("merge").join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                  .hint("merge").join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return with_texts.where(similar("text_a", "text_b")).select(pairs.columns)


def _sizes_fit(size_a: str, size_b: str, percent: int) -> Column:
    return 100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)


def _star_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """``a, b``: each document with the hub that most of its prefix members lead to, where that looks similar.

    The hub under a key is the document with the largest part of its prefix shared.
    """
    shares = prefixes.groupBy("id", "size").agg((F.count(F.lit(1)) / F.max("place")).alias("part"))
    hubs = (prefixes.select("key", "id").join(shares, "id")
            .groupBy("key").agg(F.max(F.struct("part", "id", "size")).alias("hub")))
    led = (prefixes.join(hubs, "key").where((F.col("id") != F.col("hub.id")) & _sizes_fit("size", "hub.size", percent))
           .groupBy("id", F.col("hub.id").alias("b")).agg(F.count(F.lit(1)).alias("n"), F.max("place").alias("length"))
           .where(4 * F.col("n") >= F.col("length")))  # others are hardly ever similar
    return led.groupBy("id").agg(F.max_by("b", F.struct("n", "b")).alias("b")).select(F.col("id").alias("a"), "b")


def _candidates(prefixes: DataFrame, percent: int) -> DataFrame:
    """``a, b, component_a, component_b``: pairs of different components that share as many prefix members as they must."""
    filed, sought = (prefixes.select("key", "component", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "size", "place", "share")])
                     for x in "ab")
    sizes = F.col("size_a") + F.col("size_b")
    must_share = F.floor((percent * sizes + 99 + percent) / (100 + percent))  # rounded up
    share = F.least("share_a", "share_b")
    met = meetings(filed, sought, (F.col("id_a") < F.col("id_b")) & _sizes_fit("size_a", "size_b", percent)
                   & (F.col("place_a") <= F.col("size_a") - must_share + share)
                   & (F.col("place_b") <= F.col("size_b") - must_share + share))
    return (met.groupBy(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "component_a", "component_b")
            .agg(F.count(F.lit(1)).alias("n"), F.min(share).alias("share"))
            .where(F.col("n") >= F.col("share")).drop("n", "share"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                   shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id``: every document with the smallest id reachable over links.

    Two documents are linked when their sets of word n-grams share at least
    ``percent`` percent of the members that either has. One row per input row; other
    columns are ignored. Null texts and texts without words have an empty set and no
    links. Rows repeated under one id count as linked. A row without id gets the
    component of documents with the very same set, or null when there are none. An
    empty table gives an empty one.
    """
    scratch = Scratch(docs.sparkSession, "jaccard")
    given = in_small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"),
                                          F.col(text_col).cast("binary").alias("text"))
    marked = scratch.store(_summaries(given, shingle_words), "sets")
    firsts = scratch.store(
        marked.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy("content").agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("size")), "firsts")
    named = given.where(F.col("doc_id").isNotNull())
    every = scratch.store(_prefixes(named, _frequencies(named, shingle_words), shingle_words, percent), "prefixes")
    met = every.groupBy("key").count().where("count > 1").select("key")
    # Copies of a set take part once, by their first id.
    sizes = firsts.groupBy("id").agg(F.max("size").alias("size"))
    prefixes = scratch.store(every.join(met, "key").join(sizes, "id"), "shared-prefixes")
    scratch.drop("prefixes")

    stars = _similar(scratch.store(_star_pairs(prefixes, percent), "star-pairs"), named, shingle_words, percent)
    tied = scratch.store(connected_components(stars), "tied")
    grouped = (prefixes.join(tied.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    candidates = scratch.store(_candidates(scratch.store(grouped, "grouped"), percent), "candidates")
    between = connected_components(_similar(candidates, named, shingle_words, percent), "component_a", "component_b")

    classes = (firsts.join(tied.select(F.col("node").alias("id"), F.col("component").alias("tied")), "id", "left")
               .withColumn("tied", F.coalesce("tied", "id"))
               .join(between.select(F.col("node").alias("tied"), "component"), "tied", "left")
               .select("content", F.coalesce("component", "tied").alias("component_id")))
    return (marked.join(scratch.store(classes, "classes"), "content", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all documents that share at least 85 % of their four-word shingles."""
    return similar_groups(read_table(spark, root, "documents"))
