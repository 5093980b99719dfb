"""Finding benchmark items inside documents by greedy string tiling.

A document and an item that share a run of five words are compared in full: the
longest common run of words not yet used is found with Karp-Rabin hashes and
marked as a tile, again and again, until only runs under three words are left.
The share of the item's words under tiles tells how much of it the document
contains, in whatever order its parts appear.

Items and documents meet in a join on the hashes of their five-word runs. A bit
table of fixed size, with the items' runs marked in it, goes to every task first:
the documents that hit no mark, usually nearly all, are never moved. A larger
benchmark fills the table and lets more documents through to the join, but changes
no result. What a text contains depends on nothing but the text, so texts go by
their digests and copies are compared once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.llm.batches import in_small_batches
from refilens.operators.joins import skew_join
from refilens.sources.storage import Scratch
from refilens.sources.tables import read_table

SEED_WORDS = 5
TILE_WORDS = 3
COVERAGE = 0.8
TABLE_BITS = 27  # the bit table has 2 to this power bits: 16 MB

_WORD = re.compile(r"\w+")
_BASE = 0x9E3779B97F4A7C15  # odd, so that multiplying by it loses no bits
_POWERS = np.cumprod(np.full(1 << 12, _BASE, np.uint64))
# Odd factors that give a hash four places in the bit table.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def words_of(text: str | None) -> list[str]:
    """Lower-cased words; punctuation and layout do not matter."""
    return _WORD.findall((text or "").lower())


def word_ids(text: str | None) -> np.ndarray:
    """A positive 63-bit hash of each word."""
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words_of(text)], np.uint64)
    return (hashes >> np.uint64(1) | np.uint64(1)).astype(np.int64)


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` word ids."""
    ids = ids.astype(np.uint64)
    total = np.zeros(max(0, len(ids) - length + 1), np.uint64)
    done = 0
    # Runs double in length: H(2n) = H(n) * B^n + H(n, n words later).
    part, size = ids, 1
    while length:
        if length & 1:
            total = total * power(size) + part[done:done + len(total)]
            done += size
        length >>= 1
        if length:
            part = part[:-size] * power(size) + part[size:]
            size *= 2
    return total


def power(n: int) -> np.uint64:
    return _POWERS[n - 1] if n <= len(_POWERS) else np.uint64(pow(_BASE, n, 1 << 64))


def longest_common_run(item: np.ndarray, text: np.ndarray, least: int) -> tuple[int, int, int]:
    """Length and starts of the longest run that both have, first in the item; 0 if under ``least``.

    Negative ids are marks and match nothing.
    """

    def common(length: int) -> tuple[int, int] | None:
        a, b = run_hashes(item, length), run_hashes(text, length)
        for i in np.flatnonzero(np.isin(a, b)).tolist():
            for j in np.flatnonzero(b == a[i]).tolist():
                run = item[i:i + length]
                if run.min() > 0 and (run == text[j:j + length]).all():
                    return i, j
        return None

    low, high, found = least - 1, min(len(item), len(text)), (0, 0)
    while low < high:
        middle = (low + high + 1) // 2
        at = common(middle)
        if at is None:
            high = middle - 1
        else:
            low, found = middle, at
    return (low, *found) if low >= least else (0, 0, 0)


def covered_words(item: np.ndarray, text: np.ndarray, tile_words: int = TILE_WORDS) -> int:
    """How many of the item's words lie under tiles; ids are positive."""
    item, text, covered = item.astype(np.int64), text.astype(np.int64), 0
    while True:
        length, i, j = longest_common_run(item, text, tile_words)
        if not length:
            return covered
        covered += length
        item[i:i + length], text[j:j + length] = -1, -2


def table_places(hashes: np.ndarray, factor: np.uint64, table_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a hash is marked in the bit table: the 64-bit slot and the bit in it."""
    place = hashes * factor >> np.uint64(64 - table_bits)
    return (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))


def digest(text_col: str) -> Column:
    """What a text is known by; null for null."""
    return F.unhex(F.md5(F.col(text_col).cast("binary")))


def _marks(runs: DataFrame, table_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the bit table that hold marks, with their bits; no more than the table has."""

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for factor in _PLACES:
                slot, bit = table_places(frame["run"].to_numpy().view(np.uint64), factor, table_bits)
                yield pd.DataFrame({"slot": slot, "bits": bit.view(np.int64)})

    marked = (runs.select("run").mapInPandas(mark, "slot long, bits long")
              .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    return marked["slot"].to_numpy(), marked["bits"].to_numpy().view(np.uint64)


def _with_runs(table: DataFrame, text_col: str, seed_words: int, marks: Broadcast | None = None,
               table_bits: int = TABLE_BITS) -> DataFrame:
    """``digest, text, runs``: each distinct text with the hashes of its runs of ``seed_words`` words.

    With ``marks``, only runs marked in the bit table count. Texts without any are left out.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if marks:
            bit_table = np.zeros(max(1, 1 << table_bits - 6), np.uint64)
            slots, bits = marks.value
            bit_table[slots] = bits
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                hashes = run_hashes(word_ids(text.as_py()), seed_words)
                for factor in _PLACES if marks else ():
                    slot, bit = table_places(hashes, factor, table_bits)
                    hashes = hashes[bit_table[slot] & bit != 0]
                if len(hashes):
                    rows.append(row)
                    found.append(np.unique(hashes).view(np.int64))
            held = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*held.columns, pa.array(found, pa.list_(pa.int64()))],
                                             names=["digest", "text", "runs"])

    texts = table.select(digest(text_col).alias("digest"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    return texts.mapInArrow(search, "digest binary, text string, runs array<bigint>").dropDuplicates(["digest"])


def _compared(tile_words: int, coverage: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tiles each text with the items that follow it; holds one text at a time."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        document = None
        for batch in batches:
            rows, shares = [], []
            for row, (item, text) in enumerate(zip(batch.column(1), batch.column(2))):
                words = word_ids(text.as_py())
                if not item.is_valid:
                    document = words
                    continue
                share = covered_words(words, document, tile_words) / len(words)
                if share >= coverage:
                    rows.append(row)
                    shares.append(share)
            held = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([held.column(0), held.column(1), pa.array(shares, pa.float64())],
                                             names=["digest", "item_digest", "coverage"])

    return compare


def leaking_texts(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", *, item_text_col: str = "text",
                  seed_words: int = SEED_WORDS, tile_words: int = TILE_WORDS, coverage: float = COVERAGE,
                  table_bits: int = TABLE_BITS) -> DataFrame:
    """``digest, item_digest, coverage``: each distinct text with each distinct item text it contains.

    Null and empty texts contain nothing. Items of fewer words than a seed are too
    short to be told from ordinary prose and are never found.
    """
    spark = in_small_batches(docs).sparkSession
    scratch = Scratch(spark, "benchmark-search")
    items = scratch.store(_with_runs(benchmark, item_text_col, seed_words), "items").withColumnRenamed("digest", "item_digest")
    item_runs = items.select("item_digest", F.explode("runs").alias("run"))
    marks = spark.sparkContext.broadcast(_marks(item_runs, table_bits))
    suspects = scratch.store(_with_runs(docs, text_col, seed_words, marks, table_bits), "suspects")
    shared = skew_join(suspects.select("digest", F.explode("runs").alias("run")), item_runs, ["run"])
    pairs = scratch.store(shared.select("digest", "item_digest").distinct(), "pairs")
    item_texts = skew_join(pairs, items, ["item_digest"]).select("digest", "item_digest", "text")
    found = scratch.store(
        suspects.select("digest", F.lit(None).cast("binary").alias("item_digest"), "text").unionByName(item_texts)
        .repartition("digest").sortWithinPartitions("digest", F.col("item_digest").asc_nulls_first())
        .mapInArrow(_compared(tile_words, coverage), "digest binary, item_digest binary, coverage double"), "found")
    scratch.drop("items", "suspects", "pairs")
    return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    item_id_col: str = "item_id", item_text_col: str = "text", **options) -> DataFrame:
    """``doc_id, item_id, coverage``: each document with each benchmark item it contains.

    Repeated documents are all listed, repeated items once.
    """
    named = benchmark.select(F.col(item_id_col).cast("long").alias("item_id"),
                             digest(item_text_col).alias("item_digest")).distinct()
    leaks = leaking_texts(docs, benchmark, text_col, item_text_col=item_text_col, **options).join(named, "item_digest")
    return (docs.select(F.col(id_col).alias("doc_id"), digest(text_col).alias("digest")).join(leaks, "digest")
            .select("doc_id", "item_id", "coverage"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaking = leaking_texts(docs, benchmark, text_col, **options).select(F.col("digest").alias("leaking_digest"))
    return docs.join(leaking, digest(text_col) == leaking["leaking_digest"], "left_anti")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain at least 80% of a benchmark item, in any order."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
