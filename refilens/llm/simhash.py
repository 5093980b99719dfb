"""Near-duplicate documents by SimHash fingerprints, matched with the binary Golay code.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most
four. Comparing all pairs is out of the question, so fingerprints meet under keys:

* The bits form three segments (22, 21 and 21 bits). With four differing bits at
  most, either one segment is equal in both fingerprints, or two segments differ
  in exactly one bit each.
* Equal segments are keys as they are.
* For the other case each segment is padded to 23 bits and decoded with the
  perfect Golay code [23, 12]. One side is filed under its nearest codeword
  (at most 3 bits away). The other side looks under every codeword at most 4
  bits away: there are one or six. One differing bit moves a word by one, so the
  two always meet. Two segments together give keys of 24 bits.

Every meeting is verified on the whole fingerprint, and a pair is reported only
under the first key that it must share, so each link comes out once. Exact copies
are merged before and take part once, however many there are.

A large group of near copies has a number of pairs that grows with its square, but
a few links tie it together. So every fingerprint is first linked to the first and
the last one under its equal segments, and all further links are sought only
between the components that this gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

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
MAX_BITS = 4
HASH_SEED = 42

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
PAIRS = ((0, 1), (0, 2), (1, 2))
GOLAY_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set when over half of the shingle hashes have it set.

    A-Z are lower-cased and words end at ASCII white space. Repeated shingles
    count each time. A text of fewer words is one shingle; one without words, or
    null, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    plain = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.append(gaps, len(plain))[min(shingle_words, len(starts)) - 1:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(ends), _HASHES_AT_ONCE):
        spans = zip(starts[i:i + _HASHES_AT_ONCE].tolist(), ends[i:i + _HASHES_AT_ONCE].tolist())
        hashes = np.array([digest(plain[a:b], HASH_SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every document as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return in_small_batches(docs).select(F.col(id_col).alias("doc_id"), bits(F.col(text_col).cast("binary")).alias("bits"))


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words divided by the generator: 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return words


def golay_errors() -> np.ndarray:
    """For each of the 2048 remainders, the 1 or 6 error patterns of at most 4 bits, lightest first; -1 fills up."""
    table = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for pattern, remainder in zip(patterns.tolist(), _remainders(patterns).tolist()):
            table[remainder, filled[remainder]] = pattern
            filled[remainder] += 1
    return table


def codeword_indices(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords at most 4 bits from each word, nearest first; -1 fills up."""
    patterns = errors[_remainders(words)]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> 11)


def _keyed(distinct: DataFrame, nearest_only: bool) -> DataFrame:
    """``key, bits, first_id, component`` rows: equal-segment keys, and pairs of codeword indices."""

    fields = ["key", "bits", "first_id", "component"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = golay_errors()
        for batch in batches:
            values = [batch.column(name).to_numpy(zero_copy_only=False) for name in fields[1:]]
            segments = [values[0] >> first & (1 << width) - 1 for first, width in SEGMENTS]
            near = [codeword_indices(s, errors)[:, :1 if nearest_only else 6] for s in segments]
            for kind, (i, j) in enumerate(PAIRS):
                one, two = np.broadcast_arrays(near[i][:, :, None], near[j][:, None, :])
                row, x, y = np.nonzero((one >= 0) & (two >= 0))
                keys = kind << 24 | one[row, x, y] << 12 | two[row, x, y]
                yield pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array(v[row]) for v in values)], names=fields)
            for kind, segment in enumerate(segments, len(PAIRS)):
                yield pa.RecordBatch.from_arrays([pa.array(kind << 24 | segment), *map(pa.array, values)], names=fields)

    return distinct.select(fields[1:]).mapInArrow(rows, "key long, bits long, first_id long, component long")


def _mask(first: int, width: int) -> Column:
    mask = (1 << width) - 1 << first
    return F.lit(mask if mask < 1 << 63 else mask - (1 << 64))


def star_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: each fingerprint with the first and the last one that has an equal segment, where they are near."""
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col("bits").bitwiseAND(_mask(*segment)).alias("segment"))
                     for kind, segment in enumerate(SEGMENTS)])
    held = distinct.select("first_id", "bits", F.explode(keys).alias("key"))
    place = F.struct("first_id", "bits")
    ends = (held.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last"))
            .where(F.col("first.first_id") != F.col("last.first_id")))
    return (held.join(ends, "key").select("first_id", "bits", F.explode(F.array("first", "last")).alias("end"))
            .where((F.col("first_id") != F.col("end.first_id"))
                   & (F.bit_count(F.col("bits").bitwiseXOR(F.col("end.bits"))) <= max_bits))
            .select(F.col("end.first_id").alias("a"), F.col("first_id").alias("b")))


def linked_pairs(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: each pair of distinct fingerprints at most ``max_bits`` apart, once, by their first ids.

    Where ``distinct`` has a column ``component``, only pairs of different components are given,
    and ``component_a`` and ``component_b`` with them.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"keys are complete for up to {MAX_BITS} differing bits, not {max_bits}")
    grouped = "component" in distinct.columns
    if not grouped:
        distinct = distinct.withColumn("component", F.col("first_id"))
    filed = _keyed(distinct, True).withColumnsRenamed({"bits": "bits_a", "first_id": "a"})
    sought = _keyed(distinct, False).withColumnsRenamed({"bits": "bits_b", "first_id": "b"})
    differing = F.col("bits_a").bitwiseXOR(F.col("bits_b"))
    ones = [F.bit_count(differing.bitwiseAND(_mask(*segment))) for segment in SEGMENTS]
    first_shared = (F.when(ones[0] == 0, 3).when(ones[1] == 0, 4).when(ones[2] == 0, 5)
                    .when((ones[0] == 1) & (ones[1] == 1), 0).when((ones[0] == 1) & (ones[2] == 1), 1).otherwise(2))
    found = meetings(filed, sought, (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits)
                     & (F.shiftright(filed["key"], 24) == first_shared))
    return found.select("a", "b", "component_a", "component_b") if grouped else found.select("a", "b")


def _with_component(distinct: DataFrame, components: DataFrame, of: str) -> DataFrame:
    """``distinct`` with the component of its column ``of``; what no link touches is its own."""
    found = components.select(F.col("node").alias(of), F.col("component").alias("found"))
    return (distinct.join(found, of, "left")
            .select("bits", "first_id", F.coalesce("found", of).alias("component")))


def fingerprint_groups(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``bits, first_id, component``: distinct fingerprints with the smallest first id reachable over links."""
    scratch = Scratch(distinct.sparkSession, "fingerprint-groups")
    tied = scratch.store(
        _with_component(distinct, connected_components(star_links(distinct, max_bits)), "first_id"), "tied")
    between = connected_components(linked_pairs(tied, max_bits), "component_a", "component_b")
    return _with_component(tied, between, "component")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: every document with the smallest id reachable over links.

    One row per input row; other columns are ignored. A null text counts as
    empty. A row without id gets the component of documents with its very
    fingerprint, or null when there are none. An empty table gives an empty one.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    marked = scratch.store(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = scratch.store(
        marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).where(F.col("first_id").isNotNull()), "distinct")
    classes = scratch.store(
        fingerprint_groups(distinct, max_bits).select("bits", F.col("component").alias("component_id")), "classes")
    return (marked.join(classes, "bits", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_first_of_group(docs: DataFrame, **options) -> DataFrame:
    """The documents without those that have a near-duplicate group with a smaller id in it.

    Rows repeated under one id count as copies: one of them stays. Rows without id
    cannot be told apart and all stay.
    """
    scratch = Scratch(docs.sparkSession, "first-of-group")
    groups = scratch.store(near_duplicates(docs, **options).select("doc_id", "component_id"), "groups")
    # Stored, so that its size is known: Spark broadcasts a small one and need not shuffle the texts.
    later = scratch.store(
        groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "later")
    kept = docs.join(later, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(read_table(spark, root, "documents"))
