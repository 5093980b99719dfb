"""Packing tokenised documents into training sequences by minimum bin slack.

Sequences are filled one after the other: a bit set of reachable sums over the
lengths still available finds the fullest combination that holds the longest
remaining piece, and that combination is taken out. Only the number of pieces of
each length matters for this, so the plan is made from one histogram that never
has more entries than a sequence has tokens, whatever the size of the corpus; a
combination is repeated while its lengths last. The pieces are then numbered
within their length, in parallel, and look up their place in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.llm.batches import in_small_batches
from refilens.llm.tokens import tokenizer_path, word_encoder
from refilens.sources.storage import Scratch
from refilens.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
ID_BYTES = 2
CACHED_PIECES = 300_000  # for each Python worker; several share an executor's memory

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids binary, "
                "part int, nth long")


def fullest_combination(counts: Mapping[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take: the longest one, and with it the fullest feasible sum."""
    longest = max(counts)
    room, reach, steps = capacity - longest, 1, []
    mask = (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        left, take = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & mask
            left, take = left - take, take * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


@dataclass
class Plan:
    """For each length, the runs of its pieces that share one place in a repeated combination."""

    runs: dict[int, tuple[np.ndarray, ...]]
    sequences: int

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these numbers among those of their length."""
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths).tolist():
            here = np.flatnonzero(lengths == length)
            first, base, copies, begin = self.runs[length]
            run = np.searchsorted(first, numbers[here], "right") - 1
            within = numbers[here] - first[run]
            sequence[here] = base[run] + within // copies[run]
            offset[here] = begin[run] + within % copies[run] * length
        return sequence, offset


def plan_sequences(counts: Mapping[int, int], capacity: int = SEQUENCE_TOKENS) -> Plan:
    """Fill sequences until no piece is left; ``counts`` has the pieces of each length, 1 to ``capacity``."""
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    runs: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in left}
    sequences = 0
    while left:
        chosen = fullest_combination(left, capacity)
        times = min(left[length] // n for length, n in chosen.items())
        begin = 0
        for length, n in chosen.items():
            runs[length].append((used[length], sequences, n, begin))
            begin += length * n
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequences += times
    return Plan({k: tuple(np.array(v, np.int64).T) for k, v in runs.items()}, sequences)


def token_pieces(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID, capacity: int = SEQUENCE_TOKENS, id_bytes: int = ID_BYTES) -> DataFrame:
    """Every document's ids with the end id behind them, cut where they exceed ``capacity``.

    ``ids`` are little-endian numbers of ``id_bytes`` bytes. ``part`` and ``nth``
    number the pieces of each length: store the result before using them.
    """

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer, id_bytes, CACHED_PIECES)
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = encoder.pack([end_id])
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), capacity * id_bytes)):
                    cut = ids[at:at + capacity * id_bytes]
                    length = len(cut) // id_bytes
                    rows.append((doc_id, piece, at // id_bytes, length, cut, part, seen[length]))
                    seen[length] += 1
            made = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "part", "nth"])
            yield made.astype({"doc_id": "Int64"})

    named = in_small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return named.mapInPandas(pieces, PIECE_SCHEMA)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Stored pieces with their ``sequence_id`` and their ``offset`` in it; offsets leave no gap."""
    per_part = pieces.groupBy("length", "part").agg(F.max("nth").alias("last"))
    counts = pieces.groupBy("length").count()
    plan = plan_sequences({r["length"]: r["count"] for r in counts.collect()}, capacity)
    # Pieces of a length are numbered through, part by part.
    earlier = per_part.selectExpr(
        "length", "part", "sum(last + 1) over (partition by length order by part) - last - 1 as earlier")

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            number = (frame.pop("earlier") + frame.pop("nth")).to_numpy()
            frame["sequence_id"], frame["offset"] = plan.place(frame["length"].to_numpy(), number)
            yield frame

    numbered = pieces.join(earlier, ["length", "part"]).drop("part")
    kept = [f for f in numbered.schema.fields if f.name not in ("earlier", "nth")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", sequence_id long, offset long"
    return numbered.mapInPandas(places, schema)


def sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the training sequences, from placed pieces that still have their ids."""
    return (placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts, binary(''), (all, p) -> concat(all, p.ids))").alias("ids")))


def checksum(ids: str, id_bytes: int = ID_BYTES):
    """Unsigned CRC-32 of ids written as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("long")
    def crc(column: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.frombuffer(x, f"<u{id_bytes}").astype("<u4").tobytes()) for x in column],
                         dtype="int64")

    return crc(F.col(ids))


def pack_documents(docs: DataFrame, tokenizer: str, **options) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: where each piece of a document goes.

    The encoded pieces themselves stay in the session's shared folder. A null text
    is an empty one, whose only id is the end id; a repeated row is packed again;
    a row without id keeps a null id; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.store(token_pieces(docs, tokenizer, **options), "pieces")
    short = pieces.withColumn("ids_crc32", checksum("ids", options.get("id_bytes", ID_BYTES))).drop("ids")
    placed = place_pieces(short, options.get("capacity", SEQUENCE_TOKENS))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_path(TOKENIZER))
