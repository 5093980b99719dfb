"""Token ids of a corpus in compressed blocks that can be decoded from any position.

Documents lie in ascending order of their ids, about a million tokens to a block.
Each block is compressed by its own grammar (Re-Pair): the most frequent pairs of
neighbouring symbols are replaced by new symbols, again and again, while that
saves space. A rule says which two symbols a new one stands for. With the length
of every symbol's expansion at hand, a reader finds the symbols that cover a
position by summing lengths, and expands only those.

A block is a row of a Parquet table:

* ``part``, ``block``: its place in the order; ``before``: ids before it in its part
* ``doc_ids``, ``doc_tokens``: the documents in it and how many ids each has
* ``symbols``: unsigned 16-bit little-endian; numbers from ``terminals`` on are rules
* ``rules``: two such numbers for each rule; ``lengths``: unsigned 32-bit expansion lengths
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.llm.batches import in_small_batches
from refilens.llm.tokens import tokenizer_path, word_encoder
from refilens.sources.storage import work_root
from refilens.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
BLOCK_TOKENS = 1 << 20
LEAST_COUNT = 12  # a rule takes as much room as it saves on a few uses
LEAST_SAVING = 0.01  # a pass that shortens a block by less is the last one
RULES_A_PASS = 2500
SYMBOLS = 1 << 16
_BUCKET_BITS = 20

BLOCK_SCHEMA = ("part int, block int, before long, doc_ids array<long>, doc_tokens array<long>, "
                "terminals int, symbols binary, rules binary, lengths binary")


def _replace_pairs(symbols: np.ndarray, first_new: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """One pass: the symbols with their most frequent pairs replaced, and the two symbols of each new one."""
    pairs = symbols[:-1].astype(np.uint32) << 16 | symbols[1:]
    buckets = pairs * np.uint32(0x9E3779B1) >> np.uint32(32 - _BUCKET_BITS)
    counts = np.bincount(buckets, minlength=1 << _BUCKET_BITS)
    frequent = np.flatnonzero(counts >= LEAST_COUNT)
    if len(frequent) > most:
        frequent = np.sort(frequent[np.argsort(-counts[frequent], kind="stable")[:most]])
    number = np.full(1 << _BUCKET_BITS, -1, np.int32)
    number[frequent] = np.arange(len(frequent))
    at = np.flatnonzero(number[buckets] >= 0)
    rule = number[buckets[at]]
    # Should pairs share a bucket, one of them is replaced and the others stay.
    chosen = np.zeros(len(frequent), np.uint32)
    chosen[rule] = pairs[at]
    same = pairs[at] == chosen[rule]
    at, rule = at[same], rule[same]
    # Of pairs that overlap in a row, every other one is replaced.
    new_run = np.diff(at, prepend=-2) != 1
    start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
    free = (np.arange(len(at)) - start) % 2 == 0
    at, rule = at[free], rule[free]
    enough = np.bincount(rule, minlength=len(frequent)) >= LEAST_COUNT // 2
    renumbered = np.cumsum(enough) - 1
    at, rule = at[enough[rule]], renumbered[rule[enough[rule]]]
    out = symbols.copy()
    out[at] = first_new + rule
    kept = np.ones(len(out), bool)
    kept[at + 1] = False
    chosen = chosen[enough]
    return out[kept], np.stack([chosen >> 16, chosen & 0xFFFF], 1).astype(np.uint16)


@dataclass
class Grammar:
    """Compressed ids with random access."""

    terminals: int
    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, terminals: int) -> "Grammar":
        symbols, rules = ids.astype(np.uint16), np.zeros((0, 2), np.uint16)
        while len(symbols) > 1:
            most = min(RULES_A_PASS, SYMBOLS - terminals - len(rules))
            if most <= 0:
                break
            shorter, new = _replace_pairs(symbols, terminals + len(rules), most)
            if not len(new):
                break
            saved, symbols, rules = 1 - len(shorter) / len(symbols), shorter, np.concatenate([rules, new])
            if saved < LEAST_SAVING:
                break
        lengths = [1] * terminals
        for a, b in rules.tolist():
            lengths.append(lengths[a] + lengths[b])
        return cls(terminals, symbols, rules, np.array(lengths[terminals:], np.uint32))

    def symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])[self.symbols]

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        while len(inner := np.flatnonzero(symbols >= self.terminals)):
            at = np.arange(len(symbols))
            at[inner] += np.arange(len(inner))
            at = at + np.concatenate(([0], np.cumsum(symbols >= self.terminals)))[:-1] * (symbols < self.terminals)
            out = np.empty(len(symbols) + len(inner), np.uint16)
            out[at] = symbols
            pairs = self.rules[symbols[inner].astype(np.int64) - self.terminals]
            out[at[inner]], out[at[inner] + 1] = pairs[:, 0], pairs[:, 1]
            symbols = out
        return symbols

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only the symbols that cover them are expanded."""
        if start == 0 and stop is None:
            return self._expand(self.symbols)
        ends = np.cumsum(self.symbol_lengths())
        total = int(ends[-1]) if len(ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.zeros(0, np.uint16)
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
        skipped = int(ends[first - 1]) if first else 0
        return self._expand(self.symbols[first:last + 1])[start - skipped:stop - skipped]


def token_blocks(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The documents' ids, each followed by the end id, as blocks in ascending order of document ids."""

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer, 2)
        terminals, end = encoder.tokenizer.get_vocab_size(), encoder.pack([end_id])
        part, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, ids, size = [], [], 0

        def block() -> pd.DataFrame:
            packed = Grammar.of(np.frombuffer(b"".join(ids), "<u2"), terminals)
            return pd.DataFrame({
                "part": [part], "block": [number], "before": [before], "doc_ids": [pd.array(doc_ids, "Int64")],
                "doc_tokens": [[len(x) // 2 for x in ids]], "terminals": [terminals],
                "symbols": [packed.symbols.astype("<u2").tobytes()], "rules": [packed.rules.astype("<u2").tobytes()],
                "lengths": [packed.lengths.astype("<u4").tobytes()]})

        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(encoder.encode(text) + end)
                size += len(ids[-1]) // 2
                if size >= block_tokens:
                    yield block()
                    number, before = number + 1, before + size
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield block()

    named = in_small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = named.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInPandas(blocks, BLOCK_SCHEMA)


def read_documents(blocks: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: every document's ids, decoded from stored blocks.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned
    32-bit little-endian numbers.
    """
    return _decoded(blocks, "ids binary", np.ndarray.tobytes)


def read_checksums(blocks: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: like ``read_documents``, with the unsigned CRC-32 of the ids instead."""
    return _decoded(blocks, "ids_crc32 long", zlib.crc32)


def _decoded(blocks: DataFrame, column: str, value: Callable[[np.ndarray], bytes | int]) -> DataFrame:
    """Every document with a ``value`` of its decoded ids, computed where they are decoded."""
    name = column.split()[0]

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                packed = Grammar(row.terminals, np.frombuffer(row.symbols, "<u2"),
                                 np.frombuffer(row.rules, "<u2").reshape(-1, 2), np.frombuffer(row.lengths, "<u4"))
                ids = packed.decode().astype("<u4")
                ends = np.cumsum(row.doc_tokens)
                starts = ends - row.doc_tokens
                for at in range(0, len(ends), 1000):
                    some = slice(at, at + 1000)
                    yield pd.DataFrame({
                        "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids[some]], "Int64"),
                        "start": starts[some] + row.before + row.earlier, "n_tokens": row.doc_tokens[some],
                        name: [value(ids[a:b]) for a, b in zip(starts[some], ends[some])]})

    # One number for each part that was written; the parts are as many as the tasks were.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b))
                                        .alias("tokens"))
    earlier = totals.selectExpr("part", "sum(tokens) over (order by part) - tokens as earlier")
    return blocks.join(F.broadcast(earlier), "part").mapInPandas(
        documents, f"doc_id long, start long, n_tokens long, {column}")


def write_and_read_back(docs: DataFrame, path: str, tokenizer: str,
                        read: Callable[[DataFrame], DataFrame] = read_documents, **options) -> DataFrame:
    """Write the blocks to ``path`` and return the documents as read from there.

    A null text counts as empty and has only the end id. Rows without an id come
    first and keep a null id; repeated rows are all written. An empty table gives
    an empty one.
    """
    token_blocks(docs, tokenizer, **options).write.parquet(path)
    return read(docs.sparkSession.read.schema(BLOCK_SCHEMA).parquet(path))


def corpus_token_index(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids lie in the token files, how many they are, and their checksum."""
    return write_and_read_back(read_table(spark, root, "documents"), work_root(spark, "token-blocks"),
                               tokenizer_path(TOKENIZER), read_checksums)
