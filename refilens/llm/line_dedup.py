"""Removing passages that repeat across a corpus, by overlapping windows of three lines.

Lines of more than 16 words, often whole paragraphs, are cut into shorter ones
first, at sentence ends where possible, so that a repeated line of 50 words fills
a window by itself. Every three consecutive lines are hashed. Where a window occurs more than once
in the whole corpus, its first occurrence (smallest document id, then position)
stays and the lines of all others go; windows that overlap cover longer
passages together. White space around lines does not matter, and blank lines do
not count as lines, but go when they lie inside a removed passage.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refilens.llm.batches import in_small_batches
from refilens.sources.storage import Scratch
from refilens.sources.tables import read_table

WINDOW_LINES = 3
# Read alike by Java and Python: the rest of a line if it has up to 16 words, else 10 to 15 words up to a sentence
# end, else 16 words. Cuts at sentence ends fall alike in equal passages, whatever stands before them.
PIECE = (r"[ \t]*+(?:[^ \t]++[ \t]*+){1,16}(?![\s\S])"
         r"|[ \t]*+(?:[^ \t]++[ \t]++){9,14}?[^ \t]*[.!?](?![^ \t])[ \t]*+"
         r"|[ \t]*+(?:[^ \t]++[ \t]*+){1,16}")
_PIECE = re.compile(PIECE)


def line_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, h1, h2, first, last``: each window's 128-bit hash and the pieces of lines it spans."""
    pieces = F.flatten(F.transform(F.split(F.col(text_col), "\n"), lambda line: F.when(
        line.rlike(r"[^ \t]"), F.regexp_extract_all(line, F.lit(PIECE), F.lit(0))).otherwise(F.array(line))))
    numbered = F.transform(pieces, lambda line, at: F.struct(
        F.regexp_replace(line, r"^\s+|\s+$", "").alias("line"), at.alias("at")))
    full = docs.select(document_key(id_col, text_col).alias("doc"),
                       F.filter(numbered, lambda x: x["line"] != "").alias("full"))
    shifted = [F.slice("full", k + 1, F.greatest(F.size("full") - WINDOW_LINES + 1, F.lit(0)))
               for k in range(WINDOW_LINES)]
    zipped = full.select("doc", F.explode(F.arrays_zip(*[s.alias(f"l{k}") for k, s in enumerate(shifted)])).alias("w"))
    lines = [F.col(f"w.l{k}.line") for k in range(WINDOW_LINES)]
    return zipped.select("doc", F.xxhash64(*lines).alias("h1"), F.xxhash64(*reversed(lines)).alias("h2"),
                         F.col("w.l0.at").alias("first"), F.col(f"w.l{WINDOW_LINES - 1}.at").alias("last"))


def document_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart by id and text; a null id is one more id, equal rows are one document."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.coalesce(F.col(id_col), F.lit(0)).alias("id"),
                    F.xxhash64(text_col).alias("text"))


@F.pandas_udf(T.StringType())
def _without_lines(texts: pd.Series, spans: pd.Series) -> pd.Series:
    kept = []
    for text, removed in zip(texts, spans):
        if removed is not None:
            gone = {at for s in removed for at in range(s["first"], s["last"] + 1)}
            lines, at = [], 0
            for line in text.split("\n"):
                pieces = _PIECE.findall(line) or [line]
                left = [piece for k, piece in enumerate(pieces, at) if k not in gone]
                at += len(pieces)
                if left:
                    lines.append("".join(left))
            text = "\n".join(lines)
        kept.append(text)
    return pd.Series(kept, dtype="object")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, in all their columns, without the lines of later occurrences.

    Every row stays, possibly with an empty text. A null or shorter text is left
    as it is. Rows that are equal in id and text are one document and keep the
    same lines. Within a document that repeats one short line over and over, as
    many lines as a window has remain.
    """
    scratch = Scratch(docs.sparkSession, "line-windows")
    windows = scratch.store(line_windows(docs, id_col, text_col), "windows")
    # Stored, so that the join reads both sides as they are and can split a crowded window.
    repeated = scratch.store(
        windows.groupBy("h1", "h2")
        .agg(F.min(F.struct("doc", "first", "last")).alias("kept"),
             (F.count(F.lit(1)) > 1).alias("repeats")).where("repeats").drop("repeats"), "repeated")
    later = (windows.join(repeated, ["h1", "h2"])
             .where((F.col("doc") != F.col("kept.doc")) | (F.col("first") != F.col("kept.first")))
             .withColumn("first", F.when(F.col("doc") == F.col("kept.doc"),
                                         F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))))
    removed = scratch.store(
        later.where("first <= last").groupBy("doc")
        .agg(F.collect_set(F.struct("first", "last")).alias("spans")), "removed")
    # The spans grow with the corpus, so they are merged with the texts at every size, never broadcast.
    # The documents' own columns stay together in one, so their names clash with nothing.
    whole = in_small_batches(docs).select(document_key(id_col, text_col).alias("doc"), F.struct("*").alias("row"))
    row = F.col("row")
    cleaned = _without_lines(row[text_col], F.col("spans"))
    return whole.join(removed.hint("merge"), "doc", "left").select(
        *[(cleaned if c == text_col else row[c]).alias(c) for c in docs.columns])


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of three lines, or one long line, that occur earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, root, "documents"))
