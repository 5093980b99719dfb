"""From raw documents to packed training sequences.

Each stage works on everything that the one before it kept. ``run`` stores every
stage's result in the session's shared folder and reads it again for the next,
so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.llm import language, line_dedup, packing, simhash, tiling
from refilens.llm.tokens import tokenizer_path
from refilens.sources.storage import Scratch
from refilens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that can be told; those without any text go here."""
    return language.in_known_language(docs)


# A document that repeats this share of its text from earlier ones is a near-duplicate as a whole.
REPEATED_SHARE = 0.8


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that occur earlier.

    A document of which a fifth or less is left goes with its remains: they are the
    scraps of a near-duplicate, too short to be recognised as one later.
    """
    before = docs.withColumn("n_chars", F.length("text").cast("long"))
    left = F.length("text").cast("long")
    cleaned = line_dedup.remove_repeated_passages(before)
    return (cleaned.where(F.col("text").rlike(r"\S") & (left > (1 - REPEATED_SHARE) * F.col("n_chars")))
            .withColumn("n_chars", left))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near-duplicates."""
    return simhash.keep_first_of_group(docs, shingle_words=simhash.SHINGLE_WORDS, max_bits=simhash.MAX_BITS)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return tiling.without_leaks(docs, read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each remaining document goes in the training sequences."""
    return packing.pack_documents(docs, tokenizer_path(packing.TOKENIZER))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over the documents under ``root``."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, root), f"stage-{number}")
    return docs
