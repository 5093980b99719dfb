"""Grouping the spelling variants of a corpus: words one edit apart, and the commonest form of each.

Two words are near when exactly one code point is inserted, deleted or replaced.
That is so when their common prefix and common suffix together reach the length of
the longer word minus one. The lengths are found densely: words stand in matrices
of code points, padded at the right for prefixes and at the left for suffixes, and
whole blocks of them are compared at a time.

Only blocks that can hold near words are compared. One edit leaves the larger half
of the rest in one piece, so near words share a prefix or a suffix of half the longer
one's length. Words sorted by these halves form runs; a tile is a block of a run
against another block of it. Runs longer than a block are dealt out to several tasks
by pairs of blocks, so a very common beginning burdens none of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refilens.sources.storage import Scratch

LEAST_LENGTH = 5
LEAST_COUNT = 3
FORM_RATIO = 2
WORD_PATTERN = "[a-zÀ-ÿ]+"  # after A-Z are lower-cased
RUN_ROWS = 2_000  # longer runs are split over tasks
TILE_ROWS = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, text_col: str = "text", *, least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the words of all texts with A-Z lower-cased, where long and frequent enough. Null texts have none."""
    plain = F.translate(F.col(text_col), _UPPER, _LOWER)
    words = docs.select(F.explode(F.regexp_extract_all(plain, F.lit(WORD_PATTERN), 0)).alias("word"))
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def _halves(words: DataFrame) -> DataFrame:
    """Each word under its halves: as the longer word of a pair, and as the shorter one of a longer by one."""
    length = F.length("word")
    rows = []
    for more in (0, 1):
        longer = length + more
        half = F.floor(longer / 2).cast("int")
        rows += [F.struct(longer.alias("longer"), F.lit(False).alias("suffix"),
                          F.col("word").substr(F.lit(1), half).alias("half")),
                 F.struct(longer.alias("longer"), F.lit(True).alias("suffix"),
                          F.col("word").substr(length - half + 1, half).alias("half"))]
    return words.select("word", F.explode(F.array(*rows)).alias("run")).select("run", "word")


def _matrix(words: list[str], width: int, from_right: bool) -> np.ndarray:
    """Code points of the words, padded with zeros after the last or before the first one."""
    padded = "".join([w.rjust(width, "\0") if from_right else w.ljust(width, "\0") for w in words])
    return np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), width)


def one_edit_apart(one: list[str], other: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For all pairs of two blocks of words: whether one edit separates them, and the length of their common prefix."""
    lengths = np.array([len(w) for w in one]), np.array([len(w) for w in other])
    width = int(max(lengths[0].max(), lengths[1].max()))
    shared = []
    for from_right in (False, True):
        a, b = _matrix(one, width, from_right), _matrix(other, width, from_right)
        running, total = np.ones((len(one), len(other)), bool), np.zeros((len(one), len(other)), np.int32)
        for i in range(width - 1, -1, -1) if from_right else range(width):
            running &= (a[:, i][:, None] == b[:, i]) & (a[:, i][:, None] != 0)
            if not running.any():
                break
            total += running
        shared.append(total)
    longer = np.maximum(lengths[0][:, None], lengths[1])
    gap = np.abs(lengths[0][:, None] - lengths[1])
    same = (gap == 0) & (shared[0] == longer)
    return (gap <= 1) & ~same & (shared[0] + shared[1] >= longer - 1), shared[0]


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among rows sorted by ``run``: every block against itself and the following ones of its last run."""
    rows: list[tuple] = []

    def compare(end: int) -> pa.RecordBatch:
        """Near words among the first ``end`` rows, which are complete runs."""
        found: list[tuple[str, str]] = []
        for at in range(0, end, TILE_ROWS):
            block = rows[at:min(at + TILE_ROWS, end)]
            to = at
            while to < end and (to == at or rows[to][0] == block[-1][0]):
                other = rows[to:min(to + TILE_ROWS, end)]
                near, prefix = one_edit_apart([r[2] for r in block], [r[2] for r in other])
                for i, j in zip(*(x.tolist() for x in np.nonzero(near))):
                    (run, side, a), (run_b, side_b, b) = block[i], other[j]
                    if run != run_b or at + i >= to + j:
                        continue
                    longer, suffix, half = run[:3]
                    if max(len(a), len(b)) != longer or suffix and prefix[i, j] >= len(half):
                        continue  # found in the run of another length, or by the common prefix already
                    if run[3] != run[4] and side == side_b:
                        continue  # both of one part: found in the tile of that part with itself
                    found.append((a, b))
                to += TILE_ROWS
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], names=["a", "b"])

    for batch in batches:
        fields = [batch.column(name).to_pylist() for name in ("longer", "suffix", "half", "row", "column", "side", "word")]
        rows += [(run, side, word) for *run, side, word in zip(*fields)]
        last = len(rows) - 1
        start = last
        while start > 0 and rows[start - 1][0] == rows[last][0]:
            start -= 1
        if start > 0:  # the last run may go on in the next batch
            yield compare(start)
            del rows[:start]
    if rows:
        yield compare(len(rows))


def near_words(words: DataFrame) -> DataFrame:
    """``a, b``: each pair of distinct words one edit apart, once, in either order. Words need two code points or more.

    ``words`` has a column ``word`` without repeats or nulls.
    """
    scratch = Scratch(words.sparkSession, "near-words")
    held = scratch.store(_halves(words), "halves")
    crowded = (held.groupBy("run").count().where(F.col("count") > RUN_ROWS)
               .select("run", F.ceil(F.col("count") / RUN_ROWS).cast("int").alias("parts")))
    # A run in p parts makes a tile of every two parts, and of each part with itself.
    parts = F.coalesce("parts", F.lit(1))
    side = F.pmod(F.xxhash64("word"), parts).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.struct(
        F.least(F.col("side"), x).alias("row"), F.greatest(F.col("side"), x).alias("column")))
    dealt = (held.join(crowded, "run", "left").withColumn("parts", parts).withColumn("side", side)
             .select("run.*", "side", "word", F.explode(tiles).alias("tile"))
             .select("longer", "suffix", "half", "tile.row", "tile.column", "side", "word"))
    keys = ["longer", "suffix", "half", "row", "column"]
    return (dealt.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_tiled, "a string, b string"))


def spelling_forms(words: DataFrame, *, ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for a table of words and their counts ``n``.

    ``n_near`` is the number of near words. ``form`` is the near word of largest
    ``n`` (ties: the smallest by code points) where that is at least ``ratio`` times
    the word's own, else null. ``root`` follows the forms to the last one. Rows with
    a null word or count are left out, and counts of a repeated word are added up.
    An empty table gives an empty one.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    counted = scratch.store(words.select("word", F.col("n").cast("long").alias("n")).dropna()
                            .groupBy("word").agg(F.sum("n").alias("n")), "words")
    pairs = scratch.store(near_words(counted.select("word")), "pairs")
    ends = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("other")))).alias("e"))
    near = (ends.select("e.*").join(counted.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                 F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")))
    takes_form = -F.col("best.less") >= ratio * F.col("n")
    forms = scratch.store(
        counted.join(near, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                F.when(takes_form, F.col("best.other")).alias("form"),
                F.when(takes_form, -F.col("best.less")).alias("form_n")), "forms")
    return (forms.join(_roots(forms, scratch), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word, root`` of words with a form: each round looks up the form's own root, which doubles the way gone.

    Counts grow along the way, so there are no circles.
    """
    roots = scratch.store(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), "roots-0")
    for number in range(1, 64):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = scratch.store(roots.join(ahead, "root", "left")
                              .select("word", F.coalesce("further", "root").alias("root"),
                                      F.col("further").isNotNull().alias("moved")), f"roots-{number}")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots
    raise AssertionError("counts double with each form, so 64 rounds cannot be needed")
