"""Language identification: the language family first, then the languages within it.

Texts are described by how often each hashed three-byte sequence of their letters
occurs. Linear support vector machines tell the families apart two at a time, and
then, inside the family that wins, each pair of its languages. Telling Spanish from
French is thus learned from those two alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.llm.batches import in_small_batches
from refilens.sources.tables import read_table

UNDETERMINED = "und"
SAMPLE_ROWS = 4000
FEATURES = 4096
PASSES = 20
LEAST_SCORE = 0.5

# Two-letter language codes by family. A language not listed is a family of its own.
FAMILIES = {
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

# A-Z become a-z, letters and all bytes beyond ASCII stay, everything else is a space.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def features(text: str) -> np.ndarray:
    """Square roots of the sequence counts of a whole text, scaled to length one."""
    letters = b" ".join((b" " + text.lower().encode("utf-8", "replace") + b" ").translate(_LETTERS_ONLY).split())
    codes = np.frombuffer(b" " + letters + b" ", np.uint8).astype(np.uint32)
    grams = (codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA6B + codes[2:] * 0xC2B2AE35) >> 20
    found = np.sqrt(np.bincount(grams, minlength=FEATURES).astype(np.float32))
    return found / max(float(np.linalg.norm(found)), 1e-9)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def train_machine(rows: np.ndarray, first: np.ndarray, passes: int = PASSES, cost: float = 10.0) -> np.ndarray:
    """Linear support vector machine by dual coordinate descent; positive for rows of the first class."""
    sign = np.where(first, 1.0, -1.0)
    # The smaller class weighs as much as the larger one.
    limit = cost * len(first) / 2 / np.where(first, max(first.sum(), 1), max((~first).sum(), 1))
    norm = np.maximum(np.array([(row * row).sum() for row in rows], np.float32), 1e-9)
    weights, dual = np.zeros(rows.shape[1], np.float32), np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)).tolist():
            step = (1 - sign[i] * float(rows[i] @ weights)) / norm[i]
            now = min(max(dual[i] + step, 0.0), limit[i])
            if now != dual[i]:
                weights += np.float32((now - dual[i]) * sign[i]) * rows[i]
                dual[i] = now
    return weights


class Duels:
    """One machine for each pair of classes; the class that wins most often is chosen."""

    def __init__(self, rows: np.ndarray, classes: np.ndarray):
        self.names = sorted(set(classes.tolist()))
        self.pairs = list(combinations(range(len(self.names)), 2))
        machines = []
        for a, b in self.pairs:
            of_pair = (classes == self.names[a]) | (classes == self.names[b])
            machines.append(train_machine(rows[of_pair], classes[of_pair] == self.names[a]))
        self.machines = np.array(machines, np.float32).reshape(len(self.pairs), rows.shape[1])

    def choose(self, row: np.ndarray) -> tuple[str, float]:
        """The winner, and how surely it won its closest duel (0 to 1)."""
        sure = 1 / (1 + np.exp(-4.0 * (self.machines @ row).astype(float)))
        votes = np.zeros((len(self.names), 2))
        for (a, b), p in zip(self.pairs, sure.tolist()):
            votes[a] += p > 0.5, p
            votes[b] += p <= 0.5, 1 - p
        best = max(range(len(self.names)), key=lambda k: tuple(votes[k]))
        against = [p if a == best else 1 - p for (a, b), p in zip(self.pairs, sure.tolist()) if best in (a, b)]
        return self.names[best], min(against, default=1.0)


class LanguageModel:
    """Families told apart first, then the languages of each family."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray, family_of: Mapping[str, str] = FAMILY_OF):
        families = np.array([family_of.get(x, x) for x in languages.tolist()], dtype=object)
        self.families = Duels(rows, families)
        self.languages = {f: Duels(rows[families == f], languages[families == f]) for f in self.families.names}

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence; undetermined with 0 for a null text or one without letters."""
        if not self.families.names or not has_letter(text):
            return UNDETERMINED, 0.0
        row = features(text)
        family, sure = self.families.choose(row)
        language, surer = self.languages[family].choose(row)
        return language, min(sure, surer)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", *, sample_rows: int = SAMPLE_ROWS,
          family_of: Mapping[str, str] = FAMILY_OF) -> LanguageModel:
    """Fit on a random sample of about ``sample_rows`` labelled texts, an equal part of each language.

    Rows without a language or without letters teach nothing. The sample never
    exceeds twice ``sample_rows``, and only its features come to the driver.
    """
    known = in_small_batches(labelled).where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col(lang_col) == language, sample_rows / len(counts) / count).otherwise(share)

    def described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[[has_letter(t) for t in frame["text"]]]
            yield pd.DataFrame({"lang": frame["lang"], "row": [features(t).tobytes() for t in frame["text"]]})

    draw = F.pmod(F.xxhash64(*labelled.columns), F.lit(1 << 30)) / float(1 << 30)
    sample = (known.where(draw < share).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
              .mapInPandas(described, "lang string, row binary").limit(2 * sample_rows).collect())
    sample.sort()
    languages = np.array([r["lang"] for r in sample], dtype=object)
    rows = np.empty((len(sample), FEATURES), np.float32)
    while sample:  # each row is freed once it is copied: the driver holds the sample once
        last = sample.pop()
        rows[len(sample)] = np.frombuffer(last["row"], np.float32)
    return LanguageModel(rows, languages, family_of)


def predicted(model: LanguageModel, text_col: str = "text") -> Column:
    """Struct of ``lang_pred`` and ``score`` for every whole text."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(F.col(text_col))


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the ids, never used for training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """``doc_id, held_out, lang_pred, score``, learned from the labelled documents that are not held out.

    One row per input row. Texts that are null or have no letter are ``und`` with
    score 0, as is everything when no document has a label.
    """
    model = train(docs.where(~held_out(id_col)).select(id_col, text_col, lang_col), text_col, lang_col)
    return (docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"),
                        predicted(model, text_col).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def in_known_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                      least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents whose language can be told with at least ``least_score``."""
    found = predicted(train(docs.select(text_col, lang_col), text_col, lang_col), text_col)
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= least_score))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with a quarter of them held out from training."""
    return identify_languages(read_table(spark, root, "documents"))
