"""Near words and forms against comparing every two words."""

from __future__ import annotations

import random
from collections import Counter

from refilens.llm import spelling


def one_edit(a, b):
    """By definition: one code point inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def defined_forms(counts, ratio=2):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None) for w in counts}


def made_up_words(pick, count, letters="abé"):
    words = {"".join(pick.choices(letters, k=pick.randint(2, 9))) for _ in range(count)}
    return {w: pick.choice([3, 4, 8, 17, 100]) for w in words}


def test_forms_are_those_of_all_pairs(spark):
    counts = made_up_words(random.Random(1), 900)
    words = spark.createDataFrame(list(counts.items()), "word string, n int")
    got = [tuple(r) for r in spelling.spelling_forms(words).collect()]
    assert len(got) == len(counts) and set(got) == defined_forms(counts)


def test_crowded_runs_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(spelling, "RUN_ROWS", 40)
    words = ["begin" + w for w in made_up_words(random.Random(2), 700)] + ["x", "xy", "y"]
    got = [frozenset(r) for r in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    want = {frozenset((a, b)) for a in words for b in words if len(b) > 1 < len(a) and one_edit(a, b)}
    assert len(got) == len(set(got)) and {g for g in got if min(map(len, g)) > 1} == want


def test_words_of_texts(spark):
    texts = [None, "", "Über-ALLES naïve naïve NAÏVE x1y", "alles alles\nshort shor", "é" * 100_000, "naïveté naïve alles"]
    rows = [(i, t, 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    got = dict(map(tuple, spelling.word_counts(docs, least_count=1).collect()))
    # Only A-Z are lower-cased, so the capital Ï makes another word.
    assert got == Counter({"alles": 4, "naïve": 3, "naÏve": 1, "short": 1, "é" * 100_000: 1, "naïveté": 1})


def test_odd_rows(spark):
    words = spark.createDataFrame([(None, 4, 1), ("words", None, 1), ("words", 3, 1), ("words", 4, 2), ("wordy", 20, 0)],
                                  "word string, n int, form int")
    assert {tuple(r) for r in spelling.spelling_forms(words).collect()} == {
        ("words", "wordy", "wordy", 7, 1, 20), ("wordy", None, "wordy", 20, 1, None)}
    assert spelling.spelling_forms(words.where("n > 99")).collect() == []
