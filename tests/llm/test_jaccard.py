"""Groups against comparing the word n-grams of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from refilens.llm import jaccard


def defined_set(text, k=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def defined_groups(texts):
    sets = {i: defined_set(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    links = [(a, b) for a in texts for b in texts if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i]) for i in texts}


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.random()}"
    return words


def groups(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component int")
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_groups(docs, **options).collect()}


def test_groups_are_those_of_all_pairs(spark):
    pick = random.Random(8)
    passage = [f"common{i}" for i in range(60)]
    texts = {}
    for _ in range(40):  # near copies around the threshold, also chains of them
        words = [f"w{pick.randrange(400)}" for _ in range(pick.randint(5, 300))] + passage * pick.randint(0, 1)
        for _ in range(pick.randint(1, 9)):
            texts[len(texts)] = " ".join(words)
            words = edited(pick, words, pick.randint(0, 1 + len(words) // 90))[pick.randint(0, 2):]
    assert len({g for _, g in defined_groups(texts).values()}) < len(texts) - 50
    assert groups(spark, texts) == defined_groups(texts)


def test_odd_texts(spark):
    texts = dict(enumerate([None, "", " \t\n", "One", "one", " ONE\n", "a b c", "A b\tc", "É b c", "é b c",
                            "a b c d " * 40_000, "a b c d " * 30_000, "a b c d", None]))
    assert groups(spark, texts) == defined_groups(texts)


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (None, "other words here"), (4, "a b"), (None, None)],
                                 "doc_id long, text string")
    got = sorted(map(str, map(tuple, jaccard.similar_groups(docs).collect())))
    assert got == sorted(["(None, 1, 4)", "(4, 1, 4)", "(None, 1, None)", "(4, 1, 4)", "(None, 0, None)"])
    assert jaccard.similar_groups(docs.where("doc_id = 0")).collect() == []


def test_prefixes_of_similar_sets_share_enough():
    pick = np.random.default_rng(3)
    counts = pick.integers(0, 50, jaccard.COUNTERS)
    for _ in range(300):
        union = np.unique(pick.integers(0, 1 << 63, pick.integers(2, 200)).astype(np.uint64))
        only = pick.permutation(len(union))[:int(len(union) * 0.15)]
        cut = pick.integers(0, len(only) + 1)
        a, b = np.delete(union, only[:cut]), np.delete(union, only[cut:])
        both = len(np.intersect1d(a, b))
        if 100 * both < 85 * len(union):
            continue
        (one, share), (other, share_b) = (jaccard.prefix_of(x, counts, 20, 85) for x in (a, b))
        share, must = min(share, share_b), -(-85 * (len(a) + len(b)) // 185)
        assert len(np.intersect1d(one[:len(a) - must + share], other[:len(b) - must + share])) >= share > 0
