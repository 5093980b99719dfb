"""Tiles against a plain greedy search; leaks planted in texts made up for the test."""

from __future__ import annotations

import random

import numpy as np

from refilens.llm import tiling


def tiled_plainly(item, text, least):
    item, text, covered = list(item), list(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return covered
        covered += n
        item[i:i + n], text[j:j + n] = ["used"] * n, ["gone"] * n


def test_tiles_are_those_of_a_plain_search():
    pick = random.Random(5)
    for _ in range(150):
        item = [pick.randint(1, 6) for _ in range(pick.randint(1, 20))]
        text = [pick.randint(1, 6) for _ in range(pick.randint(0, 40))]
        assert tiling.covered_words(np.array(item), np.array(text, np.int64), 3) == tiled_plainly(item, text, 3)


def test_reordered_and_edited_passages_are_found_and_others_kept(spark):
    pick = random.Random(6)
    words = [f"word{i}" for i in range(400)]
    items = [(k, " ".join(pick.choices(words, k=40))) for k in range(30)] + [(90, "too short"), (91, None), (92, "")]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    halves = items[3][1].split()[20:] + ["between"] + items[3][1].split()[:20]
    edited = items[4][1].split()
    edited[9] = edited[25] = "changed"
    docs = [(0, f"{prose(50)} {items[2][1].upper()}, {prose(9000)}"), (1, " ".join(halves)), (2, " ".join(edited)),
            (3, " ".join(items[5][1].split()[:25])), (4, prose(3000)), (5, None), (6, ""), (7, "too short"),
            (None, items[6][1] + ". " + items[7][1])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items + items[:3], "item_id long, text string")
    want = {(0, 2), (1, 3), (2, 4), (None, 6), (None, 7)}
    for table_bits in (tiling.TABLE_BITS, 8):  # a table this small lets every document through
        got = tiling.benchmark_leaks(frame, benchmark, table_bits=table_bits).collect()
        assert len(got) == len(want) and {(r["doc_id"], r["item_id"]) for r in got} == want
    kept = tiling.without_leaks(frame, benchmark)
    assert kept.columns == frame.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6, 7]
    assert tiling.benchmark_leaks(frame, benchmark.where("item_id = 1000")).collect() == []


def test_leaks_are_those_of_comparing_every_pair(spark):
    pick = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    items = [(k, " ".join(pick.choices(words, k=pick.randint(5, 14)))) for k in range(25)]
    texts = []
    for i in range(120):
        parts = [" ".join(pick.choices(words, k=pick.randint(0, 30))) for _ in range(2)]
        copied = pick.choice(items)[1].split()
        start = pick.randint(0, 4)
        texts.append((i % 100, " ".join([parts[0], *copied[start:], parts[1], *copied[:start]])))
    # Extra columns have the names of the search's own.
    frame = spark.createDataFrame([(i, t, "x", 5) for i, t in texts], "doc_id long, text string, row string, seeds int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def runs(text):
        return {tuple(text.split()[i:i + 5]) for i in range(len(text.split()) - 4)}

    want = []
    for i, text in texts:
        for k, item in items:
            if runs(text) & runs(item):
                share = tiled_plainly(item.split(), text.split(), tiling.TILE_WORDS) / len(item.split())
                want += [(i, k, share)] if share >= tiling.COVERAGE else []
    assert sorted(map(tuple, tiling.benchmark_leaks(frame, benchmark).collect())) == sorted(want) and want
    kept = tiling.without_leaks(frame, benchmark)
    assert kept.columns == frame.columns and kept.count() < len(texts)
    assert tiling.without_leaks(frame, benchmark.limit(0)).count() == len(texts)
    assert tiling.without_leaks(frame.limit(0), benchmark).count() == 0
