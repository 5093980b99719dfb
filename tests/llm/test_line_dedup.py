"""Repeated passages against a plain scan over all windows."""

from __future__ import annotations

import random

from refilens.llm.line_dedup import remove_repeated_passages


def cleaned_plainly(docs):
    """The definition, one document after the other; ids are unique here."""
    seen, out = {}, {}
    for doc_id, text in sorted(docs):
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for a, b, c in zip(full, full[1:], full[2:]):
            key = tuple(lines[i].strip() for i in (a, b, c))
            if key not in seen:
                seen[key] = (doc_id, c)
            else:
                first_doc, last = seen[key]
                gone.update(range(max(a, last + 1) if first_doc == doc_id else a, c + 1))
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_random_texts_with_shared_passages(spark):
    pick = random.Random(3)
    passages = [[f"p{k} line {i}" for i in range(pick.randint(2, 7))] for k in range(12)]
    docs = []
    for doc_id in range(300):
        lines = []
        for _ in range(pick.randint(0, 6)):
            lines += pick.choice(passages) if pick.random() < 0.5 else [f"own {pick.random()}", pick.choice(["", " ", "a"])]
        docs.append((doc_id, "\n".join(lines)))
    docs.append((999, "\n".join(["same"] * 5000)))
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, first string")
    got = remove_repeated_passages(frame)
    assert got.columns == frame.columns
    assert {r["doc_id"]: r["text"] for r in got.collect()} == cleaned_plainly(docs)


def test_odd_rows(spark):
    passage = "one\ntwo\nthree"
    rows = [(None, passage), (None, passage), (5, f"  one \n\ntwo\nthree\nmore"), (6, None), (7, ""), (8, "one\ntwo")]
    frame = spark.createDataFrame(rows + [(5, "another text")], "doc_id long, text string")
    got = sorted(map(str, (tuple(r) for r in remove_repeated_passages(frame).collect())))
    want = [(5, "  one \n\ntwo\nthree\nmore"), (None, ""), (None, ""),
            (6, None), (7, ""), (8, "one\ntwo"), (5, "another text")]
    assert got == sorted(map(str, want))
    assert remove_repeated_passages(frame.where("doc_id = 0")).collect() == []


def test_long_lines_repeat_in_part_or_whole(spark):
    pick = random.Random(8)
    sentence = lambda n: " ".join(f"w{pick.randrange(10**6)}" for _ in range(n)) + "."
    one, endless = " ".join(sentence(12) for _ in range(5)), sentence(60)
    own, short = " ".join(sentence(11) for _ in range(3)), sentence(14)
    docs = [(1, one), (2, one), (3, f"{own} {one}"), (4, endless), (5, f"top\n\t{endless} \nend"), (6, short), (7, short),
            (8, "\u00a0\u2028 \t" + own.replace(" ", "\u00a0", 3) + "\r\n \t\n" + endless)]
    got = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"].strip() for r in got.collect()}
    assert texts == {1: one, 2: "", 3: own, 4: endless, 5: "top\nend", 6: short, 7: short,
                     8: ("\u00a0\u2028 \t" + own.replace(" ", "\u00a0", 3) + "\r\n \t").strip()}


def test_clashing_column_names(spark):
    frame = spark.createDataFrame([(i, "one\ntwo\nthree", i, i, i, i) for i in range(2)],
                                  "doc_id long, text string, removed_spans int, removed_doc int, doc int, spans int")
    got = remove_repeated_passages(frame)
    assert got.columns == frame.columns
    assert sorted(map(tuple, got.collect())) == [(0, "one\ntwo\nthree", 0, 0, 0, 0), (1, "", 1, 1, 1, 1)]
