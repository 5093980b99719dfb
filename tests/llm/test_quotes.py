"""Conversations rebuilt from quotes. All messages are made up for the test."""

from __future__ import annotations

import random

from refilens.llm.quotes import levels_of, link_quotations


def quoted(text):
    return "\n".join((">" if line.startswith(">") else "> ") + line for line in text.split("\n"))


def linked(spark, rows):
    messages = spark.createDataFrame([(*r, 5) for r in rows], "message_id long, role string, text string, depth int")
    return [tuple(r) for r in link_quotations(messages).collect()]


def test_levels_and_introductions():
    assert levels_of("Hi\n\nAnn wrote:\n> one\n>> two\n> > three\n>\n> four\nend") == [
        ["Hi", "", "", "end"], ["one", "", "", "four", ""], ["two", "three", ""]]
    assert levels_of("") == [[""]]


def test_threads_with_branches(spark):
    pick, texts, parent, rows = random.Random(3), {}, {}, []
    for i in range(1, 400):
        own = f"Message {i}\nsays {pick.random()}"
        if i > 10 and pick.random() < 0.9:
            parent[i] = pick.randrange(max(1, i - 30), i)
            texts[i] = f"{own}\n\nOn Monday, somebody wrote:\n{quoted(texts[parent[i]])}"
        else:
            texts[i] = own
        rows.append((i, "user", texts[i]))
    got = {r[2]: r for r in linked(spark, rows)}
    for i in texts:
        depth, root = 0, i
        while root in parent:
            depth, root = depth + 1, parent[root]
        conversation, level, _, answered, role, text = got[i]
        assert (conversation, level, answered, role) == (root, depth, parent.get(i), "user")
        assert text.startswith(f"Message {i}\n") and ">" not in text and "wrote" not in text


def test_equal_answers_partial_quotes_and_odd_rows(spark):
    rows = [(1, "a", "First question"), (2, "a", "Second question"), (3, "b", "Yes\n> First question"),
            (4, "b", "Yes\n> Second question"), (5, "a", "Why?\n> Yes\n>> Second question"),
            (6, "a", "Long part one\n\nand part TWO"), (7, "b", "ok\n>   and part\n> two"),
            (8, "b", "> never written"), (9, "b", None), (10, "b", ""), (None, "b", "lost\n> First question"),
            (3, "b", "Yes\n> First question"), (12, "c", "x " * 100_000)]
    got = sorted(((r[2], r[0], r[3], r[1]) for r in linked(spark, rows)), key=str)
    want = [(1, 1, None, 0), (2, 2, None, 0), (3, 1, 1, 1), (3, 1, 1, 1), (4, 2, 2, 1), (5, 2, 4, 2), (6, 6, None, 0),
            (7, 6, 6, 1), (8, 8, None, 0), (9, 9, None, 0), (10, 10, None, 0), (None, None, None, 0), (12, 12, None, 0)]
    assert got == sorted(want, key=str)
    assert linked(spark, []) == []
