"""Language identification on held-out documents and odd texts."""

from __future__ import annotations

import os

from refilens.llm import language
from refilens.sources.tables import read_table


def test_held_out_accuracy(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    found = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) == docs.count() and all(0 <= r["score"] <= 1 for r in found)
    held = [r for r in found if r["held_out"] and r["lang"] is not None]
    assert len(held) > 150
    assert sum(r["lang_pred"] == r["lang"] for r in held) >= 0.98 * len(held)
    # Hardly any document of a known language is turned away.
    assert language.in_known_language(docs).count() >= 0.99 * docs.count()


def test_odd_texts(spark):
    rows = [(i, "the cat and the dog went to the house " * 3, "en") for i in range(20)]
    rows += [(i, "der Hund und die Katze gehen nach Hause " * 3, "de") for i in range(20, 40)]
    rows += [(50, None, "en"), (51, "", "en"), (52, "123 !?", "de"), (53, "the house and the cat", None),
             (None, "die Katze und der Hund", None), (54, "den Hund " * 50_000, None)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, lang string, score double")
    got = {r["doc_id"]: (r["lang_pred"], r["score"] > 0) for r in language.identify_languages(docs).collect()}
    assert {i: got[i] for i in (50, 51, 52, 53, 54, None)} == {
        50: ("und", False), 51: ("und", False), 52: ("und", False), 53: ("en", True), 54: ("de", True),
        None: ("de", True)}
    unlabelled = docs.where("lang is null")
    assert {r["lang_pred"] for r in language.identify_languages(unlabelled).collect()} == {"und"}
    assert language.identify_languages(docs.where("doc_id = -1")).collect() == []
