"""Address parts and rules by example; the model on addresses it was not trained on."""

from __future__ import annotations

import os

from refilens.llm import url_filter as U

CASES = [
    ("http://A.example.com/en/1?x=/fr/", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("https://www.EXAMPLE.com/en/#top", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("https://m.www.example.com/en/x", "m.www.example.com", "/en/x", "www.example.com/en/", "allow"),
    ("ftp://other.com/De", "other.com", "/De", "com/", "allow"),
    ("http://other.com", "other.com", "", None, None),
    ("http://notcom/", "notcom", "/", None, None),
    ("http://x.net/es/1", "x.net", "/es/1", "net/es/", "block"),
    ("http://x.net/es", "x.net", "/es", None, None),
    ("http://h?u=http://x.com/", "h", "", None, None),
    ("x\ny://É.com/a\nb", "É.com", "/a\nb", "com/", "allow"),
    ("no address", "", "", None, "allow"),
    ("://", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://long.org/" + "a/" * 50_000, "long.org", "/" + "a/" * 50_000, None, None),
]


def model():
    labelled = [(a, True) for a in U.BLOCKED_EXAMPLES] + [(a, False) for a in U.ALLOWED_EXAMPLES]
    return labelled, U.AddressModel(*zip(*labelled))


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in U.judge_addresses(pages, model()[1]).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(CASES):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == verdict if verdict else got[i]["verdict"] in ("allow", "block")


def test_accuracy_on_held_out_examples():
    labelled, _ = model()
    right = 0
    for fold in range(4):
        trained = U.AddressModel(*zip(*[x for i, x in enumerate(labelled) if i % 4 != fold]))
        right += sum((trained.score(a) > 0.5) == blocked for i, (a, blocked) in enumerate(labelled) if i % 4 == fold)
    assert right >= 0.8 * len(labelled)


def test_stored_pages(spark):
    rows = U.page_verdicts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).collect()
    bad = ("cheap-pills", "casino-win", "free-bets", "spam-farm", "ads-track", "adult-x")
    assert not any(b in address for b in bad for address in U.BLOCKED_EXAMPLES)
    unruled = [r for r in rows if r["rule"] is None]
    right = [(r["verdict"] == "block") == any(b in r["host"] for b in bad) for r in unruled]
    assert sum(right) >= 0.95 * len(right)
    caught = [r["score"] > 0.5 for r in rows if any(b in r["host"] for b in bad)]
    assert sum(caught) >= 0.9 * len(caught) > 0


def test_empty_table_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "http://x.net/es/1")] * 3 + [(None, None)], "page_id long, url string")
    assert U.judge_addresses(pages.limit(0), model()[1]).collect() == []
    got = U.judge_addresses(pages, model()[1]).select("page_id", "verdict").collect()
    assert sorted(map(tuple, got), key=str) == [(1, "block")] * 3 + [(None, "allow")]
