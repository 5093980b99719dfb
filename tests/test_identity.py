"""Identity resolution rules and connected persons against a brute-force union-find."""

from __future__ import annotations

import pandas as pd
import pytest

from refilens.operators import identity as I
from refilens.operators.joins import find_hot_keys
from refilens.sources.schemas import BORROWER_INFORMATION
from refilens.sources.tables import read_table

from conftest import ODD, SF_SMALL
from plans import plan_text


def _rec(bid, email, phone):
    return (bid, "F", "L", email, phone, bid + 100, "C", "S", 700)


def test_exact_match_rules(spark):
    # Made-up contact details for the test.
    rows = [
        _rec(1, "a@x.example", "555-1"), _rec(2, "a@x.example", "555-1"),  # same email and phone: one entity
        _rec(3, "b@x.example", "555-2"), _rec(4, "b@x.example", "555-9"),  # same email only: two
        _rec(5, None, "555-3"), _rec(6, None, "555-3"),  # same phone, NULL emails: two
        _rec(7, "", "555-4"), _rec(8, "", "555-4"),  # empty email never matches
        _rec(9, "A@x.example", "555-1"),  # case matters
    ]
    df = spark.createDataFrame(rows + [rows[0]], BORROWER_INFORMATION)
    out = {r.borrower_id: (r.match_id, r.match_rule) for r in I.resolve_identities(df).collect()}
    assert len(I.resolve_identities(df).collect()) == 9
    assert out[1] == (1, "ExactMatch") and out[2] == (1, "ExactMatch")
    assert out[3] == (3, None) and out[4] == (4, None)
    assert out[5] == (5, None) and out[6] == (6, None)
    assert out[7] == (7, None) and out[8] == (8, None)
    assert out[9] == (9, None)


def test_hashing_does_not_change_match_ids(spark):
    df = spark.createDataFrame([_rec(1, "a@x.example", "1"), _rec(2, "a@x.example", "1")], BORROWER_INFORMATION)
    resolved = I.resolve_identities(df)
    hashed = I.hash_fields(resolved, ("email", "phone")).collect()
    assert {r.match_id for r in hashed} == {1}
    assert len({r.email for r in hashed}) == 1 and len(hashed[0].email) == 64


def _components_brute_force(pdf: pd.DataFrame) -> dict[int, tuple[int, int]]:
    parent: dict[int, int] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    ids = [int(b) for b in pdf["borrower_id"].dropna().unique()]
    for b in ids:
        parent[b] = b
    for col in ("email_key", "phone_key"):
        first_by_key: dict[str, int] = {}
        for b, k in zip(pdf["borrower_id"], pdf[col]):
            if k is None or pd.isna(k) or pd.isna(b):
                continue
            if k in first_by_key:
                union(first_by_key[k], int(b))
            else:
                first_by_key[k] = int(b)
    roots = {b: find(b) for b in ids}
    sizes = pd.Series(list(roots.values())).value_counts().to_dict()
    return {b: (min(x for x in ids if roots[x] == r), sizes[r]) for b, r in roots.items()}


@pytest.mark.parametrize("root", [SF_SMALL, ODD], ids=["sf0.001", "odd"])
def test_connected_persons_match_union_find(spark, root):
    borrowers = read_table(spark, root, "borrower_information")
    keys = I.identity_keys(borrowers).select("borrower_id", "email_key", "phone_key").toPandas()
    want = _components_brute_force(keys)
    got = {r.borrower_id: (r.component_id, r.component_size) for r in I.connected_persons(borrowers).collect()}
    assert got == want


def test_long_chain_is_followed_to_the_end(spark):
    # Records 1..12 linked alternately by shared e-mail and shared phone (made-up values).
    rows = []
    for i in range(1, 13):
        email = f"e{(i + 1) // 2}@x.example"
        phone = f"555{i // 2:04d}"
        rows.append(_rec(i, email, phone))
    df = spark.createDataFrame(rows, BORROWER_INFORMATION)
    out = {r.borrower_id: (r.component_id, r.component_size) for r in I.connected_persons(df).collect()}
    assert set(out.values()) == {(1, 12)}


def test_keys_are_shuffled_once(spark):
    df = spark.createDataFrame([_rec(1, "a@x.example", "1"), _rec(2, "a@x.example", "2")], BORROWER_INFORMATION)
    assert plan_text(I._links(df), "simple").count("Exchange hashpartitioning(key") == 1


def test_crowded_keys_link_all_their_holders(spark, monkeypatch):
    # Made-up records: 40 share one phone, some of them an e-mail with one of the others.
    rows = [_rec(i, f"e{i % 50}@x.example", "5550000000" if i < 40 else None) for i in range(1, 71)]
    df = spark.createDataFrame(rows + rows[:5], BORROWER_INFORMATION)
    want = _components_brute_force(I.identity_keys(df).toPandas())
    crowded = []
    monkeypatch.setattr(I, "find_hot_keys", lambda held, keys: crowded.append(find_hot_keys(held, keys, 10)) or crowded[-1])
    got = {r.borrower_id: (r.component_id, r.component_size) for r in I.connected_persons(df).collect()}
    assert got == want and [key for key, _ in crowded[0]] == ["p:5550000000"]


def test_dedupe_keeps_one_row_per_entity(spark):
    audience = spark.createDataFrame(
        [(1, "A B", 1.5, 100.0, "Immediate Action"), (2, "A C", 1.6, 100.0, "Immediate Action"),
         (2, "A C", 1.1, 300.0, "Hot Lead"), (3, None, 1.0, None, "Hot Lead")],
        "borrower_id long, name string, rate_spread double, monthly_savings_est double, marketing_category string")
    resolved = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "borrower_id long, match_id long")
    out = sorted(tuple(r) for r in I.dedupe_by_identity(audience, resolved).collect())
    assert out == [(1, 2, "A C", 1.1, 300.0, "Hot Lead"), (3, 3, None, 1.0, None, "Hot Lead")]


def test_arms_are_balanced_stable_and_unrelated_between_tests(spark):
    people = spark.range(10_000).withColumnRenamed("id", "match_id")
    arms = people.select("match_id", I.test_arm("one", "match_id").alias("a"), I.test_arm("two", "match_id").alias("b"))
    sizes = {(r["a"], r["b"]): r["count"] for r in arms.groupBy("a", "b").count().collect()}
    assert set(sizes) == {(a, b) for a in "AB" for b in "AB"} and all(abs(n - 2500) < 250 for n in sizes.values())
    some = arms.where("match_id % 7 = 3").repartition(5)
    again = people.where("match_id % 7 = 3").select("match_id", I.test_arm("one", "match_id").alias("a"))
    assert some.select("match_id", "a").exceptAll(again).count() == 0
