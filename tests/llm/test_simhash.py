"""Fingerprints against their definition; links and groups against comparing all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from refilens.llm import simhash


def defined_fingerprint(text, k=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(prints):
    """id -> smallest reachable id, linking every two fingerprints at most 4 bits apart."""
    label = {i: i for i in prints}
    changed = True
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_words_one_bit_apart_share_a_codeword():
    errors = simhash.golay_errors()
    assert sorted(set((errors >= 0).sum(1))) == [1, 6]
    words = np.random.default_rng(1).integers(0, 1 << 23, 4000)
    near = simhash.codeword_indices(words, errors)
    for bit in range(23):
        filed = simhash.codeword_indices(words ^ 1 << bit, errors)[:, :1]
        assert (near == filed).any(1).all()


def test_links_are_those_of_all_pairs(spark):
    pick = random.Random(2)
    bits = [pick.getrandbits(64) for _ in range(150)]
    for b in bits[:120]:  # 1 to 6 flipped bits, in any segments
        bits.append(b ^ sum(1 << x for x in pick.sample(range(64), pick.randint(1, 6))))
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(bits)]
    got = simhash.linked_pairs(spark.createDataFrame(rows, "first_id long, bits long")).collect()
    want = {(a, b) for a, b in combinations(range(len(bits)), 2) if (bits[a] ^ bits[b]).bit_count() <= 4}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_large_group_takes_few_links(spark):
    pick = random.Random(6)
    base = pick.getrandbits(64)
    near = {base ^ sum(1 << x for x in pick.sample(range(64), 2)) for _ in range(1000)}  # all within four bits
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(sorted(near))]
    distinct = spark.createDataFrame(rows, "first_id long, bits long")
    assert simhash.star_links(distinct).count() <= 6 * len(rows)
    groups = simhash.fingerprint_groups(distinct)
    assert {r["component"] for r in groups.collect()} == {0}
    assert simhash.linked_pairs(groups).count() == 0


def test_groups_are_those_of_all_pairs(spark):
    pick = random.Random(12)
    bits = {pick.getrandbits(64) for _ in range(30)}
    for _ in range(500):  # chains and stars of up to four flipped bits
        bits.add(pick.choice(sorted(bits)) ^ sum(1 << x for x in pick.sample(range(64), pick.randint(1, 4))))
    prints = dict(enumerate(sorted(bits)))
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in prints.items()]
    got = simhash.fingerprint_groups(spark.createDataFrame(rows, "first_id long, bits long")).collect()
    assert {r["first_id"]: r["component"] for r in got} == groups_by_all_pairs(prints)


def test_groups_of_odd_texts(spark):
    pick = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "  x", "É B c", "É b C", "a b c d " * 40_000]
    for _ in range(25):
        base = pick.choices(words, k=pick.randint(3, 400))
        texts += [" ".join(base), "\n".join(base), " ".join(base[:-1] + ["changed"])]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string, component_id string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: defined_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    want = groups_by_all_pairs(prints)
    assert {i: r["component_id"] for i, r in got.items()} == want
    kept = simhash.keep_first_of_group(docs.unionByName(docs.where("doc_id in (3, 5)")))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))
    assert kept.columns == docs.columns


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (None, "other words here")], "doc_id long, text string")
    got = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(None, 4), (4, 4), (None, None)}
    assert simhash.near_duplicates(docs.where("doc_id = 0")).collect() == []
    assert simhash.keep_first_of_group(docs).count() == 3
