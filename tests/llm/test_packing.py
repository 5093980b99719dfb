"""Token ids against plain encoding; plans against bounds and exhaustive packing."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from refilens.llm import packing
from refilens.llm.tokens import WordEncoder, tokenizer_path

ODD_TEXTS = [
    None, "", " ", "a", "a  b", "a \n b", " x", "x ", "\n", "It's we'LL 12²3½ _x_", " a  ", "é œuvre ß\xa0 x  y",
    "<|endoftext|> q", "\x1c a\x1cb \x1c", "日本 語 text", "Σ ΑΣ ΑΣ. x", "a ́b", "tab\t end\r\n next", "’quoted’ —",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_are_those_of_whole_texts(name):
    encoder = WordEncoder(tokenizer_path(name), cached_pieces=20)
    pick = random.Random(1)
    texts = ODD_TEXTS[1:] + ["".join(pick.choices("ab é.,'s\n\t 1²\xa0—", k=60)) for _ in range(500)]
    for text in texts:
        assert encoder.encode(text) == encoder.encode_plainly(text), repr(text)


def placed_totals(counts, capacity):
    """Checks that the plan puts every piece somewhere without gap or overlap; the number of sequences."""
    plan = packing.plan_sequences(counts, capacity)
    spans = defaultdict(list)
    for length, n in counts.items():
        sequence, offset = plan.place(np.full(n, length), np.arange(n))
        for s, o in zip(sequence.tolist(), offset.tolist()):
            spans[s].append((o, o + length))
    for parts in spans.values():
        parts.sort()
        assert parts[0][0] == 0 and parts[-1][1] <= capacity
        assert all(a[1] == b[0] for a, b in zip(parts, parts[1:]))
    assert sorted(spans) == list(range(plan.sequences))
    return plan.sequences


def test_small_plans_against_exhaustive_packing():
    @lru_cache(maxsize=None)
    def fewest(items, rooms):
        if not items:
            return 0
        first, rest = items[0], items[1:]
        best = 1 + fewest(rest, tuple(sorted(rooms + (12 - first,))))
        for i, room in enumerate(rooms):
            if room >= first:
                best = min(best, fewest(rest, tuple(sorted(rooms[:i] + (room - first,) + rooms[i + 1:]))))
        return best

    pick, extra = random.Random(7), 0
    for _ in range(60):
        items = sorted((pick.randint(1, 12) for _ in range(8)), reverse=True)
        extra += placed_totals(Counter(items), 12) - fewest(tuple(items), ())
    assert extra <= 2


def test_large_plan_reaches_the_lower_bound():
    pick = random.Random(8)
    counts = Counter(min(4096, int(pick.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    total = sum(length * n for length, n in counts.items())
    assert placed_totals(counts, 4096) == -(-total // 4096)


def test_every_token_is_packed_once(spark):
    long = "word again " * 9000
    texts = ODD_TEXTS + [long] + ["one two three"] * 40
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0), (3, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5)
    path = tokenizer_path(packing.TOKENIZER)
    got = packing.pack_documents(docs, path).collect()
    encoder = WordEncoder(path)
    want = Counter()
    for doc_id, text, _ in rows:
        ids = encoder.encode_plainly(text or "") + encoder.pack([1])
        for piece, at in enumerate(range(0, len(ids), 4 * 4096)):
            cut = ids[at:at + 4 * 4096]
            want[doc_id, piece, at // 4, len(cut) // 4, zlib.crc32(cut)] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == want
    spans = defaultdict(list)
    for r in got:
        spans[r["sequence_id"]].append((r["offset"], r["offset"] + r["length"]))
    for parts in spans.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a[1] == b[0] for a, b in zip(parts, parts[1:])) and parts[-1][1] <= 4096
    assert packing.pack_documents(docs.where("length = 1"), path).collect() == []


def test_sequences_hold_the_ids_in_order(spark):
    docs = spark.createDataFrame([(i, "some words " * i) for i in range(20)], "doc_id long, text string")
    path = tokenizer_path(packing.TOKENIZER)
    pieces = packing.Scratch(spark, "test").store(packing.token_pieces(docs, path, capacity=16), "pieces")
    placed = packing.place_pieces(pieces, 16)
    whole = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(placed).collect()}
    for r in placed.collect():
        assert whole[r["sequence_id"]][2 * r["offset"]:2 * (r["offset"] + r["length"])] == bytes(r["ids"])
    assert sum(map(len, whole.values())) == sum(2 * r["length"] for r in placed.collect())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_names_of_special_tokens_get_their_own_ids(name):
    path = tokenizer_path(name)
    plain = Tokenizer.from_file(path)
    special = [token.content for token in plain.get_added_tokens_decoder().values()]
    assert special
    for text in [f"hello {s} q" for s in special] + [special[0] * 3, "".join(special), f"É {special[0]}\n中", "no such name"]:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert WordEncoder(path).encode(text) == np.array(ids, "<u4").tobytes()
