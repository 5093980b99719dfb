"""Exact round trips through the grammar and through written blocks."""

from __future__ import annotations

import random
import zlib

import numpy as np

from refilens.llm import token_blocks as B
from refilens.llm.tokens import WordEncoder, tokenizer_path


def test_grammar_round_trip_and_random_access():
    pick = np.random.default_rng(3)
    words = [pick.integers(0, 50_000, pick.integers(1, 9)) for _ in range(200)]
    cases = [np.zeros(0, int), np.array([7]), np.zeros(10_001, int), np.tile([1, 2, 1], 999),
             pick.integers(0, 50_257, 5000), np.concatenate([words[i] for i in pick.zipf(1.3, 30_000) % 200])]
    for ids in cases:
        packed = B.Grammar.of(ids, 50_257)
        assert (packed.decode() == ids).all()
        assert packed.symbol_lengths().sum() == len(ids)
        for _ in range(30):
            a, b = sorted(pick.integers(0, len(ids) + 3, 2).tolist())
            assert (packed.decode(a, b) == ids[a:b]).all()
    assert len(packed.symbols) + 4 * len(packed.rules) < 0.5 * len(ids)


def test_written_documents_come_back_in_order(spark, scratch_dir):
    pick = random.Random(4)
    texts = {i * 7 % 211: " ".join(pick.choices(["the", "cat", "sat", "é", "\n", "1²"], k=pick.randint(0, 300)))
             for i in range(200)}
    rows = [(i, t, 1) for i, t in texts.items()] + [(500, None, 1), (501, "long text " * 30_000, 1), (None, "no id", 1),
                                                    (3, texts[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(6)
    path = tokenizer_path(B.TOKENIZER)
    got = B.write_and_read_back(docs, f"{scratch_dir}/blocks", path, block_tokens=3000).collect()
    encoder, start = WordEncoder(path), 0
    assert len(got) == len(rows)
    for found, (doc_id, text, _) in zip(sorted(got, key=lambda r: r["start"]),
                                        sorted(rows, key=lambda r: (r[0] is not None, r[0]))):
        ids = encoder.encode_plainly(text or "") + encoder.pack([0])
        assert (found["doc_id"], found["start"], found["n_tokens"]) == (doc_id, start, len(ids) // 4)
        assert bytes(found["ids"]) == ids
        start += len(ids) // 4
    sums = B.read_checksums(spark.read.parquet(f"{scratch_dir}/blocks")).collect()
    assert {r["start"]: r["ids_crc32"] for r in sums} == {r["start"]: zlib.crc32(r["ids"]) for r in got}
    assert B.write_and_read_back(docs.where("part = 2"), f"{scratch_dir}/none", path).collect() == []
