"""The whole pipeline on a small corpus made up for the test, and on stored tables."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def prose(pick, words):
    return " ".join(pick.choice("the of and to in is that it was for on are with as his they".split()) + " w"
                    + str(pick.randrange(10_000)) for _ in range(words))


def test_each_stage_does_its_part(spark, scratch_dir):
    pick = random.Random(9)
    item = prose(pick, 20)
    passage = "\n".join(prose(pick, 12) for _ in range(4))
    texts = {i: prose(pick, 120) for i in range(40)}
    texts |= {50: None, 51: "12 34", 52: texts[3] + " also", 53: texts[4], 54: f"{texts[5][:900]} {item} x",
              55: passage + "\n" + prose(pick, 90), 56: prose(pick, 90) + "\n" + passage, 57: passage}
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept, left = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns
        left.append({r["doc_id"]: r for r in kept.collect()})
    every = set(texts)
    # The near copy 52 and the copy 53 repeat most of their text, so they go as a whole and leave no scraps.
    assert [set(x) for x in left] == [every - {50, 51}, every - {50, 51, 57, 52, 53}, every - {50, 51, 57, 52, 53},
                                      every - {50, 51, 57, 52, 53, 54}]
    assert passage in left[-1][55]["text"] and passage not in left[-1][56]["text"]
    assert left[-1][56]["n_chars"] == len(left[-1][56]["text"])
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r["doc_id"] for r in packed} == set(left[-1])


def test_stored_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, root)
    assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns) and packed.count() > 50
