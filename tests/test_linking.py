"""Link modes, enrichment and the skew-aware join on small hand-built tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from refilens.operators.joins import find_hot_keys, skew_join
from refilens.operators.linking import enrich, link
from refilens.sources.schemas import BORROWER_ENGAGEMENT, BORROWER_INFORMATION, LOAN_INFORMATION, MARKET_EQUITY
from refilens.sources.tables import Sources


def _sources(spark, borrowers, loans, market, engagement):
    return Sources(
        spark.createDataFrame(borrowers, BORROWER_INFORMATION),
        spark.createDataFrame(loans, LOAN_INFORMATION),
        spark.createDataFrame(market, MARKET_EQUITY),
        spark.createDataFrame(engagement, BORROWER_ENGAGEMENT),
    )


def _b(bid, prop):
    return (bid, "Ana", "Lee", f"{bid}@x.example", "555-0100", prop, "Town", "TX", 700)


def _l(lid, bid, prop, rate=5.5):
    return (lid, bid, prop, 100000.0, rate, 2020, "Fixed", 90000.0)


def _m(prop, ltv=70.0, offer=4.0):
    return (prop, 300000.0, 90000.0, ltv, offer, 150.0)


def _e(bid):
    return (bid, "true", "false", "true", "no")


def test_second_property_loan_is_kept_by_production_link_only(spark):
    src = _sources(spark, [_b(1, 100)], [_l(10, 1, 100), _l(11, 1, 200)], [_m(100), _m(200)], [_e(1)])
    assert link(src, "borrower").count() == 2
    assert link(src, "wide").count() == 2
    assert link(src, "strict").count() == 1
    wide = {r.loan_id: r for r in link(src, "wide").collect()}
    # Production link prices every loan against the borrower's registered property.
    assert wide[11].property_id == 100 and wide[11].property_id_loan == 200


def test_missing_rows_and_null_keys_drop_in_every_mode(spark):
    src = _sources(
        spark,
        [_b(1, 100), _b(2, 101), _b(3, None)],
        [_l(10, 1, 100), _l(11, 2, 101), _l(12, 3, None), _l(13, None, 100)],
        [_m(100)],  # no market row for property 101
        [_e(1), _e(3)],  # no engagement row for borrower 2
    )
    for mode in ("borrower", "strict", "wide"):
        assert [r.loan_id for r in link(src, mode).collect()] == [10]


def test_repeated_rows_multiply(spark):
    src = _sources(spark, [_b(1, 100), _b(1, 100)], [_l(10, 1, 100)], [_m(100), _m(100)], [_e(1)])
    assert link(src, "borrower").count() == 4


def test_enrich_gives_n_times_m_rows_and_keeps_unmatched(spark):
    audience = spark.createDataFrame([(1, "a"), (1, "b"), (9, "c")], "borrower_id long, tag string")
    lookup = spark.createDataFrame([(1, "x"), (1, "y")], "borrower_id long, city string")
    rows = enrich(audience, lookup, ("borrower_id",), ("city",)).collect()
    assert len(rows) == 5
    assert sorted((r.tag, r.city) for r in rows if r.borrower_id == 9) == [("c", None)]


def test_skew_join_equals_plain_join(spark):
    big = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).alias("k"), F.col("id").alias("v"))
    big = big.unionByName(spark.createDataFrame([(None, -1)], "k long, v long"))
    other = spark.createDataFrame([(7, "hot"), (7, "hot2"), (1, "one"), (2, "two")], "k long, name string")
    hot = find_hot_keys(big, ["k"], min_rows=200)
    assert any(h[0] == 7 and h[1] > 1 for h in hot)
    for how in ("inner", "left", "left_semi", "left_anti"):
        def key(t):
            return tuple((x is None, x if x is not None else 0) for x in t)

        salted = sorted((tuple(r) for r in skew_join(big, other, ["k"], how, hot=hot).collect()), key=key)
        plain = sorted((tuple(r) for r in big.join(other, ["k"], how).collect()), key=key)
        assert salted == plain, how


def test_hot_key_detection_is_bounded(spark):
    df = spark.range(0, 1000).select((F.col("id") % 10).alias("k"))
    assert find_hot_keys(df, ["k"], min_rows=1000) == []
    assert len(find_hot_keys(df, ["k"], min_rows=50)) == 10


def test_skew_join_splits_copies_of_one_row(spark):
    copies = spark.range(0, 4000, numPartitions=8).select(F.lit(7).cast("long").alias("k"), F.lit("same").alias("v"))
    other = spark.createDataFrame([(7, "x")], "k long, name string")
    hot = find_hot_keys(copies, ["k"], min_rows=500)
    assert hot == [(7, 8)]
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = skew_join(copies, other, ["k"], "inner", hot=hot)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert sum(sizes) == 4000
    # Without salting all 4000 copies would land in one task.
    assert max(sizes) < 4000
