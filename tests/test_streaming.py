"""Streaming jobs equal their batch results and survive a restart without losing or repeating rows."""

from __future__ import annotations

import os
import shutil

from refilens.operators.market import effective_market
from refilens.plans.audience_jobs import audience_from
from refilens.sources import runs as RN
from refilens.sources.tables import clean_nan, read_sources, read_table
from refilens.streaming import market_refresh as MR
from refilens.streaming import responses as RS

from compare import assert_same_rows
from conftest import SF_SMALL


def _feed(tmp, table):
    feed = os.path.join(tmp, "feed")
    os.makedirs(feed, exist_ok=True)
    return feed, os.path.join(SF_SMALL, f"{table}.parquet")


def test_market_refresh_equals_batch_and_resumes(spark, scratch_dir):
    feed, source = _feed(scratch_dir, "market_rate_updates")
    out = os.path.join(scratch_dir, "out")
    kwargs = dict(sources=read_sources(spark, SF_SMALL),
                  base_market=read_table(spark, SF_SMALL, "market_equity", raw=True), root=out)
    shutil.copy(source, os.path.join(feed, "day1.parquet"))
    MR.start_market_refresh(spark, feed, **kwargs).awaitTermination()
    first = RN.read_manifest(spark, out).count()
    # Restart with nothing new: no batch is repeated.
    MR.start_market_refresh(spark, feed, **kwargs).awaitTermination()
    assert RN.read_manifest(spark, out).count() == first
    # The same revisions delivered again in a new file change nothing.
    shutil.copy(source, os.path.join(feed, "day2.parquet"))
    MR.start_market_refresh(spark, feed, **kwargs).awaitTermination()
    src = read_sources(spark, SF_SMALL)
    market = effective_market(read_table(spark, SF_SMALL, "market_equity", raw=True),
                              read_table(spark, SF_SMALL, "market_rate_updates", raw=True))
    want = [tuple(r) for r in audience_from(src.with_market(clean_nan(market))).collect()]
    assert_same_rows([tuple(r) for r in RN.read_latest(spark, out).collect()], want)


def test_response_rollup_counts_each_response_once_across_restarts(spark, scratch_dir):
    feed, source = _feed(scratch_dir, "campaign_responses")
    out = os.path.join(scratch_dir, "out")
    shutil.copy(source, os.path.join(feed, "part1.parquet"))
    RS.start_response_rollup(spark, feed, out).awaitTermination()
    once = sorted(tuple(r) for r in RS.read_rollup(spark, out).collect())
    shutil.copy(source, os.path.join(feed, "part2.parquet"))  # a full re-send
    RS.start_response_rollup(spark, feed, out).awaitTermination()
    again = sorted(tuple(r) for r in RS.read_rollup(spark, out).collect())
    assert once == again
    batch = sorted(tuple(r) for r in RS.response_rollup(read_table(spark, SF_SMALL, "campaign_responses")).collect())
    assert again == batch


def test_market_refresh_over_daily_files_matches_batch(spark, scratch_dir):
    from pyspark.sql import functions as F

    updates = read_table(spark, SF_SMALL, "market_rate_updates", raw=True)
    feed = os.path.join(scratch_dir, "feed")
    out = os.path.join(scratch_dir, "out")
    kwargs = dict(sources=read_sources(spark, SF_SMALL),
                  base_market=read_table(spark, SF_SMALL, "market_equity", raw=True), root=out)
    # Deliver the revisions in three files by arrival time, one stream run after each.
    cuts = ["2026-02-01", "2026-03-01"]
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = updates
        if lo:
            part = part.where(F.col("received_at") >= F.lit(lo).cast("timestamp"))
        if hi:
            part = part.where(F.col("received_at") < F.lit(hi).cast("timestamp"))
        part.coalesce(1).write.parquet(os.path.join(feed, f"day{i}"))
        MR.start_market_refresh(spark, os.path.join(feed, "*"), **kwargs).awaitTermination()
    runs = RN.read_manifest(spark, out).collect()
    assert len({r.run_id for r in runs}) == 3
    src = read_sources(spark, SF_SMALL)
    market = effective_market(read_table(spark, SF_SMALL, "market_equity", raw=True), updates)
    want = [tuple(r) for r in audience_from(src.with_market(clean_nan(market))).collect()]
    assert_same_rows([tuple(r) for r in RN.read_latest(spark, out).collect()], want)


def test_market_upsert_in_batches_equals_one_upsert(spark, scratch_dir):
    from pyspark.sql import functions as F

    from refilens.sources.market_table import read_market_table, upsert_market

    market = read_table(spark, SF_SMALL, "market_equity", raw=True)
    updates = read_table(spark, SF_SMALL, "market_rate_updates", raw=True)
    once = os.path.join(scratch_dir, "once")
    split = os.path.join(scratch_dir, "split")
    upsert_market(spark, once, market, updates)
    late = updates.where(F.col("received_at") >= F.lit("2026-02-15").cast("timestamp"))
    early = updates.where(F.col("received_at") < F.lit("2026-02-15").cast("timestamp"))
    upsert_market(spark, split, market, late)  # newer revisions first,
    upsert_market(spark, split, market, early)  # then the older ones: they must not win
    upsert_market(spark, split, market, early)  # and a replay changes nothing
    a = [tuple(r) for r in read_market_table(spark, once).collect()]
    b = [tuple(r) for r in read_market_table(spark, split).collect()]
    assert_same_rows(a, b)
    assert len(b) == len(a)


def test_state_is_kept_in_rocksdb(spark, scratch_dir):
    import glob

    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    feed, source = _feed(scratch_dir, "campaign_responses")
    shutil.copy(source, os.path.join(feed, "part1.parquet"))
    RS.start_response_rollup(spark, feed, os.path.join(scratch_dir, "out")).awaitTermination()
    assert spark.conf.get(setting, None) == before
    state = os.path.join(scratch_dir, "out", "_checkpoint", "state")
    assert glob.glob(f"{state}/**/*.zip", recursive=True) or glob.glob(f"{state}/**/*.changelog", recursive=True)
