"""Jobs see rows that arrive between two calls, and read tables stored as files or as folders alike."""

from __future__ import annotations

import os
import shutil

import pytest
from conftest import SF_SMALL
from pyspark.sql import functions as F

from refilens.operators.joins import skew_join
from refilens.operators.market import effective_market, revision_key
from refilens.plans import analysis_jobs, audience_jobs, identity_jobs, stream_jobs
from refilens.plans.audience_jobs import audience_from
from refilens.sources import runs
from refilens.sources.tables import clean_nan, read_sources, read_table
from refilens.streaming import market_refresh


@pytest.fixture()
def folders(scratch_dir):
    """The small tables, each as a folder with one part file."""
    for name in os.listdir(SF_SMALL):
        os.makedirs(f"{scratch_dir}/{name}")
        shutil.copyfile(f"{SF_SMALL}/{name}", f"{scratch_dir}/{name}/part-0.parquet")
    return scratch_dir


def test_exports_do_not_hide_new_rows(spark, folders):
    jobs = (identity_jobs.identity_resolution, analysis_jobs.analysed_dataset_export)
    before = [job(spark, folders).count() for job in jobs]
    spark.read.parquet(f"{SF_SMALL}/borrower_information.parquet").withColumn(
        "borrower_id", F.col("borrower_id") + 10_000_000).write.parquet(f"{folders}/more")
    spark.read.parquet(f"{SF_SMALL}/loan_information.parquet").withColumn(
        "loan_id", F.col("loan_id") + 10_000_000).write.parquet(f"{folders}/loans")
    for source, table in (("more", "borrower_information"), ("loans", "loan_information")):
        for k, name in enumerate(n for n in os.listdir(f"{folders}/{source}") if n.endswith(".parquet")):
            shutil.copyfile(f"{folders}/{source}/{name}", f"{folders}/{table}.parquet/more-{k}.parquet")
    after = [job(spark, folders).count() for job in jobs]
    assert after[0] == 2 * before[0] and after[1] > before[1]
    assert analysis_jobs.executive_kpis(spark, folders).first()["borrower_rows"] == after[1]


@pytest.mark.parametrize("job", [stream_jobs.market_refresh_stream, stream_jobs.response_stream_rollup,
                                 audience_jobs.qualified_audience])
def test_folders_read_like_files(spark, folders, job):
    from_folders = sorted(map(str, job(spark, folders).collect()))
    assert from_folders and from_folders == sorted(map(str, job(spark, SF_SMALL).collect()))


def test_replayed_batch_replaces_its_run(spark, scratch_dir):
    src, market = read_sources(spark, SF_SMALL), read_table(spark, SF_SMALL, "market_equity", raw=True)
    updates = read_table(spark, SF_SMALL, "market_rate_updates", raw=True)

    def batch(number, rows):
        changed = rows.groupBy("property_id").agg(F.max(revision_key()).alias("r"))
        return market_refresh.refresh_batch(changed, number, sources=src, base_market=market, root=scratch_dir)

    def expected(rows):
        return audience_from(src.with_market(clean_nan(effective_market(market, rows)))).count()

    early, late = updates.where("update_id % 3 = 0"), updates.where("update_id % 3 = 1")
    batch(0, early)
    first = batch(1, late.where("update_id % 2 = 0"))
    again = batch(1, late)  # the same batch with more rows, as after a restart
    assert again.run_id == first.run_id and again.path != first.path
    assert runs.read_manifest(spark, scratch_dir).count() == 2
    assert runs.find_run(spark, scratch_dir, first.run_id).path == again.path
    assert runs.read_latest(spark, scratch_dir).count() == expected(early.unionByName(late))
    assert runs.read_run(spark, first.path).count() == first.row_count  # the old output stays readable
    batch(2, updates)
    assert runs.read_latest(spark, scratch_dir).count() == expected(updates)


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_rows_without_a_key_spread_over_tasks(spark, scratch_dir, how):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put these few rows into one task again
    spark.conf.set(merging, "false")
    spark.range(4000).select(F.when(F.col("id") % 4 == 0, F.col("id")).alias("k"), F.col("id").alias("v")).write.parquet(
        f"{scratch_dir}/big")
    spark.range(0, 4000, 8).select(F.col("id").alias("k"), F.lit(1).alias("w")).write.parquet(f"{scratch_dir}/other")
    big, other = (spark.read.parquet(f"{scratch_dir}/{t}") for t in ("big", "other"))
    joined = skew_join(big, other.hint("merge"), ["k"], how)
    assert sorted(map(str, joined.collect())) == sorted(map(str, big.join(other, ["k"], how).collect()))
    tasks = joined.where("k is null").select(F.spark_partition_id().alias("p")).groupBy("p").count().collect()
    assert sum(r["count"] for r in tasks) == 3000 and max(r["count"] for r in tasks) < 1500
    spark.conf.unset(merging)
