"""A catalog that later sessions open by its folder alone."""

from __future__ import annotations

import os
import shutil

from refilens.plans import source_jobs
from refilens.plans.audience_jobs import unified_view
from refilens.sources import catalog as CT
from refilens.sources.schemas import SOURCE_TABLES
from refilens.sources.tables import read_table

from conftest import SF_SMALL


def test_a_later_session_reads_everything_by_name(spark, scratch_dir):
    data, catalog = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "catalog")
    for table in SOURCE_TABLES:  # folders, so that files can be added
        os.makedirs(os.path.join(data, f"{table}.parquet"))
        shutil.copy(os.path.join(SF_SMALL, f"{table}.parquet"), os.path.join(data, f"{table}.parquet", "first.parquet"))
    first = sorted(map(tuple, source_jobs.lasting_catalog(spark, data, catalog).collect()))
    assert len(first) == 5
    assert sorted(map(tuple, source_jobs.lasting_catalog(spark, data, catalog).collect())) == first  # replaced, not added

    later = spark.newSession()
    assert not later.catalog.listTables()
    assert sorted(map(tuple, CT.describe(later, catalog).collect())) == first
    want = unified_view(spark, SF_SMALL)
    got = later.table("unified_refi_dataset")
    assert got.columns == want.columns
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, want.collect())))

    # The view is no copy: a loan file that arrives later shows in it.
    read_table(spark, SF_SMALL, "loan_information", raw=True).write.mode("append").parquet(
        os.path.join(data, "loan_information.parquet"))
    rows = {r["object_name"]: r["row_count"] for r in CT.describe(spark.newSession(), catalog).collect()}
    before = {r[0]: r[3] for r in first}
    assert rows == before | {t: 2 * before[t] for t in ("loan_information", "unified_refi_dataset")}


def test_an_unfinished_change_is_ignored(spark, scratch_dir):
    CT.define(spark, scratch_dir, {}, {"one": "SELECT 1 AS x"})
    os.makedirs(os.path.join(scratch_dir, "version=2"))
    assert CT.open_catalog(spark, scratch_dir) == [("one", "view")]
    CT.define(spark, scratch_dir, {}, {"two": "SELECT 2 AS x"})
    assert sorted(CT.open_catalog(spark, scratch_dir)) == [("one", "view"), ("two", "view")]
