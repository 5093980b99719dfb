"""Opening a published run, filling its gaps, and counting prior contacts, on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from refilens.functions.rules import DashboardFilter
from refilens.operators.linking import enrich
from refilens.operators.outreach import response_rate_by_prior_contacts
from refilens.plans.audience_jobs import qualified_audience
from refilens.plans.dashboard_jobs import completed_run, run_dashboard
from refilens.sources import runs as RN

from conftest import SF_SMALL
from plans import plan_text


def _files(root: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names}


def test_a_named_run_is_only_read(spark, scratch_dir):
    audience = qualified_audience(spark, SF_SMALL)
    run = RN.write_run(audience, scratch_dir)
    RN.write_run(audience.limit(0), scratch_dir)
    before = _files(scratch_dir)
    opened = run_dashboard(spark, scratch_dir, SF_SMALL, run.run_id, DashboardFilter(ltv_range=(0, 100)))
    panels = {(r.panel, r.item): r.value for r in opened["panels"].collect()}
    kept = panels["kpi", "record_count"]
    assert kept == opened["rate_points"].count() > 0
    assert sum(v for (panel, _), v in panels.items() if panel == "tier") == kept
    assert sum(v for (panel, _), v in panels.items() if panel == "grid") == kept
    savings = [r.monthly_savings_est for r in opened["top"].collect()]
    assert len(savings) == min(10, kept) and savings == sorted(savings, reverse=True)
    assert _files(scratch_dir) == before


def test_an_unknown_run_fails(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="no-such-run"):
        run_dashboard(spark, scratch_dir, SF_SMALL, "no-such-run")


def test_gaps_are_filled_from_the_records_of_the_runs_borrowers_alone(spark):
    audience = qualified_audience(spark, SF_SMALL)
    run = audience.select("borrower_id", F.col("name").alias("full_name"), F.lit(None).cast("string").alias("city"),
                          "monthly_savings_est", "rate_spread", "marketing_category").limit(5).localCheckpoint()
    completed = completed_run(run, SF_SMALL)
    assert "LeftSemi" in plan_text(completed)
    assert {r.borrower_id for r in completed.collect()} == {r.borrower_id for r in run.collect()}


def test_enrich_fills_only_gaps(spark):
    audience = spark.createDataFrame([(1, "Ulm"), (2, None), (3, None)], "borrower_id long, city string")
    lookup = spark.createDataFrame([(1, "Bonn", 700), (2, "Kiel", 650)], "borrower_id long, city string, score long")
    rows = enrich(audience, lookup, ("borrower_id",), ("city", "score")).collect()
    assert sorted(map(tuple, rows)) == [(1, "Ulm", 700), (2, "Kiel", 650), (3, None, None)]


def test_contacts_of_one_instant_are_not_prior_to_each_other(spark):
    def at(hour: int, minute: int) -> dt.datetime:
        return dt.datetime(2026, 1, 5, hour, minute, tzinfo=dt.timezone.utc)

    responses = spark.createDataFrame([
        (1, 7, at(9, 0), True), (1, 7, at(9, 0), True),  # sent twice
        (2, 7, at(9, 30), None), (3, 7, at(9, 30), True), (4, 7, at(11, 0), False),
        (5, 8, at(9, 30), False),
    ], "response_id long, borrower_id long, contacted_at timestamp, responded boolean")
    rows = response_rate_by_prior_contacts(responses).orderBy("prior_contacts").collect()
    assert [tuple(r) for r in rows] == [(0, 2, 1, 0.5), (1, 2, 1, 0.5), (3, 1, 0, 0.0)]
