"""Physical plan checks: filters reach the Parquet scan, no Python UDFs, no cartesian products."""

from __future__ import annotations

import pytest

from refilens.plans import analysis_jobs, audience_jobs, identity_jobs, market_jobs, source_jobs

from conftest import SF_SMALL
from plans import plan_text

JOBS = [
    audience_jobs.qualified_audience, audience_jobs.linked_wide, audience_jobs.eligibility_explanation,
    analysis_jobs.category_summary, analysis_jobs.ltv_spread_grid, analysis_jobs.savings_histogram,
    analysis_jobs.top_opportunities, identity_jobs.identity_resolution, market_jobs.audience_size_by_day,
    market_jobs.market_update_lateness, source_jobs.referential_integrity_report, source_jobs.source_quality_report,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_and_no_cartesian_product(spark, job):
    plan = plan_text(job(spark, SF_SMALL))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ltv_cap_is_pushed_into_the_market_scan(spark):
    plan = plan_text(audience_jobs.qualified_audience(spark, SF_SMALL))
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "ltv_ratio" in line]
    assert any("LessThanOrEqual(ltv_ratio,80.0)" in line for line in scans), plan


def test_only_needed_columns_are_read(spark):
    plan = plan_text(audience_jobs.qualified_audience(spark, SF_SMALL))
    market_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "ltv_ratio" in line]
    assert market_schema and all("current_home_value" not in line for line in market_schema)
    loan_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "current_interest_rate" in line]
    assert loan_schema and all("loan_type" not in line for line in loan_schema)
