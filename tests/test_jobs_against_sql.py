"""Every job with a plain-SQL restatement gives the same rows as that SQL run in DuckDB.

Runs on the smallest table set and on the odd tables (NULLs, NaNs, repeated rows
and repeated keys).
"""

from __future__ import annotations

import importlib

import pytest

from compare import assert_same_rows
from conftest import ODD, SF_SMALL, duck

JOBS = {
    "audience_jobs": ["qualified_audience", "unified_view", "linked_strict", "linked_wide", "derive_from_raw",
                      "eligibility_explanation", "risk_labels", "borrower_profile", "bi_dataset", "ltv_audit",
                      "name_split"],
    "analysis_jobs": ["analysed_dataset_export", "executive_kpis", "category_distribution", "category_counts",
                      "category_summary", "ltv_spread_grid", "ltv_spread_matrix", "channel_adoption",
                      "engagement_distribution", "engagement_segments", "summary_statistics", "rate_extent",
                      "savings_histogram", "savings_ranking", "top_opportunities", "channel_crosstab",
                      "revenue_projection", "call_list", "campaign_extract", "audience_geography",
                      "audience_by_vintage"],
    "dashboard_jobs": ["dashboard_dataset", "dashboard_records_json", "tier_filter", "range_filter",
                       "engagement_filter", "rate_comparison_points", "segment_kpis", "channel_counts"],
    "identity_jobs": ["identity_keys", "identity_resolution", "hashed_identity_export", "entity_dedupe_audience",
                      "engagement_flags"],
    "source_jobs": ["ad_hoc_sql", "lasting_catalog", "latest_run", "source_row_counts", "non_empty_gate", "eligibility_funnel",
                    "source_quality_report", "referential_integrity_report"],
    "market_jobs": ["market_upsert", "tier_shift_after_refresh", "audience_size_by_day", "market_update_lateness"],
    "history_jobs": ["contact_time_terms", "audience_change_feed"],
    "outreach_jobs": ["conversion_rates_by_segment", "contact_suppression", "spread_threshold_sweep",
                      "suppressed_call_list", "channel_effectiveness", "repeat_contact_fatigue",
                      "campaign_revenue_credit"],
    "person_jobs": ["single_borrower_view"],
    "run_jobs": ["refi_audience_run", "audience_fallback_run"],
    "stream_jobs": ["market_refresh_stream", "response_stream_rollup"],
}
CASES = [(m, j) for m, jobs in JOBS.items() for j in jobs]
ORDERED = {"savings_ranking", "top_opportunities", "call_list", "suppressed_call_list", "ltv_spread_matrix", "savings_histogram",
           "audience_size_by_day", "engagement_distribution", "tier_shift_after_refresh"}


@pytest.fixture(scope="module", params=[SF_SMALL, ODD], ids=["sf0.001", "odd"])
def tables(request):
    return request.param, duck(request.param)


@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_sql(spark, tables, module, job):
    root, con = tables
    mod = importlib.import_module(f"refilens.plans.{module}")
    got = [tuple(r) for r in getattr(mod, job)(spark, root).collect()]
    want = con.execute(getattr(mod, f"{job.upper()}_SQL")).fetchall()
    assert_same_rows(got, want, ordered=job in ORDERED)
