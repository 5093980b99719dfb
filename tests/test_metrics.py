"""Metrics on hand-built and empty inputs, approximate aggregates, ranking and the propensity model."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from refilens.functions.rules import DashboardFilter
from refilens.operators import dashboard as D
from refilens.operators import metrics as M
from refilens.operators import ranking as R
from refilens.operators.outreach import holdout_flag
from refilens.plans import analysis_jobs, audience_jobs, dashboard_jobs, outreach_jobs
from refilens.sources.tables import read_table

from conftest import ODD, SF_MEDIUM, SF_SMALL

RECORD_SCHEMA = (
    "borrower_id long, full_name string, city string, state string, credit_score long, "
    "current_interest_rate double, market_rate_offer double, monthly_savings_est double, ltv_ratio double, "
    "rate_spread double, marketing_category string, paperless_billing boolean, email_open_last_30d boolean, "
    "mobile_app_login_last_30d boolean, sms_opt_in boolean"
)


def _records(spark, rows=()):
    return spark.createDataFrame(list(rows), RECORD_SCHEMA)


def test_empty_input(spark):
    empty = _records(spark)
    assert tuple(M.segment_kpis(empty).first()) == (0, 0.0, 0.0, 0.0)
    counts = M.category_counts(empty.withColumn("x", F.lit(1))).collect()
    assert [(r.marketing_category, r.priority, r.row_count, r.percent) for r in counts] == [
        ("Immediate Action", 1, 0, None), ("Hot Lead", 2, 0, None), ("Watchlist", 3, 0, None),
        ("Ineligible", 4, 0, None)]
    banded = empty.withColumns({"ltv_bin": F.lit(None).cast("string"), "rate_spread_bin": F.lit(None).cast("string")})
    grid = M.ltv_spread_grid(banded).collect()
    assert len(grid) == 16 and all(r.row_count == 0 for r in grid)
    assert M.savings_histogram(empty).count() == 0
    kpis = M.executive_kpis(empty.withColumn("annual_savings_est", F.lit(0.0))).first()
    assert tuple(kpis) == (0, 0.0, 0.0, None, None, 0)


def test_histogram_single_value_goes_to_bin_one(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (float("nan"),), (None,)], "monthly_savings_est double")
    rows = M.savings_histogram(df).collect()
    assert len(rows) == 10 and rows[0].row_count == 2 and sum(r.row_count for r in rows) == 2


def test_filters(spark):
    rec = [
        (1, "A", "c", "s", 700, 5.0, 4.0, 100.0, 70.0, 1.0, "Hot Lead", True, True, False, False),
        (2, "B", "c", "s", 700, 5.5, 4.0, 200.0, 80.0, 1.5, "Immediate Action", True, False, True, True),
        (3, "C", "c", "s", 700, 6.5, 4.0, 300.0, 85.0, 2.5, "Immediate Action", False, True, True, False),
        (4, "D", "c", "s", 700, 5.0, 4.0, 100.0, None, 1.0, None, False, False, False, False),
    ]
    df = _records(spark, rec)
    def ids(d):
        return sorted(r.borrower_id for r in d.collect())

    assert ids(D.filter_categories(df, ())) == []
    assert ids(D.filter_categories(df, None)) == [1, 2, 3, 4]
    singles = sum((ids(D.filter_categories(df, [t])) for t in
                   ("Immediate Action", "Hot Lead", "Watchlist", "Ineligible")), [])
    assert sorted(singles) == [1, 2, 3]  # a NULL tier never matches
    assert ids(D.filter_ranges(df, (80, 60), (1.5, 1.0))) == ids(D.filter_ranges(df, (60, 80), (1.0, 1.5))) == [1, 2]
    assert ids(D.filter_ranges(df, (60, 75), (1.0, 1.5))) == [1]
    assert ids(D.filter_engagement(df, {"email_open_last_30d": True, "sms_opt_in": False})) == [1, 3]
    assert ids(D.filter_engagement(df, {})) == [1, 2, 3, 4]
    panels = dashboard_jobs.dashboard_tables(df, DashboardFilter(tiers=("Immediate Action",)))
    assert panels["kpis"].first().record_count == 2
    assert sum(r.row_count for r in panels["ltv_spread_grid"].collect()) == 2


def test_number_rows_is_a_dense_total_order(spark):
    df = spark.range(0, 2000).select((F.col("id") % 37).cast("double").alias("v"), F.col("id"))
    out = R.number_rows(df.repartition(7), [F.col("v").desc(), F.col("id").asc()]).collect()
    assert sorted(r.position for r in out) == list(range(1, 2001))
    ordered = sorted(out, key=lambda r: r.position)
    assert [(r.v, r.id) for r in ordered] == sorted(((r.v, r.id) for r in out), key=lambda t: (-t[0], t[1]))


@pytest.mark.parametrize("root", [SF_SMALL, ODD], ids=["sf0.001", "odd"])
def test_approx_distinct_within_tolerance(spark, root):
    got = {r.marketing_category: r for r in analysis_jobs.approx_distinct_borrowers_by_tier(spark, root).collect()}
    exact = (audience_jobs.eligibility_explanation(spark, root).groupBy("marketing_category")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("borrower_id").alias("d")).collect())
    assert set(got) == {r.marketing_category for r in exact}
    for r in exact:
        g = got[r.marketing_category]
        assert g.row_count == r.n
        assert abs(g.approx_borrowers - r.d) <= max(0.05 * r.d, 10)


@pytest.mark.parametrize("root", [SF_SMALL, ODD], ids=["sf0.001", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, root):
    got = {r.marketing_category: r for r in analysis_jobs.approx_savings_quantiles(spark, root).collect()}
    values = {}
    for r in audience_jobs.qualified_audience(spark, root).collect():
        if r.monthly_savings_est is not None:
            values.setdefault(r.marketing_category, []).append(r.monthly_savings_est)
    assert set(got) == set(values)
    for tier, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[tier].n == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = getattr(got[tier], name)
            target = math.ceil(q * n)
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (tier, name)


def test_propensity_beats_chance_on_held_out_responses(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = outreach_jobs.conversion_propensity(spark, SF_MEDIUM)
    responses = read_table(spark, SF_MEDIUM, "campaign_responses")
    assert scored.count() == responses.select("response_id").distinct().count()
    assert scored.where((F.col("propensity") < 0) | (F.col("propensity") > 1)).count() == 0
    labels = responses.dropDuplicates(["response_id"]).where(F.col("converted").isNotNull()).select(
        "response_id", F.col("converted").cast("double").alias("label"))
    held = scored.join(labels, "response_id").where(holdout_flag())
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="label").evaluate(held)
    assert auc >= 0.60
    assert scored.select("propensity").distinct().count() > 10
