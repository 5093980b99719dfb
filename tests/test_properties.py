"""Laws that hold for any input: subsets, sums and independence from partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refilens.operators import audience as A
from refilens.operators import dashboard as D
from refilens.operators import identity as I
from refilens.operators import metrics as M
from refilens.operators.linking import link
from refilens.plans import analysis_jobs, audience_jobs
from refilens.sources.schemas import BORROWER_ENGAGEMENT, BORROWER_INFORMATION, LOAN_INFORMATION, MARKET_EQUITY
from refilens.sources.tables import Sources, read_sources

from conftest import ODD, SF_SMALL

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rates = st.one_of(st.none(), st.sampled_from([3.0, 3.1, 3.15, 4.0, 4.1, 4.4, 4.75, 5.0, 5.25, 5.5, 6.125]))
ltvs = st.one_of(st.none(), st.sampled_from([20.0, 59.99, 60.0, 70.0, 75.5, 80.0, 80.01, 105.0]))
ids = st.integers(min_value=1, max_value=6)


@st.composite
def small_sources(draw):
    borrowers = [(b, "F", "L", None, None, draw(st.one_of(st.none(), st.integers(100, 104))), "C", "S", 700)
                 for b in draw(st.lists(ids, min_size=1, max_size=8))]
    loans = [(i, draw(ids), draw(st.one_of(st.none(), st.integers(100, 104))), 1.0, draw(rates), 2020, "Fixed", 1.0)
             for i in range(draw(st.integers(1, 12)))]
    market = [(draw(st.integers(100, 104)), 1.0, 1.0, draw(ltvs), draw(rates), 100.0)
              for _ in range(draw(st.integers(1, 8)))]
    engagement = [(draw(ids), "true", "no", "1", None) for _ in range(draw(st.integers(1, 8)))]
    return borrowers, loans, market, engagement


def _make(spark, parts):
    b, l, m, e = parts
    return Sources(spark.createDataFrame(b, BORROWER_INFORMATION), spark.createDataFrame(l, LOAN_INFORMATION),
                   spark.createDataFrame(m, MARKET_EQUITY), spark.createDataFrame(e, BORROWER_ENGAGEMENT))


@SLOW
@given(parts=small_sources())
def test_strict_link_is_a_subset_of_the_production_link(spark, parts):
    src = _make(spark, parts)
    cols = ["loan_id", "borrower_id", "first_name", "last_name", "current_interest_rate", "ltv_ratio"]
    strict = link(src, "strict").select(*cols)
    production = link(src, "borrower").select(*cols)
    assert strict.exceptAll(production).count() == 0


@SLOW
@given(parts=small_sources())
def test_explanation_agrees_with_qualification(spark, parts):
    linked = link(_make(spark, parts), "borrower")
    explained = A.explain_eligibility(linked)
    audience = A.qualify(linked)
    assert explained.where("eligible").count() == audience.count()
    tiers = {r.marketing_category: r["count"] for r in explained.where("eligible").groupBy("marketing_category").count().collect()}
    assert tiers == {r.marketing_category: r["count"] for r in audience.groupBy("marketing_category").count().collect()}
    assert explained.where("eligible AND reason IS NOT NULL").count() == 0
    assert explained.where("NOT eligible AND reason IS NULL").count() == 0


def test_counts_sum_to_the_total(spark):
    for root in (SF_SMALL, ODD):
        analysed = analysis_jobs.analysed_dataset(spark, root).cache()
        total = analysed.count()
        assert sum(r.row_count for r in M.category_counts(analysed).collect()) == total
        assert abs(sum(r.percent for r in M.category_distribution(analysed).collect()) - 100.0) < 1e-9
        both = analysed.where(F.col("ltv_bin").isNotNull() & F.col("rate_spread_bin").isNotNull()).count()
        assert sum(r.row_count for r in M.ltv_spread_grid(analysed).collect()) == both
        counts = M.channel_counts(analysed).collect()
        assert {r.yes_count + r.no_count for r in counts} == {total}
        analysed.unpersist()


def test_tightening_a_range_never_adds_rows(spark):
    ds = audience_jobs.qualified_audience(spark, SF_SMALL)
    records = ds.select("borrower_id", F.col("rate_spread"), F.lit(70.0).alias("ltv_ratio"))
    wide = D.filter_ranges(records, (0, 100), (1.0, 3.0)).count()
    narrow = D.filter_ranges(records, (60, 80), (1.2, 2.0)).count()
    assert narrow <= wide


def test_match_ids_do_not_depend_on_partitioning(spark):
    borrowers = read_sources(spark, ODD).borrowers
    def key(t):
        return tuple((x is None, "" if x is None else str(x)) for x in t)

    one = sorted((tuple(r) for r in I.resolve_identities(borrowers.coalesce(1)).collect()), key=key)
    many = sorted((tuple(r) for r in I.resolve_identities(borrowers.repartition(13, "city")).collect()), key=key)
    assert one == many
