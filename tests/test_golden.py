"""Golden figures on a small hand-built book of loans (all rows made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from refilens.operators import metrics as M
from refilens.plans.analysis_jobs import analysed_rows, top_opportunities_of
from refilens.sources.schemas import BORROWER_ENGAGEMENT, BORROWER_INFORMATION, LOAN_INFORMATION, MARKET_EQUITY
from refilens.sources.tables import Sources

# (borrower id, current rate, offer, LTV, monthly savings, flags)
BOOK = [
    (1, 4.2, 3.0, 78.0, 200.0, ("true", "true", "false", "true")),   # spread 1.2  -> Hot Lead
    (2, 4.0, 2.9, 79.0, 210.0, ("true", "false", "true", "true")),   # spread 1.1  -> Hot Lead
    (3, 4.3, 3.2, 80.0, 220.0, ("true", "true", "true", "false")),   # spread 1.1  -> Hot Lead
    (4, 4.2, 3.1, 80.0, 230.0, ("false", "true", "true", "true")),   # spread 1.1  -> Hot Lead
    (5, 5.0, 3.5, 70.0, 300.0, ("true", "true", "true", "true")),    # spread 1.5  -> Immediate Action
    (6, 5.5, 4.0, 60.0, 300.0, ("false", "false", "false", "false")),  # spread 1.5 -> Immediate Action
    (7, 4.1, 3.1, 75.0, 500.0, ("true", "true", "true", "true")),    # spread just under 1.0: not eligible
    (8, 6.0, 4.0, 80.01, 500.0, ("true", "true", "true", "true")),   # LTV above 80: not eligible
]


@pytest.fixture(scope="module")
def analysed(spark):
    borrowers = [(b, f"First{b}", f"Last{b}", None, None, 100 + b, "Town", "TX", 700) for b, *_ in BOOK]
    loans = [(1000 + b, b, 100 + b, 300000.0, cur, 2020, "Fixed", 250000.0) for b, cur, *_ in BOOK]
    market = [(100 + b, 400000.0, 100000.0, ltv, offer, sav) for b, _, offer, ltv, sav, _ in BOOK]
    engagement = [(b, *flags) for b, *_, flags in BOOK]
    src = Sources(spark.createDataFrame(borrowers, BORROWER_INFORMATION),
                  spark.createDataFrame(loans, LOAN_INFORMATION),
                  spark.createDataFrame(market, MARKET_EQUITY),
                  spark.createDataFrame(engagement, BORROWER_ENGAGEMENT))
    return analysed_rows(src).cache()


def test_eligible_rows(analysed):
    assert sorted(r.borrower_id for r in analysed.collect()) == [1, 2, 3, 4, 5, 6]


def test_category_summary_rounds_the_tie_to_even(analysed):
    rows = {r.marketing_category: tuple(r)[1:] for r in M.category_summary(analysed).collect()}
    assert rows["Hot Lead"] == (4, 860.0, 215.0, 1.12, 79.25, 3.0)
    assert rows["Immediate Action"] == (2, 600.0, 300.0, 1.5, 65.0, 2.0)


def test_kpis_bands_and_adoption(analysed):
    kpis = M.executive_kpis(analysed).first()
    assert kpis.borrower_rows == 6 and kpis.total_monthly_savings == 1460.0
    assert kpis.total_annual_savings == 17520.0 and kpis.immediate_action_rows == 2
    grid = {(r.ltv_bin, r.rate_spread_bin): r.row_count for r in M.ltv_spread_grid(analysed).collect()}
    assert grid[("70-80%", "1.0-1.5%")] == 4  # LTV 70 is in the 60-70% band: bands are right-closed
    assert grid[("60-70%", "1.0-1.5%")] == 1 and grid[("0-60%", "1.0-1.5%")] == 1
    assert sum(grid.values()) == 6 and len(grid) == 16
    adoption = {r.channel: r.adoption_pct for r in M.channel_adoption(analysed).collect()}
    assert adoption["paperless_billing"] == pytest.approx(400 / 6)


def test_top_list_breaks_ties_by_borrower(analysed):
    top = top_opportunities_of(analysed, 3).collect()
    assert [(r.position, r.full_name) for r in top] == [(1, "First5 Last5"), (2, "First6 Last6"), (3, "First4 Last4")]


def test_histogram_edges(analysed):
    bins = M.savings_histogram(analysed).collect()
    assert bins[0].bin_start == 200.0 and bins[-1].bin_end == pytest.approx(300.0)
    assert bins[-1].row_count == 2 and sum(b.row_count for b in bins) == 6
    assert analysed.where(F.col("engagement_score") == 4).count() == 1
