"""Terms known at a time, on hand-made revisions that arrive late, are re-sent or take effect later."""

from __future__ import annotations

import datetime as dt

import pytest

from refilens.operators import market as MK
from refilens.sources import schemas as S
from refilens.sources.tables import Sources

DAY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(days, hours=0):
    return DAY + dt.timedelta(days=days, hours=hours)


@pytest.fixture(scope="module")
def sources(spark):
    borrowers = [(b, "Ann", "Lee", None, None, p, None, None, None) for b, p in ((1, 10), (1, 10), (2, 20), (3, 30), (4, 10))]
    loans = [(b * 100 + i, b, 99, 1.0, rate, 2020, "Fixed", 1.0) for b, rates in
             ((1, (6.0, 5.0)), (2, (6.0,)), (3, (None,)), (4, (9.0,))) for i, rate in enumerate(rates)]
    market = [(10, 1.0, 1.0, 70.0, 5.5, 100.0), (20, 1.0, 1.0, 70.0, 4.0, 200.0), (20, 1.0, 1.0, 60.0, 4.9, 300.0),
              (30, 1.0, 1.0, 60.0, 1.0, 1.0)]
    engagement = [(1, "yes", None, None, None), (1, "no", None, None, None), (2, "no", None, None, None),
                  (3, None, None, None, None)]  # borrower 4 has none, so no offers
    return Sources(spark.createDataFrame(borrowers, S.BORROWER_INFORMATION), spark.createDataFrame(loans, S.LOAN_INFORMATION),
                   spark.createDataFrame(market, S.MARKET_EQUITY), spark.createDataFrame(engagement, S.BORROWER_ENGAGEMENT))


@pytest.fixture(scope="module")
def updates(spark):
    # update, property, in effect, offer, received
    rows = [(1, 10, at(2), 4.5, at(2, 6)), (2, 10, at(1), 1.0, at(8)),  # the second arrives after a newer one
            (1, 10, at(2), 4.5, at(2, 6)), (3, 10, at(20), 5.9, at(5)),  # received before it takes effect
            (4, 20, at(3), float("nan"), at(3, 6))]
    return spark.createDataFrame([(u, p, a, 1.0, 1.0, 75.0, offer, 50.0, "made up", r) for u, p, a, offer, r in rows],
                                 S.MARKET_RATE_UPDATES)


def test_contacts_see_only_what_was_known(spark, sources, updates):
    contacts = [(1, 1, at(1)), (2, 1, at(2, 5)), (3, 1, at(2, 6)), (4, 1, at(9)), (5, 1, at(20)), (6, 2, at(3)),
                (7, 2, at(4)), (8, 3, at(4)), (9, 4, at(9)), (10, 77, at(9)), (3, 1, at(2, 6))]
    table = spark.createDataFrame([(i, b, "c", "phone", None, t, t, None, None, None) for i, b, t in contacts], S.CAMPAIGN_RESPONSES)
    got = {r["response_id"]: (r["eligible"], r["rate_spread"], r["monthly_savings_est"], r["marketing_category"])
           for r in MK.contact_terms(table, sources, updates).collect()}
    none = (False, None, None, "Ineligible")
    assert got == {1: none, 2: none, 3: (True, 1.5, 50.0, "Immediate Action"), 4: (True, 1.5, 50.0, "Immediate Action"),
                   5: none, 6: (True, 2.0, 300.0, "Immediate Action"), 7: none, 8: none, 9: none, 10: none}


def test_changes_add_up_to_each_days_audience(sources, updates):
    feed = MK.audience_changes(sources, updates, dt.date(2025, 12, 31), dt.date(2026, 1, 31)).collect()
    top = "Immediate Action"
    assert sorted((r["day"].day, r["borrower_id"], r["change"], r["previous_category"], r["new_category"]) for r in feed) == [
        (3, 1, "entered", None, top), (4, 2, "left", top, None), (21, 1, "left", top, None)]


def test_busy_property_is_cut_into_slots(spark):
    news = [(i, 5, at(0, i % 300), 1.0, 1.0, 70.0, float(i), 1.0, "made up", at(0, (i * 7) % 300)) for i in range(2000)]
    table = spark.createDataFrame(news, S.MARKET_RATE_UPDATES)
    asked = spark.createDataFrame([(5, at(0, h), h) for h in range(0, 310, 7)], "property_id long, at timestamp, question int")
    got = {r["question"]: r["r"] and r["r"]["update_id"] for r in MK.terms_at(asked, table, dt.timedelta(hours=10)).collect()}
    for h, found in got.items():
        known = [(u[2], u[9], u[0]) for u in news if max(u[2], u[9]) <= at(0, h)]
        assert found == (max(known)[2] if known else None)
