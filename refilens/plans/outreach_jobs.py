"""Outreach jobs: rates by tier, contact suppression, spread threshold sweep and conversion propensity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from refilens.functions.rules import DEFAULT_RULES, Rules
from refilens.operators import outreach as O
from refilens.operators.joins import find_hot_keys
from refilens.operators.linking import link
from refilens.plans.audience_jobs import LINKED_WIDE_SQL, QUALIFIED_AUDIENCE_SQL, qualified_audience
from refilens.sources.storage import materialize
from refilens.sources.tables import read_sources, read_table

SUPPRESSION_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
SUPPRESSION_WINDOW = dt.timedelta(days=30)

_DISTINCT_RESPONSES = "SELECT DISTINCT ON (response_id) * FROM campaign_responses"


def conversion_rates_by_segment(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Observed response and conversion rates of past outreach per marketing tier."""
    return O.conversion_rates(read_table(spark, root, "campaign_responses"), rules)


CONVERSION_RATES_BY_SEGMENT_SQL = rf"""
WITH r AS ({_DISTINCT_RESPONSES}),
k AS (SELECT *, CASE lower(regexp_replace(segment, '^\s+|\s+$', '', 'g'))
                  WHEN 'immediate action' THEN 'Immediate Action' WHEN 'hot lead' THEN 'Hot Lead'
                  WHEN 'watchlist' THEN 'Watchlist' ELSE 'Unknown' END AS segment_key FROM r)
SELECT segment_key, CAST(count(*) AS BIGINT) AS contacts, CAST(count_if(responded) AS BIGINT) AS responses,
       CAST(count_if(converted) AS BIGINT) AS conversions, count_if(responded) / count(*) AS response_rate,
       count_if(converted) / count(*) AS conversion_rate
FROM k GROUP BY segment_key
"""


def repeat_contact_fatigue(spark: SparkSession, root: str) -> DataFrame:
    """Response rate by how many times a borrower had been contacted before, to set a contact cap."""
    return O.response_rate_by_prior_contacts(read_table(spark, root, "campaign_responses"))


REPEAT_CONTACT_FATIGUE_SQL = f"""
WITH p AS (SELECT rank() OVER (PARTITION BY borrower_id ORDER BY contacted_at) - 1 AS prior_contacts, responded
           FROM ({_DISTINCT_RESPONSES}))
SELECT CAST(prior_contacts AS BIGINT) AS prior_contacts, CAST(count(*) AS BIGINT) AS contacts,
       CAST(count_if(responded) AS BIGINT) AS responses, count_if(responded) / count(*) AS response_rate
FROM p GROUP BY prior_contacts
"""


def campaign_revenue_credit(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue of past conversions per campaign and channel, shared among the contacts that led to them."""
    return O.credited_revenue(read_table(spark, root, "campaign_responses"), rules)


CAMPAIGN_REVENUE_CREDIT_SQL = rf"""
WITH c AS (SELECT *, lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel_key,
                  CAST(coalesce(converted, false) AS INT) AS won,
                  CASE lower(regexp_replace(segment, '^\s+|\s+$', '', 'g')) WHEN 'immediate action' THEN 45000.0::DOUBLE
                    WHEN 'hot lead' THEN 25000.0 WHEN 'watchlist' THEN 10000.0 ELSE 0.0 END AS worth
           FROM ({_DISTINCT_RESPONSES})),
p AS (SELECT *, coalesce(sum(won) OVER (PARTITION BY borrower_id ORDER BY contacted_at, response_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS path FROM c),
s AS (SELECT *, sum(won) OVER w / count(*) OVER w AS credit, sum(won * worth) OVER w / count(*) OVER w AS revenue
      FROM p WINDOW w AS (PARTITION BY borrower_id, path))
SELECT campaign, channel_key, CAST(count(*) AS BIGINT) AS contacts, CAST(sum(won) AS BIGINT) AS conversions,
       sum(credit) AS credited_conversions, sum(revenue) AS credited_revenue, sum(revenue) / count(*) AS revenue_per_contact
FROM s GROUP BY campaign, channel_key
"""


def channel_preference(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How likely each audience borrower is to respond on each channel open to them, best channel first."""
    src = read_sources(spark, root)
    rates = O.learned_response_rates(read_table(spark, root, "campaign_responses"), rules)
    return O.preferred_channels(qualified_audience(spark, root, rules), src.borrowers, src.engagement, rates, rules)


def contact_suppression(spark: SparkSession, root: str, as_of: dt.datetime = SUPPRESSION_AS_OF,
                        window: dt.timedelta = SUPPRESSION_WINDOW) -> DataFrame:
    """The audience without borrowers who converted or were contacted in the last 30 days."""
    responses = read_table(spark, root, "campaign_responses")
    # Audience rows come from loan rows: the loan table's crowded borrowers are the audience's.
    hot = find_hot_keys(read_table(spark, root, "loan_information"), ["borrower_id"])
    return O.suppress_contacts(qualified_audience(spark, root), responses, as_of, window, hot=hot)


CONTACT_SUPPRESSION_SQL = f"""
WITH a AS ({QUALIFIED_AUDIENCE_SQL})
SELECT * FROM a WHERE NOT EXISTS (
  SELECT 1 FROM campaign_responses c WHERE c.borrower_id = a.borrower_id AND
    (coalesce(c.converted, false) OR (c.contacted_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
                                      AND c.contacted_at < TIMESTAMPTZ '2026-04-01 00:00:00+00')))
"""


def spread_threshold_sweep(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Audience size and observed conversion rate of past outreach for a range of minimum spreads."""
    linked = link(read_sources(spark, root), "borrower")
    return O.threshold_sweep(linked, read_table(spark, root, "campaign_responses"), O.DEFAULT_THRESHOLDS, rules)


SPREAD_THRESHOLD_SWEEP_SQL = f"""
WITH t(threshold) AS (VALUES (0.50::DOUBLE), (0.75), (1.00), (1.25), (1.50), (1.75), (2.00)),
u AS ({LINKED_WIDE_SQL}),
a AS (SELECT t.threshold, u.borrower_id FROM t JOIN u ON u.ltv_ratio <= 80
      AND u.current_interest_rate - u.market_rate_offer >= t.threshold),
r AS (SELECT * FROM ({_DISTINCT_RESPONSES}) WHERE converted IS NOT NULL),
l AS (SELECT t.threshold, count(*) AS lab, count_if(r.converted) AS conv FROM t JOIN r
      ON r.borrower_id IN (SELECT borrower_id FROM a WHERE a.threshold = t.threshold) GROUP BY t.threshold)
SELECT t.threshold,
       CAST((SELECT count(*) FROM a WHERE a.threshold = t.threshold) AS BIGINT) AS audience_rows,
       CAST((SELECT count(DISTINCT borrower_id) FROM a WHERE a.threshold = t.threshold) AS BIGINT) AS audience_borrowers,
       CAST(coalesce(l.lab, 0) AS BIGINT) AS labelled_responses, CAST(coalesce(l.conv, 0) AS BIGINT) AS conversions,
       CASE WHEN coalesce(l.lab, 0) > 0 THEN l.conv / l.lab END AS conversion_rate
FROM t LEFT JOIN l ON l.threshold = t.threshold ORDER BY t.threshold
"""


def conversion_propensity(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every outreach record scored with a learned conversion propensity.

    A logistic regression is trained on labelled records outside a 20% hash
    holdout, with tier, channel, campaign, contact time, credit score and
    engagement flags as features.
    """
    src = read_sources(spark, root)
    examples = materialize(O.propensity_examples(read_table(spark, root, "campaign_responses"), src.borrowers,
                                                 src.engagement, rules), "propensity-examples")
    model = O.fit_propensity(examples)
    return O.score_propensity(model, examples)


def suppressed_call_list(spark: SparkSession, root: str, as_of: dt.datetime = SUPPRESSION_AS_OF,
                         window: dt.timedelta = SUPPRESSION_WINDOW) -> DataFrame:
    """The dialer order after suppressing converted and recently contacted borrowers: the list agents receive."""
    from refilens.operators.ranking import call_list

    responses = read_table(spark, root, "campaign_responses")
    hot = find_hot_keys(read_table(spark, root, "loan_information"), ["borrower_id"])
    return call_list(O.suppress_contacts(qualified_audience(spark, root), responses, as_of, window, hot=hot))


SUPPRESSED_CALL_LIST_SQL = f"""
WITH a AS ({CONTACT_SUPPRESSION_SQL}),
p AS (SELECT *, CAST(CASE marketing_category WHEN 'Immediate Action' THEN 1 WHEN 'Hot Lead' THEN 2
                   WHEN 'Watchlist' THEN 3 END AS INT) AS dial_priority FROM a)
SELECT CAST(row_number() OVER (ORDER BY dial_priority, rate_spread DESC NULLS LAST, borrower_id ASC NULLS LAST,
            monthly_savings_est DESC NULLS LAST, name ASC NULLS LAST) AS BIGINT) AS position,
       borrower_id, name, marketing_category, dial_priority, rate_spread, monthly_savings_est
FROM p WHERE dial_priority IS NOT NULL
"""


def channel_effectiveness(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Observed response and conversion rates of past outreach per tier and channel, to pick a channel per tier."""
    return O.rates_by_segment_and_channel(read_table(spark, root, "campaign_responses"), rules)


CHANNEL_EFFECTIVENESS_SQL = rf"""
WITH r AS ({_DISTINCT_RESPONSES}),
k AS (SELECT *, CASE lower(regexp_replace(segment, '^\s+|\s+$', '', 'g'))
                  WHEN 'immediate action' THEN 'Immediate Action' WHEN 'hot lead' THEN 'Hot Lead'
                  WHEN 'watchlist' THEN 'Watchlist' ELSE 'Unknown' END AS segment_key,
             lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel_key FROM r)
SELECT segment_key, channel_key, CAST(count(*) AS BIGINT) AS contacts, CAST(count_if(responded) AS BIGINT) AS responses,
       CAST(count_if(converted) AS BIGINT) AS conversions, count_if(responded) / count(*) AS response_rate,
       count_if(converted) / count(*) AS conversion_rate
FROM k GROUP BY segment_key, channel_key
"""
