"""Jobs on market terms as they were known at a time: past contacts, and day-by-day changes of the audience."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from refilens.functions.rules import DEFAULT_RULES, Rules
from refilens.operators import market as MK
from refilens.plans.sql_fragments import CLEAN_LOANS, CLEAN_MARKET, TIER_CASE
from refilens.sources.tables import read_sources, read_table

FEED_START = dt.date(2025, 12, 31)
FEED_END = dt.date(2026, 3, 31)


def contact_time_terms(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every past contact with the refinance terms known when it was made."""
    return MK.contact_terms(read_table(spark, root, "campaign_responses"), read_sources(spark, root),
                            read_table(spark, root, "market_rate_updates", raw=True), rules)


CONTACT_TIME_TERMS_SQL = f"""
WITH c AS (SELECT DISTINCT response_id, borrower_id, contacted_at FROM campaign_responses),
p AS (SELECT DISTINCT c.*, b.property_id FROM c JOIN borrower_information b ON b.borrower_id = c.borrower_id
      WHERE EXISTS (SELECT 1 FROM borrower_engagement e WHERE e.borrower_id = c.borrower_id)),
known AS (
  SELECT p.response_id, p.borrower_id, p.property_id, u.ltv_ratio, u.market_rate_offer, u.monthly_savings_est,
         row_number() OVER (PARTITION BY p.response_id, p.property_id
                            ORDER BY u.as_of DESC, u.received_at DESC, u.update_id DESC) AS place
  FROM p JOIN market_rate_updates u
    ON u.property_id = p.property_id AND u.as_of <= p.contacted_at AND u.received_at <= p.contacted_at),
terms AS (
  SELECT response_id, borrower_id, CASE WHEN NOT isnan(ltv_ratio) THEN ltv_ratio END AS ltv_ratio,
         CASE WHEN NOT isnan(market_rate_offer) THEN market_rate_offer END AS market_rate_offer,
         CASE WHEN NOT isnan(monthly_savings_est) THEN monthly_savings_est END AS monthly_savings_est
  FROM known WHERE place = 1
  UNION ALL
  SELECT p.response_id, p.borrower_id, m.ltv_ratio, m.market_rate_offer, m.monthly_savings_est
  FROM p JOIN ({CLEAN_MARKET}) m ON m.property_id = p.property_id
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.response_id = p.response_id AND k.property_id = p.property_id)),
offers AS (
  SELECT t.response_id, max(l.current_interest_rate - t.market_rate_offer) AS rate_spread,
         max(t.monthly_savings_est) AS monthly_savings_est
  FROM terms t JOIN ({CLEAN_LOANS}) l ON l.borrower_id = t.borrower_id
  WHERE t.ltv_ratio <= 80 AND l.current_interest_rate - t.market_rate_offer >= 1.0 GROUP BY t.response_id)
SELECT c.response_id, c.borrower_id, c.contacted_at, o.response_id IS NOT NULL AS eligible, o.rate_spread,
       o.monthly_savings_est, {TIER_CASE.format(s='o.rate_spread')} AS marketing_category
FROM c LEFT JOIN offers o ON o.response_id = c.response_id
"""


def audience_change_feed(spark: SparkSession, root: str, start: dt.date = FEED_START, end: dt.date = FEED_END,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Which borrowers entered the audience, left it or changed tier on each day after ``start``."""
    return MK.audience_changes(read_sources(spark, root), read_table(spark, root, "market_rate_updates", raw=True),
                               start, end, rules)


AUDIENCE_CHANGE_FEED_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-12-31', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
revised AS (
  SELECT d.day, u.property_id, u.ltv_ratio, u.market_rate_offer,
         row_number() OVER (PARTITION BY d.day, u.property_id
                            ORDER BY u.as_of DESC, u.received_at DESC, u.update_id DESC) AS place
  FROM days d JOIN market_rate_updates u ON CAST(u.received_at AS DATE) <= d.day AND CAST(u.as_of AS DATE) <= d.day),
market AS (
  SELECT day, property_id, CASE WHEN NOT isnan(ltv_ratio) THEN ltv_ratio END AS ltv_ratio,
         CASE WHEN NOT isnan(market_rate_offer) THEN market_rate_offer END AS market_rate_offer FROM revised WHERE place = 1
  UNION ALL
  SELECT d.day, m.property_id, m.ltv_ratio, m.market_rate_offer FROM days d, ({CLEAN_MARKET}) m
  WHERE NOT EXISTS (SELECT 1 FROM revised r WHERE r.day = d.day AND r.property_id = m.property_id)),
best AS (
  SELECT m.day, b.borrower_id, max(l.current_interest_rate - m.market_rate_offer) AS spread
  FROM ({CLEAN_LOANS}) l JOIN borrower_information b ON b.borrower_id = l.borrower_id
  JOIN borrower_engagement e ON e.borrower_id = b.borrower_id JOIN market m ON m.property_id = b.property_id
  WHERE m.ltv_ratio <= 80 AND l.current_interest_rate - m.market_rate_offer >= 1.0 GROUP BY 1, 2),
tiers AS (SELECT day, borrower_id, {TIER_CASE.format(s='spread')} AS category FROM best),
pairs AS (
  SELECT coalesce(t.day, y.day + 1) AS day, coalesce(t.borrower_id, y.borrower_id) AS borrower_id,
         y.category AS previous_category, t.category AS new_category
  FROM tiers t FULL JOIN tiers y ON y.borrower_id = t.borrower_id AND y.day + 1 = t.day)
SELECT day, borrower_id, CASE WHEN previous_category IS NULL THEN 'entered' WHEN new_category IS NULL THEN 'left'
       ELSE 'moved' END AS change, previous_category, new_category
FROM pairs WHERE day BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' AND previous_category IS DISTINCT FROM new_category
"""
