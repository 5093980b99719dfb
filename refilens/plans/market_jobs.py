"""Market revision jobs: upsert, tier shift, day-by-day replay and lateness of the daily files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.functions import columns as C
from refilens.functions.rules import DEFAULT_RULES, Rules
from refilens.operators import market as MK
from refilens.operators.joins import skew_join
from refilens.operators.linking import densify, link_without_market
from refilens.plans.sql_fragments import CLEAN_LOANS
from refilens.sources.market_table import upsert_market
from refilens.sources.schemas import MARKET_MEASURES
from refilens.sources.storage import work_root
from refilens.sources.tables import clean_nan, read_sources, read_table

REPLAY_START = dt.date(2026, 1, 1)
REPLAY_END = dt.date(2026, 3, 31)


def market_upsert(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Merge the daily revisions into the stored market table (a new version of it) and return that table."""
    market = read_table(spark, root, "market_equity", raw=True)
    updates = read_table(spark, root, "market_rate_updates", raw=True)
    merged = upsert_market(spark, table_root or work_root(spark, "market-table"), market, updates)
    return merged.select("property_id", *MARKET_MEASURES, "as_of", "update_id")


_NEWEST_SQL = """
SELECT property_id, CASE WHEN isnan(current_home_value) THEN NULL ELSE current_home_value END AS current_home_value,
       CASE WHEN isnan(estimated_equity_amt) THEN NULL ELSE estimated_equity_amt END AS estimated_equity_amt,
       CASE WHEN isnan(ltv_ratio) THEN NULL ELSE ltv_ratio END AS ltv_ratio,
       CASE WHEN isnan(market_rate_offer) THEN NULL ELSE market_rate_offer END AS market_rate_offer,
       CASE WHEN isnan(monthly_savings_est) THEN NULL ELSE monthly_savings_est END AS monthly_savings_est,
       as_of, update_id
FROM (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY as_of DESC, received_at DESC, update_id DESC) rn
      FROM {updates}) WHERE rn = 1
"""
_UNTOUCHED_SQL = """
SELECT property_id, CASE WHEN isnan(current_home_value) THEN NULL ELSE current_home_value END,
       CASE WHEN isnan(estimated_equity_amt) THEN NULL ELSE estimated_equity_amt END,
       CASE WHEN isnan(ltv_ratio) THEN NULL ELSE ltv_ratio END,
       CASE WHEN isnan(market_rate_offer) THEN NULL ELSE market_rate_offer END,
       CASE WHEN isnan(monthly_savings_est) THEN NULL ELSE monthly_savings_est END,
       CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS BIGINT)
FROM market_equity m WHERE NOT EXISTS (SELECT 1 FROM {updates} u WHERE u.property_id = m.property_id)
"""
MARKET_UPSERT_SQL = (_NEWEST_SQL + "UNION ALL" + _UNTOUCHED_SQL).format(updates="market_rate_updates")


def tier_shift_after_refresh(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Linked rows per tier before and after applying the market revisions.

    Loans are linked to their borrowers once and counted by property and rate; both
    market tables are scored against these counts.
    """
    updates = read_table(spark, root, "market_rate_updates", raw=True)
    market = read_table(spark, root, "market_equity", raw=True)
    loans = (link_without_market(read_sources(spark, root)).groupBy("property_id", "current_interest_rate")
             .agg(F.count(F.lit(1)).alias("n")))

    def counts(terms: DataFrame, name: str) -> DataFrame:
        spread = F.col("current_interest_rate") - F.col("market_rate_offer")
        tier = F.when(C.is_eligible("ltv_ratio", spread, rules), C.marketing_category(spread, rules))
        return (skew_join(clean_nan(terms).select("property_id", "ltv_ratio", "market_rate_offer"), loans, ["property_id"],
                          detect_on=market)
                .groupBy(F.coalesce(tier, F.lit(rules.fallback_tier)).alias("marketing_category")).agg(F.sum("n").alias(name)))

    before, after = counts(market, "rows_before"), counts(MK.effective_market(market, updates), "rows_after")
    grid = densify(before.join(after, "marketing_category", "full"),
                   {"marketing_category": list(rules.tier_labels)}, {"rows_before": 0, "rows_after": 0})
    order = F.array_position(F.array(*[F.lit(t) for t in rules.tier_labels]), F.col("marketing_category"))
    return grid.select(
        "marketing_category", F.col("rows_before").cast("long"), F.col("rows_after").cast("long"),
        (F.col("rows_after") - F.col("rows_before")).cast("long").alias("change"),
    ).orderBy(order)


def _linked_with(market_sql: str) -> str:
    return f"""
SELECT l.loan_id, b.borrower_id, m.ltv_ratio, l.current_interest_rate - m.market_rate_offer AS s
FROM ({CLEAN_LOANS}) l JOIN borrower_information b ON l.borrower_id = b.borrower_id
JOIN ({market_sql}) m ON b.property_id = m.property_id
JOIN borrower_engagement e ON b.borrower_id = e.borrower_id"""


def _tier_counts(linked_sql: str, name: str) -> str:
    return f"""SELECT CASE WHEN coalesce(ltv_ratio <= 80 AND s >= 1.0, false) THEN
    CASE WHEN s > 1.25 THEN 'Immediate Action' WHEN s > 0.75 THEN 'Hot Lead' WHEN s > 0.5 THEN 'Watchlist'
    ELSE 'Ineligible' END ELSE 'Ineligible' END AS marketing_category, count(*) AS {name}
FROM ({linked_sql}) GROUP BY 1"""


_CLEAN_MARKET = ("SELECT property_id, CASE WHEN isnan(ltv_ratio) THEN NULL ELSE ltv_ratio END AS ltv_ratio, "
                 "CASE WHEN isnan(market_rate_offer) THEN NULL ELSE market_rate_offer END AS market_rate_offer "
                 "FROM market_equity")
TIER_SHIFT_AFTER_REFRESH_SQL = f"""
WITH t(marketing_category, o) AS (VALUES ('Immediate Action', 1), ('Hot Lead', 2), ('Watchlist', 3), ('Ineligible', 4)),
b AS ({_tier_counts(_linked_with(_CLEAN_MARKET), 'n')}),
a AS ({_tier_counts(_linked_with(MARKET_UPSERT_SQL), 'n')})
SELECT t.marketing_category, CAST(coalesce(b.n, 0) AS BIGINT) AS rows_before,
       CAST(coalesce(a.n, 0) AS BIGINT) AS rows_after, CAST(coalesce(a.n, 0) - coalesce(b.n, 0) AS BIGINT) AS change
FROM t LEFT JOIN b ON b.marketing_category = t.marketing_category
LEFT JOIN a ON a.marketing_category = t.marketing_category ORDER BY t.o
"""


def audience_size_by_day(spark: SparkSession, root: str, start: dt.date = REPLAY_START, end: dt.date = REPLAY_END,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Audience size at the end of each UTC day, replaying the revisions by arrival."""
    src = read_sources(spark, root)
    rate_rows = link_without_market(src).select("property_id", "current_interest_rate")
    updates = read_table(spark, root, "market_rate_updates", raw=True)
    market = read_table(spark, root, "market_equity", raw=True)
    return MK.audience_size_by_day(rate_rows, market, updates, start, end, rules)


AUDIENCE_SIZE_BY_DAY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
u AS (SELECT * FROM market_rate_updates),
w AS (SELECT * FROM (
        SELECT d.day, u.property_id,
               CASE WHEN isnan(u.ltv_ratio) THEN NULL ELSE u.ltv_ratio END AS ltv_ratio,
               CASE WHEN isnan(u.market_rate_offer) THEN NULL ELSE u.market_rate_offer END AS market_rate_offer,
               row_number() OVER (PARTITION BY d.day, u.property_id
                                  ORDER BY u.as_of DESC, u.received_at DESC, u.update_id DESC) AS rn
        FROM days d JOIN u ON CAST(u.received_at AS DATE) <= d.day AND CAST(u.as_of AS DATE) <= d.day)
      WHERE rn = 1),
eff AS (SELECT day, property_id, ltv_ratio, market_rate_offer FROM w
        UNION ALL
        SELECT d.day, m.property_id, m.ltv_ratio, m.market_rate_offer FROM days d, ({_CLEAN_MARKET}) m
        WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.day = d.day AND w.property_id = m.property_id)),
lb AS (SELECT b.property_id, l.current_interest_rate AS r
       FROM ({CLEAN_LOANS}) l JOIN borrower_information b ON l.borrower_id = b.borrower_id
       JOIN borrower_engagement e ON b.borrower_id = e.borrower_id),
aud AS (SELECT eff.day, lb.r - eff.market_rate_offer AS s FROM lb JOIN eff ON lb.property_id = eff.property_id
        WHERE eff.ltv_ratio <= 80 AND lb.r - eff.market_rate_offer >= 1.0)
SELECT days.day, CAST(count(aud.s) AS BIGINT) AS audience_rows,
       CAST(count_if(aud.s > 1.25) AS BIGINT) AS immediate_action_rows,
       CAST(count_if(aud.s > 0.75 AND aud.s <= 1.25) AS BIGINT) AS hot_lead_rows
FROM days LEFT JOIN aud ON aud.day = days.day GROUP BY days.day ORDER BY days.day
"""


def market_update_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per daily market file: rows, distinct revisions, late revisions and revisions stale on arrival."""
    return MK.update_lateness(read_table(spark, root, "market_rate_updates", raw=True))


MARKET_UPDATE_LATENESS_SQL = """
WITH ids AS (SELECT update_id, min(received_at) AS received_at, any_value(as_of) AS as_of,
                    any_value(property_id) AS property_id FROM market_rate_updates GROUP BY update_id),
flag AS (SELECT i.update_id, i.received_at > i.as_of + INTERVAL 24 HOUR AS late,
                EXISTS (SELECT 1 FROM ids j WHERE j.property_id = i.property_id AND j.as_of > i.as_of
                        AND j.received_at < i.received_at) AS stale FROM ids i),
pf AS (SELECT DISTINCT source_file, update_id FROM market_rate_updates)
SELECT f.source_file, CAST(f.row_count AS BIGINT) AS row_count, CAST(f.distinct_updates AS BIGINT) AS distinct_updates,
       CAST(coalesce(x.late, 0) AS BIGINT) AS late_updates, CAST(coalesce(x.stale, 0) AS BIGINT) AS stale_updates
FROM (SELECT source_file, count(*) AS row_count, count(DISTINCT update_id) AS distinct_updates
      FROM market_rate_updates GROUP BY source_file) f
LEFT JOIN (SELECT pf.source_file, count_if(flag.late) AS late, count_if(flag.stale) AS stale
           FROM pf JOIN flag ON pf.update_id = flag.update_id GROUP BY pf.source_file) x
  ON x.source_file = f.source_file
"""
