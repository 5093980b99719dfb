"""Jobs with one record per real person, or per id of a person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refilens.functions.rules import DEFAULT_RULES, Rules
from refilens.operators import persons as P
from refilens.plans.identity_jobs import IDENTITY_RESOLUTION_SQL
from refilens.plans.sql_fragments import CLEAN_LOANS, CLEAN_MARKET, TIER_CASE
from refilens.sources.tables import read_sources, read_table


def single_borrower_view(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every person once: their borrower ids, loans, balance, best refinance offer and past contacts."""
    src = read_sources(spark, root)
    return P.person_records(src.borrowers, src.loans, src.market, read_table(spark, root, "campaign_responses"), rules)


SINGLE_BORROWER_VIEW_SQL = f"""
WITH r AS ({IDENTITY_RESOLUTION_SQL}),
ids AS (SELECT borrower_id, min(match_id) AS person_id FROM r GROUP BY borrower_id),
l AS (SELECT ids.person_id, x.* FROM ({CLEAN_LOANS}) x JOIN ids ON x.borrower_id = ids.borrower_id),
homes AS (SELECT DISTINCT ids.person_id, b.property_id FROM borrower_information b JOIN ids ON b.borrower_id = ids.borrower_id),
offers AS (SELECT l.person_id, max(l.current_interest_rate - m.market_rate_offer) AS rate_spread,
                  max(m.monthly_savings_est) AS monthly_savings_est
           FROM l JOIN homes h ON l.person_id = h.person_id JOIN ({CLEAN_MARKET}) m ON h.property_id = m.property_id
           WHERE m.ltv_ratio <= 80 AND l.current_interest_rate - m.market_rate_offer >= 1.0 GROUP BY l.person_id),
balances AS (SELECT person_id, loan_id, min(remaining_balance) AS balance FROM l GROUP BY person_id, loan_id),
loans AS (SELECT person_id, count(*) AS loan_count, sum(balance) AS total_balance FROM balances GROUP BY person_id),
contacts AS (SELECT ids.person_id, count(DISTINCT c.response_id) AS contacts, max(c.contacted_at) AS last_contacted_at
             FROM campaign_responses c JOIN ids ON c.borrower_id = ids.borrower_id GROUP BY ids.person_id),
people AS (SELECT person_id, list_sort(list(borrower_id)) AS borrower_ids FROM ids GROUP BY person_id)
SELECT p.person_id, p.borrower_ids, coalesce(loan_count, 0) AS loan_count, total_balance, rate_spread, monthly_savings_est,
       {TIER_CASE.format(s="rate_spread")} AS marketing_category, coalesce(contacts, 0) AS contacts, last_contacted_at
FROM people p LEFT JOIN loans ON p.person_id = loans.person_id LEFT JOIN offers ON p.person_id = offers.person_id
LEFT JOIN contacts ON p.person_id = contacts.person_id
"""


def do_not_contact_registry(spark: SparkSession, root: str) -> DataFrame:
    """All borrower ids of everyone who refused further calls or has refinanced elsewhere."""
    return P.do_not_contact(read_table(spark, root, "campaign_responses"), read_table(spark, root, "borrower_information"))
