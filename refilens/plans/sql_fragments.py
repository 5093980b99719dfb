"""SQL building blocks for independent re-statements of the jobs in plain SQL.

Tests run these statements in DuckDB over the same Parquet tables (registered as
views under their table names) and compare the results with the Spark jobs.
They are written for clarity, not speed. NaN is turned into NULL first, as the
jobs do.
"""

from __future__ import annotations


def _clean(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS {col}"


CLEAN_LOANS = (
    "SELECT loan_id, borrower_id, property_id, " + _clean("loan_amount") + ", "
    + _clean("current_interest_rate") + ", origination_year, loan_type, " + _clean("remaining_balance")
    + " FROM loan_information"
)
CLEAN_MARKET = (
    "SELECT property_id, " + ", ".join(_clean(c) for c in (
        "current_home_value", "estimated_equity_amt", "ltv_ratio", "market_rate_offer", "monthly_savings_est"))
    + " FROM market_equity"
)

# Linked rows (production link): market on the borrower's property. All 25 columns.
LINKED_WIDE_CTE = f"""
l AS ({CLEAN_LOANS}),
m AS ({CLEAN_MARKET}),
linked AS (
  SELECT b.borrower_id, b.first_name, b.last_name, b.email, b.phone, b.property_id, b.city, b.state,
         b.credit_score, l.loan_id, l.property_id AS property_id_loan, l.loan_amount,
         l.current_interest_rate, l.origination_year, l.loan_type, l.remaining_balance,
         m.current_home_value, m.estimated_equity_amt, m.ltv_ratio, m.market_rate_offer,
         m.monthly_savings_est, e.paperless_billing, e.email_open_last_30d,
         e.mobile_app_login_last_30d, e.sms_opt_in
  FROM l
  JOIN borrower_information b ON l.borrower_id = b.borrower_id
  JOIN m ON b.property_id = m.property_id
  JOIN borrower_engagement e ON b.borrower_id = e.borrower_id
)"""

# Strict link: the loan must be on the borrower's registered property.
LINKED_STRICT_CTE = f"""
l AS ({CLEAN_LOANS}),
m AS ({CLEAN_MARKET}),
strict_linked AS (
  SELECT l.loan_id, b.borrower_id, b.property_id, b.first_name, b.last_name, b.city, b.state,
         b.credit_score, l.current_interest_rate, m.market_rate_offer, m.ltv_ratio,
         m.monthly_savings_est, e.paperless_billing, e.email_open_last_30d,
         e.mobile_app_login_last_30d, e.sms_opt_in
  FROM l
  JOIN borrower_information b ON l.borrower_id = b.borrower_id AND l.property_id = b.property_id
  JOIN m ON b.property_id = m.property_id
  JOIN borrower_engagement e ON b.borrower_id = e.borrower_id
)"""

TIER_CASE = """CASE WHEN {s} > 1.25 THEN 'Immediate Action'
            WHEN {s} > 0.75 THEN 'Hot Lead'
            WHEN {s} > 0.50 THEN 'Watchlist'
            ELSE 'Ineligible' END"""

ELIGIBLE_WHERE = "ltv_ratio <= 80 AND (current_interest_rate - market_rate_offer) >= 1.0"


def flag_sql(col: str) -> str:
    """Flag parse: trimmed (any white space) and lower-cased text in the true words; never NULL."""
    return (f"coalesce(lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')) "
            f"IN ('true', '1', 'yes', 'y'), false)")


def round2_sql(expr: str) -> str:
    """Two decimals, halves to even, as in ``columns.round2``."""
    return f"(round_even(({expr}) * 100, 0) / 100)"


# Analysed dataset: eligible wide rows with parsed flags and derived columns.
ANALYSED_CTE = LINKED_WIDE_CTE + f""",
analysed AS (
  SELECT borrower_id, first_name, last_name, email, phone, property_id, city, state, credit_score,
         loan_id, property_id_loan, loan_amount, current_interest_rate, origination_year, loan_type,
         remaining_balance, current_home_value, estimated_equity_amt, ltv_ratio, market_rate_offer,
         monthly_savings_est,
         {flag_sql('paperless_billing')} AS paperless_billing,
         {flag_sql('email_open_last_30d')} AS email_open_last_30d,
         {flag_sql('mobile_app_login_last_30d')} AS mobile_app_login_last_30d,
         {flag_sql('sms_opt_in')} AS sms_opt_in,
         current_interest_rate - market_rate_offer AS rate_spread,
         first_name || ' ' || last_name AS full_name,
         {TIER_CASE.format(s='(current_interest_rate - market_rate_offer)')} AS marketing_category,
         12.0 * monthly_savings_est AS annual_savings_est
  FROM linked
  WHERE {ELIGIBLE_WHERE}
),
analysed_scored AS (
  SELECT *, CAST(CAST(paperless_billing AS INT) + CAST(email_open_last_30d AS INT)
             + CAST(mobile_app_login_last_30d AS INT) + CAST(sms_opt_in AS INT) AS INT) AS engagement_score
  FROM analysed
)"""
