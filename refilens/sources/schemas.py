"""Declared schemas of the source tables and the published datasets."""

from __future__ import annotations

from pyspark.sql import types as T

from refilens.functions.rules import FLAG_COLUMNS

L, D, S, B, TS = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BORROWER_INFORMATION = _struct(
    ("borrower_id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
    ("property_id", L), ("city", S), ("state", S), ("credit_score", L),
)
LOAN_INFORMATION = _struct(
    ("loan_id", L), ("borrower_id", L), ("property_id", L), ("loan_amount", D),
    ("current_interest_rate", D), ("origination_year", L), ("loan_type", S), ("remaining_balance", D),
)
MARKET_EQUITY = _struct(
    ("property_id", L), ("current_home_value", D), ("estimated_equity_amt", D), ("ltv_ratio", D),
    ("market_rate_offer", D), ("monthly_savings_est", D),
)
BORROWER_ENGAGEMENT = _struct(("borrower_id", L), *[(f, S) for f in FLAG_COLUMNS])

MARKET_RATE_UPDATES = _struct(
    ("update_id", L), ("property_id", L), ("as_of", TS), ("current_home_value", D),
    ("estimated_equity_amt", D), ("ltv_ratio", D), ("market_rate_offer", D),
    ("monthly_savings_est", D), ("source_file", S), ("received_at", TS),
)
CAMPAIGN_RESPONSES = _struct(
    ("response_id", L), ("borrower_id", L), ("campaign", S), ("channel", S), ("segment", S),
    ("contacted_at", TS), ("recorded_at", TS), ("responded", B), ("converted", B), ("agent_notes", S),
)
AUDIENCE_RUNS = _struct(
    ("run_id", S), ("path", S), ("is_fallback", B), ("modified", TS), ("row_count", L), ("size_bytes", L),
)
LANDED_CSV_LINES = _struct(("path", S), ("line_no", L), ("line", S))

# The four tables the audience is built from, in load order.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "borrower_information": BORROWER_INFORMATION,
    "loan_information": LOAN_INFORMATION,
    "market_equity": MARKET_EQUITY,
    "borrower_engagement": BORROWER_ENGAGEMENT,
}
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

MARKET_MEASURES = ("current_home_value", "estimated_equity_amt", "ltv_ratio", "market_rate_offer",
                   "monthly_savings_est")

# The published audience file.
AUDIENCE = _struct(
    ("borrower_id", L), ("name", S), ("rate_spread", D), ("monthly_savings_est", D), ("marketing_category", S),
)
AUDIENCE_COLUMNS = tuple(AUDIENCE.fieldNames())

# The run manifest: one row per published audience, appended after the data is complete.
RUN_MANIFEST = _struct(
    ("run_id", S), ("path", S), ("is_fallback", B), ("modified", TS), ("row_count", L),
)

UNIFIED_COLUMNS = (
    "borrower_id", "first_name", "last_name", "current_interest_rate", "market_rate_offer",
    "ltv_ratio", "monthly_savings_est", *FLAG_COLUMNS,
)

WIDE_COLUMNS = (
    *BORROWER_INFORMATION.fieldNames(), "loan_id", "property_id_loan", "loan_amount",
    "current_interest_rate", "origination_year", "loan_type", "remaining_balance",
    *MARKET_MEASURES, *FLAG_COLUMNS,
)

STRICT_COLUMNS = (
    "loan_id", "borrower_id", "property_id", "first_name", "last_name", "city", "state", "credit_score",
    "current_interest_rate", "market_rate_offer", "ltv_ratio", "monthly_savings_est", *FLAG_COLUMNS,
)

# Dashboard records: the 15 display columns.
DASHBOARD_RECORD_COLUMNS = (
    "borrower_id", "full_name", "city", "state", "credit_score", "current_interest_rate",
    "market_rate_offer", "monthly_savings_est", "ltv_ratio", "rate_spread", "marketing_category",
    *FLAG_COLUMNS,
)
