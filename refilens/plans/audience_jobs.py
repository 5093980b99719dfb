"""Audience and linked-dataset jobs over a folder of source tables.

Each job takes ``(spark, root)``, where ``root`` holds ``<table>.parquet``, and
returns a lazy DataFrame. The ``*_SQL`` constants restate a job in plain SQL
for independent checking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.functions import columns as C
from refilens.functions.rules import DEFAULT_RULES, Rules
from refilens.operators import audience as A
from refilens.operators.joins import skew_join
from refilens.operators.linking import link, strict_columns, unified_columns
from refilens.plans.sql_fragments import (
    CLEAN_LOANS, ELIGIBLE_WHERE, LINKED_STRICT_CTE, LINKED_WIDE_CTE, TIER_CASE, flag_sql,
)
from refilens.sources.schemas import STRICT_COLUMNS
from refilens.sources.tables import Sources, clean_nan, read_sources, read_table

UNIFIED_VIEW_NAME = "unified_refi_dataset"
# The institutional borrower, a company holding about a tenth of all loans.
INSTITUTIONAL_BORROWER_ID = 9999000001


def qualifying_sources(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> Sources:
    """Sources with the LTV cap applied in the market scan itself.

    ``ltv_ratio <= cap`` on the raw column is false for NaN and NULL, so it is
    exactly the eligibility test and can be pushed into the Parquet reader.
    """
    src = read_sources(spark, root)
    market = clean_nan(read_table(spark, root, "market_equity", raw=True)
                       .where(F.col("ltv_ratio") <= F.lit(rules.max_ltv)))
    return src.with_market(market)


def audience_from(src: Sources, mode: str = "borrower", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Link the sources in ``mode`` and qualify the linked rows."""
    return link(src, mode).transform(A.qualify, rules)


def qualified_audience(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Borrower-loan rows worth a refinance offer, with spread, savings and tier (unordered)."""
    return audience_from(qualifying_sources(spark, root, rules), "borrower", rules)


QUALIFIED_AUDIENCE_SQL = f"""
WITH {LINKED_WIDE_CTE}
SELECT borrower_id, first_name || ' ' || last_name AS name,
       current_interest_rate - market_rate_offer AS rate_spread, monthly_savings_est,
       {TIER_CASE.format(s='(current_interest_rate - market_rate_offer)')} AS marketing_category
FROM linked WHERE {ELIGIBLE_WHERE}
"""


def linked_wide(spark: SparkSession, root: str) -> DataFrame:
    """Every linked row (production link) with all 25 source columns."""
    return link(read_sources(spark, root), "wide")


LINKED_WIDE_SQL = f"WITH {LINKED_WIDE_CTE} SELECT * FROM linked"


def unified_view(spark: SparkSession, root: str, view_name: str = UNIFIED_VIEW_NAME) -> DataFrame:
    """The linked, unfiltered rows with the 11 columns the qualification uses, published as a view."""
    df = link(read_sources(spark, root), "borrower").transform(unified_columns)
    df.createOrReplaceTempView(view_name)
    return spark.table(view_name)


UNIFIED_VIEW_SQL = f"""
WITH {LINKED_WIDE_CTE}
SELECT borrower_id, first_name, last_name, current_interest_rate, market_rate_offer, ltv_ratio,
       monthly_savings_est, paperless_billing, email_open_last_30d, mobile_app_login_last_30d, sms_opt_in
FROM linked
"""


def linked_strict(spark: SparkSession, root: str) -> DataFrame:
    """Linked rows where the loan is on the borrower's registered property."""
    return link(read_sources(spark, root), "strict").transform(strict_columns)


LINKED_STRICT_SQL = f"WITH {LINKED_STRICT_CTE} SELECT * FROM strict_linked"


def derive_from_raw_rows(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible strict-link rows with every strict column plus spread, name and tier."""
    return (
        link(src, "strict").transform(strict_columns)
        .transform(A.with_spread_and_tier, rules)
        .transform(A.eligible, rules)
        .withColumn("name", C.full_name())
        .select(*STRICT_COLUMNS, "rate_spread", "name", "marketing_category")
    )


def derive_from_raw(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The eligible audience recomputed straight from the sources with the strict link."""
    return derive_from_raw_rows(qualifying_sources(spark, root, rules), rules)


DERIVE_FROM_RAW_SQL = f"""
WITH {LINKED_STRICT_CTE}
SELECT *, current_interest_rate - market_rate_offer AS rate_spread,
       first_name || ' ' || last_name AS name,
       {TIER_CASE.format(s='(current_interest_rate - market_rate_offer)')} AS marketing_category
FROM strict_linked WHERE {ELIGIBLE_WHERE}
"""


def eligibility_explanation(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every linked row labelled eligible or not, with its tier and first failing rule."""
    return link(read_sources(spark, root), "borrower").transform(A.explain_eligibility, rules)


ELIGIBILITY_EXPLANATION_SQL = f"""
WITH {LINKED_WIDE_CTE},
s AS (SELECT loan_id, borrower_id, ltv_ratio, current_interest_rate - market_rate_offer AS rate_spread FROM linked)
SELECT loan_id, borrower_id, ltv_ratio, rate_spread,
       coalesce(ltv_ratio <= 80 AND rate_spread >= 1.0, false) AS eligible,
       CASE WHEN coalesce(ltv_ratio <= 80 AND rate_spread >= 1.0, false) THEN {TIER_CASE.format(s='rate_spread')}
            ELSE 'Ineligible' END AS marketing_category,
       CASE WHEN ltv_ratio IS NULL OR ltv_ratio > 80 THEN 'ltv_above_80'
            WHEN rate_spread IS NULL OR rate_spread < 1.0 THEN 'spread_below_1' END AS reason
FROM s
"""


def risk_labels(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every linked row with its LTV risk band and spread strength band."""
    return link(read_sources(spark, root), "borrower").transform(A.risk_labels, rules)


RISK_LABELS_SQL = f"""
WITH {LINKED_WIDE_CTE},
s AS (SELECT loan_id, borrower_id, ltv_ratio, current_interest_rate - market_rate_offer AS rate_spread FROM linked)
SELECT loan_id, borrower_id, ltv_ratio, rate_spread,
  CASE WHEN ltv_ratio IS NULL THEN NULL WHEN ltv_ratio <= 60 THEN 'Low Risk (0-60%)'
       WHEN ltv_ratio <= 70 THEN 'Medium Risk (60-70%)' WHEN ltv_ratio <= 80 THEN 'High Risk (70-80%)'
       ELSE 'Ineligible (>80%)' END AS ltv_risk,
  CASE WHEN rate_spread IS NULL THEN NULL WHEN rate_spread <= 0.5 THEN 'Minimal'
       WHEN rate_spread <= 1.0 THEN 'Moderate' WHEN rate_spread <= 1.5 THEN 'Strong'
       ELSE 'Excellent' END AS spread_strength
FROM s
"""


def borrower_profile(spark: SparkSession, root: str,
                     ids: Sequence[int] | None = None) -> DataFrame:
    """Full linked records of selected borrowers.

    By default: the institutional borrower and the smallest borrower id on file,
    the latter found by an aggregate inside the plan (no driver round trip).
    """
    src = read_sources(spark, root)
    wanted = list(ids) if ids is not None else [INSTITUTIONAL_BORROWER_ID]
    id_df = spark.createDataFrame([(int(i),) for i in wanted], "borrower_id bigint")
    if ids is None:
        id_df = id_df.unionByName(src.borrowers.agg(F.min("borrower_id").alias("borrower_id")))
    # A handful of ids: broadcasting them is bounded by the parameter list.
    selected = F.broadcast(id_df.where(F.col("borrower_id").isNotNull()).distinct())
    borrowers = src.borrowers.join(selected, "borrower_id", "left_semi")
    loans = src.loans.join(selected, "borrower_id", "left_semi")
    return link(Sources(borrowers, loans, src.market, src.engagement), "wide")


BORROWER_PROFILE_SQL = f"""
WITH {LINKED_WIDE_CTE}
SELECT * FROM linked
WHERE borrower_id IN (9999000001, (SELECT min(borrower_id) FROM borrower_information))
"""


def bi_dataset(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The unfiltered linked view retyped for BI tools."""
    return link(read_sources(spark, root), "borrower").transform(unified_columns).transform(A.bi_dataset, rules)


BI_DATASET_SQL = f"""
WITH {LINKED_WIDE_CTE}
SELECT CAST(borrower_id AS VARCHAR) AS borrower_id, first_name, last_name,
       first_name || ' ' || last_name AS full_name,
       CAST(current_interest_rate AS DECIMAL(18,4)) AS current_interest_rate,
       CAST(market_rate_offer AS DECIMAL(18,4)) AS market_rate_offer,
       CAST(CAST(current_interest_rate AS DECIMAL(18,4)) - CAST(market_rate_offer AS DECIMAL(18,4))
            AS DECIMAL(18,4)) AS rate_spread,
       CAST(ltv_ratio AS DECIMAL(18,4)) AS ltv_ratio,
       CAST(monthly_savings_est AS DECIMAL(18,4)) AS monthly_savings_est,
       {flag_sql('paperless_billing')} AS paperless_billing,
       {flag_sql('email_open_last_30d')} AS email_open_last_30d,
       {flag_sql('mobile_app_login_last_30d')} AS mobile_app_login_last_30d,
       {flag_sql('sms_opt_in')} AS sms_opt_in
FROM linked
"""


def ltv_audit(spark: SparkSession, root: str) -> DataFrame:
    """LTV recomputed from balance and home value, against the supplied ratio (loan's own property)."""
    src = read_sources(spark, root)
    loans = src.loans.select("loan_id", "property_id", "remaining_balance")
    market = src.market.select("property_id", "current_home_value", "ltv_ratio")
    return (
        skew_join(loans, market, ["property_id"])
        .withColumn("computed_ltv", C.ltv_from_balance())
        .withColumn("ltv_gap", F.col("computed_ltv") - F.col("ltv_ratio"))
        .select("loan_id", "property_id", "remaining_balance", "current_home_value", "computed_ltv",
                "ltv_ratio", "ltv_gap")
    )


LTV_AUDIT_SQL = f"""
WITH l AS ({CLEAN_LOANS}),
m AS (SELECT property_id,
             CASE WHEN isnan(current_home_value) THEN NULL ELSE current_home_value END AS current_home_value,
             CASE WHEN isnan(ltv_ratio) THEN NULL ELSE ltv_ratio END AS ltv_ratio FROM market_equity),
j AS (SELECT l.loan_id, l.property_id, l.remaining_balance, m.current_home_value, m.ltv_ratio,
             CASE WHEN m.current_home_value = 0 THEN NULL
                  ELSE 100.0 * l.remaining_balance / m.current_home_value END AS computed_ltv
      FROM l JOIN m ON l.property_id = m.property_id)
SELECT loan_id, property_id, remaining_balance, current_home_value, computed_ltv, ltv_ratio,
       computed_ltv - ltv_ratio AS ltv_gap FROM j
"""


def name_split(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each audience name split at the first space into a first part and the rest."""
    return qualified_audience(spark, root, rules).transform(A.name_parts)


NAME_SPLIT_SQL = f"""
WITH {LINKED_WIDE_CTE},
a AS (SELECT borrower_id, first_name || ' ' || last_name AS name FROM linked WHERE {ELIGIBLE_WHERE})
SELECT borrower_id, name,
       CASE WHEN name IS NULL THEN NULL WHEN strpos(name, ' ') = 0 THEN name
            ELSE substr(name, 1, strpos(name, ' ') - 1) END AS first_part,
       CASE WHEN name IS NULL THEN NULL WHEN strpos(name, ' ') = 0 THEN ''
            ELSE substr(name, strpos(name, ' ') + 1) END AS rest
FROM a
"""
