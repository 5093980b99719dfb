"""Qualification: who should be offered a refinance, and how urgently.

Pure ``DataFrame -> DataFrame`` steps over linked rows; compose them with
``df.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refilens.functions import columns as C
from refilens.functions.rules import DEFAULT_RULES, FLAG_COLUMNS, Rules
from refilens.sources.schemas import AUDIENCE_COLUMNS


def with_spread_and_tier(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``rate_spread`` (unrounded) and ``marketing_category`` from it."""
    return (df.withColumn("rate_spread", C.rate_spread())
              .withColumn("marketing_category", C.marketing_category("rate_spread", rules)))


def eligible(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows with LTV at most the cap and spread at least the minimum (raw doubles, NULL fails)."""
    spread = df["rate_spread"] if "rate_spread" in df.columns else C.rate_spread()
    return df.where((F.col("ltv_ratio") <= F.lit(rules.max_ltv)) & (spread >= F.lit(rules.min_spread)))


def qualify(linked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The audience: eligible rows as ``borrower_id, name, rate_spread, monthly_savings_est, marketing_category``."""
    return (
        linked.transform(with_spread_and_tier, rules)
        .transform(eligible, rules)
        .withColumn("name", C.full_name())
        .select(*AUDIENCE_COLUMNS)
    )


def parse_flags(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The four raw flag texts become booleans (never NULL)."""
    return df.withColumns({f: C.to_flag(f, rules) for f in FLAG_COLUMNS if f in df.columns})


def explain_eligibility(linked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Label every linked row: eligible, tier (fallback tier when ineligible) and the first failing rule."""
    spread = F.col("rate_spread")
    ltv = F.col("ltv_ratio")
    reason = (
        F.when(ltv.isNull() | (ltv > F.lit(rules.max_ltv)), F.lit(f"ltv_above_{rules.max_ltv:g}"))
        .when(spread.isNull() | (spread < F.lit(rules.min_spread)), F.lit(f"spread_below_{rules.min_spread:g}"))
    )
    return (
        linked.withColumn("rate_spread", C.rate_spread())
        .withColumn("eligible", C.is_eligible("ltv_ratio", "rate_spread", rules))
        .withColumn("marketing_category",
                    F.when(F.col("eligible"), C.marketing_category(spread, rules)).otherwise(F.lit(rules.fallback_tier)))
        .withColumn("reason", reason)
        .select("loan_id", "borrower_id", "ltv_ratio", "rate_spread", "eligible", "marketing_category", "reason")
    )


def risk_labels(linked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open-ended LTV risk and spread strength labels for every linked row."""
    return (
        linked.withColumn("rate_spread", C.rate_spread())
        .select("loan_id", "borrower_id", "ltv_ratio", "rate_spread",
                C.ltv_risk("ltv_ratio", rules).alias("ltv_risk"),
                C.spread_strength("rate_spread", rules).alias("spread_strength"))
    )


def select_borrowers(df: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Drill-down: rows of the given borrowers; repeated ids do not repeat rows."""
    wanted = sorted({int(i) for i in ids})
    return df.where(F.col("borrower_id").isin(wanted))


def bi_dataset(unified: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The unfiltered view retyped for BI: text id, decimal(18,4) measures, boolean flags."""
    dec = "decimal(18,4)"

    def fixed(c: str):
        return F.col(c).cast(dec)

    return unified.select(
        F.col("borrower_id").cast("string").alias("borrower_id"),
        "first_name", "last_name",
        C.full_name().alias("full_name"),
        fixed("current_interest_rate").alias("current_interest_rate"),
        fixed("market_rate_offer").alias("market_rate_offer"),
        (fixed("current_interest_rate") - fixed("market_rate_offer")).cast(dec).alias("rate_spread"),
        fixed("ltv_ratio").alias("ltv_ratio"),
        fixed("monthly_savings_est").alias("monthly_savings_est"),
        *[C.to_flag(f, rules).alias(f) for f in FLAG_COLUMNS],
    )


def name_parts(audience: DataFrame) -> DataFrame:
    """Split each audience name at its first space into ``first_part`` and ``rest``."""
    first, rest = C.split_name("name")
    return audience.select("borrower_id", "name", first.alias("first_part"), rest.alias("rest"))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows missing either rate, savings, LTV or spread."""
    return df.dropna(subset=["current_interest_rate", "market_rate_offer", "monthly_savings_est",
                             "ltv_ratio", "rate_spread"])
