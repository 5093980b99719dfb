"""The web dashboard's dataset, records and filters.

The dashboard reads the latest audience run, conforms it (tolerating missing
columns), enriches it from the strict-linked sources, coerces and cleans it,
and rounds five measures to cents for display. Filters and panels then work on
those rounded records.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refilens.functions import columns as C
from refilens.functions.rules import DEFAULT_RULES, FLAG_COLUMNS, DashboardFilter, Rules
from refilens.operators import audience as A
from refilens.operators.linking import enrich
from refilens.operators.ranking import tie_spreader
from refilens.sources.schemas import DASHBOARD_RECORD_COLUMNS

DATASET_COLUMNS = (
    "borrower_id", "full_name", "first_name", "last_name", "city", "state", "credit_score",
    "current_interest_rate", "market_rate_offer", "monthly_savings_est", "ltv_ratio", "rate_spread",
    "marketing_category", *FLAG_COLUMNS,
)
# Columns taken from the matching source rows during enrichment.
ENRICH_COLUMNS = ("city", "state", "credit_score", "current_interest_rate", "market_rate_offer", "ltv_ratio",
                  *FLAG_COLUMNS)
ROUNDED_COLUMNS = ("current_interest_rate", "market_rate_offer", "monthly_savings_est", "ltv_ratio", "rate_spread")


def conform(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rename ``name`` to ``full_name`` and split it; derive or default columns that are absent.

    Only absent columns are filled; NULL cells are left alone.
    """
    if "name" in df.columns and "full_name" not in df.columns:
        df = df.withColumnRenamed("name", "full_name")
    if "full_name" not in df.columns and {"first_name", "last_name"} <= set(df.columns):
        df = df.withColumn("full_name", C.full_name())
    if "first_name" not in df.columns or "last_name" not in df.columns:
        first, rest = C.split_name("full_name")
        df = df.withColumns({"first_name": first, "last_name": rest})
    if "rate_spread" not in df.columns and {"current_interest_rate", "market_rate_offer"} <= set(df.columns):
        df = df.withColumn("rate_spread", C.rate_spread())
    if "marketing_category" not in df.columns and "rate_spread" in df.columns:
        df = df.withColumn("marketing_category", C.marketing_category("rate_spread", rules))
    return df


def fill_defaults(df: DataFrame) -> DataFrame:
    """Defaults for display columns still absent after enrichment."""
    defaults = {"city": F.lit("N/A"), "state": F.lit("N/A"), "credit_score": F.lit(0).cast("bigint")}
    defaults.update({f: F.lit(False) for f in FLAG_COLUMNS})
    return df.withColumns({k: v for k, v in defaults.items() if k not in df.columns})


def dashboard_dataset(audience: DataFrame, strict_linked: DataFrame, rules: Rules = DEFAULT_RULES, *,
                      hot: list[tuple] | None = None) -> DataFrame:
    """Latest audience conformed, enriched, coerced and cleaned, in no particular order.

    Enrichment joins every strict-linked row of the same borrower (n audience rows
    and m matches give n x m rows); audience rows without a match keep NULLs.
    """
    conformed = conform(audience, rules)
    enriched = enrich(conformed, strict_linked, ("borrower_id",), ENRICH_COLUMNS, hot=hot)
    return (
        enriched.transform(fill_defaults)
        .transform(A.parse_flags, rules)
        .transform(A.drop_incomplete)
        .select(*DATASET_COLUMNS)
    )


def largest_savings_first(dataset: DataFrame) -> DataFrame:
    """The dataset in the order the page lists it."""
    return dataset.orderBy(F.col("monthly_savings_est").desc(), F.col("borrower_id").asc(), tie_spreader(dataset))


def complete_run(run: DataFrame, strict_linked: DataFrame, rules: Rules = DEFAULT_RULES, *,
                 hot: list[tuple] | None = None) -> DataFrame:
    """The display columns of a run that brings some of them: its own values stay, gaps come from the sources.

    Nothing is computed anew after filling. Each source row of a borrower gives a row.
    """
    lookup = strict_linked.withColumn("full_name", C.full_name())
    take = [c for c in DASHBOARD_RECORD_COLUMNS if c in lookup.columns]
    return (enrich(run, lookup, ("borrower_id",), take, hot=hot)
            .transform(A.parse_flags, rules).select(*DASHBOARD_RECORD_COLUMNS))


def dashboard_records(dataset: DataFrame) -> DataFrame:
    """The 15 display columns with five measures rounded to cents (halves to even)."""
    return dataset.select(*[C.round2(c).alias(c) if c in ROUNDED_COLUMNS else F.col(c)
                            for c in DASHBOARD_RECORD_COLUMNS])


def as_json_records(records: DataFrame) -> DataFrame:
    """Each record serialised as one JSON object in a ``json`` column."""
    return records.select(F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}).alias("json"))


def filter_categories(records: DataFrame, tiers: Iterable[str] | None) -> DataFrame:
    """Records whose tier is selected; ``None`` keeps all, an empty selection keeps none."""
    if tiers is None:
        return records
    tiers = list(tiers)
    if not tiers:
        return records.where(F.lit(False))
    return records.where(F.col("marketing_category").isin(tiers))


def _between(c: str, bounds: tuple[float, float] | None):
    if bounds is None:
        return F.lit(True)
    lo, hi = min(bounds), max(bounds)
    return F.coalesce(F.col(c).between(F.lit(float(lo)), F.lit(float(hi))), F.lit(False))


def filter_ranges(records: DataFrame, ltv: tuple[float, float] | None = None,
                  spread: tuple[float, float] | None = None) -> DataFrame:
    """Records with LTV and spread in inclusive ranges (bounds in either order; NULL fails)."""
    return records.where(_between("ltv_ratio", ltv) & _between("rate_spread", spread))


def filter_engagement(records: DataFrame, flags: Mapping[str, bool | None]) -> DataFrame:
    """Records whose flags equal every wanted value; ``None`` ignores a channel."""
    cond = F.lit(True)
    for name, wanted in flags.items():
        if wanted is not None:
            cond = cond & (F.col(name) == F.lit(bool(wanted)))
    return records.where(cond)


def apply_filter(records: DataFrame, flt: DashboardFilter) -> DataFrame:
    """All three filters of one dashboard filter set."""
    return (records.transform(filter_categories, flt.tiers)
                   .transform(filter_ranges, flt.ltv_range, flt.spread_range)
                   .transform(filter_engagement, flt.flags))
