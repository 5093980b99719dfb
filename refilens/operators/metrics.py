"""Dashboard and notebook metrics.

Every metric is one aggregation pass (partial aggregation in each task, then a
final merge), so it scales with the input and never gathers rows in one place.
Per-label outputs with a fixed label set are produced by counting every label
in the same pass and unpivoting the one result row, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refilens.functions import columns as C
from refilens.functions.rules import (
    DEFAULT_REVENUE_ASSUMPTIONS, DEFAULT_RULES, FLAG_COLUMNS, RevenueAssumption, Rules,
)
from refilens.operators.linking import densify


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def _pct(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.lit(100.0) * part / whole)


def _unpivot(row: DataFrame, key: str, labels: Sequence[str], values: dict[str, Sequence[str]]) -> DataFrame:
    """Turn one wide result row into one row per label (fixed label set)."""
    entries = []
    for i, label in enumerate(labels):
        entries.append(F.struct(F.lit(label).alias(key), *[F.col(cols[i]).alias(name) for name, cols in values.items()]))
    return row.select(F.explode(F.array(*entries)).alias("__r")).select("__r.*")


def executive_kpis(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows, monthly and annual savings, mean spread, mean LTV and the top-tier row count."""
    top = rules.tiers[0][1]
    return df.agg(
        F.count(F.lit(1)).alias("borrower_rows"),
        _sum0("monthly_savings_est").alias("total_monthly_savings"),
        _sum0("annual_savings_est").alias("total_annual_savings"),
        F.avg("rate_spread").alias("avg_rate_spread"),
        F.avg("ltv_ratio").alias("avg_ltv"),
        F.count_if(F.col("marketing_category") == F.lit(top)).alias("immediate_action_rows"),
    )


def segment_kpis(records: DataFrame) -> DataFrame:
    """KPI cards over (filtered) dashboard records; every value is 0 when nothing is selected."""
    return records.agg(
        F.count(F.lit(1)).alias("record_count"),
        _sum0("monthly_savings_est").alias("total_monthly_savings"),
        F.coalesce(F.avg("rate_spread"), F.lit(0.0)).alias("avg_rate_spread"),
        F.coalesce(F.avg("ltv_ratio"), F.lit(0.0)).alias("avg_ltv"),
    )


def category_distribution(df: DataFrame) -> DataFrame:
    """Row count and percent per observed tier, largest first."""
    counts = df.groupBy("marketing_category").agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy(F.lit(0)))  # over one row per tier
    return (counts.withColumn("percent", F.lit(100.0) * F.col("row_count") / total)
            .orderBy(F.col("row_count").desc(), F.col("marketing_category").asc_nulls_last()))


def category_counts(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All tiers in priority order with counts (zeros included) and percent of all rows."""
    labels = rules.tier_labels
    row = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col("marketing_category") == F.lit(t)).alias(f"__n{i}") for i, t in enumerate(labels)],
    )
    row = row.select("__total", *[
        c for i in range(len(labels))
        for c in (F.col(f"__n{i}"), F.lit(i + 1).alias(f"__p{i}"), _pct(F.col(f"__n{i}"), F.col("__total")).alias(f"__pct{i}"))
    ])
    out = _unpivot(row, "marketing_category", labels, {
        "priority": [f"__p{i}" for i in range(len(labels))],
        "row_count": [f"__n{i}" for i in range(len(labels))],
        "percent": [f"__pct{i}" for i in range(len(labels))],
    })
    return out.select("marketing_category", F.col("priority").cast("int"), F.col("row_count").cast("long"),
                      F.col("percent").cast("double"))


def panel_items(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``panel, item, value``: KPIs, tier counts, channel counts and the LTV-spread grid, all from one pass."""
    bands = F.concat_ws(" | ", C.ltv_band("ltv_ratio", bounded=False, rules=rules),
                        C.spread_band("rate_spread", bounded=False, rules=rules))
    cells = [f"{ltv.label} | {spread.label}" for ltv in rules.ltv_bands for spread in rules.spread_bands]
    items = [
        ("kpi", "record_count", F.count(F.lit(1))),
        ("kpi", "total_monthly_savings", _sum0("monthly_savings_est")),
        ("kpi", "avg_rate_spread", F.coalesce(F.avg("rate_spread"), F.lit(0.0))),
        ("kpi", "avg_ltv", F.coalesce(F.avg("ltv_ratio"), F.lit(0.0))),
        *[("tier", t, F.count_if(F.col("marketing_category") == t)) for t in rules.tier_labels],
        *[("channel", f, F.count_if(f)) for f in FLAG_COLUMNS],
        *[("grid", cell, F.count_if(bands == cell)) for cell in cells],
    ]
    row = records.agg(*[value.cast("double").alias(f"v{i}") for i, (_, _, value) in enumerate(items)])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(panel).alias("panel"), F.lit(item).alias("item"), F.col(f"v{i}").alias("value"))
        for i, (panel, item, _) in enumerate(items)])).alias("e")).select("e.*")


def category_summary(df: DataFrame) -> DataFrame:
    """Per observed tier: rows with an id, savings total and mean, mean spread, LTV and engagement (2 dp)."""
    return df.groupBy("marketing_category").agg(
        F.count("borrower_id").alias("borrower_count"),
        C.round2(F.sum("monthly_savings_est")).alias("total_savings"),
        C.round2(F.avg("monthly_savings_est")).alias("avg_savings"),
        C.round2(F.avg("rate_spread")).alias("avg_spread"),
        C.round2(F.avg("ltv_ratio")).alias("avg_ltv"),
        C.round2(F.avg("engagement_score")).alias("avg_engagement"),
    )


def ltv_spread_grid(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Counts over every (LTV band, spread band) pair, all cells present."""
    counts = (df.where(F.col("ltv_bin").isNotNull() & F.col("rate_spread_bin").isNotNull())
                .groupBy("ltv_bin", "rate_spread_bin").agg(F.count(F.lit(1)).alias("row_count")))
    grid = densify(counts, {
        "ltv_bin": [b.label for b in rules.ltv_bands],
        "rate_spread_bin": [b.label for b in rules.spread_bands],
    }, {"row_count": 0})
    return grid.select("ltv_bin", "rate_spread_bin", F.col("row_count").cast("long"))


SPREAD_COLUMN_NAMES = ("spread_0_to_0_5", "spread_0_5_to_1_0", "spread_1_0_to_1_5", "spread_over_1_5")


def ltv_spread_matrix(df: DataFrame, rules: Rules = DEFAULT_RULES,
                      column_names: Sequence[str] = SPREAD_COLUMN_NAMES) -> DataFrame:
    """The band grid pivoted: one row per LTV band, one column per spread band, gaps as 0."""
    spread_labels = [b.label for b in rules.spread_bands]
    pivoted = (df.where(F.col("ltv_bin").isNotNull())
                 .groupBy("ltv_bin").pivot("rate_spread_bin", spread_labels).agg(F.count(F.lit(1))))
    pivoted = pivoted.select("ltv_bin", *[F.col(f"`{lab}`").alias(name)
                                          for lab, name in zip(spread_labels, column_names, strict=True)])
    full = densify(pivoted, {"ltv_bin": [b.label for b in rules.ltv_bands]}, {n: 0 for n in column_names})
    order = F.array_position(F.array(*[F.lit(b.label) for b in rules.ltv_bands]), F.col("ltv_bin"))
    return full.select("ltv_bin", *[F.col(n).cast("long") for n in column_names]).orderBy(order)


def channel_adoption(df: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Percent of rows with each channel active."""
    row = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(f)).alias(f"__y{i}") for i, f in enumerate(flags)])
    row = row.select(*[_pct(F.col(f"__y{i}"), F.col("__n")).alias(f"__a{i}") for i in range(len(flags))])
    return _unpivot(row, "channel", flags, {"adoption_pct": [f"__a{i}" for i in range(len(flags))]})


def channel_counts(df: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Yes and No counts per channel; No = all rows - Yes."""
    row = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(f)).alias(f"__y{i}") for i, f in enumerate(flags)])
    row = row.select(*[c for i in range(len(flags)) for c in (
        F.col(f"__y{i}").alias(f"__y{i}"), (F.col("__n") - F.col(f"__y{i}")).alias(f"__no{i}"))])
    out = _unpivot(row, "channel", flags, {
        "yes_count": [f"__y{i}" for i in range(len(flags))],
        "no_count": [f"__no{i}" for i in range(len(flags))],
    })
    return out.select("channel", F.col("yes_count").cast("long"), F.col("no_count").cast("long"))


def engagement_distribution(df: DataFrame) -> DataFrame:
    """Rows per observed engagement score, ascending."""
    return (df.groupBy("engagement_score").agg(F.count(F.lit(1)).alias("row_count"))
              .orderBy("engagement_score"))


def engagement_segments(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean score with the highly (>= 3) and weakly (<= 1) engaged row counts."""
    return df.agg(
        F.avg("engagement_score").alias("avg_engagement_score"),
        F.count_if(F.col("engagement_score") >= F.lit(rules.high_engagement)).alias("high_engagement_rows"),
        F.count_if(F.col("engagement_score") <= F.lit(rules.low_engagement)).alias("low_engagement_rows"),
    )


def summary_statistics(df: DataFrame) -> DataFrame:
    """The notebook's one-row summary in a single pass."""
    n = F.count(F.lit(1))
    return df.agg(
        n.alias("row_count"),
        _sum0("monthly_savings_est").alias("total_monthly_savings"),
        _sum0("annual_savings_est").alias("total_annual_savings"),
        F.avg("monthly_savings_est").alias("avg_monthly_savings"),
        F.max("monthly_savings_est").alias("max_monthly_savings"),
        F.min("monthly_savings_est").alias("min_monthly_savings"),
        F.avg("current_interest_rate").alias("avg_current_rate"),
        F.avg("market_rate_offer").alias("avg_market_rate"),
        F.avg("rate_spread").alias("avg_rate_spread"),
        F.max("rate_spread").alias("max_rate_spread"),
        F.avg("ltv_ratio").alias("avg_ltv"),
        F.max("ltv_ratio").alias("max_ltv"),
        F.min("ltv_ratio").alias("min_ltv"),
        F.avg("engagement_score").cast("double").alias("avg_engagement_score"),
        _pct(F.count_if(F.col("paperless_billing")), n).alias("paperless_pct"),
        _pct(F.count_if(F.col("email_open_last_30d")), n).alias("email_open_pct"),
        _pct(F.count_if(F.col("mobile_app_login_last_30d")), n).alias("mobile_login_pct"),
        _pct(F.count_if(F.col("sms_opt_in")), n).alias("sms_opt_in_pct"),
    )


def rate_extent(df: DataFrame) -> DataFrame:
    """Lowest and highest value across the current-rate and offer columns."""
    return df.agg(
        F.least(F.min("current_interest_rate"), F.min("market_rate_offer")).alias("min_rate"),
        F.greatest(F.max("current_interest_rate"), F.max("market_rate_offer")).alias("max_rate"),
    )


def channel_crosstab(df: DataFrame, flags: Sequence[str] = ("email_open_last_30d", "mobile_app_login_last_30d")) -> DataFrame:
    """Rows per combination of the given boolean flags."""
    return df.groupBy(*flags).agg(F.count(F.lit(1)).alias("row_count"))


def savings_histogram(df: DataFrame, bins: int = 10, col: str = "monthly_savings_est") -> DataFrame:
    """Counts in ``bins`` equal-width bins between the observed min and max (max in the last bin)."""
    values = df.select(C.nan_to_null(F.col(col)).alias("x")).where(F.col("x").isNotNull())
    # Scalar subqueries: the optimizer merges both into one aggregation pass.
    lo = values.agg(F.min("x")).scalar()
    hi = values.agg(F.max("x")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    bin_expr = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.floor((F.col("x") - lo) / width) + 1, F.lit(bins)))
    counts = values.groupBy(bin_expr.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
    edges = (df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
             .where(lo.isNotNull()))
    return (
        edges.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("bin_start"),
            (lo + F.col("bin") * width).alias("bin_end"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        )
        .orderBy("bin")
    )


def revenue_projection(audience: DataFrame,
                       assumptions: Sequence[RevenueAssumption] = DEFAULT_REVENUE_ASSUMPTIONS) -> DataFrame:
    """Audience size x assumed conversion rate x revenue per conversion, per outreach tier."""
    labels = [a.segment for a in assumptions]
    row = audience.agg(*[F.count_if(F.col("marketing_category") == F.lit(s)).alias(f"__n{i}")
                         for i, s in enumerate(labels)])
    row = row.select(*[c for i, a in enumerate(assumptions) for c in (
        F.col(f"__n{i}").cast("long").alias(f"__n{i}"),
        F.lit(a.conversion_rate).alias(f"__c{i}"),
        F.lit(a.revenue_per_conversion).alias(f"__r{i}"),
    )])
    out = _unpivot(row, "marketing_category", labels, {
        "audience_rows": [f"__n{i}" for i in range(len(labels))],
        "conversion_rate": [f"__c{i}" for i in range(len(labels))],
        "revenue_per_conversion": [f"__r{i}" for i in range(len(labels))],
    })
    conversions = F.col("audience_rows") * F.col("conversion_rate")
    return out.select(
        "marketing_category", "audience_rows", "conversion_rate", "revenue_per_conversion",
        conversions.alias("expected_conversions"),
        (conversions * F.col("revenue_per_conversion")).alias("expected_revenue"),
    )


def rate_comparison_points(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One scatter point per record: current rate against offer, with tier, spread, savings and size."""
    return records.select(
        "borrower_id", "full_name", "current_interest_rate", "market_rate_offer", "marketing_category",
        "rate_spread", "monthly_savings_est", C.size_weight("monthly_savings_est", rules).alias("size_weight"),
    )


def approx_distinct_by(df: DataFrame, group: str, col: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct non-NULL ``col`` values per ``group`` (HyperLogLog++)."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(col, rsd).cast("double").alias("approx_borrowers"),
    )


def approx_quantiles_by(df: DataFrame, group: str, col: str, quantiles: Sequence[float],
                        accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count of non-NULL values and approximate quantiles (each an actual value).

    The rank error is at most n / ``accuracy``; the sketches merge partially per task.
    """
    values = df.select(group, C.nan_to_null(F.col(col)).alias("__v")).where(F.col("__v").isNotNull())
    out = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("__v", list(quantiles), accuracy).alias("__q"),
    )
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    return out.select(group, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def audience_by_state(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per ``state_key``: audience rows, distinct borrowers, top-tier rows and total monthly savings."""
    top = rules.tiers[0][1]
    return rows.groupBy("state_key").agg(
        F.count(F.lit(1)).alias("audience_rows"),
        F.count_distinct("borrower_id").alias("audience_borrowers"),
        F.count_if(F.col("marketing_category") == F.lit(top)).alias("immediate_action_rows"),
        _sum0("monthly_savings_est").alias("total_monthly_savings"),
    )
