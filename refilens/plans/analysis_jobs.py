"""The analysed dataset and the notebook and dashboard metrics computed from it.

The analysed dataset is every eligible linked row (all 25 source columns) with
parsed flags and seven derived columns. Metric jobs take ``(spark, root)`` and
build it lazily; callers computing many metrics should persist it once and use
the operators in ``refilens.operators.metrics`` directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.functions import columns as C
from refilens.functions.rules import (
    CAMPAIGN_NAME, DEFAULT_ROUTES, DEFAULT_RULES, FLAG_COLUMNS, Rules, TierRoute,
)
from refilens.operators import audience as A
from refilens.operators import metrics as M
from refilens.operators import ranking as R
from refilens.operators.linking import link
from refilens.plans.audience_jobs import QUALIFIED_AUDIENCE_SQL, bi_dataset, qualified_audience, qualifying_sources
from refilens.plans.sql_fragments import ANALYSED_CTE, LINKED_WIDE_CTE, flag_sql, round2_sql
from refilens.sources.exports import export_reports, write_csv
from refilens.sources.schemas import WIDE_COLUMNS
from refilens.sources.storage import materialize, work_root
from refilens.sources.tables import Sources

ANALYSED_COLUMNS = (
    *WIDE_COLUMNS, "rate_spread", "full_name", "marketing_category", "annual_savings_est",
    "engagement_score", "ltv_bin", "rate_spread_bin",
)
TOP_COLUMNS = ("full_name", "monthly_savings_est", "rate_spread", "ltv_ratio", "marketing_category",
               "engagement_score")


def analysed_rows(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible wide linked rows with boolean flags and the derived columns, in export order."""
    return (
        link(src, "wide")
        .transform(A.with_spread_and_tier, rules)
        .transform(A.eligible, rules)
        .transform(A.parse_flags, rules)
        .withColumns({
            "full_name": C.full_name(),
            "annual_savings_est": C.savings_over("monthly_savings_est", 12),
            "engagement_score": C.engagement_score(*FLAG_COLUMNS),
            "ltv_bin": C.ltv_band("ltv_ratio", bounded=True, rules=rules),
            "rate_spread_bin": C.spread_band("rate_spread", bounded=True, rules=rules),
        })
        .select(*ANALYSED_COLUMNS)
    )


def analysed_dataset(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The analysed dataset over the tables in ``root``."""
    return analysed_rows(qualifying_sources(spark, root, rules), rules)


ANALYSED_SQL = f"WITH {ANALYSED_CTE} SELECT * FROM analysed_scored"
_ANALYSED_WITH = f"WITH {ANALYSED_CTE},\nanalysed_binned AS (SELECT *, " + """
  CASE WHEN ltv_ratio > 0 AND ltv_ratio <= 60 THEN '0-60%' WHEN ltv_ratio > 60 AND ltv_ratio <= 70 THEN '60-70%'
       WHEN ltv_ratio > 70 AND ltv_ratio <= 80 THEN '70-80%' WHEN ltv_ratio > 80 AND ltv_ratio <= 100 THEN '>80%'
  END AS ltv_bin,
  CASE WHEN rate_spread > 0 AND rate_spread <= 0.5 THEN '0-0.5%' WHEN rate_spread > 0.5 AND rate_spread <= 1.0 THEN '0.5-1.0%'
       WHEN rate_spread > 1.0 AND rate_spread <= 1.5 THEN '1.0-1.5%' WHEN rate_spread > 1.5 AND rate_spread <= 10 THEN '>1.5%'
  END AS rate_spread_bin
FROM analysed_scored)
"""
ANALYSED_DATASET_EXPORT_SQL = _ANALYSED_WITH + "SELECT * FROM analysed_binned"


def analysed_dataset_export(spark: SparkSession, root: str, out_dir: str | None = None,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the analysed dataset and write it with the per-tier summary and the top 20 as CSV."""
    analysed = materialize(analysed_dataset(spark, root, rules), "analysed")
    export_reports(analysed, M.category_summary(analysed), top_opportunities_of(analysed, 20),
                   out_dir or work_root(spark, "reports"))
    return analysed


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures over the analysed dataset."""
    return M.executive_kpis(analysed_dataset(spark, root))


EXECUTIVE_KPIS_SQL = f"""WITH {ANALYSED_CTE}
SELECT CAST(count(*) AS BIGINT) AS borrower_rows,
       coalesce(sum(monthly_savings_est), 0.0) AS total_monthly_savings,
       coalesce(sum(annual_savings_est), 0.0) AS total_annual_savings,
       avg(rate_spread) AS avg_rate_spread, avg(ltv_ratio) AS avg_ltv,
       CAST(count_if(marketing_category = 'Immediate Action') AS BIGINT) AS immediate_action_rows
FROM analysed_scored"""


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per observed tier of the analysed dataset, largest first."""
    return M.category_distribution(analysed_dataset(spark, root))


CATEGORY_DISTRIBUTION_SQL = f"""WITH {ANALYSED_CTE}
SELECT marketing_category, CAST(count(*) AS BIGINT) AS row_count,
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM analysed_scored GROUP BY marketing_category"""


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """All four tiers in priority order with counts and shares, zeros included."""
    return M.category_counts(analysed_dataset(spark, root))


CATEGORY_COUNTS_SQL = f"""WITH {ANALYSED_CTE},
tiers(marketing_category, priority) AS (VALUES ('Immediate Action', 1), ('Hot Lead', 2), ('Watchlist', 3), ('Ineligible', 4)),
total AS (SELECT count(*) AS n FROM analysed_scored)
SELECT t.marketing_category, CAST(t.priority AS INT) AS priority,
       CAST((SELECT count(*) FROM analysed_scored a WHERE a.marketing_category = t.marketing_category) AS BIGINT) AS row_count,
       CASE WHEN (SELECT n FROM total) > 0 THEN 100.0 * (SELECT count(*) FROM analysed_scored a
            WHERE a.marketing_category = t.marketing_category) / (SELECT n FROM total) END AS percent
FROM tiers t"""


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per observed tier: rows, total and mean savings, mean spread, LTV and engagement (2 dp)."""
    return M.category_summary(analysed_dataset(spark, root))


CATEGORY_SUMMARY_SQL = f"""WITH {ANALYSED_CTE}
SELECT marketing_category, CAST(count(borrower_id) AS BIGINT) AS borrower_count,
       {round2_sql('sum(monthly_savings_est)')} AS total_savings,
       {round2_sql('avg(monthly_savings_est)')} AS avg_savings,
       {round2_sql('avg(rate_spread)')} AS avg_spread,
       {round2_sql('avg(ltv_ratio)')} AS avg_ltv,
       {round2_sql('avg(engagement_score)')} AS avg_engagement
FROM analysed_scored GROUP BY marketing_category"""


def ltv_spread_grid(spark: SparkSession, root: str) -> DataFrame:
    """Counts over the 4 x 4 grid of LTV and spread bands, all 16 cells present."""
    return M.ltv_spread_grid(analysed_dataset(spark, root))


LTV_SPREAD_GRID_SQL = _ANALYSED_WITH + """,
lb(ltv_bin) AS (VALUES ('0-60%'), ('60-70%'), ('70-80%'), ('>80%')),
sb(rate_spread_bin) AS (VALUES ('0-0.5%'), ('0.5-1.0%'), ('1.0-1.5%'), ('>1.5%')),
c AS (SELECT ltv_bin, rate_spread_bin, count(*) AS n FROM analysed_binned GROUP BY ALL)
SELECT lb.ltv_bin, sb.rate_spread_bin, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM lb, sb LEFT JOIN c ON c.ltv_bin = lb.ltv_bin AND c.rate_spread_bin = sb.rate_spread_bin"""


def ltv_spread_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The band grid pivoted: LTV bands as rows, spread bands as columns, gaps as 0."""
    return M.ltv_spread_matrix(analysed_dataset(spark, root))


LTV_SPREAD_MATRIX_SQL = _ANALYSED_WITH + """,
lb(ltv_bin, o) AS (VALUES ('0-60%', 1), ('60-70%', 2), ('70-80%', 3), ('>80%', 4))
SELECT lb.ltv_bin,
  CAST(coalesce(count_if(a.rate_spread_bin = '0-0.5%'), 0) AS BIGINT) AS spread_0_to_0_5,
  CAST(coalesce(count_if(a.rate_spread_bin = '0.5-1.0%'), 0) AS BIGINT) AS spread_0_5_to_1_0,
  CAST(coalesce(count_if(a.rate_spread_bin = '1.0-1.5%'), 0) AS BIGINT) AS spread_1_0_to_1_5,
  CAST(coalesce(count_if(a.rate_spread_bin = '>1.5%'), 0) AS BIGINT) AS spread_over_1_5
FROM lb LEFT JOIN analysed_binned a ON a.ltv_bin = lb.ltv_bin
GROUP BY lb.ltv_bin, lb.o ORDER BY lb.o"""


def channel_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Percent of analysed rows with each engagement channel active."""
    return M.channel_adoption(analysed_dataset(spark, root))


CHANNEL_ADOPTION_SQL = f"""WITH {ANALYSED_CTE},
s AS (SELECT count(*) AS n, count_if(paperless_billing) AS a, count_if(email_open_last_30d) AS b,
             count_if(mobile_app_login_last_30d) AS c, count_if(sms_opt_in) AS d FROM analysed_scored)
SELECT 'paperless_billing' AS channel, CASE WHEN n > 0 THEN 100.0 * a / n END AS adoption_pct FROM s
UNION ALL SELECT 'email_open_last_30d', CASE WHEN n > 0 THEN 100.0 * b / n END FROM s
UNION ALL SELECT 'mobile_app_login_last_30d', CASE WHEN n > 0 THEN 100.0 * c / n END FROM s
UNION ALL SELECT 'sms_opt_in', CASE WHEN n > 0 THEN 100.0 * d / n END FROM s"""


def engagement_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Analysed rows per engagement score, ascending."""
    return M.engagement_distribution(analysed_dataset(spark, root))


ENGAGEMENT_DISTRIBUTION_SQL = f"""WITH {ANALYSED_CTE}
SELECT engagement_score, CAST(count(*) AS BIGINT) AS row_count FROM analysed_scored
GROUP BY engagement_score ORDER BY engagement_score"""


def engagement_segments(spark: SparkSession, root: str) -> DataFrame:
    """Mean engagement score with the highly and weakly engaged row counts."""
    return M.engagement_segments(analysed_dataset(spark, root))


ENGAGEMENT_SEGMENTS_SQL = f"""WITH {ANALYSED_CTE}
SELECT avg(engagement_score) AS avg_engagement_score,
       CAST(count_if(engagement_score >= 3) AS BIGINT) AS high_engagement_rows,
       CAST(count_if(engagement_score <= 1) AS BIGINT) AS low_engagement_rows
FROM analysed_scored"""


def summary_statistics(spark: SparkSession, root: str) -> DataFrame:
    """The notebook's one-row summary of the analysed dataset."""
    return M.summary_statistics(analysed_dataset(spark, root))


SUMMARY_STATISTICS_SQL = f"""WITH {ANALYSED_CTE}
SELECT CAST(count(*) AS BIGINT) AS row_count,
  coalesce(sum(monthly_savings_est), 0.0) AS total_monthly_savings,
  coalesce(sum(annual_savings_est), 0.0) AS total_annual_savings,
  avg(monthly_savings_est) AS avg_monthly_savings, max(monthly_savings_est) AS max_monthly_savings,
  min(monthly_savings_est) AS min_monthly_savings, avg(current_interest_rate) AS avg_current_rate,
  avg(market_rate_offer) AS avg_market_rate, avg(rate_spread) AS avg_rate_spread,
  max(rate_spread) AS max_rate_spread, avg(ltv_ratio) AS avg_ltv, max(ltv_ratio) AS max_ltv,
  min(ltv_ratio) AS min_ltv, avg(engagement_score) AS avg_engagement_score,
  CASE WHEN count(*) > 0 THEN 100.0 * count_if(paperless_billing) / count(*) END AS paperless_pct,
  CASE WHEN count(*) > 0 THEN 100.0 * count_if(email_open_last_30d) / count(*) END AS email_open_pct,
  CASE WHEN count(*) > 0 THEN 100.0 * count_if(mobile_app_login_last_30d) / count(*) END AS mobile_login_pct,
  CASE WHEN count(*) > 0 THEN 100.0 * count_if(sms_opt_in) / count(*) END AS sms_opt_in_pct
FROM analysed_scored"""


def rate_extent(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest rate across both rate columns of the analysed dataset."""
    return M.rate_extent(analysed_dataset(spark, root))


RATE_EXTENT_SQL = f"""WITH {ANALYSED_CTE}
SELECT least(min(current_interest_rate), min(market_rate_offer)) AS min_rate,
       greatest(max(current_interest_rate), max(market_rate_offer)) AS max_rate FROM analysed_scored"""


def savings_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Analysed rows in ten equal-width monthly-savings bins."""
    return M.savings_histogram(analysed_dataset(spark, root), bins)


SAVINGS_HISTOGRAM_SQL = f"""WITH {ANALYSED_CTE},
v AS (SELECT monthly_savings_est AS x FROM analysed_scored WHERE monthly_savings_est IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10.0 AS w FROM v),
b AS (SELECT CAST(CASE WHEN s.hi = s.lo THEN 1 ELSE least(floor((v.x - s.lo) / s.w) + 1, 10) END AS INT) AS bin
      FROM v, s),
bins AS (SELECT CAST(range AS INT) AS bin FROM range(1, 11))
SELECT bins.bin, s.lo + (bins.bin - 1) * s.w AS bin_start, s.lo + bins.bin * s.w AS bin_end,
       CAST((SELECT count(*) FROM b WHERE b.bin = bins.bin) AS BIGINT) AS row_count
FROM bins, s WHERE s.lo IS NOT NULL ORDER BY bins.bin"""


def savings_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every analysed row numbered by savings (largest first), then borrower and loan id."""
    df = analysed_dataset(spark, root).select("borrower_id", "loan_id", "monthly_savings_est")
    order = [*R.savings_order(), F.col("loan_id").asc_nulls_last()]
    return R.number_rows(df, order).select("position", "borrower_id", "loan_id", "monthly_savings_est")


SAVINGS_RANKING_SQL = f"""WITH {ANALYSED_CTE}
SELECT CAST(row_number() OVER (ORDER BY monthly_savings_est DESC NULLS LAST, borrower_id ASC NULLS LAST,
                                loan_id ASC NULLS LAST) AS BIGINT) AS position,
       borrower_id, loan_id, monthly_savings_est
FROM analysed_scored"""

def top_order() -> list:
    """Savings descending, then borrower, loan, engagement (descending), name, spread and LTV."""
    return [
        F.col("monthly_savings_est").desc_nulls_last(),
        F.col("borrower_id").asc_nulls_last(),
        F.col("loan_id").asc_nulls_last(),
        F.col("engagement_score").desc_nulls_last(),
        F.col("full_name").asc_nulls_last(),
        F.col("rate_spread").asc_nulls_last(),
        F.col("ltv_ratio").asc_nulls_last(),
    ]


def top_opportunities_of(analysed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` analysed rows with the largest savings, numbered, in the exported columns."""
    return R.top_k(analysed, k, top_order()).select("position", *TOP_COLUMNS)


def top_opportunities(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k analysed rows with the largest monthly savings, numbered 1..k."""
    return top_opportunities_of(analysed_dataset(spark, root), k)


TOP_OPPORTUNITIES_SQL = f"""WITH {ANALYSED_CTE}
SELECT CAST(row_number() OVER (ORDER BY monthly_savings_est DESC NULLS LAST, borrower_id ASC NULLS LAST,
         loan_id ASC NULLS LAST, engagement_score DESC NULLS LAST, full_name ASC NULLS LAST,
         rate_spread ASC NULLS LAST, ltv_ratio ASC NULLS LAST) AS BIGINT) AS position,
       full_name, monthly_savings_est, rate_spread, ltv_ratio, marketing_category, engagement_score
FROM analysed_scored
ORDER BY position LIMIT 20"""


def channel_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Linked rows per combination of the e-mail-open and app-login flags."""
    return M.channel_crosstab(bi_dataset(spark, root))


CHANNEL_CROSSTAB_SQL = f"""WITH {LINKED_WIDE_CTE}
SELECT {flag_sql('email_open_last_30d')} AS email_open_last_30d,
       {flag_sql('mobile_app_login_last_30d')} AS mobile_app_login_last_30d, CAST(count(*) AS BIGINT) AS row_count
FROM linked GROUP BY ALL"""


def revenue_projection(spark: SparkSession, root: str) -> DataFrame:
    """Expected conversions and revenue per outreach tier of the audience."""
    return M.revenue_projection(qualified_audience(spark, root))


REVENUE_PROJECTION_SQL = f"""WITH a AS ({QUALIFIED_AUDIENCE_SQL}),
t(marketing_category, conversion_rate, revenue_per_conversion, o) AS
  (VALUES ('Immediate Action', 0.70, 45000.0, 1), ('Hot Lead', 0.45, 25000.0, 2), ('Watchlist', 0.25, 10000.0, 3)),
c AS (SELECT t.marketing_category, CAST(count(a.borrower_id) AS BIGINT) AS audience_rows,
             CAST(t.conversion_rate AS DOUBLE) AS conversion_rate,
             CAST(t.revenue_per_conversion AS DOUBLE) AS revenue_per_conversion
      FROM t LEFT JOIN a ON a.marketing_category = t.marketing_category
      GROUP BY t.marketing_category, t.conversion_rate, t.revenue_per_conversion, t.o)
SELECT marketing_category, audience_rows, conversion_rate, revenue_per_conversion,
       audience_rows * conversion_rate AS expected_conversions,
       audience_rows * conversion_rate * revenue_per_conversion AS expected_revenue FROM c"""


def call_list(spark: SparkSession, root: str) -> DataFrame:
    """Dialer order for the audience: tier priority, then widest spread first."""
    return R.call_list(qualified_audience(spark, root))


CALL_LIST_SQL = f"""WITH a AS ({QUALIFIED_AUDIENCE_SQL}),
p AS (SELECT *, CAST(CASE marketing_category WHEN 'Immediate Action' THEN 1 WHEN 'Hot Lead' THEN 2
                   WHEN 'Watchlist' THEN 3 END AS INT) AS dial_priority FROM a)
SELECT CAST(row_number() OVER (ORDER BY dial_priority, rate_spread DESC NULLS LAST, borrower_id ASC NULLS LAST,
            monthly_savings_est DESC NULLS LAST, name ASC NULLS LAST) AS BIGINT) AS position,
       borrower_id, name, marketing_category, dial_priority, rate_spread, monthly_savings_est
FROM p WHERE dial_priority IS NOT NULL"""


def campaign_rows(audience: DataFrame, routes: Sequence[TierRoute] = DEFAULT_ROUTES,
                  campaign: str = CAMPAIGN_NAME) -> DataFrame:
    """Audience rows in routed tiers, renamed for the outreach platform, with queue, template and priority."""
    spark = audience.sparkSession
    # One row per routed tier: a literal table of proven size.
    route_df = F.broadcast(spark.createDataFrame(
        [(r.segment, r.queue, r.email_template, r.dial_priority) for r in routes],
        "segment string, queue string, email_template string, dial_priority int"))
    return (
        audience.select(
            F.col("borrower_id").alias("external_id"), "name",
            F.col("monthly_savings_est").alias("monthly_savings"),
            F.col("marketing_category").alias("segment"),
        )
        .join(route_df, "segment", "inner")
        .select("external_id", "name", "monthly_savings", "segment", F.lit(campaign).alias("campaign"),
                "queue", "email_template", "dial_priority")
    )


def campaign_extract(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The outreach platform import, written as CSV with one folder per segment."""
    rows = materialize(campaign_rows(qualified_audience(spark, root)), "campaign")
    write_csv(rows, out_dir or work_root(spark, "campaign-extract"), partition_by=("segment",))
    return rows


CAMPAIGN_EXTRACT_SQL = f"""WITH a AS ({QUALIFIED_AUDIENCE_SQL}),
r(segment, queue, email_template, dial_priority) AS
  (VALUES ('Immediate Action', 'priority', 'A', 1), ('Hot Lead', 'standard', 'B', 2), ('Watchlist', 'nurture', 'C', 3))
SELECT a.borrower_id AS external_id, a.name, a.monthly_savings_est AS monthly_savings, a.marketing_category AS segment,
       'Refinance_2026' AS campaign, r.queue, r.email_template, CAST(r.dial_priority AS INT) AS dial_priority
FROM a JOIN r ON a.marketing_category = r.segment"""


def approx_distinct_borrowers_by_tier(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per tier of every labelled linked row: exact rows and a HyperLogLog++ estimate of distinct borrowers.

    The sketch merges partially in every task, so its memory does not grow with
    the input; ``rsd`` is the target relative standard deviation.
    """
    from refilens.plans.audience_jobs import eligibility_explanation

    return M.approx_distinct_by(eligibility_explanation(spark, root), "marketing_category", "borrower_id", rsd)


def approx_savings_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of monthly savings per audience tier."""
    return M.approx_quantiles_by(qualified_audience(spark, root), "marketing_category", "monthly_savings_est",
                                 (0.25, 0.50, 0.75, 0.90), accuracy)


def audience_geography(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Audience rows, distinct borrowers, top-tier rows and monthly savings per state, for regional planning.

    The state is trimmed and upper-cased (the source spells it in several ways);
    a missing state is grouped as NULL.
    """
    src = qualifying_sources(spark, root, rules)
    rows = (link(src, "wide").transform(A.with_spread_and_tier, rules).transform(A.eligible, rules)
            .withColumn("state_key", F.upper(C.strip_blank(F.col("state")))))
    return M.audience_by_state(rows, rules)


AUDIENCE_GEOGRAPHY_SQL = f"""WITH {ANALYSED_CTE}
SELECT upper(regexp_replace(state, '^\\s+|\\s+$', '', 'g')) AS state_key, CAST(count(*) AS BIGINT) AS audience_rows,
       CAST(count(DISTINCT borrower_id) AS BIGINT) AS audience_borrowers,
       CAST(count_if(marketing_category = 'Immediate Action') AS BIGINT) AS immediate_action_rows,
       coalesce(sum(monthly_savings_est), 0.0) AS total_monthly_savings
FROM analysed_scored GROUP BY 1"""


def audience_by_vintage(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Audience rows, mean spread and monthly savings per loan type and origination year.

    Adjustable-rate loans and older vintages are where refinance offers land
    first; the loan type is trimmed and lower-cased ('Fixed', 'fixed', 'FIXED '
    are one type), a missing type stays NULL.
    """
    src = qualifying_sources(spark, root, rules)
    rows = (link(src, "wide").transform(A.with_spread_and_tier, rules).transform(A.eligible, rules)
            .withColumn("loan_type_key", F.lower(C.strip_blank(F.col("loan_type")))))
    return rows.groupBy("loan_type_key", "origination_year").agg(
        F.count(F.lit(1)).alias("audience_rows"),
        F.avg("rate_spread").alias("avg_rate_spread"),
        F.coalesce(F.sum("monthly_savings_est"), F.lit(0.0)).alias("total_monthly_savings"),
    )


AUDIENCE_BY_VINTAGE_SQL = f"""WITH {ANALYSED_CTE}
SELECT lower(regexp_replace(loan_type, '^\\s+|\\s+$', '', 'g')) AS loan_type_key, origination_year,
       CAST(count(*) AS BIGINT) AS audience_rows, avg(rate_spread) AS avg_rate_spread,
       coalesce(sum(monthly_savings_est), 0.0) AS total_monthly_savings
FROM analysed_scored GROUP BY 1, 2"""
