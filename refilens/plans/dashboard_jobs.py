"""Dashboard jobs: the dataset behind the web page, its records, filters and panels.

``dashboard_dataset`` publishes the current audience as a run and then loads the
dashboard exactly as the page does: the latest run, conformed and enriched from
the strict-linked sources. Filters and panels take the rounded records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.functions import columns as C
from refilens.functions.rules import DEFAULT_RULES, HOT_LEAD, DashboardFilter, Rules
from refilens.operators import dashboard as D
from refilens.operators import metrics as M
from refilens.operators import ranking as R
from refilens.operators.joins import find_hot_keys, skew_join
from refilens.operators.linking import link, strict_columns
from refilens.plans.audience_jobs import QUALIFIED_AUDIENCE_SQL, qualified_audience
from refilens.plans.sql_fragments import LINKED_STRICT_CTE, flag_sql, round2_sql
from refilens.sources import runs as RN
from refilens.sources.exports import write_json
from refilens.sources.storage import materialize, work_root
from refilens.sources.tables import read_sources


def run_dataset(spark: SparkSession, runs_root: str, sources_root: str, *, run_id: str | None = None,
                skip_empty: bool = False, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A published audience run (the latest, unless one is named), conformed, enriched from the sources and cleaned.

    Fails when no such run was published.
    """
    if run_id is None:
        audience = RN.read_latest(spark, runs_root, skip_empty=skip_empty)
    else:
        run = RN.find_run(spark, runs_root, run_id)
        if run is None:
            raise FileNotFoundError(f"no published audience run {run_id!r}")
        audience = RN.read_run(spark, run.path)
    src = read_sources(spark, sources_root)
    strict = link(src, "strict").transform(strict_columns)
    # Audience rows come from loan rows: the loan table's crowded borrowers are the audience's.
    hot = find_hot_keys(src.loans, ["borrower_id"])
    return D.dashboard_dataset(audience, strict, rules, hot=hot)


def load_dashboard_dataset(spark: SparkSession, runs_root: str, sources_root: str, **options) -> DataFrame:
    """``run_dataset`` with the largest savings first."""
    return D.largest_savings_first(run_dataset(spark, runs_root, sources_root, **options))


def dashboard_dataset(spark: SparkSession, root: str, runs_root: str | None = None) -> DataFrame:
    """Publish the audience as a run, then load the dashboard dataset from the latest run."""
    return load_dashboard_dataset(spark, _with_current_run(spark, root, runs_root), root)


def _with_current_run(spark: SparkSession, root: str, runs_root: str | None = None) -> str:
    runs_root = runs_root or work_root(spark, "runs")
    RN.write_run(qualified_audience(spark, root), runs_root)
    return runs_root


_FLAGS_FROM_MATCH = ", ".join(f"{flag_sql('s.' + f)} AS {f}" for f in (
    "paperless_billing", "email_open_last_30d", "mobile_app_login_last_30d", "sms_opt_in"))
DASHBOARD_DATASET_SQL = f"""
WITH a AS ({QUALIFIED_AUDIENCE_SQL}),
{LINKED_STRICT_CTE}
SELECT a.borrower_id, a.name AS full_name,
       CASE WHEN a.name IS NULL THEN NULL WHEN strpos(a.name, ' ') = 0 THEN a.name
            ELSE substr(a.name, 1, strpos(a.name, ' ') - 1) END AS first_name,
       CASE WHEN a.name IS NULL THEN NULL WHEN strpos(a.name, ' ') = 0 THEN ''
            ELSE substr(a.name, strpos(a.name, ' ') + 1) END AS last_name,
       s.city, s.state, s.credit_score, s.current_interest_rate, s.market_rate_offer, a.monthly_savings_est,
       s.ltv_ratio, a.rate_spread, a.marketing_category, {_FLAGS_FROM_MATCH}
FROM a LEFT JOIN strict_linked s ON a.borrower_id = s.borrower_id
WHERE s.current_interest_rate IS NOT NULL AND s.market_rate_offer IS NOT NULL
  AND a.monthly_savings_est IS NOT NULL AND s.ltv_ratio IS NOT NULL AND a.rate_spread IS NOT NULL
ORDER BY a.monthly_savings_est DESC, a.borrower_id
"""


def dashboard_records_of(spark: SparkSession, root: str) -> DataFrame:
    """The rounded dashboard records of the current audience, in no particular order."""
    return D.dashboard_records(run_dataset(spark, _with_current_run(spark, root), root))


def run_dashboard(spark: SparkSession, runs_root: str, sources_root: str, run_id: str,
                  flt: DashboardFilter = DashboardFilter(), top: int = 10) -> dict[str, DataFrame]:
    """Panels, rate comparison points and top savings of a published run under one filter set.

    Only reads: nothing is published or stored.
    """
    records = D.dashboard_records(run_dataset(spark, runs_root, sources_root, run_id=run_id))
    kept = D.apply_filter(records, flt)
    order = [F.col("monthly_savings_est").desc_nulls_last(), F.col("borrower_id").asc_nulls_last()]
    return {"panels": M.panel_items(kept), "rate_points": M.rate_comparison_points(kept),
            "top": kept.orderBy(*order).limit(top)}


def completed_run(run: DataFrame, sources_root: str) -> DataFrame:
    """A run that brings some display columns, with its gaps filled from the sources and its own values kept.

    The run is read twice: only the records of its borrowers are linked.
    """
    src = read_sources(run.sparkSession, sources_root)
    listed = skew_join(src.borrowers, run.select("borrower_id").distinct(), ["borrower_id"], "left_semi")
    strict = link(replace(src, borrowers=listed), "strict", detect_on=src).transform(strict_columns)
    return D.complete_run(run, strict, hot=find_hot_keys(src.loans, ["borrower_id"]))


def dashboard_records_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The dashboard records (15 columns, cents), also written as one JSON object per line."""
    records = materialize(dashboard_records_of(spark, root), "records").orderBy(
        F.col("monthly_savings_est").desc_nulls_last(), F.col("borrower_id").asc_nulls_last())
    write_json(records, out_dir or work_root(spark, "dashboard-records"))
    return records


_ROUNDED = ("current_interest_rate", "market_rate_offer", "monthly_savings_est", "ltv_ratio", "rate_spread")
_RECORD_COLUMNS = ("borrower_id", "full_name", "city", "state", "credit_score", "current_interest_rate",
                   "market_rate_offer", "monthly_savings_est", "ltv_ratio", "rate_spread", "marketing_category",
                   "paperless_billing", "email_open_last_30d", "mobile_app_login_last_30d", "sms_opt_in")
DASHBOARD_RECORDS_JSON_SQL = (
    "WITH ds AS (" + DASHBOARD_DATASET_SQL + ")\nSELECT "
    + ", ".join(f"{round2_sql(c)} AS {c}" if c in _ROUNDED else c for c in _RECORD_COLUMNS)
    + " FROM ds ORDER BY monthly_savings_est DESC, borrower_id"
)
_RECORDS_CTE = "WITH r AS (" + DASHBOARD_RECORDS_JSON_SQL + ")\n"


def tier_filter(spark: SparkSession, root: str, tiers: Sequence[str] = (HOT_LEAD,)) -> DataFrame:
    """Dashboard records whose tier is selected (an empty selection keeps nothing)."""
    return D.filter_categories(dashboard_records_of(spark, root), tiers)


TIER_FILTER_SQL = _RECORDS_CTE + "SELECT * FROM r WHERE marketing_category IN ('Hot Lead')"


def range_filter(spark: SparkSession, root: str, ltv: tuple[float, float] = (80.0, 60.0),
                 spread: tuple[float, float] = (1.0, 1.5)) -> DataFrame:
    """Dashboard records with LTV and spread inside inclusive ranges; reversed bounds are swapped."""
    return D.filter_ranges(dashboard_records_of(spark, root), ltv, spread)


RANGE_FILTER_SQL = _RECORDS_CTE + "SELECT * FROM r WHERE ltv_ratio BETWEEN 60 AND 80 AND rate_spread BETWEEN 1.0 AND 1.5"


def engagement_filter(spark: SparkSession, root: str, flags: Mapping[str, bool | None] | None = None) -> DataFrame:
    """Dashboard records matching every required channel value; open channels are ignored."""
    flags = flags if flags is not None else {"email_open_last_30d": True, "sms_opt_in": False,
                                            "paperless_billing": None, "mobile_app_login_last_30d": None}
    return D.filter_engagement(dashboard_records_of(spark, root), flags)


ENGAGEMENT_FILTER_SQL = _RECORDS_CTE + "SELECT * FROM r WHERE email_open_last_30d AND NOT sms_opt_in"


def rate_comparison_points(spark: SparkSession, root: str) -> DataFrame:
    """One chart point per dashboard record with a marker size from savings."""
    return M.rate_comparison_points(dashboard_records_of(spark, root))


RATE_COMPARISON_POINTS_SQL = _RECORDS_CTE + """SELECT borrower_id, full_name, current_interest_rate, market_rate_offer,
  marketing_category, rate_spread, monthly_savings_est,
  CASE WHEN monthly_savings_est IS NULL THEN NULL ELSE greatest(4.0, least(20.0, monthly_savings_est / 30.0)) END
    AS size_weight FROM r"""


def segment_kpis(spark: SparkSession, root: str) -> DataFrame:
    """KPI cards over the dashboard records; all zero when nothing is selected."""
    return M.segment_kpis(dashboard_records_of(spark, root))


SEGMENT_KPIS_SQL = _RECORDS_CTE + """SELECT CAST(count(*) AS BIGINT) AS record_count,
  coalesce(sum(monthly_savings_est), 0.0) AS total_monthly_savings,
  coalesce(avg(rate_spread), 0.0) AS avg_rate_spread, coalesce(avg(ltv_ratio), 0.0) AS avg_ltv FROM r"""


def channel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Yes and No counts for each engagement channel over the dashboard records."""
    return M.channel_counts(dashboard_records_of(spark, root))


CHANNEL_COUNTS_SQL = _RECORDS_CTE + " UNION ALL ".join(
    f"SELECT '{f}' AS channel, CAST(count_if({f}) AS BIGINT) AS yes_count, "
    f"CAST(count(*) - count_if({f}) AS BIGINT) AS no_count FROM r"
    for f in ("paperless_billing", "email_open_last_30d", "mobile_app_login_last_30d", "sms_opt_in"))


def dashboard_tables(records: DataFrame, flt: DashboardFilter = DashboardFilter(), rules: Rules = DEFAULT_RULES,
                     top: int = 10) -> dict[str, DataFrame]:
    """Every panel of the page for one filter set: KPIs, tier counts, points, top list, grid, channels."""
    chosen = materialize(D.apply_filter(records, flt), "chosen-records")
    banded = chosen.withColumns({
        "ltv_bin": C.ltv_band("ltv_ratio", bounded=False, rules=rules),
        "rate_spread_bin": C.spread_band("rate_spread", bounded=False, rules=rules),
    })
    top_order = [F.col("monthly_savings_est").desc_nulls_last(), F.col("borrower_id").asc_nulls_last(),
                 F.col("full_name").asc_nulls_last()]
    return {
        "kpis": M.segment_kpis(chosen),
        "category_counts": M.category_counts(chosen, rules),
        "rate_points": M.rate_comparison_points(chosen, rules),
        "top": R.top_k(chosen, top, top_order).select("position", "full_name", "rate_spread", "marketing_category",
                                                        "monthly_savings_est"),
        "ltv_spread_grid": M.ltv_spread_grid(banded, rules),
        "channel_counts": M.channel_counts(chosen),
    }


def dashboard_panels(spark: SparkSession, root: str, flt: DashboardFilter = DashboardFilter()) -> DataFrame:
    """All panels for one filter set as long rows ``(panel, item, metric, value)``."""
    tables = dashboard_tables(dashboard_records_of(spark, root), flt)

    def longform(panel: str, df: DataFrame, item: str | None, metrics: Sequence[str]) -> DataFrame:
        item_col = F.col(item).cast("string") if item else F.lit(None).cast("string")
        entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        return df.select(F.lit(panel).alias("panel"), item_col.alias("item"),
                         F.explode(F.array(*entries)).alias("e")).select("panel", "item", "e.metric", "e.value")

    parts = [
        longform("kpis", tables["kpis"], None, ["record_count", "total_monthly_savings", "avg_rate_spread", "avg_ltv"]),
        longform("category_counts", tables["category_counts"], "marketing_category", ["row_count", "percent"]),
        longform("top", tables["top"].withColumn("item", F.concat_ws(":", "position", "full_name")), "item",
                 ["monthly_savings_est", "rate_spread"]),
        longform("ltv_spread_grid", tables["ltv_spread_grid"].withColumn(
            "item", F.concat_ws(" x ", "ltv_bin", "rate_spread_bin")), "item", ["row_count"]),
        longform("channel_counts", tables["channel_counts"], "channel", ["yes_count", "no_count"]),
        longform("rate_points", tables["rate_points"].withColumn("item", F.col("borrower_id").cast("string")), "item",
                 ["current_interest_rate", "market_rate_offer", "size_weight"]),
    ]
    return reduce(DataFrame.unionByName, parts)
