"""Source-side jobs: landed CSV discovery and reads, counts, gates, profiling and run selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from refilens.functions.rules import DEFAULT_RULES, Rules
from refilens.operators import quality as Q
from refilens.operators.linking import link
from refilens.plans.audience_jobs import LINKED_WIDE_SQL, UNIFIED_VIEW_NAME
from refilens.sources import catalog as CT
from refilens.sources import landed as LD
from refilens.sources import runs as RN
from refilens.sources.exports import write_csv
from refilens.sources.landing import run_sql
from refilens.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from refilens.sources.storage import materialize, work_root
from refilens.sources.tables import read_sources, read_table, table_path


def source_read_declared(spark: SparkSession, root: str, table: str = "loan_information",
                         out_dir: str | None = None) -> DataFrame:
    """Landed CSV lines of one table read with its declared schema; malformed lines are quarantined.

    The lines of all source tables are parsed once and stored under ``<out>/lines``,
    accepted and malformed ones apart. The accepted rows of ``table`` are returned.
    """
    lines = LD.store_lines(read_table(spark, root, "landed_csv_lines"), out_dir or work_root(spark, "declared-read"))
    return LD.typed_rows(lines, table)


def source_read_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Column names and inferred types of each landed table."""
    return LD.infer_schema(read_table(spark, root, "landed_csv_lines"))


def table_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Landed datasets with location, file count, column count and record count."""
    return LD.table_discovery(read_table(spark, root, "landed_csv_lines"))


def ad_hoc_sql(spark: SparkSession, root: str, query: str | None = None, out: str | None = None) -> DataFrame:
    """Run a SQL statement over the four source tables and the unified view; store the result as CSV.

    The default statement counts linked rows per marketing tier of the unified view.
    """
    from refilens.plans.audience_jobs import unified_view

    for name, df in read_sources(spark, root).by_name().items():
        df.createOrReplaceTempView(name)
    unified_view(spark, root)
    query = query or DEFAULT_AD_HOC_SQL
    result = materialize(run_sql(spark, query), "sql-rows")
    write_csv(result, out or work_root(spark, "sql-result"))
    return result


DEFAULT_AD_HOC_SQL = """
SELECT CASE WHEN current_interest_rate - market_rate_offer > 1.25 THEN 'Immediate Action'
            WHEN current_interest_rate - market_rate_offer > 0.75 THEN 'Hot Lead'
            WHEN current_interest_rate - market_rate_offer > 0.50 THEN 'Watchlist'
            ELSE 'Ineligible' END AS marketing_category,
       count(*) AS row_count
FROM unified_refi_dataset
GROUP BY 1
"""
AD_HOC_SQL_SQL = f"""
WITH u AS ({LINKED_WIDE_SQL})
SELECT CASE WHEN current_interest_rate - market_rate_offer > 1.25 THEN 'Immediate Action'
            WHEN current_interest_rate - market_rate_offer > 0.75 THEN 'Hot Lead'
            WHEN current_interest_rate - market_rate_offer > 0.50 THEN 'Watchlist'
            ELSE 'Ineligible' END AS marketing_category,
       CAST(count(*) AS BIGINT) AS row_count
FROM u GROUP BY 1
"""


# The view as text that a later session can run; NaN is read as NULL, as everywhere.
UNIFIED_VIEW_DEFINITION = """
SELECT b.borrower_id, b.first_name, b.last_name, nanvl(l.current_interest_rate, NULL) AS current_interest_rate,
       nanvl(m.market_rate_offer, NULL) AS market_rate_offer, nanvl(m.ltv_ratio, NULL) AS ltv_ratio,
       nanvl(m.monthly_savings_est, NULL) AS monthly_savings_est,
       e.paperless_billing, e.email_open_last_30d, e.mobile_app_login_last_30d, e.sms_opt_in
FROM borrower_information b
JOIN market_equity m ON m.property_id = b.property_id
JOIN borrower_engagement e ON e.borrower_id = b.borrower_id
JOIN loan_information l ON l.borrower_id = b.borrower_id
"""


def lasting_catalog(spark: SparkSession, root: str, catalog_root: str | None = None) -> DataFrame:
    """Register the source tables and the linked view in a catalog that later sessions open; returns what is in it."""
    catalog_root = catalog_root or work_root(spark, "catalog")
    tables = {t: CT.StoredTable(table_path(root, t), schema) for t, schema in SOURCE_SCHEMAS.items()}
    CT.define(spark, catalog_root, tables, {UNIFIED_VIEW_NAME: UNIFIED_VIEW_DEFINITION})
    return CT.describe(spark, catalog_root)


LASTING_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS object_name, 'table' AS object_type, {len(schema)} AS column_count, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t, schema in SOURCE_SCHEMAS.items()) + f"""
UNION ALL SELECT '{UNIFIED_VIEW_NAME}', 'view', 11, CAST(count(*) AS BIGINT) FROM ({LINKED_WIDE_SQL})"""


def latest_run(spark: SparkSession, root: str, skip_empty: bool = False) -> DataFrame:
    """The audience output the dashboard should read, from a listing of earlier runs."""
    return RN.latest_run(read_table(spark, root, "audience_runs"), skip_empty=skip_empty)


LATEST_RUN_SQL = """
SELECT run_id, path, is_fallback, modified, row_count FROM audience_runs
WHERE path LIKE '%.csv'
ORDER BY is_fallback ASC, modified DESC, run_id ASC, path ASC LIMIT 1
"""


def source_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the four source tables, in one job."""
    return Q.source_row_counts(read_sources(spark, root, raw=True).by_name())


SOURCE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in SOURCE_TABLES)


def non_empty_gate(spark: SparkSession, root: str) -> DataFrame:
    """The source counts, or one error naming every empty source table."""
    return Q.require_non_empty(read_sources(spark, root, raw=True).by_name())


NON_EMPTY_GATE_SQL = SOURCE_ROW_COUNTS_SQL


def eligibility_funnel(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Borrower rows, linked rows, eligible rows and the eligibility rate."""
    src = read_sources(spark, root)
    return Q.eligibility_funnel(src.borrowers, link(src, "wide"), rules)


ELIGIBILITY_FUNNEL_SQL = f"""
WITH linked AS ({LINKED_WIDE_SQL}),
c AS (SELECT (SELECT count(*) FROM borrower_information) AS b, count(*) AS l,
             count_if(ltv_ratio <= 80 AND current_interest_rate - market_rate_offer >= 1.0) AS e FROM linked)
SELECT CAST(b AS BIGINT) AS borrower_rows, CAST(l AS BIGINT) AS linked_rows, CAST(e AS BIGINT) AS eligible_rows,
       CASE WHEN b > 0 THEN 100.0 * e / b END AS eligibility_rate FROM c
"""


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per column of each source table: rows, NULLs, NaNs, distinct values and repeated rows."""
    return Q.source_quality_report(read_sources(spark, root, raw=True).by_name())


def _quality_sql() -> str:
    parts = []
    for table, schema in SOURCE_SCHEMAS.items():
        repeated = f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
        for f in schema.fields:
            c = f.name
            if isinstance(f.dataType, T.DoubleType):
                nan = f"count_if(isnan({c}))"
                dist = f"count(DISTINCT CASE WHEN NOT isnan({c}) THEN {c} END)"
            else:
                nan = "0"
                dist = f"count(DISTINCT {c})"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
                f"CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, CAST({nan} AS BIGINT) AS nan_count, "
                f"CAST({dist} AS BIGINT) AS distinct_count, CAST({repeated} AS BIGINT) AS repeated_rows FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


SOURCE_QUALITY_REPORT_SQL = _quality_sql()


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Orphan, unmatched and conflicting keys across the four source tables."""
    return Q.referential_integrity_report(read_sources(spark, root, raw=True))


REFERENTIAL_INTEGRITY_REPORT_SQL = """
SELECT 'loan_without_borrower' AS check_name, CAST(count(*) AS BIGINT) AS violations FROM loan_information l
  WHERE NOT EXISTS (SELECT 1 FROM borrower_information b WHERE b.borrower_id = l.borrower_id)
UNION ALL
SELECT 'loan_off_registered_property', CAST(count(*) AS BIGINT) FROM loan_information l
  WHERE EXISTS (SELECT 1 FROM borrower_information b WHERE b.borrower_id = l.borrower_id)
    AND NOT EXISTS (SELECT 1 FROM borrower_information b WHERE b.borrower_id = l.borrower_id
                    AND b.property_id = l.property_id)
UNION ALL
SELECT 'borrower_without_market', CAST(count(*) AS BIGINT) FROM borrower_information b
  WHERE NOT EXISTS (SELECT 1 FROM market_equity m WHERE m.property_id = b.property_id)
UNION ALL
SELECT 'borrower_without_engagement', CAST(count(*) AS BIGINT) FROM borrower_information b
  WHERE NOT EXISTS (SELECT 1 FROM borrower_engagement e WHERE e.borrower_id = b.borrower_id)
UNION ALL
SELECT 'engagement_without_borrower', CAST(count(*) AS BIGINT) FROM borrower_engagement e
  WHERE NOT EXISTS (SELECT 1 FROM borrower_information b WHERE b.borrower_id = e.borrower_id)
UNION ALL
SELECT 'conflicting_loan_id', CAST(count(*) AS BIGINT) FROM
  (SELECT loan_id FROM (SELECT DISTINCT * FROM loan_information) GROUP BY loan_id HAVING count(*) > 1)
UNION ALL
SELECT 'conflicting_engagement', CAST(count(*) AS BIGINT) FROM
  (SELECT borrower_id FROM (SELECT DISTINCT * FROM borrower_engagement) GROUP BY borrower_id HAVING count(*) > 1)
"""
