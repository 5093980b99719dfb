"""Streaming jobs run to completion over the files present now (``availableNow`` trigger).

Each call uses a fresh output folder under the shared checkpoint folder unless
one is given; passing the same ``out_root`` again resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refilens.functions.rules import DEFAULT_RULES, Rules
from refilens.plans.market_jobs import MARKET_UPSERT_SQL
from refilens.plans.sql_fragments import CLEAN_LOANS, ELIGIBLE_WHERE, TIER_CASE
from refilens.sources import runs as RN
from refilens.sources.storage import is_folder, work_root
from refilens.sources.tables import read_sources, read_table, table_path
from refilens.streaming import market_refresh as MR
from refilens.streaming import responses as RS


def _feed(spark: SparkSession, root: str, table: str) -> tuple[str, str | None]:
    """The table's folder of part files; for a single file, the folder it is in and a filter on its name."""
    path = table_path(root, table)
    return (path, None) if is_folder(spark, path) else (root.rstrip("/"), f"{table}.parquet")


def market_refresh_stream(spark: SparkSession, root: str, out_root: str | None = None,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stream the market revisions, publishing a refreshed audience per batch; returns the latest run."""
    out_root = out_root or work_root(spark, "market-refresh")
    feed_dir, glob = _feed(spark, root, "market_rate_updates")
    query = MR.start_market_refresh(
        spark, feed_dir, sources=read_sources(spark, root),
        base_market=read_table(spark, root, "market_equity", raw=True), root=out_root, file_glob=glob, rules=rules)
    query.awaitTermination()
    return RN.read_latest(spark, out_root)


MARKET_REFRESH_STREAM_SQL = f"""
WITH l AS ({CLEAN_LOANS}),
m AS ({MARKET_UPSERT_SQL}),
linked AS (
  SELECT b.borrower_id, b.first_name, b.last_name, l.current_interest_rate, m.market_rate_offer, m.ltv_ratio,
         m.monthly_savings_est
  FROM l JOIN borrower_information b ON l.borrower_id = b.borrower_id
  JOIN m ON b.property_id = m.property_id
  JOIN borrower_engagement e ON b.borrower_id = e.borrower_id)
SELECT borrower_id, first_name || ' ' || last_name AS name,
       current_interest_rate - market_rate_offer AS rate_spread, monthly_savings_est,
       {TIER_CASE.format(s='(current_interest_rate - market_rate_offer)')} AS marketing_category
FROM linked WHERE {ELIGIBLE_WHERE}
"""


def response_stream_rollup(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stream the outreach results into running counts per campaign, channel and contact day."""
    out_root = out_root or work_root(spark, "response-rollup")
    feed_dir, glob = _feed(spark, root, "campaign_responses")
    query = RS.start_response_rollup(spark, feed_dir, out_root, file_glob=glob)
    query.awaitTermination()
    return RS.read_rollup(spark, out_root)


RESPONSE_STREAM_ROLLUP_SQL = r"""
WITH r AS (SELECT DISTINCT ON (response_id) * FROM campaign_responses)
SELECT campaign, lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel_key,
       CAST(contacted_at AS DATE) AS contact_day, CAST(count(*) AS BIGINT) AS contacts,
       CAST(count_if(coalesce(responded, false)) AS BIGINT) AS responses,
       CAST(count_if(coalesce(converted, false)) AS BIGINT) AS conversions
FROM r GROUP BY ALL
"""
