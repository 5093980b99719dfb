"""Registered forms of the end-to-end run and the fallback run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refilens.functions.rules import DEFAULT_RULES, Rules
from refilens.plans.audience_jobs import QUALIFIED_AUDIENCE_SQL, qualified_audience, qualifying_sources
from refilens.plans.pipeline import audience_with_fallback, run_pipeline
from refilens.sources.storage import work_root


def refi_audience_run(spark: SparkSession, root: str, out_root: str | None = None,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One full run over the tables in ``root``; returns the published audience."""
    return run_pipeline(spark, root, out_root or work_root(spark, "pipeline"), rules=rules).audience


REFI_AUDIENCE_RUN_SQL = QUALIFIED_AUDIENCE_SQL


def audience_fallback_run(spark: SparkSession, root: str, out_root: str | None = None,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The audience with ``is_fallback``; recomputed with the strict link when the primary result is empty."""
    primary = qualified_audience(spark, root, rules)
    _, rows = audience_with_fallback(primary, qualifying_sources(spark, root, rules),
                                     out_root or work_root(spark, "fallback"), rules=rules)
    return rows


AUDIENCE_FALLBACK_RUN_SQL = f"SELECT *, false AS is_fallback FROM ({QUALIFIED_AUDIENCE_SQL})"
