"""The end-to-end audience run and its fallback.

``run_pipeline`` is one Spark application: land the four source tables in the
raw zone, register them with declared schemas, stop on empty sources, resolve
identities (a failure there is reported, not fatal), link, qualify and publish
the audience as a new run. The manifest row is appended last, so a run that
dies half way is never picked as the latest.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.functions.rules import DEFAULT_RULES, Rules
from refilens.operators import identity as I
from refilens.operators import quality as Q
from refilens.operators.audience import qualify
from refilens.operators.linking import link
from refilens.plans.audience_jobs import audience_from
from refilens.sources import runs as RN
from refilens.sources.landing import land_raw, register_sources
from refilens.sources.schemas import SOURCE_TABLES
from refilens.sources.storage import remove_folder
from refilens.sources.tables import Sources, clean_nan, read_sources

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineResult:
    run: RN.RunInfo
    audience: DataFrame
    resolved_path: str | None


def run_pipeline(spark: SparkSession, sources_root: str, root: str, *, rules: Rules = DEFAULT_RULES,
                 land_format: str = "parquet", run_format: str = "parquet", resolve: bool = True) -> PipelineResult:
    """Land, register, gate, resolve, link, qualify and publish one audience run under ``root``."""
    raw = read_sources(spark, sources_root, raw=True)
    land_raw(raw.by_name(), root, land_format)
    registered = register_sources(spark, root, land_format)
    Q.require_non_empty(registered)
    resolved_path = None
    if resolve:
        try:
            resolved_path = I.write_resolved(I.resolve_identities(registered["borrower_information"]), root)
        except Exception as exc:  # matching is optional: report and go on
            log.warning("identity resolution failed, continuing without it: %s", exc)
    cleaned = Sources(*(clean_nan(registered[t]) for t in SOURCE_TABLES))
    linked = link(cleaned, "borrower", detect_on=read_sources(spark, sources_root))
    run = RN.write_run(linked.transform(qualify, rules), root, fmt=run_format)
    return PipelineResult(run, RN.read_run(spark, run.path), resolved_path)


def audience_with_fallback(primary: DataFrame, fallback_sources: Sources, root: str, *,
                           rules: Rules = DEFAULT_RULES, fmt: str = "parquet") -> tuple[RN.RunInfo, DataFrame]:
    """Publish ``primary``; if it has no rows, publish the strict-link audience as a fallback run instead.

    Errors computing the primary result propagate; they never turn into a fallback.
    """
    spark = primary.sparkSession
    run = RN.store_run(primary, root, fmt=fmt)
    if not run.row_count:
        remove_folder(spark, run.path)
        run = RN.store_run(audience_from(fallback_sources, "strict", rules), root, is_fallback=True, fmt=fmt)
    RN.append_manifest(spark, root, run)
    return run, RN.read_run(spark, run.path).withColumn("is_fallback", F.lit(run.is_fallback))
