"""The merged market table, kept as numbered versions under one folder.

Spark cannot overwrite a Parquet folder it is reading from, so each upsert
writes ``<root>/version=<n+1>`` next to the current version and readers take
the highest number. A version is complete before it becomes the highest, so a
failed upsert leaves the previous version in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.operators import market as MK
from refilens.sources.schemas import MARKET_MEASURES
from refilens.sources.storage import folder_names

REVISION_COLUMNS = ("property_id", *MARKET_MEASURES, "as_of", "received_at", "update_id")


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest number among the stored versions that are complete, or None when the table was never written."""
    numbers = sorted((int(name.removeprefix("version=")) for name in folder_names(spark, root) if name.startswith("version=")),
                     reverse=True)
    return next((n for n in numbers if "_SUCCESS" in folder_names(spark, f"{root.rstrip('/')}/version={n}")), None)


def read_market_table(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the merged market table."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no market table under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/version={version}")


def upsert_market(spark: SparkSession, root: str, base_market: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the stored table (or into ``base_market`` the first time) as a new version.

    Each property keeps its newest revision among the stored one and the new
    ones, so an update older than the stored revision leaves it unchanged, and
    applying the same updates in any order or batches gives the same table.
    Properties never revised keep their ``base_market`` rows.
    """
    version = latest_version(spark, root)
    revisions = updates.select(*REVISION_COLUMNS)
    if version is not None:
        stored = spark.read.parquet(f"{root.rstrip('/')}/version={version}")
        revisions = stored.where(F.col("update_id").isNotNull()).select(*REVISION_COLUMNS).unionByName(revisions)
    merged = MK.apply_revisions(base_market, MK.newest_revisions(revisions), keep_received=True)
    path = f"{root.rstrip('/')}/version={(version or 0) + 1}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
