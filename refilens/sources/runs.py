"""Audience runs: one output folder per run plus an append-only manifest.

A run writes its audience under ``<root>/output/<run_id>.<fmt>`` (fallback runs
under ``fallback-<run_id>.<fmt>``); older runs stay readable. The manifest row
is appended only after the output is complete, so an interrupted run is never
picked as the latest. Run outputs default to Parquet, which keeps types and
NULL versus empty text exactly; ``fmt="csv"`` writes a header CSV instead.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.sources.exports import CSV_OPTIONS
from refilens.sources.schemas import AUDIENCE, RUN_MANIFEST


@dataclass(frozen=True)
class RunInfo:
    run_id: str
    path: str
    is_fallback: bool
    modified: dt.datetime
    row_count: int


def manifest_path(root: str) -> str:
    """Folder of the run manifest."""
    return f"{root.rstrip('/')}/manifest"


def output_path(root: str, run_id: str, is_fallback: bool, fmt: str) -> str:
    """Output folder of one run; fallback runs carry a ``fallback-`` prefix."""
    name = f"fallback-{run_id}" if is_fallback else run_id
    return f"{root.rstrip('/')}/output/{name}.{fmt}"


def store_run(df: DataFrame, root: str, *, is_fallback: bool = False, run_id: str | None = None,
              fmt: str = "parquet") -> RunInfo:
    """Write ``df`` as the output of a new run, without publishing it yet; returns the run's record.

    The row count is read back from the written output (Parquet answers it from
    file footers). A given ``run_id`` may be stored again: its new output gets a
    folder of its own, and its newer manifest row replaces the old one for readers.
    """
    attempt = str(uuid.uuid4())
    path = output_path(root, f"{run_id}-{attempt}" if run_id else attempt, is_fallback, fmt)
    run_id = run_id or attempt
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
    rows = read_run(df.sparkSession, path).count()
    return RunInfo(run_id, path, is_fallback, dt.datetime.now(dt.timezone.utc), rows)


def write_run(df: DataFrame, root: str, **options) -> RunInfo:
    """Store ``df`` as a run (options as in ``store_run``) and then publish it by its manifest row."""
    info = store_run(df, root, **options)
    append_manifest(df.sparkSession, root, info)
    return info


def append_manifest(spark: SparkSession, root: str, info: RunInfo) -> None:
    """Append one manifest row (after the run output is complete)."""
    row = spark.createDataFrame([(info.run_id, info.path, info.is_fallback, info.modified, info.row_count)],
                                RUN_MANIFEST)
    row.coalesce(1).write.mode("append").parquet(manifest_path(root))


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The newest manifest row of each run; an empty table when no run was ever written."""
    try:
        rows = spark.read.schema(RUN_MANIFEST).parquet(manifest_path(root))
        newest = rows.groupBy("run_id").agg(F.max_by(F.struct(*rows.columns), F.struct("modified", "path")).alias("run"))
        return newest.select("run.*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], RUN_MANIFEST)
        raise


def find_run(spark: SparkSession, root: str, run_id: str) -> RunInfo | None:
    """The published run of this id, if there is one."""
    row = read_manifest(spark, root).where(F.col("run_id") == run_id).first()
    return RunInfo(*(row[c] for c in ("run_id", "path", "is_fallback", "modified", "row_count"))) if row else None


def latest_run(runs: DataFrame, *, skip_empty: bool = False, extension: str = ".csv") -> DataFrame:
    """The output the dashboard should read: newest primary run, else newest fallback.

    Candidates are rows whose path ends in ``extension`` exactly (side files are
    not outputs). With ``skip_empty`` runs with ``row_count`` 0 are dropped first.
    Ties go to the smaller run id, then path. Raises when there is no candidate.
    """
    candidates = runs.where(F.col("path").endswith(extension))
    if skip_empty:
        candidates = candidates.where(F.col("row_count").isNull() | (F.col("row_count") != 0))
    chosen = candidates.orderBy(
        F.col("is_fallback").asc(), F.col("modified").desc(), F.col("run_id").asc(), F.col("path").asc()
    ).limit(1).select("run_id", "path", "is_fallback", "modified", "row_count")
    if chosen.isEmpty():
        raise FileNotFoundError("no audience run output exists")
    return chosen


def read_run(spark: SparkSession, path: str) -> DataFrame:
    """Read one run's audience with the declared audience schema."""
    if path.endswith(".csv"):
        return spark.read.schema(AUDIENCE).options(**CSV_OPTIONS, multiLine="true").csv(path)
    fmt = path.rsplit(".", 1)[-1]
    return spark.read.schema(AUDIENCE).format(fmt).load(path)


def read_latest(spark: SparkSession, root: str, *, skip_empty: bool = False, fmt: str = "parquet") -> DataFrame:
    """The audience of the latest run in ``root`` (fails when no run output exists)."""
    chosen = latest_run(read_manifest(spark, root), skip_empty=skip_empty, extension=f".{fmt}").first()
    return read_run(spark, chosen["path"])
