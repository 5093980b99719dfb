"""Running contact, response and conversion counts from the outreach results feed.

Structured Streaming drops re-sent copies by ``response_id`` (the seen ids live
in the checkpointed state store, with no watermark, so a record counts once
however late it arrives) and keeps the per-(campaign, channel, contact day)
counts as streaming aggregation state. Each micro-batch writes the complete
current rollup under ``rollup/batch_id=<n>``, overwritten on replay; readers
take the newest batch. ``max_files_per_trigger`` bounds each micro-batch, which
also bounds the work of the task that owns a much re-sent ``response_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.functions import columns as C
from refilens.operators.outreach import channel_key
from refilens.sources.schemas import CAMPAIGN_RESPONSES
from refilens.streaming.state import rocksdb_state

ROLLUP_KEYS = ("campaign", "channel_key", "contact_day")


def rollup_path(root: str) -> str:
    """Folder of the per-batch rollups."""
    return f"{root.rstrip('/')}/rollup"


def response_rollup(responses: DataFrame) -> DataFrame:
    """The rollup as a DataFrame expression (batch or streaming input)."""
    return (
        responses.dropDuplicates(["response_id"])
        .groupBy(F.col("campaign"), channel_key("channel").alias("channel_key"),
                 C.utc_date("contacted_at").alias("contact_day"))
        .agg(F.count(F.lit(1)).alias("contacts"),
             F.count_if(F.coalesce(F.col("responded"), F.lit(False))).alias("responses"),
             F.count_if(F.coalesce(F.col("converted"), F.lit(False))).alias("conversions"))
    )


def _store(df: DataFrame, batch_id: int, root: str) -> None:
    df.write.mode("overwrite").parquet(f"{rollup_path(root)}/batch_id={batch_id}")


def start_response_rollup(spark: SparkSession, feed_dir: str, root: str, *, checkpoint: str | None = None,
                          file_glob: str | None = None, available_now: bool = True, max_files_per_trigger: int = 100):
    """Start the rollup stream over outreach result files landing in ``feed_dir``."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).schema(CAMPAIGN_RESPONSES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    rolled = response_rollup(reader.parquet(feed_dir))
    writer = (
        rolled.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint or f"{root.rstrip('/')}/_checkpoint")
        .foreachBatch(lambda df, batch_id: _store(df, batch_id, root))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with rocksdb_state(spark):
        return writer.start()


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete rollup written by the stream."""
    stored = spark.read.parquet(rollup_path(root))
    newest = stored.agg(F.max("batch_id")).scalar()
    return (stored.where(F.col("batch_id") == newest)
            .select(*ROLLUP_KEYS, F.col("contacts").cast("long"), F.col("responses").cast("long"),
                    F.col("conversions").cast("long")))
