"""Rebuild the refinance audience whenever daily market files land.

The market feed is read with Structured Streaming. A stateful aggregation keeps
each property's newest revision (a ``max`` over the revision ordering) in the
checkpointed state store and emits, per micro-batch, only the properties whose
newest revision changed. ``foreachBatch`` then

1. merges them into the table of newest revisions so far,
2. rebuilds the effective market table from it,
3. recomputes the audience and publishes it as run ``market-refresh-<n>``.

The merged table has two places that batches use in turn: each reads its
predecessor's and overwrites the other, so no batch reads more than one table and its
own changes, and a replayed batch finds what it started from. A replay publishes its
run anew, in a new folder with a newer manifest row, so readers of the old output are
not disturbed. State is kept in RocksDB, off the heap of the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.functions.rules import DEFAULT_RULES, Rules
from refilens.operators import market as MK
from refilens.plans.audience_jobs import audience_from
from refilens.sources import runs as RN
from refilens.sources.schemas import MARKET_MEASURES, MARKET_RATE_UPDATES
from refilens.sources.tables import Sources, clean_nan
from refilens.streaming.state import rocksdb_state


def newest_path(root: str, batch_id: int) -> str:
    """Folder of the newest revisions after a batch; every second batch uses the same one."""
    return f"{root.rstrip('/')}/newest/place={batch_id % 2}"


def run_id_for(batch_id: int) -> str:
    """Run id of a micro-batch: a replayed batch rewrites the same run."""
    return f"market-refresh-{batch_id:09d}"


def merge_newest(changed: DataFrame, batch_id: int, root: str) -> DataFrame:
    """The newest revision of every property after this batch: its predecessor's table with the changes."""
    spark = changed.sparkSession
    if batch_id > 0:
        changed = changed.unionByName(spark.read.schema(changed.schema).parquet(newest_path(root, batch_id - 1)))
    merged = changed.groupBy("property_id").agg(F.max("r").alias("r"))
    merged.write.mode("overwrite").parquet(newest_path(root, batch_id))
    return (spark.read.schema(merged.schema).parquet(newest_path(root, batch_id))
            .select("property_id", *[F.col(f"r.{c}").alias(c) for c in (*MARKET_MEASURES, *MK.REVISION_ORDER)]))


def refresh_batch(changed: DataFrame, batch_id: int, *, sources: Sources, base_market: DataFrame, root: str,
                  rules: Rules = DEFAULT_RULES, fmt: str = "parquet") -> RN.RunInfo:
    """Handle one micro-batch of changed newest revisions; a replay replaces the run of its ``batch_id``."""
    market = MK.apply_revisions(base_market, merge_newest(changed, batch_id, root))
    audience = audience_from(sources.with_market(clean_nan(market)), "borrower", rules)
    return RN.write_run(audience, root, run_id=run_id_for(batch_id), fmt=fmt)


def start_market_refresh(spark: SparkSession, feed_dir: str, *, sources: Sources, base_market: DataFrame, root: str,
                         checkpoint: str | None = None, file_glob: str | None = None, available_now: bool = True,
                         max_files_per_trigger: int = 100, rules: Rules = DEFAULT_RULES):
    """Start the refresh stream over market files landing in ``feed_dir``; returns the streaming query."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).schema(MARKET_RATE_UPDATES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    feed = reader.parquet(feed_dir)
    newest = feed.groupBy("property_id").agg(F.max(MK.revision_key()).alias("r"))
    writer = (
        newest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint or f"{root.rstrip('/')}/_checkpoint")
        .foreachBatch(lambda df, batch_id: refresh_batch(df, batch_id, sources=sources, base_market=base_market,
                                                         root=root, rules=rules))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with rocksdb_state(spark):
        return writer.start()
