"""Sorts, top-k lists and full rankings.

A full ranking must number every row without moving all rows into one task.
``number_rows`` sorts with a range-partitioned global sort, takes each row's
partition and local index, stores that (so a retried task sees the same
order), and adds the running count of the earlier partitions, which is a
table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refilens.functions.rules import DEFAULT_ROUTES, TierRoute
from refilens.sources.storage import materialize

_PART = "__part"
_LOCAL = "__local"


def tie_spreader(df: DataFrame) -> Column:
    """A last sort key for rows tied on every requested key.

    A range-partitioned sort keeps equal keys in one partition; with a very
    common key (or many copies of one row) that is one huge task. Hashing the
    row with its partition index (fixed for a given plan) spreads such ties
    over partitions without changing the requested order.
    """
    return F.xxhash64(*[F.col(c) for c in df.columns], F.spark_partition_id()).asc()


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """All rows with a 1-based ``name`` column following ``order``; no single-task window."""
    ordered = df.orderBy(*order, tie_spreader(df)).select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_LOCAL),
    )
    # Pin the sorted partitions: the range bounds come from a sample, so a recomputed
    # shuffle could cut partitions differently; the stored table keeps one answer.
    ordered = materialize(ordered, "ranked")
    # monotonically_increasing_id holds the partition index in its upper bits.
    local = F.col(_LOCAL) - F.shiftleft(F.col(_PART).cast("long"), 33)
    sizes = ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    # One row per partition: a bounded table, broadcast to the numbered rows.
    return (
        ordered.join(F.broadcast(offsets), _PART, "inner")
        .withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + local + 1).cast("long"))
        .drop(_PART, _LOCAL, "__offset")
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with positions 1..k (each task keeps only its k best)."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def savings_order() -> list[Column]:
    """Monthly savings descending (NULLs last), then borrower id."""
    return [F.col("monthly_savings_est").desc_nulls_last(), F.col("borrower_id").asc_nulls_last()]


def dial_priority(routes: Sequence[TierRoute] = DEFAULT_ROUTES, col: str = "marketing_category") -> Column:
    """Dial priority of the row's tier from the outreach routes; NULL for tiers not routed."""
    expr = None
    for r in routes:
        cond = F.col(col) == F.lit(r.segment)
        expr = F.when(cond, F.lit(r.dial_priority)) if expr is None else expr.when(cond, F.lit(r.dial_priority))
    return expr.cast("int")


def call_list(audience: DataFrame, routes: Sequence[TierRoute] = DEFAULT_ROUTES) -> DataFrame:
    """Dial order: tier priority, widest spread first, then borrower, savings and name."""
    kept = audience.withColumn("dial_priority", dial_priority(routes)).where(F.col("dial_priority").isNotNull())
    order = [
        F.col("dial_priority").asc_nulls_last(),
        F.col("rate_spread").desc_nulls_last(),
        F.col("borrower_id").asc_nulls_last(),
        F.col("monthly_savings_est").desc_nulls_last(),
        F.col("name").asc_nulls_last(),
    ]
    return number_rows(kept, order).select(
        "position", "borrower_id", "name", "marketing_category", "dial_priority", "rate_spread",
        "monthly_savings_est",
    )
