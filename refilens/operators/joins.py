"""Skew-aware equi-join.

One key may hold a large share of a table (an institutional borrower holds about
a tenth of all loans, and a key could hold far more). A plain shuffle join sends
all of that key's rows to one task. ``skew_join`` finds such hot keys on a small
sample and splits each across several tasks by a salt.
Only the other side's rows for hot keys are replicated, once per salt. Keys
below the threshold take the ordinary shuffle join unchanged.

The salt hashes the row's contents together with the index of the partition
it is in. Both are fixed for a given plan (a partition's rows are the same on
recomputation, only their order may change), so a retried task sends every row
to the same place as before; and identical copies of a row that sit in
different partitions still spread over the salts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A key with more rows than this is split across ceil(rows / threshold) tasks.
DEFAULT_HOT_KEY_ROWS = 2_000_000
HOT_KEY_CONF = "refilens.skew.hotKeyRows"
SAMPLED_KEY_ROWS = 1_000  # rows of a key at the threshold that the sample is expected to hold
LEAST_ROW_BYTES = 4  # a stored row takes at least about this much
NULL_KEY_SALTS = 4096
SUPPORTED_JOINS = ("inner", "left", "left_semi", "left_anti")
_SALT = "__salt"
_SALTS = "__salts"


def hot_key_threshold(df: DataFrame) -> int:
    """Rows above which one key is split: the session setting, else the default."""
    value = df.sparkSession.conf.get(HOT_KEY_CONF, None)
    return int(value) if value else DEFAULT_HOT_KEY_ROWS


def _planned_bytes(df: DataFrame) -> int:
    """The optimiser's estimate of a table's size; very large where it knows nothing."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def find_hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int | None = None) -> list[tuple]:
    """Keys holding about ``min_rows`` rows or more, with the number of salts each needs.

    They are counted on a sample in which such a key has some ``SAMPLED_KEY_ROWS``
    rows, so hardly anything is shuffled, and not at all where the whole table is too
    small to hold one. Which keys are split never changes a result. At most
    rows(df) / min_rows keys come to the driver.
    """
    min_rows = min_rows or hot_key_threshold(df)
    if _planned_bytes(df) < min_rows * LEAST_ROW_BYTES:
        return []
    fraction = min(1.0, SAMPLED_KEY_ROWS / min_rows)
    held = df.select(*keys).where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    counts = ((held if fraction == 1 else held.sample(fraction, seed=0))
              .groupBy(*keys).count().where(F.col("count") > F.lit(min_rows * fraction)))
    return [(*(row[k] for k in keys), int(math.ceil(row["count"] / fraction / min_rows))) for row in counts.collect()]


def skew_join(big: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner", *,
              hot: Sequence[tuple] | None = None, min_rows: int | None = None,
              detect_on: DataFrame | None = None) -> DataFrame:
    """``big.join(other, keys, how)`` with hot keys of ``big`` split across tasks.

    ``how`` may be ``inner``, ``left``, ``left_semi`` or ``left_anti`` (``big`` is
    the preserved side). ``hot`` lists (key values..., salts) and skips detection
    when given. ``detect_on`` is a cheaper frame with the same keys (typically
    the table ``big`` is derived from) to count them on, so detection does not
    compute ``big`` twice. Which keys are split never changes the result.
    """
    keys = list(keys)
    if how not in SUPPORTED_JOINS:
        raise ValueError(f"skew_join supports {SUPPORTED_JOINS}, not {how!r}")
    if hot is None:
        hot = find_hot_keys(detect_on if detect_on is not None else big, keys, min_rows)
    # Rows with a null key match nothing. Where they are kept, they spread over these many salts.
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    spread = F.xxhash64(*[F.col(c) for c in big.columns], F.spark_partition_id())
    keeps_nulls = how in ("left", "left_anti")
    if not hot:
        if not keeps_nulls:
            return big.join(other, keys, how)
        salted = big.withColumn(_SALT, F.when(no_key, F.pmod(spread, F.lit(NULL_KEY_SALTS)).cast("int")).otherwise(0))
        # Always 0, but not a literal: the optimiser would take a constant out of the join's keys.
        zero = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(1)).cast("int")
        return salted.join(other.withColumn(_SALT, zero), keys + [_SALT], how).drop(_SALT)
    spark = big.sparkSession
    key_fields = [big.schema[k] for k in keys]
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in key_fields]
                          + [T.StructField(_SALTS, T.IntegerType(), False)])
    # At most rows(big) / min_rows entries: a proven bound, so it is broadcast.
    hot_df = F.broadcast(spark.createDataFrame([tuple(h) for h in hot], schema))
    salted_big = (
        big.join(hot_df, keys, "left")
        .withColumn(_SALT, F.when(no_key, F.pmod(spread, F.lit(NULL_KEY_SALTS)).cast("int"))
                    .when(F.col(_SALTS).isNull(), F.lit(0))
                    .otherwise(F.pmod(spread, F.col(_SALTS)).cast("int")))
        .drop(_SALTS)
    )
    salted_other = (
        other.join(hot_df, keys, "left")
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1)))
        .drop(_SALTS)
    )
    joined = salted_big.join(salted_other, keys + [_SALT], how)
    return joined.drop(_SALT)
