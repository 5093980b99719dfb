"""Validation: row counts, the empty-source gate, profiling and key integrity.

Checks over several tables are unions of single-row aggregates, so all of them
run as one job, and each aggregate is partial per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refilens.functions import columns as C
from refilens.functions.rules import DEFAULT_RULES, Rules
from refilens.operators.joins import find_hot_keys, skew_join
from refilens.sources.tables import Sources


class EmptySourceError(RuntimeError):
    """Raised when one or more source tables have no rows."""

    def __init__(self, empty: Sequence[str]):
        self.empty = tuple(empty)
        super().__init__("empty source table(s): " + ", ".join(self.empty))


def source_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for every table, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def require_non_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The row counts, or one error naming every empty table."""
    counts = source_row_counts(tables)
    rows = counts.collect()  # one row per table
    empty = [r["table_name"] for r in rows if r["row_count"] == 0]
    if empty:
        raise EmptySourceError(empty)
    return counts.sparkSession.createDataFrame(rows, counts.schema)


def has_rows(df: DataFrame) -> bool:
    """At least one row? Stops at the first row found."""
    return not df.isEmpty()


def eligibility_funnel(borrowers: DataFrame, linked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Borrower rows, linked rows, eligible linked rows and eligible rows per 100 borrower rows.

    Counts are scalar subqueries; the two over the linked rows merge into one pass.
    """
    eligible = C.is_eligible("ltv_ratio", C.rate_spread(), rules)
    return borrowers.sparkSession.range(1).select(
        borrowers.agg(F.count(F.lit(1))).scalar().alias("borrower_rows"),
        linked.agg(F.count(F.lit(1))).scalar().alias("linked_rows"),
        linked.agg(F.count_if(eligible)).scalar().alias("eligible_rows"),
    ).select(
        "borrower_rows", "linked_rows", "eligible_rows",
        F.when(F.col("borrower_rows") > 0,
               F.lit(100.0) * F.col("eligible_rows") / F.col("borrower_rows")).alias("eligibility_rate"),
    )


def _cells(name: str, df: DataFrame) -> DataFrame:
    """One row per (column, value) cell, NULL and NaN left out; values keep their type family."""
    entries = []
    for f in df.schema.fields:
        c = F.col(f.name)
        is_double = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        is_text = isinstance(f.dataType, T.StringType)
        value = F.when(~F.isnan(c), c) if is_double else c
        entries.append(F.struct(
            F.lit(f.name).alias("column_name"),
            (value if is_text else F.lit(None).cast("string")).alias("s"),
            (value.cast("double") if is_double else F.lit(None).cast("double")).alias("d"),
            (value.cast("long") if not (is_double or is_text) else F.lit(None).cast("long")).alias("n"),
        ))
    cells = df.select(F.lit(name).alias("table_name"), F.explode(F.array(*entries)).alias("e")).select(
        "table_name", "e.*")
    return cells.where(F.col("s").isNotNull() | F.col("d").isNotNull() | F.col("n").isNotNull())


def _counts(name: str, df: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        is_double = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"__null{i}"))
        aggs.append((F.count_if(F.isnan(f.name)) if is_double else F.lit(0).cast("long")).alias(f"__nan{i}"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
    entries = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.col("__rows").alias("row_count"), F.col(f"__null{i}").cast("long").alias("null_count"),
            F.col(f"__nan{i}").cast("long").alias("nan_count"),
            (F.col("__rows") - distinct_rows).alias("repeated_rows"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(*aggs).select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def source_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of every table: rows, NULLs, NaNs, distinct values (neither NULL nor NaN), repeated rows.

    Raw values are profiled, so NaN is counted rather than hidden. Distinct
    values of all columns of all tables come from one de-duplication of
    ``(table, column, value)`` cells, which removes repeats in every task before
    the shuffle; the other counts are one plain aggregation per table.
    """
    cells = reduce(DataFrame.unionByName, [_cells(n, df) for n, df in tables.items()])
    distinct = cells.distinct().groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("distinct_count"))
    counts = reduce(DataFrame.unionByName, [_counts(n, df) for n, df in tables.items()])
    # Both sides have one row per (table, column): a few dozen rows.
    return counts.join(distinct, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "row_count", "null_count", "nan_count",
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"), "repeated_rows")


def referential_integrity_report(src: Sources) -> DataFrame:
    """Orphan, unmatched and conflicting keys across the four tables (NULL keys never match)."""
    b, l, m, e = src.borrowers, src.loans, src.market, src.engagement
    hot = find_hot_keys(l, ["borrower_id"])
    b_ids = b.select("borrower_id").distinct()
    b_props = b.select("borrower_id", "property_id").distinct()
    loans_with_borrower = skew_join(l.select("borrower_id", "property_id"), b_ids, ["borrower_id"], "left_semi", hot=hot)
    checks = {
        "loan_without_borrower": skew_join(l.select("borrower_id"), b_ids, ["borrower_id"], "left_anti", hot=hot),
        "loan_off_registered_property": skew_join(loans_with_borrower, b_props, ["borrower_id", "property_id"],
                                                  "left_anti", detect_on=l),
        "borrower_without_market": skew_join(b.select("property_id"), m.select("property_id").distinct(),
                                             ["property_id"], "left_anti"),
        "borrower_without_engagement": skew_join(b.select("borrower_id"), e.select("borrower_id").distinct(),
                                                 ["borrower_id"], "left_anti"),
        "engagement_without_borrower": skew_join(e.select("borrower_id"), b_ids, ["borrower_id"], "left_anti"),
        "conflicting_loan_id": l.distinct().groupBy("loan_id").count().where(F.col("count") > 1),
        "conflicting_engagement": e.distinct().groupBy("borrower_id").count().where(F.col("count") > 1),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(k).alias("check_name"), "violations")
             for k, df in checks.items()]
    return reduce(DataFrame.unionByName, parts)
