"""Reading the source tables.

Tables are folders or files named ``<table>.parquet`` under one root URI. Reads
are lazy: the scans only run when a query's action runs, and Catalyst prunes
their columns and pushes filters into them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refilens.functions.columns import nan_to_null


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of ``<name>.<fmt>`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def clean_nan(df: DataFrame) -> DataFrame:
    """Return NaN as NULL in every double column (NULL is what SQL filters and tiers expect)."""
    cols = [
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, *, raw: bool = False, fmt: str = "parquet") -> DataFrame:
    """Read one table; unless ``raw``, NaN doubles come back as NULL."""
    df = spark.read.format(fmt).load(table_path(root, name, fmt))
    return df if raw else clean_nan(df)


@dataclass(frozen=True)
class Sources:
    """The four tables the refinance audience is built from."""

    borrowers: DataFrame
    loans: DataFrame
    market: DataFrame
    engagement: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "borrower_information": self.borrowers,
            "loan_information": self.loans,
            "market_equity": self.market,
            "borrower_engagement": self.engagement,
        }

    def with_market(self, market: DataFrame) -> "Sources":
        return Sources(self.borrowers, self.loans, market, self.engagement)


def read_sources(spark: SparkSession, root: str, *, raw: bool = False, fmt: str = "parquet") -> Sources:
    """The four source tables under ``root``; NaN doubles come back as NULL unless ``raw``."""
    return Sources(
        borrowers=read_table(spark, root, "borrower_information", raw=raw, fmt=fmt),
        loans=read_table(spark, root, "loan_information", raw=raw, fmt=fmt),
        market=read_table(spark, root, "market_equity", raw=raw, fmt=fmt),
        engagement=read_table(spark, root, "borrower_engagement", raw=raw, fmt=fmt),
    )
