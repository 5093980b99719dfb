"""A catalog of tables and views that outlives the session that defined them.

Definitions are rows of a small table in shared storage: a table's location, format
and declared schema, or a view's SQL text. No metastore service is needed. A later
session opens the catalog and queries everything by name. Each change writes a new
numbered version of the definitions next to the old one, and readers take the newest
complete one, so a failed change leaves the catalog as it was.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refilens.sources.storage import folder_names

DEFINITION_COLUMNS = "object_name string, object_type string, format string, location string, definition string"


@dataclass(frozen=True)
class StoredTable:
    """A folder or file of rows, read with its declared schema."""

    location: str
    schema: T.StructType
    format: str = "parquet"


def _newest(spark: SparkSession, root: str) -> int | None:
    """Number of the newest complete version."""
    done = [int(name.removeprefix("version=")) for name in folder_names(spark, root) if name.startswith("version=")
            and "_SUCCESS" in folder_names(spark, f"{root.rstrip('/')}/{name}")]
    return max(done, default=None)


def define(spark: SparkSession, root: str, tables: Mapping[str, StoredTable], views: Mapping[str, str]) -> None:
    """Add definitions to the catalog under ``root``, which is made if missing; those of the same names are replaced."""
    rows = [(name, "table", t.format, t.location, t.schema.json()) for name, t in tables.items()]
    rows += [(name, "view", None, None, query) for name, query in views.items()]
    replaced = {row[0] for row in rows}
    version = _newest(spark, root)
    if version is not None:
        rows += [tuple(r) for r in read_definitions(spark, root).collect() if r["object_name"] not in replaced]
    number = max([int(n.removeprefix("version=")) for n in folder_names(spark, root) if n.startswith("version=")], default=0) + 1
    (spark.createDataFrame(rows, DEFINITION_COLUMNS).coalesce(1)
     .write.parquet(f"{root.rstrip('/')}/version={number}"))


def read_definitions(spark: SparkSession, root: str) -> DataFrame:
    """The catalog's newest definitions."""
    version = _newest(spark, root)
    if version is None:
        raise FileNotFoundError(f"no catalog under {root}")
    return spark.read.schema(DEFINITION_COLUMNS).parquet(f"{root.rstrip('/')}/version={version}")


def open_catalog(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Make every table and view of the catalog available by name in this session; returns names and types.

    A view reads the catalog's tables by their names.
    """
    definitions = read_definitions(spark, root).collect()  # a row for each named object
    for row in sorted(definitions, key=lambda r: r["object_type"] == "view"):
        if row["object_type"] == "table":
            schema = T.StructType.fromJson(json.loads(row["definition"]))
            df = spark.read.schema(schema).format(row["format"]).load(row["location"])
        else:
            df = spark.sql(row["definition"])
        df.createOrReplaceTempView(row["object_name"])
    return [(r["object_name"], r["object_type"]) for r in definitions]


def describe(spark: SparkSession, root: str) -> DataFrame:
    """``object_name, object_type, column_count, row_count`` of everything in the catalog, each read by its name."""
    parts = []
    for name, kind in open_catalog(spark, root):
        table = spark.table(name)
        parts.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"),
            F.lit(len(table.columns)).cast("int").alias("column_count"), "row_count"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
