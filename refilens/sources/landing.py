"""Landing and registering the source tables, and running SQL over them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from refilens.sources.exports import CSV_OPTIONS, write_csv
from refilens.sources.schemas import SOURCE_SCHEMAS


def raw_path(root: str, table: str) -> str:
    """The raw-zone folder of one table."""
    return f"{root.rstrip('/')}/raw/{table}"


def land_raw(tables: Mapping[str, DataFrame], root: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each table to its own folder ``<root>/raw/<table>/`` (replacing an earlier landing)."""
    paths = {}
    for name, df in tables.items():
        path = raw_path(root, name)
        if fmt == "csv":
            write_csv(df, path)
        else:
            df.write.mode("overwrite").format(fmt).save(path)
        paths[name] = path
    return paths


def read_landed(spark: SparkSession, root: str, table: str, fmt: str = "parquet", *, escape: str = '"') -> DataFrame:
    """A landed table read with its declared schema (never inferred).

    CSV: one header line, comma separated, ``"`` quotes; ``escape`` is the
    character escaping a quote inside a quoted field (``"`` for doubled quotes,
    ``\\`` for backslash escapes).
    """
    schema = SOURCE_SCHEMAS[table]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**{**CSV_OPTIONS, "escape": escape}).csv(raw_path(root, table))
    return reader.format(fmt).load(raw_path(root, table))


def read_inferred(spark: SparkSession, path: str, *, escape: str = '"') -> DataFrame:
    """A CSV folder read with header names and types inferred from the values (one extra pass)."""
    return spark.read.options(header="true", inferSchema="true", quote='"', escape=escape).csv(path)


def register_sources(spark: SparkSession, root: str, fmt: str = "parquet",
                     tables: tuple[str, ...] = tuple(SOURCE_SCHEMAS)) -> dict[str, DataFrame]:
    """Register each landed table as a session view with its declared schema, replacing older ones.

    Safe to repeat: a second call simply replaces the definitions.
    """
    out = {}
    for name in tables:
        df = read_landed(spark, root, name, fmt)
        df.createOrReplaceTempView(name)
        out[name] = spark.table(name)
    return out


def register_tables(spark: SparkSession, root: str, database: str, fmt: str = "parquet",
                    tables: tuple[str, ...] = tuple(SOURCE_SCHEMAS)) -> dict[str, DataFrame]:
    """Declare each landed table as an external catalog table ``<database>.<table>`` with its declared schema.

    Creates the database if absent, then drops and recreates every table over
    its raw folder, so repeating it replaces older definitions. Dropping an
    external table leaves its files alone.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    out = {}
    for name in tables:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SOURCE_SCHEMAS[name].fields)
        options = ""
        if fmt == "csv":
            opts = {"header": "true", "quote": '"', "escape": '"', "nullValue": ""}
            options = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in opts.items()) + ")"
        location = raw_path(root, name).replace("'", "\\'")
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({columns}) USING {fmt}{options} LOCATION '{location}'")
        out[name] = spark.table(f"`{database}`.`{name}`")
    return out


def run_sql(spark: SparkSession, query: str, out: str | None = None) -> DataFrame:
    """Run SQL over the registered tables and views; optionally store the result as CSV."""
    result = spark.sql(query)
    if out:
        write_csv(result, out)
    return result
