"""Writing report files: CSV exports, partitioned extracts and JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Quotes inside fields are doubled; NULL is an empty field and '' is written as "".
# Spark trims field white space by default when writing; the data is kept as it is.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, *, partition_by: tuple[str, ...] = (), mode: str = "overwrite") -> str:
    """CSV with a header line; quotes inside fields are doubled, NULL is an empty field."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """One JSON object per line (NULL fields are written explicitly)."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def export_reports(analysed: DataFrame, summary: DataFrame, top: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the analysed dataset, the per-tier summary and the top list as three CSV folders."""
    root = out_dir.rstrip("/")
    return {
        "analysed": write_csv(analysed, f"{root}/refi_borrowers_analyzed"),
        "summary": write_csv(summary, f"{root}/refi_summary_by_category"),
        "top": write_csv(top, f"{root}/refi_top_opportunities"),
    }
