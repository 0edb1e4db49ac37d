"""All-text CSV output: one folder per slug, replaced whole on each write.

Quoting is minimal: a field is quoted only when it holds a comma, a quote or a line break, and
quotes inside are doubled. Null and '' are both written as an empty field, nothing is trimmed,
and every part file starts with the header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def csv_path(root: str, slug: str) -> str:
    return f"{root.rstrip('/')}/{slug}.csv"


def write_csv_text(df: DataFrame, root: str, slug: str) -> int:
    """Write ``df`` (all columns as text) as the CSV folder of ``slug`` under ``root``; returns rows.

    The row count is taken from ``df`` itself (cheap when it is a Parquet scan or checkpointed).
    """
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    options = CSV_OPTIONS
    if len(df.columns) == 1:
        # An empty row of a one-column table would be a blank line, which readers skip.
        text, options = text.fillna(""), CSV_OPTIONS | {"emptyValue": '""'}
    text.write.mode("overwrite").options(**options).csv(csv_path(root, slug))
    return df.count()


def read_csv_back(spark, root: str, slug: str) -> DataFrame:
    """Read a folder written by ``write_csv_text`` as all-text columns (empty fields as '')."""
    return spark.read.options(**{**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000"}).csv(csv_path(root, slug))
