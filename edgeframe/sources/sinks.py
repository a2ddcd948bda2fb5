"""Sinks: formatted report lines and result tables.

Reports are written by the executors as a folder of text files, one line per
result row; nothing passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def report_lines(df: DataFrame, template: str, *columns: str | Column) -> DataFrame:
    """One ``value`` text per row: ``template`` (printf style) filled with ``columns``.

    A null argument prints as ``null``.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.format_string(template, *cols).alias("value"))


def write_report(df: DataFrame, path: str, template: str, *columns: str | Column) -> None:
    """Write one formatted line per row to a folder of text files."""
    report_lines(df, template, *columns).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
