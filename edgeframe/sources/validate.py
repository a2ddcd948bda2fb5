"""Checking graph text files without failing: counts per file and a quarantine.

All files are checked in one pass over the line table: the line format is
chosen per row by file name, so the scan, the parse and the per-file counts
form a single Spark stage plus one small aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.sources import formats
from edgeframe.sources.lines import is_data_line


def _problem_by_file(file: Column, line: Column, file_formats: dict[str, formats.LineFormat]) -> Column:
    by_format: dict[formats.LineFormat, list[str]] = {}
    for name, fmt in file_formats.items():
        by_format.setdefault(fmt, []).append(name)
    problem = F.lit(None).cast("string")
    for fmt, names in by_format.items():
        problem = F.when(file.isin(*names), formats.line_problem(line, fmt)).otherwise(problem)
    return problem


def checked_lines(lines: DataFrame, file_formats: dict[str, formats.LineFormat] | None = None) -> DataFrame:
    """Lines with ``data`` (not empty, not a comment) and ``problem`` (null unless malformed).

    Files without a known format are not checked: their data lines have no problem.
    """
    file_formats = formats.FILE_FORMATS if file_formats is None else file_formats
    data = is_data_line(F.col("line"))
    problem = F.when(data, _problem_by_file(F.col("file"), F.col("line"), file_formats))
    return lines.select("file", "line_no", "line", data.alias("data"), problem.alias("problem"))


def validate_graph_files(lines: DataFrame, file_formats: dict[str, formats.LineFormat] | None = None) -> DataFrame:
    """Per file: lines, skipped (empty or comment), data and malformed line counts.

    A file without a known format is not checked: its ``malformed_lines`` is null.
    """
    checked = checked_lines(lines, file_formats)
    known = F.col("file").isin(*(formats.FILE_FORMATS if file_formats is None else file_formats))
    return checked.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("data"), F.lit(1))).alias("skipped_lines"),
        F.count(F.when(F.col("data"), F.lit(1))).alias("data_lines"),
        F.when(known, F.count(F.col("problem"))).alias("malformed_lines"),
    )


def quarantine_malformed_lines(lines: DataFrame, file_formats: dict[str, formats.LineFormat] | None = None) -> DataFrame:
    """Every malformed data line with its file, position, text and the reason."""
    checked = checked_lines(lines, file_formats)
    return checked.where(F.col("problem").isNotNull()).select(
        "file", "line_no", "line", F.col("problem").alias("reason")
    )


def well_formed_lines(lines: DataFrame, file_formats: dict[str, formats.LineFormat] | None = None) -> DataFrame:
    """The line table without its malformed data lines: readers parse it without failing."""
    checked = checked_lines(lines, file_formats)
    return checked.where(F.col("problem").isNull()).select("file", "line_no", "line")


def split_quarantine(
    lines: DataFrame, good_path: str, quarantine_path: str, file_formats: dict[str, formats.LineFormat] | None = None
) -> None:
    """Write the well-formed lines and the quarantined lines as two Parquet tables."""
    well_formed_lines(lines, file_formats).write.mode("overwrite").parquet(good_path)
    quarantine_malformed_lines(lines, file_formats).write.mode("overwrite").parquet(quarantine_path)
