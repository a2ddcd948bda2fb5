"""Text lines as a table: (file, line_no, line).

Graph files are plain text, one record per line.  A line table keeps each line
with its file and its position in that file, so readers can report where a
bad line came from and order-dependent operators can use file order.  Lines
are held in the ``graph_lines`` table, or read from text files with
``text_file_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeframe.tables import read_table


def line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graph_lines").select("file", "line_no", "line")


def read_lines(lines: DataFrame, file: str) -> DataFrame:
    """Every line of one file (matched exactly), unchanged, empty and comment lines included."""
    return lines.where(F.col("file") == F.lit(file)).select("line_no", "line")


def is_data_line(line) -> object:
    """Neither empty nor starting with '#'.  A line of spaces is data; so is '  # x'."""
    return (F.length(line) > 0) & ~line.startswith("#")


def drop_comment_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_data_line(F.col("line")))


def text_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, line, path) for text files, numbering lines from 1 in file order.

    ``file`` is the bare file name, by which readers and checks know a file's
    format; ``path`` tells files of the same name in other folders apart.

    Files are read in parallel splits.  Within a split, rows keep file order and
    ``monotonically_increasing_id`` grows by one per row, so a line's place
    inside its split is its id minus the split's smallest id.  Splits are
    small in number next to lines: their counts are summed in split order per
    file (a window over one row per split) to give each split's first line
    number, and joined back on (file, split start).
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("path", "_split").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(splits, ["path", "_split"], "inner")
    return numbered.select(
        "file", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long").alias("line_no"), "line", "path"
    )
