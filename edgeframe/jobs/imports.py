"""Merging a delivery of members into the members file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.sources import formats, sinks
from edgeframe.sources.lines import drop_comment_lines


def merge_imports(
    lines: DataFrame,
    members_file: str = "members_vertices.txt",
    imports_file: str = "imports_vertices.txt",
    out_dir: str | None = None,
) -> DataFrame:
    """(id, name, age, status), one row per id with a well-formed line in either file.

    An imported member replaces the one on file; ``status`` says whether that
    ``added``, ``changed`` or left it ``unchanged``, or whether the member was
    ``kept`` for lack of an import.  Within a file a repeated id keeps its smallest
    name, then age.  With ``out_dir``, writes the merged members and, as a table
    of their own, the malformed lines.
    """
    data = drop_comment_lines(lines.where(F.col("file").isin(members_file, imports_file)))
    parsed = formats.parse(data, formats.PERSON_VERTICES)
    imported = F.col("file") == imports_file
    values = F.struct("name", "age")
    merged = (
        parsed.where(F.col("problem").isNull())
        .groupBy("id")
        .agg(F.min(F.when(imported, values)).alias("new"), F.min(F.when(~imported, values)).alias("old"))
    )
    status = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "kept")
        .when(F.col("new") == F.col("old"), "unchanged")
        .otherwise("changed")
    )
    kept = F.coalesce("new", "old")
    result = merged.select("id", kept["name"].alias("name"), kept["age"].alias("age"), status.alias("status"))
    if out_dir:
        sinks.write_table(parsed.where(F.col("problem").isNotNull()).select("file", "line_no", "line"), f"{out_dir}/malformed_lines")
        sinks.write_table(result, f"{out_dir}/members")
        result = result.sparkSession.read.parquet(f"{out_dir}/members")
    return result
