"""Queries over graph text files held as a line table (``graph_lines``).

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame.  Beside each query stands its definition in SQL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from edgeframe.operators.structure import triplets
from edgeframe.session import checkpoint_root
from edgeframe.sources import readers, sinks, validate
from edgeframe.sources.lines import drop_comment_lines as _drop_comment_lines
from edgeframe.sources.lines import line_table
from edgeframe.sources.lines import read_lines as _read_lines

DEFAULT_LINES_FILE = "members_vertices.txt"

READ_LINES_SQL = "SELECT line_no, line FROM graph_lines WHERE file = 'members_vertices.txt'"


def read_lines(spark: SparkSession, tables_dir: str, file: str = DEFAULT_LINES_FILE) -> DataFrame:
    """Every line of one file, unchanged, comments and empty lines included."""
    return _read_lines(line_table(spark, tables_dir), file)


DROP_COMMENT_LINES_SQL = (
    "SELECT line_no, line FROM graph_lines "
    "WHERE file = 'members_vertices.txt' AND length(line) > 0 AND NOT starts_with(line, '#')"
)


def drop_comment_lines(spark: SparkSession, tables_dir: str, file: str = DEFAULT_LINES_FILE) -> DataFrame:
    return _drop_comment_lines(_read_lines(line_table(spark, tables_dir), file))


def _also_written(table: DataFrame, out_dir: str | None) -> DataFrame:
    """The table, also written to ``out_dir`` if given; a malformed line fails the write and leaves no table."""
    if out_dir:
        sinks.write_table(table, out_dir)
    return table


def _fields_sql(file: str) -> str:
    return (
        "WITH d AS (SELECT line_no, string_split(rtrim(line, ' '), ' ') AS f FROM graph_lines "
        f"WHERE file = '{file}' AND length(line) > 0 AND NOT starts_with(line, '#')) "
    )


READ_PERSON_VERTICES_SQL = _fields_sql("members_vertices.txt") + (
    "SELECT line_no, CAST(f[1] AS BIGINT) AS id, f[2] AS name, CAST(f[3] AS INTEGER) AS age FROM d"
)


def read_person_vertices(
    spark: SparkSession, tables_dir: str, file: str = "members_vertices.txt", out_dir: str | None = None
) -> DataFrame:
    return _also_written(readers.read_person_vertices(line_table(spark, tables_dir), file), out_dir)


READ_LABELED_EDGES_SQL = _fields_sql("ties_edges.txt") + (
    "SELECT line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, f[3] AS label FROM d"
)


def read_labeled_edges(
    spark: SparkSession, tables_dir: str, file: str = "ties_edges.txt", out_dir: str | None = None
) -> DataFrame:
    return _also_written(readers.read_labeled_edges(line_table(spark, tables_dir), file), out_dir)


READ_NAMED_VERTICES_SQL = _fields_sql("towns_vertices.txt") + (
    "SELECT line_no, CAST(f[1] AS BIGINT) AS id, f[2] AS name FROM d"
)


def read_named_vertices(
    spark: SparkSession, tables_dir: str, file: str = "towns_vertices.txt", out_dir: str | None = None
) -> DataFrame:
    return _also_written(readers.read_named_vertices(line_table(spark, tables_dir), file), out_dir)


READ_WEIGHTED_EDGES_SQL = _fields_sql("routes_edges.txt") + (
    "SELECT line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, CAST(f[3] AS DOUBLE) AS weight FROM d"
)


def read_weighted_edges(
    spark: SparkSession, tables_dir: str, file: str = "routes_edges.txt", out_dir: str | None = None
) -> DataFrame:
    return _also_written(readers.read_weighted_edges(line_table(spark, tables_dir), file), out_dir)


READ_VALUE_VERTICES_SQL = _fields_sql("scores_vertices.txt") + (
    "SELECT line_no, CAST(f[1] AS BIGINT) AS id, CAST(f[2] AS INTEGER) AS value FROM d"
)


def read_value_vertices(
    spark: SparkSession, tables_dir: str, file: str = "scores_vertices.txt", out_dir: str | None = None
) -> DataFrame:
    return _also_written(readers.read_value_vertices(line_table(spark, tables_dir), file), out_dir)


READ_PLAIN_EDGES_SQL = _fields_sql("scores_edges.txt") + (
    "SELECT line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, 0 AS attr FROM d"
)


def read_plain_edges(
    spark: SparkSession, tables_dir: str, file: str = "scores_edges.txt", out_dir: str | None = None
) -> DataFrame:
    return _also_written(readers.read_plain_edges(line_table(spark, tables_dir), file), out_dir)


LOAD_EDGE_LIST_SQL = """
WITH d AS (
  SELECT line_no, regexp_split_to_array(regexp_replace(line, '^\\s+', ''), '\\s+') AS f
  FROM graph_lines WHERE file = 'cites_edges.txt' AND length(line) > 0 AND NOT starts_with(line, '#'))
SELECT line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, 1 AS attr FROM d
"""


def load_edge_list(
    spark: SparkSession, tables_dir: str, file: str = "cites_edges.txt", vertices_dir: str | None = None, edges_dir: str | None = None
) -> DataFrame:
    """The edge table of a graph loaded from an edge list alone.

    With ``vertices_dir`` and ``edges_dir``, the vertex table and the edge table are written there.
    """
    graph = readers.load_edge_list(line_table(spark, tables_dir), file)
    _also_written(graph.vertices, vertices_dir)
    return _also_written(graph.edges, edges_dir)


def load_graph_from_paths(
    spark: SparkSession, tables_dir: str, vertex_path: str | None = None, edge_path: str | None = None, kind: str = "person", vertices_dir: str | None = None
) -> DataFrame:
    """The edges of a graph loaded from two text files, with the attributes of both ends.

    Without paths, the lines of the members and ties files are first put into text files in the checkpoint
    folder.  ``kind`` is ``person``, ``town`` or ``value``.  With ``vertices_dir``, the vertex table, which
    also has the vertices on no edge, is written there.
    """
    root = f"{checkpoint_root(spark)}/graph-files-{uuid.uuid4().hex}"

    def exported(file: str) -> str:
        _read_lines(line_table(spark, tables_dir), file).select("line").write.text(f"{root}/{file}")
        return f"{root}/{file}"

    graph = readers.load_graph_files(spark, vertex_path or exported("members_vertices.txt"), edge_path or exported("ties_edges.txt"), kind)
    _also_written(graph.vertices, vertices_dir)
    ends = [f"{end}_{a}" for end in ("src", "dst") for a in graph.vertex_attributes]
    return triplets(graph).select("src", "dst", *graph.edge_attributes, *ends)


# A field is a plain decimal number of its type: the pattern, then a cast that must succeed.
_LONG = "(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"
_INT = "(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"
_DOUBLE = "(regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AND TRY_CAST({x} AS DOUBLE) IS NOT NULL)"


def _ok(kind: str, i: int) -> str:
    x = f"f[{i}]"
    return f"coalesce({kind.format(x=x)}, false)"


CHECKED_LINES_SQL = f"""
WITH l AS (
  SELECT file, line_no, line, length(line) > 0 AND NOT starts_with(line, '#') AS data,
         CASE WHEN file = 'cites_edges.txt'
              THEN regexp_split_to_array(regexp_replace(line, '^\\s+', ''), '\\s+')
              ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM graph_lines),
c AS (
  SELECT file, line_no, line, data,
    data AND NOT CASE
      WHEN file IN ('members_vertices.txt', 'imports_vertices.txt')
        THEN {_ok(_LONG, 1)} AND f[2] IS NOT NULL AND {_ok(_INT, 3)}
      WHEN file = 'towns_vertices.txt' THEN {_ok(_LONG, 1)} AND f[2] IS NOT NULL
      WHEN file = 'scores_vertices.txt' THEN {_ok(_LONG, 1)} AND {_ok(_INT, 2)}
      WHEN file IN ('ties_edges.txt', 'scores_edges.txt', 'cites_edges.txt') THEN {_ok(_LONG, 1)} AND {_ok(_LONG, 2)}
      WHEN file = 'routes_edges.txt' THEN {_ok(_LONG, 1)} AND {_ok(_LONG, 2)} AND {_ok(_DOUBLE, 3)}
      ELSE true END AS malformed
  FROM l)
"""

VALIDATE_GRAPH_FILES_SQL = CHECKED_LINES_SQL + """
SELECT file, count(*) AS lines, count(*) FILTER (WHERE NOT data) AS skipped_lines,
       count(*) FILTER (WHERE data) AS data_lines, count(*) FILTER (WHERE malformed) AS malformed_lines
FROM c GROUP BY file
"""


def validate_graph_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.validate_graph_files(line_table(spark, tables_dir))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every malformed line with where it came from and why; with ``out_dir``, written there as a table."""
    return _also_written(validate.quarantine_malformed_lines(line_table(spark, tables_dir)), out_dir)


def write_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report lines of the file check, one per graph file; with ``out_dir``, written there as text files."""
    summary = validate.validate_graph_files(line_table(spark, tables_dir))
    lines = sinks.report_lines(
        summary,
        "%s: %d lines, %d skipped, %d data, %d malformed",
        "file",
        "lines",
        "skipped_lines",
        "data_lines",
        "malformed_lines",
    )
    if out_dir:
        lines.write.mode("overwrite").text(out_dir)
    return lines
