"""Typed readers and graph loaders for graph text files.

Every reader keeps the data lines of one file (not empty, not starting with
'#'), parses them with a fixed line format and fails the job on the first
malformed line, so a bad file never yields partial output.  Loaders pair a
vertex file with an edge file into a ``Graph``; one vertex file may serve
several edge files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.graph import Graph, build_graph
from edgeframe.sources import formats
from edgeframe.sources.lines import drop_comment_lines, read_lines


def read_format(lines: DataFrame, file: str, fmt: formats.LineFormat) -> DataFrame:
    """(line_no, fields...) for each data line of ``file``; a malformed line fails the job."""
    data = drop_comment_lines(read_lines(lines, file))
    return formats.fail_on_problem(formats.parse(data, fmt), file).drop("line")


def read_person_vertices(lines: DataFrame, file: str = "members_vertices.txt") -> DataFrame:
    return read_format(lines, file, formats.PERSON_VERTICES)


def read_labeled_edges(lines: DataFrame, file: str = "ties_edges.txt") -> DataFrame:
    return read_format(lines, file, formats.LABELED_EDGES)


def read_named_vertices(lines: DataFrame, file: str = "towns_vertices.txt") -> DataFrame:
    return read_format(lines, file, formats.NAMED_VERTICES)


def read_weighted_edges(lines: DataFrame, file: str = "routes_edges.txt") -> DataFrame:
    return read_format(lines, file, formats.WEIGHTED_EDGES)


def read_value_vertices(lines: DataFrame, file: str = "scores_vertices.txt") -> DataFrame:
    return read_format(lines, file, formats.VALUE_VERTICES)


def read_plain_edges(lines: DataFrame, file: str = "scores_edges.txt") -> DataFrame:
    """(line_no, src, dst, attr) with the edge attribute always 0."""
    return read_format(lines, file, formats.PLAIN_EDGES).withColumn("attr", F.lit(0))


def read_edge_list(lines: DataFrame, file: str = "cites_edges.txt") -> DataFrame:
    """(line_no, src, dst, attr = 1) from a list split on any white space."""
    return read_format(lines, file, formats.EDGE_LIST).withColumn("attr", F.lit(1))


def load_edge_list(lines: DataFrame, file: str = "cites_edges.txt") -> Graph:
    """A graph from an edge list alone: every endpoint once, vertex and edge attributes 1."""
    edges = read_edge_list(lines, file)
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return Graph(ids.withColumn("attr", F.lit(1)), edges)


def load_person_graph(
    lines: DataFrame, vertex_file: str = "members_vertices.txt", edge_file: str = "ties_edges.txt"
) -> Graph:
    """People (id, name, age) with labelled edges; edge endpoints without a line get null attributes."""
    people = read_person_vertices(lines, vertex_file).select("id", "name", "age")
    return build_graph(people, read_labeled_edges(lines, edge_file))


def load_town_graph(
    lines: DataFrame, vertex_file: str = "towns_vertices.txt", edge_file: str = "routes_edges.txt"
) -> Graph:
    towns = read_named_vertices(lines, vertex_file).select("id", "name")
    return build_graph(towns, read_weighted_edges(lines, edge_file))


def load_value_graph(
    lines: DataFrame, vertex_file: str = "scores_vertices.txt", edge_file: str = "scores_edges.txt"
) -> Graph:
    """Integer-valued vertices; an endpoint without a vertex line starts at 0."""
    values = read_value_vertices(lines, vertex_file).select("id", "value")
    return build_graph(values, read_plain_edges(lines, edge_file), defaults={"value": F.lit(0)})


#: Formats of the vertex and the edge file of each kind of graph, and the attributes of missing endpoints.
GRAPH_KINDS = {
    "person": (formats.PERSON_VERTICES, formats.LABELED_EDGES, {}),
    "town": (formats.NAMED_VERTICES, formats.WEIGHTED_EDGES, {}),
    "value": (formats.VALUE_VERTICES, formats.PLAIN_EDGES, {"value": 0}),
}


def load_graph_files(spark: SparkSession, vertex_path: str, edge_path: str, kind: str = "person") -> Graph:
    """A graph from the paths of two text files (or folders of such) of any name.

    ``kind`` is ``person``, ``town`` or ``value``.  A malformed line fails whatever reads the graph.
    """
    vertex_format, edge_format, defaults = GRAPH_KINDS[kind]

    def read(path: str, fmt: formats.LineFormat) -> DataFrame:
        lines = drop_comment_lines(spark.read.text(path).select(F.col("value").alias("line")))
        return formats.fail_on_problem(formats.parse(lines, fmt), path).drop("line")

    return build_graph(read(vertex_path, vertex_format), read(edge_path, edge_format), {k: F.lit(v) for k, v in defaults.items()})
