"""Graphs built from stored tables.

Three graphs come from Parquet tables kept side by side in one folder:

* the social graph: ``people`` (id, name, age) and ``links`` (link_id, src,
  dst, label, created_at).  A link is one ``link_id``; rows repeated with the
  same link_id are copies and count once.
* the road graph: ``places`` (id, name) and ``roads`` (road_id, src, dst,
  weight).  Roads without a weight are not edges.
* the value graph: ``node_values`` (id, value) over the links; every vertex
  starts at its value, or 0 when it has none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.graph import Graph, build_graph
from edgeframe.session import partitions_for, spread


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


LINK_ATTRIBUTES = ("label", "created_at")


def social_edges(spark: SparkSession, tables_dir: str, attributes: Sequence[str] = LINK_ATTRIBUTES) -> DataFrame:
    """One row per link: its id, ends and ``attributes``.

    Copies share a link_id and are equal in every column, so they go by hashing
    the columns asked for; no others are read.  Many links go to more tasks than few.
    """
    links = read_table(spark, tables_dir, "links").select("link_id", "src", "dst", *attributes)
    return spread(links, link_partitions(spark, tables_dir), "link_id").distinct()


def link_partitions(spark: SparkSession, tables_dir: str) -> int | None:
    """The partitions for a grouping of all links, from the row count in the files' footers; None for the session's number."""
    return partitions_for(spark, read_table(spark, tables_dir, "links").count())


def people_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people").select("id", "name", "age")


def social_graph(spark: SparkSession, tables_dir: str, attributes: Sequence[str] = LINK_ATTRIBUTES) -> Graph:
    """People plus link endpoints missing from people, one row per id; distinct links as edges."""
    links = read_table(spark, tables_dir, "links")
    graph = build_graph(people_rows(spark, tables_dir), links.select("src", "dst"))
    return Graph(graph.vertices, social_edges(spark, tables_dir, attributes))


def road_graph(spark: SparkSession, tables_dir: str) -> Graph:
    """Places plus road endpoints missing from places; roads with a weight as directed edges."""
    roads = read_table(spark, tables_dir, "roads").select("road_id", "src", "dst", "weight")
    places = read_table(spark, tables_dir, "places").select("id", "name")
    graph = build_graph(places, roads.select("src", "dst"))
    return Graph(graph.vertices, roads.where(F.col("weight").isNotNull()))


def value_graph(spark: SparkSession, tables_dir: str) -> Graph:
    """node_values over the distinct links; a vertex without a value starts at 0."""
    values = read_table(spark, tables_dir, "node_values").select("id", "value")
    edges = social_edges(spark, tables_dir, [])
    links = read_table(spark, tables_dir, "links").select("src", "dst")
    graph = build_graph(values, links)
    vertices = graph.vertices.select("id", F.coalesce("value", F.lit(0)).alias("value"))
    return Graph(vertices, edges)
