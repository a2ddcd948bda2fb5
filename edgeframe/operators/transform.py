"""Row-wise maps and subgraphs.

A subgraph keeps the full vertex table beside a filtered edge table.  Edge
filters that read endpoint attributes are semi-joins against the (salted) set
of qualifying vertex ids, so no attribute is carried past the filter.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.coin import trust_label
from edgeframe.functions.text import name_length, relationship_sentence, vertex_label
from edgeframe.graph import Graph
from edgeframe.operators.skew import frequent_keys, salted_join
from edgeframe.operators.structure import attach, triplets


def transform_graph(
    graph: Graph,
    vertex_columns: Mapping[str, Column],
    edge_columns: Mapping[str, Column],
    condition: Column,
    hot_source: DataFrame | None = None,
) -> Graph:
    """The graph with new columns, and of its edges those that meet ``condition``.

    ``vertex_columns`` are computed from a vertex; ``edge_columns`` from an edge
    and the attributes of both its ends, named ``src_<attribute>`` and
    ``dst_<attribute>``; ``condition`` may use all of these.  Where it is null
    the edge goes.  All vertices stay.
    """
    vertices = graph.vertices.withColumns(dict(vertex_columns))
    edges = triplets(graph.with_vertices(vertices), hot_source=hot_source)
    return Graph(vertices, edges.withColumns(dict(edge_columns)).where(condition))


def map_vertices(graph: Graph) -> DataFrame:
    """Vertices with ``name_length``, the code points in the stored name."""
    return graph.vertices.withColumn("name_length", name_length(F.col("name")))


def vertex_labels(graph: Graph) -> DataFrame:
    return graph.vertices.select("id", vertex_label(F.col("id"), F.col("name"), F.col("age")).alias("label"))


def square_values(values: DataFrame) -> DataFrame:
    """Each value times itself as a 64-bit integer; widening first means it never wraps."""
    v = F.col("value").cast("long")
    return values.select("id", (v * v).alias("squared"))


def describe_relationships(graph: Graph, sep1: str = " is the ", sep2: str = " of ", hot_source=None) -> DataFrame:
    t = triplets(graph, ["name"], hot_source=hot_source)
    return t.select("link_id", relationship_sentence(F.col("src_name"), F.col("label"), F.col("dst_name"), sep1, sep2).alias("sentence"))


def subgraph_by_edge(graph: Graph, label: str = "follows") -> Graph:
    """Edges whose label equals ``label`` exactly (null never matches); all vertices stay."""
    return graph.with_edges(graph.edges.where(F.col("label") == F.lit(label)))


def subgraph_by_endpoints(graph: Graph, min_length: int = 3, hot_source: DataFrame | None = None) -> Graph:
    """Edges whose source and target names both have more than ``min_length`` code points."""
    long_ids = graph.vertices.where(name_length(F.col("name")) > F.lit(min_length)).select("id")
    kept = graph.edges
    for end, hot in frequent_keys(kept if hot_source is None else hot_source, ["src", "dst"]).items():
        kept = salted_join(kept, long_ids.select(F.col("id").alias(end)), end, "inner", hot=hot)
    return graph.with_edges(kept)


def random_edge_labels(edges: DataFrame, seed: int, key: str = "link_id") -> DataFrame:
    """``trust``: 'trusts' or 'distrusts' by a fair coin fixed by seed and the edge key."""
    return edges.withColumn("trust", trust_label(seed, F.col(key)))


def trusted_subgraph(graph: Graph, seed: int, key: str = "link_id") -> Graph:
    """The edges the seeded coin labels 'trusts'; all vertices stay."""
    return graph.with_edges(graph.edges.where(trust_label(seed, F.col(key)) == F.lit("trusts")))


def map_triplets(graph: Graph, seed: int, key: str = "link_id", hot_source: DataFrame | None = None) -> DataFrame:
    """Each edge's attribute replaced by a seeded trust label and a long-source-name flag."""
    hot = frequent_keys(graph.edges if hot_source is None else hot_source, ["src"])["src"]
    with_src = attach(graph.edges, graph.vertices, "src", ["name"], hot=hot)
    return with_src.select(
        key,
        "src",
        "dst",
        trust_label(seed, F.col(key)).alias("trust"),
        F.coalesce(name_length(F.col("src_name")) > F.lit(4), F.lit(False)).alias("long_source_name"),
    )
