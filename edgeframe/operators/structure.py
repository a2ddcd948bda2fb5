"""Whole-graph listings and counts: vertices, edges, triplets and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.graph import Graph
from edgeframe.operators.skew import frequent_keys, salted_join


def num_vertices(graph: Graph) -> DataFrame:
    return graph.vertices.agg(F.count(F.lit(1)).alias("vertices"))


def num_edges(graph: Graph) -> DataFrame:
    return graph.edges.agg(F.count(F.lit(1)).alias("edges"))


def side(vertices: DataFrame, role: str, attrs: list[str] | None = None) -> DataFrame:
    """The vertex table keyed by ``role`` (``src`` or ``dst``) with prefixed attribute names."""
    attrs = [c for c in vertices.columns if c != "id"] if attrs is None else attrs
    return vertices.select(F.col("id").alias(role), *[F.col(a).alias(f"{role}_{a}") for a in attrs])


def attach(
    edges: DataFrame,
    vertices: DataFrame,
    role: str,
    attrs: list[str] | None = None,
    how: str = "left",
    hot: list | None = None,
) -> DataFrame:
    """Edges with the attributes of their ``role`` endpoint, as ``<role>_<attr>`` columns.

    The vertex table has one row per id, so each edge gets at most one match;
    hot endpoints are salted so no task receives all of their edges.  ``hot`` names
    them where they are known, from ``frequent_keys``.
    """
    return salted_join(edges, side(vertices, role, attrs), role, how, hot=hot)


def triplets(graph: Graph, attrs: list[str] | None = None, hot_source: DataFrame | None = None) -> DataFrame:
    """Every edge with both endpoints' attributes: exactly one row per edge.

    One scan of ``hot_source`` (by default the edges) finds the hot vertices of both ends.
    """
    hot = frequent_keys(graph.edges if hot_source is None else hot_source, ["src", "dst"])
    with_src = attach(graph.edges, graph.vertices, "src", attrs, hot=hot["src"])
    return attach(with_src, graph.vertices, "dst", attrs, hot=hot["dst"])


def dangling_endpoints(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Edge endpoints with no vertex row, with their use as source and as target.

    Endpoint uses are aggregated first (partial aggregation absorbs hot ids),
    so the anti join compares one row per endpoint with the vertex ids.
    """
    uses = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("s"), F.lit(0).alias("d")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("s"), F.lit(1).alias("d")),
            )
        ).alias("u")
    ).select("u.*")
    per_id = uses.groupBy("id").agg(F.sum("s").cast("long").alias("as_src"), F.sum("d").cast("long").alias("as_dst"))
    return per_id.join(vertex_ids.select("id"), "id", "left_anti")


def duplicate_vertex_ids(vertex_rows: DataFrame) -> DataFrame:
    """Ids with two or more rows, their number of distinct attribute tuples and the tuple kept."""
    attrs = [c for c in vertex_rows.columns if c != "id"]
    tuple_ = F.struct(*attrs)
    found = vertex_rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(tuple_).alias("variants"),
        F.min(tuple_).alias("_kept"),
    )
    return found.where(F.col("rows") >= 2).select(
        "id", "rows", "variants", *[F.col(f"_kept.{a}").alias(f"kept_{a}") for a in attrs]
    )


def merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """One row per (src, dst): the number of edges as ``weight``, their labels, and their first and last time.

    ``labels`` holds each different label once, in ascending order; there are few
    of them, so a much-used pair stays one small row.
    """
    return edges.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("weight"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
