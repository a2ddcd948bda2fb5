"""The graph value: an immutable pair of DataFrames.

``vertices`` holds one row per vertex id plus attribute columns; ``edges`` holds
``src`` and ``dst`` plus attribute columns.  Edges are a bag: parallel edges and
self-loops are kept and never deduplicated implicitly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    @property
    def vertex_attributes(self) -> list[str]:
        return [c for c in self.vertices.columns if c != "id"]

    @property
    def edge_attributes(self) -> list[str]:
        return [c for c in self.edges.columns if c not in ("src", "dst")]

    def with_edges(self, edges: DataFrame) -> "Graph":
        """The same vertex table beside another edge table (a subgraph keeps every vertex)."""
        return Graph(self.vertices, edges)

    def with_vertices(self, vertices: DataFrame) -> "Graph":
        return Graph(vertices, self.edges)


def build_graph(
    vertex_rows: DataFrame,
    edges: DataFrame,
    defaults: dict[str, Column] | None = None,
) -> Graph:
    """Pair vertex rows with edges.

    The vertex table gets exactly one row per id: a repeated id keeps its
    smallest attribute tuple (nulls lowest, strings by code point), and edge
    endpoints with no vertex row are added with ``defaults`` (null when not
    given).  Endpoints shrink to their distinct ids before they cross the
    network, so only these meet the vertex rows, however many edges there are.
    """
    attrs = [c for c in vertex_rows.columns if c != "id"]
    defaults = defaults or {}
    if not attrs:
        ids = vertex_rows.select("id").unionByName(_endpoint_ids(edges)).distinct()
        return Graph(ids, edges)
    kept = vertex_rows.groupBy("id").agg(F.min(F.struct(*attrs)).alias("_attrs"))
    merged = kept.join(_endpoint_ids(edges).distinct(), "id", "full_outer")
    cols = []
    for a in attrs:
        value = F.col(f"_attrs.{a}")
        if a in defaults:
            value = F.when(F.col("_attrs").isNull(), defaults[a]).otherwise(value)
        cols.append(value.alias(a))
    return Graph(merged.select("id", *cols), edges)


def _endpoint_ids(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))
