"""Degrees: edge counts per vertex, computed from the edge table alone.

Every degree is a grouped count with partial aggregation, so a vertex on a
large share of the edges is summed inside each map task before the shuffle.
No vertex table is joined unless zero degrees must be listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.graph import Graph


def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edges per vertex; a vertex with none has no row."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Outgoing edges per vertex; a vertex with none has no row."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """In plus out per vertex; a self-loop counts twice; a vertex with none has no row."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def all_degrees(graph: Graph) -> DataFrame:
    """In-, out- and total degree of every vertex, zeros included (one aggregation, one join)."""
    ends = graph.edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    ).select("e.*")
    counts = ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"), F.sum("o").cast("long").alias("out_degree"))
    joined = graph.vertices.select("id").join(counts, "id", "left")
    in_d = F.coalesce("in_degree", F.lit(0).cast("long"))
    out_d = F.coalesce("out_degree", F.lit(0).cast("long"))
    return joined.select("id", in_d.alias("in_degree"), out_d.alias("out_degree"), (in_d + out_d).alias("degree"))


def degree_distribution(graph: Graph) -> DataFrame:
    """Number of vertices per total degree, isolated vertices counted at degree 0."""
    return (
        all_degrees(graph)
        .groupBy("degree")
        .agg(F.count(F.lit(1)).alias("vertices"))
    )
