"""Per-vertex distinct-neighbour counts that stay balanced when one vertex is hot.

A register sketch such as HyperLogLog cannot keep a 5% bound for small counts:
one register collision among twelve neighbours is already 8% off, and a sketch
per (map task, vertex) is kilobytes even when the vertex has two neighbours.
Counting exactly in two stages is both tighter and cheaper to shuffle:

1. ``neighbor_multiplicity`` groups by the pair of ends, so a vertex touching a
   third of all edges is spread over every reducer;
2. ``count`` per vertex is combined map-side, so the second shuffle carries one
   partial count per (task, vertex).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.operators.neighbors import neighbor_multiplicity


def distinct_neighbor_counts(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """(id, neighbors): distinct ids linked to id either way (a self-loop counts itself)."""
    pairs = neighbor_multiplicity(edges, partitions)
    return pairs.groupBy("id").agg(F.count(F.lit(1)).cast("double").alias("neighbors"))
