"""Neighbourhoods: who is joined to whom, in either direction.

The row forms (``neighbor_pairs``, ``neighbor_multiplicity``,
``mutual_link_pairs``) scale with the edge table.  The list forms
(``collect_neighbors``, ``distinct_neighbors``) put every neighbour of a
vertex into one array, so a vertex on many edges yields one large row; they
first reduce edges to (vertex, neighbour, multiplicity) pairs so that parallel
edges cost nothing extra, and attach neighbour attributes with a salted join.
``neighbor_parts`` gives the same lists in parts of bounded size, for graphs with hubs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.graph import Graph
from edgeframe.operators.parts import PART_SIZE, in_parts
from edgeframe.operators.skew import salted_join
from edgeframe.session import spread


def _both_directions(edges: DataFrame) -> DataFrame:
    """(id, neighbor_id) once per edge end: an edge u->v gives (u, v) and (v, u)."""
    return edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("dst").alias("neighbor_id")),
                F.struct(F.col("dst").alias("id"), F.col("src").alias("neighbor_id")),
            )
        ).alias("p")
    ).select("p.*")


def neighbor_multiplicity(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per ordered pair joined by an edge either way, with the number of such edges.

    A self-loop gives (v, v) with count 2; every pair appears in both orders.  Edges
    are counted once per pair and turned both ways only then, so half as many rows are grouped.
    ``partitions`` is for more edges than the session's shuffle partitions hold well.
    """
    turn = F.coalesce(F.col("src") > F.col("dst"), F.col("dst").isNull())  # the smaller end first, null before all
    ends = edges.select(F.when(turn, F.col("dst")).otherwise(F.col("src")).alias("a"), F.when(turn, F.col("src")).otherwise(F.col("dst")).alias("b"))
    counts = spread(ends, partitions, "a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))

    def entry(id_: str, neighbor: str, n: Column) -> Column:
        return F.struct(F.col(id_).alias("id"), F.col(neighbor).alias("neighbor_id"), n.alias("edges"))

    loop = F.array(entry("a", "b", F.col("n") * 2))
    both = F.array(entry("a", "b", F.col("n")), entry("b", "a", F.col("n")))
    return counts.select(F.explode(F.when(F.col("a").eqNullSafe(F.col("b")), loop).otherwise(both)).alias("p")).select("p.*")


def _neighbor_entries(graph: Graph, hot_source: DataFrame | None, partitions: int | None) -> DataFrame:
    pairs = neighbor_multiplicity(graph.edges, partitions)
    attrs = graph.vertex_attributes
    nbr = graph.vertices.select(F.col("id").alias("neighbor_id"), *attrs)
    hot = None
    if hot_source is not None:
        hot = _both_directions(hot_source.select("src", "dst")).select("neighbor_id")
    with_attrs = salted_join(pairs, nbr, "neighbor_id", "left", hot_source=hot)
    return with_attrs.select(
        "id", "edges", F.struct(F.col("neighbor_id").alias("id"), *[F.col(a) for a in attrs]).alias("n")
    )


def _lists(graph: Graph, entries: DataFrame, value) -> DataFrame:
    lists = entries.groupBy("id").agg(F.array_sort(value).alias("neighbors"))
    joined = graph.vertices.select("id").join(lists, "id", "left")
    empty = F.array().cast(lists.schema["neighbors"].dataType)
    return joined.select("id", F.coalesce("neighbors", empty).alias("neighbors"))


def collect_neighbors(graph: Graph, hot_source: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Per vertex, one (id, attributes) entry per incident edge end, both directions.

    Entries are sorted (id first, nulls first); a self-loop lists the vertex
    twice; an isolated vertex gets an empty list.
    """
    entries = _neighbor_entries(graph, hot_source, partitions)
    value = F.flatten(F.collect_list(F.array_repeat(F.col("n"), F.col("edges").cast("int"))))
    return _lists(graph, entries, value)


def distinct_neighbors(graph: Graph, hot_source: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Per vertex, each distinct neighbour once, sorted by id; isolated vertices get an empty list."""
    entries = _neighbor_entries(graph, hot_source, partitions)
    return _lists(graph, entries, F.collect_list("n"))


def neighbor_parts(
    graph: Graph, size: int = PART_SIZE, hot_source: DataFrame | None = None, partitions: int | None = None
) -> DataFrame:
    """(id, part, neighbors): each distinct neighbour once, in lists of at most ``size``.

    An entry holds the neighbour's id, the number of edges to or from it and its
    attributes.  An isolated vertex has no row.
    """
    entry = F.struct("n.id", "edges", *[F.col(f"n.{a}") for a in graph.vertex_attributes])
    entries = _neighbor_entries(graph, hot_source, partitions).select("id", entry.alias("neighbor"))
    return in_parts(entries, "id", "neighbor", size, neighbor_multiplicity(graph.edges, partitions), partitions)


def neighbor_ids(graph: Graph) -> DataFrame:
    """Per vertex, the ascending list of distinct neighbour ids (empty when isolated)."""
    pairs = _both_directions(graph.edges).distinct()
    lists = pairs.groupBy("id").agg(F.array_sort(F.collect_list("neighbor_id")).alias("neighbor_ids"))
    joined = graph.vertices.select("id").join(lists, "id", "left")
    empty = F.array().cast("array<bigint>")
    return joined.select("id", F.coalesce("neighbor_ids", empty).alias("neighbor_ids"))


def mutual_link_pairs(edges: DataFrame) -> DataFrame:
    """Pairs a < b with edges both ways, and the number of edges in each direction."""
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    counts = (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(a.alias("a"), b.alias("b"))
        .agg(
            F.count(F.when(F.col("src") < F.col("dst"), F.lit(1))).alias("a_to_b"),
            F.count(F.when(F.col("src") > F.col("dst"), F.lit(1))).alias("b_to_a"),
        )
    )
    return counts.where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
