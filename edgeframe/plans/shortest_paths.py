"""Weighted shortest paths from one source, with the full route.

Relaxation runs from the source along directed edges with non-negative
weights.  A vertex's state is the struct (distance, hops, route ids), and a
message replaces it only when strictly smaller in that order: less distance,
then fewer edges, then the lexicographically smaller id list.  Because
``min`` over structs gives that same order, ties resolve identically
whatever order messages arrive in.  Routes carry ids only; names are attached
once at the end.  Parallel edges reduce to their lightest weight and
self-loops (which never shorten a path) are dropped before the loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.text import ROUTE_SEPARATOR, route_stop
from edgeframe.graph import Graph
from edgeframe.operators.skew import salted_join
from edgeframe.plans.propagate import VertexProgram, propagate
from edgeframe.plans.rounds import RoundResult

INFINITY = float("inf")


def _lightest_edges(graph: Graph) -> Graph:
    edges = (
        graph.edges.where(F.col("weight").isNotNull() & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"))
    )
    return graph.with_edges(edges)


def shortest_paths(graph: Graph, source: int = 1, state_dir: str | None = None, max_rounds: int | None = None) -> RoundResult:
    """State (id, distance, hops, route_ids) of every vertex: +inf and [] when unreachable."""
    at_source = F.col("id") == F.lit(source)
    best = F.struct(F.col("distance"), F.col("hops"), F.col("route_ids"))
    program = VertexProgram(
        initial={
            "distance": F.when(at_source, F.lit(0.0)).otherwise(F.lit(INFINITY)),
            "hops": F.when(at_source, F.lit(0)).otherwise(F.lit(0)),
            "route_ids": F.when(at_source, F.array(F.col("id"))).otherwise(F.array().cast("array<bigint>")),
        },
        message=F.struct(
            (F.col("src_distance") + F.col("weight")).alias("distance"),
            (F.col("src_hops") + 1).alias("hops"),
            F.array_append(F.col("src_route_ids"), F.col("dst")).alias("route_ids"),
        ),
        merge=F.min,
        apply={
            "distance": F.when(F.col("msg") < best, F.col("msg.distance")).otherwise(F.col("distance")),
            "hops": F.when(F.col("msg") < best, F.col("msg.hops")).otherwise(F.col("hops")),
            "route_ids": F.when(F.col("msg") < best, F.col("msg.route_ids")).otherwise(F.col("route_ids")),
        },
        activate="changed",
        initially_active=at_source,
    )
    return propagate(_lightest_edges(graph), program, max_rounds, state_dir, name="shortest-paths")


def shortest_distances(
    graph: Graph, source: int = 1, state_dir: str | None = None, max_rounds: int | None = None
) -> RoundResult:
    """State (id, distance) without routes: messages are single doubles."""
    at_source = F.col("id") == F.lit(source)
    program = VertexProgram(
        initial={"distance": F.when(at_source, F.lit(0.0)).otherwise(F.lit(INFINITY))},
        message=F.col("src_distance") + F.col("weight"),
        merge=F.min,
        apply={"distance": F.least(F.col("distance"), F.col("msg"))},
        activate="changed",
        initially_active=at_source,
    )
    return propagate(_lightest_edges(graph), program, max_rounds, state_dir, name="shortest-distances")


def nearest_centres(
    graph: Graph, centres: Sequence[int], state_dir: str | None = None, max_rounds: int | None = None
) -> RoundResult:
    """State (id, distance, centre): the centre with the least distance to each vertex, the smaller id on a tie.

    A vertex that no centre reaches has distance +inf and no centre.
    """
    is_centre = F.col("id").isin(*map(int, centres))
    closer = F.col("msg") < F.struct("distance", "centre")
    program = VertexProgram(
        initial={
            "distance": F.when(is_centre, F.lit(0.0)).otherwise(F.lit(INFINITY)),
            "centre": F.when(is_centre, F.col("id")),
        },
        message=F.struct((F.col("src_distance") + F.col("weight")).alias("distance"), F.col("src_centre").alias("centre")),
        merge=F.min,
        apply={n: F.when(closer, F.col(f"msg.{n}")).otherwise(F.col(n)) for n in ("distance", "centre")},
        activate="changed",
        initially_active=is_centre,
    )
    return propagate(_lightest_edges(graph), program, max_rounds, state_dir, name="nearest-centres")


def with_names(state: DataFrame, vertices: DataFrame) -> DataFrame:
    return state.join(vertices.select("id", "name"), "id", "inner")


def route_texts(state: DataFrame, vertices: DataFrame) -> DataFrame:
    """(id, route_text) for reachable vertices: 'Name [id] => Name [id] => ...'.

    Routes are exploded to (vertex, position, stop) rows and stop names are
    attached with a salted join, since the source and early hubs appear in
    almost every route; each vertex's stops are then put back in order.
    """
    stops = state.where(F.size("route_ids") > 0).select("id", F.posexplode("route_ids").alias("pos", "stop"))
    names = vertices.select(F.col("id").alias("stop"), "name")
    named = salted_join(stops, names, "stop", "left")
    texts = named.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("pos", route_stop(F.col("name"), F.col("stop")).alias("t")))).alias("s")
    )
    return texts.select("id", F.array_join(F.col("s.t"), ROUTE_SEPARATOR).alias("route_text"))
