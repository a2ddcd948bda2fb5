"""Weakly connected components by star contraction.

Label propagation needs as many rounds as the graph is wide, which long
chains make large.  This follows the alternating large-star / small-star
scheme of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014), which converges in O(log^2 n) rounds:

* large-star: every vertex u links each strictly larger neighbour to the
  smallest id in its closed neighbourhood;
* small-star: every vertex u links itself and each smaller neighbour to the
  smallest id among them.

Edges are kept as (child, parent) pairs with parent < child.  The scheme has
converged when the pairs form stars: every child has one parent and no
parent is a child, so each parent is the smallest id of its component.  One
partial aggregation gives each neighbourhood's minimum, the hot keys and whether
the scheme has converged; linking back to the edges is a salted join, since a star
centre becomes the key of every edge of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.graph import Graph
from edgeframe.operators.parts import PART_SIZE, in_parts
from edgeframe.operators.skew import MAX_HOT_KEYS, salted_join
from edgeframe.plans.rounds import RoundResult, RoundStore, run_rounds


def _pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct (child, parent) pairs with parent < child from two id columns."""
    return (
        df.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
        .distinct()
    )


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("child").alias("u"), F.col("parent").alias("v")),
                F.struct(F.col("parent").alias("u"), F.col("child").alias("v")),
            )
        ).alias("e")
    ).select("e.*")


def _neighbourhoods(pairs: DataFrame) -> DataFrame:
    """(u, m, parents, children): the smallest id next to or at each vertex, and its numbers of smaller and larger neighbours."""
    return _both_ways(pairs).groupBy("u").agg(
        F.least(F.min("v"), F.col("u")).alias("m"),
        F.count_if(F.col("v") < F.col("u")).alias("parents"),
        F.count_if(F.col("v") > F.col("u")).alias("children"),
    )


def _hot(counted: DataFrame, key: str, n: str) -> list:
    """The keys whose ``n`` is more than 1/MAX_HOT_KEYS of the sum of all: at most MAX_HOT_KEYS."""
    total = counted.select(F.sum(n)).scalar()
    return [row[0] for row in counted.where(F.col(n) * F.lit(MAX_HOT_KEYS) > total).select(key).collect()]


def large_star(pairs: DataFrame, near: DataFrame) -> DataFrame:
    """``near``: the neighbourhoods of ``pairs``, written already as they are read twice."""
    larger = pairs.select(F.col("parent").alias("u"), F.col("child").alias("v"))
    linked = salted_join(larger, near.where("children > 0").select("u", "m"), "u", "inner", hot=_hot(near, "u", "children"))
    return _pairs(linked, "v", "m")


def _smallest_parents(pairs: DataFrame) -> DataFrame:
    """(child, m, parents): the smallest parent of every child, and how many it has."""
    return pairs.groupBy("child").agg(F.min("parent").alias("m"), F.count(F.lit(1)).alias("parents"))


def small_star(pairs: DataFrame, low: DataFrame) -> DataFrame:
    """``low``: the smallest parents of ``pairs``, written already as they are read several times."""
    # A child with one parent has nothing to link but itself.
    several = low.where("parents > 1").select("child", "m")
    linked = salted_join(pairs, several, "child", "inner", hot=_hot(low, "child", "parents"))
    return _pairs(linked.select("parent", "m"), "parent", "m").unionByName(_pairs(low, "child", "m")).distinct()


def connected_components(graph: Graph, state_dir: str | None = None, max_rounds: int | None = None) -> RoundResult:
    """Frame ``components``: (id, component), component being the smallest id joined to id."""
    spark = graph.vertices.sparkSession
    store = RoundStore.open(spark, "components", state_dir, inputs={"edges": graph.edges})

    def initial():
        return {"pairs": _pairs(graph.edges, "src", "dst")}

    near: dict[int, DataFrame] = {}

    def neighbourhoods(r, pairs):
        if r not in near:
            near.clear()
            near[r] = store.intermediate(r, "near", _neighbourhoods(pairs))
        return near[r]

    def step(r, frames, figures):
        # What tells whether the last round was the final one also starts this one.
        contracted = store.intermediate(r, "large_star", large_star(frames["pairs"], neighbourhoods(r - 1, frames["pairs"])))
        low = store.intermediate(r, "low", _smallest_parents(contracted))
        return {"pairs": small_star(contracted, low)}

    def measure(r, frames):
        violations = F.count_if((F.col("parents") > 1) | ((F.col("parents") == 1) & (F.col("children") > 0)))
        return {"violations": neighbourhoods(r, frames["pairs"]).agg(violations).first()[0]}

    result = run_rounds(store, initial, step, lambda r, f: f["violations"] == 0, max_rounds, measure=measure)
    stars = result.frames["pairs"]
    labels = graph.vertices.select("id").join(stars.select(F.col("child").alias("id"), "parent"), "id", "left")
    components = labels.select("id", F.coalesce("parent", "id").alias("component"))
    return RoundResult({"components": components}, result.rounds, result.figures)


def component_members(components: DataFrame) -> DataFrame:
    """(component, member_ids ascending, size).  A component's ids form one array."""
    return components.groupBy("component").agg(
        F.array_sort(F.collect_list("id")).alias("member_ids"), F.count(F.lit(1)).alias("size")
    )


def member_parts(components: DataFrame, size: int = PART_SIZE) -> DataFrame:
    """(component, part, member_ids): the members of each component in ascending lists of at most ``size``."""
    return in_parts(components.select("component", F.col("id").alias("member_id")), "component", "member_id", size)


def component_sizes(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
