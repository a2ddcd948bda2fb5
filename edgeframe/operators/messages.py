"""One-hop message aggregation.

Each edge may send a value to its source, its target, or both; values are
merged per receiving vertex with an aggregate.  Messages are expressions over
the edge's columns and, when asked for, its endpoints' attributes
(``src_<attr>``, ``dst_<attr>``).  Only the endpoint sides a message reads are
joined, filters on edge or endpoint columns reach the scans, and the merge is
a partial aggregation, so hot receivers are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.graph import Graph
from edgeframe.operators.skew import frequent_keys
from edgeframe.operators.structure import attach


def aggregate_messages(
    graph: Graph,
    merge: Callable[[Column], Column],
    to_src: Column | None = None,
    to_dst: Column | None = None,
    where: Column | None = None,
    sides: Sequence[str] = (),
    attrs: list[str] | None = None,
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """Merge the messages each vertex receives: rows (id, msg); no message means no row.

    ``sides`` lists the endpoint roles whose attributes the messages or the
    ``where`` condition read (``"src"``, ``"dst"``).  A null message is not sent.
    """
    if to_src is None and to_dst is None:
        raise ValueError("send at least one of to_src, to_dst")
    rows = graph.edges
    hot = frequent_keys(rows if hot_source is None else hot_source, sides) if sides else {}
    for role in sides:
        rows = attach(rows, graph.vertices, role, attrs, hot=hot[role])
    if where is not None:
        rows = rows.where(where)
    outgoing = []
    if to_src is not None:
        outgoing.append(F.struct(F.col("src").alias("id"), to_src.alias("msg")))
    if to_dst is not None:
        outgoing.append(F.struct(F.col("dst").alias("id"), to_dst.alias("msg")))
    sent = rows.select(F.explode(F.array(*outgoing)).alias("m")).select("m.*").where(F.col("msg").isNotNull())
    return sent.groupBy("id").agg(merge(F.col("msg")).alias("msg"))


def out_degrees_by_messages(graph: Graph) -> DataFrame:
    """Every edge sends 1 to its source; the sums equal the out-degrees."""
    sums = aggregate_messages(graph, lambda m: F.sum(m), to_src=F.lit(1))
    return sums.select("id", F.col("msg").cast("long").alias("out_degree"))


def oldest_in_neighbor(graph: Graph, hot_source: DataFrame | None = None) -> DataFrame:
    """Highest non-null source age over each vertex's incoming edges."""
    found = aggregate_messages(
        graph, F.max, to_dst=F.col("src_age"), sides=("src",), attrs=["age"], hot_source=hot_source
    )
    return found.select("id", F.col("msg").alias("max_age"))


def oldest_young_follower(
    graph: Graph, max_age: int = 40, label: str = "follows", hot_source: DataFrame | None = None
) -> DataFrame:
    """Highest source age below ``max_age`` over incoming edges labelled exactly ``label``."""
    found = aggregate_messages(
        graph.with_edges(graph.edges.where(F.col("label") == F.lit(label))),
        F.max,
        to_dst=F.col("src_age"),
        where=F.col("src_age") < F.lit(max_age),
        sides=("src",),
        attrs=["age"],
        hot_source=hot_source,
    )
    return found.select("id", F.col("msg").alias("max_age"))


def follower_age_buckets(graph: Graph, label: str = "follows") -> DataFrame:
    """Per target, its distinct sources of ``label`` edges with a known age, counted by age band."""
    follows = graph.edges.where(F.col("label") == F.lit(label)).select("src", "dst").distinct()
    age = F.col("msg")
    bands = {
        "under_20": age < 20,
        "from_20_to_39": age.between(20, 39),
        "from_40_to_59": age.between(40, 59),
        "from_60": age >= 60,
    }
    found = aggregate_messages(
        graph.with_edges(follows),
        lambda m: F.struct(*[F.count_if(within).alias(name) for name, within in bands.items()]),
        to_dst=F.col("src_age"),
        sides=("src",),
        attrs=["age"],
    )
    return found.select("id", "msg.*")


def follower_age_profile(graph: Graph, label: str = "follows", hot_source: DataFrame | None = None) -> DataFrame:
    """Per target, over incoming ``label`` edges whose source age is known: edge count, min, max and mean age.

    One message pass; the four aggregates are merged together, partially
    inside each task, so a much-followed vertex costs one partial row per task.
    """
    found = aggregate_messages(
        graph.with_edges(graph.edges.where(F.col("label") == F.lit(label))),
        lambda m: F.struct(
            F.count(m).alias("follows_links"), F.min(m).alias("min_age"), F.max(m).alias("max_age"), F.avg(m).alias("mean_age")
        ),
        to_dst=F.col("src_age"),
        sides=("src",),
        attrs=["age"],
        hot_source=hot_source,
    )
    return found.select("id", "msg.*")
