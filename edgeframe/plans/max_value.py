"""Maximum-value propagation: every vertex gets the highest value among itself and its ancestors.

Values flow along edge direction only.  Only vertices whose value rose in the
last round send, so late rounds touch a shrinking frontier; self-loops and
parallel edges cannot raise anything and are dropped before the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.graph import Graph
from edgeframe.plans.propagate import VertexProgram, propagate
from edgeframe.plans.rounds import RoundResult


def propagate_max(graph: Graph, state_dir: str | None = None, max_rounds: int | None = None) -> RoundResult:
    """(id, value): the greatest starting ``value`` over the vertex and all vertices with a path to it."""
    pairs = graph.edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    program = VertexProgram(
        initial={"value": F.col("value")},
        message=F.col("src_value"),
        merge=F.max,
        apply={"value": F.greatest(F.col("value"), F.col("msg"))},
        activate="changed",
        passes_on=True,
    )
    return propagate(graph.with_edges(pairs), program, max_rounds, state_dir, name="propagate-max")


def graph_max_value(vertices: DataFrame) -> DataFrame:
    """The greatest starting value of the graph, one row ``max_value``."""
    return vertices.agg(F.max("value").alias("max_value"))
