"""edgeframe: property-graph analytics on Spark DataFrames.

A graph is a pair of DataFrames: ``vertices`` (an ``id`` column plus attribute
columns) and ``edges`` (``src`` and ``dst`` columns plus attribute columns).
Every operator is expressed as joins, aggregations and windows that Spark plans
and distributes; iterative algorithms run one Spark job per round and keep
their state in durable, resumable tables.
"""

from edgeframe.graph import Graph, build_graph

__all__ = ["Graph", "build_graph"]
