"""Shortcut edges, by which a value crosses a long chain in few rounds.

Where a vertex has a single vertex before it, all that ever reaches it comes along one
chain.  Each such vertex gets edges from the vertices 2, 4, 8 ... steps up its chain, found
by pointer doubling.  A value then crosses a chain of n vertices in at most log2(n) rounds
instead of n.  They join vertices that a path joins already, so whatever only depends on who
reaches whom stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.operators.skew import salted_join
from edgeframe.plans.rounds import RoundStore


def chain_shortcuts(store: RoundStore, edges: DataFrame) -> DataFrame:
    """(src, dst): src is 2, 4, 8 ... steps before dst, and each vertex between them has one vertex before it."""
    before = edges.where(F.col("src") != F.col("dst")).groupBy("dst").agg(F.min("src").alias("at"), F.max("src").alias("_last"))
    jumps = before.where(F.col("at") == F.col("_last")).select(F.col("dst").alias("id"), "at", F.col("dst").alias("least"))
    jumps = store.intermediate(0, "jumps_0", jumps)
    found, progress = [], None
    while True:
        far = jumps.select(F.col("id").alias("at"), F.col("at").alias("_at"), F.col("least").alias("_least"))
        # One vertex may come before very many.
        moved = salted_join(jumps, far, "at").select("id", F.col("_at").alias("at"), F.least("least", "_least").alias("least"))
        jumps = store.intermediate(0, f"jumps_{len(found) + 1}", moved)
        left = jumps.agg(F.count(F.lit(1)), F.sum(F.col("least").cast("decimal(20,0)"))).first()
        if not left[0] or left == progress:
            break  # no chain goes on, or only rings do and each member has met its whole ring
        found.append(jumps.where(F.col("at") != F.col("id")).select(F.col("at").alias("src"), F.col("id").alias("dst")))
        progress = left
    shortcuts = jumps.where(F.lit(False)).select(F.col("at").alias("src"), F.col("id").alias("dst"))
    for more in found:
        shortcuts = shortcuts.unionByName(more)
    return shortcuts
