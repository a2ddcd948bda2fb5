"""Communities by label propagation.

Every vertex starts with its own id as label and takes over, round after round,
the label most common among its links.  Links are reduced once to weighted
neighbours, stored salted and bucketed, so a round moves only labels and counts.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from edgeframe.graph import Graph
from edgeframe.operators.skew import hot_keys, salt_count, salt_keys, salt_rows
from edgeframe.plans.rounds import RoundResult, RoundStore, run_rounds


def label_communities(graph: Graph, rounds: int = 5, state_dir: str | None = None) -> RoundResult:
    """Frame ``labels`` (id, community) after exactly ``rounds`` rounds; ties go to the smallest label.

    Every edge counts in both directions, a self-loop twice for its vertex.  A
    vertex without edges keeps its id.
    """
    store = RoundStore.open(
        graph.vertices.sparkSession,
        "label-communities",
        state_dir,
        keys={"labels": "id"},
        inputs={"vertices": graph.vertices, "edges": graph.edges},
    )
    if (store.last_completed() or {"round": 0})["round"] > rounds:
        raise ValueError(f"{store.root} already holds more than {rounds} rounds")
    both = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    plain = store.static(
        "plain_neighbours",
        lambda: graph.edges.select(both.alias("e")).select("e.*").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")),
    )
    hot = store.static("hot_vertices", lambda: hot_keys(plain, "src"))
    salts = salt_count(store.buckets)
    neighbours = store.static("neighbours", lambda: salt_rows(plain, "src", hot, salts), key=["src", "_salt"])

    def step(r, frames, figures):
        labels = frames["labels"]
        senders = salt_keys(labels.withColumnRenamed("id", "src"), "src", hot, salts)
        received = neighbours.join(senders, ["src", "_salt"]).groupBy(F.col("dst").alias("id"), "community").agg(F.sum("links").alias("n"))
        # The smallest of (-count, label): the most common label, then the smallest.
        taken = received.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("n"), "community")).alias("best"))
        joined = labels.join(taken, "id", "left")
        return {"labels": joined.select("id", F.coalesce("best.community", "community").alias("community"))}

    def initial():
        return {"labels": graph.vertices.select("id", F.col("id").alias("community"))}

    return run_rounds(store, initial, step, lambda r, f: r >= rounds, None)
