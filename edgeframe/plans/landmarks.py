"""Hop counts from every vertex to each landmark (breadth-first search against edge direction).

All landmarks are searched at once on (vertex, landmark) rows.  Round r
writes only the pairs first reached in that round (the frontier) with their hop
count; everything reached so far is one scan of the stored frontiers, so no
round rewrites the growing visited set and the result's plan does not grow with
the rounds.  The frontier meets the edges on ``dst`` (landmarks are often the
most linked-to vertices) in a join against the pairs, which were salted once for
hot targets and stored bucketed by (dst, _salt), so only the frontier moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.graph import Graph
from edgeframe.operators.skew import hot_keys, salt_count, salt_keys, salt_rows
from edgeframe.plans.rounds import RoundResult, RoundStore, run_rounds


def landmark_hops(
    graph: Graph,
    landmarks: Sequence[int] = (1, 5),
    state_dir: str | None = None,
    max_rounds: int | None = None,
) -> RoundResult:
    """Frame ``hops``: (id, landmark, hops) for every vertex that can reach a landmark; 0 at the landmark."""
    spark = graph.vertices.sparkSession
    settings = {"landmarks": sorted(map(int, landmarks))}
    store = RoundStore.open(
        spark, "landmark-hops", state_dir, keep_all=True, inputs={"vertices": graph.vertices, "edges": graph.edges}, settings=settings
    )
    plain = store.static(
        "plain_pairs", lambda: graph.edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    )
    hot = store.static("hot_targets", lambda: hot_keys(plain, "dst"))
    salts = salt_count(store.buckets)  # fixed for the store, so a resumed run salts alike
    # Salted once and bucketed by (dst, _salt): rounds ship the frontier to the pairs, never the reverse.
    pairs = store.static("pairs", lambda: salt_rows(plain, "dst", hot, salts), key=["dst", "_salt"])
    marks = [int(x) for x in landmarks]

    def initial():
        start = graph.vertices.where(F.col("id").isin(*marks)) if marks else graph.vertices.limit(0)
        return {"frontier": start.select("id", F.col("id").alias("landmark"), F.lit(0).alias("hops"))}

    def step(r, frames, figures):
        frontier = frames["frontier"].select(F.col("id").alias("dst"), "landmark")
        marks_by_dst = frontier.groupBy("dst").agg(F.collect_set("landmark").alias("_ls"))
        reached = pairs.join(salt_keys(marks_by_dst, "dst", hot, salts), ["dst", "_salt"], "inner")
        reached = reached.select("src", F.explode("_ls").alias("landmark"))
        candidates = reached.select(F.col("src").alias("id"), "landmark").distinct()
        visited = spark.read.parquet(*store.paths(r - 1, "frontier"))
        new = candidates.join(visited, ["id", "landmark"], "left_anti")
        return {"frontier": new.withColumn("hops", F.lit(r))}

    observe = {"frontier": [F.count(F.lit(1)).alias("frontier")]}
    result = run_rounds(store, initial, step, lambda r, f: f["frontier"] == 0, max_rounds, observe)
    hops = spark.read.parquet(*store.paths(result.rounds, "frontier")).select("id", "landmark", "hops")
    return RoundResult({"hops": hops}, result.rounds, result.figures)


def hop_maps(vertices: DataFrame, hops: DataFrame) -> DataFrame:
    """Per vertex, a map landmark -> hops over the landmarks it reaches (empty when none)."""
    maps = hops.groupBy("id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("landmark", "hops")))).alias("hops")
    )
    empty = F.create_map().cast("map<bigint,int>")
    return vertices.select("id").join(maps, "id", "left").select("id", F.coalesce("hops", empty).alias("hops"))
