"""Strongly connected components: groups whose members all reach each other along directed edges.

Three steps shrink the edges until none are left:

* Rake: a vertex without incoming or without outgoing edges lies on no cycle and goes.
* Contract: a vertex with one neighbour before it and one after it shares the fate of the
  edge that replaces it.  Whole chains go at once, as each member finds the ends of its chain by
  pointer doubling: a chain of n vertices takes log2(n) joins of the chain alone.
* Colour, once neither applies: every vertex takes the least random number among the vertices that
  reach it.  Its owner's component is what reaches the owner within the colour (Orzan,
  "On Distributed Verification and Verified Distribution", 2004).  Edges between colours join no
  component, so colours go on apart, about halving each time.

Contracted vertices come back last, latest first: one whose chain had both ends in one component
belongs to it, any other is alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.graph import Graph
from edgeframe.operators.skew import MAX_HOT_KEYS, salted_join
from edgeframe.plans.propagate import VertexProgram, propagate
from edgeframe.plans.rounds import RoundResult, RoundStore, run_rounds


def _ends(edges: DataFrame) -> DataFrame:
    """Per vertex: how many edges touch it, its least and greatest neighbour before it, and those after it."""
    seen = edges.selectExpr("stack(2, src, null, dst, dst, src, null) as (id, before, after)")
    return seen.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("before").alias("before"),
        F.max("before").alias("last_before"),
        F.min("after").alias("after"),
        F.max("after").alias("last_after"),
    )


def _hot(ends: DataFrame) -> DataFrame:
    """At most 2 * MAX_HOT_KEYS vertices that touch a large share of all edges."""
    return ends.where(F.col("n") * F.lit(MAX_HOT_KEYS) > ends.select(F.sum("n") / 2).scalar()).select("id")


def _without(edges: DataFrame, gone: DataFrame, hot: DataFrame) -> DataFrame:
    """The edges that touch no vertex of ``gone``."""
    for end in ("src", "dst"):
        marks = gone.select(F.col("id").alias(end), F.lit(True).alias("_gone"))
        edges = salted_join(edges, marks, end, "left", hot=hot.select(F.col("id").alias(end)))
        edges = edges.where(F.col("_gone").isNull()).drop("_gone")
    return edges


def _chain_ends(store: RoundStore, r: int, chain: DataFrame, hot: DataFrame) -> DataFrame:
    """(id, before, after, least): the vertices outside its chain on both sides of every member.

    A chain that closes into a ring has no outside: both are null there, and ``least`` is its smallest id.
    """
    jumps = chain.selectExpr("stack(2, id, 'before', before, id, 'after', after) as (id, way, at)", "id as least")
    members = chain.select(F.col("id").alias("at"), F.lit(True).alias("open"))
    jumps = salted_join(jumps, members, "at", "left", hot=hot.select(F.col("id").alias("at")))
    jumps = store.intermediate(r, "jumps_0", jumps.select("id", "way", "at", "least", F.coalesce("open", F.lit(False)).alias("open")))
    progress, k = None, 0
    while True:
        left = jumps.where("open").agg(F.count(F.lit(1)), F.sum(F.col("least").cast("decimal(20,0)"))).first()
        if not left[0] or left == progress:
            break  # nothing is open, or only rings are and each member knows its ring's smallest id
        progress, k = left, k + 1
        # A member is the target of one jump each way, so no key of this join repeats.
        far = jumps.select(F.col("id").alias("at"), "way", F.col("at").alias("_at"), F.col("least").alias("_least"), F.col("open").alias("_open"))
        moved = jumps.where("open").drop("open").join(far, ["at", "way"])
        moved = moved.select("id", "way", F.col("_at").alias("at"), F.least("least", "_least").alias("least"), F.col("_open").alias("open"))
        jumps = store.intermediate(r, f"jumps_{k}", moved.unionByName(jumps.where("not open")))
    outside = {way: F.max(F.when((F.col("way") == way) & ~F.col("open"), F.col("at"))).alias(way) for way in ("before", "after")}
    return jumps.groupBy("id").agg(*outside.values(), F.min("least").alias("least"))


def _colour(store: RoundStore, r: int, edges: DataFrame, ends: DataFrame, hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, label) of one component per colour, and the edges that remain inside colours."""
    own = F.struct(F.xxhash64(F.lit(r), "id").alias("chance"), F.col("id").alias("owner"))
    spread = VertexProgram(
        initial={"colour": own},
        message=F.col("src_colour"),
        merge=F.min,
        apply={"colour": F.least("colour", "msg")},
        activate="changed",
    )
    state = propagate(Graph(ends.select("id"), edges), spread, name="colours").frames["state"]
    owners = state.select("id", F.col("colour.owner").alias("owner"))
    for end in ("src", "dst"):
        marks = owners.select(F.col("id").alias(end), F.col("owner").alias(f"{end}_owner"))
        edges = salted_join(edges, marks, end, hot=hot.select(F.col("id").alias(end)))
    alike = store.intermediate(r, "alike", edges.where("src_owner = dst_owner").select("src", "dst"))
    back = VertexProgram(
        initial={"owner": F.col("owner"), "reaches": F.col("id") == F.col("owner")},
        message=F.lit(True),
        merge=F.max,
        apply={"reaches": F.lit(True)},
        activate="changed",
        initially_active=F.col("id") == F.col("owner"),
    )
    turned = Graph(owners, alike.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    found = propagate(turned, back, name="owners-reached").frames["state"].where("reaches")
    return found.select("id", F.col("owner").alias("label")), _without(alike, found, hot)


def strong_components(graph: Graph, state_dir: str | None = None, max_rounds: int | None = None) -> RoundResult:
    """Frame ``components``: (id, component), component being the smallest id that reaches id and is reached from it.

    Parallel edges and self-loops change nothing.  A vertex on no cycle is its own component.
    """
    spark = graph.vertices.sparkSession
    store = RoundStore.open(spark, "strong-components", state_dir, keep_all=True, inputs={"edges": graph.edges})
    no_labels = spark.createDataFrame([], "id bigint, label bigint")
    no_chains = spark.createDataFrame([], "round int, id bigint, before bigint, after bigint")

    def initial() -> dict[str, DataFrame]:
        return {"edges": graph.edges.where("src <> dst").select("src", "dst").distinct(), "labels": no_labels, "chains": no_chains}

    def step(r: int, frames: dict[str, DataFrame], figures: dict) -> dict[str, DataFrame]:
        edges = frames["edges"]
        ends = store.intermediate(r, "ends", _ends(edges))
        hot = store.intermediate(r, "hot", _hot(ends))
        on_no_cycle = F.col("before").isNull() | F.col("after").isNull()
        in_chain = (F.col("before") == F.col("last_before")) & (F.col("after") == F.col("last_after"))
        raked, chained = ends.agg(F.count_if(on_no_cycle), F.count_if(in_chain)).first()
        if not raked and not chained:
            labels, edges = _colour(store, r, edges, ends, hot)
            return {"edges": edges, "labels": labels, "chains": no_chains}
        edges = _without(edges, ends.where(on_no_cycle | in_chain).select("id"), hot)
        if not chained:
            return {"edges": edges, "labels": no_labels, "chains": no_chains}
        chains = store.intermediate(r, "chain_ends", _chain_ends(store, r, ends.where(in_chain), hot))
        links = chains.where("before <> after").select(F.col("before").alias("src"), F.col("after").alias("dst")).distinct()
        return {
            "edges": edges.unionByName(links),
            "labels": chains.where("before is null").select("id", F.col("least").alias("label")),
            "chains": chains.where("before is not null").select(F.lit(r).alias("round"), "id", "before", "after"),
        }

    observe = {"edges": [F.count(F.lit(1)).alias("edges")]}
    result = run_rounds(store, initial, step, lambda r, f: f["edges"] == 0, max_rounds, observe)

    labels = spark.read.schema(no_labels.schema).parquet(*store.paths(result.rounds, "labels"))
    chains = spark.read.schema(no_chains.schema).parquet(*store.paths(result.rounds, "chains"))
    for (r,) in chains.select("round").distinct().orderBy(F.desc("round")).collect():  # a row per round
        ready = chains.where(F.col("round") == r)
        for end in ("before", "after"):
            marks = labels.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label"))
            ready = salted_join(ready, marks, end, "left")
        both = ready.select("id", *[F.coalesce(f"{end}_label", end).alias(end) for end in ("before", "after")])
        labels = labels.unionByName(both.where("before = after").select("id", F.col("before").alias("label")))
        labels = store.intermediate(r, "labels_with_chains", labels)
    labelled = graph.vertices.select("id").join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
    names = labelled.groupBy("label").agg(F.min("id").alias("component"))
    components = salted_join(labelled, names, "label").select("id", "component")
    return RoundResult({"components": components}, result.rounds, result.figures)
