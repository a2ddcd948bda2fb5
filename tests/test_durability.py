"""Resuming iterative jobs, restarting streams, failing without output, the trust coin and neighbour counts."""

import hashlib
import math
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import tables
from edgeframe.catalog import social
from edgeframe.functions.coin import trust_label
from edgeframe.jobs import social_files
from edgeframe.operators import ordering
from edgeframe.operators.distinct_counts import distinct_neighbor_counts
from edgeframe.plans import components, landmarks, max_value, pagerank, shortest_paths
from edgeframe.plans.propagate import propagate
from edgeframe.plans.rounds import RoundLimitReached
from edgeframe.streaming import degrees as stream_degrees
from edgeframe.streaming import edge_keys
from edgeframe.streaming.links import read_link_stream
from edgeframe.tables import road_graph, social_edges, social_graph, value_graph


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_pagerank_resumes_after_a_stop(spark, scratch):
    g = social_graph(spark, tables("sf0.001"))
    state = os.path.join(scratch, "pr")
    pagerank.pagerank_fixed(g, 2, state_dir=state)
    resumed = pagerank.pagerank_fixed(g, 5, state_dir=state)
    fresh = pagerank.pagerank_fixed(g, 5)
    assert resumed.rounds == 5
    got = {r.id: r.rank for r in resumed.frames["ranks"].collect()}
    want = {r.id: r.rank for r in fresh.frames["ranks"].collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in got)


@pytest.mark.parametrize(
    "run",
    [
        lambda g, s, n: max_value.propagate_max(g, s, max_rounds=n),
        lambda g, s, n: components.connected_components(g, s, max_rounds=n),
        lambda g, s, n: landmarks.landmark_hops(g, (1, 5), s, max_rounds=n),
    ],
    ids=["propagate_max", "components", "landmarks"],
)
def test_iterations_resume_with_the_same_result(spark, scratch, run):
    g = value_graph(spark, tables("sf0.001"))
    state = os.path.join(scratch, "state")
    with pytest.raises(RoundLimitReached):
        run(g, state, 1)
    resumed = run(g, state, 10_000)
    fresh = run(g, None, 10_000)
    name = next(iter(fresh.frames))
    assert rows(resumed.frames[name]) == rows(fresh.frames[name])


def test_shortest_paths_resume(spark, scratch):
    g = road_graph(spark, tables("sf0.001"))
    state = os.path.join(scratch, "sp")
    with pytest.raises(RoundLimitReached):
        shortest_paths.shortest_paths(g, 1, state, max_rounds=2)
    resumed = shortest_paths.shortest_paths(g, 1, state)
    assert rows(resumed.frames["state"]) == rows(shortest_paths.shortest_paths(g, 1).frames["state"])


def _split_links(spark, folder, parts):
    links = spark.read.parquet(os.path.join(tables("sf0.001"), "links.parquet"))
    bounds = links.select(F.percentile_approx("link_id", [i / parts for i in range(1, parts)])).first()[0]
    edges = [-(2**62)] + list(bounds) + [2**62]
    for i in range(parts):
        piece = links.where((F.col("link_id") > edges[i]) & (F.col("link_id") <= edges[i + 1]))
        piece.coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))
    return links


def test_stream_degrees_restart_without_double_counting(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    staged = os.path.join(scratch, "staged")
    links = _split_links(spark, staged, 3)
    changes, checkpoint = os.path.join(scratch, "changes"), os.path.join(scratch, "checkpoint")

    def run():
        stream = read_link_stream(spark, os.path.join(incoming, "*", "*.parquet"))
        stream_degrees.start_stream_degrees(stream, changes, checkpoint).awaitTermination()

    for i in range(2):
        os.rename(os.path.join(staged, f"part-{i}"), os.path.join(incoming, f"part-{i}"))
    run()
    # A late copy of links already counted arrives with the last part.
    links.limit(50).coalesce(1).write.parquet(os.path.join(incoming, "copies"))
    os.rename(os.path.join(staged, "part-2"), os.path.join(incoming, "part-2"))
    run()
    got = rows(stream_degrees.degrees_table(spark, changes))
    e = links.dropDuplicates(["link_id"])
    ins = e.groupBy(F.col("dst").alias("id")).count().withColumnRenamed("count", "i")
    outs = e.groupBy(F.col("src").alias("id")).count().withColumnRenamed("count", "o")
    want = ins.join(outs, "id", "full").select(
        "id", F.coalesce("i", F.lit(0)), F.coalesce("o", F.lit(0)), F.coalesce("i", F.lit(0)) + F.coalesce("o", F.lit(0))
    )
    assert got == rows(want)


def test_stream_edge_keys_never_reissue(spark, scratch):
    staged = os.path.join(scratch, "staged")
    links = _split_links(spark, staged, 2)
    sink, checkpoint = os.path.join(scratch, "keys"), os.path.join(scratch, "checkpoint")
    stream = read_link_stream(spark, os.path.join(staged, "*", "*.parquet"), files_per_batch=1)
    edge_keys.start_stream_edge_keys(stream, sink, checkpoint).awaitTermination()
    stream = read_link_stream(spark, os.path.join(staged, "*", "*.parquet"), files_per_batch=1)
    edge_keys.start_stream_edge_keys(stream, sink, checkpoint).awaitTermination()
    keys = edge_keys.edge_keys_table(spark, sink)
    assert keys.count() == links.select("link_id").distinct().count()
    assert keys.select("edge_key").distinct().count() == keys.count()
    # Parts follow link_id order, so keys issued across batches equal the batch numbering.
    whole = ordering.number_parallel_edges(links.dropDuplicates(["link_id"]).select("link_id", "src", "dst"))
    assert rows(keys) == rows(whole.select("link_id", "edge_key"))


def test_job_fails_without_output(spark, scratch):
    # Made-up lines for the test: one member line has a malformed age.
    lines = spark.createDataFrame(
        [
            ("members_vertices.txt", 1, "1 Ann 30"),
            ("members_vertices.txt", 2, "2 Bo x"),
            ("ties_edges.txt", 1, "1 2 follows"),
        ],
        "file string, line_no bigint, line string",
    )
    out = os.path.join(scratch, "out")
    # Spark reports the failure converted, or raw when several stages fail at once.
    with pytest.raises((PySparkException, Py4JJavaError), match="malformed line in members_vertices.txt line 2"):
        social_files.graph_basics(lines, out_dir=out)
    assert not os.path.exists(os.path.join(out, "vertices", "_SUCCESS"))


def test_job_writes_tables_and_reports(spark, scratch):
    lines = spark.read.parquet(os.path.join(tables("sf0.001"), "graph_lines.parquet"))
    out = os.path.join(scratch, "basics")
    result = social_files.graph_basics(lines, out_dir=out)
    counts = sorted(r.value for r in spark.read.text(os.path.join(out, "counts")).collect())
    assert counts[0].startswith("edges: ") and counts[1] == f"vertices: {result.count()}"
    assert spark.read.parquet(os.path.join(out, "vertices")).count() == result.count()


def test_trust_coin_is_fair_and_stable(spark):
    e = social_edges(spark, tables("sf0.01"))
    labelled = e.select("link_id", trust_label(42, F.col("link_id")).alias("t"))
    n = labelled.count()
    share = labelled.where(F.col("t") == "trusts").count() / n
    assert abs(share - 0.5) <= 3 / math.sqrt(n)
    again = e.repartition(13).select("link_id", trust_label(42, F.col("link_id")).alias("t"))
    assert rows(again) == rows(labelled)
    other = e.select("link_id", trust_label(7, F.col("link_id")).alias("t"))
    assert rows(other) != rows(labelled)


def test_distinct_neighbour_counts_are_exact(spark):
    e = social_edges(spark, tables("sf0.01"))
    est = {r.id: r.neighbors for r in distinct_neighbor_counts(e).collect()}
    ends = [F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (("src", "dst"), ("dst", "src"))]
    pairs = e.select(F.explode(F.array(*ends)).alias("p"))
    exact = {r[0]: r[1] for r in pairs.groupBy("p.a").agg(F.count_distinct("p.b")).collect()}
    assert est.keys() == exact.keys()
    assert all(est[k] == exact[k] for k in exact)


def _ranks(result):
    return {r.id: r.rank for r in result.frames["ranks"].collect()}


def test_state_of_another_computation_is_refused(spark, scratch):
    g = social_graph(spark, tables("sf0.001"))
    state = os.path.join(scratch, "pr")
    pagerank.pagerank_fixed(g, 2, state_dir=state)
    for other in (
        lambda: pagerank.pagerank_fixed(g, 1, state_dir=state),
        lambda: pagerank.pagerank_fixed(g, 3, initial_rank=1.0, state_dir=state),
        lambda: pagerank.pagerank_fixed(g.with_edges(g.edges.where("link_id % 2 = 0")), 3, state_dir=state),
        lambda: landmarks.landmark_hops(g, (1, 5), state),
    ):
        with pytest.raises(ValueError):
            other()


def test_mapped_triplets_and_trusted_links(spark):
    d = tables("sf0.001")
    names = {r.id: r.name for r in social_graph(spark, d).vertices.collect()}
    rows = social.map_triplets(spark, d).collect()

    def trusts(link_id):
        return hashlib.sha256(f"{social.DEFAULT_SEED}:{link_id}".encode()).hexdigest()[0] < "8"

    assert all(r.trust == ("trusts" if trusts(r.link_id) else "distrusts") for r in rows)
    assert all(r.long_source_name == (len(names[r.src] or "") > 4) for r in rows)
    assert {r.link_id for r in social.trusted_subgraph(spark, d).collect()} == {r.link_id for r in rows if trusts(r.link_id)}


def test_resume_under_other_shuffle_partitions(spark, scratch):
    g = social_graph(spark, tables("sf0.001"))
    state = os.path.join(scratch, "pr")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    pagerank.pagerank_fixed(g, 2, state_dir=state)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        resumed = _ranks(pagerank.pagerank_fixed(g, 4, state_dir=state))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    fresh = _ranks(pagerank.pagerank_fixed(g, 4))
    assert resumed.keys() == fresh.keys() and all(math.isclose(resumed[k], fresh[k], rel_tol=1e-12) for k in fresh)
