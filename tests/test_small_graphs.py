"""Algorithms on small hand-made graphs with known answers, plus brute-force checks."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from edgeframe.catalog import algorithms
from edgeframe.graph import Graph, build_graph
from edgeframe.operators import degrees, messages, neighbors, ordering
from edgeframe.plans import components, landmarks, max_value, pagerank, shortest_paths

USERS = [(1, "Alice", 35), (2, "Bob", 41), (3, "Carol", 28), (4, "Dave", 43), (5, "Eve", 29), (6, "Frank", 30)]


def graph(spark, edges, vertices=None, extra="", defaults=None):
    rows = [(i + 1, s, d) + tuple(rest) for i, (s, d, *rest) in enumerate(edges)]
    e = spark.createDataFrame(rows, "link_id bigint, src bigint, dst bigint" + extra)
    if vertices is None:
        ids = sorted({x for s, d, *_ in edges for x in (s, d)})
        v = spark.createDataFrame([(i,) for i in ids], "id bigint")
        return Graph(v, e)
    return build_graph(vertices, e, defaults)


def users(spark):
    return spark.createDataFrame(USERS, "id bigint, name string, age int")


def by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


def test_basic_degrees_and_neighbours(spark):
    v = spark.createDataFrame([(1, "alice"), (2, "bob"), (3, "carol")], "id bigint, name string")
    g = graph(spark, [(1, 2, "likes"), (2, 1, "likes"), (3, 2, "likes"), (1, 3, "dislikes"), (3, 1, "dislikes")], v, ", label string")
    assert by_id(degrees.in_degrees(g.edges), "in_degree") == {1: 2, 2: 2, 3: 1}
    assert by_id(degrees.out_degrees(g.edges), "out_degree") == {1: 2, 2: 1, 3: 2}
    assert by_id(degrees.degrees(g.edges), "degree") == {1: 4, 2: 3, 3: 3}
    got = {k: [n.id for n in v] for k, v in by_id(neighbors.collect_neighbors(g), "neighbors").items()}
    assert got == {1: [2, 2, 3, 3], 2: [1, 1, 3], 3: [1, 1, 2]}
    got = {k: [n.id for n in v] for k, v in by_id(neighbors.distinct_neighbors(g), "neighbors").items()}
    assert got == {1: [2, 3], 2: [1, 3], 3: [1, 2]}


LIKENESS = [
    (1, 2, "likes"), (1, 4, "follows"), (1, 6, "follows"), (1, 6, "likes"), (2, 1, "follows"), (2, 5, "likes"),
    (2, 6, "likes"), (3, 1, "follows"), (3, 4, "likes"), (4, 2, "likes"), (4, 3, "follows"), (5, 3, "likes"),
    (6, 1, "follows"), (6, 4, "likes"),
]


def test_message_aggregation(spark):
    g = graph(spark, LIKENESS, users(spark), ", label string")
    assert by_id(messages.out_degrees_by_messages(g), "out_degree") == {1: 4, 2: 3, 3: 2, 4: 2, 5: 1, 6: 2}
    assert by_id(messages.oldest_in_neighbor(g), "max_age") == {1: 41, 2: 43, 3: 43, 4: 35, 5: 41, 6: 41}
    assert by_id(messages.oldest_young_follower(g), "max_age") == {1: 30, 4: 35, 6: 35}


def test_viewer_keys_and_return_edges(spark):
    g = graph(spark, LIKENESS + [(1, 6, "likes")], None, ", label string")
    keys = {r.link_id: r.edge_key for r in ordering.number_parallel_edges(g.edges, block_size=2).collect()}
    assert keys[3] == "1-6" and keys[4] == "1-6-0" and keys[15] == "1-6-1"
    flags = {r.link_id for r in ordering.flag_return_edges(g.edges).collect() if r.return_edge}
    assert flags == {5, 11, 13, 15}


def test_parallel_keys_match_a_plain_window_across_blocks(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 4), rnd.randint(1, 4)) for _ in range(300)]
    g = graph(spark, rows)
    small_blocks = {r.link_id: r.edge_key for r in ordering.number_parallel_edges(g.edges, block_size=7).collect()}
    seen = {}
    for i, (s, d) in enumerate(rows, start=1):
        k = seen.get((s, d), 0)
        assert small_blocks[i] == (f"{s}-{d}" if k == 0 else f"{s}-{d}-{k - 1}")
        seen[(s, d)] = k + 1


def test_max_value(spark, scratch):
    v = spark.createDataFrame([(1, 3), (2, 6), (3, 2), (4, 1)], "id bigint, value int")
    g = graph(spark, [(1, 2), (2, 1), (2, 4), (3, 2), (3, 4), (4, 3)], v)
    assert by_id(max_value.propagate_max(g).frames["state"], "value") == {1: 6, 2: 6, 3: 6, 4: 6}


def test_max_value_never_flows_backwards(spark):
    v = spark.createDataFrame([(1, 1), (2, 9), (3, 5)], "id bigint, value int")
    g = graph(spark, [(1, 2), (2, 3), (3, 3), (1, 2)], v, defaults={"value": F.lit(0)})
    assert by_id(max_value.propagate_max(g).frames["state"], "value") == {1: 1, 2: 9, 3: 9}


US_CITIES = [(1, 2, 27.0), (1, 3, 91.0), (2, 3, 35.0), (2, 5, 67.0), (3, 4, 48.0), (3, 5, 14.0), (5, 4, 29.0), (5, 6, 15.0)]


def test_shortest_paths_with_routes(spark):
    names = ["Washington", "Baltimore", "Detroit", "Chicago", "NewYork", "Philadelphia"]
    v = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "id bigint, name string")
    g = graph(spark, US_CITIES, v, ", weight double")
    state = shortest_paths.shortest_paths(g, 1).frames["state"]
    got = {r.id: (r.distance, list(r.route_ids)) for r in state.collect()}
    assert got == {
        1: (0.0, [1]),
        2: (27.0, [1, 2]),
        3: (62.0, [1, 2, 3]),
        4: (105.0, [1, 2, 3, 5, 4]),
        5: (76.0, [1, 2, 3, 5]),
        6: (91.0, [1, 2, 3, 5, 6]),
    }
    text = by_id(shortest_paths.route_texts(state, g.vertices), "route_text")
    assert text[4] == "Washington [1] => Baltimore [2] => Detroit [3] => NewYork [5] => Chicago [4]"


def test_shortest_path_ties_and_unreachable(spark):
    # Two routes of weight 2 to 4: 1-2-4 and 1-3-4; the smaller id list wins.  A zero-weight
    # detour ties on distance but has more edges.  Vertex 9 cannot be reached.
    edges = [(1, 3, 1.0), (3, 4, 1.0), (1, 2, 1.0), (2, 4, 1.0), (1, 5, 1.0), (5, 6, 0.0), (6, 4, 1.0), (9, 1, 1.0)]
    g = graph(spark, edges, None, ", weight double")
    got = {r.id: (r.distance, list(r.route_ids)) for r in shortest_paths.shortest_paths(g, 1).frames["state"].collect()}
    assert got[4] == (2.0, [1, 2, 4])
    assert got[9] == (float("inf"), [])
    missing = shortest_paths.shortest_paths(g, 77).frames["state"].collect()
    assert all(r.distance == float("inf") and list(r.route_ids) == [] for r in missing)


def test_landmark_hops(spark):
    g = graph(spark, [(1, 4), (1, 6), (3, 4), (3, 5), (4, 3), (5, 2), (5, 6), (6, 1), (6, 4)], users(spark))
    hops = landmarks.landmark_hops(g, [1, 5]).frames["hops"]
    got = {(r.id, r.landmark): r.hops for r in hops.collect()}
    assert got == {
        (1, 1): 0, (3, 1): 3, (4, 1): 4, (5, 1): 2, (6, 1): 1,
        (1, 5): 3, (3, 5): 1, (4, 5): 2, (5, 5): 0, (6, 5): 3,
    }
    assert by_id(landmarks.hop_maps(g.vertices, hops), "hops") == {
        1: {1: 0, 5: 3}, 2: {}, 3: {1: 3, 5: 1}, 4: {1: 4, 5: 2}, 5: {1: 2, 5: 0}, 6: {1: 1, 5: 3},
    }
    assert landmarks.landmark_hops(g, [42]).frames["hops"].count() == 0


def test_components(spark):
    g = graph(spark, [(1, 2), (2, 5), (2, 6), (3, 4), (4, 3), (5, 6), (6, 1)], users(spark))
    got = by_id(components.connected_components(g).frames["components"], "component")
    assert got == {1: 1, 2: 1, 5: 1, 6: 1, 3: 3, 4: 3}


def test_components_on_a_long_chain_and_random_graphs(spark):
    chain = [(i, i + 1) for i in range(1, 200)]
    g = graph(spark, chain)
    result = components.connected_components(g)
    assert set(by_id(result.frames["components"], "component").values()) == {1}
    assert result.rounds < 40
    rnd = random.Random(11)
    for trial in range(3):
        edges = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(50)]
        g = graph(spark, edges)
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x

        for s, d in edges:
            a, b = find(s), find(d)
            parent[max(a, b)] = min(a, b)
        got = by_id(components.connected_components(g).frames["components"], "component")
        assert got == {x: min(y for y in got if find(y) == find(x)) for x in got}


PAPERS = [(1, 2), (1, 4), (1, 6), (2, 1), (2, 6), (3, 1), (3, 4), (4, 2), (4, 5), (5, 2), (5, 3), (6, 1), (6, 4)]


def _ranks(df):
    return {r.id: round(r.rank, 6) for r in df.collect()}


def test_pagerank_variants(spark):
    g = graph(spark, PAPERS)
    assert _ranks(pagerank.pagerank_fixed(g, 5).frames["ranks"]) == {
        1: 0.820391, 2: 0.795066, 3: 0.313569, 4: 0.727439, 5: 0.425310, 6: 0.655328
    }
    assert _ranks(pagerank.pagerank_fixed(g, 5, 1.0).frames["ranks"]) == {
        1: 1.345520, 2: 1.311901, 3: 0.422261, 4: 1.178796, 5: 0.654480, 6: 1.087042
    }
    assert _ranks(pagerank.pagerank_tolerance(g, 0.001).frames["state"]) == {
        1: 1.337995, 2: 1.297032, 3: 0.423015, 4: 1.165950, 5: 0.645183, 6: 1.079715
    }
    converged = pagerank.pagerank_to_convergence(g, 1e-9)
    fixed_point = {1: 1.350046, 2: 1.308698, 3: 0.426230, 4: 1.176362, 5: 0.649954, 6: 1.088709}
    assert all(abs(converged_rank - fixed_point[i]) < 1e-6 for i, converged_rank in _ranks(converged.frames["ranks"]).items())


def test_pagerank_dangling_vertex_keeps_no_rank_flowing(spark):
    g = graph(spark, [(1, 2), (1, 2), (2, 3), (3, 3)])
    r = _ranks(pagerank.pagerank_fixed(g, 1).frames["ranks"])
    assert r == {1: 0.15, 2: round(0.15 + 0.85 * 0.15, 6), 3: round(0.15 + 0.85 * 0.3, 6)}


DENSE = [(1, 2), (1, 4), (2, 3), (2, 4), (2, 5), (3, 4), (5, 1), (5, 3), (5, 6), (6, 1), (6, 3)]


def test_degree_invariants_on_random_multigraphs(spark):
    rnd = random.Random(8)
    edges = [(rnd.randint(1, 30), rnd.randint(1, 30)) for _ in range(200)]
    g = graph(spark, edges)
    ins = degrees.in_degrees(g.edges).agg(F.sum("in_degree")).first()[0]
    outs = degrees.out_degrees(g.edges).agg(F.sum("out_degree")).first()[0]
    total = degrees.degrees(g.edges).agg(F.sum("degree")).first()[0]
    assert ins == outs == len(edges) and total == 2 * len(edges)
    again = Graph(g.vertices, g.edges.repartition(7))
    assert sorted(degrees.degrees(again.edges).collect()) == sorted(degrees.degrees(g.edges).collect())


def test_profile_reads_only_ends_of_links(spark, scratch):
    spark.createDataFrame([(k, "x", 30) for k in range(5)], "id long, name string, age int").write.parquet(f"{scratch}/people.parquet")
    links = [(1, 0, 1), (2, 1, 2), (3, 2, 0), (4, 1, 0), (5, 3, 3), (5, 3, 3)]
    spark.createDataFrame(links, "link_id long, src long, dst long").write.parquet(f"{scratch}/links.parquet")
    assert tuple(algorithms.graph_profile(spark, scratch).first()) == (5, 5, 1, 0, 1, 1, 3, 1)


def test_one_grouping_gives_all_that_a_component_round_needs(spark):
    pairs = spark.createDataFrame([(2, 1), (3, 1), (4, 3), (4, 2)], "child long, parent long")
    found = {r.u: (r.m, r.parents, r.children) for r in components._neighbourhoods(pairs).collect()}
    assert found == {1: (1, 0, 2), 2: (1, 1, 1), 3: (1, 1, 1), 4: (2, 2, 0)}
