"""Growth, suggestions, communities, service areas and imports against SQL or plain Python."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from edgeframe.graph import Graph
from edgeframe.operators.transform import transform_graph
from edgeframe.plans.propagate import EdgeProgram, propagate_either_way
from edgeframe.sources.readers import load_graph_files
from pyspark.sql import functions as F

SCALES = ["sf0.001", "odd"]


def distances(roads, start):
    """Least weight sums from ``start`` by relaxing every road until nothing changes."""
    best = defaultdict(lambda: math.inf, {start: 0.0})
    changed = True
    while changed:
        changed = False
        for a, b, w in roads:
            if best[a] + w < best[b]:
                best[b], changed = best[a] + w, True
    return best


def test_messages_to_both_ends(spark):
    graph = Graph(spark.createDataFrame([(i,) for i in range(1, 6)], "id long"), spark.createDataFrame([(2, 1), (2, 3), (4, 5)], "src long, dst long"))
    program = EdgeProgram(
        initial={"least": F.col("id")},
        to_src=F.when(F.col("dst_least") < F.col("src_least"), F.col("dst_least")),
        to_dst=F.when(F.col("src_least") < F.col("dst_least"), F.col("src_least")),
        merge=F.min,
        apply={"least": F.col("msg")},
    )
    state = propagate_either_way(graph, program).frames["state"]
    assert {r["id"]: r["least"] for r in state.collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}


def test_transform_keeps_all_vertices(spark):
    graph = Graph(
        spark.createDataFrame([(1, 5), (2, None), (3, 1)], "id long, value int"),
        spark.createDataFrame([(1, 3), (1, 2), (3, 1)], "src long, dst long"),
    )
    changed = transform_graph(
        graph, {"twice": F.col("value") * 2}, {"drop": F.col("src_twice") - F.col("dst_twice")}, F.col("drop") > 0
    )
    assert [(r["src"], r["dst"], r["drop"]) for r in changed.edges.collect()] == [(1, 3, 8)]
    assert {r["id"]: r["twice"] for r in changed.vertices.collect()} == {1: 10, 2: None, 3: 2}


def test_graphs_load_from_paths(spark, scratch):
    files = {
        "people": "# made up for this test\n1 Ann 30\n2  41 \n1 Abe 50\n",
        "ties": "1 2 follows\n\n2 9\n1 2 follows\n",
        "towns": "1 Aa\n2 Bb\n",
        "ways": "1 2 3.5\n",
        "values": "1 7\n",
        "plain": "1 4\n",
        "bad": "1 x\n",
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w") as file:
            file.write(text)

    def load(vertices, edges, kind):
        graph = load_graph_files(spark, f"{scratch}/{vertices}", f"{scratch}/{edges}", kind)
        return sorted(map(tuple, graph.vertices.collect())), sorted(map(tuple, graph.edges.fillna("-").collect()))

    people, ties = load("people", "ties", "person")
    assert people == [(1, "Abe", 50), (2, "", 41), (9, None, None)]
    assert ties == [(1, 2, "follows"), (1, 2, "follows"), (2, 9, "-")]
    assert load("towns", "ways", "town") == ([(1, "Aa"), (2, "Bb")], [(1, 2, 3.5)])
    assert load("values", "plain", "value") == ([(1, 7), (4, 0)], [(1, 4)])
    with pytest.raises(Exception, match="malformed line"):
        load("people", "bad", "person")
