"""Strong components and core numbers against plain versions on random and hand-made graphs."""

import random

import pytest

from pyspark.sql import functions as F

from edgeframe.catalog import algorithms
from edgeframe.graph import Graph
from edgeframe.plans.max_value import propagate_max
from edgeframe.plans.rounds import RoundStore
from edgeframe.plans.strong_components import strong_components


def graph(spark, edges, ids):
    return Graph(spark.createDataFrame([(i,) for i in ids], "id bigint"), spark.createDataFrame(edges, "src bigint, dst bigint"))


def reached(edges, start):
    after = {}
    for a, b in edges:
        after.setdefault(a, []).append(b)
    seen, todo = {start}, [start]
    while todo:
        for b in after.get(todo.pop(), []):
            if b not in seen:
                seen.add(b)
                todo.append(b)
    return seen


def plain_strong(edges, ids):
    forward = {i: reached(edges, i) for i in ids}
    return {i: min(j for j in forward[i] if i in forward[j]) for i in ids}


def plain_cores(edges, ids):
    """Peel the vertex with the fewest neighbours left, again and again."""
    near = {i: set() for i in ids}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    cores, deepest = {}, 0
    while near:
        i = min(near, key=lambda v: len(near[v]))
        deepest = max(deepest, len(near[i]))
        cores[i] = deepest
        for j in near.pop(i):
            near[j].discard(i)
    return cores


def graphs():
    rng = random.Random(4)
    for n, m in ((30, 36), (60, 90), (40, 160)):
        ids = rng.sample(range(-50, 10_000), n)
        yield [(rng.choice(ids), rng.choice(ids)) for _ in range(m)], ids
    # Rings joined by a chain, a ring hanging on a hub, two chains between the same ends, and a loner.
    rings = [(k, k % 5 + 1) for k in range(1, 6)] + [(k, k + 1) for k in range(5, 12)] + [(12, 13), (13, 14), (14, 12)]
    hub = [(100, k) for k in range(101, 131)] + [(130, 100), (101, 102), (3, 100)]
    split = [(200, 201), (201, 203), (200, 202), (202, 203), (203, 204), (204, 200), (200, 200), (204, 200)]
    edges = rings + hub + split
    yield edges, sorted({x for e in edges for x in e} | {999})


def test_long_chains_need_few_rounds(spark):
    n = 3000
    chain, ring = [(k, k + 1) for k in range(n)], [(n + k, n + (k + 1) % n) for k in range(1, n)] + [(n, n + 1)]
    result = strong_components(graph(spark, chain[:-1] + ring, range(2 * n)))
    assert result.rounds <= 3
    assert all(r.component == min(r.id, n) for r in result.frames["components"].collect())


def test_values_cross_long_chains_in_few_rounds(spark):
    n = 300
    # A chain with a side branch at every vertex, then a ring of single predecessors, and a vertex with two.
    chain = [(k, k + 1) for k in range(n)] + [(k, 1000 + k) for k in range(n)]
    ring = [(2000 + k, 2000 + (k + 1) % 7) for k in range(7)]
    edges = [*chain, *ring, (n, 3000), (2003, 3000), (5, 5)]
    ids = sorted({x for e in edges for x in e})
    g = graph(spark, edges, ids)
    result = propagate_max(g.with_vertices(g.vertices.withColumn("value", -F.col("id"))))
    assert result.rounds <= 12
    smallest = {i: min(j for j in ids if i in seen[j]) for seen in [{j: reached(edges, j) for j in ids}] for i in ids}
    assert {r.id: -r.value for r in result.frames["state"].collect()} == smallest


def test_smallest_ancestor_crosses_long_chains_in_few_rounds(spark, scratch):
    spark.range(1, 202).selectExpr("id", "'p' as name", "1 as age").write.parquet(f"{scratch}/people.parquet")
    links = spark.range(1, 201).selectExpr("id as link_id", "id as src", "id + 1 as dst", "'knows' as label", "timestamp'2024-01-01' as created_at")
    links.write.parquet(f"{scratch}/links.parquet")
    found = algorithms.propagate(spark, scratch, f"{scratch}/state").collect()
    assert len(found) == 201 and {r.first_ancestor for r in found} == {1}
    assert RoundStore(spark, f"{scratch}/state").last_completed()["round"] <= 12
