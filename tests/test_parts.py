"""Long lists in parts: nothing lost, nothing twice, no part too long."""

from __future__ import annotations

from collections import Counter

from edgeframe.graph import Graph
from edgeframe.operators.neighbors import neighbor_parts
from edgeframe.operators.parts import in_parts
from edgeframe.plans.components import member_parts


def test_parts_hold_every_row_once(spark):
    # Key 1 has 3000 values, key 2 has 50 equal ones that no hash can spread, key 3 has one.
    rows = spark.range(3051).selectExpr(
        "CASE WHEN id < 3000 THEN 1 WHEN id < 3050 THEN 2 ELSE 3 END AS k", "if(id BETWEEN 3000 AND 3049, -1, id) AS v"
    )
    parts = in_parts(rows, "k", "v", size=20).collect()
    assert Counter((p.k, v) for p in parts for v in p.vs) == Counter(map(tuple, rows.collect()))
    assert max(len(p.vs) for p in parts) == 20
    assert len({(p.k, p.part) for p in parts}) == len(parts)
    assert all(p.vs == sorted(p.vs) for p in parts)
    assert [(p.part, p.vs) for p in parts if p.k == 3] == [(0, [3050])]


def test_neighbours_and_members_in_parts(spark):
    people = spark.createDataFrame([(k, f"p{k}") for k in range(12)], "id long, name string")
    links = spark.createDataFrame([(0, k) for k in range(1, 11)] + [(3, 0), (5, 5)], "src long, dst long")
    parts = neighbor_parts(Graph(people, links), size=4).collect()
    hub = sorted(tuple(n) for p in parts if p.id == 0 for n in p.neighbors)
    assert hub == [(k, 2 if k == 3 else 1, f"p{k}") for k in sorted(range(1, 11))]
    assert all(len(p.neighbors) <= 4 for p in parts) and 11 not in {p.id for p in parts}
    stars = people.selectExpr("id", "if(id < 11, 0, id) AS component")
    members = member_parts(stars, size=4).collect()
    assert sorted(m for p in members if p.component == 0 for m in p.member_ids) == list(range(11))
    assert max(len(p.member_ids) for p in members) <= 4


def test_rows_are_not_shuffled_to_their_counts(spark, capsys):
    rows = spark.range(5000).selectExpr("id % 7 AS k", "id AS v").repartition(3)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        in_parts(rows, "k", "v", size=20).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
