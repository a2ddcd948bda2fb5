"""Groupings of many rows go to more tasks than the session's number of shuffle partitions."""

from collections import Counter

from pyspark.sql import functions as F

from edgeframe import session
from edgeframe.catalog import social
from edgeframe.operators.distinct_counts import distinct_neighbor_counts
from edgeframe.operators.neighbors import neighbor_multiplicity


def most_in_a_task(rows):
    return max(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())


def test_tasks_keep_their_size_while_links_grow(spark, scratch, monkeypatch):
    links = spark.range(4000).selectExpr("id AS link_id", "id % 61 AS src", "id AS dst", "'follows' AS label", "now() AS created_at")
    links.unionByName(links.limit(10)).write.parquet(f"{scratch}/links.parquet")
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    assert most_in_a_task(social.edges(spark, scratch)) < 200
    assert most_in_a_task(social.neighbor_multiplicity(spark, scratch)) < 400
    assert social.edges(spark, scratch).count() == 4000


def test_pairs_count_edges_both_ways(spark):
    edges = [(1, 2), (2, 1), (2, 1), (3, 3), (None, 4), (4, None), (None, None)]
    found = neighbor_multiplicity(spark.createDataFrame(edges, "src long, dst long"), partitions=3)
    assert {(r.id, r.neighbor_id): r.edges for r in found.collect()} == Counter(edges + [(b, a) for a, b in edges])
    counts = distinct_neighbor_counts(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.id: r.neighbors for r in counts} == {1: 1, 2: 1, 3: 1, 4: 1, None: 2}
