"""Joins of skewed edges: which keys count as hot, and that salting changes no result."""

from __future__ import annotations

import pytest

from edgeframe.operators.skew import frequent_keys, salt_rows, salted_join


@pytest.fixture()
def edges(spark):
    """30,000 edges: a third leave vertex 7, a tenth have no source, targets are all different but for 5."""
    source = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 = 1 THEN NULL ELSE id END AS src"
    return spark.range(0, 30000, 1, 6).selectExpr("id AS link_id", source, "if(id % 50 = 0, 5, -id) AS dst")


def test_one_scan_finds_hot_keys_of_both_ends(edges, spark):
    assert frequent_keys(edges, ["src", "dst"]) == {"src": [7], "dst": [5]}
    assert frequent_keys(edges.limit(0), ["src"]) == {"src": []}


def test_salted_join_equals_plain_join(edges, spark):
    names = spark.range(-20000, 20000).selectExpr("id AS src", "concat('n', id) AS name")
    for how in ("inner", "left"):
        plain = edges.join(names, "src", how)
        for hot in ([7], [], None):
            joined = salted_join(edges, names, "src", how, salts=5, hot=hot).select(plain.columns)
            assert joined.count() == plain.count()
            assert joined.exceptAll(plain).isEmpty()


def test_rows_of_a_hot_key_spread_evenly(edges):
    sizes = [r["count"] for r in salt_rows(edges, "src", [7], 5).where("src = 7").groupBy("_salt").count().collect()]
    assert len(sizes) == 5 and max(sizes) < 1.2 * min(sizes)
