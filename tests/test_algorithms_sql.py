"""Iterative algorithms, streams and file jobs against their SQL definitions."""

import pytest

from compare import assert_same
from conftest import tables
from edgeframe.catalog import algorithms, jobs, streams

ALGORITHMS = [
    "propagate_max",
    "graph_max_value",
    "shortest_paths",
    "shortest_distances",
    "format_routes",
    "landmark_hops",
    "connected_components",
    "component_members",
    "component_sizes",
    "pagerank_fixed",
    "pagerank_from_one",
    "follows_pagerank",
    "pagerank_tolerance",
    "ranks_with_users",
    "top_ranked_people",
    "component_leaders",
    "triangle_counts",
    "total_triangles",
    "follows_triangle_counts",
    "graph_profile",
]

ODD_ALGORITHMS = [
    "propagate_max",
    "shortest_paths",
    "landmark_hops",
    "connected_components",
    "pagerank_fixed",
    "triangle_counts",
    "component_leaders",
]

STREAMS = ["stream_degrees", "stream_oldest_young_follower", "stream_parallel_edge_keys"]

JOBS = [
    "job_graph_basics",
    "job_follower_ages",
    "job_trust_transform",
    "job_max_value",
    "job_weighted_routes",
    "job_landmark_hops",
    "job_components",
    "job_rank_report",
    "job_triangles",
    "job_viewer_export",
]


def _check(spark, module, name, scale):
    d = tables(scale)
    assert_same(getattr(module, name)(spark, d), d, getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ALGORITHMS)
def test_algorithm(spark, name):
    _check(spark, algorithms, name, "sf0.001")


@pytest.mark.parametrize("name", ODD_ALGORITHMS)
def test_algorithm_on_odd_tables(spark, name):
    _check(spark, algorithms, name, "odd")


def test_pagerank_to_convergence(spark, scratch):
    d = tables("sf0.001")
    ranks = algorithms.pagerank_to_convergence(spark, d, report_dir=f"{scratch}/report")
    assert_same(ranks, d, algorithms.PAGERANK_TO_CONVERGENCE_SQL)
    (line,) = spark.read.text(f"{scratch}/report").collect()
    assert int(line.value.removeprefix("rounds: ")) > 1


@pytest.mark.parametrize("name", STREAMS)
def test_stream(spark, name):
    _check(spark, streams, name, "sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_job(spark, name):
    _check(spark, jobs, name, "sf0.001")
