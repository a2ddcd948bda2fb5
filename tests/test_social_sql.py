"""Social-graph queries against their SQL definitions, on the small and the odd tables."""

import pytest

from conftest import tables
from compare import assert_same
from edgeframe.catalog import social

CASES = [
    ("build_graph", social.BUILD_GRAPH_SQL),
    ("edges", social.EDGES_SQL),
    ("num_vertices", social.NUM_VERTICES_SQL),
    ("num_edges", social.NUM_EDGES_SQL),
    ("triplets", social.TRIPLETS_SQL),
    ("map_vertices", social.MAP_VERTICES_SQL),
    ("vertex_labels", social.VERTEX_LABELS_SQL),
    ("square_values", social.SQUARE_VALUES_SQL),
    ("describe_relationships", social.DESCRIBE_RELATIONSHIPS_SQL),
    ("in_degrees", social.IN_DEGREES_SQL),
    ("out_degrees", social.OUT_DEGREES_SQL),
    ("degrees", social.DEGREES_SQL),
    ("out_degrees_by_messages", social.OUT_DEGREES_BY_MESSAGES_SQL),
    ("degree_distribution", social.DEGREE_DISTRIBUTION_SQL),
    ("collect_neighbors", social.COLLECT_NEIGHBORS_SQL),
    ("distinct_neighbors", social.DISTINCT_NEIGHBORS_SQL),
    ("neighbor_multiplicity", social.NEIGHBOR_MULTIPLICITY_SQL),
    ("mutual_link_pairs", social.MUTUAL_LINK_PAIRS_SQL),
    ("oldest_in_neighbor", social.OLDEST_IN_NEIGHBOR_SQL),
    ("oldest_young_follower", social.OLDEST_YOUNG_FOLLOWER_SQL),
    ("follower_age_profile", social.FOLLOWER_AGE_PROFILE_SQL),
    ("follower_age_buckets", social.FOLLOWER_AGE_BUCKETS_SQL),
    ("merge_parallel_edges", social.MERGE_PARALLEL_EDGES_SQL),
    ("subgraph_by_edge", social.SUBGRAPH_BY_EDGE_SQL),
    ("subgraph_by_endpoints", social.SUBGRAPH_BY_ENDPOINTS_SQL),
    ("number_parallel_edges", social.NUMBER_PARALLEL_EDGES_SQL),
    ("flag_return_edges", social.FLAG_RETURN_EDGES_SQL),
    ("dangling_endpoints", social.DANGLING_ENDPOINTS_SQL),
    ("duplicate_vertex_ids", social.DUPLICATE_VERTEX_IDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, sql):
    d = tables(scale)
    assert_same(getattr(social, name)(spark, d), d, sql)
