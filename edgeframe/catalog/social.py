"""Queries over the stored social graph (``people`` and ``links``).

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing is collected.  Beside each query stands its
definition in plain SQL over the same tables, used to test it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.operators import degrees as deg
from edgeframe.operators import messages, neighbors, ordering, structure, transform
from edgeframe.tables import link_partitions, people_rows, read_table, social_edges, social_graph

# Shared SQL definitions of the social graph: distinct links as edges; people
# (one row per id, smallest name then age, nulls lowest) plus link endpoints
# with no person row as vertices.
SOCIAL_GRAPH_SQL = """
WITH e AS (SELECT DISTINCT link_id, src, dst, label, created_at FROM links),
pv AS (
  SELECT id, name, age FROM (
    SELECT id, name, age,
           row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST, age ASC NULLS FIRST) AS rn
    FROM people) WHERE rn = 1),
v AS (
  SELECT id, name, age FROM pv
  UNION ALL
  SELECT x.id, CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER)
  FROM (SELECT src AS id FROM links UNION SELECT dst FROM links) x
  WHERE NOT EXISTS (SELECT 1 FROM people p WHERE p.id = x.id))
"""


def _raw_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw link endpoints: a cheap frame for finding hot vertices (copies barely change counts)."""
    return read_table(spark, tables_dir, "links").select("src", "dst")


BUILD_GRAPH_SQL = SOCIAL_GRAPH_SQL + "SELECT id, name, age FROM v"


def build_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The social graph's vertex table: one row per person id or link endpoint."""
    return social_graph(spark, tables_dir).vertices


EDGES_SQL = "SELECT DISTINCT link_id, src, dst, label, created_at FROM links"


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct link; parallel links and self-loops kept."""
    return social_edges(spark, tables_dir)


NUM_VERTICES_SQL = SOCIAL_GRAPH_SQL + "SELECT count(*) AS vertices FROM v"


def num_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return structure.num_vertices(social_graph(spark, tables_dir))


NUM_EDGES_SQL = "SELECT count(DISTINCT link_id) AS edges FROM links"


def num_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "links").agg(F.count_distinct("link_id").alias("edges"))


TRIPLETS_SQL = SOCIAL_GRAPH_SQL + """
SELECT e.link_id, e.src, e.dst, e.label, e.created_at,
       s.name AS src_name, s.age AS src_age, d.name AS dst_name, d.age AS dst_age
FROM e LEFT JOIN v s ON s.id = e.src LEFT JOIN v d ON d.id = e.dst
"""


def triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct link with both endpoints' name and age."""
    g = social_graph(spark, tables_dir)
    t = structure.triplets(g, hot_source=_raw_links(spark, tables_dir))
    return t.select("link_id", "src", "dst", "label", "created_at", "src_name", "src_age", "dst_name", "dst_age")


MAP_VERTICES_SQL = SOCIAL_GRAPH_SQL + "SELECT id, name, age, CAST(length(name) AS INTEGER) AS name_length FROM v"


def map_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform.map_vertices(social_graph(spark, tables_dir))


VERTEX_LABELS_SQL = SOCIAL_GRAPH_SQL + """
SELECT id, coalesce(name, '') || CASE WHEN age IS NULL THEN '' ELSE ',' || CAST(age AS VARCHAR) END
       || '[' || CAST(id AS VARCHAR) || ']' AS label
FROM v
"""


def vertex_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform.vertex_labels(social_graph(spark, tables_dir))


SQUARE_VALUES_SQL = "SELECT id, CAST(value AS BIGINT) * CAST(value AS BIGINT) AS squared FROM node_values"


def square_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform.square_values(read_table(spark, tables_dir, "node_values"))


DESCRIBE_RELATIONSHIPS_SQL = SOCIAL_GRAPH_SQL + """
SELECT e.link_id, coalesce(s.name, 'null') || ' is the ' || coalesce(e.label, 'null') || ' of '
       || coalesce(d.name, 'null') || '.' AS sentence
FROM e LEFT JOIN v s ON s.id = e.src LEFT JOIN v d ON d.id = e.dst
"""


def describe_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sentence per link: '<source> is the <label> of <target>.'"""
    g = social_graph(spark, tables_dir)
    return transform.describe_relationships(g, hot_source=_raw_links(spark, tables_dir))


IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM (SELECT DISTINCT link_id, src, dst FROM links) GROUP BY dst"


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deg.in_degrees(social_edges(spark, tables_dir, []))


OUT_DEGREES_SQL = "SELECT src AS id, count(*) AS out_degree FROM (SELECT DISTINCT link_id, src, dst FROM links) GROUP BY src"


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deg.out_degrees(social_edges(spark, tables_dir, []))


DEGREES_SQL = """
WITH e AS (SELECT DISTINCT link_id, src, dst FROM links)
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id
"""


def degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deg.degrees(social_edges(spark, tables_dir, []))


OUT_DEGREES_BY_MESSAGES_SQL = OUT_DEGREES_SQL


def out_degrees_by_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.out_degrees_by_messages(social_graph(spark, tables_dir, []))


DEGREE_DISTRIBUTION_SQL = SOCIAL_GRAPH_SQL + """
, ends AS (SELECT src AS id FROM e UNION ALL SELECT dst FROM e),
d AS (SELECT v.id, count(ends.id) AS degree FROM v LEFT JOIN ends ON ends.id = v.id GROUP BY v.id)
SELECT degree, count(*) AS vertices FROM d GROUP BY degree
"""


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deg.degree_distribution(social_graph(spark, tables_dir, []))


COLLECT_NEIGHBORS_SQL = SOCIAL_GRAPH_SQL + """
, ends AS (SELECT src AS id, dst AS nid FROM e UNION ALL SELECT dst, src FROM e),
l AS (
  SELECT ends.id, list({'id': n.id, 'name': n.name, 'age': n.age}
                       ORDER BY n.id ASC NULLS FIRST, n.name ASC NULLS FIRST, n.age ASC NULLS FIRST) AS neighbors
  FROM ends JOIN v n ON n.id = ends.nid GROUP BY ends.id)
SELECT v.id, coalesce(l.neighbors, []) AS neighbors FROM v LEFT JOIN l ON l.id = v.id
"""


def collect_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex, the (id, name, age) at the other end of every incident link, repeats kept."""
    g = social_graph(spark, tables_dir, [])
    return neighbors.collect_neighbors(g, _raw_links(spark, tables_dir), link_partitions(spark, tables_dir))


def neighbor_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person's neighbours with name, age and number of links, a hub's list in several parts."""
    g = social_graph(spark, tables_dir, [])
    return neighbors.neighbor_parts(g, hot_source=_raw_links(spark, tables_dir), partitions=link_partitions(spark, tables_dir))


DISTINCT_NEIGHBORS_SQL = SOCIAL_GRAPH_SQL + """
, ends AS (SELECT DISTINCT src AS id, dst AS nid FROM e UNION SELECT dst, src FROM e),
l AS (
  SELECT ends.id, list({'id': n.id, 'name': n.name, 'age': n.age} ORDER BY n.id) AS neighbors
  FROM ends JOIN v n ON n.id = ends.nid GROUP BY ends.id)
SELECT v.id, coalesce(l.neighbors, []) AS neighbors FROM v LEFT JOIN l ON l.id = v.id
"""


def distinct_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex, each distinct neighbour once, sorted by id."""
    g = social_graph(spark, tables_dir, [])
    return neighbors.distinct_neighbors(g, _raw_links(spark, tables_dir), link_partitions(spark, tables_dir))


NEIGHBOR_MULTIPLICITY_SQL = """
WITH e AS (SELECT DISTINCT link_id, src, dst FROM links)
SELECT id, neighbor_id, count(*) AS edges
FROM (SELECT src AS id, dst AS neighbor_id FROM e UNION ALL SELECT dst, src FROM e)
GROUP BY id, neighbor_id
"""


def neighbor_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbors.neighbor_multiplicity(social_edges(spark, tables_dir, []), link_partitions(spark, tables_dir))


MUTUAL_LINK_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT link_id, src, dst FROM links WHERE src <> dst)
SELECT least(src, dst) AS a, greatest(src, dst) AS b,
       count(*) FILTER (WHERE src < dst) AS a_to_b, count(*) FILTER (WHERE src > dst) AS b_to_a
FROM e GROUP BY 1, 2
HAVING count(*) FILTER (WHERE src < dst) > 0 AND count(*) FILTER (WHERE src > dst) > 0
"""


def mutual_link_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbors.mutual_link_pairs(social_edges(spark, tables_dir, []))


OLDEST_IN_NEIGHBOR_SQL = SOCIAL_GRAPH_SQL + """
SELECT e.dst AS id, max(s.age) AS max_age
FROM e JOIN v s ON s.id = e.src WHERE s.age IS NOT NULL GROUP BY e.dst
"""


def oldest_in_neighbor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.oldest_in_neighbor(social_graph(spark, tables_dir, []), hot_source=_raw_links(spark, tables_dir))


OLDEST_YOUNG_FOLLOWER_SQL = SOCIAL_GRAPH_SQL + """
SELECT e.dst AS id, max(s.age) AS max_age
FROM e JOIN v s ON s.id = e.src WHERE e.label = 'follows' AND s.age < 40 GROUP BY e.dst
"""


def oldest_young_follower(spark: SparkSession, tables_dir: str, max_age: int = 40) -> DataFrame:
    """For each person, the oldest age below ``max_age`` among their 'follows' sources."""
    return messages.oldest_young_follower(
        social_graph(spark, tables_dir), max_age, hot_source=_raw_links(spark, tables_dir)
    )


def aggregate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message aggregation with caller-defined parts, here: per person, the number of
    distinct labels on links touching them (each link sends its label to both ends)."""
    g = social_graph(spark, tables_dir)
    found = messages.aggregate_messages(
        g,
        lambda m: F.count_distinct(m),
        to_src=F.col("label"),
        to_dst=F.col("label"),
    )
    return found.select("id", F.col("msg").alias("distinct_labels"))


FOLLOWER_AGE_PROFILE_SQL = SOCIAL_GRAPH_SQL + """
SELECT e.dst AS id, count(*) AS follows_links, min(s.age) AS min_age, max(s.age) AS max_age, avg(s.age) AS mean_age
FROM e JOIN v s ON s.id = e.src WHERE e.label = 'follows' AND s.age IS NOT NULL GROUP BY e.dst
"""


def follower_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each person, how many 'follows' links with a known source age reach them, and those ages' min, max and mean."""
    return messages.follower_age_profile(social_graph(spark, tables_dir), hot_source=_raw_links(spark, tables_dir))


FOLLOWER_AGE_BUCKETS_SQL = SOCIAL_GRAPH_SQL + """
, f AS (SELECT DISTINCT e.dst AS id, e.src, s.age FROM e JOIN v s ON s.id = e.src
        WHERE e.label = 'follows' AND s.age IS NOT NULL)
SELECT id, count(*) FILTER (age < 20) AS under_20, count(*) FILTER (age BETWEEN 20 AND 39) AS from_20_to_39,
       count(*) FILTER (age BETWEEN 40 AND 59) AS from_40_to_59, count(*) FILTER (age >= 60) AS from_60
FROM f GROUP BY id
"""


def follower_age_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each person, how many different people of each age band follow them."""
    return messages.follower_age_buckets(social_graph(spark, tables_dir))


MERGE_PARALLEL_EDGES_SQL = """
WITH e AS (SELECT DISTINCT link_id, src, dst, label, created_at FROM links)
SELECT src, dst, count(*) AS weight, coalesce(list_sort(list(DISTINCT label) FILTER (label IS NOT NULL)), []) AS labels,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM e GROUP BY src, dst
"""


def merge_parallel_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All links from one person to another as one weighted edge."""
    return structure.merge_parallel_edges(social_edges(spark, tables_dir))


SUBGRAPH_BY_EDGE_SQL = "SELECT DISTINCT link_id, src, dst, label FROM links WHERE label = 'follows'"


def subgraph_by_edge(spark: SparkSession, tables_dir: str, label: str = "follows") -> DataFrame:
    g = transform.subgraph_by_edge(social_graph(spark, tables_dir), label)
    return g.edges.select("link_id", "src", "dst", "label")


SUBGRAPH_BY_ENDPOINTS_SQL = SOCIAL_GRAPH_SQL + """
SELECT e.link_id, e.src, e.dst, e.label
FROM e JOIN v s ON s.id = e.src JOIN v d ON d.id = e.dst
WHERE length(s.name) > 3 AND length(d.name) > 3
"""


def subgraph_by_endpoints(spark: SparkSession, tables_dir: str, min_length: int = 3) -> DataFrame:
    g = transform.subgraph_by_endpoints(social_graph(spark, tables_dir, ["label"]), min_length, hot_source=_raw_links(spark, tables_dir))
    return g.edges.select("link_id", "src", "dst", "label")


DEFAULT_SEED = 42


def random_edge_labels(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return transform.random_edge_labels(social_edges(spark, tables_dir), seed).select("link_id", "trust")


def trusted_subgraph(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    g = transform.trusted_subgraph(social_graph(spark, tables_dir), seed)
    return g.edges.select("link_id", "src", "dst", "label")


def map_triplets(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return transform.map_triplets(social_graph(spark, tables_dir), seed, hot_source=_raw_links(spark, tables_dir))


NUMBER_PARALLEL_EDGES_SQL = """
WITH e AS (SELECT DISTINCT link_id, src, dst FROM links),
r AS (SELECT link_id, src, dst, row_number() OVER (PARTITION BY src, dst ORDER BY link_id) AS k FROM e)
SELECT link_id, CAST(src AS VARCHAR) || '-' || CAST(dst AS VARCHAR)
       || CASE WHEN k = 1 THEN '' ELSE '-' || CAST(k - 2 AS VARCHAR) END AS edge_key
FROM r
"""


def number_parallel_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.number_parallel_edges(social_edges(spark, tables_dir, []).select("link_id", "src", "dst")).select(
        "link_id", "edge_key"
    )


FLAG_RETURN_EDGES_SQL = """
WITH e AS (SELECT DISTINCT link_id, src, dst FROM links)
SELECT a.link_id, EXISTS (SELECT 1 FROM e b WHERE b.src = a.dst AND b.dst = a.src AND b.link_id < a.link_id)
       AS return_edge
FROM e a
"""


def flag_return_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = social_edges(spark, tables_dir, []).select("link_id", "src", "dst")
    return ordering.flag_return_edges(e, hot_source=_raw_links(spark, tables_dir)).select("link_id", "return_edge")


DANGLING_ENDPOINTS_SQL = """
WITH e AS (SELECT DISTINCT link_id, src, dst FROM links),
u AS (SELECT src AS id, 1 AS s, 0 AS d FROM e UNION ALL SELECT dst, 0, 1 FROM e)
SELECT id, CAST(sum(s) AS BIGINT) AS as_src, CAST(sum(d) AS BIGINT) AS as_dst FROM u
WHERE id NOT IN (SELECT id FROM people) GROUP BY id
"""


def dangling_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return structure.dangling_endpoints(people_rows(spark, tables_dir), social_edges(spark, tables_dir, []))


DUPLICATE_VERTEX_IDS_SQL = """
WITH r AS (
  SELECT id, name, age, count(*) OVER (PARTITION BY id) AS rows,
         row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST, age ASC NULLS FIRST) AS rn
  FROM people),
var AS (SELECT id, count(*) AS variants FROM (SELECT DISTINCT id, name, age FROM people) GROUP BY id)
SELECT r.id, r.rows, var.variants, r.name AS kept_name, r.age AS kept_age
FROM r JOIN var ON var.id = r.id WHERE r.rn = 1 AND r.rows >= 2
"""


def duplicate_vertex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return structure.duplicate_vertex_ids(people_rows(spark, tables_dir))
