"""Iterative graph algorithms over the stored tables.

Each function takes a SparkSession and the folder holding the tables, runs
the algorithm (one Spark job per round, state in the checkpoint folder) and
returns the result DataFrame.  Pass ``state_dir`` to keep the round state in
a folder of your choosing; running again with the same folder resumes after
the last completed round.  Beside each query stands its definition in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeframe.catalog.social import SOCIAL_GRAPH_SQL
from edgeframe.graph import Graph
from edgeframe.operators.distinct_counts import distinct_neighbor_counts
from edgeframe.plans import components as cc
from edgeframe.plans import cores
from edgeframe.plans import landmarks as lm
from edgeframe.plans import max_value as mv
from edgeframe.plans import pagerank as pr
from edgeframe.plans import shortest_paths as sp
from edgeframe.plans import strong_components as sc
from edgeframe.plans import triangles as tri
from edgeframe.plans.propagate import VertexProgram
from edgeframe.plans.propagate import propagate as run_program
from edgeframe.sources.sinks import write_report
from edgeframe.tables import link_partitions, people_rows, road_graph, social_edges, social_graph, value_graph

# --- maximum value -----------------------------------------------------------

VALUE_GRAPH_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM links WHERE src <> dst),
v AS (
  SELECT x.id, coalesce(nv.value, 0) AS value
  FROM (SELECT id FROM node_values UNION SELECT src FROM links UNION SELECT dst FROM links) x
  LEFT JOIN node_values nv ON nv.id = x.id),
r(id, value) USING KEY (id) AS (
  SELECT id, value FROM v
  UNION
  SELECT m.id, m.value
  FROM (SELECT e.dst AS id, max(r.value) AS value FROM r JOIN e ON e.src = r.id GROUP BY e.dst) m
  JOIN recurring.r cur ON cur.id = m.id
  WHERE m.value > cur.value)
"""

PROPAGATE_MAX_SQL = VALUE_GRAPH_SQL + "SELECT id, value FROM r"


def propagate_max(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every vertex of the value graph with the highest value among itself and its ancestors."""
    return mv.propagate_max(value_graph(spark, tables_dir), state_dir).frames["state"]


GRAPH_MAX_VALUE_SQL = VALUE_GRAPH_SQL + "SELECT max(value) AS max_value FROM v"


def graph_max_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mv.graph_max_value(value_graph(spark, tables_dir).vertices)


def propagate(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """A caller-defined vertex program: the smallest person id that can reach each person.

    Every person starts with its own id; each round, ids flow along links and
    a person keeps the smallest id it has received.
    """
    g = social_graph(spark, tables_dir)
    program = VertexProgram(
        initial={"first_ancestor": F.col("id")},
        message=F.col("src_first_ancestor"),
        merge=F.min,
        apply={"first_ancestor": F.least(F.col("first_ancestor"), F.col("msg"))},
        activate="changed",
        passes_on=True,
    )
    pairs = g.edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    return run_program(g.with_edges(pairs), program, state_dir=state_dir, name="smallest-ancestor").frames["state"]


# --- shortest paths ----------------------------------------------------------

ROAD_GRAPH_SQL = """
WITH RECURSIVE e AS (
  SELECT src, dst, min(weight) AS w FROM roads WHERE weight IS NOT NULL AND src <> dst GROUP BY src, dst),
v AS (
  SELECT id, name FROM places
  UNION ALL
  SELECT x.id, CAST(NULL AS VARCHAR) FROM (SELECT src AS id FROM roads UNION SELECT dst FROM roads) x
  WHERE x.id NOT IN (SELECT id FROM places)),
d(id, dist, hops, route) USING KEY (id) AS (
  SELECT id, 0.0::DOUBLE, 0, [id] FROM v WHERE id = 1
  UNION
  SELECT m.id, m.best.dist, m.best.hops, m.best.route FROM (
    SELECT e.dst AS id, min({'dist': d.dist + e.w, 'hops': d.hops + 1, 'route': list_append(d.route, e.dst)}) AS best
    FROM d JOIN e ON e.src = d.id GROUP BY e.dst) m
  LEFT JOIN recurring.d cur ON cur.id = m.id
  WHERE cur.id IS NULL OR m.best < {'dist': cur.dist, 'hops': cur.hops, 'route': cur.route})
"""

SHORTEST_PATHS_SQL = ROAD_GRAPH_SQL + """
SELECT v.id, v.name, coalesce(d.dist, 'inf'::DOUBLE) AS distance, coalesce(d.route, []::BIGINT[]) AS route_ids
FROM v LEFT JOIN d ON d.id = v.id
"""


def shortest_paths(spark: SparkSession, tables_dir: str, source: int = 1, state_dir: str | None = None) -> DataFrame:
    """Least weight sum from ``source`` to every place, with the route (fewest edges, then smallest ids)."""
    g = road_graph(spark, tables_dir)
    state = sp.shortest_paths(g, source, state_dir).frames["state"]
    return sp.with_names(state, g.vertices).select("id", "name", "distance", "route_ids")


SHORTEST_DISTANCES_SQL = ROAD_GRAPH_SQL + """
SELECT v.id, coalesce(d.dist, 'inf'::DOUBLE) AS distance FROM v LEFT JOIN d ON d.id = v.id
"""


def shortest_distances(spark: SparkSession, tables_dir: str, source: int = 1, state_dir: str | None = None) -> DataFrame:
    return sp.shortest_distances(road_graph(spark, tables_dir), source, state_dir).frames["state"]


FORMAT_ROUTES_SQL = ROAD_GRAPH_SQL + """
SELECT d.id, string_agg(coalesce(s.name, 'null') || ' [' || CAST(u.stop AS VARCHAR) || ']', ' => ' ORDER BY u.pos) AS route_text
FROM d, unnest(d.route) WITH ORDINALITY AS u(stop, pos) JOIN v s ON s.id = u.stop
GROUP BY d.id
"""


def format_routes(spark: SparkSession, tables_dir: str, source: int = 1, state_dir: str | None = None) -> DataFrame:
    """'Name [id] => Name [id] => ...' for each place reachable from ``source``."""
    g = road_graph(spark, tables_dir)
    state = sp.shortest_paths(g, source, state_dir).frames["state"]
    return sp.route_texts(state, g.vertices)


# --- landmarks ---------------------------------------------------------------

LANDMARK_HOPS_BASE_SQL = SOCIAL_GRAPH_SQL.replace("WITH e AS", "WITH RECURSIVE e AS") + """,
pe AS (SELECT DISTINCT src, dst FROM links WHERE src <> dst),
h(id, landmark, hops) USING KEY (id, landmark) AS (
  SELECT id, id, 0 FROM v WHERE id IN (1, 5)
  UNION
  SELECT m.id, m.landmark, m.hops FROM (
    SELECT pe.src AS id, h.landmark, min(h.hops) + 1 AS hops FROM h JOIN pe ON pe.dst = h.id GROUP BY ALL) m
  LEFT JOIN recurring.h cur ON cur.id = m.id AND cur.landmark = m.landmark
  WHERE cur.id IS NULL)
"""

LANDMARK_HOPS_SQL = LANDMARK_HOPS_BASE_SQL + "SELECT id, landmark, CAST(hops AS INTEGER) AS hops FROM h"


def landmark_hops(
    spark: SparkSession, tables_dir: str, landmarks: tuple[int, ...] = (1, 5), state_dir: str | None = None
) -> DataFrame:
    """Fewest links on a directed path from every person to each landmark it can reach."""
    return lm.landmark_hops(social_graph(spark, tables_dir, []), landmarks, state_dir).frames["hops"]


def landmark_hop_maps(
    spark: SparkSession, tables_dir: str, landmarks: tuple[int, ...] = (1, 5), state_dir: str | None = None
) -> DataFrame:
    g = social_graph(spark, tables_dir, [])
    return lm.hop_maps(g.vertices, lm.landmark_hops(g, landmarks, state_dir).frames["hops"])


# --- components --------------------------------------------------------------

COMPONENT_LABELS_SQL = """,
ue AS (SELECT src AS a, dst AS b FROM links UNION SELECT dst, src FROM links),
c(id, comp) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT m.id, m.comp FROM (SELECT ue.b AS id, min(c.comp) AS comp FROM c JOIN ue ON ue.a = c.id GROUP BY ue.b) m
  JOIN recurring.c cur ON cur.id = m.id WHERE m.comp < cur.comp)
"""

COMPONENTS_BASE_SQL = SOCIAL_GRAPH_SQL.replace("WITH e AS", "WITH RECURSIVE e AS") + COMPONENT_LABELS_SQL

CONNECTED_COMPONENTS_SQL = COMPONENTS_BASE_SQL + "SELECT id, comp AS component FROM c"


def _components(spark: SparkSession, tables_dir: str, state_dir: str | None) -> DataFrame:
    return cc.connected_components(social_graph(spark, tables_dir, []), state_dir).frames["components"]


def connected_components(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every person labelled with the smallest id of its weakly connected component."""
    return _components(spark, tables_dir, state_dir)


def strong_components(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every person labelled with the smallest id among those who reach it and whom it reaches along directed links."""
    return sc.strong_components(social_graph(spark, tables_dir, []), state_dir).frames["components"]


def core_numbers(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """How deep every person sits in the densely linked core of the network: the greatest k of its k-cores."""
    return cores.core_numbers(social_graph(spark, tables_dir, []), state_dir).frames["cores"]


COMPONENT_MEMBERS_SQL = COMPONENTS_BASE_SQL + (
    "SELECT comp AS component, list(id ORDER BY id) AS member_ids FROM c GROUP BY comp"
)


def component_members(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return cc.component_members(_components(spark, tables_dir, state_dir)).select("component", "member_ids")


def member_parts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The people of every component, a giant component's list in several parts."""
    return cc.member_parts(_components(spark, tables_dir, state_dir))


COMPONENT_SIZES_SQL = COMPONENTS_BASE_SQL + "SELECT comp AS component, count(*) AS size FROM c GROUP BY comp"


def component_sizes(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return cc.component_sizes(_components(spark, tables_dir, state_dir))


# --- PageRank ----------------------------------------------------------------


def _fixed_rank_sql(
    start: float,
    edge_filter: str = "",
    vertex_source: str = "v",
    final: str = "SELECT id, rank FROM r WHERE it = 5",
) -> str:
    return SOCIAL_GRAPH_SQL.replace("WITH e AS", "WITH RECURSIVE e AS") + f""",
lv AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
re AS (SELECT * FROM e {edge_filter}),
od AS (SELECT src, count(*) AS n FROM re GROUP BY src),
ext AS (
  SELECT re.src, re.dst, 1.0::DOUBLE / od.n AS w FROM re JOIN od ON od.src = re.src
  UNION ALL SELECT id, id, 0.0::DOUBLE FROM {vertex_source}),
r(it, id, rank) AS (
  SELECT 0, id, {start}::DOUBLE FROM {vertex_source}
  UNION ALL
  SELECT r.it + 1, ext.dst, 0.15 + 0.85 * sum(r.rank * ext.w)
  FROM r JOIN ext ON ext.src = r.id WHERE r.it < 5 GROUP BY r.it, ext.dst)
{final}
"""


PAGERANK_FIXED_SQL = _fixed_rank_sql(0.15)


def pagerank_fixed(spark: SparkSession, tables_dir: str, rounds: int = 5, state_dir: str | None = None) -> DataFrame:
    """Five synchronous PageRank rounds from 0.15 over the distinct links."""
    return pr.pagerank_fixed(social_graph(spark, tables_dir, []), rounds, pr.RESET, state_dir).frames["ranks"]


PAGERANK_FROM_ONE_SQL = _fixed_rank_sql(1.0)


def pagerank_from_one(spark: SparkSession, tables_dir: str, rounds: int = 5, state_dir: str | None = None) -> DataFrame:
    return pr.pagerank_fixed(social_graph(spark, tables_dir, []), rounds, 1.0, state_dir).frames["ranks"]


FOLLOWS_PAGERANK_SQL = _fixed_rank_sql(0.15, "WHERE label = 'follows'")


def follows_pagerank(spark: SparkSession, tables_dir: str, rounds: int = 5, state_dir: str | None = None) -> DataFrame:
    """PageRank over 'follows' links only; every person stays a vertex."""
    g = social_graph(spark, tables_dir)
    follows = g.with_edges(g.edges.where(F.col("label") == F.lit("follows")))
    return pr.pagerank_fixed(follows, rounds, pr.RESET, state_dir).frames["ranks"]


PAGERANK_TOLERANCE_SQL = SOCIAL_GRAPH_SQL.replace("WITH e AS", "WITH RECURSIVE e AS") + """,
od AS (SELECT src, count(*) AS n FROM e GROUP BY src),
ew AS (SELECT e.src, e.dst, 1.0::DOUBLE / od.n AS w FROM e JOIN od ON od.src = e.src),
dl(it, id, delta) AS (
  SELECT 0, id, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT dl.it + 1, ew.dst, 0.85 * sum(dl.delta * ew.w)
  FROM dl JOIN ew ON ew.src = dl.id WHERE dl.delta > 0.001 GROUP BY dl.it, ew.dst)
SELECT v.id, 0.15 + coalesce(sum(dl.delta) FILTER (WHERE dl.it > 0), 0) AS rank
FROM v LEFT JOIN dl ON dl.id = v.id GROUP BY v.id
"""


def pagerank_tolerance(spark: SparkSession, tables_dir: str, tol: float = 0.001, state_dir: str | None = None) -> DataFrame:
    """Delta PageRank: rank changes above ``tol`` are forwarded until none is."""
    return pr.pagerank_tolerance(social_graph(spark, tables_dir, []), tol, state_dir).frames["state"]


PAGERANK_TO_CONVERGENCE_SQL = SOCIAL_GRAPH_SQL.replace("WITH e AS", "WITH RECURSIVE e AS") + """,
od AS (SELECT src, count(*) AS n FROM e GROUP BY src),
ext AS (
  SELECT e.src, e.dst, 1.0::DOUBLE / od.n AS w FROM e JOIN od ON od.src = e.src
  UNION ALL SELECT id, id, 0.0::DOUBLE FROM v),
r(it, id, rank) AS (
  SELECT 0, id, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT r.it + 1, ext.dst, 0.15 + 0.85 * sum(r.rank * ext.w)
  FROM r JOIN ext ON ext.src = r.id WHERE r.it < 300 GROUP BY r.it, ext.dst),
ch AS (SELECT b.it, max(abs(b.rank - a.rank)) AS m FROM r a JOIN r b ON b.id = a.id AND b.it = a.it + 1 GROUP BY b.it),
stop AS (SELECT min(it) AS it FROM ch WHERE m < 0.001)
SELECT r.id, r.rank FROM r JOIN stop ON r.it = stop.it
"""


def pagerank_to_convergence(
    spark: SparkSession, tables_dir: str, tol: float = 0.001, state_dir: str | None = None, report_dir: str | None = None
) -> DataFrame:
    """Fixed-update PageRank repeated until no rank moves by ``tol`` or more in a round.

    With ``report_dir``, the number of rounds run is written there as a report line.
    """
    result = pr.pagerank_to_convergence(social_graph(spark, tables_dir, []), tol, state_dir)
    if report_dir:
        write_report(spark.range(1), report_dir, "rounds: %d", F.lit(result.rounds))
    return result.frames["ranks"]


RANKS_WITH_USERS_SQL = _fixed_rank_sql(
    0.15,
    vertex_source="lv",
    final="SELECT p.id, p.name, p.age, r.rank FROM r JOIN people p ON p.id = r.id WHERE r.it = 5",
)


def ranks_with_users(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ranks of the graph formed by the links alone, joined to the raw person rows by id."""
    edges = social_edges(spark, tables_dir)
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    ranks = pr.pagerank_fixed(Graph(ids, edges), 5, pr.RESET, state_dir).frames["ranks"]
    return people_rows(spark, tables_dir).join(ranks, "id", "inner").select("id", "name", "age", "rank")


# --- rank reports ------------------------------------------------------------

# Ranks are compared to 9 decimals: sums taken in another order differ in the
# last bits, and such near-ties are ties, broken by the smaller id.
RANK_ORDER_DIGITS = 9

TOP_RANKED_PEOPLE_SQL = _fixed_rank_sql(
    0.15,
    final=f""", pr AS (SELECT id, rank FROM r WHERE it = 5)
SELECT row_number() OVER (ORDER BY round(pr.rank, {RANK_ORDER_DIGITS}) DESC, pr.id) AS position,
       pr.id, v.name, v.age, pr.rank
FROM pr JOIN v ON v.id = pr.id
ORDER BY round(pr.rank, {RANK_ORDER_DIGITS}) DESC, pr.id LIMIT 10""",
)


def top_ranked_people(
    spark: SparkSession, tables_dir: str, k: int = 10, state_dir: str | None = None
) -> DataFrame:
    """The k people with the highest five-round PageRank, with name and age, positions 1 to k.

    The top k is a distributed take (each task keeps its k best, then the
    partial lists are merged), so only k rows ever meet the vertex table.
    """
    g = social_graph(spark, tables_dir)
    ranks = pr.pagerank_fixed(g, 5, pr.RESET, state_dir).frames["ranks"]
    order = [F.round("rank", RANK_ORDER_DIGITS).desc(), F.col("id").asc()]
    top = ranks.orderBy(*order).limit(k)
    named = top.join(g.vertices, "id", "left")
    position = F.row_number().over(Window.orderBy(*order))  # over k rows only
    return named.select(position.alias("position"), "id", "name", "age", "rank")


COMPONENT_LEADERS_SQL = _fixed_rank_sql(
    0.15,
    final=COMPONENT_LABELS_SQL
    + f""", pr AS (SELECT id, rank FROM r WHERE it = 5),
j AS (
  SELECT c.comp, c.id, pr.rank,
         row_number() OVER (PARTITION BY c.comp ORDER BY round(pr.rank, {RANK_ORDER_DIGITS}) DESC, c.id) AS pos,
         count(*) OVER (PARTITION BY c.comp) AS size
  FROM c JOIN pr ON pr.id = c.id)
SELECT comp AS component, size, id AS leader, rank AS leader_rank FROM j WHERE pos = 1""",
)


def component_leaders(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per weakly connected component: its size and its member with the highest five-round PageRank.

    Components and ranks are joined one-to-one on id; the leader is a
    ``max_by`` per component, which aggregates partially inside each task, so
    a component holding most vertices is never gathered into one task.
    """
    g = social_graph(spark, tables_dir)
    comps = cc.connected_components(g, _sub(state_dir, "components")).frames["components"]
    ranks = pr.pagerank_fixed(g, 5, pr.RESET, _sub(state_dir, "ranks")).frames["ranks"]
    order = F.struct(F.round("rank", RANK_ORDER_DIGITS), -F.col("id"))
    leaders = comps.join(ranks, "id", "inner").groupBy("component").agg(
        F.count(F.lit(1)).alias("size"), F.max_by(F.struct("id", "rank"), order).alias("_leader")
    )
    return leaders.select("component", "size", F.col("_leader.id").alias("leader"), F.col("_leader.rank").alias("leader_rank"))


def _sub(state_dir: str | None, name: str) -> str | None:
    return f"{state_dir.rstrip('/')}/{name}" if state_dir else None


# --- triangles ---------------------------------------------------------------


def _triangles_sql(edge_filter: str = "") -> str:
    return SOCIAL_GRAPH_SQL + f""",
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst {edge_filter}),
t AS (
  SELECT p1.a AS x, p1.b AS y, p2.b AS z
  FROM p p1 JOIN p p2 ON p2.a = p1.b JOIN p p3 ON p3.a = p1.a AND p3.b = p2.b),
k AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY id)
"""


TRIANGLE_COUNTS_SQL = _triangles_sql() + "SELECT v.id, coalesce(k.n, 0) AS triangles FROM v LEFT JOIN k ON k.id = v.id"


def triangle_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Triangles through every person, direction ignored, 0 included."""
    return tri.triangle_counts(social_graph(spark, tables_dir, []), state_dir)


TOTAL_TRIANGLES_SQL = _triangles_sql() + "SELECT count(*) AS triangles FROM t"


def total_triangles(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return tri.total_triangles(social_edges(spark, tables_dir, []), state_dir)


FOLLOWS_TRIANGLE_COUNTS_SQL = _triangles_sql("AND label = 'follows'") + (
    "SELECT v.id, coalesce(k.n, 0) AS triangles FROM v LEFT JOIN k ON k.id = v.id"
)


def follows_triangle_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    g = social_graph(spark, tables_dir)
    return tri.triangle_counts(g.with_edges(g.edges.where(F.col("label") == F.lit("follows"))), state_dir)


def approx_total_triangles(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The triangle count as a double; counted exactly, so it meets any error bound."""
    return tri.approx_total_triangles(social_edges(spark, tables_dir, []), state_dir=state_dir)


def approx_distinct_neighbor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint, its distinct neighbours in either direction.

    Counted exactly: the two-stage count is skew-safe and shuffles less than a
    per-vertex sketch, and it meets any error bound an estimate would promise.
    """
    return distinct_neighbor_counts(social_edges(spark, tables_dir, []).select("src", "dst"), link_partitions(spark, tables_dir))


# --- profile -----------------------------------------------------------------

GRAPH_PROFILE_SQL = COMPONENTS_BASE_SQL + """,
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
t AS (SELECT p1.a FROM p p1 JOIN p p2 ON p2.a = p1.b JOIN p p3 ON p3.a = p1.a AND p3.b = p2.b),
ends AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT
  (SELECT count(*) FROM v) AS vertices,
  (SELECT count(*) FROM e) AS edges,
  (SELECT count(*) FROM e WHERE src = dst) AS self_loops,
  (SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS repeated_edges,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e WHERE src < dst) x
     WHERE EXISTS (SELECT 1 FROM e y WHERE y.src = x.dst AND y.dst = x.src)) AS reciprocal_pairs,
  (SELECT count(*) FROM v WHERE id NOT IN (SELECT id FROM ends)) AS isolated_vertices,
  (SELECT count(DISTINCT comp) FROM c) AS components,
  (SELECT count(*) FROM t) AS triangles
"""


def graph_profile(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Size, self-loops, repeats, reciprocal pairs, isolated vertices, components and triangles, in one row.

    Each figure is a scalar subquery over the graph (the components and
    triangles come from their own jobs), so no partial result is collected.
    """
    g = social_graph(spark, tables_dir, [])  # labels and times would only be shuffled
    e = g.edges
    pairs = e.select("src", "dst").distinct()
    ends = e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    comps = cc.connected_components(g, state_dir).frames["components"]

    def count(df: DataFrame):
        return df.select(F.count(F.lit(1))).scalar()

    mutual = pairs.where(F.col("src") < F.col("dst")).join(
        pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")), ["src", "dst"], "left_semi"
    )
    figures = [
        count(g.vertices).alias("vertices"),
        count(e).alias("edges"),
        count(e.where(F.col("src") == F.col("dst"))).alias("self_loops"),
        (count(e) - count(pairs)).alias("repeated_edges"),
        count(mutual).alias("reciprocal_pairs"),
        count(g.vertices.select("id").join(ends, "id", "left_anti")).alias("isolated_vertices"),
        count(comps.select("component").distinct()).alias("components"),
        tri.total_triangles(e).scalar().alias("triangles"),
    ]
    return spark.range(1).select(*figures)
