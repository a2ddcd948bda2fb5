"""The end-to-end file jobs over the stored line table (``graph_lines``).

Each function runs one job of ``edgeframe.jobs`` on the line table and
returns its result table (jobs write their tables and reports only when
given an output folder).  Beside each stands its definition in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edgeframe.jobs import other_files, social_files
from edgeframe.sources.lines import line_table


def _data_lines(file: str) -> str:
    return (
        f"SELECT line_no, string_split(rtrim(line, ' '), ' ') AS f FROM graph_lines "
        f"WHERE file = '{file}' AND length(line) > 0 AND NOT starts_with(line, '#')"
    )


# Members (one row per id: smallest name, then age) plus tie endpoints without a member line;
# one edge per tie data line.
PERSON_FILES_SQL = f"""
WITH RECURSIVE
te AS (SELECT line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, f[3] AS label
       FROM ({_data_lines('ties_edges.txt')})),
pr AS (SELECT line_no, CAST(f[1] AS BIGINT) AS id, f[2] AS name, CAST(f[3] AS INTEGER) AS age
       FROM ({_data_lines('members_vertices.txt')})),
pv AS (SELECT id, name, age FROM (
         SELECT *, row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST, age ASC NULLS FIRST) AS rn FROM pr)
       WHERE rn = 1),
v AS (SELECT id, name, age FROM pv
      UNION ALL
      SELECT x.id, CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER)
      FROM (SELECT src AS id FROM te UNION SELECT dst FROM te) x WHERE x.id NOT IN (SELECT id FROM pv))
"""

JOB_GRAPH_BASICS_SQL = PERSON_FILES_SQL + """,
ends AS (SELECT src AS id, 0 AS i, 1 AS o FROM te UNION ALL SELECT dst, 1, 0 FROM te),
dg AS (SELECT id, sum(i) AS i, sum(o) AS o FROM ends GROUP BY id),
nb AS (SELECT id, list_sort(list(DISTINCT n)) AS l
       FROM (SELECT src AS id, dst AS n FROM te UNION ALL SELECT dst, src FROM te) GROUP BY id)
SELECT v.id, v.name, v.age,
       CAST(coalesce(dg.i, 0) AS BIGINT) AS in_degree, CAST(coalesce(dg.o, 0) AS BIGINT) AS out_degree,
       CAST(coalesce(dg.i, 0) + coalesce(dg.o, 0) AS BIGINT) AS degree,
       coalesce(nb.l, []::BIGINT[]) AS neighbor_ids
FROM v LEFT JOIN dg ON dg.id = v.id LEFT JOIN nb ON nb.id = v.id
"""


def job_graph_basics(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Members and ties as a graph: degrees and neighbour ids of every vertex."""
    return social_files.graph_basics(line_table(spark, tables_dir), out_dir)


JOB_FOLLOWER_AGES_SQL = PERSON_FILES_SQL + """
SELECT v.id, CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree, oi.a AS oldest_in_age, oy.a AS oldest_young_follower_age
FROM v
LEFT JOIN (SELECT src AS id, count(*) AS n FROM te GROUP BY src) o ON o.id = v.id
LEFT JOIN (SELECT te.dst AS id, max(s.age) AS a FROM te JOIN v s ON s.id = te.src GROUP BY te.dst) oi ON oi.id = v.id
LEFT JOIN (SELECT te.dst AS id, max(s.age) AS a FROM te JOIN v s ON s.id = te.src
           WHERE te.label = 'follows' AND s.age < 40 GROUP BY te.dst) oy ON oy.id = v.id
"""


def job_follower_ages(
    spark: SparkSession, tables_dir: str, max_age: int = 40, out_dir: str | None = None
) -> DataFrame:
    """Per vertex: out-degree, oldest in-neighbour age and oldest follower under 40."""
    return social_files.follower_ages(line_table(spark, tables_dir), max_age, out_dir)


JOB_TRUST_TRANSFORM_SQL = PERSON_FILES_SQL + """
SELECT te.line_no, te.src, te.dst, te.label,
       CAST(length(s.name) AS INTEGER) AS src_name_length, CAST(length(d.name) AS INTEGER) AS dst_name_length,
       coalesce(length(s.name) > 3 AND length(d.name) > 3, false) AS both_long,
       coalesce(length(s.name) > 4, false) AS long_source_name,
       CASE WHEN substr(sha256('42:' || CAST(te.line_no AS VARCHAR)), 1, 1) < '8' THEN 'trusts' ELSE 'distrusts' END AS trust
FROM te LEFT JOIN v s ON s.id = te.src LEFT JOIN v d ON d.id = te.dst
"""


def job_trust_transform(
    spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Per tie line: name lengths, long-name flags and a seeded trust label."""
    return social_files.trust_transform(line_table(spark, tables_dir), seed, out_dir)


JOB_LANDMARK_HOPS_SQL = PERSON_FILES_SQL + """,
pe AS (SELECT DISTINCT src, dst FROM te WHERE src <> dst),
h(id, landmark, hops) USING KEY (id, landmark) AS (
  SELECT id, id, 0 FROM v WHERE id IN (1, 5)
  UNION
  SELECT m.id, m.landmark, m.hops FROM (
    SELECT pe.src AS id, h.landmark, min(h.hops) + 1 AS hops FROM h JOIN pe ON pe.dst = h.id GROUP BY ALL) m
  LEFT JOIN recurring.h cur ON cur.id = m.id AND cur.landmark = m.landmark
  WHERE cur.id IS NULL)
SELECT id, landmark, CAST(hops AS INTEGER) AS hops FROM h
"""


def job_landmark_hops(
    spark: SparkSession, tables_dir: str, landmarks: Sequence[int] = (1, 5), out_dir: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Hops from every vertex of the members and ties graph to landmarks 1 and 5."""
    return social_files.landmark_hops(line_table(spark, tables_dir), landmarks, out_dir, state_dir)


JOB_COMPONENTS_SQL = PERSON_FILES_SQL + """,
ue AS (SELECT src AS a, dst AS b FROM te UNION SELECT dst, src FROM te),
c(id, comp) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT m.id, m.comp FROM (SELECT ue.b AS id, min(c.comp) AS comp FROM c JOIN ue ON ue.a = c.id GROUP BY ue.b) m
  JOIN recurring.c cur ON cur.id = m.id WHERE m.comp < cur.comp)
SELECT comp AS component, list(id ORDER BY id) AS member_ids, count(*) AS size FROM c GROUP BY comp
"""


def job_components(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Weakly connected components of the members and ties graph with their member ids."""
    return social_files.components_job(line_table(spark, tables_dir), out_dir, state_dir)


JOB_TRIANGLES_SQL = PERSON_FILES_SQL + """,
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM te WHERE src <> dst),
t AS (SELECT p1.a AS x, p1.b AS y, p2.b AS z FROM p p1 JOIN p p2 ON p2.a = p1.b JOIN p p3 ON p3.a = p1.a AND p3.b = p2.b),
k AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY id)
SELECT v.id, coalesce(k.n, 0) AS triangles FROM v LEFT JOIN k ON k.id = v.id
"""


def job_triangles(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Triangles through every vertex of the members and ties graph."""
    return social_files.triangles_job(line_table(spark, tables_dir), out_dir, state_dir)


JOB_VIEWER_EXPORT_SQL = PERSON_FILES_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY src, dst ORDER BY line_no) AS k FROM te)
SELECT a.line_no, a.src, a.dst, a.label,
       CAST(a.src AS VARCHAR) || '-' || CAST(a.dst AS VARCHAR) || CASE WHEN a.k = 1 THEN '' ELSE '-' || CAST(a.k - 2 AS VARCHAR) END AS edge_key,
       EXISTS (SELECT 1 FROM te b WHERE b.src = a.dst AND b.dst = a.src AND b.line_no < a.line_no) AS return_edge
FROM r a
"""


def job_viewer_export(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tie lines with a unique readable key and a return-edge flag."""
    return social_files.viewer_export(line_table(spark, tables_dir), out_dir)


JOB_MAX_VALUE_SQL = f"""
WITH RECURSIVE
se AS (SELECT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst FROM ({_data_lines('scores_edges.txt')})),
sv AS (SELECT CAST(f[1] AS BIGINT) AS id, CAST(f[2] AS INTEGER) AS value FROM ({_data_lines('scores_vertices.txt')})),
pv AS (SELECT id, min(value) AS value FROM sv GROUP BY id),
v AS (SELECT id, value FROM pv UNION ALL
      SELECT x.id, 0 FROM (SELECT src AS id FROM se UNION SELECT dst FROM se) x WHERE x.id NOT IN (SELECT id FROM pv)),
e AS (SELECT DISTINCT src, dst FROM se WHERE src <> dst),
r(id, value) USING KEY (id) AS (
  SELECT id, value FROM v
  UNION
  SELECT m.id, m.value FROM (SELECT e.dst AS id, max(r.value) AS value FROM r JOIN e ON e.src = r.id GROUP BY e.dst) m
  JOIN recurring.r cur ON cur.id = m.id WHERE m.value > cur.value)
SELECT id, value FROM r
"""


def job_max_value(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """The scores graph with each vertex's greatest value among itself and its ancestors."""
    return other_files.max_value_job(line_table(spark, tables_dir), out_dir=out_dir, state_dir=state_dir)


JOB_WEIGHTED_ROUTES_SQL = f"""
WITH RECURSIVE
re AS (SELECT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, CAST(f[3] AS DOUBLE) AS weight
       FROM ({_data_lines('routes_edges.txt')})),
tr AS (SELECT CAST(f[1] AS BIGINT) AS id, f[2] AS name FROM ({_data_lines('towns_vertices.txt')})),
pv AS (SELECT id, min(name) AS name FROM tr GROUP BY id),
v AS (SELECT id, name FROM pv UNION ALL
      SELECT x.id, CAST(NULL AS VARCHAR) FROM (SELECT src AS id FROM re UNION SELECT dst FROM re) x
      WHERE x.id NOT IN (SELECT id FROM pv)),
e AS (SELECT src, dst, min(weight) AS w FROM re WHERE src <> dst GROUP BY src, dst),
d(id, dist, hops, route) USING KEY (id) AS (
  SELECT id, 0.0::DOUBLE, 0, [id] FROM v WHERE id = 1
  UNION
  SELECT m.id, m.best.dist, m.best.hops, m.best.route FROM (
    SELECT e.dst AS id, min({{'dist': d.dist + e.w, 'hops': d.hops + 1, 'route': list_append(d.route, e.dst)}}) AS best
    FROM d JOIN e ON e.src = d.id GROUP BY e.dst) m
  LEFT JOIN recurring.d cur ON cur.id = m.id
  WHERE cur.id IS NULL OR m.best < {{'dist': cur.dist, 'hops': cur.hops, 'route': cur.route}}),
txt AS (
  SELECT d.id, string_agg(coalesce(s.name, 'null') || ' [' || CAST(u.stop AS VARCHAR) || ']', ' => ' ORDER BY u.pos) AS t
  FROM d, unnest(d.route) WITH ORDINALITY AS u(stop, pos) JOIN v s ON s.id = u.stop GROUP BY d.id)
SELECT v.id, v.name, coalesce(d.dist, 'inf'::DOUBLE) AS distance, coalesce(d.route, []::BIGINT[]) AS route_ids,
       coalesce(txt.t, '') AS route_text
FROM v LEFT JOIN d ON d.id = v.id LEFT JOIN txt ON txt.id = v.id
"""


def job_weighted_routes(
    spark: SparkSession, tables_dir: str, source: int = 1, out_dir: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Shortest weighted routes from town 1 over the routes file, as rows with route text."""
    return other_files.weighted_routes(line_table(spark, tables_dir), source, out_dir=out_dir, state_dir=state_dir)


JOB_RANK_REPORT_SQL = f"""
WITH RECURSIVE
ce AS (SELECT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst FROM (
         SELECT regexp_split_to_array(regexp_replace(line, '^\\s+', ''), '\\s+') AS f FROM graph_lines
         WHERE file = 'cites_edges.txt' AND length(line) > 0 AND NOT starts_with(line, '#'))),
v AS (SELECT src AS id FROM ce UNION SELECT dst FROM ce),
od AS (SELECT src, count(*) AS n FROM ce GROUP BY src),
ew AS (SELECT ce.src, ce.dst, 1.0::DOUBLE / od.n AS w FROM ce JOIN od ON od.src = ce.src),
ext AS (SELECT src, dst, w FROM ew UNION ALL SELECT id, id, 0.0::DOUBLE FROM v),
r(it, id, rank) AS (
  SELECT 0, id, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT r.it + 1, ext.dst, 0.15 + 0.85 * sum(r.rank * ext.w) FROM r JOIN ext ON ext.src = r.id
  WHERE r.it < 5 GROUP BY r.it, ext.dst),
dl(it, id, delta) AS (
  SELECT 0, id, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT dl.it + 1, ew.dst, 0.85 * sum(dl.delta * ew.w) FROM dl JOIN ew ON ew.src = dl.id
  WHERE dl.delta > 0.001 GROUP BY dl.it, ew.dst),
rt AS (SELECT v.id, 0.15 + coalesce(sum(dl.delta) FILTER (WHERE dl.it > 0), 0) AS rank
       FROM v LEFT JOIN dl ON dl.id = v.id GROUP BY v.id),
m AS (SELECT line_no, CAST(f[1] AS BIGINT) AS id, f[2] AS name FROM ({_data_lines('members_vertices.txt')}))
SELECT m.line_no, m.id, m.name, r.rank AS rank_fixed, rt.rank AS rank_tolerance
FROM m JOIN r ON r.id = m.id AND r.it = 5 JOIN rt ON rt.id = m.id
"""


def job_rank_report(
    spark: SparkSession, tables_dir: str, tol: float = 0.001, out_dir: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Two PageRank variants over the cites edge list, joined to member lines by id."""
    return other_files.rank_report(line_table(spark, tables_dir), tol=tol, out_dir=out_dir, state_dir=state_dir)
