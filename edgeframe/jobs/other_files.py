"""Jobs over the value, town and edge-list files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.graph import Graph
from edgeframe.plans import max_value, pagerank, shortest_paths
from edgeframe.sources import readers, sinks


def _out(out_dir: str | None, name: str) -> str | None:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else None


def max_value_job(
    lines: DataFrame,
    vertex_file: str = "scores_vertices.txt",
    edge_file: str = "scores_edges.txt",
    out_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """(id, value): the greatest starting value among each vertex and its ancestors.

    An endpoint without a vertex line starts at 0.  Writes the table and the
    graph's greatest value as a report line.
    """
    g = readers.load_value_graph(lines, vertex_file, edge_file)
    result = max_value.propagate_max(g, state_dir).frames["state"]
    if out_dir:
        sinks.write_table(result, _out(out_dir, "values"))
        result = result.sparkSession.read.parquet(_out(out_dir, "values"))
        top = max_value.graph_max_value(result)
        top.select(F.format_string("max value: %d", "max_value").alias("value")).write.mode("overwrite").text(
            _out(out_dir, "max_value")
        )
    return result


def weighted_routes(
    lines: DataFrame,
    source: int = 1,
    vertex_file: str = "towns_vertices.txt",
    edge_file: str = "routes_edges.txt",
    out_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """(id, name, distance, route_ids, route_text) from ``source``; unreachable: +inf, [] and ''.

    Writes the table and one report line per vertex: source name, vertex
    name, distance and route.
    """
    g = readers.load_town_graph(lines, vertex_file, edge_file)
    state = shortest_paths.shortest_paths(g, source, state_dir).frames["state"]
    texts = shortest_paths.route_texts(state, g.vertices)
    result = (
        shortest_paths.with_names(state, g.vertices)
        .join(texts, "id", "left")
        .select("id", "name", "distance", "route_ids", F.coalesce("route_text", F.lit("")).alias("route_text"))
    )
    if out_dir:
        sinks.write_table(result, _out(out_dir, "routes"))
        written = result.sparkSession.read.parquet(_out(out_dir, "routes"))
        source_name = g.vertices.where(F.col("id") == F.lit(source)).select("name").scalar()
        sinks.write_report(
            written, _out(out_dir, "report"), "%s -> %s: %s via %s", source_name, "name", "distance", "route_text"
        )
        return written
    return result


def rank_report(
    lines: DataFrame,
    edge_file: str = "cites_edges.txt",
    vertex_file: str = "members_vertices.txt",
    tol: float = 0.001,
    out_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Ranks of an edge-list graph by fixed-round and delta PageRank, joined to member lines by id.

    One row per member data line whose id is a vertex: line_no, id, name,
    rank_fixed, rank_tolerance.  Writes 'VertexId <id> has rank <rank>' per
    vertex and 'User <name> [<id>] has rank <rank>' per joined row.
    """
    g = readers.load_edge_list(lines, edge_file)
    graph = Graph(g.vertices.select("id"), g.edges)
    fixed_dir = _out(state_dir, "fixed")
    tol_dir = _out(state_dir, "tolerance")
    fixed = pagerank.pagerank_fixed(graph, 5, pagerank.RESET, fixed_dir).frames["ranks"]
    delta = pagerank.pagerank_tolerance(graph, tol, tol_dir).frames["state"]
    ranks = fixed.withColumnRenamed("rank", "rank_fixed").join(delta.withColumnRenamed("rank", "rank_tolerance"), "id")
    members = readers.read_person_vertices(lines, vertex_file)
    result = members.join(ranks, "id", "inner").select("line_no", "id", "name", "rank_fixed", "rank_tolerance")
    if out_dir:
        sinks.write_table(result, _out(out_dir, "ranks"))
        sinks.write_report(ranks, _out(out_dir, "vertex_report"), "VertexId %d has rank %s", "id", "rank_fixed")
        written = result.sparkSession.read.parquet(_out(out_dir, "ranks"))
        sinks.write_report(written, _out(out_dir, "user_report"), "User %s [%d] has rank %s", "name", "id", "rank_fixed")
        return written
    return result
