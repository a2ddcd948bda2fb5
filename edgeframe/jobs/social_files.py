"""Jobs over a person vertex file and a labelled edge file (members and ties by default)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.coin import trust_label
from edgeframe.functions.text import name_length, vertex_label
from edgeframe.graph import Graph
from edgeframe.operators import degrees, messages, neighbors, ordering
from edgeframe.operators.skew import salted_join
from edgeframe.plans import components, landmarks, triangles
from edgeframe.sources import readers, sinks

VERTEX_FILE = "members_vertices.txt"
EDGE_FILE = "ties_edges.txt"


def person_graph(lines: DataFrame, vertex_file: str = VERTEX_FILE, edge_file: str = EDGE_FILE) -> Graph:
    """Members with ties as edges, one edge per edge data line (``line_no`` is its id)."""
    return readers.load_person_graph(lines, vertex_file, edge_file)


def _out(out_dir: str | None, name: str) -> str | None:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else None


def graph_basics(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Every vertex with name, age, in/out/total degree and ascending distinct neighbour ids.

    Writes the table and two report lines: the vertex count and the edge count.
    """
    g = person_graph(lines)
    result = (
        g.vertices.join(degrees.all_degrees(g), "id", "left")
        .join(neighbors.neighbor_ids(g), "id", "left")
        .select("id", "name", "age", "in_degree", "out_degree", "degree", "neighbor_ids")
    )
    if out_dir:
        sinks.write_table(result, _out(out_dir, "vertices"))
        counts = g.vertices.agg(F.count(F.lit(1)).alias("n")).select(F.format_string("vertices: %d", "n").alias("value"))
        counts = counts.unionByName(
            g.edges.agg(F.count(F.lit(1)).alias("n")).select(F.format_string("edges: %d", "n").alias("value"))
        )
        counts.coalesce(1).write.mode("overwrite").text(_out(out_dir, "counts"))
    return result


def follower_ages(lines: DataFrame, max_age: int = 40, out_dir: str | None = None) -> DataFrame:
    """Per vertex: out-degree (0 if none), oldest in-neighbour age, oldest 'follows' source under ``max_age``."""
    g = person_graph(lines)
    out = degrees.out_degrees(g.edges)
    oldest = messages.oldest_in_neighbor(g).withColumnRenamed("max_age", "oldest_in_age")
    young = messages.oldest_young_follower(g, max_age).withColumnRenamed("max_age", "oldest_young_follower_age")
    result = (
        g.vertices.select("id")
        .join(out, "id", "left")
        .join(oldest, "id", "left")
        .join(young, "id", "left")
        .select(
            "id",
            F.coalesce("out_degree", F.lit(0).cast("long")).alias("out_degree"),
            "oldest_in_age",
            "oldest_young_follower_age",
        )
    )
    if out_dir:
        sinks.write_table(result, _out(out_dir, "follower_ages"))
    return result


def trust_transform(lines: DataFrame, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Per edge line: endpoint name lengths, long-name flags and a seeded trust label.

    Writes the edges whose endpoints both have long names, the edges labelled
    'trusts' (each beside the full vertex table) and the vertices with their
    name length.
    """
    g = person_graph(lines)
    lengths = g.vertices.select("id", name_length(F.col("name")).alias("len"))
    src_len = lengths.select(F.col("id").alias("src"), F.col("len").alias("src_name_length"))
    dst_len = lengths.select(F.col("id").alias("dst"), F.col("len").alias("dst_name_length"))
    t = salted_join(g.edges, src_len, "src", "left")
    t = salted_join(t, dst_len, "dst", "left")
    result = t.select(
        "line_no",
        "src",
        "dst",
        "label",
        "src_name_length",
        "dst_name_length",
        F.coalesce((F.col("src_name_length") > 3) & (F.col("dst_name_length") > 3), F.lit(False)).alias("both_long"),
        F.coalesce(F.col("src_name_length") > 4, F.lit(False)).alias("long_source_name"),
        trust_label(seed, F.col("line_no")).alias("trust"),
    )
    if out_dir:
        sinks.write_table(result, _out(out_dir, "edges"))
        written = result.sparkSession.read.parquet(_out(out_dir, "edges"))
        keep = ["line_no", "src", "dst", "label"]
        sinks.write_table(written.where("both_long").select(*keep), _out(out_dir, "long_names/edges"))
        sinks.write_table(written.where(F.col("trust") == "trusts").select(*keep), _out(out_dir, "trusted/edges"))
        vertices = g.vertices.withColumn("name_length", name_length(F.col("name")))
        sinks.write_table(vertices, _out(out_dir, "vertices"))
        return written
    return result


def landmark_hops(
    lines: DataFrame, landmarks_: Sequence[int] = (1, 5), out_dir: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """(id, landmark, hops) for every vertex and landmark it reaches; one report line per row."""
    g = person_graph(lines)
    result = landmarks.landmark_hops(g, landmarks_, state_dir).frames["hops"]
    if out_dir:
        sinks.write_table(result, _out(out_dir, "hops"))
        written = result.sparkSession.read.parquet(_out(out_dir, "hops"))
        sinks.write_report(written, _out(out_dir, "report"), "%d reaches landmark %d in %d hops", "id", "landmark", "hops")
        return written
    return result


def components_job(lines: DataFrame, out_dir: str | None = None, state_dir: str | None = None) -> DataFrame:
    """(component, member_ids, size) per weakly connected component; writes the vertex-to-component table."""
    g = person_graph(lines)
    labels = components.connected_components(g, state_dir).frames["components"]
    if out_dir:
        sinks.write_table(labels, _out(out_dir, "vertex_components"))
        labels = labels.sparkSession.read.parquet(_out(out_dir, "vertex_components"))
    result = components.component_members(labels)
    if out_dir:
        sinks.write_table(result, _out(out_dir, "components"))
    return result


def triangles_job(lines: DataFrame, out_dir: str | None = None, state_dir: str | None = None) -> DataFrame:
    """(id, triangles) per vertex; writes the table and the graph's total as a report line."""
    g = person_graph(lines)
    result = triangles.triangle_counts(g, state_dir)
    if out_dir:
        sinks.write_table(result, _out(out_dir, "triangles"))
        written = result.sparkSession.read.parquet(_out(out_dir, "triangles"))
        total = written.agg(F.expr("coalesce(sum(triangles), 0) div 3").alias("t"))
        total.select(F.format_string("triangles: %d", "t").alias("value")).write.mode("overwrite").text(
            _out(out_dir, "total")
        )
        return written
    return result


def viewer_export(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Drawable tables: per edge line a unique key and a return-edge flag; per vertex line a label."""
    people = readers.read_person_vertices(lines, VERTEX_FILE)
    edges = readers.read_labeled_edges(lines, EDGE_FILE)
    for parsed in (people, edges):  # a malformed line of either file fails the job before it writes anything
        parsed.write.format("noop").mode("overwrite").save()
    keyed = ordering.number_parallel_edges(edges, order="line_no")
    flagged = ordering.flag_return_edges(keyed, order="line_no")
    result = flagged.select("line_no", "src", "dst", "label", "edge_key", "return_edge")
    if out_dir:
        labels = people.select("line_no", "id", vertex_label(F.col("id"), F.col("name"), F.col("age")).alias("label"))
        sinks.write_table(labels, _out(out_dir, "vertex_labels"))
        sinks.write_table(result, _out(out_dir, "edges"))
    return result
