"""Text-file readers: SQL definitions, the line rules, failures and the quarantine."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import assert_same
from conftest import tables
from edgeframe.catalog import files
from edgeframe.sources import readers, validate
from edgeframe.sources.lines import text_file_lines

CASES = [
    ("read_lines", files.READ_LINES_SQL),
    ("drop_comment_lines", files.DROP_COMMENT_LINES_SQL),
    ("read_person_vertices", files.READ_PERSON_VERTICES_SQL),
    ("read_labeled_edges", files.READ_LABELED_EDGES_SQL),
    ("read_named_vertices", files.READ_NAMED_VERTICES_SQL),
    ("read_weighted_edges", files.READ_WEIGHTED_EDGES_SQL),
    ("read_value_vertices", files.READ_VALUE_VERTICES_SQL),
    ("read_plain_edges", files.READ_PLAIN_EDGES_SQL),
    ("load_edge_list", files.LOAD_EDGE_LIST_SQL),
    ("validate_graph_files", files.VALIDATE_GRAPH_FILES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, sql):
    d = tables(scale)
    assert_same(getattr(files, name)(spark, d), d, sql)


def lines_of(spark, file, texts):
    rows = [(file, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_person_line_rules(spark):
    lines = lines_of(
        spark,
        "p.txt",
        ["# id name age", "", "1 Ann 30", "2  31", "3 Bo 40   ", "4 Cy 50 extra", "#5 x 1", " ", "6 Éva 7"],
    )
    lines = lines.where(F.col("line") != " ")
    got = {r.id: (r.name, r.age) for r in readers.read_person_vertices(lines, "p.txt").collect()}
    assert got == {1: ("Ann", 30), 2: ("", 31), 3: ("Bo", 40), 4: ("Cy", 50), 6: ("Éva", 7)}


def test_label_is_optional(spark):
    lines = lines_of(spark, "e.txt", ["1 2 likes", "2 3", "3 4 ", "4 5 knows x"])
    got = sorted((r.src, r.dst, r.label) for r in readers.read_labeled_edges(lines, "e.txt").collect())
    assert got == [(1, 2, "likes"), (2, 3, None), (3, 4, None), (4, 5, "knows")]


@pytest.mark.parametrize("bad", ["12x Ann 3", "1 Ann 67.5", "1 Ann 9999999999", "1 Ann -", "1 Ann", "1", " "])
def test_malformed_person_line_fails(spark, bad):
    lines = lines_of(spark, "p.txt", ["1 Ann 30", bad])
    with pytest.raises(PySparkException):
        readers.read_person_vertices(lines, "p.txt").collect()


def test_malformed_line_fails_even_when_counted(spark):
    lines = lines_of(spark, "p.txt", ["1 Ann 30", "x Bo 3"])
    with pytest.raises(PySparkException):
        readers.read_person_vertices(lines, "p.txt").where(F.col("id") == 1).count()


def test_whitespace_edge_list(spark):
    lines = lines_of(spark, "c.txt", ["1 2", "3\t4", "  5   6", "# c", "", "7 8 9"])
    got = sorted((r.src, r.dst, r.attr) for r in readers.read_edge_list(lines, "c.txt").collect())
    assert got == [(1, 2, 1), (3, 4, 1), (5, 6, 1), (7, 8, 1)]
    g = readers.load_edge_list(lines, "c.txt")
    assert sorted(r.id for r in g.vertices.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_weights_are_decimal_text(spark):
    lines = lines_of(spark, "w.txt", ["1 2 27", "2 3 13.25", "3 4 0"])
    got = sorted(r.weight for r in readers.read_weighted_edges(lines, "w.txt").collect())
    assert got == [0.0, 13.25, 27.0]
    bad = lines_of(spark, "w.txt", ["1 2 1e3"])
    with pytest.raises(PySparkException):
        readers.read_weighted_edges(bad, "w.txt").collect()


def test_imports_file_fails(spark):
    lines = spark.read.parquet(os.path.join(tables("sf0.001"), "graph_lines.parquet"))
    with pytest.raises(PySparkException):
        readers.read_person_vertices(lines, "imports_vertices.txt").collect()


def test_quarantine_leaves_parseable_lines(spark, scratch):
    lines = spark.read.parquet(os.path.join(tables("sf0.01"), "graph_lines.parquet"))
    good = os.path.join(scratch, "good")
    bad = os.path.join(scratch, "bad")
    validate.split_quarantine(lines, good, bad)
    quarantined = spark.read.parquet(bad)
    assert quarantined.count() > 0
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    clean = spark.read.parquet(good)
    n = readers.read_person_vertices(clean, "imports_vertices.txt").count()
    data = validate.validate_graph_files(lines).where(F.col("file") == "imports_vertices.txt").first()
    assert n == data.data_lines - data.malformed_lines


def test_text_file_lines_round_trip(spark, scratch):
    folder = os.path.join(scratch, "txt")
    os.makedirs(folder)
    texts = {"a_edges.txt": [f"{i} {i + 1}" for i in range(5000)], "b_vertices.txt": ["# h", "", "1 x 2"]}
    for name, rows in texts.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(rows) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = text_file_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file), []).append((r.line_no, r.line))
    for name, rows in texts.items():
        assert sorted(by_file[name]) == [(i + 1, t) for i, t in enumerate(rows)]


def test_text_files_are_checked_by_name(spark, scratch):
    texts = {"scores_edges.txt": "1 2\n1 x\n3 4\r\n# c\n5\n", "other.txt": "anything\n"}
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", newline="") as fh:
            fh.write(text)
    got = {r.file: r for r in validate.validate_graph_files(text_file_lines(spark, scratch)).collect()}
    assert got["scores_edges.txt"].data_lines == 4 and got["scores_edges.txt"].malformed_lines >= 2
    assert got["other.txt"].malformed_lines is None


def test_report_and_vertices_are_written(spark, scratch):
    d = tables("sf0.001")
    lines = files.write_report(spark, d, f"{scratch}/report")
    assert sorted(spark.read.text(f"{scratch}/report").collect()) == sorted(lines.collect())
    edges = files.load_edge_list(spark, d, vertices_dir=f"{scratch}/vertices")
    ends = {i for r in edges.collect() for i in (r["src"], r["dst"])}
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/vertices").collect())) == [(i, 1) for i in sorted(ends)]


READERS = ["read_person_vertices", "read_labeled_edges", "read_named_vertices", "read_weighted_edges", "read_value_vertices", "read_plain_edges"]


def test_readers_write_their_tables(spark, scratch):
    d = tables("sf0.001")
    for name in [*READERS, "quarantine_malformed_lines"]:
        got = getattr(files, name)(spark, d, out_dir=f"{scratch}/{name}")
        written = spark.read.parquet(f"{scratch}/{name}")
        assert written.columns == got.columns and written.exceptAll(got).count() == 0 and written.count() == got.count() > 0
    edges = files.load_edge_list(spark, d, vertices_dir=f"{scratch}/v", edges_dir=f"{scratch}/e")
    assert spark.read.parquet(f"{scratch}/e").count() == edges.count()
    ends = edges.select(F.explode(F.array("src", "dst"))).distinct().count()
    assert spark.read.parquet(f"{scratch}/v").count() == ends
    with pytest.raises(PySparkException):
        files.read_person_vertices(spark, d, "imports_vertices.txt", f"{scratch}/bad")
    assert not os.path.exists(f"{scratch}/bad/_SUCCESS") and not any(f.endswith(".parquet") for _, _, fs in os.walk(f"{scratch}/bad") for f in fs)


def test_graphs_from_paths(spark, scratch):
    d = tables("sf0.001")
    got = files.load_graph_from_paths(spark, d, vertices_dir=f"{scratch}/people")
    assert got.columns == ["src", "dst", "label", "src_name", "src_age", "dst_name", "dst_age"]
    assert got.count() == files.read_labeled_edges(spark, d).count()
    ids = {r.id for r in spark.read.parquet(f"{scratch}/people").collect()}
    assert ids >= {r.id for r in files.read_person_vertices(spark, d).collect()} | {r.src for r in got.collect()}
    for name, lines in (("v", ["# towns", "1 Old_Town", "2 Port"]), ("e", ["1 2 3.5", "2 9 1"])):
        spark.createDataFrame([(t,) for t in lines], "line string").coalesce(1).write.text(f"{scratch}/{name}")
    towns = files.load_graph_from_paths(spark, d, f"{scratch}/v", f"{scratch}/e", "town")
    assert sorted(map(tuple, towns.collect())) == [(1, 2, 3.5, "Old_Town", "Port"), (2, 9, 1.0, "Port", None)]
