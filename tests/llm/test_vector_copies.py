import numpy as np
import pyarrow as pa

from edgeframe.llm import vector_copies

SCHEMA = "vec_id long, embedding array<float>, node string, vector string"


def brute_force(rows, cosine=0.9):
    """Links and smallest reachable id per row, by comparing all pairs."""
    good = {i: np.array(v, np.float32).astype(float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = list(good)
    links = {i: set() for i, _ in rows}
    for a in ids:
        for b in ids:
            if a != b and len(good[a]) == len(good[b]):
                if good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) >= cosine:
                    links[a].add(b)
    smallest = {i: i for i in links}
    for _ in links:
        smallest = {i: min([smallest[i], *(smallest[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), smallest[i], smallest[i] == i) for i in links}


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "BLOCK", 50)  # so that the large group has several blocks
    rng = np.random.default_rng(4)
    rows = []

    def add(vector):
        rows.append((len(rows) * 7 % 1009, [float(x) for x in np.float32(vector)]))

    for size in [1] * 300 + [2] * 20 + [120]:
        base = rng.normal(size=32)
        for _ in range(size):
            add(base + rng.normal(size=32) * 0.15)
    for vector in ([0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31, [1.0] * 3, [2.0] * 3, [1e-30] * 32, rows[0][1], rows[0][1]):
        add(vector)
    rows += [(2000, None), (2001, []), (2002, [None, 1.0])]
    frame = spark.createDataFrame([(i, v, "x", "x") for i, v in rows], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_copies.group_vectors(frame).collect()}
    expected = brute_force(rows)
    assert got.keys() == expected.keys()
    # Passes may miss a pair that stands alone, but never report a wrong one.
    assert np.mean([got[i] == expected[i] for i in got]) > 0.98
    assert all(got[i][0] <= expected[i][0] for i in got)


def lone_pairs(n, rng):
    """``n`` vectors in random directions, and for each of the first 200 one at a cosine just above 0.9."""
    base = rng.normal(size=(n, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=(200, 32))
    aside -= (aside * base[:200]).sum(1, keepdims=True) * base[:200]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    return np.concatenate([base, 0.901 * base[:200] + (1 - 0.901**2) ** 0.5 * aside])


def test_lone_pairs_are_found_in_a_large_table(spark):
    vectors = lone_pairs(60_000, np.random.default_rng(8))
    frame = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()}))
    got = {r.vec_id: r.component_id for r in vector_copies.group_vectors(frame).where("vec_id >= 60000").collect()}
    assert np.mean([got[60_000 + k] == k for k in range(200)]) >= 0.97


def test_neighbours_in_different_ranges_are_compared(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "passes_for", lambda vectors, cosine: 1)
    # A single pass over few vectors, all in one chain: every range has fewer rows than a window.
    angles = np.arange(24) * 0.2
    frame = spark.createDataFrame([(k, [float(np.cos(a)), float(np.sin(a))]) for k, a in enumerate(angles)], "vec_id long, embedding array<double>")
    assert {r.component_id for r in vector_copies.group_vectors(frame).collect()} == {0}


def test_odd_rows(spark):
    assert vector_copies.group_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, [1.0, 2.0], "", ""), (5, [1.0, 2.0], "", ""), (5, [1.0, 2.0], "", ""), (6, [2.0, 1.0], "", "")]
    got = vector_copies.group_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.vec_id), r.n_links, r.component_id) for r in got) == [("5", 2, 5), ("5", 2, 5), ("6", 0, 6), ("None", 2, 5)]
