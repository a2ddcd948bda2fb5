"""Runs of words against trying every period at every place."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeframe.llm.repeats import find_runs, kept_words, repeated_runs, run_report


def runs_by_trial(words):
    """Every maximal stretch of smallest period q, at least max(6, 4q) long."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        for i in range(q, n + 1):
            if i == n or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, length, q) for (s, length), q in found.items())


loops = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 9)), max_size=5)


@settings(max_examples=300, deadline=None)
@given(st.lists(loops, max_size=4))
def test_same_runs_as_by_trial(documents):
    texts = [[w for part, times in parts for w in part * times] for parts in documents]
    words = np.array([w for t in texts for w in t], np.int64)
    lengths = np.array([len(t) for t in texts], np.int64)
    expected = [(d, *run) for d, t in enumerate(texts) for run in runs_by_trial(t)]
    runs = find_runs(words, lengths)
    assert [tuple(r) for r in runs.tolist()] == expected
    dropped = {(d, k) for d, s, n, q in expected for k in range(s + q, s + n)}
    places = [(d, k) for d, t in enumerate(texts) for k in range(len(t))]
    assert kept_words(runs, lengths).tolist() == [p not in dropped for p in places]


def test_report_of_odd_rows(spark):
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (3, " \t\n", "x"),
        (4, "a b " * 3 + "c", "x"),
        (5, "x  a b\ta b a b a b c", "x"),
        (5, "x  a b\ta b a b a b c", "x"),
        (None, "é " * 6, None),
        (6, "no no " * 300_000, "x"),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in run_report(frame).collect()}
    assert run_report(frame).count() == len(rows)
    empty = hashlib.sha256(b"").hexdigest()
    for doc_id in (1, 2, 3):
        assert tuple(got[doc_id])[1:] == (0, None, None, None, None, empty, empty)
    assert tuple(got[4])[1:6] == (0, None, None, None, None)
    assert tuple(got[5])[1:6] == (1, 1, 8, 2, 4000)
    assert got[5].runs_sha256 == hashlib.sha256(b"1,8,2\n").hexdigest()
    assert got[5].collapsed_sha256 == hashlib.sha256(b"x a b c").hexdigest()
    assert tuple(got[6])[1:6] == (1, 0, 600_000, 1, 600_000_000)
    assert tuple(got[None])[1:6] == (1, 0, 6, 1, 6000)
    spans = repeated_runs(frame.where("doc_id = 5"), ["doc_id"])
    assert [tuple(r.runs[0]) for r in spans.collect()] == [(1, 8, 2)] * 2
    assert run_report(frame.where("false")).collect() == []
