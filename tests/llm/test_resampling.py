"""Resampling toward a target against a plain version over all features."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeframe.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain(documents, target, buckets, percent=25, least_words=20):
    def features(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = WORD.findall(lower)
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return [zlib.crc32(r.encode()) % buckets for r in runs], len(words)

    own = [(i, *features(t)) for i, t in documents]
    s, t = Counter(b for _, f, _ in own for b in f), Counter(b for text in target for b in features(text)[0])
    total_s, total_t = sum(s.values()), sum(t.values())
    rows = []
    for i, found, n in own:
        gain = [math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, len(found), weight, score, n))
    able = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    ranks = Counter()
    expected = [(*r[:4], k + 1) for k, r in enumerate(able[: len(able) * percent // 100])]
    drawn = Counter(r[:4] for r in expected)
    for r in rows:
        ranks[r[:4]] += 1
    return expected + [(*r, None) for r, n in (ranks - drawn).items() for _ in range(n)]


def as_sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


@pytest.mark.parametrize("buckets", [7, 10_000])
def test_same_as_plain_version(spark, buckets):
    rng = np.random.default_rng(1)
    words = ["Alpha", "beta2", "_gamma", "déjà", "ÉTÉ", "x y", "語", "a-b", "END"]
    documents = [(k * 7919, " ".join(rng.choice(words, rng.integers(0, 80)))) for k in range(400)]
    documents += [(5, None), (6, ""), (8, ".,;"), (None, "Alpha beta2 " * 30)]
    documents += [(11, "alpha END " * 20)] * 3
    target = ["alpha beta2 END", None, "déjà END alpha"]
    frame = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("x"))
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(frame, goal, buckets=buckets).collect()
    assert as_sorted(got) == as_sorted(plain(documents, target, buckets))


def test_ties_are_cut_at_the_smaller_ids(spark):
    rows = [(k, 5) for k in range(100, 0, -1)] + [(None, 5), (1000, 9), (1, 5), (1, 5)]
    frame = spark.createDataFrame(rows, "doc_id long, score long")
    for percent, ids in ((3, [1000, 1, 1]), (6, [1000, 1, 1, 1, 2, 3])):
        got = resampling.draw_highest(frame, F.lit(True), percent).where("rank is not null").orderBy("rank").collect()
        assert [r.doc_id for r in got] == ids and [r.rank for r in got] == list(range(1, len(ids) + 1))
    everything = resampling.draw_highest(frame, F.lit(True), 100).orderBy("rank").collect()
    assert [r.rank for r in everything] == list(range(1, 105)) and everything[-1].doc_id is None


def test_empty_tables_and_long_texts(spark):
    frame = spark.createDataFrame([(1, "word " * 1_000_000), (2, "other " * 50)], "doc_id long, text string")
    none = frame.where("false")
    assert resampling.resample(none, frame).collect() == []
    got = {r.doc_id: r for r in resampling.resample(frame, none, percent=50).collect()}
    assert got[1].n_features == 1_999_999
    assert sorted(str(r.rank) for r in got.values()) == ["1", "None"]
