import os
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeframe.llm import recurrent, text_likelihood
from edgeframe.llm.text_likelihood import document_likelihoods, score_texts

SCHEMA = "doc_id long, text string, word string, n string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]


def test_base_equals_plain_counts_and_model_predicts_better(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "HELD_WORDS", 3000)  # so that many counts are joined
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, t in texts.items() if i not in held for w in words(t))
    total, kinds = sum(counts.values()), len(counts)
    rows = document_likelihoods(spark, tables).collect()
    assert {r.doc_id for r in rows} == texts.keys() and len(rows) == len(texts)
    for r in rows:
        own = words(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + kinds + 1)) for w in own))
    assert np.mean([r.score > r.base_score for r in rows if r.held_out]) > 0.95


def test_probabilities_of_all_tokens_sum_to_one():
    model = recurrent.RecurrentModel(500)
    tokens = np.array([*range(500), *range(recurrent.FREQUENT, recurrent.FREQUENT + recurrent.RARE_CLASSES)])
    states = np.repeat(np.random.default_rng(1).normal(size=(1, recurrent.HIDDEN)), len(tokens), axis=0)
    assert np.exp(model.log_likelihood(states, tokens)).sum() == pytest.approx(1, abs=1e-4)


def test_gradient_equals_finite_differences():
    model = recurrent.RecurrentModel(200)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    rng = np.random.default_rng(2)
    inputs, targets = rng.integers(0, 200, (2, 5, 3))
    targets[2] = recurrent.FREQUENT + 7
    start = rng.normal(size=(3, recurrent.HIDDEN))

    def loss():
        state, total = start, 0.0
        for tokens, goals in zip(inputs, targets):
            state = model.step(tokens, state)[0]
            total -= model.log_likelihood(state, goals).sum()
        return total

    gradient, _ = model._gradient(inputs, targets, start)
    for name, values in model.p.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), values.shape)
        held = values[at]
        values[at] = held + 1e-5
        up = loss()
        values[at] = held - 1e-5
        slope = (up - loss()) / 2e-5
        values[at] = held
        assert gradient[name][at] == pytest.approx(slope, rel=1e-3)


def test_long_documents_are_scored_whole():
    model, rng = recurrent.RecurrentModel(100), np.random.default_rng(3)
    documents = [rng.integers(0, 100, n) for n in (700, 3, 0, 90)]
    once = model.score(documents, 0)
    assert once == pytest.approx(model.score(documents, 0, most=10), rel=1e-4)
    assert once[1] == pytest.approx(model.score(documents[1:2], 0)[0], rel=1e-4)


def test_model_learns_from_all_training_documents(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "SAMPLE_DOCUMENTS", 10)
    # Made-up texts in which each word tells the next.
    rows = [(k, " ".join(f"w{(k + j) % 40}" for j in range(100)), "x", "x") for k in range(4000)]
    scored = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 10 != 0).where("held_out")
    gain = scored.agg(F.avg((F.col("score") - F.col("base_score")) / F.col("n_tokens"))).first()[0]
    assert gain > 0.5  # a word costs log10(40) = 1.6 by counts alone


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a B a " * 20_000), (4, "new"), (4, "new"), (None, "a")]
    frame = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)
    got = score_texts(frame, F.coalesce(F.col("doc_id") != 4, F.lit(True))).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known) for r in got) == [
        ("1", 1, 1), ("2", 1, 1), ("3", 60_001, 60_001), ("4", 2, 1), ("4", 2, 1), ("None", 2, 2)
    ]
    assert all(r.score < 0 for r in got)
    assert score_texts(frame.where("false"), F.lit(True)).collect() == []
    assert score_texts(frame, F.lit(False)).count() == 6
