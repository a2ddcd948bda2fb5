"""Quality scores: held-out accuracy on stored documents, the score's two forms, and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeframe.llm import quality
from edgeframe.llm.texts import WordScores

SCHEMA = "doc_id long, text string, quality int, score string"


def test_held_out_quality(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = quality.document_quality(spark, tables).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.predicted for r in rows if r.quality == c] for c in (1, 0))
    assert len(bad) > 50 and np.mean(good) > 0.98 and np.mean(bad) < 0.05


def test_text_score_is_that_of_its_mean_vector():
    rng = np.random.default_rng(2)
    model = quality.QualityModel(rng.normal(0, 1, quality.HASHES), 0.3)
    texts = ["Ab \x02 ab ab\x03c ab ab ab", "語 déjà " * 40, "x", "", "a" * 5000]
    for text, score in zip(texts, model.score(texts, WordScores(model.word_scores))):
        hashes, shares = quality.bag(text)
        assert score == pytest.approx(1 / (1 + np.exp(-0.3 - model.numbers[hashes] @ shares)), abs=1e-5)


def test_odd_rows(spark):
    # Tidy and untidy lines are made up for the test.
    rows = [(k, f"a calm line about item {k}", 1, "x") if k % 2 else (k, f"BUY!! NOW!! item{k}!!", 0, "x") for k in range(60)]
    rows += [(100, None, 1, "x"), (101, "", 0, "x"), (102, " \n", None, "x"), (None, "BUY!! NOW!!", 0, None)]
    rows += [(103, "NOW!! BUY!! " * 200_000, None, "x")] * 2
    frame = spark.createDataFrame(rows, SCHEMA)
    model = quality.train(frame, frame.select("doc_id", "quality"), F.lit(True))
    got = quality.score_documents(frame, model, ["doc_id", "quality"]).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == r.quality for r in got if r.doc_id is not None and r.doc_id < 100)
    assert len({r.score for r in got if r.doc_id in (100, 101, 102)}) == 1
    assert [r.predicted for r in got if r.doc_id in (103, None)] == [0, 0, 0]
    none = frame.where("false")
    assert quality.score_documents(none, model, ["doc_id"]).collect() == []
    untaught = quality.train(frame, none, F.lit(True))
    assert {r.score for r in quality.score_documents(frame, untaught, ["doc_id"]).collect()} == {0.5}
