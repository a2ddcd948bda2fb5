"""Language identification and toxicity: held-out accuracy on stored documents, and odd rows."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeframe.llm import languages, toxicity

SCHEMA = "doc_id long, text string, lang string, score string"
ODD = [(1, None, None, "x"), (2, "", "en", "x"), (3, " 12 ... \n", "en", "x"), (4, "the", None, "x"), (4, "the", None, "x")]


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_languages(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = languages.document_languages(spark, tables).join(documents, "doc_id").where("held_out").collect()
    assert len(rows) > 150
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97


def test_path_equals_trying_all_labels():
    rng = np.random.default_rng(3)
    lengths = np.array([0, 5, 1, 6, 3])
    scores = rng.normal(0, 3, (lengths.sum(), 3)).astype(np.float32)
    found = languages.label_words(scores, lengths, switch=2.0)
    ends = np.cumsum(lengths)
    for end, n in zip(ends, lengths):
        part = scores[end - n : end]

        def worth(path):
            return sum(part[t, k] for t, k in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))

        best = max(itertools.product(range(3), repeat=int(n)), key=worth)
        assert worth(best) == pytest.approx(worth(found[end - n : end]), abs=1e-4)


def test_mixed_text_and_scripts():
    model = languages.LanguageModel(["the cat and the dog", "der hund und die katze", "кошка и собака"], ["en", "de", "ru"])
    words = ["the"] * 6 + ["und"] * 6 + ["собака"]
    labels = languages.label_words(model.word_scores(words), np.array([len(words)]))
    assert [model.languages[k] for k in labels] == ["en"] * 6 + ["de"] * 6 + ["ru"]


def test_quotes_do_not_change_the_script():
    french = "l\u2019ami de l\u2019hôtel et la dame de l\u2019île"
    model = languages.LanguageModel([french, "the cat and the dog of the house"], ["fr", "en"])
    words = "\u201cthe cat\u201d and \u2018the dog\u2019 \u2014the house\u2026".split()
    labels = languages.label_words(model.word_scores(words), np.array([len(words)]))
    assert {model.languages[k] for k in labels} == {"en"}


def test_odd_rows_of_languages(spark):
    model = languages.LanguageModel(["the cat and the dog", "der hund und die katze"], ["en", "de"])
    frame = spark.createDataFrame(ODD, SCHEMA)
    got = sorted((r.doc_id, r.lang_pred) for r in languages.identify(frame, model).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert languages.identify(frame.where("false"), model).collect() == []
    kept = languages.keep_identified(frame, model)
    assert kept.columns == frame.columns
    assert [tuple(r) for r in kept.collect()] == [(4, "the", "en", "x")] * 2
    untaught = languages.train(frame.where("false"))
    assert {r.lang_pred for r in languages.identify(frame, untaught).collect()} == {"und"}


def test_held_out_toxicity(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, tables).join(labels, "doc_id").where("held_out").collect()
    toxic, ordinary = ([r.predicted for r in rows if r.toxic == c] for c in (1, 0))
    assert np.mean(toxic) > 0.75
    assert np.mean(ordinary) < 0.05


def test_odd_rows_of_toxicity(spark):
    # Insults and praise are made up for the test.
    texts = ["you utter numpty", "what a numpty he is", "numpties all", "a fine day", "he is kind", "you are all fine"] * 4
    model = toxicity.ToxicityModel(texts[:3], texts[3:6]).calibrate(texts, [1, 1, 1, 0, 0, 0] * 4)
    frame = spark.createDataFrame([*ODD, (5, "numpty " * 40_000, None, "x")], SCHEMA)
    got = toxicity.score_documents(frame, model, ["doc_id"]).collect()
    assert {r.doc_id for r in got if r.predicted} == {5}
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 6
    kept = toxicity.keep_ordinary(frame, model)
    assert kept.columns == frame.columns and kept.count() == 5
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    untaught = toxicity.train(frame, labels, F.lit(True))
    assert toxicity.score_documents(frame, untaught, ["doc_id"]).count() == 6
