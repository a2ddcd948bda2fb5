import os

import pytest
import sentencepiece

from edgeframe.llm.token_counts import count_tokens

TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "\n", " \n \t x", "▁", "x▁ y", " ▁▁a ▁",
    "<s> </s><unk>", "naïve 漢字 \U0001f600  \x00 end", "word " * 30_000, "x" * 50_000, "a b", "a b",
]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_models_own(spark, model):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), model).collect()
    own = sentencepiece.SentencePieceProcessor(model_file=model)
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(own.encode(t or "")) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.n_bytes for r in got} == {i: len((t or "").encode()) for i, t in enumerate(TEXTS)}
    assert all(r.over_limit == (r.n_tokens > 4096) for r in got)


def test_empty_table_and_null_ids(spark, model):
    schema = "doc_id long, text string"
    assert count_tokens(spark.createDataFrame([], schema), model).collect() == []
    assert count_tokens(spark.createDataFrame([(None, "a b")], schema), model).first().n_tokens == 2
