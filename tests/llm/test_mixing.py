import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeframe.llm import mixing

SCHEMA = "doc_id long, text string, source string, n_chars long, size string, target string"


def corpus(spark, counts):
    """Documents of 1 to 300 different words each, as many per source as ``counts`` says."""
    rng, rows = np.random.default_rng(1), []
    for source, n in counts.items():
        for _ in range(n):
            k = len(rows)
            text = " ".join(f"{k}-{w}" for w in range(rng.integers(1, 300)))
            rows.append((k, text, source, len(text), "x", "x"))
    rows += [(900, None, "a", 0, None, None), (901, " \n ", None, 3, None, None), (0, *rows[0][1:])]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_share_what_exceeds_the_limit():
    assert mixing.targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert mixing.targets([10, 490, 500], [3, 1, 1]) == [30, 485, 485]
    assert mixing.targets([0, 10], [1, 1]) == [0, 10]
    assert mixing.targets([], []) == []


def test_permutation_holds_every_index_once():
    for size in (1, 2, 3, 100, 4097):
        found = mixing.permuted(np.arange(size), size, (1, 2))
        assert sorted(found) == list(range(size))
    assert list(mixing.permuted(np.arange(100), 100, (1, 2))) != list(mixing.permuted(np.arange(100), 100, (1, 3)))


def test_mix_meets_targets_word_for_word(spark):
    documents = corpus(spark, {"a": 60, "b": 60, "c": 5, None: 60})
    mixed = mixing.mix_documents(documents, block_words=32)
    assert mixed.columns == documents.columns
    size = F.size(F.split("text", " "))
    got = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(size).alias("n")).collect()}
    held = documents.where(F.col("text").contains("-")).groupBy("source").agg(F.sum(size).alias("n")).collect()
    sizes = {r.source: r.n for r in held}
    order = ["a", "b", "c", None]
    wanted = dict(zip(order, mixing.targets([sizes[s] for s in order], [1, 2, 3, 1])))
    assert all(got[s] == pytest.approx(wanted[s], rel=0.05, abs=40) for s in order)
    words = mixed.select(F.explode(F.split("text", " ")).alias("w")).groupBy("w").count()
    assert words.agg(F.max("count")).first()[0] <= 3 * 2  # one document is there twice
    assert mixed.where("n_chars <> length(text)").count() == 0
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_documents(documents, block_words=32).collect()))


def test_every_source_gets_its_slots_over_many_shards(spark):
    for slots in ([12_000, 48], [12_060, 48], [11_990, 30, 3, 0, 1]):
        drawn = mixing.draw_slots(spark, slots, [max(1, n) for n in slots], shard_slots=100)
        got = {r.k: (r.n, r.kinds, r.shards) for r in drawn.groupBy("k").agg(
            F.count("*").alias("n"), F.countDistinct("block").alias("kinds"), F.countDistinct("shard").alias("shards")
        ).collect()}
        assert {k: v[:2] for k, v in got.items()} == {k: (n, n) for k, n in enumerate(slots) if n}
        assert got[1][2] > slots[1] / 2  # spread over the shards


def test_stored_documents(spark, tmp_path):
    corpus(spark, {"a": 50, "b": 50, "c": 50}).write.parquet(f"{tmp_path}/documents.parquet")
    rows = mixing.document_mix(spark, str(tmp_path)).collect()
    assert len(rows) == 153
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    assert sum(r["taken"] for r in rows) == pytest.approx(sum(r["size"] for r in rows), rel=0.03)


def test_empty_table(spark):
    assert mixing.mix_documents(spark.createDataFrame([], SCHEMA)).collect() == []
