import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from pyspark.sql import functions as F

from edgeframe.llm.texts import stored


def test_stages_take_effect(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    blank = docs.limit(1).withColumn("text", F.lit(" 12 ")).withColumn("doc_id", F.lit(-1).cast("long"))
    docs = docs.unionByName(blank)
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] - 1 == counts[1] > counts[2] > counts[3] > 0.8 * counts[0]


def test_whole_run(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, tables)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
    assert packed.count() > 0


def test_empty_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, tables), "stage")
    assert docs.count() == 0
