"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of
tables, and returns documents again; the last returns packed pieces.  Stages are
written as Parquet in the shared checkpoint folder and read again, so a lost
executor costs at most the work of one stage.  Rows without text go in the first
stage, an empty table passes through all of them, and columns beside those of
``documents`` are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.llm import languages, mixing, packing, simhash, toxicity
from edgeframe.llm.texts import stored
from edgeframe.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return languages.keep_identified(docs, languages.train(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model learned from the labelled ones finds toxic."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    return toxicity.keep_ordinary(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out sources until each has its target share of all words."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into as few sequences of 1024 token ids as can be found."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language identification", identify_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
