"""The oldest follower under an age limit, maintained while links arrive.

Links stream in and meet the people table, a static frame holding one row
per person id (the smallest (name, age) of repeated ids).  Only 'follows'
links whose source is younger than the limit pass; the running maximum per
target is a streaming aggregation, and since a maximum ignores repeats, a
copy of a link never changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgeframe.streaming.links import current_table, start_changelog


def person_ages(people: DataFrame) -> DataFrame:
    """(src, src_age): one row per person id, keeping the smallest (name, age)."""
    kept = people.groupBy("id").agg(F.min(F.struct("name", "age")).alias("_p"))
    return kept.select(F.col("id").alias("src"), F.col("_p.age").alias("src_age"))


def follower_updates(links: DataFrame, people: DataFrame, max_age: int = 40, label: str = "follows") -> DataFrame:
    follows = links.where(F.col("label") == F.lit(label)).select("src", "dst")
    aged = follows.join(person_ages(people).where(F.col("src_age") < F.lit(max_age)), "src", "inner")
    return aged.groupBy(F.col("dst").alias("id")).agg(F.max("src_age").alias("max_age"))


def start_stream_followers(
    links: DataFrame, people: DataFrame, changes: str, checkpoint: str, max_age: int = 40, once: bool = True
) -> StreamingQuery:
    return start_changelog(follower_updates(links, people, max_age), changes, checkpoint, once)


def followers_table(spark: SparkSession, changes: str) -> DataFrame:
    return current_table(spark, changes, ["id"], ["max_age"])
