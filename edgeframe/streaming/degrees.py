"""Degrees maintained while links arrive.

Repeated link ids are dropped in the stream's state before counting, so a
copy arriving later changes nothing; created_at plays no part, so late links
count like any other.  The per-vertex counts are a streaming aggregation
whose partial aggregates absorb hot vertices inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgeframe.streaming.links import current_table, start_changelog


def degree_updates(links: DataFrame) -> DataFrame:
    """A streaming frame of (id, in_degree, out_degree, degree), distinct link ids counted once."""
    distinct = links.dropDuplicates(["link_id"])
    ends = distinct.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    ).select("e.*")
    counts = ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"), F.sum("o").cast("long").alias("out_degree"))
    return counts.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def start_stream_degrees(links: DataFrame, changes: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    return start_changelog(degree_updates(links), changes, checkpoint, once)


def degrees_table(spark: SparkSession, changes: str) -> DataFrame:
    return current_table(spark, changes, ["id"], ["in_degree", "out_degree", "degree"])
