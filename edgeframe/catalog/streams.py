"""Streaming queries over the stored links, run to completion.

Each function streams the links table through its Structured Streaming
query with an available-now trigger (every file present is processed, in
micro-batches, then the query stops) and returns the maintained result as a
DataFrame.  Passing ``folder`` keeps the stream's checkpoint and results
there, so a later call continues from where the previous one stopped.
The final results equal the batch queries on the same links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeframe.catalog.social import OLDEST_YOUNG_FOLLOWER_SQL, NUMBER_PARALLEL_EDGES_SQL
from edgeframe.streaming import degrees, edge_keys, followers
from edgeframe.streaming.links import read_link_stream, stream_folders
from edgeframe.tables import people_rows


def _links_path(tables_dir: str) -> str:
    # A file stream reads a folder or a glob; this glob matches exactly the links table.
    return f"{tables_dir.rstrip('/')}/[l]inks.parquet"


STREAM_DEGREES_SQL = """
WITH e AS (SELECT DISTINCT link_id, src, dst FROM links),
u AS (SELECT src AS id, 0 AS i, 1 AS o FROM e UNION ALL SELECT dst, 1, 0 FROM e)
SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree, CAST(count(*) AS BIGINT) AS degree
FROM u GROUP BY id
"""


def stream_degrees(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """In-, out- and total degree per endpoint, maintained over the link stream."""
    changes, checkpoint = stream_folders(spark, "degrees", folder)
    links = read_link_stream(spark, _links_path(tables_dir))
    degrees.start_stream_degrees(links, changes, checkpoint).awaitTermination()
    return degrees.degrees_table(spark, changes)


STREAM_OLDEST_YOUNG_FOLLOWER_SQL = OLDEST_YOUNG_FOLLOWER_SQL


def stream_oldest_young_follower(
    spark: SparkSession, tables_dir: str, max_age: int = 40, folder: str | None = None
) -> DataFrame:
    """Each person's oldest follower under ``max_age``, maintained over the link stream."""
    changes, checkpoint = stream_folders(spark, "followers", folder)
    links = read_link_stream(spark, _links_path(tables_dir))
    query = followers.start_stream_followers(links, people_rows(spark, tables_dir), changes, checkpoint, max_age)
    query.awaitTermination()
    return followers.followers_table(spark, changes)


STREAM_PARALLEL_EDGE_KEYS_SQL = NUMBER_PARALLEL_EDGES_SQL


def stream_parallel_edge_keys(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Readable parallel-edge keys issued as links arrive."""
    sink, checkpoint = stream_folders(spark, "edge-keys", folder)
    links = read_link_stream(spark, _links_path(tables_dir))
    edge_keys.start_stream_edge_keys(links, sink, checkpoint).awaitTermination()
    return edge_keys.edge_keys_table(spark, sink)
