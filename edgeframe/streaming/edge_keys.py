"""Readable parallel-edge keys issued while links arrive.

Each (src, dst) pair has a running count of the keys it has issued.  Every
micro-batch numbers its new links within their pair in link_id order (the
two-level numbering of the batch operator, so a hot pair is spread over
tasks), adds the pair's count from earlier batches, and issues 'src-dst' for
a pair's first link and 'src-dst-0', 'src-dst-1', ... after.  Repeated link
ids are dropped in the stream's state first, so a copy never gets a second key.

Batch b writes its keys to ``<sink>/batch=b`` and the new counts of the pairs
it touched to ``<sink>/_issued/batch=b``, both by overwrite.  A batch replayed
after a restart reads only the counts of batches before b, so it writes the
same keys again: nothing is reissued or skipped.  Links are expected to arrive
in link_id order across batches, as link ids grow with arrival.  Everything is
a Spark join, window or aggregation; no Python runs per row or per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgeframe.functions.text import parallel_edge_key
from edgeframe.operators.ordering import pair_positions
from edgeframe.operators.skew import salted_join
from edgeframe.session import path_exists

KEY_SCHEMA = "link_id bigint, edge_key string"
ISSUED_SCHEMA = "src bigint, dst bigint, issued bigint"


def issued_before(spark: SparkSession, issued: str, batch_id: int) -> DataFrame:
    """(src, dst, issued): each pair's key count after the batches before ``batch_id``.

    Counts only grow, so the latest is the largest; ``max`` aggregates
    partially, whatever the number of batches a pair appears in.
    """
    if not path_exists(spark, issued):
        return spark.createDataFrame([], ISSUED_SCHEMA)
    log = spark.read.option("basePath", issued).parquet(f"{issued}/batch=*").where(F.col("batch") < F.lit(batch_id))
    return log.groupBy("src", "dst").agg(F.max("issued").alias("issued"))


def issue_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Key one micro-batch of distinct new links (link_id, src, dst) and record the pairs' new counts."""
    spark = batch.sparkSession
    issued = f"{sink}/_issued"
    links = batch.select("link_id", "src", "dst").persist()
    try:
        positioned = pair_positions(links)
        prior = issued_before(spark, issued, batch_id)
        joined = salted_join(positioned, prior, ["src", "dst"], "left", hot_source=links)
        total = F.coalesce(F.col("issued"), F.lit(0)) + F.col("position")
        keyed = joined.select(
            "link_id", "src", "dst", total.alias("total"), parallel_edge_key(F.col("src"), F.col("dst"), total).alias("edge_key")
        )
        out = f"{sink}/batch={batch_id}"
        keyed.write.mode("overwrite").parquet(out)
        written = spark.read.parquet(out)
        counts = written.groupBy("src", "dst").agg(F.max("total").alias("issued"))
        counts.write.mode("overwrite").parquet(f"{issued}/batch={batch_id}")
    finally:
        links.unpersist()


def start_stream_edge_keys(links: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    distinct = links.dropDuplicates(["link_id"]).select("link_id", "src", "dst")
    folder = sink.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        issue_batch(batch, batch_id, folder)

    writer = distinct.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def edge_keys_table(spark: SparkSession, sink: str) -> DataFrame:
    """Every key issued so far: (link_id, edge_key)."""
    return spark.read.schema(KEY_SCHEMA).parquet(sink).select("link_id", "edge_key")
