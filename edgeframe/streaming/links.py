"""Link streams and the keyed result tables they maintain.

A stream of links is read with Structured Streaming from a folder (or glob)
of Parquet files with the links schema; files are taken in arrival order.
Results are maintained in a *changelog* folder: each micro-batch writes the
keys it changed, with their new values, to its own ``batch=<id>`` folder.
A batch replayed after a restart overwrites its own folder, so nothing is
counted twice, and the current table is each key's row from its latest
batch.  Stream state and progress live in a checkpoint folder, by default in
the session's checkpoint folder; restarting with the same folders continues
where the stream stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgeframe.session import checkpoint_root

LINK_SCHEMA = "link_id bigint, src bigint, dst bigint, label string, created_at timestamp"


def read_link_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINK_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_folders(spark: SparkSession, name: str, folder: str | None) -> tuple[str, str]:
    """(changelog folder, checkpoint folder) of a stream; a fresh pair when ``folder`` is None."""
    base = folder.rstrip("/") if folder else f"{checkpoint_root(spark)}/streams/{name}-{uuid.uuid4().hex}"
    return f"{base}/changes", f"{base}/checkpoint"


def start_changelog(
    updates: DataFrame, changes: str, checkpoint: str, once: bool = True, name: str | None = None
) -> StreamingQuery:
    """Run an aggregating stream in update mode, appending each batch's changed keys to ``changes``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_table(spark: SparkSession, changes: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Each key's values from the latest batch that changed it."""
    log = spark.read.option("basePath", changes).parquet(f"{changes}/batch=*")
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
