"""Session-level settings the library reads but never overrides."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task should group or sort, so that its tables stay near 100 MB.
TASK_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Iterative jobs keep their per-round state there, so that a lost executor
    or a restarted job finds it again.  The setting is taken from the session
    (``spark.checkpoint.dir``), falling back to the context's checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder "
            "or pass a state folder explicitly"
        )
    return root.rstrip("/")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def partitions_for(spark: SparkSession, rows: int) -> int | None:
    """The partitions that ``rows`` rows need so that no task gets far over TASK_ROWS; None where the session's number does."""
    needed = math.ceil(rows / TASK_ROWS)
    return needed if needed > shuffle_partitions(spark) else None


def spread(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to ``partitions`` partitions, as the next grouping by them then reads it; None leaves it as it is."""
    return df if partitions is None else df.repartition(partitions, *keys)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
