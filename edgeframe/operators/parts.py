"""Lists of any length as numbered parts of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeframe.session import spread

PART_SIZE = 100_000


def in_parts(
    rows: DataFrame, key: str, value: str, size: int = PART_SIZE, keys: DataFrame | None = None, partitions: int | None = None
) -> DataFrame:
    """(key, part, <value>s): the values of each key in ascending lists of at most ``size``.

    Every row is in exactly one part, and a key with up to ``size`` rows has part 0 alone.
    A longer list is spread by a hash of its values over parts that are four fifths
    full on average, so no task ever holds all of it.  Where one overflows, what is over
    goes to further parts, whose numbers may leave gaps.

    Only keys with longer lists are looked up, at most one in ``size`` rows, so the rows
    themselves move once.  ``keys`` may give their ``key`` column from a frame that is cheaper to
    count; ``partitions`` is for more rows than the session's shuffle partitions hold well.
    """
    n = F.count(F.lit(1))
    counts = (rows if keys is None else keys).groupBy(key).agg(n.alias("_n")).where(F.col("_n") > size)
    long_lists = counts.select(key, F.ceil(F.col("_n") * 1.25 / size).alias("_parts"))
    known = rows.where(F.col(key).isNotNull()).join(F.broadcast(long_lists), key, "left")
    known = known.withColumn("_parts", F.coalesce("_parts", F.lit(1).cast("long")))
    placed = spread(known.withColumn("_place", F.pmod(F.xxhash64(value), F.col("_parts"))), partitions, key, "_place")
    within = F.row_number().over(Window.partitionBy(key, "_place").orderBy(value)) - 1
    part = (F.col("_place") + F.col("_parts") * F.floor(within / size)).alias("part")
    lists = placed.select(key, "_place", part, value).groupBy(key, "_place", "part")
    return lists.agg(F.array_sort(F.collect_list(value)).alias(f"{value}s")).drop("_place")
