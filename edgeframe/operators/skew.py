"""Joins that stay balanced when one key holds a large share of the rows.

Edges join vertex tables on ``src`` or ``dst``, and a few vertices can sit on a
large share of all edges.  A plain shuffle join sends every edge of such a key
to one task.  ``salted_join`` finds the hot keys first (keys holding more than
``1 / max_hot_keys`` of the rows, so there are at most ``max_hot_keys`` of
them), spreads their rows over ``salts`` buckets with a deterministic hash,
and replicates only the matching rows of the small side into every bucket.
The large side is read once and shuffled once; the extra rows on the small
side are bounded by ``max_hot_keys * salts``, whatever the data size.

Where several joins meet the same edges, ``frequent_keys`` finds the hot keys of all
their columns in one scan, from summaries of fixed size that tasks merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.session import shuffle_partitions

MAX_HOT_KEYS = 1000
MAX_SALTS = 4096
#: Keys that a summary of frequent keys follows; it misses none on more than about 1/5000 of the rows.
SUMMARY_KEYS = 20_000


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(df: DataFrame, key: str | Sequence[str], max_hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Keys holding more than 1/max_hot_keys of the rows: at most max_hot_keys rows.

    One partial aggregation over the key columns; the total is a scalar
    subquery, so no row is collected to the driver.
    """
    keys = _keys(key)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    counts = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") * F.lit(max_hot_keys) > total).select(*keys)


def frequent_keys(df: DataFrame, columns: Sequence[str], max_hot_keys: int = MAX_HOT_KEYS) -> dict[str, list]:
    """For each column, the values on more than 1/max_hot_keys of the rows: at most max_hot_keys each.

    Runs one job at once.  Each task sends a summary of fixed size per column, so no
    key is shuffled and the time does not depend on how many different keys there are.
    The values are plain constants, so every join salts by the same ones.
    """
    tops = [F.expr(f"approx_top_k(`{c}`, {max_hot_keys}, {SUMMARY_KEYS})").alias(c) for c in columns]
    total, *found = df.agg(F.count(F.lit(1)), *tops).first()
    return {
        c: [k["item"] for k in top or [] if k["item"] is not None and k["count"] * max_hot_keys > total] for c, top in zip(columns, found)
    }


def _flagged(df: DataFrame, keys: list[str], hot: DataFrame | list) -> DataFrame:
    """``df`` with ``_hot``: true for hot keys, false or null for others."""
    if isinstance(hot, list):
        return df.withColumn("_hot", F.col(keys[0]).isin(hot))
    return df.join(F.broadcast(hot.select(*keys, F.lit(True).alias("_hot"))), keys, "left")


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    salts: int | None = None,
    hot_source: DataFrame | None = None,
    max_hot_keys: int = MAX_HOT_KEYS,
    hot: DataFrame | list | None = None,
) -> DataFrame:
    """Join ``large`` to ``small`` on ``key``, where ``small`` has one row per key.

    ``how`` is ``inner`` or ``left``.  ``hot_source`` is the frame whose key
    columns decide which keys are hot (by default ``large``); passing a cheap
    frame here, such as the raw table behind a deduplicated one, avoids
    computing ``large`` twice.  ``hot`` gives the hot keys directly (at most
    ``max_hot_keys`` rows, for example from ``hot_keys``), so loops can find
    them once; for a single key column it may be a list from ``frequent_keys``.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    keys = _keys(key)
    salts = salts or salt_count(shuffle_partitions(large.sparkSession))
    if hot is None:
        hot = hot_keys(hot_source if hot_source is not None else large, keys, max_hot_keys)
    large_salted = salt_rows(large, keys, hot, salts)
    small_salted = salt_keys(small, keys, hot, salts)
    return large_salted.join(small_salted, [*keys, "_salt"], how).drop("_salt")


def salt_count(partitions: int) -> int:
    """Salts per hot key for a join over ``partitions`` partitions: at most MAX_SALTS."""
    return max(1, min(partitions, MAX_SALTS))


def salt_rows(large: DataFrame, key: str | Sequence[str], hot: DataFrame | list, salts: int) -> DataFrame:
    """``large`` with ``_salt``: a hash of the whole row for hot keys, 0 for all others.

    Salting is deterministic, so a table salted once (and stored bucketed by
    key and ``_salt``) can be joined round after round without reshuffling.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    return (
        _flagged(large, _keys(key), hot)
        .withColumn("_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts)).cast("int")).otherwise(F.lit(0)))
        .drop("_hot")
    )


def salt_keys(small: DataFrame, key: str | Sequence[str], hot: DataFrame | list, salts: int) -> DataFrame:
    """``small`` (one row per key) with ``_salt``: hot keys repeated once per salt, others at 0."""
    every = F.sequence(F.lit(0), F.lit(salts - 1))
    return (
        _flagged(small, _keys(key), hot)
        .withColumn("_salt", F.explode(F.when(F.col("_hot"), every).otherwise(F.array(F.lit(0)))))
        .drop("_hot")
    )


def with_hot_flag(rows: DataFrame, hot: DataFrame, key: str, column: str = "id") -> DataFrame:
    """``rows`` with ``_hot``: whether ``column`` is one of the hot values of ``key``.

    State that carries the flag is salted by ``flagged_salts`` in every round without a join.
    """
    flags = F.broadcast(hot.select(F.col(key).alias(column), F.lit(True).alias("_hot")))
    joined = rows.join(flags, column, "left")
    return joined.withColumn("_hot", F.coalesce("_hot", F.lit(False)))


def flagged_salts(salts: int) -> Column:
    """``_salt`` of ``salt_keys`` for rows that carry ``_hot``: every salt for hot keys, 0 for others."""
    every = F.sequence(F.lit(0), F.lit(salts - 1))
    return F.explode(F.when(F.col("_hot"), every).otherwise(F.array(F.lit(0)))).alias("_salt")
