"""Drawing documents so that the drawn ones resemble a target text collection.

Importance resampling on hashed word runs: each bucket of features has a gain, the
logarithm of how much more often the target uses it than the corpus does.  A document's
weight is the mean gain of its features, read from one array that every task holds.
Gumbel noise from the document's id is added to the weight; the highest sums are then a
weighted draw without replacement, the same in every run.

The draw sorts nothing: the scores are written once, and the cutoff is found by halving
the range of scores, counting the rows above exactly each time, then the range of ids that
tie at the cutoff.  Only the drawn rows are sorted, over all tasks, for their ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.llm.texts import raw, slices, stored
from edgeframe.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 2
LEAST_WORDS = 20
SEED = 7
PERCENT = 25

#: A-Z in lower case; digits, letters and all bytes beyond ASCII as they are; any other byte parts words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Null ids come last.
_LAST_ID = (1 << 63) - 1


def features(text: bytes, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of every run of 1 to ``longest`` words, joined by one space, and the number of words."""
    words = text.translate(_WORD_BYTES).split()
    hashes = list(map(crc32, words))
    found = hashes
    for more in range(1, longest):
        hashes = list(map(crc32, words[more:], map(crc32, repeat(b" "), hashes)))
        found = found + hashes
    return np.fromiter(found, np.int64, len(found)) % buckets, len(words)


def count_features(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            for text in raw(batch, "text"):
                total += np.bincount(features(text, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in counted.collect():  # at most one row per bucket
        totals[row["bucket"]] = row["n"]
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its smoothed share in the target over that in the corpus, rounded down."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in pairs], np.int64)


def score_documents(documents: DataFrame, gain: np.ndarray, longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score): the mean gain of each text, and that plus noise from its id."""
    shared = documents.sparkSession.sparkContext.broadcast(gain)  # one number per bucket

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in slices(batches, "text"):
            found = []
            for text in raw(batch, "text"):
                buckets, n_words = features(text, longest, len(gain))
                found.append((n_words, len(buckets), int(gain[buckets].sum()) // max(len(buckets), 1)))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"]
            )

    weighed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long"
    )
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))


def _least_reaching(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int]:
    """The least ``value`` that ``wanted`` rows do not exceed, and how many rows lie below it; exact counts, halving the range."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    below = 0
    while low < high:
        middle = (low + high) // 2
        upto = rows.where(value <= middle).count()
        if upto >= wanted:
            high = middle
        else:
            low, below = middle + 1, upto
    return low, below


def draw_highest(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the ``percent`` of the eligible rows with the highest ``score``, null for others.

    Ties go to the smaller ``doc_id``.  ``scored`` is read many times, so it should be stored.
    """
    rows = scored.where(eligible)
    wanted = rows.count() * percent // 100
    no_rank = F.lit(None).cast("long")
    if wanted == 0:
        return scored.withColumn("rank", no_rank)
    doc_id = F.coalesce("doc_id", F.lit(_LAST_ID))
    cutoff, above = _least_reaching(rows, -F.col("score"), wanted)
    last_id, _ = _least_reaching(rows.where(F.col("score") == -cutoff), doc_id, wanted - above)
    drawn = eligible & ((F.col("score") > -cutoff) | ((F.col("score") == -cutoff) & (doc_id <= last_id)))

    order = [F.desc("score"), doc_id.asc()]
    ordered = scored.where(drawn).repartitionByRange(*order).sortWithinPartitions(*order)
    # The number holds the task in its upper bits and the place within the task's rows in the lower 33.
    ordered = stored(ordered.withColumn("_place", F.monotonically_increasing_id()), "drawn-documents")
    task = F.shiftright("_place", 33)
    sizes = ordered.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_task", F.expr("sum(_n) over (order by _task) - _n").alias("_before"))  # a row per task
    ranked = ordered.withColumn("_task", task).join(F.broadcast(before), "_task")
    rank = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    # Equal rows at the cutoff are all read; as many as were asked for get a rank.
    ranked = ranked.select(*scored.columns, F.when(rank <= wanted, rank).alias("rank"))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", no_rank))


def resample(
    documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, buckets: int = BUCKETS
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank), one row per row of ``documents``; drawn documents have a rank.

    Reads ``doc_id`` (a whole number) and ``text`` of ``documents`` and ``text`` of ``target``.  A null
    text has no words: weight 0, never drawn.  A null id counts as the greatest.  Repeated rows count,
    score and are drawn each.  An empty target gives every bucket the gain of its rarity; an
    empty corpus gives no rows.
    """
    gain = gains(count_features(documents, buckets=buckets), count_features(target, buckets=buckets))
    scored = stored(score_documents(documents, gain), "resampling-scores")
    ranked = draw_highest(scored, F.col("n_words") >= least_words, percent)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts, with the scores of all."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
