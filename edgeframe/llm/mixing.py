"""Mixing sources to target weights.

The words of each source, document after document, form one stream that is cut
into blocks of a fixed number of words.  The mix is a list of output shards.
How many slots of a shard each source gets is drawn from a multinomial
distribution around its target share; only the fractional parts are left to
chance.  What a source then has too few or too many over all shards is evened out
in pseudorandom shards, so its total is exact however small it is.  The k-th slot of a source takes
the k-th block of a pseudorandom permutation of its blocks, a new permutation
for every pass over the source.  Slots and blocks meet in a join on (source,
block), which is even however large a source is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from edgeframe.llm.texts import map_batches, slices, stored, strings
from edgeframe.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
#: A source is taken at most so many times over.
MOST_PASSES = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 65_536
SEED = 17


def targets(sizes: list[int], weights: list[float], most: int = MOST_PASSES) -> list[float]:
    """Share the sum of ``sizes`` by weight; what exceeds ``most`` times a size is shared among the others."""
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    result = [0.0] * len(sizes)
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if unit * weights[k] > most * sizes[k]}
        if not full:
            return [unit * weights[k] if k in open_ else t for k, t in enumerate(result)]
        for k in full:
            result[k] = float(most * sizes[k])
            left -= result[k]
        open_ -= full
    return result


def permuted(index: np.ndarray, size: int, key: tuple[int, ...]) -> np.ndarray:
    """Where a pseudorandom permutation of range(size) puts each index: four Feistel rounds on the index's two halves.

    The rounds permute the next power of four; what lands outside the range goes round again.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(1 << 63, size=4, dtype=np.uint64) | np.uint64(1)
    result, out = index.astype(np.uint64), np.ones(len(index), bool)
    while out.any():
        value = result[out]
        left, right = value >> half, value & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * k
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        result[out] = (left << half) | right
        out = result >= size
    return result.astype(np.int64)


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` with ``start``, the number of words before each in its source.

    Sums run within buckets of about the square root of all rows, then over
    the buckets, so no task sees a whole source.
    """
    buckets = max(1, int(rows.count() ** 0.5))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    ahead = Window.partitionBy("k", "bucket").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("k", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("k").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sums.select("k", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("first"))
    within = rows.withColumn("ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
    return within.join(firsts, ["k", "bucket"]).withColumn("start", F.col("first") + F.col("ahead")).drop("bucket", "first", "ahead")


def draw_slots(spark: SparkSession, slots: list[int], blocks: list[int], shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """(shard, k, block): the blocks of every source ``k`` that each output shard takes.

    ``slots`` and ``blocks`` are the slots wanted from and the blocks held by each source.
    """
    shards = max(1, -(-sum(slots) // shard_slots))
    share = np.array(slots, float) / shards

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                counts = np.floor(share).astype(np.int64)
                rest = share - counts
                if rest.sum() >= 0.5:
                    counts += np.random.default_rng((SEED, shard)).multinomial(round(rest.sum()), rest / rest.sum())
                found = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), shard)), pa.array(found), pa.array(counts[found])], ["shard", "k", "n"]
                )

    def permute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, k, first, n in zip(*(batch.column(c).to_pylist() for c in ("shard", "k", "first", "n"))):
                slot = np.arange(first, min(first + n, MOST_PASSES * blocks[k]))
                for at in np.unique(slot // blocks[k]):
                    index = slot[slot // blocks[k] == at] % blocks[k]
                    block = permuted(index, blocks[k], (SEED, k, int(at)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(block), shard)), pa.array(np.full(len(block), k)), pa.array(block)],
                        ["shard", "k", "block"],
                    )

    schema = "shard long, k long, n long"
    drawn = spark.range(shards).mapInArrow(draw, schema)
    totals = np.zeros(len(slots), np.int64)
    for row in drawn.groupBy("k").agg(F.sum("n").alias("n")).collect():  # one number for each source
        totals[row["k"]] = row["n"]
    missing = np.array(slots, np.int64) - totals

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = batch.column("id").to_numpy()
            for k in np.flatnonzero(missing > 0).tolist():
                each, more = divmod(int(missing[k]), shards)
                n = each + (permuted(shard, shards, (SEED, k, MOST_PASSES)) < more)
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(shard[at]), pa.array(np.full(len(at), k)), pa.array(n[at])], ["shard", "k", "n"])

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Take a source's surplus from its slots at even distances, ``upto`` being their running number."""
        for batch in batches:
            k, n, upto = (batch.column(c).to_numpy() for c in ("k", "n", "upto"))
            surplus, total = np.maximum(-missing[k], 0), np.maximum(totals[k], 1)
            n = n - (upto * surplus // total - (upto - n) * surplus // total)
            yield pa.RecordBatch.from_arrays([batch.column("shard"), batch.column("k"), pa.array(n)], ["shard", "k", "n"])

    if (missing > 0).any():
        drawn = drawn.unionByName(spark.range(shards).mapInArrow(fill, schema)).groupBy("shard", "k").agg(F.sum("n").alias("n"))
    if (missing < 0).any():
        mixed = Window.partitionBy("k").orderBy(F.xxhash64("k", "shard"), "shard").rowsBetween(Window.unboundedPreceding, 0)
        drawn = drawn.withColumn("upto", F.sum("n").over(mixed)).mapInArrow(trim, schema).where("n > 0")
    earlier = Window.partitionBy("k").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    numbered = drawn.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return numbered.mapInArrow(permute, "shard long, k long, block long")


def take_blocks(rows: DataFrame, block_words: int = BLOCK_WORDS, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(row, source_size, target, block, words, times): how often the mix takes each block that a row is part of.

    ``rows`` holds ``row``, ``doc_id``, ``source`` and ``size`` and is read
    several times.  ``words`` counts the row's own words in the block.  Sources
    take the weights in turn, in order of their names' code points, null last.
    A row without words has one block with 0 words, taken 0 times.
    """
    spark = rows.sparkSession
    # One number for each source: the only thing that reaches the driver.
    held = [(r["source"], r["size"]) for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    held.sort(key=lambda x: (x[0] is None, x[0] or ""))
    sizes = [n for _, n in held]
    wanted = targets(sizes, [weights[k % len(weights)] for k in range(len(held))])
    blocks = [max(1, -(-n // block_words)) for n in sizes]
    slots = [round(t / n * b) if n else 0 for t, n, b in zip(wanted, sizes, blocks)]
    table = pa.table(
        {
            "k": pa.array(range(len(held)), pa.int64()),
            "name": pa.array([s for s, _ in held], pa.string()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(wanted, pa.float64()),
        }
    )
    sources = spark.createDataFrame(table)  # from Arrow, which starts no Python process on executors
    named = rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")  # a row for each source
    last = F.greatest(F.col("start"), F.col("start") + F.col("size") - 1)
    spans = _placed(named).withColumn(
        "block", F.explode(F.sequence(F.expr(f"start div {block_words}"), F.floor(last / block_words)))
    )
    begin, end = F.col("block") * block_words, (F.col("block") + 1) * block_words
    words = F.least(F.col("start") + F.col("size"), end) - F.greatest(F.col("start"), begin)
    taken = draw_slots(spark, slots, blocks).groupBy("k", "block").agg(F.count(F.lit(1)).alias("times"))
    spans = spans.select("row", "k", "source_size", "target", "block", words.alias("words"))
    return spans.join(taken, ["k", "block"], "left").select(
        "row", "source_size", "target", "block", "words", F.coalesce("times", F.lit(0)).alias("times")
    )


def _with_sizes(documents: DataFrame, *more: Column) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size"), *more)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    documents = read_table(spark, tables_dir, "documents")
    rows = stored(_with_sizes(documents), "mix-sizes")
    taken = take_blocks(rows).groupBy("row", "source_size", "target").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return rows.join(taken, "row").select("doc_id", "size", "source_size", "target", "taken")


def mix_documents(documents: DataFrame, block_words: int = 1024) -> DataFrame:
    """The mixed corpus, with the columns of ``documents``.

    A document comes once for each pass over its source that takes it.  Where a
    pass takes only some of its blocks, each run of neighbouring blocks is a
    text of its own, cut between words; ``n_chars``, if there, is counted anew.
    Documents without words are in no block and go.
    """
    names = documents.columns
    rows = stored(_with_sizes(documents, F.struct(*names).alias("_row")), "mix-texts")
    blocks = take_blocks(rows.select("row", "doc_id", "source", "size"), block_words).where("words > 0")
    taken = blocks.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("block", "words", "times"))).alias("_blocks"), F.max("times").alias("most")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            origin, texts = [], []
            for k, (text, parts) in enumerate(zip(strings(batch, "text"), batch.column("_blocks").to_pylist())):
                runs = _runs([(p["words"], p["times"]) for p in parts])
                if any(run is not None for run in runs):
                    begins = [m.start() for m in re.finditer(WORD, text)] + [len(text)]
                for run in runs:
                    origin.append(k)
                    texts.append(text if run is None else text[begins[run[0]] : begins[run[1]]].rstrip())
            chosen = batch.select([n for n in names if n != "text"]).take(pa.array(origin, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if n == "text" else chosen.column(n) for n in names], names
            )

    joined = rows.join(taken.where("most > 0"), "row").select("_row.*", "_blocks")
    mixed = map_batches(joined, cut, documents.schema)
    if "n_chars" in names:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed


def _runs(blocks: list[tuple[int, int]]) -> list[tuple[int, int] | None]:
    """The word ranges that each pass takes of a document; None stands for all of it."""
    found: list[tuple[int, int] | None] = []
    for step in range(1, max(times for _, times in blocks) + 1):
        if all(times >= step for _, times in blocks):
            found.append(None)
            continue
        at, begin = 0, None
        for words, times in [*blocks, (0, 0)]:
            if times >= step and begin is None:
                begin = at
            elif times < step and begin is not None:
                found.append((begin, at))
                begin = None
            at += words
    return found
