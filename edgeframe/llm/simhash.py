"""SimHash near-duplicates: groups of documents whose 64-bit fingerprints differ in few bits.

Fingerprints are cut into segments, and each is mapped to the number of set
bits in every segment.  One differing bit moves one of these counts by one, so
the Manhattan distance between two such points never exceeds the number of
differing bits.  A range join on the grid of points finds every fingerprint that
has another within that distance, and drops the many that have none.

What remains is verified exactly.  Two fingerprints differ in at most two bits if
and only if some value differs from each of them in at most one.  Grouping the
remaining fingerprints by all such values, and linking a group's members to its
smallest, joins what belongs together without listing the pairs of a group,
however many near copies it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.graph import Graph
from edgeframe.llm.texts import map_batches, raw, slices, stored, with_columns
from edgeframe.plans.components import connected_components
from edgeframe.session import shuffle_partitions
from edgeframe.tables import read_table

SHINGLE_WORDS = 3
SEED = 42
#: The lowest bit of each segment of a fingerprint: 21 segments of three bits, then one of one bit.
FIRST_BITS = sum(1 << k for k in range(0, 64, 3))
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every run of ``words`` words, lower-cased and joined by spaces; fewer words make one run."""
    found = text.lower().split()
    if len(found) <= words:
        runs = [b" ".join(found)] if found else []
    else:
        runs = map(b" ".join, zip(*(found[k:] for k in range(words))))
    return list(map(xxhash.xxh64_intdigest, runs, repeat(SEED)))


def fingerprints(hashes: list[list[int]]) -> np.ndarray:
    """Per document the bits set in more than half of its hashes.

    Bits are counted eight at a time: one bit of every byte of a hash lies in a
    byte-wide lane, so up to 255 hashes add up without carrying over.
    """
    result = np.zeros(len(hashes), np.uint64)
    sizes = np.array([len(h) for h in hashes], np.int64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return result
    values = np.concatenate([np.array(hashes[k], np.uint64) for k in full])
    parts = -(-sizes[full] // 255)
    first = np.cumsum(parts) - parts
    within = np.arange(parts.sum()) - np.repeat(first, parts)
    starts = np.repeat(np.cumsum(sizes[full]) - sizes[full], parts) + 255 * within
    for bit in range(8):
        lanes = np.add.reduceat((values >> np.uint64(bit)) & LANES, starts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        is_set = (2 * counts > sizes[full, None]).astype(np.uint64)
        places = np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(bit)
        result[full] |= (is_set << places).sum(axis=1, dtype=np.uint64)
    return result


def with_fingerprints(documents: DataFrame, keep: list[str], words: int = SHINGLE_WORDS) -> DataFrame:
    """``keep`` and the fingerprint of each text as a signed ``simhash``; a text without words has 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            found = fingerprints([shingle_hashes(t, words) for t in raw(batch, "_text")])
            yield with_columns(batch, keep, simhash=found.view(np.int64))

    columns = documents.select(*keep, F.col("text").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema if f.name != "_text")
    return map_batches(columns, compute, f"{schema}, simhash long")


def _bits(value: int) -> Column:
    """A pattern of 64 bits as a signed literal."""
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


def _segment_counts(simhash: Column) -> Column:
    """The number of set bits of every segment, written in that segment's place.

    A segment of bits a, b, c is worth 4a + 2b + c; taking away 2a + b and then a leaves a + b + c.
    """
    upper_two = F.shiftrightunsigned(simhash, 1).bitwiseAND(_bits(FIRST_BITS | (FIRST_BITS << 1) % (1 << 64)))
    upper_one = F.shiftrightunsigned(simhash, 2).bitwiseAND(_bits(FIRST_BITS))
    return simhash - upper_two - upper_one


def _grid_cells(counts: Column) -> Column:
    """The cell of a fingerprint's bit counts and all cells one step away.

    Points within distance 2 have a cell in common: their own, or one between them.
    """
    steps = [1 << k for k in range(0, 63, 3)]
    up = [F.when(counts.bitwiseAND(F.lit(3 * s)) != 3 * s, counts + F.lit(s)) for s in steps]
    down = [F.when(counts.bitwiseAND(F.lit(3 * s)) != 0, counts - F.lit(s)) for s in steps]
    return F.array_compact(F.array(counts, counts.bitwiseXOR(_bits(1 << 63)), *up, *down))


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """(a, b), b < a: links that join all fingerprints within 2 bits of each other, directly or through others.

    ``distinct`` holds each ``simhash`` once.  Every link is between fingerprints
    at most 2 bits apart.
    """
    # Each fingerprint becomes dozens of rows, so all tasks get some, however few bytes they are now.
    tasks = shuffle_partitions(distinct.sparkSession)
    counted = distinct.repartition(tasks, "simhash").select("simhash", _segment_counts(F.col("simhash")).alias("counts"))
    placed = counted.select("simhash", F.explode(_grid_cells(F.col("counts"))).alias("cell"))
    shared = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cell")
    candidates = stored(placed.join(shared, "cell", "left_semi").select("simhash").distinct(), "simhash-candidates")
    flips = F.array(_bits(0), *[_bits(1 << k) for k in range(64)])
    near = candidates.repartition(tasks, "simhash").select("simhash", F.explode(flips).alias("flip")).select(
        "simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("between")
    )
    smallest = near.groupBy("between").agg(F.min("simhash").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    linked = near.join(smallest.select("between", "b"), "between").where(F.col("b") < F.col("simhash"))
    return linked.select(F.col("simhash").alias("a"), "b").distinct()


def group_near_duplicates(documents: DataFrame, keep: list[str] | None = None, words: int = SHINGLE_WORDS) -> DataFrame:
    """``keep`` (by default ``doc_id``), ``fingerprint`` and ``component_id``, one row per row of ``documents``.

    Documents link if their fingerprints differ in at most 2 bits;
    ``component_id`` is the smallest ``doc_id`` that a document reaches.  Texts
    that are null, empty or without words have fingerprint zero and link like
    any others.  Repeated rows share a component; a null ``doc_id`` never names
    one unless its whole component is null.
    """
    keep = keep or ["doc_id"]
    # Read several times from here on, so the texts are hashed once.
    hashed = stored(with_fingerprints(documents, keep, words), "simhash")
    firsts = hashed.groupBy("simhash").agg(F.min("doc_id").alias("first"))
    links = stored(near_fingerprints(hashed.select("simhash").distinct()), "simhash-links")
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    graph = Graph(ends, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    groups = connected_components(graph).frames["components"].withColumnRenamed("id", "simhash")
    members = firsts.join(groups, "simhash")
    named = members.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = members.join(named, "component").select("simhash", "component_id")
    classes = firsts.join(linked, "simhash", "left").select(
        F.col("simhash").alias("_simhash"), F.coalesce("component_id", "first").alias("component_id")
    )
    return hashed.join(classes, F.col("simhash") == F.col("_simhash")).select(
        *keep, F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """Of every group of near-duplicates the document with the smallest id, unchanged.

    Rows that repeat an id are one document and stay or go together; rows
    without an id stay.
    """
    grouped = group_near_duplicates(documents.select("doc_id", "text"))
    copies = grouped.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)
