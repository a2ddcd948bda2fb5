"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector the signs of many random projections as one long
hash and sorts all vectors by it.  Similar vectors share long beginnings, so they
stand close together in some passes; each vector is compared with a bounded
window of those before it.  Pairs that reach the cosine are united across passes.
The more vectors there are, the more stand between two similar ones, so the number
of passes grows with the table and a pair is found as surely at every size.

Windows find the groups but not every pair in a large one.  The links inside each
group are therefore counted exactly afterwards, block against block, so no task
holds a whole group and no list of pairs is ever made.  Equal vectors take part
as one vector with a number of copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.graph import Graph
from edgeframe.llm.texts import stored
from edgeframe.plans.components import connected_components
from edgeframe.session import shuffle_partitions
from edgeframe.tables import read_table

COSINE = 0.9
#: Of the pairs that just reach the cosine and stand alone among evenly spread vectors, the share to be found.
RECALL = 0.99
WINDOW = 32
HASH_BITS = 63
BLOCK = 1000
SEED = 23
SORTED = ["size", "pass", "code", "node", "vector"]
SORTED_SCHEMA = "size long, pass long, code long, node long, vector array<double>"


def _unit(vectors: list) -> np.ndarray:
    values = np.array(vectors, np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)  # else very small or large components lose their squares
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def passes_for(vectors: int, cosine: float) -> int:
    """Passes that find a pair at ``cosine`` among so many vectors with a chance of RECALL.

    A window spans the vectors that share their first log2(vectors / WINDOW) signs.
    Two vectors share a sign with a chance of 1 less their angle's share of a half turn.
    """
    same = 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    together = same ** max(0.0, math.log2(max(1, vectors) / WINDOW))
    if together >= RECALL:
        return 1
    return math.ceil(math.log(1 - RECALL) / math.log1p(-together)) if together > 0 else vectors


def _hashes(passes: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once per pass with its hash."""
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector").to_pylist()])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                unit = _unit(part.column("vector").to_pylist())
                for number in range(passes):
                    planes = np.random.default_rng((SEED, number, int(size))).normal(size=(int(size), HASH_BITS))
                    code = (unit @ planes > 0) @ (1 << np.arange(HASH_BITS, dtype=np.int64))
                    n = len(part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, size)), pa.array(np.full(n, number)), pa.array(code), *part.columns], SORTED
                    )

    return hashed


def _united(cosine: float):
    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(src, dst) that join what reaches ``cosine`` within the window; rows come sorted.

        The first and last WINDOW rows follow as they came, without src and dst:
        their neighbours may be in the ranges before and after.
        """
        before, first, seen = None, [], 0
        for batch in batches:
            if seen < WINDOW:
                first.append(batch.slice(0, WINDOW - seen))
            seen += len(batch)
            rows = batch if before is None else pa.concat_batches([before, batch])
            before = rows.slice(max(0, len(rows) - WINDOW))
            nodes = rows.column("node").to_numpy()
            sizes = rows.column("size").to_numpy()
            root: dict[int, int] = {}

            def find(v: int) -> int:
                while root.setdefault(v, v) != v:
                    root[v] = v = root[root[v]]
                return v

            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                unit = _unit(rows.column("vector").take(pa.array(own)).to_pylist())
                for back in range(1, min(WINDOW + 1, len(own))):
                    near = np.flatnonzero(np.einsum("ij,ij->i", unit[back:], unit[:-back]) >= cosine)
                    for a, b in zip(nodes[own[near + back]].tolist(), nodes[own[near]].tolist()):
                        root[find(a)] = find(b)
            found = [(v, find(v)) for v in root if find(v) != v]
            ends = [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*ends, *(pa.nulls(len(found), t) for t in batch.schema.types)], ["src", "dst", *SORTED])
        last = [before.slice(max(0, len(before) - (seen - WINDOW)))] if seen > WINDOW else []
        for rows in [*first, *last]:
            yield pa.RecordBatch.from_arrays([*[pa.nulls(len(rows), pa.int64())] * 2, *rows.columns], ["src", "dst", *SORTED])

    return unite


def _links_within(cosine: float):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks of one group, or inside each of several small groups."""
        found = []
        for _, own in rows.groupby("component"):
            unit, copies = _unit(own["vector"].tolist()), own["copies"].to_numpy()
            linked = unit @ unit.T >= cosine
            np.fill_diagonal(linked, False)
            block = own["block"].to_numpy()
            if own["one"].iloc[0] != own["other"].iloc[0]:  # pairs inside a block are counted where it meets itself
                linked &= block[:, None] != block[None, :]
            found.append(pd.DataFrame({"node": own["node"], "links": linked @ copies}))
        return pd.concat(found)

    return count


def group_vectors(rows: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``rows`` (vec_id, embedding).

    ``n_links`` counts the other rows whose vectors reach ``cosine``;
    ``component_id`` is the smallest ``vec_id`` that links lead to.  A vector that
    is null, empty, zero, or holds a null or non-finite component links with
    nothing, as do vectors of different lengths.  Equal vectors always link.
    """
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    kinds = rows.where(sound).groupBy("vector").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    kinds = stored(kinds.withColumn("node", F.monotonically_increasing_id()), "vectors")

    order = SORTED[:-1]
    ranges = shuffle_partitions(rows.sparkSession)
    hashed = kinds.select("node", "vector").mapInArrow(_hashes(passes_for(kinds.count(), cosine)), SORTED_SCHEMA)
    united = f"src long, dst long, {SORTED_SCHEMA}"
    within = hashed.repartitionByRange(ranges, *order).sortWithinPartitions(*order).mapInArrow(_united(cosine), united)
    within = stored(within, "vector-windows")
    # In one task: 2 * WINDOW rows for each range, however many vectors there are.
    borders = within.where(F.col("src").isNull()).select(*SORTED).repartition(1).sortWithinPartitions(*order)
    across = borders.mapInArrow(_united(cosine), united)
    pairs = within.unionByName(across).where(F.col("src").isNotNull()).select("src", "dst")
    pairs = stored(pairs.distinct(), "vector-pairs")
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(Graph(ends, pairs)).frames["components"].withColumnRenamed("id", "node")
    members = stored(kinds.join(groups, "node"), "vector-groups")

    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("component_id"))
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), blocks))
    small = max(1, members.count() // BLOCK)
    meetings = placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).select(
        "component", "node", "vector", "copies", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"),
        # Groups of one block share tasks; blocks of larger groups have their own.
        F.when(blocks == 1, F.pmod(F.xxhash64("component"), F.lit(small))).otherwise(-1 - F.col("component")).alias("part"),
    )
    linked = meetings.groupBy("part", "one", "other").applyInPandas(_links_within(cosine), "node long, links long")
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    named = placed.select("node", "component_id").join(links, "node")
    known = kinds.join(named, "node", "left").select(
        F.col("vector").alias("_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id"),
    )
    joined = rows.withColumn("_key", F.when(sound, F.col("vector"))).join(known, F.col("_key") == F.col("_vector"), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return group_vectors(read_table(spark, tables_dir, "embeddings"))
