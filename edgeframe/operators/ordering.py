"""Order-dependent edge marks: parallel-edge keys and return edges.

Both take an explicit ordering column, unique per edge (a link id or a line
number), in place of file order.

Parallel-edge numbering needs each edge's position among the edges of its
(src, dst) pair.  A plain window over the pair would put a pair holding a
large share of the edges into one task, so positions are computed in two
levels: edges are cut into blocks of ``block_size`` consecutive order values
(at most ``block_size`` edges each, since the order is unique), a window over
the small per-block counts gives each block's offset within its pair, and a
window inside each block numbers its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeframe.functions.text import parallel_edge_key
from edgeframe.operators.skew import salted_join

BLOCK_SIZE = 1 << 20


def pair_positions(edges: DataFrame, order: str = "link_id", block_size: int = BLOCK_SIZE) -> DataFrame:
    """Edges with ``position``: 1 for the first edge of its (src, dst) pair in ``order``, then 2, 3, ..."""
    blocked = edges.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)))
    counts = blocked.groupBy("src", "dst", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("src", "dst").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "src", "dst", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_offset")
    )
    inside = Window.partitionBy("src", "dst", "_block").orderBy(order)
    numbered = blocked.withColumn("_rank", F.row_number().over(inside))
    return (
        numbered.join(offsets, ["src", "dst", "_block"], "inner")
        .withColumn("position", F.col("_offset") + F.col("_rank"))
        .drop("_block", "_offset", "_rank")
    )


def number_parallel_edges(edges: DataFrame, order: str = "link_id", block_size: int = BLOCK_SIZE) -> DataFrame:
    """``edge_key``: 'src-dst' for the first edge of a pair, 'src-dst-0', 'src-dst-1', ... after."""
    positioned = pair_positions(edges, order, block_size)
    return positioned.withColumn("edge_key", parallel_edge_key(F.col("src"), F.col("dst"), F.col("position"))).drop(
        "position"
    )


def flag_return_edges(edges: DataFrame, order: str = "link_id", hot_source: DataFrame | None = None) -> DataFrame:
    """``return_edge``: some earlier edge runs the opposite way (for a self-loop: any earlier one)."""
    first = edges.groupBy(F.col("dst").alias("src"), F.col("src").alias("dst")).agg(F.min(order).alias("_first_reverse"))
    flagged = salted_join(edges, first, ["src", "dst"], "left", hot_source=hot_source)
    return flagged.withColumn(
        "return_edge", F.coalesce(F.col("_first_reverse") < F.col(order), F.lit(False))
    ).drop("_first_reverse")
