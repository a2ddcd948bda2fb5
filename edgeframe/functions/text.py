"""Column expressions for names, labels and report text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the relationship sentence "<source> is the <label> of <target>."
RELATIONSHIP_SEPARATORS = (" is the ", " of ")

# Separator between the stops of a rendered route.
ROUTE_SEPARATOR = " => "


def name_length(name: Column) -> Column:
    """Number of Unicode code points in the name as stored; null for null."""
    return F.length(name)


def text_or_null(value: Column) -> Column:
    """The value as text, with null written as the word ``null``."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def vertex_label(vertex_id: Column, name: Column, age: Column) -> Column:
    """``name,age[id]``, or ``name[id]`` when the age is unknown; a null name is empty text."""
    head = F.when(age.isNull(), F.coalesce(name, F.lit(""))).otherwise(
        F.concat(F.coalesce(name, F.lit("")), F.lit(","), age.cast("string"))
    )
    return F.concat(head, F.lit("["), vertex_id.cast("string"), F.lit("]"))


def relationship_sentence(
    src_name: Column,
    label: Column,
    dst_name: Column,
    sep1: str = RELATIONSHIP_SEPARATORS[0],
    sep2: str = RELATIONSHIP_SEPARATORS[1],
) -> Column:
    """source + sep1 + label + sep2 + target + '.', a null part written as ``null``."""
    return F.concat(
        text_or_null(src_name), F.lit(sep1), text_or_null(label), F.lit(sep2), text_or_null(dst_name), F.lit(".")
    )


def route_stop(name: Column, vertex_id: Column) -> Column:
    """One route stop, ``Name [id]``."""
    return F.concat(text_or_null(name), F.lit(" ["), vertex_id.cast("string"), F.lit("]"))


def parallel_edge_key(src: Column, dst: Column, position: Column) -> Column:
    """``src-dst`` for the first edge of a pair, ``src-dst-(k-1)`` for the k-th later one.

    ``position`` counts from 1 in edge order within the (src, dst) pair.
    """
    base = F.concat(src.cast("string"), F.lit("-"), dst.cast("string"))
    return F.when(position == 1, base).otherwise(F.concat(base, F.lit("-"), (position - 2).cast("string")))
