"""Line formats of graph text files and their strict parsing.

A data line is split into fields: on single spaces after dropping trailing
spaces (two spaces make an empty field, extra fields are ignored), or, for
edge lists, on any run of white space with leading white space ignored.
Numbers must be plain decimal text within their type's range: ``12x``,
``67.5`` for an integer, ``9999999999`` for an int or ``-`` are malformed.
Spark's own casts trim white space and accept other spellings, so each number
is checked against a pattern before it is cast.

Parsing never drops a line: every data line gets its typed fields and a
``problem`` text that is null for a well-formed line.  Readers turn a problem
into a job failure; validation counts and quarantines problems instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns for plain decimal numbers: integers, and decimals with an optional fraction.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

SPARK_TYPES = {"long": "bigint", "int": "int", "double": "double", "text": "string"}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # long, int, double or text
    required: bool = True


@dataclass(frozen=True)
class LineFormat:
    name: str
    fields: tuple[Field, ...]
    any_whitespace: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(f"{f.name} {SPARK_TYPES[f.kind]}" for f in self.fields)


PERSON_VERTICES = LineFormat("id name age", (Field("id", "long"), Field("name", "text"), Field("age", "int")))
NAMED_VERTICES = LineFormat("id name", (Field("id", "long"), Field("name", "text")))
VALUE_VERTICES = LineFormat("id value", (Field("id", "long"), Field("value", "int")))
LABELED_EDGES = LineFormat(
    "src dst [label]", (Field("src", "long"), Field("dst", "long"), Field("label", "text", required=False))
)
WEIGHTED_EDGES = LineFormat("src dst weight", (Field("src", "long"), Field("dst", "long"), Field("weight", "double")))
PLAIN_EDGES = LineFormat("src dst", (Field("src", "long"), Field("dst", "long")))
EDGE_LIST = LineFormat("src dst (any white space)", (Field("src", "long"), Field("dst", "long")), any_whitespace=True)

# The line format of each known graph file.
FILE_FORMATS = {
    "members_vertices.txt": PERSON_VERTICES,
    "imports_vertices.txt": PERSON_VERTICES,
    "towns_vertices.txt": NAMED_VERTICES,
    "scores_vertices.txt": VALUE_VERTICES,
    "ties_edges.txt": LABELED_EDGES,
    "routes_edges.txt": WEIGHTED_EDGES,
    "scores_edges.txt": PLAIN_EDGES,
    "cites_edges.txt": EDGE_LIST,
}


def split_fields(line: Column, fmt: LineFormat) -> Column:
    if fmt.any_whitespace:
        return F.split(F.regexp_replace(line, r"^\s+", ""), r"\s+", -1)
    return F.split(F.rtrim(line), " ", -1)


def _number(text: Column, kind: str) -> tuple[Column, Column]:
    """(value, well_formed) for one numeric field."""
    pattern = INTEGER_PATTERN if kind in ("long", "int") else DECIMAL_PATTERN
    value = F.when(text.rlike(pattern), text).try_cast(SPARK_TYPES[kind])
    ok = value.isNotNull()
    if kind == "double":
        ok = ok & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return value, ok


def field_values(line: Column, fmt: LineFormat) -> list[Column]:
    """Typed field columns of a line; an absent or malformed field is null."""
    parts = split_fields(line, fmt)
    values = []
    for i, f in enumerate(fmt.fields):
        text = F.get(parts, i)
        value = text if f.kind == "text" else _number(text, f.kind)[0]
        values.append(value.alias(f.name))
    return values


def line_problem(line: Column, fmt: LineFormat) -> Column:
    """Why a data line does not fit ``fmt`` (the first bad field), or null when it does."""
    parts = split_fields(line, fmt)
    checks = []
    for i, f in enumerate(fmt.fields):
        text = F.get(parts, i)
        if f.required:
            checks.append((text.isNull(), F.lit(f"missing field {f.name}")))
        if f.kind != "text":
            ok = _number(text, f.kind)[1]
            checks.append((text.isNotNull() & ~ok, F.concat(F.lit(f"{f.name} is not a valid {f.kind}: '"), text, F.lit("'"))))
    problem = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        problem = F.when(cond, reason).otherwise(problem)
    return problem


def parse(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """Data lines with typed fields and ``problem`` (null when the line is well formed).

    ``lines`` has ``line``; other columns (file, line_no) pass through.
    """
    line = F.col("line")
    return lines.select(*lines.columns, *field_values(line, fmt), line_problem(line, fmt).alias("problem"))


def fail_on_problem(parsed: DataFrame, source: str) -> DataFrame:
    """Rows unchanged, but any row with a problem fails the job, so nothing is written."""
    where = F.lit(source)
    if "line_no" in parsed.columns:
        where = F.concat(where, F.lit(" line "), F.col("line_no").cast("string"))
    message = F.concat(F.lit("malformed line in "), where, F.lit(": "), F.col("problem"))
    guard = F.when(F.col("problem").isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    return parsed.where(guard.cast("boolean")).drop("problem")
