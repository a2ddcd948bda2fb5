"""What the text operators share: reading columns, folds of documents and bounded slices of Arrow batches."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeframe.session import checkpoint_root

#: Text bytes that a task works on at a time; one longer document is still taken whole.
SLICE_BYTES = 4 << 20


def in_fold(modulus: int, remainder: int, doc_id: str = "doc_id") -> Column:
    """Whether crc32 of the id written as text leaves ``remainder``; a null id counts as an empty text."""
    key = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return (F.crc32(key) % modulus) == remainder


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, in pieces of at most ``most`` bytes of ``column`` or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def map_batches(frame: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``frame.mapInArrow(work, schema)``, giving a task's memory back to the system at its end.

    Python processes outlive their tasks.  What the C library keeps of the memory of
    freed texts and word tables would add to that of the next step's tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
        if trim:
            trim(0)

    return frame.mapInArrow(run, schema)


def strings(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column, null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def raw(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of a column as UTF-8, null as the empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


class _Numbers(dict):
    """A number for every word asked for, counting up from 0."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordScores:
    """A row of scores for every different word, computed once by ``score`` and kept for later texts.

    Texts turn into numbers one at a time, so only one text's words exist as
    strings.  Beyond ``remembered`` words, all are forgotten before the next texts.
    """

    def __init__(self, score: Callable[[list[str]], np.ndarray], remembered: int = 200_000):
        self._score, self._remembered = score, remembered
        self._numbers, self.rows = _Numbers(), None

    def number(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The row in ``rows`` of every word, one text after the other, and how many words each text has."""
        if len(self._numbers) > self._remembered:
            self._numbers, self.rows = _Numbers(), None
        known = len(self._numbers)
        parts = [np.fromiter(map(self._numbers.__getitem__, words), np.int32, len(words)) for words in texts]
        new = list(islice(self._numbers, known, None))
        if new:
            scores = self._score(new)
            self.rows = scores if self.rows is None else np.vstack([self.rows, scores])
        lengths = np.array([len(p) for p in parts], np.int64)
        return np.concatenate([np.zeros(0, np.int32), *parts]), lengths


def beside_text(batches: Iterable[pa.RecordBatch], row: str) -> Iterator[pa.RecordBatch]:
    """Batches of whole rows in the struct ``row``, with its field ``text`` also as the column ``_text``.

    The texts cross to Python once and are not copied.
    """
    for batch in batches:
        rows = batch.column(row)
        yield pa.RecordBatch.from_arrays([rows, pc.struct_field(rows, "text")], names=[row, "_text"])


def with_columns(batch: pa.RecordBatch, keep: list[str], **columns) -> pa.RecordBatch:
    """``keep`` of the batch, then the given columns."""
    arrays = [batch.column(c) for c in keep]
    arrays += [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=[*keep, *columns])


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of their key: the same rows in every run.

    A filter on a share of all hash values, so nothing is sorted or gathered to choose them.
    """
    count, values = rows.count(), 1 << 40
    if count <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(0), key), F.lit(values)) < most * values // count)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared checkpoint folder and read again.

    It cuts the lineage: what reads the result twice computes it once, and a
    lost executor costs none of the work before it.
    """
    path = f"{checkpoint_root(frame.sparkSession)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
