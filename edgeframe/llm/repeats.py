"""Stretches of a text that repeat themselves: periodic runs of words, by a dictionary of basic factors.

A run is a stretch of words in which words one period apart are equal, which is
at least four periods long and which no neighbouring word extends.  Loops of
generated text, copied table rows and spam show up as runs.

Factors of 1, 2, 4, ... words get a number each, equal factors of a document the
same one; a factor of twice the length is the pair of its halves' numbers.  Two
occurrences of a factor of m words that follow each other within 2m words lie a
period apart, and the places that see their factor again after the same distance
form the arithmetic progressions of one run.  They are exact for periods above half
of m; shorter ones were found at a shorter length, so no run is found twice.  Only
factors that occur again in their document are kept for the next length, so
ordinary text is done after a few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.llm.texts import raw, slices

PERIODS = 4
LEAST_WORDS = 6


def _equal_places(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which elements come next in their group of equal ``names`` (``here`` before ``there``)."""
    order = np.argsort(names, kind="stable")
    same = names[order[1:]] == names[order[:-1]]
    return order[:-1][same], order[1:][same]


def find_runs(words: np.ndarray, lengths: np.ndarray, periods: int = PERIODS, least: int = LEAST_WORDS) -> np.ndarray:
    """(document, start, length, period) of every run, in this order.

    ``words`` holds the word numbers of all documents, one after the other, and
    ``lengths`` how many belong to each.  ``periods`` must be 3 or more.
    """
    ends = np.cumsum(lengths)
    document = np.repeat(np.arange(len(lengths)), lengths)
    names = document * (int(words.max(initial=0)) + 1) + words
    places, m, found = np.arange(len(words)), 1, []
    while len(places):
        here, there = _equal_places(names)
        distance = places[there] - places[here]
        near = (distance <= m) & (distance > m // 2)
        at, period = places[here[near]], distance[near]
        order = np.argsort(at)
        at, period = at[order], period[order]
        # Neighbouring places with the same distance belong to one run.
        first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(period) != 0))[: len(at)])
        last = np.append(first[1:], len(at))[: len(first)] - 1
        found.append(np.stack([at[first], at[last] - at[first] + m + period[first], period[first]], axis=1))

        again = np.zeros(len(places), bool)
        again[here] = again[there] = True
        places, names = places[again], np.unique(names[again], return_inverse=True)[1]
        half = np.searchsorted(places, places + m)
        whole = places + 2 * m <= ends[document[places]]
        whole &= places[np.minimum(half, len(places) - 1)] == places + m
        names = names[whole] * (int(names.max(initial=0)) + 1) + names[half[whole]]
        places, m = places[whole], 2 * m
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[runs[:, 1] >= np.maximum(least, periods * runs[:, 2])]
    owner = document[runs[:, 0]]
    runs = np.column_stack([owner, runs[:, 0] - (ends - lengths)[owner], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def kept_words(runs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which words stay when every run shrinks to its first period."""
    starts = (np.cumsum(lengths) - lengths)[runs[:, 0]] + runs[:, 1]
    change = np.zeros(int(lengths.sum()) + 1, np.int64)
    np.add.at(change, starts + runs[:, 3], 1)
    np.add.at(change, starts + runs[:, 2], -1)
    return np.cumsum(change[:-1]) == 0


def repeated_runs(documents: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, ``runs`` and ``collapsed``, one row per row of ``documents``.

    ``runs`` lists start (word number from 0), length and period in words, by start and period.
    ``collapsed`` is the text's words joined by one space, each run cut to its first
    period.  Words end at ASCII white space.  A null, empty or blank text has no runs and an empty
    ``collapsed``; repeated rows are treated each; an empty table gives an empty result.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            texts = [text.split() for text in raw(batch, "_text")]
            lengths = np.array([len(words) for words in texts], np.int64)
            numbers: dict[bytes, int] = {}
            words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64, int(lengths.sum()))
            runs = find_runs(words, lengths)
            kept, end, collapsed = kept_words(runs, lengths), 0, []
            for text, own in zip(texts, lengths.tolist()):
                end += own
                part = kept[end - own : end]
                collapsed.append(b" ".join(text if part.all() else [text[k] for k in np.flatnonzero(part).tolist()]))
            borders = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in keep),
                    pa.ListArray.from_arrays(pa.array(borders), spans),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ],
                [*keep, "runs", "collapsed"],
            )

    columns = documents.select(*keep, F.col("text").alias("_text"))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in columns.schema if f.name != "_text")
    return columns.mapInArrow(find, f"{schema}runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    The longest run is the one with the smallest start, then period, of those of greatest length; a document
    without runs has nulls there.  ``exponent_milli`` is its length in thousandths of
    a period, rounded down.
    """
    found = repeated_runs(documents, ["doc_id"])
    order = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("a"), (-r["period"]).alias("b")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.withColumn("_longest", F.array_max(order))
    length, period = F.col("_longest.length"), -F.col("_longest.b")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.a")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * _longest.length div -_longest.b").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
