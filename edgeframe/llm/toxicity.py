"""Toxicity of documents by two class-conditional Kneser-Ney models.

One model is learned from toxic texts, one from ordinary texts.  Both predict a
word byte by byte from up to six bytes before it, so an insult is known by its
stem whatever its ending.  Where one class has few or no counts, its model falls
back on continuation counts that both classes share; a rare expression then
scores alike under both and says nothing.

A long text is toxic because of a few expressions, not on average.  So the two
log-likelihoods are compared word by word, per byte of the word and in total,
and a small logistic model over a document's strongest words gives its score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.llm.texts import WordScores, beside_text, bounded_sample, in_fold, map_batches, slices, strings, with_columns
from edgeframe.tables import read_table

ORDER = 7
#: Kneser-Ney discount of every count.
DISCOUNT = 0.9
#: Signs around a word that are no part of it.
AROUND = ".,;:!?\"'()[]{}<>*#$%&|-_/\\"
THRESHOLD = 0.3


def tokens(text: str) -> list[str]:
    return text.lower().split()


def _bytes_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes, each word followed by a line feed, as numbers of up to ORDER bytes, and where words begin.

    Byte i's number holds the byte and those before it in the same word; the
    start of a word counts as one more byte.
    """
    data = np.frombuffer(("\n".join(w.strip(AROUND) for w in words) + "\n").encode("utf-8", "replace"), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.append(0, ends[:-1] + 1)
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    grams = data.astype(np.int64)
    for back in range(1, ORDER):
        earlier = np.zeros(len(data), np.int64)
        earlier[back:] = data[:-back]
        grams |= np.where(place >= back, earlier, np.where(place == back - 1, 1, 0)) << (8 * back)
    return grams, starts


def _tail(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & ((1 << (8 * order)) - 1)


class _Counts:
    """A sorted table from numbers to counts; what is absent counts 0."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray | None = None):
        self.keys, place = np.unique(keys, return_inverse=True)
        self.values = np.bincount(place, weights, len(self.keys)).astype(np.float64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], 0.0)


class _Level:
    """Interpolated Kneser-Ney at one order: the discounted share of a byte after its context, and what backs off."""

    def __init__(self, grams: np.ndarray, weights: np.ndarray | None = None):
        self.grams = _Counts(grams, weights)
        self.contexts = _Counts(self.grams.keys >> 8, self.grams.values)
        self.kinds = _Counts(self.grams.keys >> 8)

    def mix(self, grams: np.ndarray, lower: np.ndarray) -> np.ndarray:
        total = self.contexts(grams >> 8)
        share = np.maximum(self.grams(grams) - DISCOUNT, 0) / np.maximum(total, 1)
        return np.where(total > 0, share + DISCOUNT * self.kinds(grams >> 8) / np.maximum(total, 1) * lower, lower)


class ToxicityModel:
    """Word scores from two text classes, and the logistic weights that turn them into a document's score."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        seen = []
        self._top = []
        for texts in (toxic, ordinary):
            counts = Counter(chain.from_iterable(map(tokens, texts)))
            grams, starts = _bytes_of(list(counts)) if counts else (np.zeros(0, np.int64), np.zeros(0, np.int64))
            lengths = np.diff(np.append(starts, len(grams)))
            self._top.append(_Level(grams, np.repeat(list(counts.values()), lengths) if counts else None))
            seen.append(self._top[-1].grams.keys)
        # Continuation counts: in how many longer contexts of either class a shorter one occurs.
        longer = np.unique(np.concatenate(seen))
        self._shared = []
        for order in range(ORDER - 1, 0, -1):
            self._shared.append(_Level(_tail(longer, order)))
            longer = np.unique(_tail(longer, order))
        self._weights = np.zeros(6)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Toxic minus ordinary log-likelihood per word, in total and per byte."""
        each, starts = _bytes_of(words)
        grams, place = np.unique(each, return_inverse=True)
        lower = np.full(len(grams), 1 / 256)
        for order, level in zip(range(1, ORDER), reversed(self._shared)):
            lower = level.mix(_tail(grams, order), lower)
        ratio = np.log(self._top[0].mix(grams, lower)) - np.log(self._top[1].mix(grams, lower))
        total = np.add.reduceat(ratio[place], starts)
        return np.stack([total, total / np.diff(np.append(starts, len(each)))], axis=1)

    def features(self, texts: list[str], words: WordScores) -> np.ndarray:
        """Per text: 1, its three highest word scores, the highest per byte, and the mean per word."""
        places, lengths = words.number(map(tokens, texts))
        total, per_byte = words.rows[places].T if len(places) else np.zeros((2, 0))
        found = np.zeros((len(texts), 6))
        found[:, 0] = 1
        end = 0
        for row, own in zip(found, lengths):
            at, end = end, end + own
            if own:
                part = total[at:end]
                best = np.sort(np.partition(part, -3)[-3:] if own > 3 else part)[::-1]
                row[1 : 1 + len(best)] = np.maximum(best, 0)
                row[4] = max(per_byte[at:end].max(), 0)
                row[5] = part.mean()
        return found

    def calibrate(self, texts: list[str], toxic: list[int], steps: int = 30) -> "ToxicityModel":
        """Fit the logistic weights by Newton's method with a small penalty."""
        words = WordScores(self.word_scores)
        parts = [self.features(texts[k : k + 100], words) for k in range(0, len(texts), 100)]
        if parts:
            x, y = np.concatenate(parts), np.array(toxic, float)
            for _ in range(steps):
                p = 1 / (1 + np.exp(-np.clip(x @ self._weights, -30, 30)))
                slope = x.T @ (p - y) + 0.1 * self._weights
                curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
                self._weights = self._weights - np.linalg.solve(curve, slope)
        return self

    def score(self, texts: list[str], words: WordScores) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts, words) @ self._weights, -30, 30)))


def train(documents: DataFrame, labels: DataFrame, usable: Column, most_toxic: int = 2500, most_ordinary: int = 5000) -> ToxicityModel:
    """Learn from labelled documents whose label row meets ``usable``.

    About ``most_toxic`` toxic and ``most_ordinary`` ordinary texts are read,
    chosen by a hash of their ids; two thirds teach the word models, the rest
    the logistic weights.
    """
    marked = labels.where(usable & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    chosen = bounded_sample(marked.where(F.col("toxic") == 1), "doc_id", most_toxic).unionByName(
        bounded_sample(marked.where(F.col("toxic") == 0), "doc_id", most_ordinary)
    )
    teaches = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(3)) > 0
    rows = (
        documents.where(F.col("text").isNotNull())
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # most_toxic + most_ordinary rows
        .select("text", "toxic", teaches.alias("teaches"))
        .collect()
    )
    model = ToxicityModel(*([r["text"] for r in rows if r["teaches"] and r["toxic"] == c] for c in (1, 0)))
    held = [r for r in rows if not r["teaches"]]
    return model.calibrate([r["text"] for r in held], [r["toxic"] for r in held])


def score_documents(documents: DataFrame, model: ToxicityModel, keep: list[str], threshold: float = THRESHOLD) -> DataFrame:
    """``keep``, ``score`` and ``predicted``, one row per row of ``documents``.

    Only ``text`` enters the score.  A null text scores as an empty one, which
    gets the score of a text without any toxic word.  Repeated rows score
    alike; a score equal to the threshold counts as toxic.
    """
    return _score(documents.select(*keep, F.col("text").alias("_text")), model, keep, threshold)


def _score(columns: DataFrame, model: ToxicityModel, keep: list[str], threshold: float) -> DataFrame:
    """``score_documents`` for columns ``keep`` and ``_text``; without the latter, the text is in the struct ``keep[0]``."""
    shared = columns.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample
    whole_rows = "_text" not in columns.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        words = WordScores(model.word_scores)
        for batch in slices(beside_text(batches, keep[0]) if whole_rows else batches, "_text"):
            scores = model.score(strings(batch, "_text"), words)
            yield with_columns(batch, keep, score=scores, predicted=(scores >= threshold).astype(np.int32))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema if f.name != "_text")
    return map_batches(columns, score, f"{schema}, score double, predicted int")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks the fold whose labels were not learned from."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents, read_table(spark, tables_dir, "labels"), ~in_fold(4, 2))
    rows = documents.select("doc_id", in_fold(4, 2).alias("held_out"), "text")
    return score_documents(rows, model, ["doc_id", "held_out"])


def keep_ordinary(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents not predicted to be toxic, unchanged."""
    rows = documents.select(F.struct(*documents.columns).alias("_row"))
    return _score(rows, model, ["_row"], THRESHOLD).where(F.col("predicted") == 0).select("_row.*")
