"""Language identification by word scores and a Viterbi path over each document.

Every word gets a score per language: the log-likelihood of its byte trigrams
under that language, relative to the mean of all.  The script of its letters
narrows the candidates first.  A Viterbi path with a penalty for switching then
labels the spans of a text, so a quotation in another language does not turn
the words around it, and one odd word does not start a span of its own.  The
document's language is the one whose spans hold the most letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.llm.texts import WordScores, beside_text, in_fold, map_batches, slices, strings, with_columns
from edgeframe.tables import read_table

UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
#: First code points of ranges of scripts; a word belongs to the range of its highest letter.
SCRIPT_STARTS = np.array([
    0x0000,  # Latin
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic
    0x0900,  # Indic scripts
    0x0E00,  # Thai and Lao
    0x1100,  # Hangul letters
    0x1200,  # Ethiopic and others
    0x1E00,  # Latin with more marks
    0x1F00,  # Greek with more marks
    0x2000,  # signs
    0x3040,  # Kana
    0x3400,  # Han
    0xAC00,  # Hangul syllables
    0xD7B0,  # all others
])
LATIN_WITH_MARKS = 10
BUCKETS = 1 << 16
#: A script in under this share of a language's words does not make it a candidate.
LEAST_SHARE = 0.01
#: What a switch of language costs on a path, in units of log-likelihood.
SWITCH = 12.0


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte trigrams of all words, with where each word's begin."""
    data = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-8", "replace"), np.uint8)
    breaks = np.flatnonzero(data == 10)
    codes = (data[:-2].astype(np.uint32) << 16) | (data[1:-1].astype(np.uint32) << 8) | data[2:]
    codes = (codes * np.uint32(2654435761)) >> np.uint32(16)
    # A trigram centred on a break joins two words; it counts for neither.
    return np.where(data[1:-1] == 10, BUCKETS, codes), breaks[:-1]


def _highest_letter(word: str) -> int:
    """Quotes and dashes beyond ASCII stand between scripts, so only letters count."""
    return 97 if word.isascii() else ord(max((c for c in word if c.isalpha()), default="a"))


def _scripts(words: list[str]) -> np.ndarray:
    found = np.searchsorted(SCRIPT_STARTS, list(map(_highest_letter, words)), side="right") - 1
    return np.where(found == LATIN_WITH_MARKS, 0, found)


def count_words(texts: Iterable[str]) -> np.ndarray:
    """How often each bucket of trigrams occurs in words with a letter, followed by the number of such words in each script."""
    counts = np.zeros(BUCKETS + len(SCRIPT_STARTS), np.int64)
    for text in texts:
        words = [w for w in text.lower().split() if LETTER.search(w)]
        if words:
            counts[:BUCKETS] += np.bincount(_grams(words)[0], minlength=BUCKETS + 1)[:BUCKETS]
            counts[BUCKETS:] += np.bincount(_scripts(words), minlength=len(SCRIPT_STARTS))
    return counts


class LanguageModel:
    """Trigram scores and scripts of the languages seen in training texts."""

    def __init__(self, texts: list[str], languages: list[str]):
        self._learn({k: count_words(t for t, own in zip(texts, languages) if own == k) for k in set(languages)})

    @classmethod
    def from_counts(cls, counts: dict[str, np.ndarray]) -> "LanguageModel":
        """From each language's ``count_words``."""
        model = cls.__new__(cls)
        model._learn(counts)
        return model

    def _learn(self, by_language: dict[str, np.ndarray]) -> None:
        self.languages = sorted(by_language)
        found = np.zeros((BUCKETS + len(SCRIPT_STARTS), len(self.languages)))
        for k, language in enumerate(self.languages):
            found[:, k] = by_language[language]
        counts, scripts = found[:BUCKETS] + 0.5, found[BUCKETS:]
        scripts = scripts / np.maximum(scripts.sum(0), 1)
        scores = np.log(counts / counts.sum(0))
        scores -= scores.sum(1, keepdims=True) / max(1, len(self.languages))
        self._scores = np.vstack([scores, np.zeros(len(self.languages))]).astype(np.float32)
        # Where no language uses a script, it says nothing.
        likely = scripts >= LEAST_SHARE
        self._barred = np.where(likely | ~likely.any(1, keepdims=True), 0.0, -30.0).astype(np.float32)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One row per word, one column per language; words without letters score 0."""
        codes, starts = _grams(words)
        sums = np.add.reduceat(self._scores[codes], starts, axis=0)
        letters = np.array([LETTER.search(w) is not None for w in words])
        return np.where(letters[:, None], sums + self._barred[_scripts(words)], 0.0).astype(np.float32)

    def scores_and_lengths(self, words: list[str]) -> np.ndarray:
        """``word_scores`` with one more column: the word's length, 0 without letters."""
        lengths = [len(w) if LETTER.search(w) else 0 for w in words]
        return np.column_stack([self.word_scores(words), np.array(lengths, np.float32)])


def label_words(scores: np.ndarray, lengths: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best path's label of every word; ``scores`` holds the documents' words one after the other.

    All documents take a step together: longest first, those still running
    are always the first rows.
    """
    n_labels = scores.shape[1]
    labels = np.zeros(len(scores), np.int16)
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    moved = np.zeros((len(scores), n_labels), bool)
    best_before = np.zeros(len(scores), np.int16)
    state = np.zeros((len(lengths), n_labels), np.float32)
    for t, n in enumerate(running):
        at = starts[:n] + t
        now = state[:n]
        if t:
            top = now.argmax(1)
            jump = now[np.arange(n), top] - switch
            best_before[at] = top
            moved[at] = jump[:, None] > now
            np.maximum(now, jump[:, None], out=now)
        now += scores[at]
    label = state.argmax(1)
    for t in range(len(running) - 1, -1, -1):
        at = starts[: running[t]] + t
        now = label[: running[t]]
        labels[at] = now
        label[: running[t]] = np.where(moved[at, now], best_before[at], now)
    return labels


def train(documents: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from about ``per_language`` texts of each of the languages in ``lang``, chosen by a hash of their ids.

    Tasks count the words of whole texts; the driver gets one number per language and bucket.
    """
    known = documents.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    hashes = 1 << 40
    share = F.floor(F.lit(float(hashes * per_language)) / F.count(F.lit(1)))
    shares = known.groupBy("lang").agg(share.alias("_share"))  # a row per language
    chosen = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64(F.lit(0), "doc_id"), F.lit(hashes)) < F.col("_share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            for language, text in zip(batch.column("lang").to_pylist(), strings(batch, "text")):
                counts[language] = counts.get(language, 0) + count_words([text])
        for language, found in counts.items():
            used = np.flatnonzero(found)
            # A language without words in the sample is known all the same.
            used = used if len(used) else np.zeros(1, np.int64)
            names = pa.array([language] * len(used), pa.string())
            yield pa.RecordBatch.from_arrays([names, pa.array(used), pa.array(found[used])], ["lang", "bucket", "n"])

    counted = map_batches(chosen.select("lang", "text"), count, "lang string, bucket long, n long")
    sums = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = {}
    for language, own in sums.groupby("lang"):
        counts[language] = np.bincount(own["bucket"], own["n"], BUCKETS + len(SCRIPT_STARTS))
    return LanguageModel.from_counts(counts)


def identify(documents: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``keep`` (``doc_id`` by default), ``lang_pred`` and ``score``, one row per row of ``documents``.

    ``score`` is the share of the text's letters in words of that language.  A
    text that is null or has no letter is ``und`` with score 0, as is every
    text if nothing was learned.  Ties go to the language first in order.
    Repeated rows get equal results; only ``text`` and ``keep`` are read.
    """
    keep = keep or ["doc_id"]
    return _identify(documents.select(*keep, F.col("text").alias("_text")), model, keep)


def _identify(columns: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """``identify`` for columns ``keep`` and ``_text``; without the latter, the text is in the struct ``keep[0]``."""
    shared = columns.sparkSession.sparkContext.broadcast(model)  # a fixed number of buckets for each language
    whole_rows = "_text" not in columns.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        n = len(model.languages)
        words = WordScores(model.scores_and_lengths)
        for batch in slices(beside_text(batches, keep[0]) if whole_rows else batches, "_text"):
            texts = strings(batch, "_text")
            places, lengths = words.number(t.lower().split() if n and LETTER.search(t) else [] for t in texts)
            predicted, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if len(places):
                found = words.rows[places]
                labels = label_words(found[:, :n], lengths)
                owner = np.repeat(np.arange(len(texts)), lengths)
                letters = np.bincount(owner * n + labels, found[:, n], len(texts) * n).reshape(-1, n)
                total = letters.sum(1)
                scores = np.where(total > 0, letters.max(1) / np.maximum(total, 1), 0.0)
                best = letters.argmax(1)
                predicted = [model.languages[b] if t else UNDETERMINED for b, t in zip(best, total)]
            yield with_columns(batch, keep, lang_pred=pa.array(predicted, pa.string()), score=scores)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema if f.name != "_text")
    return map_batches(columns, predict, f"{schema}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the fold that nothing was learned from.
    """
    documents = read_table(spark, tables_dir, "documents").withColumn("_held_out", in_fold(4, 2))
    model = train(documents.where(~F.col("_held_out")))
    rows = documents.select("doc_id", F.col("_held_out").alias("held_out"), "text")
    return identify(rows, model, ["doc_id", "held_out"])


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be told, with that language in ``lang`` if they have this column.

    Texts without letters go; all other columns stay as they are.
    """
    rows = documents.select(F.struct(*documents.columns).alias("_row"))
    found = _identify(rows, model, ["_row"]).where(F.col("lang_pred") != UNDETERMINED)
    return found.select(*[F.col("lang_pred" if c == "lang" else f"_row.{c}").alias(c) for c in documents.columns])
