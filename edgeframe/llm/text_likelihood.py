"""Likelihood of whole documents under a recurrent language model and a word-count baseline.

Word counts come from every training document.  The most frequent words are a
bounded table that each task holds; all others are counted by a join, so the
vocabulary may grow with the corpus.  The recurrent model predicts each word's
class, and frequent words within their class; a rare word's share of its class is
its share of the counts, with one count left for words never seen.

The recurrent weights start from a small sample and then learn from every training
document where it is: each task reads its own documents, and the tasks' weights are
averaged by their numbers of documents, a few times over the corpus.
"""

from __future__ import annotations

import copy
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.llm.recurrent import END, FREQUENT, RARE_CLASSES, RecurrentModel, rare_class
from edgeframe.llm.texts import bounded_sample, in_fold, raw, slices, stored
from edgeframe.tables import read_table

#: Words whose counts every task holds; the counts of others are joined.
HELD_WORDS = 100_000
#: Documents that the recurrent weights start from; averaging needs a common start.
SAMPLE_DOCUMENTS = 1500
#: Weights are averaged so many times, each time after another part of the training documents.
ROUNDS = 3
RATE = 0.01
#: Pieces that the weights are averaged in.
PIECES = 64
#: Long documents run on alone after short ones have ended, so a task takes many at a time.
SLICE_BYTES = 32 << 20


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words between ASCII white space, then the end sign."""
    return [*text.lower().split(), END]


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n) over all of ``documents``; a task sends each word once per slice of its texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            counts = Counter()
            for text in raw(batch, "text"):
                counts.update(words_of(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
            )

    counted = documents.select("text").mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class _Scorer:
    """What tasks need to score texts, apart from the counts of rare words."""

    def __init__(self, held: list[tuple[bytes, int]], class_totals: np.ndarray):
        self.counts = np.array([n for _, n in held], np.float64)
        self.place = {w: k for k, (w, _) in enumerate(held)}
        self.class_totals = class_totals
        self.tokens = np.array([k if k < FREQUENT else FREQUENT + rare_class(w) for k, (w, _) in enumerate(held)], np.int64)
        self.model = RecurrentModel(min(len(held), FREQUENT))

    def read(self, texts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray], list[list[bytes]]]:
        """Per text: model tokens, places in the held table (-1: not in it), and the words not in it."""
        tokens, places, others = [], [], []
        for text in texts:
            words = words_of(text)
            place = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
            new = np.flatnonzero(place < 0).tolist()
            token, other = self.tokens[place], [words[k] for k in new]
            if new:
                token[new] = [FREQUENT + rare_class(w) for w in other]
            places.append(place)
            tokens.append(token)
            others.append(other)
        return tokens, places, others


def _prepare(training: DataFrame, counts: DataFrame) -> _Scorer:
    # A count's size class is the whole part of 8 times its base-2 logarithm: a few hundred classes at any size.
    size_class = F.floor(8 * F.log2("n"))
    is_end = F.col("word") == F.lit(bytearray(END))
    least, held = 0, 0
    for row in counts.groupBy(size_class.alias("size")).count().orderBy(F.desc("size")).collect():
        held += row["count"]
        if held > HELD_WORDS:
            least = row["size"] + 1
            break
    held = [(bytes(r["word"]), r["n"]) for r in counts.where((size_class >= least) | is_end).collect()] or [(END, 0)]
    held.sort(key=lambda w: (w[0] != END, -w[1], w[0]))
    scorer = _Scorer(held, np.ones(RARE_CLASSES))
    frequent = counts.sparkSession.createDataFrame([(bytearray(w),) for w, _ in held[:FREQUENT]], "word binary")
    rare = counts.join(F.broadcast(frequent), "word", "left_anti")  # FREQUENT rows
    kind = F.crc32(F.substring("word", 1, 3)) % RARE_CLASSES
    for row in rare.groupBy(kind.alias("kind")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        scorer.class_totals[row["kind"]] += row["n"]
    texts = [(r["text"] or "").encode() for r in bounded_sample(training, "doc_id", SAMPLE_DOCUMENTS).select("text").collect()]
    if texts:
        scorer.model.fit(np.concatenate(scorer.read(texts)[0]), end=0)
        _learn_from_all(training, scorer)
    return scorer


def _average(rows: pd.DataFrame) -> pd.DataFrame:
    """One piece of the weights of all tasks, averaged by documents."""
    total = sum(n * np.frombuffer(w, np.float32).astype(np.float64) for n, w in zip(rows["documents"], rows["weights"]))
    mean = (total / rows["documents"].sum()).astype(np.float32)
    return pd.DataFrame({"piece": rows["piece"].iloc[:1], "documents": [rows["documents"].sum()], "weights": [mean.tobytes()]})


def _learn_from_all(training: DataFrame, scorer: _Scorer) -> None:
    """Refine the recurrent weights on every training document, each read once."""
    schema = "piece int, documents long, weights binary"
    for number in range(ROUNDS):
        shared = training.sparkSession.sparkContext.broadcast(scorer)
        rate = RATE * (1 - number / ROUNDS)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scorer, documents = shared.value, 0
            model = copy.deepcopy(scorer.model)  # tasks of one worker share the broadcast value
            adam = model.optimizer()
            for batch in slices(batches, "text"):
                if len(batch):
                    model.refine(np.concatenate(scorer.read(raw(batch, "text"))[0]), 0, adam, rate)
                    documents += len(batch)
            if documents:
                pieces = [w.tobytes() for w in np.array_split(model.weights(), PIECES)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(PIECES), pa.int32()), pa.array([documents] * PIECES, pa.int64()), pa.array(pieces, pa.binary())],
                    ["piece", "documents", "weights"],
                )

        part = training.where(F.pmod(F.xxhash64(F.lit(2), "doc_id"), F.lit(ROUNDS)) == number).select("text")
        pieces = part.mapInArrow(learn, schema).groupBy("piece").applyInPandas(_average, schema).collect()  # one model
        if pieces:
            pieces.sort(key=lambda r: r["piece"])
            scorer.model.set_weights(np.concatenate([np.frombuffer(r["weights"], np.float32) for r in pieces]))


def score_texts(documents: DataFrame, learns: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score), one row per row of ``documents``.

    Counts and recurrent weights come from all rows that meet ``learns``.  Both scores are base-10 logarithms.  A null or
    empty text is the end sign alone.  Repeated rows are counted and scored each.
    Reads ``doc_id``, ``text`` and what ``learns`` reads.
    """
    training = documents.where(learns).select("doc_id", "text")
    counts = stored(count_words(training), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    shared = documents.sparkSession.sparkContext.broadcast(_prepare(training, counts))  # HELD_WORDS words
    smoothed = float(np.log10(total + kinds + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value
        logs = np.log10(scorer.counts + 1)
        for batch in slices(batches, "text", SLICE_BYTES):
            tokens, places, others = scorer.read(raw(batch, "text"))
            found = scorer.model.score(tokens, end=0) / np.log(10)
            lengths = np.array([len(t) for t in tokens])
            owner = np.repeat(np.arange(len(tokens)), lengths)
            token, place = np.concatenate(tokens), np.concatenate(places)
            held = np.where(place >= 0, logs[place], 0.0)
            is_rare = token >= FREQUENT
            share = np.where(is_rare, held - np.log10(scorer.class_totals)[np.maximum(token - FREQUENT, 0)], 0.0)
            known = np.bincount(owner, (place >= 0) & (scorer.counts[place] > 0), len(tokens)).astype(np.int64)
            base = np.bincount(owner, held, len(tokens)) - lengths * smoothed
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    *map(pa.array, (lengths, known, base, found + np.bincount(owner, share, len(tokens)))),
                    pa.array(others, pa.list_(pa.binary())),
                ],
                ["doc_id", "held_out", "n_tokens", "known", "base", "found", "others"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, held_out boolean, n_tokens long, known long, base double, found double, others array<binary>"
    rows = documents.select("doc_id", (~learns).alias("held_out"), "text").mapInArrow(score, schema)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    others = rows.select("row", F.explode("others").alias("word")).join(counts, "word")
    joined = others.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return rows.drop("others").join(joined, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + more).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"),
        (F.col("found") + logs).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; ``held_out`` marks the seventh that nothing was learned from."""
    return score_texts(read_table(spark, tables_dir, "documents"), ~in_fold(7, 2))
