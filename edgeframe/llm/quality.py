"""Quality of documents by supervised subword embeddings.

Every word and every run of 3 to 5 characters in it has a learned vector, held in a table
by hash.  A document is the mean of its vectors, and a softmax layer on it gives
the probability of each label.  Case and signs stay, as they tell much about quality.

The layer on top is linear, so a trained model is one number per hash: a text's score
follows from the sum of its words' numbers, each computed once per task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.llm.texts import WordScores, bounded_sample, in_fold, slices, strings, with_columns
from edgeframe.tables import read_table

HASHES = 1 << 16
WIDTH = 8
RUNS = (3, 4, 5)
#: Labelled documents that the vectors are learned from.
MOST_LABELLED = 5000
#: Stands for a word that is the same as the one before it; no word holds white space.
AGAIN = "\n"
EPOCHS = 5
RATE = 0.5
THRESHOLD = 0.3


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and their character runs, and which word each belongs to.

    The ends of a word count as characters, so a run at an end differs from one inside.
    """
    whole = np.fromiter((crc32(w.encode("utf-8", "replace")) for w in words), np.int64, len(words))
    marked = "".join(f"\x02{w}\x03" for w in words).encode("utf-32-le", "replace")
    signs = np.frombuffer(marked, np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    hashes, owners, mixed = [whole], [np.arange(len(words))], signs * np.uint64(0x9E3779B97F4A7C15)
    run = mixed
    for length in range(2, max(RUNS) + 1):
        run = (run[:-1] ^ (run[:-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + mixed[length - 1 :]
        if length in RUNS:
            inside = owner[: len(run)] == owner[length - 1 :]
            hashes.append((run[inside] >> np.uint64(40)).astype(np.int64))
            owners.append(owner[: len(run)][inside])
    return np.concatenate(hashes) % HASHES, np.concatenate(owners)


def tokens(text: str) -> list[str]:
    """The words of a text; one that repeats the word before it reads as a sign for that."""
    words = text.split()
    return [AGAIN if w == before else w for w, before in zip(words, ["", *words])]


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes of a text and the share of each."""
    words = Counter(tokens(text))
    hashes, owner = subwords(list(words))
    counts = np.bincount(hashes, np.fromiter(words.values(), np.float64, len(words))[owner], HASHES)
    used = np.flatnonzero(counts)
    return used.astype(np.uint16), (counts[used] / max(counts.sum(), 1)).astype(np.float32)


class QualityModel:
    """Per hash, what it adds to the log-odds of label 1, and the log-odds of a text without words."""

    def __init__(self, numbers: np.ndarray, bias: float):
        self.numbers, self.bias = numbers, bias

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Per word: the sum of its hashes' numbers, and how many hashes it has."""
        hashes, owner = subwords(words)
        return np.stack([np.bincount(owner, self.numbers[hashes], len(words)), np.bincount(owner, minlength=len(words))], axis=1)

    def score(self, texts: list[str], words: WordScores) -> np.ndarray:
        places, lengths = words.number(map(tokens, texts))
        owner = np.repeat(np.arange(len(texts)), lengths)
        total, hashes = words.rows[places].T if len(places) else np.zeros((2, 0))
        mean = np.bincount(owner, total, len(texts)) / np.maximum(np.bincount(owner, hashes, len(texts)), 1)
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30)))


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[int], seed: int = 11) -> QualityModel:
    """Stochastic gradient descent over one document at a time, with a falling rate."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (HASHES, WIDTH)).astype(np.float32)
    top, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    left = steps = EPOCHS * len(bags)
    for _ in range(EPOCHS):
        for k in rng.permutation(len(bags)):
            hashes, shares = bags[k]
            own = vectors[hashes]
            document = shares @ own
            chances = np.exp(document @ top + bias)
            error = chances / chances.sum()
            error[labels[k]] -= 1
            error *= RATE * left / steps
            vectors[hashes] = own - np.outer(shares, top @ error)
            top -= np.outer(document, error)
            bias -= 0.1 * error  # slower, as every document moves it
            left -= 1
    return QualityModel(vectors @ (top[:, 1] - top[:, 0]), float(bias[1] - bias[0]))


def train(documents: DataFrame, labels: DataFrame, usable: Column, most: int = MOST_LABELLED) -> QualityModel:
    """Learn from labelled documents whose label row meets ``usable``: about ``most``, chosen by a hash of their ids.

    Tasks turn whole texts into bags of at most HASHES numbers; only these reach the driver.
    """
    marked = labels.where(usable & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = F.broadcast(bounded_sample(marked, "doc_id", most))  # about ``most`` rows

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bags = [bag(text) for text in strings(batch, "text")]
            parts = [pa.array([part[k].tobytes() for part in bags], pa.binary()) for k in (0, 1)]
            yield with_columns(batch, ["doc_id", "quality"], hashes=parts[0], shares=parts[1])

    texts = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(read, f"doc_id {id_type}, quality int, hashes binary, shares binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["hashes"]))  # the same model whatever task ends first
    return fit([(np.frombuffer(r["hashes"], np.uint16), np.frombuffer(r["shares"], np.float32)) for r in rows], [r["quality"] for r in rows])


def score_documents(documents: DataFrame, model: QualityModel, keep: list[str], threshold: float = THRESHOLD) -> DataFrame:
    """``keep``, ``score`` and ``predicted``, one row per row of ``documents``.

    Only ``text`` enters the score, the whole of it.  A null, empty or blank text gets the score that
    a text without any known word has.  Repeated rows score alike; a score equal to the threshold counts as
    label 1; an empty table gives no rows.  A model learned from no documents scores every text 0.5.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # HASHES numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScores(shared.value.word_scores)
        for batch in slices(batches, "_text"):
            scores = shared.value.score(strings(batch, "_text"), words)
            yield with_columns(batch, keep, score=scores, predicted=(scores >= threshold).astype(np.int32))

    columns = documents.select(*keep, F.col("text").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema if f.name != "_text")
    return columns.mapInArrow(score, f"{schema}, score double, predicted int")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; ``held_out`` marks the fold whose labels were not learned from."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents, read_table(spark, tables_dir, "labels"), ~in_fold(5, 0))
    return score_documents(documents.select("doc_id", in_fold(5, 0).alias("held_out"), "text"), model, ["doc_id", "held_out"])
