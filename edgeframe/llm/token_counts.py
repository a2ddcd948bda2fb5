"""Token counts of documents without tokenizing every text.

A sentencepiece BPE model whose pieces hold spaces only at their start never
merges across the gap between a word and the space after it.  A text can
therefore be cut before every run of spaces, and the number of pieces of each
such pre-token does not depend on its neighbours.  Each task counts the
pieces of a distinct pre-token once, joins these counts to the pre-token
frequencies of its documents, and sums; no token ids are made.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.llm.texts import slices, strings, with_columns
from edgeframe.tables import read_table

#: The sign that stands for a space in a piece; in a text it acts as a space.
SPACE = "▁"
PRE_TOKEN = re.compile(f"[ {SPACE}]+[^ {SPACE}]*")
#: Distinct pre-tokens whose counts a task remembers; it starts anew beyond that.
REMEMBERED = 1_000_000


class PieceCounter:
    """Counts the pieces that a sentencepiece model makes of whole texts."""

    def __init__(self, model_path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = (self._model.id_to_piece(i) for i in range(self._model.get_piece_size()))
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece holds a space after other text, so texts cannot be cut at spaces")
        self._pieces: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        # The model puts one space before a text; it takes the first sign's place in each pre-token.
        frequencies = [Counter(PRE_TOKEN.findall(" " + t)) if t else {} for t in texts]
        if len(self._pieces) > REMEMBERED:
            self._pieces.clear()
        new = list(set().union(*frequencies).difference(self._pieces))
        encoded = self._model.encode([p[1:] for p in new], num_threads=1)
        # An empty text has no pieces, but a space alone is one.
        self._pieces.update((p, len(e) if len(p) > 1 else 1) for p, e in zip(new, encoded))
        pieces = self._pieces
        return [sum([pieces[p] * n for p, n in f.items()]) for f in frequencies]


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit), one row per row of ``documents``.

    Reads ``doc_id`` and ``text`` only, so other columns may have any name.  A
    null or empty text has 0 bytes and 0 tokens.  Repeated rows are counted
    each, an empty table gives an empty table, and texts have no length limit.
    ``model_path`` must name the same file on every executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model_path)
        for batch in slices(batches, "text"):
            n_tokens = pa.array(counter.count(strings(batch, "text")), pa.int64())
            yield with_columns(batch, ["doc_id", "n_bytes"], n_tokens=n_tokens)

    sized = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    counted = sized.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document by the 32k sentencepiece model in the folder ``TOKENIZER_DIR`` names."""
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, tables_dir, "documents"), path)
