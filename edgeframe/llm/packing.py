"""Packing documents into sequences by a grouping genetic algorithm.

Documents become pieces of at most one sequence; only longer documents are cut,
and only their first piece can be shorter than a sequence.  Full pieces fill a
sequence alone.  The others are spread over regions of a few thousand pieces, so
that a region's packing is a small problem of its own.

Each region is solved on several islands.  An island starts from best-fit
packings.  Crossover copies the well-filled sequences of one parent into the
other, drops the sequences that now hold a piece twice, and best-fits the
pieces this displaced.  Between epochs each island's best packing moves on to the
next island.  An island stops as soon as no packing could need fewer sequences.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.llm.texts import map_batches, slices, stored, strings
from edgeframe.tables import read_table

CAPACITY = 1024
END = 2
REGION_PIECES = 4096
ISLANDS = 4
EPOCHS = 2
GENERATIONS = 8
POPULATION = 4
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_tokenizer(path: str):
    """A byte-level BPE tokenizer file as an encoder several times faster than its own library, with the same ids.

    Such a file writes each byte as a printable character: printable Latin-1
    characters stand for themselves, the other bytes for those from 256 on.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    sign = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(sign.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def read_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Token ids of any text: by the fast encoder, or by the tokenizer's own library where the fast one gives up.

    It gives up on white space of some hundred thousand characters in a row.
    """
    from tokenizers import Tokenizer

    fast, own = read_tokenizer(path), []

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if not own:
                own.append(Tokenizer.from_file(path))
            return np.array(own[0].encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def cut_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents as token ids with an end id, cut where longer than a sequence."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = read_encoder(tokenizer_path)
        for batch in slices(batches, "text"):
            rows = []
            for k, text in enumerate(strings(batch, "text")):
                ids = np.append(encode(text), end).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(k, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            origin, *columns = map(pa.array, zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(origin), columns[0].cast(pa.int32()), *columns[1:]],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return map_batches(documents.select("doc_id", "text"), cut, schema)


def best_fit(lengths: np.ndarray, order: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """``bins`` with the pieces in ``order`` put, one by one, where the least room remains.

    ``bins`` numbers each piece's sequence; -1 marks those not yet placed.
    """
    bins = bins.copy()
    placed = bins >= 0
    count = int(bins.max(initial=-1)) + 1
    filled = np.bincount(bins[placed], lengths[placed], count).astype(np.int64)
    room = sorted((capacity - int(f), k) for k, f in enumerate(filled) if f < capacity)
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            free, number, count = capacity, count, count + 1
        bins[piece] = number
        if free > length:
            insort(room, (free - length, number))
    return bins


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences first, then fuller ones: smaller is better."""
    filled = np.bincount(bins, lengths) / capacity
    return int((filled > 0).sum()), -float((filled**2).sum())


def crossover(lengths: np.ndarray, giver: np.ndarray, taker: np.ndarray, capacity: int, rng) -> np.ndarray:
    """``taker`` with some of the fullest sequences of ``giver`` in it."""
    filled = np.bincount(giver, lengths)
    full = np.argsort(-filled, kind="stable")[: max(1, len(filled) // 2)]
    chosen = np.isin(giver, full[rng.random(len(full)) < 0.5])
    kept = ~np.isin(taker, taker[chosen])
    _, numbers = np.unique(np.where(chosen, giver, np.where(kept, taker + len(filled), -1)), return_inverse=True)
    displaced = ~(chosen | kept)
    numbers = np.where(displaced, -1, numbers - int(displaced.any()))
    loose = np.flatnonzero(displaced)
    return best_fit(lengths, loose[np.argsort(-lengths[loose], kind="stable")], numbers, capacity)


def evolve(lengths: np.ndarray, elites: list[np.ndarray], capacity: int, seed: tuple[int, ...]) -> np.ndarray:
    """The best packing that an island finds, starting from ``elites`` and best-fit packings."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)

    def judged(bins: np.ndarray) -> tuple[tuple[int, float], np.ndarray]:
        return fitness(lengths, bins, capacity), bins

    people = [judged(e) for e in elites]
    nowhere = np.full(len(lengths), -1)
    while len(people) < POPULATION and not any(p[0][0] == least for p in people):
        # The first goes strictly by length; the others shuffle pieces of nearly the same length.
        noise = rng.random(len(lengths)) * (64 if people else 0)
        people.append(judged(best_fit(lengths, np.argsort(noise - lengths, kind="stable"), nowhere, capacity)))
    for _ in range(GENERATIONS):
        people.sort(key=lambda p: p[0])
        if people[0][0][0] == least:
            break
        giver, taker = rng.choice(len(people), 2, replace=False)
        people[-1] = judged(crossover(lengths, people[giver][1], people[taker][1], capacity, rng))
    return min(people, key=lambda p: p[0])[1]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """(row, sequence_id, offset) for ``pieces`` (row, length), where ``row`` tells pieces apart.

    A sequence is named by the smallest row in it.
    """
    short = pieces.where(F.col("length") < capacity)
    regions = max(1, round(short.count() / REGION_PIECES))
    region = F.pmod(F.xxhash64("row"), F.lit(regions))
    # A region holds about REGION_PIECES pieces whatever the size of the corpus.
    state = short.groupBy(region.alias("region")).agg(F.array_sort(F.collect_list(F.struct("row", "length"))).alias("pieces"))
    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))
    state = state.select("region", islands.alias("island"), "pieces", F.lit(None).cast("array<array<int>>").alias("elites"))

    def epoch(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best = []
                # A batch may hold many regions, so only one at a time is taken out of it.
                for region, island, own, elites in zip(*batch.columns):
                    region, island = region.as_py(), island.as_py()
                    lengths = own.values.field("length").to_numpy()
                    start = [e.values.to_numpy().astype(np.int64) for e in elites.values or []]
                    bins = evolve(lengths, start, capacity, (number, region, island))
                    best.append([*fitness(lengths, bins, capacity), bins])
                count, fill, bins = zip(*best) if best else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array(count, pa.int64()), pa.array(fill, pa.float64()), pa.array(bins, pa.list_(pa.int32()))],
                    ["region", "island", "pieces", "count", "fill", "bins"],
                )

        return run

    pieces_type = "array<struct<row:bigint,length:bigint>>"
    schema = f"region long, island int, pieces {pieces_type}, count long, fill double, bins array<int>"
    for number in range(EPOCHS):
        state = stored(map_batches(state, epoch(number), schema), "packing-epoch")
        moved = state.select("region", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("bins").alias("guest"))
        if number + 1 < EPOCHS:
            state = state.join(moved, ["region", "island"]).select("region", "island", "pieces", F.array("bins", "guest").alias("elites"))
    best = state.groupBy("region").agg(F.min(F.struct("count", "fill", "island", "pieces", "bins")).alias("best"))

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pieces, bins in zip(*batch.columns):
                at: dict[int, list[int]] = {}
                rows = []
                for piece, number in zip(pieces.as_py(), bins.as_py()):
                    place = at.setdefault(number, [piece["row"], 0])
                    rows.append((piece["row"], *place))
                    place[1] += piece["length"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["row", "sequence_id", "offset"])

    packed = map_batches(best.select("best.pieces", "best.bins"), lay_out, "row long, sequence_id long, offset long")
    full = pieces.where(F.col("length") >= capacity)
    return packed.unionByName(full.select("row", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece of every document.

    Reads ``doc_id`` and ``text`` only.  A null or empty text is one piece that
    holds the end id alone.  Repeated rows are packed each; an empty table gives
    an empty table.
    """
    cut = cut_pieces(documents, tokenizer_path, capacity)
    pieces = stored(cut.withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces.select("row", "length"), capacity), "row").drop("row")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids of the 50k tokenizer in the folder ``TOKENIZER_DIR`` names."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
