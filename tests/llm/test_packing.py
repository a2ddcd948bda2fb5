import os
import zlib
from collections import defaultdict

import numpy as np
import tokenizers

from edgeframe.llm import packing

SCHEMA = "doc_id long, text string, row string, length string"


def test_ids_equal_the_tokenizers_own():
    path = packing.default_tokenizer()
    own, fast = tokenizers.Tokenizer.from_file(path), packing.read_tokenizer(path)
    texts = ["", " ", "a  b\n\n c\t", "it's <|endoftext|> x<|endoftext|>", "naïve 漢字 \U0001f600 \x00", "x" * 3000, "١٢ ½ 12ab"]
    for text in texts:
        assert fast.encode(text, allowed_special="all") == own.encode(text, add_special_tokens=False).ids


def test_texts_of_one_sign_repeated(spark):
    texts = [" " * 999_999 + "x", "\n" * 2_000_000, " " * 2_000_000, "a" * 2_000_000]
    own = tokenizers.Tokenizer.from_file(packing.default_tokenizer())
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.cut_pieces(frame, packing.default_tokenizer()).collect()
    for k, text in enumerate(texts):
        ids = np.array([*own.encode(text, add_special_tokens=False).ids, 2], "<u4")
        parts = [(r.start, r.length, r.ids_crc32) for r in pieces if r.doc_id == k]
        assert parts and sum(n for _, n, _ in parts) == len(ids)
        assert all(crc == zlib.crc32(ids[a : a + n]) for a, n, crc in parts)


def check(rows, capacity=1024):
    """Pieces make up their documents, and sequences are gapless; returns the number of sequences."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_stored_documents_pack_tightly(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = packing.document_packing(spark, tables).collect()
    count = check(rows)
    assert count <= 1.005 * sum(r.length for r in rows) / 1024 + 1
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    own = tokenizers.Tokenizer.from_file(packing.default_tokenizer())
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    assert pieces.keys() == texts.keys()
    for doc_id, parts in pieces.items():
        ids = np.array([*own.encode(texts[doc_id], add_special_tokens=False).ids, 2], "<u4")
        parts.sort(key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts)))
        assert sum(r.length for r in parts) == len(ids) and len(parts) == -(-len(ids) // 1024)
        for r in parts:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length])


def test_islands_improve_on_best_fit():
    # Best fit by length needs 3 sequences for what fits into 2.
    lengths = np.array([4, 4, 3, 3, 3, 3])
    plain = packing.best_fit(lengths, np.arange(6), np.full(6, -1), 10)
    assert packing.fitness(lengths, plain, 10)[0] == 3
    found = min((packing.evolve(lengths, [plain], 10, (k,)) for k in range(20)), key=lambda b: packing.fitness(lengths, b, 10))
    assert packing.fitness(lengths, found, 10)[0] == 2


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "word " * 5000), (4, "a b"), (4, "a b"), (None, "x")]
    frame = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)
    got = packing.pack_documents(frame, packing.default_tokenizer()).collect()
    check(got)
    assert sorted(r.length for r in got if r.doc_id in (1, 2)) == [1, 1]
    assert sum(r.doc_id == 4 for r in got) == 2
    assert packing.pack_documents(frame.where("false"), packing.default_tokenizer()).collect() == []
