import hashlib
import os
import random

from edgeframe.llm.merkle import compare_with_edits

SCHEMA = "doc_id long, text string, range string"


def check(rows, texts):
    """``texts``: (doc_id, text) in descending order of ids."""
    got = {}
    for r in rows:
        got.setdefault(r.doc_id, []).append(r)
    for k, (doc_id, text) in enumerate(texts):
        following = texts[(k + 1) % len(texts)][1]
        n = len(text) // 3
        edited = text[: len(text) - n] + following[:n]
        digest = hashlib.sha256(edited.encode()).hexdigest()
        row = next(r for r in got[doc_id] if r.edited_sha256 == digest)
        got[doc_id].remove(row)
        assert row.n_chars == len(text)
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
    assert not any(got.values())


def test_stored_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    texts = sorted(((r.doc_id, r.text) for r in documents.collect()), reverse=True)
    rows = compare_with_edits(documents).collect()
    check(rows, texts)
    by_text, by_print, own = {}, {}, dict(texts)
    for r in rows:
        assert by_text.setdefault(own[r.doc_id], r.fingerprint) == r.fingerprint
        assert by_print.setdefault(r.fingerprint, own[r.doc_id]) == own[r.doc_id]
    long = [r for r in rows if r.n_chars > 1000]
    assert sum(r.near_edited > 0.4 for r in long) > 0.95 * len(long)
    assert sum(r.near_next < 0.2 for r in long) > 0.95 * len(long)


def test_an_edit_changes_only_its_branches(spark):
    lines = [f"line {k}\n" for k in range(200)]
    changed = [*lines[:100], "new\n", *lines[101:]]
    rows = compare_with_edits(spark.createDataFrame([(2, "".join(lines), ""), (1, "".join(changed), "")], SCHEMA)).collect()
    one, other = (r.fingerprint.split(":") for r in rows)
    assert one[0] != other[0]
    assert len(set(one[1].split("/")) ^ set(other[1].split("/"))) <= 4


def test_texts_without_punctuation_have_several_leaves(spark):
    rng = random.Random(6)

    def made(letters, length, between):
        return between.join("".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(length))

    latin, cyrillic, han = "abcdefghijklmnopqrstuvwxyz", [chr(c) for c in range(0x430, 0x450)], [chr(c) for c in range(0x4E00, 0x5200)]
    for letters, between in ((latin, " "), (cyrillic, " "), (han, ""), (han, "\u3002"), (latin, "")):
        rows = [(k, made(letters, 400, between), "") for k in range(4)]
        for r in compare_with_edits(spark.createDataFrame(rows, SCHEMA)).collect():
            assert 0.5 < r.near_edited < 0.8
            assert r.near_next < 0.2


def test_odd_rows(spark):
    texts = [(10**12, "é漢\U0001f600 one, two. three"), (7, ""), (5, "x" * 100_000), (-3, "a b c"), (None, "last one")]
    rows = [(i, t or None, "clash") for i, t in texts]
    check(compare_with_edits(spark.createDataFrame(rows, SCHEMA)).collect(), texts)
    check(compare_with_edits(spark.createDataFrame(rows[:1], SCHEMA)).collect(), texts[:1])
    twice = [texts[0], texts[2], texts[2], texts[3]]
    check(compare_with_edits(spark.createDataFrame([(*t, "") for t in twice], SCHEMA)).collect(), twice)
    assert compare_with_edits(spark.createDataFrame([], SCHEMA)).collect() == []
