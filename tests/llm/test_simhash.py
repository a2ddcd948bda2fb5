import random
import re

import xxhash

from edgeframe.llm.simhash import group_near_duplicates, keep_one_of_each, near_fingerprints


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over links of at most 2 differing bits, by comparing all pairs."""
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefghij") * 2 for _ in range(400)) for _ in range(6)]
    texts = [None, "", " \t", "One", "one", "Two  words", "É a", "a b c d"]
    for text in base:
        words = text.split()
        for _ in range(5):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [base[0], base[0].upper(), "x y z " * 20_000]
    rows = [(i * 3 % 101, t, None) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, simhash string")
    got = {r.doc_id: r for r in group_near_duplicates(frame).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    expected = plain_components(prints)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert sorted(r.doc_id for r in keep_one_of_each(frame).collect()) == sorted(set(expected.values()))


def test_links_join_all_close_fingerprints(spark):
    rng = random.Random(9)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(15):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(value)
            value ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    links = near_fingerprints(spark.createDataFrame([(v,) for v in signed], "simhash long")).collect()
    assert all((signed[a] ^ signed[b]).bit_count() <= 2 for a, b in links)
    parent = {v: v for v in signed}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        parent[root(a)] = root(b)
    for a in signed:
        for b in signed:
            if (signed[a] ^ signed[b]).bit_count() <= 2:
                assert root(a) == root(b)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert group_near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (7, "a b c d")], schema)
    assert {r.component_id for r in group_near_duplicates(rows).collect()} == {4}
    assert sorted(str(r.doc_id) for r in keep_one_of_each(rows).collect()) == ["4", "4", "None"]
