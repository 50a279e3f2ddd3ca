import random

import numpy as np
import xxhash

from starling.llm import simhash


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "The quick brown fox the quick brown cat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == expected
    assert simhash.fingerprint(b"One Two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(b" \n ") == 0


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    monkeypatch.setattr(simhash, "FREQUENT", 150)  # so that the rows below have frequent fingerprints and rare ones
    draw = random.Random(4)
    prints = [draw.getrandbits(64) for _ in range(40)]
    for _ in range(400):  # chains of prints a few bits apart, in one dense heap and many small ones
        prints.append(draw.choice(prints[:3] + prints) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))))
    values = np.array(prints, np.uint64)
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, value in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ value) <= 2):
            a, b = sorted((find(i), find(int(j))))
            root[b] = a
    assert max(np.unique(values, return_counts=True)[1]) > len(values) / 150
    rows = spark.createDataFrame([(int(p), i) for i, p in enumerate(values.view(np.int64))], "print BIGINT, member INT")
    found = {r["member"]: r["first"] for r in simhash.near_duplicate_groups(rows).collect()}
    assert found == {i: find(i) for i in range(len(prints))}


def test_fingerprint_zero_joins_no_other_groups(spark):
    draw = random.Random(6)
    firsts = [draw.getrandbits(63) for _ in range(60)]
    rows = [(0, 0)] + [(p ^ b, 2 * i + b + 1) for i, p in enumerate(firsts) for b in (0, 1)]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "print BIGINT, member INT")).collect()
    assert {r["member"]: r["first"] for r in found} == {0: 0} | {m: m - (m + 1) % 2 for _, m in rows[1:]}


def test_one_row_of_each_group_stays(spark, documents):
    text = "one two three four five six seven eight"
    docs = documents([(7, text, "a"), (3, text.upper(), "b"), (3, text.upper(), "b"), (None, text, "c"), (9, "something else entirely here", "a"),
                      (10, None, "a"), (11, "", "a"), (None, "a third text without an id", None)])
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.select("doc_id").collect()) == [(False, 3), (False, 9), (False, 10), (True, None)]
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(7, 3), (3, 3), (None, 3), (9, 9), (10, 10), (11, 10), (None, None)}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
