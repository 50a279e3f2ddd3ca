import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from starling.llm import hidden_markov as hm


def small_chain(states, kinds, seed=1):
    draw = np.random.default_rng(seed)
    start, moves, emits = draw.random(states), draw.random((states, states)), draw.random((kinds, states))
    return hm.Chain(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def paths(chain, text):
    """(states, chance) of every way through the states."""
    for path in itertools.product(range(len(chain.start)), repeat=len(text)):
        chance = chain.start[path[0]] * chain.kinds[text[0], path[0]]
        for (a, b), kind in zip(itertools.pairwise(path), text[1:]):
            chance *= chain.moves[a, b] * chain.kinds[kind, b]
        yield path, chance


def test_likelihood_sums_all_paths(monkeypatch):
    monkeypatch.setattr(hm, "LONG", 64)
    chain, draw = small_chain(2, 5), random.Random(2)
    texts = [np.array(draw.choices(range(5), k=n), np.uint16) for n in (1, 2, 7, 12)]
    expected = [math.log(sum(chance for _, chance in paths(chain, text))) for text in texts]
    assert np.allclose(hm.log_likelihoods(chain, texts), expected)
    long = np.array(draw.choices(range(5), k=5000), np.uint16)  # its parts are followed side by side
    assert np.allclose(hm.log_likelihoods(chain, [long, texts[0]])[0], hm._forward(chain, [long], chain.start[None])[1][0, 0])


def test_expected_counts_weigh_all_paths():
    chain, draw = small_chain(3, 4), random.Random(3)
    texts = [np.array(draw.choices(range(4), k=n), np.uint16) for n in (5, 1, 6, 3)]
    start, moves, kinds = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for text in texts:
        total = sum(chance for _, chance in paths(chain, text))
        for path, chance in paths(chain, text):
            start[path[0]] += chance / total
            for pair in itertools.pairwise(path):
                moves[pair] += chance / total
            for kind, state in zip(text, path):
                kinds[kind, state] += chance / total
    found = hm.expect(chain, texts, np.ones(4, bool))
    for value, true in ((found.start, start), (found.moves, moves), (found.kinds, kinds)):
        assert np.allclose(value, true, atol=1e-4)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in two languages that share no words but the ending kinds."""
    draw, out = random.Random(5), []
    for i in range(400):
        words = [f"{'ab'[i % 2]}{int(draw.paretovariate(0.7))}" for _ in range(draw.randint(1, 80))]
        out.append((i, draw.choice([" ", "\n", " \t"]).join(words).upper() if i % 3 else " ".join(words), "s"))
    return out + [(1000, None, "s"), (1001, "", "s"), (1002, " \n ", "s"), (None, "unseen a1", "s"), *out[:5]]


def test_scores_of_documents(spark, documents, rows, scratch_dir):
    documents(rows).selectExpr("*", "1 AS row", "2 AS `a.b`", "3 AS trains").repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    found = hm.document_likelihoods(spark, scratch_dir, frequent=60, common=90).collect()
    tokens = {}
    for name, text, _ in rows:
        tokens[name] = [*re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]
    held = {name: zlib.crc32(("" if name is None else str(name)).encode()) % 10 == 0 for name in tokens}
    counts = Counter(w for name, _, _ in rows if not held[name] for w in tokens[name])
    total = sum(counts.values())
    assert len(found) == len(rows)
    for r in found:
        words = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[r["doc_id"]], len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
    unseen = [r for r in found if r["held_out"] and r["n_tokens"] > 5]
    # the states tell both languages apart, which halves the words that may come next
    assert sum(r["score"] - r["base_score"] for r in unseen) / sum(r["n_tokens"] for r in unseen) > 0.2


def test_chances_of_all_words_add_up_to_one(spark, documents, rows):
    lexicon, others = hm.Lexicon.of(hm.word_counts(documents(rows).selectExpr("encode(coalesce(text, ''), 'UTF-8') AS text")), 60, 60)
    others = others.selectExpr("count", f"{hm._KIND} AS kind")
    for kind, total, n in ((r["kind"], *lexicon.endings[:, r["kind"]]) for r in others.select("kind").distinct().collect()):
        own = [r["count"] for r in others.where(f"kind = {kind}").collect()]
        assert math.isclose(sum((c + 0.1) / (total + 0.1 * (n + 1)) for c in [*own, 0]), 1)
    words = [b"", b"a", b"ab", b"abc", b"abcd", "日本".encode()]
    found = spark.createDataFrame([(bytearray(w),) for w in words], "word binary").selectExpr(hm._KIND).collect()
    assert [r[0] for r in found] == [hm.ending_kind(w) for w in words]


def test_nothing_to_learn_from(spark, documents):
    docs = documents(["some words", None])
    scores = hm.score_texts(docs, docs.doc_id < 0).collect()
    assert len(scores) == 2 and all(r["n_known"] == 0 and r["train_tokens"] == 0 and math.isfinite(r["score"]) for r in scores)
    assert hm.score_texts(docs.limit(0), docs.doc_id > 0).count() == 0
