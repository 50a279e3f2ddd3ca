import random
import zlib

import numpy as np

from starling.llm import rule_ensemble, toxicity, url_filter, weak_supervision
from starling.llm.statistics import COUNTS, describe


def made_up_texts(count, seed):
    """Invented documents; a third hold one of a few rude stems with an ending, and are labelled 1."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abdeilnorst", k=draw.randint(2, 8))) for _ in range(400)]
    for i in range(count):
        text, label = draw.choices(words, k=draw.randint(5, 200)), int(i % 3 == 0)
        for _ in range(3 * label):
            text.insert(draw.randint(0, len(text)), draw.choice(("zugwump", "quixfool")) + draw.choice(("", "er", "ish", "en")))
        yield " ".join(text), label


def test_network_finds_held_out_toxic_texts():
    train, test = list(made_up_texts(300, 1)), list(made_up_texts(150, 2))
    net = toxicity.train([t.encode() for t, _ in train], np.array([y for _, y in train]))
    scores = net.scores([t.encode() for t, _ in test])
    assert np.mean((scores >= toxicity.TOXIC_FROM) == np.array([y for _, y in test])) > 0.95
    assert len(net.scores([b"", b"word " * 100_000])) == 2 and len(net.scores([])) == 0


def test_long_texts_alone_teach_the_network(spark, documents):
    made = [(f"{text} " * (1 + 9000 // len(text)), label) for text, label in made_up_texts(240, 4)]
    assert all(len(text) > toxicity.SAMPLE_BYTES for text, _ in made)
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(made)], "doc_id BIGINT, toxic INT")
    net = toxicity.toxicity_model(documents([t for t, _ in made]), labels)
    test = list(made_up_texts(60, 5))
    assert np.mean((net.scores([t.encode() for t, _ in test]) >= toxicity.TOXIC_FROM) == np.array([y for _, y in test])) > 0.9


def test_every_learned_input_is_found(monkeypatch):
    monkeypatch.setattr(toxicity, "BUCKET_BITS", 6)  # many inputs to a bucket
    known = np.unique(np.random.default_rng(2).integers(0, 1 << 62, 300, np.uint64))
    known[0] = 0
    net = toxicity.Network.fresh(known, 0.5)
    codes = np.concatenate([known, known + np.uint64(1)])[::-1].reshape(2, -1)
    assert net.places(codes).ravel()[::-1].tolist() == [*range(len(known)), *[0] * len(known)]


def test_known_stems_count_anywhere_in_a_word():
    train = list(made_up_texts(300, 1))
    net = toxicity.train([t.encode() for t, _ in train], np.array([y for _, y in train]))
    clean = next(t for t, y in made_up_texts(20, 3) if not y and len(t) > 100)
    # made-up compounds and a made-up clause without spaces, none of which was learned from
    run = clean.replace(" ", "")
    found = net.scores([f"{clean} {hidden}".encode() for hidden in ("brelnostzugwumper brelnostquixfool", f"{run}zugwumper{run}quixfoolish{run}", run)])
    assert (found[:2] >= toxicity.TOXIC_FROM).all() and found[2] < toxicity.TOXIC_FROM


def test_every_byte_of_a_word_is_read():
    codes = [toxicity.word_inputs(("x" * 40 + end).encode()) for end in ("a", "b")]
    assert codes[0][0, 0] != codes[1][0, 0]
    word = "".join(chr(0x4E00 + i) for i in range(50)).encode()
    pieces = {int.from_bytes(word[i:i + 4], "little") | 1 << 33 for i in range(len(word) - 3)}
    assert pieces == set(toxicity.word_inputs(word)[2:].ravel().tolist()) - {0}


def test_a_passage_of_half_a_window_stands_in_one_whole():
    half = toxicity.WINDOW // 2
    for words in (45, 200):
        starts = toxicity.window_starts(words)
        assert all(((starts <= at) & (at + half <= starts + toxicity.WINDOW)).any() for at in range(words - half + 1))


def test_gradients_agree_with_differences():
    net = toxicity.Network.fresh(np.arange(5, dtype=np.uint64), 0.3)
    draw = np.random.default_rng(1)
    words, real = draw.standard_normal((toxicity.WINDOW, toxicity.WIDTH, 3)), np.ones((toxicity.WINDOW, 3), bool)
    for name in ("enter", "repeat", "shift", "notice", "judge", "base"):
        setattr(net, name, getattr(net, name).astype(float))
    keep = []
    net.forward(words, real, keep)
    grads, _ = net.gradients(np.ones(3), words, keep)
    for name, at in (("enter", (0, 3, 2)), ("repeat", (1, 20, 4)), ("shift", (1, 9, 0)), ("notice", (5,)), ("judge", (2,))):
        value = getattr(net, name)
        value[at] += 1e-2
        high = net.forward(words, real).sum()
        value[at] -= 2e-2
        low = net.forward(words, real).sum()
        value[at] += 1e-2
        assert abs((high - low) / 2e-2 - grads[name][at]) < 1e-2 * max(1, abs(grads[name][at]))


def test_statistics_of_a_text():
    text = "a b c\n\na b c\n a b c\n*é* #"
    assert dict(zip(COUNTS, describe(text.encode()))) == {"n_words": 11, "word_chars": 13, "n_symbols": 3, "n_dup_lines": 1, "n_repeat_words": 9}
    assert set(describe(b" \n")) == {0}


def test_posteriors_tell_each_kind_of_failure_apart():
    found = weak_supervision.estimate_posteriors({"222": 900, "022": 40, "200": 50, "212": 10})
    assert found["222"] > 0.9 and found["212"] > 0.9 and found["022"] < 0.5 and found["200"] < 0.5
    assert weak_supervision.estimate_posteriors({}) == {}


def test_rules_keep_prose_and_drop_junk(spark, documents):
    draw = random.Random(8)
    prose = [" ".join("".join(draw.choices("abdeilnorst", k=draw.randint(2, 9))) for _ in range(120)) for _ in range(60)]
    junk = [" ".join(f"{w}%%%" for w in prose[i].split()) for i in range(5)] + ["buy now " * 60, None, "", "short text"]
    kept = {r["doc_id"]: r["kept"] for r in weak_supervision.judge_quality(documents(prose + junk)).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[i] for i in range(60, 69))
    assert weak_supervision.judge_quality(documents(prose).limit(0)).count() == 0


def test_long_texts_of_few_words_are_dropped(spark, documents):
    draw = random.Random(9)
    few = ["".join(draw.choices("abdeilnorst", k=6)) for _ in range(100)]
    prose = [" ".join("".join(draw.choices("abdeilnorst", k=draw.randint(2, 9))) for _ in range(n)) for n in [120] * 60 + [9000]]
    texts = prose + [" ".join(draw.choices(few, k=n)) for n in (1999, 2000, 2001, 9000)]
    kept = [r["kept"] for r in weak_supervision.judge_quality(documents(texts)).orderBy("doc_id").collect()]
    assert kept == [True] * 61 + [False] * 4


def test_ensemble_column_equals_its_rules(spark, documents):
    draw = np.random.default_rng(3)
    values = draw.random((400, len(rule_ensemble.FEATURES)))
    labels = ((values[:, 1] < 0.7) & (values[:, 4] > 0.2)).astype(int)
    model = rule_ensemble.RuleEnsemble.fit(values[:300], labels[:300])
    frame = spark.createDataFrame([(dict(zip(rule_ensemble.FEATURES, map(float, v))),) for v in values[300:]],
                                  f"s struct<{', '.join(f'{f}: double' for f in rule_ensemble.FEATURES)}>")
    scores = np.array([r[0] for r in frame.select(model.column("s")).collect()])
    odds = model.base + sum(w * rule_ensemble._holds(r, values[300:]) for r, w in model.weights.items())
    assert np.allclose(scores, 1 / (1 + np.exp(-odds))) and np.mean((scores > 0.5) == labels[300:]) > 0.9
    assert rule_ensemble.RuleEnsemble.fit(values[:5], np.ones(5)).weights == {}


def test_held_out_rows_are_never_learned_from(spark, documents):
    from starling.llm.common import labelled_sample
    docs = documents([(i, f"text {i}", "a") for i in range(200)] + [(1, "again", "a"), (None, "none", "a")])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, 1), (5, None)], "doc_id BIGINT, toxic INT")
    rows = labelled_sample(docs, labels, "toxic", 3, 1, 20).collect()
    assert rows and all(zlib.crc32(str(r["doc_id"]).encode()) % 3 != 1 for r in rows)
    assert sum(r["label"] == 1 for r in rows) <= 21


def test_url_rules_and_model(spark):
    urls = ["https://Blog.Example.com/en/5?x=1", "http://www.example.com/en/", "http://a.com", "https://x.test.net/fr/a#b", "no host", None,
            "https://royal-casino.test.org/slots", "https://www.gardening.test.org/en/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id INT, url STRING")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert found[0] == ("blog.example.com", "/en/5", "example.com/en/", "block")
    assert found[1] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert found[2][:3] == ("a.com", "", None) and found[3] == ("x.test.net", "/fr/a", "net/fr/", "block")
    assert found[4][:3] == found[5][:3] == ("", "", None)
    assert found[6][2:] == (None, "block") and found[7][2:] == (None, "allow")
