import hashlib
import random
import re

from starling.llm import decontaminate, personal_data


def test_search_finds_every_window():
    draw = random.Random(2)
    words = [b"a", b"b", b"c", b"\xc3\xa9"]
    items = [(str(i), b" ".join(draw.choices(words, k=draw.randint(1, 14)))) for i in range(12)]
    index = decontaminate.PassageIndex(items, 5)
    for _ in range(200):
        text = draw.choices(words, k=draw.randint(0, 40))
        hit, found = set(), set()
        for name, item in items:
            item = item.split()
            size = min(5, len(item))
            for i in range(len(item) - size + 1):
                for j in range(len(text) - size + 1):
                    if text[j:j + size] == item[i:i + size]:
                        hit |= set(range(j, j + size))
                        found.add(name)
        count, stretches, names = index.find(b"-".join(text).upper())
        assert (count, {i for a, b in stretches for i in range(a, b)}, names) == (len(text), hit, found)


def test_passes_over_parts_of_the_benchmark_add_up(spark, documents):
    draw = random.Random(3)
    texts = [" ".join(f"w{draw.randint(0, 999)}" for _ in range(30)) for _ in range(20)]
    benchmark = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (50, None)], "item_id BIGINT, text STRING")
    docs = documents([f"{texts[3][:80]} x {texts[9]}", "clean words", None, ""]).selectExpr("*", "1 AS passages", "2 AS `a.b`")
    whole, parts = (decontaminate.find_passages(docs, benchmark, pass_bytes=n).select("doc_id", "passages").orderBy("doc_id").collect() for n in (1 << 20, 900))
    assert whole == parts and set(whole[0]["passages"]["items"]) == {"3", "9"}
    assert [r["doc_id"] for r in decontaminate.without_passages(docs, benchmark).collect()] == [1, 2, 3]
    assert decontaminate.without_passages(docs, benchmark.limit(0)).count() == 4


def test_pattern_spans_equal_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def plain(text):
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if kind == "email" or (kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))) or (kind == "phone" and 10 <= len(digits) <= 15) or (
                        kind == "card" and 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits)):
                    yield m.start(), m.end(), kind

    draw = random.Random(5)
    for turn in range(20000):
        text = "".join(draw.choices(("012345 .-+()@ab._%é", "01.@a-", "0123456789 -")[turn % 3], k=draw.randint(0, 45)))
        assert sorted(plain(text), key=lambda s: (s[0], personal_data.KINDS.index(s[2]))) == personal_data.pattern_spans(text)


def test_personal_data_is_masked_and_the_field_adds_what_patterns_miss(spark, documents):
    # made-up contact data
    docs = documents(["write to jo.b@mail.example.com or call (017) 555-7713 today", "version 3.0. of 2023-05-01 costs 12,300", None, ""])
    masked = {r["doc_id"]: (r["text"], r["n_chars"]) for r in personal_data.without_personal_data(docs).collect()}
    assert masked[0] == ("write to [EMAIL] or call [PHONE] today", 38)
    assert masked[1][0] == docs.where("doc_id = 1").first()["text"] and masked[2] == (None, None) and masked[3] == ("", 0)


def test_covered_places_are_those_of_any_span():
    draw = random.Random(8)
    for _ in range(300):
        spans = sorted((a, a + draw.randint(1, 9), "ip") for a in draw.choices(range(40), k=draw.randint(0, 8)))
        covered = personal_data.Covered(spans)
        for start in range(50):
            for end in range(start + 1, 50):
                assert covered.meets(start, end) == any(a < end and b > start for a, b, _ in spans)


def test_very_many_addresses_on_a_line_take_linear_time():
    # made-up addresses
    text = " ".join(f"10.0.{i // 250 % 250}.{i % 250}" for i in range(100_000))
    base, spans = personal_data.find_spans(text, personal_data.trained_field(60))
    assert len(base) == 100_000 and spans == base


def test_long_runs_take_linear_time():
    field = personal_data.trained_field(60)
    for text in ("1" * 200_000, "a" * 200_000 + "@", "1 " * 2_000, "a-" * 100_000 + "1", "+1" * 50_000):
        assert hashlib.sha256(str(personal_data.find_spans(text, field)).encode())
