"""Personal data in texts: exact patterns, and a semi-Markov conditional random field for what they miss.

The field scores whole candidate spans: how many digits they have, whether a checksum holds, how groups are separated, which
word stands before. Dynamic programming over spans of bounded length then picks boundaries and kinds jointly. It
looks at stretches of words with digits or ``@``; all other words are outside any span, and a stretch ends there.
"""

from __future__ import annotations

import bisect
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OUTSIDE = len(KINDS)
LONGEST = 5  # words in a span

Span = tuple[int, int, str]  # start and end in code points, kind

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
# A match never starts inside a run of digits, and saying so spares a scan from each digit of a long run.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:[ \t][^\s0-9@]{0,3}[0-9@]\S*+)*+")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    last = 0
    for at in _DOMAIN.finditer(text):
        # the longest run of name characters before the sign, but not into the match before
        start = at.start()
        while start > last:
            step = max(last, start - 64)
            start = step + _LOCAL.search(text[step:start]).start()
            if start > step:
                break
        if start < at.start():
            yield start, at.end(), "email"
            last = at.end()


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by start and then kind: leftmost matches of a kind that do not overlap."""
    found = list(_emails(text)) if "@" in text else []
    found += [(m.start(), m.end(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    found += [(m.start(), m.end(), "card") for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


_CUES = (r"e-?mail|mail|contact", r"ip|host|server|address", r"card|visa|pay", r"tel|phone|call|fax|mobile|whatsapp")
_TESTS = tuple(re.compile(p) for p in (
    r"\+", r"\(?\+?[0-9]", r".*[A-Za-z]", r"[^@]+@[^@]+\.[A-Za-z]+\Z", r".*@", r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}\Z", r"[0-9]{4}(?:[ .-]?[0-9]{4}){3}\Z",
    r"[0-9]+\Z", r"\(?[0-9]{2,4}\)?[ -][0-9]{3}[ -][0-9]{4}\Z", r".*[/:,=\"#]", r"[0-9]{4}-[0-9]{2}-[0-9]{2}\b", r".*[(]", r".*[^0-9][0-9]{1,2}[^0-9]",
    r"(?:[+(]*+[0-9]++\)?+[ .-]?+)++\Z"))
_SIZES = (0, 1, 7, 10, 11, 14, 16, 17, 20)  # least digits of each size class
FEATURES = 1 + len(_TESTS) + len(_SIZES) + 2 + LONGEST + len(_CUES)


def span_features(span: str, words: int, before: str) -> np.ndarray:
    """What the field knows of a candidate span of ``words`` words after the word ``before``."""
    digits = _digits(span)
    octets = span.split(".")
    size = [len(digits) >= least for least in _SIZES]
    exact = [a and not b for a, b in zip(size, [*size[1:], False])]
    return np.array([1, *(bool(t.match(span)) for t in _TESTS), *exact, 14 <= len(digits) <= 19 and passes_luhn(digits),
                     len(octets) == 4 and all(o.isdecimal() and len(o) < 4 and int(o) <= 255 for o in octets),
                     *(words == n + 1 for n in range(LONGEST)), *(bool(re.fullmatch(c, before, re.I)) for c in _CUES)], float)


def _words(stretch: str) -> list[tuple[int, int]]:
    """Where the stretch's words begin and end, without punctuation around them."""
    found = []
    for word in re.finditer(r"\S+", stretch):
        core = re.search(r"[+(]*\w(?:.*[\w)])?", word[0])
        if core:
            found.append((word.start() + core.start(), word.start() + core.end()))
    return found


class SpanField:
    """A semi-Markov conditional random field over spans of up to ``LONGEST`` words."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, OUTSIDE + 1))
        self.follow = np.zeros((OUTSIDE + 1, OUTSIDE + 1))

    def features(self, stretch: str, words: list[tuple[int, int]], before: str) -> np.ndarray:
        """(word, length - 1, feature) of all spans that begin at a word."""
        out = np.zeros((len(words), LONGEST, FEATURES))
        for i, (start, _) in enumerate(words):
            last = before if i == 0 else ""
            for n in range(min(LONGEST, len(words) - i)):
                out[i, n] = span_features(stretch[start:words[i + n][1]], n + 1, last)
        return out

    def scores(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights
        scores[:, 1:, OUTSIDE] = -np.inf  # what is outside stands word by word
        return scores

    def best(self, stretch: str, before: str) -> list[Span]:
        """The likeliest division of a stretch, without the words outside."""
        words = _words(stretch)
        scores = self.scores(self.features(stretch, words, before))
        reach, back = np.full((len(words) + 1, OUTSIDE + 1), -np.inf), {}
        reach[0, OUTSIDE] = 0
        for end in range(1, len(words) + 1):
            for n in range(1, min(LONGEST, end) + 1):
                paths = reach[end - n][:, None] + self.follow + scores[end - n, n - 1]
                for kind in np.flatnonzero(paths.max(0) > reach[end]):
                    reach[end, kind], back[end, kind] = paths[:, kind].max(), (n, int(paths[:, kind].argmax()))
        found, end, kind = [], len(words), int(reach[-1].argmax())
        while end:
            n, earlier = back[end, kind]
            if kind != OUTSIDE:
                found.append((words[end - n][0], words[end - 1][1], KINDS[kind]))
            end, kind = end - n, earlier
        return found[::-1]

    def learn(self, features: np.ndarray, truth: list[tuple[int, int, int]], rate: float) -> None:
        """One gradient step on the likelihood of ``truth``, the (word, words, kind) segments in order."""
        size, scores = len(features), self.scores(features)
        ahead, behind = np.full((size + 1, OUTSIDE + 1), -np.inf), np.full((size + 1, OUTSIDE + 1), -np.inf)
        ahead[0, OUTSIDE], behind[size] = 0, 0
        add = lambda x, axis: np.logaddexp.reduce(x, axis)
        for end in range(1, size + 1):
            ahead[end] = add([add(ahead[end - n][:, None] + self.follow, 0) + scores[end - n, n - 1] for n in range(1, min(LONGEST, end) + 1)], 0)
        for at in range(size - 1, -1, -1):
            behind[at] = add([add(self.follow + scores[at, n - 1] + behind[at + n], 1) for n in range(1, min(LONGEST, size - at) + 1)], 0)
        total = add(ahead[size], 0)
        change, follow = np.zeros_like(self.weights), np.zeros_like(self.follow)
        for at in range(size):
            for n in range(1, min(LONGEST, size - at) + 1):
                chance = np.exp(ahead[at][:, None] + self.follow + scores[at, n - 1] + behind[at + n] - total)
                follow -= chance
                change -= np.outer(features[at, n - 1], chance.sum(0))
        last = OUTSIDE
        for at, n, kind in truth:
            change[:, kind] += features[at, n - 1]
            follow[last, kind] += 1
            last = kind
        self.weights += rate * (change - 1e-3 * self.weights)
        self.follow += rate * (follow - 1e-3 * self.follow)


def _made_up(draw: random.Random) -> tuple[str, str]:
    """A made-up piece of text and its kind, empty for numbers that are nobody's data."""
    number = lambda n: "".join(draw.choices("0123456789", k=n))
    name = lambda: "".join(draw.choices("abcdefghijklmnoprstu", k=draw.randint(2, 9)))
    card = number(15)
    card += next(d for d in "0123456789" if passes_luhn(card + d))
    fours = [card[i:i + 4] for i in range(0, 16, 4)]
    octets = [str(draw.randint(0, 255)) for _ in range(4)]
    wrong = card[:-1] + str((int(card[-1]) + draw.randint(1, 9)) % 10)
    area, near, line = f"{draw.randint(10, 999):03}", number(3), number(4)
    return draw.choice([
        (f"{name()}.{number(2)}@{name()}{number(1)}.example.com", "email"), (f"{name()}@{name()}.org", "email"), (f"{name()}_{name()}@{name()}.co.uk", "email"),
        (".".join(octets), "ip"), (".".join(octets), "ip"), (card, "card"), (" ".join(fours), "card"), ("-".join(fours), "card"), (".".join(fours), "card"),
        (f"+1 ({area}) {near}-{line}", "phone"), (f"({area}) {near}-{line}", "phone"), (f"{area}-{near}-{line}", "phone"), (f"{area} {near} {line}", "phone"),
        (f"+{number(2)} {number(3)} {number(7)}", "phone"), (f"+{number(12)}", "phone"),
        (wrong, ""), (wrong, ""), (wrong, ""), (f"{wrong[:4]} {wrong[4:8]} {wrong[8:12]} {wrong[12:]}", ""), (number(draw.randint(1, 9)), ""), (number(draw.randint(10, 13)), ""),
        (f"{draw.randint(1, 12)}.{draw.randint(0, 9)}", ""), (f"{number(4)}-{number(2)}-{number(2)}", ""), (f"{number(2)}:{number(2)}:{number(2)}", ""),
        (f"{number(3)},{number(3)}.{number(2)}", ""), (f"{draw.randint(256, 999)}.{'.'.join(octets[1:])}", ""), (".".join([*octets, number(1)]), ""),
        ("".join(draw.choices("0123456789abcdef", k=40)), ""), (f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}", ""), (f"{name()}{number(2)}", ""), (f"@{name()}", ""),
        (f"{number(3)}-{number(3)}", ""), (f"{number(4)} {number(4)}", ""), (f"{number(2)}/{number(2)}/{number(4)}", "")])


def trained_field(examples: int = 1500, seed: int = 3) -> SpanField:
    """A field that has learned from made-up stretches of one to three pieces."""
    draw, field = random.Random(seed), SpanField()
    cues = {"email": "mail", "ip": "host", "card": "card", "phone": "call"}
    for turn in range(examples):
        pieces = [_made_up(draw) for _ in range(draw.choice((1, 1, 1, 2, 3)))]
        before = cues[pieces[0][1]] if pieces[0][1] and draw.random() < 0.15 else ""
        truth, at = [], 0
        for text, kind in pieces:
            size = len(_words(text))
            truth += [(at, size, KINDS.index(kind))] if kind else [(at + i, 1, OUTSIDE) for i in range(size)]
            at += size
        stretch = " ".join(text for text, _ in pieces)
        field.learn(field.features(stretch, _words(stretch), before), truth, 0.5 / (1 + turn / 300))
    return field


class Covered:
    """The places that spans cover, joined where they overlap, so that looking one up takes few steps however many there are."""

    def __init__(self, spans: list[Span]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end, _ in spans:  # by start
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        """Whether some place from ``start`` to before ``end`` is covered."""
        before = bisect.bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def find_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The exact patterns' spans, and all spans: those, and the field's that overlap none of them."""
    if not _HINT.search(text):
        return [], []
    base = pattern_spans(text)
    taken, added = Covered(base), []
    for stretch in _STRETCH.finditer(text):
        if all(taken.meets(hint.start(), hint.end()) for hint in _HINT.finditer(text, stretch.start(), stretch.end())):
            continue
        before = text[max(0, stretch.start() - 20):stretch.start()].rstrip(" :").rpartition(" ")[2]
        for start, end, kind in field.best(stretch[0], before):
            start, end = start + stretch.start(), end + stretch.start()
            if not taken.meets(start, end):
                added.append((start, end, kind))
    return base, sorted([*base, *added], key=lambda s: (s[0], KINDS.index(s[2])))


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; spans that overlap become one, named by the first."""
    out, last = [], 0
    for start, end, kind in spans:
        if start >= last:
            out += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def personal_data(text: Column, field: SpanField) -> Column:
    """Struct of ``base`` and ``spans`` (``kind:start:end``, comma-joined), counts of the base by kind, and the ``masked`` text."""
    @F.pandas_udf("base string, spans string, masked string, " + ", ".join(f"n_{k} long" for k in KINDS))
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            base, spans = find_spans(value, field)
            listed = [",".join(f"{kind}:{start}:{end}" for start, end, kind in each) for each in (base, spans)]
            rows.append((*listed, masked(value, spans), *(sum(s[2] == k for s in base) for k in KINDS)))
        return pd.DataFrame(rows, columns=["base", "spans", "masked", *(f"n_{k}" for k in KINDS)])
    return found(F.coalesce(text, F.lit("")))


def without_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` masked and ``n_chars`` counted anew; a NULL text stays NULL."""
    found = documents.withColumn("text", F.when(F.col("text").isNotNull(), personal_data(F.col("text"), trained_field())["masked"]))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every row of ``documents``: exact matches by kind and a digest of them, and all spans.

    NULL and empty texts have none. Repeated rows stay. ``n_*`` and ``base_sha256`` tell of the exact patterns only.
    """
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = documents.select("doc_id", personal_data(F.col("text"), trained_field()).alias("found"))
    return found.select("doc_id", *(f"found.n_{k}" for k in KINDS), F.sha2("found.base", 256).alias("base_sha256"), "found.spans")
