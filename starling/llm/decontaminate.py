"""Benchmark passages in documents, found by Wu-Manber search over words.

All windows of the benchmark's words are searched for at once. A table of word blocks says how far
the search may jump: a block that no window holds lets it skip almost a whole window. Where a
window may end, its last and first block select the candidates, which are then compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import utf8
from starling.session import checkpointed

WINDOW_WORDS = 10
BLOCK_WORDS = 3
# Benchmark text searched for in one pass over the documents; a larger benchmark takes more passes.
PASS_BYTES = 2 << 20

# ASCII letters (as lower case), digits and all bytes beyond ASCII form words; the rest separates them.
_TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


@dataclass
class _Windows:
    """Search tables for windows of one length."""
    length: int
    shift: dict = field(default_factory=dict)
    ending: dict = field(default_factory=lambda: defaultdict(lambda: defaultdict(dict)))

    def __post_init__(self) -> None:
        self.block = min(BLOCK_WORDS, self.length)
        self.jump = self.length - self.block + 1

    def add(self, window: tuple, item: int) -> None:
        for end in range(self.block, self.length + 1):
            part = window[end - self.block:end]
            self.shift[part] = min(self.shift.get(part, self.jump), self.length - end)
        self.ending[window[-self.block:]][window[:self.block]].setdefault(window, set()).add(item)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """(start, items) of each window found, by start."""
        end, block, shift, jump = self.length, self.block, self.shift, self.jump
        while end <= len(words):
            last = tuple(words[end - block:end])
            skip = shift.get(last, jump)
            if skip == 0:
                start = end - self.length
                if windows := self.ending[last].get(tuple(words[start:start + block])):
                    if items := windows.get(tuple(words[start:end])):
                        yield start, items
                skip = 1
            end += skip


class PassageIndex:
    """Finds the windows of benchmark items in texts."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window_words: int = WINDOW_WORDS) -> None:
        self.names: list[str | None] = []
        tables: dict[int, _Windows] = {}
        for name, text in items:
            words = words_of(text)
            length = min(window_words, len(words))
            if not length:
                continue
            self.names.append(name)
            table = tables.setdefault(length, _Windows(length))
            for start in range(len(words) - length + 1):
                table.add(tuple(words[start:start + length]), len(self.names) - 1)
        for table in tables.values():
            table.ending = {last: dict(firsts) for last, firsts in table.ending.items()}
        self.tables = list(tables.values())

    def find(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The text's number of words, the stretches of words that are hit, and the names of the items found."""
        words = words_of(text)
        hits, items = [], set()
        for table in self.tables:
            for start, found in table.occurrences(words):
                hits.append((start, start + table.length))
                items |= found
        return len(words), merged(hits), {self.names[i] for i in items} - {None}


def merged(stretches: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of stretches as disjoint ones, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_FOUND = "n_words long, starts array<int>, ends array<int>, items array<string>"


def _search(index) -> Column:
    """Function of (text, what earlier passes found) to what has been found so far; ``index`` is a broadcast."""
    @F.pandas_udf(_FOUND)
    def search(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, starts, ends, items in zip(texts, earlier["starts"], earlier["ends"], earlier["items"]):
            n_words, hits, names = index.value.find(text)
            if starts is not None and len(starts):
                hits, names = merged([*hits, *zip(starts.tolist(), ends.tolist())]), names | set(items)
            rows.append((n_words, [s for s, _ in hits], [e for _, e in hits], sorted(names)))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])
    return search


def find_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``documents`` with ``passages``: words, hit stretches (``starts``, ``ends``, in words) and names of items found.

    A document word is hit if it lies in an occurrence of ``window_words`` consecutive words of an item, or of
    a whole shorter item. Letter case (A-Z) and all ASCII but letters and digits are ignored. The benchmark is dealt
    into parts of about ``pass_bytes``, each broadcast by itself for a pass of its own, so its size is not
    limited by memory. NULL and empty texts have no words; items without words are never found; items
    without an id mark words but are not named. A ``passages`` column in the input is replaced.
    """
    texts = benchmark.select(F.col("item_id").cast("string").alias("name"), utf8("text").alias("text")).distinct()
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // pass_bytes + 1
    nothing = F.lit(None).cast(f"struct<{_FOUND.replace(' ', ':').replace(',:', ',')}>")
    found = documents.withColumn("passages", nothing)
    for part in range(parts):
        rows = texts.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).toLocalIterator()
        index = documents.sparkSession.sparkContext.broadcast(PassageIndex(((r.name, bytes(r.text)) for r in rows), window_words))
        if part:
            found = checkpointed(found)
        found = found.withColumn("passages", _search(index)(utf8("text"), "passages"))
    return found


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage."""
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    texts = documents.select(row, "text")
    return find_passages(texts, benchmark).where(F.size("passages.starts") == 0).select("row.*")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that benchmark passages cover, and the items they come from."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(documents, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    lengths = F.zip_with("passages.starts", "passages.ends", lambda start, end: (end - start).cast("long"))
    n_hit = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select("doc_id", "passages.n_words", n_hit.alias("n_hit"), F.size("passages.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
