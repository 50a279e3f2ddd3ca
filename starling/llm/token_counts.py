"""Token counts of the sections of documents.

A document is encoded once, as a whole, so tokens are those that a model would see. Each token's place in the
text is then matched with the sections. A token that crosses a boundary goes to the section that
holds most of its bytes, the earlier one if they hold the same.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary splits text before it joins bytes to tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space as the pattern means it. Looking ahead from within a very long run of it fails, so such runs are found beforehand.
LONG_SPACE = 1 << 16
_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


class Encoder:
    """A byte-level tokenizer that gives the byte length of each token of a text."""

    def __init__(self, ranks: bytes) -> None:
        pairs = [line.split() for line in ranks.splitlines() if line]
        known = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("sections", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=known, special_tokens={})
        self.long_space = re.compile(f"{_SPACE}{{{LONG_SPACE},}}")
        self.lengths = np.zeros(max(known.values()) + 1, np.int64)
        for token, rank in known.items():
            self.lengths[rank] = len(token)

    def token_lengths(self, text: str) -> np.ndarray:
        tokens, at = [], 0
        for run in self.long_space.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last one may belong to the word that follows
            tokens += self.encoding.encode_ordinary(text[at:run.start()]) + self.unsplit.encode_ordinary(text[run.start():end])
            at = end
        return self.lengths[tokens + self.encoding.encode_ordinary(text[at:])]


def attribute(token_lengths: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens of each section, from token lengths and the places where sections end, the last at the text's end.

    Sections may be empty; those get no token. The counts add up to the number of tokens.
    """
    ends = np.cumsum(token_lengths)
    starts = ends - token_lengths
    first, last = np.searchsorted(section_ends, starts, "right"), np.searchsorted(section_ends, ends, "left")
    owner = first.copy()
    for i in np.flatnonzero(last > first):  # tokens that cross a boundary
        cuts = np.clip(section_ends[first[i]:last[i] + 1], starts[i], ends[i])
        owner[i] += int(np.argmax(np.diff(cuts, prepend=starts[i])))
    return np.bincount(owner, minlength=len(section_ends))


def count_section_tokens(documents: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, section, start, end, n_tokens, doc_tokens) for each line of every document.

    ``section`` counts from 0; ``start`` and ``end`` are code points, and a line ends after its line break. Lines add up to
    ``doc_tokens``. NULL and empty texts give one section without tokens. Repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary, whose size does not follow the data
    encoders: dict[str, Encoder] = {}

    @F.pandas_udf("ends array<long>, counts array<long>, total long")
    def counted(texts: pd.Series) -> pd.DataFrame:
        if not encoders:
            encoders["one"] = Encoder(shared.value)
        rows = []
        for text in texts:
            lines = text.split("\n")
            lengths = encoders["one"].token_lengths(text)
            breaks = np.arange(len(lines)) < len(lines) - 1  # the last line has no line break
            counts = attribute(lengths, np.cumsum([len(line.encode()) for line in lines] + breaks))
            rows.append((np.cumsum([len(line) for line in lines] + breaks), counts, len(lengths)))
        return pd.DataFrame(rows, columns=["ends", "counts", "total"])

    found = documents.select("doc_id", counted(F.coalesce("text", F.lit(""))).alias("found"))
    lines = found.select("doc_id", "found", F.posexplode("found.counts").alias("section", "n_tokens"))
    start = F.when(F.col("section") > 0, F.get("found.ends", F.col("section") - 1)).otherwise(0)
    return lines.select("doc_id", "section", start.alias("start"), F.get("found.ends", "section").alias("end"), "n_tokens",
                        F.col("found.total").alias("doc_tokens"))


def read_vocabulary(spark: SparkSession, folder: str, name: str = VOCABULARY) -> bytes:
    """The vocabulary file ``name`` in ``folder``, which may lie in any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(f"{folder}/{name}").first()["content"])


def document_section_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every row of ``documents``; the vocabulary's folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return count_section_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), read_vocabulary(spark, folder))
