"""Statistics of a text that quality operators judge it by."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Counted over the whole text: words are separated by ASCII white space, characters are code points.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Shares derived from the text; 0 for a text without words.
SHARES = ("symbol_share", "upper_share", "digit_share", "mark_share", "letter_share", "repeat_share", "dup_line_share",
          "distinct_share", "word_length", "line_words")
# The mean share of distinct words in blocks of BLOCK_WORDS words, which does not fall as a text grows by more of them.
VARIETY, BLOCK_WORDS = "block_distinct_share", 2000

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\r\x0b\x0c")] = True
_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "mark": b".,;:!?", "lower": b"abcdefghijklmnopqrstuvwxyz"}


def _numbered(values: np.ndarray) -> tuple[np.ndarray, int]:
    codes, distinct = pd.factorize(values)
    return codes, len(distinct)


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of ``window`` words which the text holds twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    single = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows = single
    for i in range(1, window):  # windows that start alike get one number, then grow by a word
        windows, _ = _numbered(windows[:len(words) - i] * len(numbers) + single[i:])
    twice = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i:len(twice) + i] |= twice
    return int(covered.sum())


def block_variety(words: list[bytes]) -> float:
    """Mean share of distinct words over blocks that cover all ``words``; the last block ends with the text, a shorter text is one."""
    starts = [*range(0, len(words) - BLOCK_WORDS, BLOCK_WORDS), max(0, len(words) - BLOCK_WORDS)]
    return sum(len(set(words[i:i + BLOCK_WORDS])) for i in starts) / (len(starts) * min(len(words), BLOCK_WORDS))


def describe(text: bytes) -> tuple:
    """``COUNTS``, ``SHARES`` and ``VARIETY`` of a text in UTF-8."""
    words = text.split()
    if not words:
        return (0,) * len(COUNTS) + (0.0,) * (len(SHARES) + 1)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(seen[:0x80].sum() + seen[0xC0:].sum() - seen[_SPACE].sum())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    symbols, again, repeats = int(seen[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(words)
    kinds = {name: int(seen[list(chars_of)].sum()) for name, chars_of in _KINDS.items()}
    return (len(words), chars, symbols, again, repeats, symbols / chars, kinds["upper"] / chars, kinds["digit"] / chars,
            kinds["mark"] / chars, (kinds["lower"] + kinds["upper"] + int(seen[0xC0:].sum())) / chars, repeats / len(words),
            again / len(lines), len(set(words)) / len(words), chars / len(words), len(words) / len(lines), block_variety(words))


def text_statistics(texts: Column) -> Column:
    """``COUNTS``, ``SHARES`` and ``VARIETY`` of a binary column, as a struct."""
    @F.pandas_udf(", ".join([*(f"{c} long" for c in COUNTS), *(f"{c} double" for c in (*SHARES, VARIETY))]))
    def described(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([describe(t) for t in texts], columns=[*COUNTS, *SHARES, VARIETY])
    return described(texts)
