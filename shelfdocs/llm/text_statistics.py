"""Counts over a text's words, lines and characters that quality operators judge by."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

from shelfdocs.llm.words import text_bytes, window_hashes, word_ids

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "variety",
          "n_upper", "n_punctuated", "n_digits")


def statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in ``FIELDS``; all are 0 for a null or empty text.

    word_chars: code points in words. n_symbols: characters of ``SYMBOLS``. n_lines: lines
    with a word; n_dup_lines: those equal to an earlier one. n_repeat_words: words in runs of
    five that occur twice or more, first occurrences included. variety: the logarithm of the
    number of different words in thousandths of that of all words, alike for short and long texts.
    n_upper: words of two or more characters in capitals. n_punctuated: words that end in two
    or more punctuation marks or symbols. n_digits: ASCII digits.
    """
    raw = text_bytes(text)
    words = raw.split()
    if not words:
        return (0, 0, len(raw) - len(raw.translate(None, SYMBOLS)), *[0] * 7)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines),
            round(1000 * log(1 + len(set(words))) / log(1 + len(words))),
            sum(w.isupper() and len(w) > 1 for w in words),
            sum(not (w[-1:].isalnum() or w[-2:-1].isalnum()) and w[-1] < 128 and len(w) > 2 and w[-2] < 128
                for w in words),
            len(raw) - len(raw.translate(None, b"0123456789")))


def repeated_words(words: list[bytes]) -> int:
    """Words in five-word windows found twice or more."""
    windows = window_hashes(word_ids(words), REPEAT_WINDOW)
    if len(windows) < 2:
        return 0
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    place = np.minimum(np.searchsorted(twice, windows), len(twice) - 1)
    starts = np.flatnonzero(twice[place] == windows)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEAT_WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_statistics(text: Column) -> Column:
    """A struct of the counts of ``statistics``, all long."""

    @F.pandas_udf(", ".join(f"{f} long" for f in FIELDS))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=FIELDS, dtype="int64")

    return of(text)
