"""Counts over one text that the quality operators share.

Words are runs of bytes other than the six ASCII white-space characters, which is how
`bytes.split` cuts. Every count covers the whole text.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = set(windows)
    if len(counts) == len(windows):
        return 0
    counts = Counter(windows)
    covered, free_from = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, free_from)
            free_from = i + 3
    return covered


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, duplicate lines and repeated words of a text."""
    raw = text.encode()
    words = raw.split()
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        duplicate_lines(raw),
        repeated_words(words),
    )


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def count_text(texts: pa.Array) -> pa.Array:
    """`text_counts` of a text column; a null text counts as empty."""
    counts = np.array([text_counts(t or "") for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(c) for c in counts.T.copy()], list(COUNTS))
