"""Fingerprints of texts with and without spaces."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerspark.llm import winnowing


def fingerprints(spark, texts: list[str]) -> list[set[int]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = winnowing.winnow(docs, "text", "kept").select("doc_id", winnowing.kept_hashes("kept").alias("kept")).collect()
    return [set(r["kept"]) for r in sorted(rows)]


def test_pieces_of_short_and_long_words(spark):
    text = "a  12345678 123456789\nabcdefghijk é"
    pieces = spark.range(1).select(F.regexp_extract_all(F.lit(text), F.lit(winnowing.PIECE_PATTERN), F.lit(1))).first()[0]
    assert pieces == ["a", "12345678", "12345678", "23456789", "abcdefgh", "bcdefghi", "cdefghij", "defghijk", "é"]


def test_shifted_passage_without_spaces(spark):
    # Random characters, made up for the test.
    rng = random.Random(5)
    text = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(400))
    whole, shifted = fingerprints(spark, [text, "x" + text])
    assert len(whole & shifted) >= 0.9 * len(whole)
    # Ten pieces in a row are 17 characters.
    passages = [text[i : i + 17] for i in range(0, 380, 19)]
    others = ["".join(chr(rng.randrange(0xAC00, 0xD7A3)) for _ in range(30 + i)) for i in range(len(passages))]
    for found in fingerprints(spark, [o + p + o for o, p in zip(others, passages, strict=True)]):
        assert found & whole
