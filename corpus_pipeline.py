"""Training-data pipeline: from raw documents to a mixed, encoded corpus.

Each stage takes the documents that the one before it has left and is written as Parquet before the
next one starts, so a lost executor never costs more than the stage at hand. All stages but the last
return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import bpe, mixing, near_duplicates, quality, repeats
from ledgerspark.llm.common import WORD_PATTERN, read_table, staged, text_or_empty
from ledgerspark.llm.jobs import RANK_FILE


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    judged = quality.classify(docs, read_table(spark, sf_dir, "labels"), host="source", path="lang")
    return judged.filter("accepted").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    others = near_duplicates.near_duplicate_groups(docs).filter("NOT kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds."""
    cut = repeats.remove_repeats(docs).withColumn("text", repeats.without_runs("text", "removed"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of each source as often as its target weight asks for."""
    size = F.regexp_count(text_or_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    copies = mixing.mix_sources(docs.select("doc_id", "source", size.alias("size")))
    return mixing.emit_copies(docs, copies)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    ranks = bpe.load_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    encoded = docs.select("doc_id", "lang", "source", bpe.encode("text", ranks).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", accept_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_to_weights),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
