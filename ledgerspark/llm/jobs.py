"""Corpus jobs: each takes (spark, source_dir) and applies one operator to its whole table.

`source_dir` holds the corpus tables as `<name>.parquet`: `documents` (doc_id, text, lang, source,
n_chars), `pages` (page_id, url, html) and `labels` (doc_id, quality, toxic).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from . import alignment, boilerplate, bpe, mixing, near_duplicates, outliers, quality, repeats, sharding, token_files, warc, winnowing
from .common import WORD_PATTERN, read_table, staged, text_or_empty

#: Ranks of the byte-level vocabulary for many languages, in the tokenizer folder.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Byte-level vocabulary and piece model in the tokenizer folder.
BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    texts = boilerplate.extract_main_text(read_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of every document that an earlier 100-byte string covers, and a digest of the others."""
    cut = repeats.remove_repeats(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    return cut.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and whether the document is the one to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, source_dir, "documents"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version of it, with their likeness."""
    compared = winnowing.compare_with_edits(read_table(spark, source_dir, "documents"))

    def written(kept: str) -> Column:
        return F.array_join(F.transform(kept, lambda h: F.hex(h.cast("long") + F.lit(1 << 31))), " ")

    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written("kept").alias("fingerprint"),
        written("edited_kept").alias("edited_fingerprint"), "near_edited", "near_next",
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with the size and target of its source."""
    size = F.regexp_count(text_or_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    mixed = mixing.mix_sources(read_table(spark, source_dir, "documents").select("doc_id", "source", size.alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def text_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document with the verdicts of the base rules and the outlier test."""
    return outliers.judge_texts(read_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that every document is acceptable, from its text and its source."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    judged = quality.classify(docs, labels, host="source", path="lang")
    return judged.select("doc_id", "evidence", "path_share", "posterior", "accepted")


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as read back from the archives that it was written to."""
    manifest = warc.write_archives(read_table(spark, source_dir, "pages"), work_dir(spark, "archives"))
    return warc.read_archives(manifest).drop("payload")


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document in 24 shards of nearly equal bytes."""
    text = text_or_empty("text")
    rows = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        sharding.shard_key("text", "doc_id").alias("shard_key"),
    )
    sharded = sharding.shard_by_bytes(rows, 24)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_ids(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the bytes they decode to."""
    ranks = bpe.load_ranks(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    docs = read_table(spark, source_dir, "documents").select("doc_id", bpe.encode("text", ranks).alias("ids"))
    decoded = docs.withColumn("decoded", bpe.decode("ids", ranks))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document, and how widespread its links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, source_dir, "documents")
    aligned = alignment.align_texts(docs, f"{folder}/{BYTE_VOCABULARY}", f"{folder}/{PIECE_MODEL}")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = staged(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment")
    weighed = alignment.weigh_links(stored, alignment.piece_count(docs, f"{folder}/{PIECE_MODEL}"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def token_id_files(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the token files that they were written to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, source_dir, "documents")
    manifest = token_files.write_token_files(docs, work_dir(spark, "token-files"), f"{folder}/{BYTE_VOCABULARY}")
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
