"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut the same bytes. Wherever a token of each ends, a group ends; all tokens of a group
are linked with each other. Groups are found by diagonal run skipping on the two lists of token ends.
While both sides have equal tokens, the ends agree at a constant shift between the two indexes, so the
search compares slices of doubling length along that diagonal and jumps over the whole stretch. Where
the ends differ, the irregular group is resolved step by step, and the shift changes with it.

Segments of text (`segments.py`) are aligned once each and put together for every text.

Links are weighted by how many documents of the corpus hold the same pair of ids linked. The counts are
sums with map-side totals. They go back to the documents as a broadcast while they are few; beyond that
limit the pairs of the documents are joined with them. Both ways give the same result.

Defined cases: a null or empty text, or one that either tokenizer cannot give back byte for byte, has no
tokens and counts of zero. Repeated rows are separate documents. Special tokens written out in a text are
plain text. Other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import load_file, staged
from .segments import Remembered, by_characters, segments

#: Segments remembered and distinct pairs counted at a time in a worker; they bound memory only.
_REMEMBERED, _COUNTED = 400_000, 2_000_000

_ALIGNED = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64())]
    + [(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")]
    + [("groups", pa.string()), ("pairs", pa.binary()), ("times", pa.binary())]
)
_ALIGNED_DDL = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"


def align_ends(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """For each group, the number of tokens of either side up to its end. `a`, `b`: ascending token ends, the last ones equal."""
    groups: list[tuple[int, int]] = []
    i, shift = 0, 0
    while i < len(a):
        step = 1
        while step and i < len(a):
            if a[i : i + step] == b[i + shift : i + shift + step]:
                end = min(i + step, len(a))
                groups += [(k, k + shift) for k in range(i + 1, end + 1)]
                i, step = end, 2 * step
            else:
                step //= 2
        if i < len(a):
            j = i + shift
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            i, shift = i + 1, j - i
            groups.append((i, i + shift))
    return groups


def _byte_values() -> dict[str, int]:
    """Characters that stand for bytes in a byte-level vocabulary: printable Latin-1 characters for themselves, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Aligner:
    """Tokens and groups of text segments, each of which starts with a space."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_vocabulary.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        values = _byte_values()
        special = {i for i, t in self.a.get_added_tokens_decoder().items()}
        self.a_bytes = {i: t.encode() if i in special else bytes(map(values.__getitem__, t)) for t, i in self.a.get_vocab().items()}
        self.n_b, self.space = self.b.get_piece_size(), self.b.piece_to_id("▁")
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.n_b)
        ]

    def align(self, pieces: list[str]) -> Iterator[tuple | None]:
        """Of each segment: numbers of tokens and groups, the groups as text and the linked id pairs; None where bytes differ."""
        encoded_a = self.a.encode_batch_fast(pieces, add_special_tokens=False)
        # The piece tokenizer puts a space before what it is given, if that is not empty.
        encoded_b = self.b.encode([p[1:] for p in pieces], num_threads=1)
        for piece, found, b in zip(pieces, encoded_a, encoded_b, strict=True):
            a, raw, b = found.ids, piece.encode(), b or [self.space]
            bytes_a, bytes_b = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
            if b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
                yield None
            else:
                yield self._aligned(a, b, bytes_a, bytes_b)

    def _aligned(self, a: list[int], b: list[int], bytes_a: list[bytes], bytes_b: list[bytes]) -> tuple:
        groups, pairs, i, j = [], [], 0, 0
        for next_i, next_j in align_ends(_ends(bytes_a), _ends(bytes_b)):
            in_a, in_b = a[i:next_i], b[j:next_j]
            groups.append(f"{','.join(map(str, in_a))}|{','.join(map(str, in_b))}")
            pairs += [x * self.n_b + y for x in in_a for y in in_b]
            i, j = next_i, next_j
        return len(a), len(b), len(groups), ";".join(groups), np.array(pairs, np.int64).tobytes()


def _ends(tokens: list[bytes]) -> list[int]:
    ends, at = [], 0
    for token in tokens:
        at += len(token)
        ends.append(at)
    return ends


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: bytes, piece_model: bytes) -> tuple[_Aligner, Remembered[tuple | None]]:
    aligner = _Aligner(byte_vocabulary, piece_model)
    return aligner, Remembered(aligner.align, _REMEMBERED)


def align_texts(docs: DataFrame, byte_vocabulary_path: str, piece_model_path: str) -> DataFrame:
    """Tokens, groups and linked id pairs of each text under a byte-level (A) and a piece tokenizer (B).

    `docs`: doc_id, text. Both tokenizers read the text after one space. Columns: row (a number of its own for each
    row of one run), doc_id, n_a, n_b, n_groups, n_links, groups (`a1,a2|b1;a3|b2`), pairs and times (the distinct
    linked pairs as 64-bit numbers `a * (number of B ids) + b`, and how often each is linked, in 32 bits).
    """
    spark = docs.sparkSession
    vocabularies = [load_file(spark, p) for p in (byte_vocabulary_path, piece_model_path)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, remembered = _aligner(*[v.value for v in vocabularies])
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for texts in by_characters(batch.column(1).to_pylist()):
                out = []
                for found in remembered.of([segments(" " + t) if t else [] for t in texts]):
                    out.append((row, next(ids), *_of_text(found)))
                    row += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), _ALIGNED, strict=True)], schema=_ALIGNED)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(align, _ALIGNED_DDL)


def _of_text(found: list[tuple | None]) -> tuple:
    if not found or None in found:
        return 0, 0, 0, 0, "", b"", b""
    n_a, n_b, n_groups, groups, pairs = zip(*found, strict=True)
    linked = np.frombuffer(b"".join(pairs), np.int64)
    distinct, times = np.unique(linked, return_counts=True)
    return sum(n_a), sum(n_b), sum(n_groups), len(linked), ";".join(groups), distinct.tobytes(), times.astype(np.int32).tobytes()


def count_pairs(aligned: DataFrame, n_b: int) -> DataFrame:
    """pair, n (documents that hold it linked) and best (no pair of the same A id has a higher n)."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64)
            pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, np.ones(len(new), np.int64)]), len(pairs)).astype(np.int64)
            if len(pairs) > _COUNTED:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    counted = aligned.select("pairs").mapInArrow(totals, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counted = staged(counted.withColumn("a", F.expr(f"pair div {n_b}")), "pair-counts")
    most = counted.groupBy("a").agg(F.max("n").alias("most"))
    return counted.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _weigh_by_broadcast(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    table = counts.toArrow()
    pairs = table["pair"].to_numpy()
    order = np.argsort(pairs)
    shared: Broadcast = aligned.sparkSession.sparkContext.broadcast(
        (pairs[order], table["n"].to_numpy()[order], table["best"].to_numpy()[order])
    )

    @F.arrow_udf("struct<n_best:long,count_sum:long>")
    def weigh(pairs: pa.Array, times: pa.Array) -> pa.Array:
        known, n, best = shared.value
        sums = []
        for p, t in zip(pairs.to_pylist(), times.to_pylist(), strict=True):
            at, times_linked = np.searchsorted(known, np.frombuffer(p, np.int64)), np.frombuffer(t, np.int32)
            sums.append((int(times_linked[best[at]].sum()), int(n[at] @ times_linked)))
        n_best, count_sum = zip(*sums, strict=True) if sums else ((), ())
        return pa.StructArray.from_arrays([pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64())], names=["n_best", "count_sum"])

    return aligned.withColumn("_sums", weigh("pairs", "times")).select("*", "_sums.*").drop("_sums")


def _weigh_by_join(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pairs, times = batch.columns
            sizes = np.array([len(p) // 8 for p in pairs.to_pylist()], np.int64)
            numbers = [np.frombuffer(b"".join(c.to_pylist()), t) for c, t in ((pairs, np.int64), (times, np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(rows.to_numpy(), sizes)), *map(pa.array, numbers)], names=["row", "pair", "times"])

    linked = aligned.select("row", "pairs", "times").mapInArrow(unpack, "row long, pair long, times int")
    sums = linked.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum")
    )
    return aligned.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])


def weigh_links(aligned: DataFrame, n_b: int, broadcast_pairs: int = 4_000_000) -> DataFrame:
    """Add n_best (links whose pair is the most widespread of its A id, ties included) and count_sum (documents, summed over links).

    `aligned` is a stored result of `align_texts`, read twice; `n_b` is the number of B ids. Up to `broadcast_pairs`
    distinct pairs (17 bytes each) are sent to all executors.
    """
    counts = staged(count_pairs(aligned, n_b), "pair-weights")
    few = counts.count() <= broadcast_pairs
    return (_weigh_by_broadcast if few else _weigh_by_join)(aligned, counts).drop("row", "pairs", "times")


def piece_count(docs: DataFrame, piece_model_path: str) -> int:
    """Number of ids of a piece model."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=load_file(docs.sparkSession, piece_model_path).value).get_piece_size()
