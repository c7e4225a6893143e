"""Byte-level BPE: texts to token ids and back.

A text is cut by the split pattern, and each piece is merged on its own: the adjacent pair of
tokens whose concatenation has the lowest rank goes first, the leftmost one among equals. The
pairs of a piece stand in a segment tree over its byte positions, whose root is the leftmost
minimum; a merge changes three leaves (the merged pair and its live neighbours) and so a
logarithmic number of nodes. Pieces of similar length are merged in step with each other, one
merge of every piece at a time, as NumPy operations over all their trees.

Defined cases: a null or empty text has no tokens and decodes to no bytes. Lone surrogates
cannot occur in Spark strings. A text of any length is encoded whole.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Split pattern of the rank files: contractions, letters, digits and other signs with one leading space, white space.
#: Alternatives with a common beginning share it, which finds the same pieces in less time.
SPLIT_PATTERN = r"""'(?:s|t|re|ve|m|ll|d)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

_NONE = np.int64(1) << np.int64(62)
#: Pieces remembered between batches, characters handled at a time and tree nodes built at a time: they bound memory only.
_REMEMBERED, _CHARACTERS, _NODES = 400_000, 1_000_000, 1 << 16


class BytePairEncoder:
    """Merges pieces by the ranks of a vocabulary; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.split = regex.compile(pattern)
        self.tokens = {i: t for t, i in ranks.items()}
        self.whole = {t: np.int32(i).tobytes() for t, i in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (ranks[t[:i]] << 32) | ranks[t[i:]]: r
            for t, r in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.known: dict[str, bytes] = {}

    def _leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        """Rank and position of each pair as one number, so that the minimum is the leftmost lowest rank."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ranks[at] * width + position, _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as the bytes of an int32 array."""
        # A piece that is a token itself needs no merging.
        out: list[bytes] = [self.whole.get(piece, b"") for piece in pieces]
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if not out[i]:
                by_width.setdefault(1 << max(1, (len(piece) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            step = max(1, _NODES // width)
            for start in range(0, len(members), step):
                chosen = members[start : start + step]
                for i, ids in zip(chosen, self._merge_in_step([pieces[i] for i in chosen], width), strict=True):
                    out[i] = ids
        return out

    def _merge_in_step(self, pieces: list[bytes], width: int) -> list[bytes]:
        n = len(pieces)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        sizes = np.array([len(p) for p in pieces])
        # One more column than positions: its id is -1, so that a pair with it never merges.
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width] = np.where(np.arange(width) < sizes[:, None], self.byte_ids[raw], -1)
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), _NONE, np.int64)
        tree[:, width:] = self._leaves(ids[:, :width], ids[:, 1:], np.arange(width), width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            best = tree[rows, 1]
            at, rank = best % width, best // width
            gone = after[rows, at]
            following = after[rows, gone]
            leading = before[rows, at]
            ids[rows, at] = rank
            ids[rows, gone] = -1
            after[rows, at] = following
            before[rows, following] = at
            tree[rows, width + gone] = _NONE
            tree[rows, width + at] = self._leaves(rank, ids[rows, following], at, width)
            first = leading < 0
            leading = np.where(first, at, leading)
            pair = self._leaves(ids[rows, leading], rank, leading, width)
            tree[rows, width + leading] = np.where(first, tree[rows, width + at], pair)
            nodes = np.stack([at, gone, leading]) + width
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            rows = rows[tree[rows, 1] < _NONE]
        live = ids[:, :width] >= 0
        flat = ids[:, :width][live].astype(np.int32).tobytes()
        ends = np.cumsum(live.sum(1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, as the bytes of an int32 array."""
        out: list[bytes] = []
        start = 0
        while start < len(texts):
            end, characters = start, 0
            while end < len(texts) and (end == start or characters < _CHARACTERS):
                characters += len(texts[end] or "")
                end += 1
            cut = [self.split.findall(t) if t else [] for t in texts[start:end]]
            new = list(set().union(*cut).difference(self.known))
            self.known.update(zip(new, self.merge([p.encode() for p in new]), strict=True))
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
            if len(self.known) > _REMEMBERED:
                for piece in new:
                    del self.known[piece]
            start = end
        return out

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str) -> BytePairEncoder:
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines()) if t}
    return BytePairEncoder(ranks, pattern)


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """A rank file (a base64 token and its rank on each line) for all executors; vocabularies have a fixed size."""
    return spark.sparkContext.broadcast(bytes(spark.read.format("binaryFile").load(path).first()["content"]))


def encode(text: str | Column, ranks: Broadcast, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column (array of int); empty for null."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        ids = _encoder(ranks.value, pattern).encode(texts.to_pylist())
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return token_ids(text)


def decode(ids: str | Column, ranks: Broadcast, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that an array of token ids stands for (binary); empty for null."""

    @F.arrow_udf("binary")
    def token_bytes(rows: pa.Array) -> pa.Array:
        encoder = _encoder(ranks.value, pattern)
        values, offsets = rows.values.to_numpy(), rows.fill_null([]).offsets.to_pylist() if rows.null_count else rows.offsets.to_pylist()
        return pa.array([encoder.decode(values[a:b].tolist()) for a, b in zip(offsets, offsets[1:])], pa.binary())

    return token_bytes(ids)
