"""Token-id files with bit planes: fixed-size blocks of ids, transposed, compressed plane by plane.

A file holds the ids of many documents end to end, each closed by an end id:

    magic | block 0 | block 1 | ... | trailer | length of the trailer (8 bytes) | magic

A block has `BLOCK_IDS` ids (the last one fewer). Bit k of all its ids forms plane k; planes above the
highest bit in use are left out, and each plane is a Zstandard frame of its own. High planes hold long
runs of equal bits, which ids side by side do not. The trailer is the index: of each block its offset
and the sizes of its planes, and of each document its id and number of ids. A reader can thus fetch
any document by reading only the blocks that hold it.

Documents are written in ascending order of their ids: Spark cuts the id range into partitions, and
each task writes its range to files of bounded size. A file's name is new for each attempt; only files
in the stored manifest count, so what a lost or repeated task has left is ignored.

Defined cases: a null or empty text has the end id alone. Null document ids come first. Rows with one
id are separate documents, next to each other. Special tokens written out in a text are plain text.
An empty table gives no file. Other columns are ignored.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import load_file, staged
from .segments import Remembered, by_characters, segments

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 16
#: Stands for a null document id in the trailer.
_NO_ID = -(1 << 63)
#: Segments whose ids a worker remembers, which bounds memory only, and segments encoded in one call.
_REMEMBERED, _TOGETHER = 1_000_000, 500

_MANIFEST = "part int, piece int, path string, n_documents long, n_ids long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Bit planes of a block of ids, lowest bit first; none for a block of zeros."""
    width = int(ids.max(initial=0)).bit_length()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return [np.packbits(plane, bitorder="little").tobytes() for plane in np.ascontiguousarray(bits.T)]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of a block."""
    bits = np.zeros((n_ids, 32), np.uint8)
    for k, plane in enumerate(planes):
        bits[:, k] = np.unpackbits(np.frombuffer(plane, np.uint8), count=n_ids, bitorder="little")
    return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Writes documents to one file."""

    def __init__(self, path: str) -> None:
        files, local = fs.FileSystem.from_uri(path)
        files.create_dir(local.rpartition("/")[0], recursive=True)
        self.path, self.out = path, files.open_output_stream(local, compression=None)
        self.out.write(MAGIC)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.waiting, self.n_waiting, self.n_ids = [], 0, 0
        self.documents: list[tuple[int, int]] = []
        self.blocks: list[bytes] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document; `ids` are little-endian unsigned 32-bit integers."""
        self.documents.append((_NO_ID if doc_id is None else doc_id, len(ids) // 4))
        self.waiting.append(ids)
        self.n_waiting += len(ids) // 4
        self.n_ids += len(ids) // 4
        if self.n_waiting >= BLOCK_IDS:
            self._write_blocks(False)

    def _write_blocks(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        whole = len(ids) if last else len(ids) // BLOCK_IDS * BLOCK_IDS
        for start in range(0, whole, BLOCK_IDS):
            planes = [self.compressor.compress(p) for p in to_planes(ids[start : start + BLOCK_IDS])]
            self.blocks.append(struct.pack(f"<QB{len(planes)}I", self.out.tell(), len(planes), *map(len, planes)))
            self.out.write(b"".join(planes))
        self.waiting, self.n_waiting = [ids[whole:].tobytes()], len(ids) - whole

    def close(self) -> tuple[str, int, int]:
        """Path, number of documents and number of ids."""
        self._write_blocks(True)
        documents = np.array(self.documents, "<i8").reshape(-1, 2).T.tobytes()
        trailer = self.compressor.compress(
            struct.pack("<QQQ", len(self.documents), self.n_ids, len(self.blocks)) + documents + b"".join(self.blocks)
        )
        self.out.write(trailer + struct.pack("<Q", len(trailer)) + MAGIC)
        self.out.close()
        return self.path, len(self.documents), self.n_ids


class TokenFile:
    """Reads documents of one file, in order or by place."""

    def __init__(self, path: str) -> None:
        files, local = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(local)
        end = self.file.size()
        size, magic = struct.unpack("<Q8s", self.file.read_at(16, end - 16))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        self.decompressor = zstandard.ZstdDecompressor()
        trailer = self.decompressor.decompress(self.file.read_at(size, end - 16 - size))
        n_documents, self.n_ids, n_blocks = struct.unpack_from("<QQQ", trailer)
        self.doc_ids, self.lengths = np.frombuffer(trailer, "<i8", 2 * n_documents, 24).reshape(2, -1)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.blocks, at = [], 24 + 16 * n_documents
        for _ in range(n_blocks):
            offset, width = struct.unpack_from("<QB", trailer, at)
            self.blocks.append((offset, struct.unpack_from(f"<{width}I", trailer, at + 9)))
            at += 9 + 4 * width
        self.held: tuple[int, np.ndarray | None] = (-1, None)

    def block(self, i: int) -> np.ndarray:
        """The ids of one block; the last one read is kept, as neighbours often share it."""
        if self.held[0] != i:
            self.held = (i, self._read_block(i))
        return self.held[1]

    def _read_block(self, i: int) -> np.ndarray:
        offset, sizes = self.blocks[i]
        data = self.file.read_at(sum(sizes), offset)
        ends = np.cumsum(sizes, dtype=np.int64)
        planes = [self.decompressor.decompress(data[e - s : e]) for s, e in zip(sizes, ends, strict=True)]
        return from_planes(planes, min(BLOCK_IDS, self.n_ids - i * BLOCK_IDS))

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at a place of the file, counted from 0."""
        start, end = int(self.starts[place]), int(self.starts[place + 1])
        parts = [
            self.block(i)[max(0, start - i * BLOCK_IDS) : end - i * BLOCK_IDS] for i in range(start // BLOCK_IDS, -(-end // BLOCK_IDS))
        ]
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: bytes) -> Remembered[bytes]:
    """Token ids of text segments, as bytes of unsigned 32-bit integers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json.decode())
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    # A byte-level token has one character for each byte.
    n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    n_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]

    def encode(pieces: list[str]) -> Iterator[bytes]:
        for start in range(0, len(pieces), _TOGETHER):
            yield from encode_together(pieces[start : start + _TOGETHER])

    def encode_together(pieces: list[str]) -> list[bytes]:
        # A space before another character starts a token after any text, so such segments are encoded as one text.
        joined = [i for i, p in enumerate(pieces) if p[0] == " " and not p[1:2].isspace() and len(p) > 1]
        alone = sorted(set(range(len(pieces))).difference(joined))
        whole, *single = tokenizer.encode_batch_fast(["".join(map(pieces.__getitem__, joined)), *map(pieces.__getitem__, alone)], add_special_tokens=False)
        ids = np.array(whole.ids, "<u4")
        ends = np.searchsorted(np.cumsum(n_bytes[ids]), np.cumsum([len(pieces[i].encode()) for i in joined])) + 1
        data, out = ids.tobytes(), [b""] * len(pieces)
        for i, a, b in zip(joined, [0, *(4 * ends[:-1]).tolist()], (4 * ends).tolist(), strict=False):
            out[i] = data[a:b]
        for i, found in zip(alone, single, strict=True):
            out[i] = np.array(found.ids, "<u4").tobytes()
        return out

    return Remembered(encode, _REMEMBERED)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, file_ids: int = 1 << 28) -> DataFrame:
    """Encode texts and write their ids; the manifest has one row per file, in the order of `part` and `piece`.

    `docs`: doc_id, text. `folder` must be storage that all executors reach, by a path or URI.
    `tokenizer_path` names a tokenizer file whose tokens never span a space after another character.
    """
    vocabulary = load_file(docs.sparkSession, tokenizer_path)
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(vocabulary.value), TaskContext.get().partitionId()
        writer, done = None, []
        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for texts in by_characters(batch.column(1).to_pylist()):
                for encoded in encoder.of([segments(t) for t in texts]):
                    writer = writer or TokenFileWriter(f"{folder}/{uuid.uuid4().hex}.ids")
                    writer.add(next(ids), b"".join(encoded) + end)
                    if writer.n_ids >= file_ids:
                        done.append(writer.close())
                        writer = None
        if writer:
            done.append(writer.close())
        rows = [(part, i, *file) for i, file in enumerate(done)]
        names = [c.split()[0] for c in _MANIFEST.split(", ")]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], _manifest_schema())

    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return staged(ordered.mapInArrow(write, _MANIFEST), "token-manifest")


def _manifest_schema() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("piece", pa.int32()), ("path", pa.string()), ("n_documents", pa.int64()), ("n_ids", pa.int64())])


def read_token_files(manifest: DataFrame, batch_ids: int = 1 << 22) -> DataFrame:
    """Documents of the files that a manifest lists: doc_id, start, n_tokens, ids.

    `start` counts the ids of all documents before, over all files; `ids` is binary, with four bytes per id.
    """
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)  # one small row per file
    placed = manifest.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                file = TokenFile(path)
                at = 0
                while at < len(file.lengths):
                    end = max(at + 1, int(np.searchsorted(file.starts, file.starts[at] + batch_ids, "right")) - 1)
                    doc_ids, starts = file.doc_ids[at:end], file.starts[at:end] + first
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids, pa.int64(), mask=doc_ids == _NO_ID),
                            pa.array(starts, pa.int64()),
                            pa.array(file.lengths[at:end], pa.int64()),
                            pa.array([file.ids(i).tobytes() for i in range(at, end)], pa.binary()),
                        ],
                        schema=schema,
                    )
                    at = end

    # The number keeps Spark from putting these few small rows into one task.
    return placed.repartition(max(1, manifest.count()), "path").mapInArrow(read, _DOCUMENTS)
