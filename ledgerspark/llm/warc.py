"""Web archives (WARC 1.1) compressed record by record with a shared Zstandard dictionary.

Each task writes its rows to archives of bounded size. A dictionary is trained on the first
records of an archive and stands in a skippable frame at its start, as the WARC extension for
Zstandard lays down; every record is a frame of its own, so readers can seek to it.

An archive's name is new for each attempt, and the writer returns one manifest row per archive.
Only archives in the stored manifest count: what a lost or repeated task has left is ignored.

Defined cases: a null payload is an empty one; a null page id is written as such and never is
referred to; repeated rows are separate records. An empty table gives no archive. Archives with
too few records to train on have no dictionary.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged, text_or_empty

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
_MANIFEST = "path string, n_records long, payload_bytes long"
_RECORDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def find_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Pages whose payload an earlier page holds: page_id, payload_digest, refers_to (the smallest page_id)."""
    digests = pages.select("page_id", "payload_digest").filter(F.octet_length("html") >= least_bytes)
    first = digests.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    first = first.filter("n > 1 AND refers_to IS NOT NULL").drop("n")
    later = digests.join(first, "payload_digest").filter(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    return later.dropDuplicates(["page_id", "payload_digest"])


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'none' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {re.sub(r'[\r\n]', ' ', url or '')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines.insert(3, f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _train(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8)
    except zstandard.ZstdError:  # too few or too small records
        return None


class _Archive:
    """One archive being written: the first records wait until there are enough to train a dictionary."""

    def __init__(self, folder: str, dictionary_bytes: int, sample_bytes: int) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        self.dictionary_bytes, self.sample_bytes = dictionary_bytes, sample_bytes
        self.waiting: list[bytes] = []
        self.out, self.n, self.raw, self.payload = None, 0, 0, 0

    def add(self, record: bytes, payload_bytes: int) -> None:
        self.n, self.raw, self.payload = self.n + 1, self.raw + len(record), self.payload + payload_bytes
        if self.out:
            self.out.write(self.compressor.compress(record))
        else:
            self.waiting.append(record)
            if self.raw >= self.sample_bytes:
                self._start()

    def _start(self) -> None:
        files, path = fs.FileSystem.from_uri(self.path)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = files.open_output_stream(path, compression=None)  # the records are compressed one by one
        dictionary = _train(self.waiting, self.dictionary_bytes)
        if dictionary is not None:
            data = dictionary.as_bytes()
            self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        for record in self.waiting:
            self.out.write(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> tuple[str, int, int]:
        if not self.out:
            self._start()
        self.out.close()
        return self.path, self.n, self.payload


def write_archives(
    pages: DataFrame, folder: str, archive_bytes: int = 1 << 30, dictionary_bytes: int = 1 << 16, sample_bytes: int = 1 << 22
) -> DataFrame:
    """Write a record per page and return the manifest: path, n_records, payload_bytes of each archive.

    `pages`: page_id, url, html. `folder` must be storage that all executors reach, by a path or URI.
    """
    digested = pages.select(
        "page_id", "url", text_or_empty("html").alias("html"), F.sha2(text_or_empty("html"), 256).alias("payload_digest")
    )
    revisits = find_revisits(digested).select(
        F.col("page_id").alias("_id"), F.col("payload_digest").alias("_digest"), "refers_to"
    )
    same = F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("payload_digest") == F.col("_digest"))
    rows = digested.join(revisits, same, "left").select("page_id", "url", "html", "payload_digest", "refers_to")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, done = None, []
        for batch in batches:
            for page_id, url, html, digest, refers_to in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                archive = archive or _Archive(folder, dictionary_bytes, sample_bytes)
                payload = html.encode()
                archive.add(
                    _record(None if page_id is None else int(page_id), url, payload, digest, None if refers_to is None else int(refers_to)),
                    len(payload),
                )
                if archive.raw >= archive_bytes:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        yield pd.DataFrame(done, columns=["path", "n_records", "payload_bytes"])

    # Ids travel as text: pandas would turn a column with nulls into floats, which lose digits.
    rows = rows.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    return staged(rows.mapInPandas(write, _MANIFEST), "warc-manifest")


def _page(urn: bytes | None) -> int | None:
    found = re.fullmatch(rb"<urn:page:(-?\d+)>", urn or b"")
    return int(found[1]) if found else None


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Records of one archive: page_id, url, record_type, payload_digest, payload_bytes, refers_to, payload."""
    start = stream.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", start)[1]))
    else:
        stream.seek(0)
    plain = io.BufferedReader(
        zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(stream, read_across_frames=True), 1 << 20
    )
    while plain.readline():
        headers = {}
        while (line := plain.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b": ")
            headers[name] = value
        http, _, payload = plain.read(int(headers[b"Content-Length"])).partition(b"\r\n\r\n")
        plain.read(4)
        revisit = headers[b"WARC-Type"] == b"revisit"
        digest = headers[b"WARC-Payload-Digest"].removeprefix(b"sha256:").decode()
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"payload of {headers[b'WARC-Record-ID'].decode()} does not match its digest")
        yield (
            _page(headers[b"WARC-Record-ID"]), headers[b"WARC-Target-URI"].decode(), headers[b"WARC-Type"].decode(), digest,
            int(re.search(rb"Content-Length: (\d+)", http)[1]), _page(headers.get(b"WARC-Refers-To")), None if revisit else payload,
        )


def read_archives(manifest: DataFrame, batch_bytes: int = 1 << 24) -> DataFrame:
    """Records of the archives that a manifest lists; a record's payload must match its digest."""
    columns = [c.split()[0] for c in _RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=columns)
            return out.astype({c: "Int64" for c in ("page_id", "payload_bytes", "refers_to")})

        for batch in batches:
            for path in batch["path"]:
                files, local = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with files.open_input_file(local) as stream:
                    for record in parse_archive(stream):
                        rows.append(record)
                        held += len(record[-1] or b"")
                        if held >= batch_bytes:
                            yield frame(rows)
                            rows, held = [], 0
                yield frame(rows)

    return manifest.select("path").repartition(F.col("path")).mapInPandas(read, _RECORDS)
