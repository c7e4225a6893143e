"""Passages that occurred earlier in the corpus, to the byte.

A byte is repeated if it lies in a string of `length` bytes that also starts earlier: in a document
with a smaller id, or further up in the same one. No order of all suffixes is
needed for that; equal strings are found by hashes, grouped by Spark's shuffle:

1. Of all positions only anchors are grouped. An anchor is the start of the substring with the least
   hash in each string of `length` bytes, about one in thirty positions, and equal strings have
   their anchor at the same place.
2. All strings with the same anchor lie in one region around it. Regions come together by anchor;
   a region that has an earlier equal is repeated as a whole, and this settles every string in it.
3. Only where different regions share an anchor, at the edges of repeats, single strings are
   taken from their regions and grouped in the same way.

The texts are stored once, in row groups of bounded size. Each task reads its row groups from there
and sends hashes alone, packed into arrays; what a row group holds several times it sends once, so
a passage that all documents share costs a record per row group. Equality is that of 64-bit hashes
(96 bits with an anchor's own).

Defined cases: null and empty texts have no bytes. Documents with a null id come last. Of several rows
with one id, each counts as a document, in any order. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import work_dir
from .common import release_memory, staged
from .rolling import RangeHashes

#: Bytes of the substring that makes an anchor; bytes looked at in one step; bytes of a row group.
_ANCHOR, _STEP, _ROW_GROUP = 40, 1 << 20, 1 << 23
_HASH_BITS = np.uint64(0xFFFFFFFF00000000)
_PACKED = "bucket int, unit long, key binary, region binary, doc binary, place binary"
_FOUND = "unit long, kind int, places binary"
_REPEATED, _UNSETTLED, _STRINGS = range(3)


class Texts:
    """The texts of a row group as one byte array."""

    def __init__(self, table: pa.Table) -> None:
        texts = table.column("text").combine_chunks().cast(pa.large_binary())
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_binary())
        texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
        raw = texts.buffers()[2] if len(texts) else None
        self.bytes = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        ids = table.column("doc_id").combine_chunks().cast(pa.int64()).fill_null(np.iinfo(np.int64).max)
        self.ids = ids.to_numpy(zero_copy_only=False)

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.offsets, positions, "right") - 1]

    def regions(self, length: int) -> tuple[np.ndarray, ...]:
        """First and last start of the strings of each anchor, the anchor's hash and the region's."""
        found = []
        last_starts = self.offsets[1:] - length
        for begin in range(0, max(0, len(self.bytes) - length + 1), _STEP):
            data = self.bytes[begin : begin + _STEP + length - 1]
            n = len(data) - length + 1
            hashes = RangeHashes(data)
            grams = hashes.of_all(_ANCHOR)
            least = (grams & _HASH_BITS) | np.arange(len(grams), dtype=np.uint64)
            span, wanted = 1, length - _ANCHOR + 1
            while span < wanted:
                step = min(span, wanted - span)
                least = np.minimum(least[:-step], least[step:])
                span += step
            whole = np.ones(n, bool)  # starts of strings that end within their document
            first, last = np.searchsorted(self.offsets[1:], [begin, begin + n], "right")
            for end, stop in zip(last_starts[first : last + 1].tolist(), self.offsets[first + 1 : last + 2].tolist(), strict=True):
                whole[max(0, end + 1 - begin) : max(0, stop - begin)] = False
            starts = np.flatnonzero(whole)
            if not len(starts):
                continue
            anchors = (least[starts] & ~_HASH_BITS).astype(np.int64)
            new = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
            low, high, anchor = starts[new], starts[np.append(new[1:], len(starts)) - 1], anchors[new]
            region = hashes.of(low, high + length) ^ ((anchor - low).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            found.append((low + begin, high + begin, grams[anchor], region))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def strings(self, low: np.ndarray, high: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every string of the given regions, some regions at a time."""
        step = max(1, _STEP // (2 * length))
        found = [self._strings(low[i : i + step], high[i : i + step], length) for i in range(0, len(low), step)]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _strings(self, low: np.ndarray, high: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        sizes = high - low + length
        ends = np.cumsum(sizes)
        shift = np.repeat(low - (ends - sizes), sizes)
        places = np.arange(len(shift)) + shift
        inside = np.repeat(high, sizes)[: len(places) - length + 1] >= places[: len(places) - length + 1]
        return places[: len(inside)][inside], RangeHashes(self.bytes[places]).of_all(length)[inside]


def _first_of_each(doc: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by keys and document, and whether each row in that order is the first of its keys."""
    order = np.lexsort((doc, *keys[::-1]))
    first = np.zeros(len(order), bool)
    first[:1] = True
    for key in keys:
        key = key[order]
        first[1:] |= key[1:] != key[:-1]
    return order, first


def _packed(unit: int, n_buckets: int, key: np.ndarray, region: np.ndarray | None, doc: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    """Rows for sending, one for each bucket of keys."""
    bucket = ((key >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    rows = [
        (int(bucket[part[0]]), unit, key[part].tobytes(), region[part].tobytes() if region is not None else b"", doc[part].tobytes(), place[part].astype(np.uint32).tobytes())
        for part in np.split(order, cuts[1:]) if len(part)
    ]
    return pd.DataFrame(rows, columns=["bucket", "unit", "key", "region", "doc", "place"])


def _settle(strings: bool):
    """Compare what all row groups have sent to one bucket. Returns places, by row group, that are repeated or unsettled."""

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("unit", kind="stable")
        key, region, doc, place = (
            np.frombuffer(b"".join(rows[c]), t) for c, t in (("key", np.uint64), ("region", np.uint64), ("doc", np.int64), ("place", np.uint32))
        )
        unit = np.repeat(rows["unit"].to_numpy(), rows["key"].map(len).to_numpy() // 8)
        keys = (key,) if strings else (key, region)
        order, first = _first_of_each(doc, *keys)
        kinds = [(_STRINGS if strings else _REPEATED, order[~first])]
        if not strings:
            new_key = np.diff(key[order], prepend=~key[order[:1]]) != 0
            group = np.cumsum(new_key) - 1
            several = np.bincount(group, first)[group] > 1
            kinds.append((_UNSETTLED, order[first & several]))
        out = []
        for kind, found in kinds:
            found = found[np.argsort(unit[found], kind="stable")]
            for part in np.split(found, np.flatnonzero(np.diff(unit[found])) + 1):
                if len(part):
                    out.append((int(unit[part[0]]), kind, place[part].tobytes()))
        return pd.DataFrame(out, columns=["unit", "kind", "places"])

    return settle


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of intervals, as maximal runs."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]


def _read(path: str, group: int, columns: list[str] | None = None) -> pa.Table:
    files, local = fs.FileSystem.from_uri(path)
    with files.open_input_file(local) as stream:
        return pq.ParquetFile(stream).read_row_group(group, columns=columns)


def _places(found: pd.DataFrame, kind: int) -> np.ndarray:
    return np.frombuffer(b"".join(found["places"][found["kind"] == kind]), np.uint32).astype(np.int64)


class _Unit:
    """A row group with what is known about its regions."""

    def __init__(self, texts: Texts, length: int, found: pd.DataFrame | None = None) -> None:
        self.texts, self.length = texts, length
        self.low, self.high, self.anchor, self.region = texts.regions(length)
        self.doc = texts.doc_of(self.low)
        order, first = _first_of_each(self.doc, self.anchor, self.region)
        self.first = np.sort(order[first])
        if found is None:
            return
        self.repeated = np.concatenate([order[~first], _places(found, _REPEATED)])
        unsettled = np.sort(_places(found, _UNSETTLED))
        self.starts, self.hashes = texts.strings(self.low[unsettled], self.high[unsettled], length)
        self.string_doc = texts.doc_of(self.starts)
        order, first = _first_of_each(self.string_doc, self.hashes)
        self.first_strings, self.later_strings = np.sort(order[first]), order[~first]

    def removed(self, found: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Maximal runs of repeated bytes; a run never goes on into the next text."""
        strings = self.starts[np.concatenate([self.later_strings, _places(found, _STRINGS)])]
        starts = np.concatenate([self.low[self.repeated], strings])
        ends = np.concatenate([self.high[self.repeated], strings]) + self.length
        doc = np.searchsorted(self.texts.offsets, starts, "right")
        # A gap of one between documents keeps runs apart that touch at a border.
        low, high = _merged(starts + doc, ends + doc)
        doc = np.searchsorted(self.texts.offsets + np.arange(len(self.texts.offsets)) + 1, low, "right")
        return low - doc, high - doc


def store_texts(docs: DataFrame, size: int = _ROW_GROUP) -> str:
    """Write the rows in row groups of about `size` bytes and return their folder.

    Nothing is encoded or compressed, as equal texts would then fill a row group that is far larger once read.
    """
    path = work_dir(docs.sparkSession, "repeat-texts")
    plain = {"compression": "uncompressed", "parquet.enable.dictionary": "false"}
    docs.write.options(**plain).option("parquet.block.size", size).option("parquet.block.size.row.check.min", 10).parquet(path)
    return path


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """All rows with `removed` (runs of repeated bytes: start, end) and `kept` (the other bytes).

    `docs` has doc_id and text besides any other columns.
    """
    spark = docs.sparkSession
    docs = docs.drop("removed", "kept")
    stored = spark.read.schema(docs.schema).parquet(store_texts(docs))

    def row_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["file"]:
                files, local = fs.FileSystem.from_uri(file)
                with files.open_input_file(local) as stream:
                    n = pq.ParquetFile(stream).num_row_groups
                yield pd.DataFrame({"file": [file] * n, "row_group": range(n)})

    files = stored.select(F.col("_metadata.file_path").alias("file")).distinct()
    units = files.mapInPandas(row_groups, "file string, row_group int")
    units = staged(units.select(F.xxhash64("file", "row_group").alias("unit"), "file", "row_group"), "repeat-units")
    n_units = max(1, units.count())
    n_buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), n_units // 4)
    spread = min(n_units, 10_000)

    def send_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for unit, file, group in batch.itertuples(index=False):
                u = _Unit(Texts(_read(file, group, ["doc_id", "text"])), length)
                yield _packed(unit, n_buckets, u.anchor[u.first], u.region[u.first], u.doc[u.first], u.first)
                del u
                release_memory()

    regions = units.repartition(spread).mapInPandas(send_regions, _PACKED)
    settled = staged(regions.groupBy("bucket").applyInPandas(_settle(False), _FOUND), "repeat-regions")

    def with_found(found: DataFrame) -> DataFrame:
        lists = found.groupBy("unit").agg(F.collect_list(F.struct("kind", "places")).alias("found"))
        return units.join(lists, "unit", "left").repartition(spread)

    def known(found: list | np.ndarray | None) -> pd.DataFrame:
        rows = [(f["kind"], f["places"]) for f in found] if found is not None else []
        return pd.DataFrame(rows, columns=["kind", "places"])

    def send_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for unit, file, group, found in batch.itertuples(index=False):
                u = _Unit(Texts(_read(file, group, ["doc_id", "text"])), length, known(found))
                hashes = u.hashes[u.first_strings]
                yield _packed(unit, n_buckets, hashes, None, u.string_doc[u.first_strings], u.first_strings)
                del u, hashes
                release_memory()

    strings = with_found(settled).mapInPandas(send_strings, _PACKED)
    settled_strings = strings.groupBy("bucket").applyInPandas(_settle(True), _FOUND)

    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table, found = _read(row["file"], row["row_group"]), known(row["found"])
                texts = Texts(table)
                low, high = _Unit(texts, length, found).removed(found)
                data, offsets = texts.bytes.tobytes(), texts.offsets.tolist()
                first = np.searchsorted(low, texts.offsets).tolist()
                low, high = low.tolist(), high.tolist()
                removed, kept = [], []
                for i, start in enumerate(offsets[:-1]):
                    runs = list(zip(low[first[i] : first[i + 1]], high[first[i] : first[i + 1]], strict=True))
                    removed.append([{"start": a - start, "end": b - start} for a, b in runs])
                    edges = [start, *(x for run in runs for x in run), offsets[i + 1]]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                columns = [table.column(c) for c in names] + [pa.array(removed, spans), pa.array(kept, pa.binary())]
                yield from pa.table(columns, [*names, "removed", "kept"]).to_batches(max_chunksize=2000)
                del table, texts, data, kept, columns
                release_memory()

    schema = docs.withColumns({"removed": F.lit(None).cast("array<struct<start: bigint, end: bigint>>"), "kept": F.lit(None).cast("binary")}).schema
    return with_found(settled.unionByName(settled_strings)).mapInArrow(cut, schema)


@F.arrow_udf(StringType())
def without_runs(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Texts without the removed runs, where a character that a run covers in part stays whole."""
    out = []
    for text, runs in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
        if runs:
            data, kept, at = text.encode(), [], 0
            for run in runs:
                start, end = run["start"], run["end"]
                while start < end and data[start] & 0xC0 == 0x80:
                    start += 1
                while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
                    end -= 1
                kept.append(data[at:start])
                at = end
            text = b"".join([*kept, data[at:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())
