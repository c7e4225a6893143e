"""Near-duplicate documents by MinHash, odd sketches and full sets.

1. A document is the set of its distinct five-word shingles. Documents with equal sets form a
   class, and only the first of a class goes on.
2. `BANDS` x `ROWS` MinHash values are cut into bands; documents that agree on a whole band share a
   bucket. Two documents of similarity 0.75 share none with a probability of 5 in a million.
3. The MinHash values also fold into an odd sketch, a bitmap that flips one bit per value. The bits
   in which two sketches differ tell how many values do, most precisely for similar documents; a
   candidate far below the threshold goes no further than the bucket in which it was found. A second
   bitmap folds the full set: no more bits can differ than the sets have differing shingles, which
   rules out most candidates of up to some thousand shingles for certain.
4. The others are compared on their full sets. Documents that share their largest bucket form blocks,
   and the pairs between two blocks are compared together, so that a set travels once per pair of
   blocks and not once per pair of documents.

Within a bucket, documents are compared with leaders in place of all with all. First each takes its most
similar leader; what this links needs no more comparisons. Buckets that still hold several
components go on with further leaders, more of them in each step, until every member has led; in a
small bucket all lead at once. So no link between components is missed, while members of one
component are never compared again.

Defined cases: a text of one to four words is one shingle; a text without words is linked with
nothing. Rows with a null id get a component of null and are kept. Repeated rows with one id share
its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from .common import release_memory, staged, text_or_empty
from .components import connected_components
from .rolling import RangeHashes, mixed

BANDS, ROWS, SKETCH_BITS, SET_BITS = 32, 4, 512, 1024
#: By how much a sketch may understate a similarity: over four standard errors of its estimate.
SKETCH_MARGIN = 0.2
#: Shingles of a block of sets, which bounds the memory of a comparison.
_BLOCK = 1 << 17
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)) | np.uint64(1)
_SIGNATURE = StructType([
    StructField("n_shingles", LongType()), StructField("set_a", LongType()), StructField("set_b", LongType()),
    StructField("bands", ArrayType(LongType())), StructField("sketch", ArrayType(LongType())),
])


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles."""
    out: list[np.ndarray] = []
    start = 0
    while start < len(texts):
        end, size, chunk = start, 0, []
        while end < len(texts) and (not chunk or size < 1 << 18):
            chunk.append((texts[end] or "").encode())
            size += len(chunk[-1]) + 1
            end += 1
        data = _LOWER[np.frombuffer(b"\n".join(chunk) + b"\n", np.uint8)]
        edge = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data]])))
        # Words start and end alternately, as a text ends with white space.
        first, last = edge[::2], edge[1::2]
        words = RangeHashes(data).of(first, last)
        ends = np.cumsum([len(c) + 1 for c in chunk])
        cuts = np.searchsorted(first, ends)
        runs = np.zeros(len(words), np.uint64)
        for i in range(min(width, len(words))):
            runs[: len(words) - i] = mixed(runs[: len(words) - i] * np.uint64(0x9E3779B97F4A7C15) + words[i:])
        begin = 0
        for cut in cuts.tolist():
            if cut - begin >= width:
                out.append(np.unique(runs[begin : cut - width + 1]))
            elif cut > begin:
                whole = np.uint64(cut - begin)
                for word in words[begin:cut]:
                    whole = mixed(np.array([whole]) + word)[0]
                out.append(np.array([whole]))
            else:
                out.append(np.zeros(0, np.uint64))
            begin = cut
        start = end
    return out


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for begin in range(0, len(shingles), 512):
        values = _FACTORS[:, None] * (shingles[None, begin : begin + 512] ^ (_FACTORS[:, None] >> np.uint64(7)))
        np.minimum(least, values.min(1), out=least)
    return mixed(least)


def _odd_bits(places: np.ndarray, size: int) -> np.ndarray:
    """Bitmap of the places that occur an odd number of times, as 64-bit numbers."""
    odd = np.bincount(places.astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signature(shingles: np.ndarray) -> tuple[int, int, int, np.ndarray, np.ndarray]:
    if not len(shingles):
        return 0, 0, 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
    values = _min_hashes(shingles)
    band = np.zeros(BANDS, np.uint64)
    for row in values.reshape(BANDS, ROWS).T:
        band = mixed(band * np.uint64(0x9E3779B97F4A7C15) + row)
    band += np.arange(BANDS, dtype=np.uint64)
    places = mixed(values + np.arange(len(values), dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    sketch = np.concatenate([_odd_bits(places, SKETCH_BITS), _odd_bits(mixed(shingles) % np.uint64(SET_BITS), SET_BITS)])
    sums = np.array([shingles.sum(dtype=np.uint64), mixed(shingles).sum(dtype=np.uint64)]).view(np.int64)
    return len(shingles), int(sums[0]), int(sums[1]), band.view(np.int64), sketch


def _lists(arrays: tuple[np.ndarray, ...]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


@F.arrow_udf(_SIGNATURE)
def _signatures(texts: pa.Array) -> pa.Array:
    n, a, b, bands, sketches = zip(*map(_signature, shingle_sets(texts.to_pylist())), strict=True) if len(texts) else ((),) * 5
    ints = [pa.array(x, pa.int64()) for x in (n, a, b)]
    release_memory()
    return pa.StructArray.from_arrays([*ints, _lists(bands), _lists(sketches)], _SIGNATURE.names)


@F.arrow_udf(BinaryType())
def _packed_sets(texts: pa.Array) -> pa.Array:
    return pa.array([s.tobytes() for s in shingle_sets(texts.to_pylist())], pa.binary())


def _differing_bits(a: str, b: str, start: int, end: int) -> Column:
    """Number of bits, of those from `start` to `end`, in which two odd sketches differ."""
    words = [F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(start // 64, end // 64)]
    return sum(words[1:], words[0])


def most_differing_bits(similarity: float) -> float:
    """Expected number of bits in which the odd sketches of two sets of this similarity differ."""
    changed = 2 * BANDS * ROWS * (1 - similarity)
    return SKETCH_BITS / 2 * (1 - np.exp(-2 * changed / SKETCH_BITS))


def _compare_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets reach the similarity. The sets of two blocks come before their pairs."""
    blocks, sets = None, {}
    for batch in batches:
        found = []
        columns = [batch.column(i) for i in range(5)]
        ids, others = columns[2].to_pylist(), columns[3].to_pylist()
        for i, key in enumerate(zip(columns[0].to_pylist(), columns[1].to_pylist(), strict=True)):
            if key != blocks:
                blocks, sets = key, {}
            if others[i] is None:
                sets[ids[i]] = np.frombuffer(columns[4][i].as_py(), np.uint64)
                continue
            x, y = sets[ids[i]], sets[others[i]]
            at = x.searchsorted(y)
            at[at == len(x)] = 0
            common = np.count_nonzero(x[at] == y)
            if 100 * common >= percent * (len(x) + len(y) - common):
                found.append((ids[i], others[i]))
        a, b = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _blocks(members: DataFrame) -> DataFrame:
    """id, block: documents with the same largest bucket, in parts of bounded size. `members`: id, n_shingles, bucket, n."""
    homes = members.groupBy("id", "n_shingles").agg(F.max(F.struct("n", "bucket"))["bucket"].alias("home"))
    parts = homes.groupBy("home").agg(F.ceil(F.sum("n_shingles") / _BLOCK).alias("parts"))
    return homes.join(parts, "home").select("id", F.xxhash64("home", F.pmod(F.xxhash64("id"), "parts")).alias("block"))


def _similar(members: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """Pairs of a member and a leader of its bucket that may reach the similarity: a, b, differing."""
    names = {"id": "leader", "component": "leader_component", "n_shingles": "leader_size", "sketch": "leader_sketch"}
    heads = heads.select("bucket", *names).withColumnsRenamed(names)
    # The smaller set must make up the share of the larger one.
    sizes = 100 * F.least("n_shingles", "leader_size") >= percent * F.greatest("n_shingles", "leader_size")
    pairs = members.join(heads, "bucket").filter("component != leader_component AND (NOT leads OR id > leader)").filter(sizes)
    pairs = pairs.withColumn("differing", _differing_bits("sketch", "leader_sketch", 0, SKETCH_BITS))
    pairs = pairs.filter(F.col("differing") <= most_differing_bits(percent / 100 - SKETCH_MARGIN))
    # Sets of this similarity have at most so many shingles that only one of them holds.
    apart = _differing_bits("sketch", "leader_sketch", SKETCH_BITS, SKETCH_BITS + SET_BITS)
    pairs = pairs.filter((100 + percent) * apart <= (100 - percent) * (F.col("n_shingles") + F.col("leader_size")))
    return pairs.select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b"), "differing")


def link_similar(signatures: DataFrame, docs: DataFrame, percent: int = 75, leaders: int = 64) -> DataFrame:
    """Component of each linked id: node, component.

    `signatures`: id, n_shingles, bands, sketch of distinct sets; `docs`: doc_id, text, whose full sets confirm.
    About `leaders` members of a bucket lead at first, and 16 times as many in each further step.
    """
    members = signatures.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("first")).filter("n > 1")
    members = staged(members.join(shared, "bucket"), "near-buckets")
    blocks = staged(_blocks(members), "near-blocks")
    sets = docs.join(blocks.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = staged(sets.select(F.col("doc_id").alias("id"), _packed_sets(text_or_empty("text")).alias("shingles")), "near-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(blocks.select(F.col("id").alias(side), F.col("block").alias(f"block_{side}")), side)
        pairs = staged(pairs, "near-candidates")
        between = ["block_a", "block_b"]
        needed = pairs.select(*between, F.explode(F.array("a", "b")).alias("id")).distinct().join(sets, "id")
        needed = needed.select(*between, "id", F.lit(None).cast("long").alias("other"), "shingles")
        rows = needed.union(pairs.select(*between, "a", "b", F.lit(None).cast("binary")))
        rows = rows.repartition(*between).sortWithinPartitions(*between, F.col("other").isNotNull())
        return staged(rows.mapInArrow(lambda batches: _compare_blocks(batches, percent), "a long, b long"), "near-links")

    # First each member is compared with the most similar of its buckets' first members alone.
    members = members.join(signatures.select("id", "sketch"), "id").withColumns({"component": F.col("id"), "leads": F.col("id") == F.col("first")})
    members = staged(members.drop("n", "first"), "near-members")
    nearest = _similar(members, members.filter("leads"), percent).groupBy("a").agg(F.min(F.struct("differing", "b"))["b"].alias("b"))
    components = staged(connected_components(confirmed(nearest)), "near-components")
    members, news = members.drop("leads").withColumn("led", F.lit(False)), components
    while True:
        if news is not None:
            named = news.withColumnRenamed("node", "id")
            members = members.drop("component").join(named, "id", "left").withColumn("component", F.coalesce("component", "id"))
        open_buckets = members.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count_if(~F.col("led")).alias("n")
        ).filter("low < high AND n > 0").select("bucket", "n")
        chosen = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / leaders)) == 0
        members = staged(members.join(open_buckets, "bucket").withColumn("leads", ~F.col("led") & chosen).drop("n"), "near-members")
        if members.isEmpty():
            return components
        near = _similar(members.filter("NOT led"), members.filter("leads"), percent)
        found = confirmed(near.select("a", "b").distinct())
        news = None
        if not found.isEmpty():
            known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
            news = components = staged(connected_components(known.unionByName(found)), "near-components")
        members = members.withColumn("led", F.col("led") | F.col("leads")).drop("leads")
        leaders *= 16


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document. `docs`: doc_id, text.

    A component is named by its smallest doc_id, and that document is kept.
    """
    docs = docs.select("doc_id", "text")
    signed = staged(docs.select("doc_id", _signatures(text_or_empty("text")).alias("s")).select("doc_id", "s.*"), "near-signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set).agg(F.min("doc_id").alias("id"))
    classes = staged(classes, "near-classes")
    firsts = signed.select("doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch").join(
        classes.withColumnRenamed("id", "doc_id"), ["doc_id", *same_set], "left_semi"
    )
    firsts = firsts.select(F.col("doc_id").alias("id"), "n_shingles", "bands", "sketch").dropDuplicates(["id"])
    components = link_similar(firsts, docs, percent)
    named = classes.join(components, F.col("id") == F.col("node"), "left").select(*same_set, F.coalesce("component", "id").alias("component"))
    grouped = signed.select("doc_id", *same_set).join(named, same_set, "left")
    component: Column = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    grouped = grouped.select("doc_id", "n_shingles", component.alias("component_id"))
    return grouped.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
