"""Byte-balanced shards by histogram sort.

Rows are ordered by a 64-bit key: 40 bits of the text's hash, then 24 bits of the id's hash, so
equal texts stand together. The boundaries between shards start as the whole key range. Each
step cuts the range around every open boundary into 256 probes, counts the exact bytes below
each probe over all partitions in one small aggregate, and keeps the probe range in which the
wanted share falls. A boundary is settled when a probe meets the tolerance. As probes fall between
texts first, a group of equal texts is cut only where it is larger than the tolerance allows.
The rows then get their shard by comparing keys, and move once.

Defined cases: a null size counts as 0; an empty table gives an empty result; repeated ids are
separate rows. With fewer rows than shards, some shards stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import staged, text_or_empty

_BITS, _LOW, _TIE_BITS = 8, -(1 << 63), 24


def shard_key(text: str, row_id: str) -> Column:
    """Order of rows for sharding: equal texts together, in an even random order otherwise."""
    group = F.shiftleft(F.shiftright(F.xxhash64(text_or_empty(text)), _TIE_BITS), _TIE_BITS)
    return group.bitwiseOR(F.xxhash64(row_id).bitwiseAND(F.lit((1 << _TIE_BITS) - 1)))


def find_splitters(rows: DataFrame, n_shards: int, tolerance: float) -> list[int]:
    """Lowest key of each shard but the first. `rows`: shard_key, size; read once for each step."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = total / n_shards
    # Of each open boundary: the lowest key and the bytes below its range, which is 2^bits keys wide.
    open_at = {i: (_LOW, 0) for i in range(1, n_shards)}
    settled: dict[int, int] = {}
    bits = 64
    while open_at and bits and total:
        bits -= _BITS
        key = F.col("shard_key")
        ranges = sorted({low for low, _ in open_at.values()})
        where, probe = F.lit(None).cast("long"), F.shiftright(key, bits)
        for low in reversed(ranges):
            where = F.when((key >= F.lit(low)) & (key <= F.lit(low + (1 << bits + _BITS) - 1)), F.lit(low)).otherwise(where)
        counted: dict[int, list[tuple[int, int, int]]] = {}
        found = rows.select(where.alias("low"), probe.alias("probe"), "size").filter("low IS NOT NULL")
        for r in found.groupBy("low", "probe").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
            counted.setdefault(r["low"], []).append((r["probe"] << bits, r["size"], r["n"]))
        for i, (low, below) in list(open_at.items()):
            wanted = i * share
            for start, size, n in sorted(counted[low]):
                if below + size >= wanted:
                    break
                below += size
            nearest, end = min((wanted - below, start), (below + size - wanted, start + (1 << bits)))
            if nearest <= tolerance * share or n == 1 or not bits:
                settled[i] = end
                del open_at[i]
            else:
                open_at[i] = (start, below)
    return [settled.get(i, _LOW) for i in range(1, n_shards)]


def shard_by_bytes(rows: DataFrame, n_shards: int, tolerance: float = 0.01, runs: int = 64) -> DataFrame:
    """Add `shard` (from 0) and `slot` (gapless from 0 in each shard).

    `rows` has `shard_key` and `size` besides the columns to keep. The bytes of every shard come
    within twice `tolerance` of the mean, or as near as single rows allow. Slots are numbered in
    `runs` parts of each shard at once, so no task holds a whole shard.
    """
    keys = staged(rows.select("shard_key", F.coalesce("size", F.lit(0)).cast("long").alias("size")), "shard-keys")
    splitters = find_splitters(keys, n_shards, tolerance)
    shard = F.lit(0)
    for splitter in splitters:
        # A splitter one above the largest key leaves nothing to the right of it.
        shard = shard + (F.col("shard_key") >= F.lit(splitter)).cast("int") if splitter < 1 << 63 else shard
    run = F.pmod(F.xxhash64("shard_key"), F.lit(runs)).cast("int")
    in_order = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = keys.groupBy(shard.alias("shard"), run.alias("_run")).agg(F.count("*").alias("n"))
    starts = starts.select("shard", "_run", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("_start"))
    others = [c for c in rows.columns if c not in ("shard_key", "size")]
    numbered = Window.partitionBy("shard", "_run").orderBy("shard_key", "size", *others)
    return (
        rows.withColumns({"shard": shard, "_run": run})
        .withColumn("_place", F.row_number().over(numbered))
        .join(starts, ["shard", "_run"])
        .withColumn("slot", F.col("_start") + F.col("_place") - 1)
        .drop("_run", "_place", "_start", "shard_key")
    )

