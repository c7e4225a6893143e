"""Mixing sources to target weights by systematic sampling.

A source's target divided by its size is the expected number of copies of each of its documents.
Walking through a source, the running sum of expected copies plus one random offset grows from
document to document, and a document is emitted once for each integer that the sum crosses on
it. Neighbours are of similar size, so the sizes taken come close to the target as well.

The walk needs no task that sees a whole source: documents fall into size classes and parts of
those, the parts are counted, and a document's place is its part's start plus its row number.

Defined cases: a null source is a source of its own and comes last; documents of size 0 are walked
over like others; sources without any words have target 0. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

#: Size classes are an eighth of a doubling wide; each is split into so many parts.
_CLASSES, _PARTS = 8.0, 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: float = 3) -> DataFrame:
    """Target of each source: the total of all sizes shared by weight, at most `most_copies` times the source.

    `sizes` has one row per source: source, source_size. Sources take `weights` in turn, by code
    point. What a capped source leaves is shared by weight among the others until none is above
    its cap. With sources by rising cap per weight, the level (share per unit of weight) is that
    of the first source which stays below its cap, and it is the greatest of all levels.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(most_copies))).alias("cap"),
    )
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / weight_left)
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: float = 3, seed: int = 17
) -> DataFrame:
    """Copies of each document in the mix. `docs`: doc_id, source, size.

    Adds source_size, target (of the source) and copies (0 to `most_copies`). The same rows and
    seed give the same copies on every run.
    """
    size = F.coalesce("size", F.lit(0)).cast("long")
    rows = staged(
        docs.select(
            "doc_id", "source", size.alias("size"),
            F.floor(F.log2(size + 1.0) * _CLASSES).cast("int").alias("class"),
            F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_PARTS)).cast("int").alias("part"),
        ),
        "mix-rows",
    )
    parts = rows.groupBy("source", "class", "part").agg(F.count("*").alias("n"), F.sum("size").alias("part_size"))
    parts = staged(parts, "mix-parts")
    targets = source_targets(
        parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, most_copies
    )
    earlier = Window.partitionBy("source").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "source", "class", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    starts = (
        starts.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select(
            F.col("source").alias("_source"), F.col("class").alias("_class"), F.col("part").alias("_part"),
            "start", "source_size", "target", rate.alias("rate"), offset.alias("offset"),
        )
    )
    walk = Window.partitionBy("source", "class", "part").orderBy("size", F.xxhash64("doc_id"), "doc_id")
    at = F.col("start") + F.col("place")
    copies = F.floor(at * F.col("rate") + F.col("offset")) - F.floor((at - 1) * F.col("rate") + F.col("offset"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    return (
        rows.withColumn("place", F.row_number().over(walk))
        .join(starts, same & (F.col("class") == F.col("_class")) & (F.col("part") == F.col("_part")))
        .select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))
    )


def emit_copies(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as `copies` (doc_id, copies) says, with its own columns."""
    drawn = copies.filter("copies > 0").select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    repeated = docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("_id")))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)
