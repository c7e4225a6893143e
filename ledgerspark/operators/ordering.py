"""Order-dependent operators: latest or first row per key, fill-down, row numbering.

None of them sends a whole key, file or sheet to one task when that can be avoided:
`latest_per_key` and `first_per_key` are aggregates (by sorting) with map-side partial
aggregation, and `forward_fill` works in bounded blocks of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick) -> DataFrame:
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    out = df.groupBy(*keys).agg(pick(packed).alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in order + rest]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The whole row with the greatest `order` tuple per key, nulls in other columns included.

    Ties on `order` fall to the greater remaining columns, so the result is deterministic.
    """
    return _pick_per_key(df, list(keys), list(order), F.max)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The whole row with the least `order` tuple per key."""
    return _pick_per_key(df, list(keys), list(order), F.min)


def upsert_latest(history: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Union of stored and new rows where the newest whole row per key wins."""
    both = history.unionByName(updates, allowMissingColumns=True)
    return latest_per_key(both, keys, order)


def union_keep_first(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union of frames in order of precedence; per key the row of the earliest frame wins."""
    ranked = [f.withColumn("_source_rank", F.lit(i)) for i, f in enumerate(frames)]
    both = ranked[0]
    for f in ranked[1:]:
        both = both.unionByName(f, allowMissingColumns=True)
    return first_per_key(both, keys, ["_source_rank"]).drop("_source_rank")


def forward_fill(
    df: DataFrame,
    cols: Sequence[str],
    partition: Sequence[str],
    order: str,
    block_size: int = 4096,
) -> DataFrame:
    """Carry the last non-null value of each column down, within `partition`, in `order`.

    `order` must be a whole-number column (a row or line number). Rows are cut into blocks of
    `block_size` consecutive numbers: the fill inside a block is a window over that block only,
    and the value carried into a block comes from a small per-block summary. So a huge sheet
    never lands in one task.
    """
    cols = list(cols)
    partition = list(partition)
    blocked = df.withColumn("_block", F.floor(F.col(order) / block_size))
    # Last non-null value of each column within each block.
    summary = blocked.groupBy(*partition, "_block").agg(
        *[
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}")
            for c in cols
        ]
    )
    # Value carried into each block: the last non-null of all earlier blocks.
    w_blocks = Window.partitionBy(*partition).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *partition,
        "_block",
        *[F.last(f"_last_{c}", ignorenulls=True).over(w_blocks).alias(f"_in_{c}") for c in cols],
    )
    w_rows = (
        Window.partitionBy(*partition, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = blocked.join(carried, on=[*partition, "_block"], how="left")
    for c in cols:
        filled = filled.withColumn(c, F.coalesce(F.last(c, ignorenulls=True).over(w_rows), F.col(f"_in_{c}")))
    return filled.drop("_block", *[f"_in_{c}" for c in cols])


def number_rows(df: DataFrame, partition: Sequence[str], order: Sequence[str | Column], name: str = "ordinal") -> DataFrame:
    """1-based position of each row within its partition, in order."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
