"""Document fingerprints by winnowing, from Spark's own functions alone.

A text is a sequence of pieces: its words, and of a word of over eight characters every eight
neighbouring ones, from each position on. Text without spaces is such a word, so its pieces do not
depend on where a passage starts. Each run of `gram` pieces has a hash, and of every `window`
neighbouring hashes the smallest is kept, the rightmost among equals, with its position. Two texts
that share `gram + window - 1` pieces in a row therefore share a kept hash, wherever the run stands.

A kept value is one number: 32 bits of hash, then the position counted down from the top, so that
the smallest number is the smallest hash furthest to the right.

Defined cases: a null text counts as empty and has no fingerprints; a text of fewer than `gram`
pieces has one, of all its pieces; columns named like the result are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import staged, text_or_empty

_CHARACTER = r"[^\x20\x09-\x0D]"
#: The first group is a piece. A match takes one character, or all when the piece ends its word.
PIECE_PATTERN = rf"(?=({_CHARACTER}{{1,8}})){_CHARACTER}(?:{_CHARACTER}{{0,7}}+(?!{_CHARACTER}))?"
_POSITION_BITS = 31
_LAST = (1 << _POSITION_BITS) - 1


def winnow(docs: DataFrame, text: str, out: str, gram: int = 3, window: int = 8) -> DataFrame:
    """Add the kept values of a text column as an array column `out`; `window` is a power of two."""
    pieces = F.regexp_extract_all(text_or_empty(text), F.lit(PIECE_PATTERN), F.lit(1))
    docs = docs.withColumn(out, F.transform(pieces, lambda p: F.xxhash64(p)))
    hashes = F.col(out)

    def kept_value(_: Column, i: Column) -> Column:
        run = F.xxhash64(*[F.get(hashes, i + j) for j in range(gram)])
        return F.shiftleft(run.bitwiseAND(F.lit(0xFFFFFFFF)), _POSITION_BITS).bitwiseOR(F.lit(_LAST) - i)

    runs = F.when(F.size(hashes) == 0, hashes).otherwise(F.slice(hashes, 1, F.greatest(F.size(hashes) - (gram - 1), F.lit(1))))
    docs = docs.withColumn(out, F.transform(runs, kept_value))
    n_runs = F.size(out)
    # Minima of 2, 4, 8, ... neighbours, each from two of the last; `least` passes over what lies beyond the end.
    reach = 1
    docs = docs.withColumn("_n_runs", n_runs)
    while reach < window:
        values, step = F.col(out), reach
        docs = docs.withColumn(out, F.transform(values, lambda v, i: F.least(v, F.get(values, i + step))))
        reach *= 2
    whole = F.slice(out, 1, F.greatest(F.col("_n_runs") - (window - 1), F.lit(1)))
    return docs.withColumn(out, F.array_distinct(whole)).drop("_n_runs")


def kept_hashes(values: str | Column) -> Column:
    """The hashes of kept values, in text order."""
    return F.transform(values, lambda v: F.shiftright(v, _POSITION_BITS))


def kept_positions(values: str | Column) -> Column:
    """The positions (of pieces, from 0) of kept values."""
    return F.transform(values, lambda v: F.lit(_LAST) - v.bitwiseAND(F.lit(_LAST)))


def likeness(a: Column, b: Column) -> Column:
    """Share of hashes that two fingerprints have in common, from 0 to 1; 1 for two empty ones."""
    a, b = F.array_distinct(a), F.array_distinct(b)
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def with_next(docs: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """Add `next_<column>` of the row with the next greater doc_id; the last row takes the first one's.

    Rows are cut into ranges of ids by approximate quantiles and sorted within each. The first row of
    each range also visits the range before, where it follows the last row. Rows with equal ids follow
    each other.
    """
    ids = staged(docs.select("doc_id"), "ordered-ids")
    ranges = ranges or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(ids.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []))
    place = F.lit(0)
    if cuts:
        place = F.coalesce(F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= F.col("doc_id"))), F.lit(0))
    # One row per range: the range that its first row visits.
    firsts = sorted((r[0], r[1]) for r in ids.groupBy(place.alias("range")).agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id"))["doc_id"]).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    visited = F.lit(before.pop(None, None)).cast("int")
    if before:
        visited = F.when(F.col("doc_id").isNull(), visited).otherwise(F.get(F.map_values(F.map_filter(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), lambda k, _: k == F.col("doc_id"))), F.lit(0)))
    visits = F.when(visited.isNotNull(), F.array(F.struct(visited.alias("range"), F.lit(True).alias("guest")))).otherwise(F.array())
    home = F.array(F.struct(place.alias("range"), F.lit(False).alias("guest")))
    placed = docs.withColumn("_at", F.explode(F.concat(home, visits)))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", "doc_id")
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return placed.withColumns(following).filter("NOT _at.guest").drop("_at")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, with their likeness. `docs`: doc_id, text.

    The edited text has its last half replaced by the beginning of the next document (the first one
    after the last). `kept` and `edited_kept` are hashes of 32 bits, in text order.
    """
    docs = docs.select("doc_id", text_or_empty("text").alias("text"))
    marked = winnow(docs, "text", "kept").withColumn("kept", _narrow("kept"))
    edited = with_next(marked, ["text", "kept"]).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    start = F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int"))
    edited = edited.withColumn("edited", F.concat(start, F.substring("next_text", F.lit(1), half))).drop("text", "next_text")
    edited = winnow(edited, "edited", "edited_kept").withColumn("edited_kept", _narrow("edited_kept"))
    near = {"near_edited": likeness(F.col("kept"), F.col("edited_kept")), "near_next": likeness(F.col("kept"), F.col("next_kept"))}
    return edited.withColumns(near).select("doc_id", "n_chars", "edited", "kept", "edited_kept", *near)


def _narrow(values: str) -> Column:
    """Hashes of kept values as signed 32-bit numbers."""
    return F.transform(kept_hashes(values), lambda h: (h - F.lit(1 << 31)).cast("int"))
