"""Array expressions for embedding vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def euclidean_distance(a, b) -> Column:
    """Euclidean distance between two equal-length double arrays."""
    sq = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def match_score(distance) -> Column:
    """Unclamped similarity score: (1 - distance) * 100."""
    return (F.lit(1.0) - _col(distance)) * 100.0


def dot(a, b) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
