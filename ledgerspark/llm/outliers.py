"""Quality rules: fixed base rules, then robust multivariate outliers per language and source.

Each text becomes a vector of transformed statistics (word length, symbols, repeated lines and
words). Per group, the minimum covariance determinant estimate describes the bulk of the texts:
starting from medians, concentration steps take the mean and covariance of the share of rows
nearest to the last estimate. All steps are grouped aggregates over every row. A text is rejected
when its squared Mahalanobis distance exceeds the chi-square quantile.

Defined cases: a null or empty text has no words and fails the base rules. Groups with few texts
are judged together with the other small groups of their language; where even those are few,
the base rules alone decide. Null languages and sources are groups of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .common import staged
from .text_stats import COUNTS, count_text

#: Standard deviation added to each statistic. Most texts have no symbols or repeats at all, so without it one would be an outlier.
_SPREAD = {"word_length": 0.03, "symbols": 0.1, "lines": 0.1, "repeats": 0.2}
_SIZE = len(_SPREAD)


def _chi2_cdf(x: float, freedom: int) -> float:
    """Chi-square distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))


def _chi2_quantile(p: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_cdf(middle, freedom) < p else (low, middle)
    return low


def statistics() -> list[Column]:
    """The transformed statistics of a text with words, from its counts."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log(F.greatest("word_chars", F.lit(1)) / words),
        F.sqrt(F.col("n_symbols") / words),
        F.sqrt(F.col("n_dup_lines") / words),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def _inverse(covariances: pa.Array) -> pa.Array:
    floor = np.diag(np.square(list(_SPREAD.values())))
    inverses = [np.linalg.inv(np.reshape(c, (_SIZE, _SIZE)) + floor).ravel().tolist() for c in covariances.to_pylist()]
    return pa.array(inverses, pa.list_(pa.float64()))


def _distances(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Rows with their squared distance `d2` from their group's estimate."""
    gaps = [F.col(f"s{i}") - F.col("centre")[i] for i in range(_SIZE)]
    d2 = sum(gaps[i] * gaps[j] * F.col("precision")[i * _SIZE + j] for i in range(_SIZE) for j in range(_SIZE))
    return rows.join(model, "group").withColumn("d2", d2)


def robust_estimates(rows: DataFrame, share: float = 0.75, steps: int = 5) -> DataFrame:
    """Per group, the centre and inverse covariance of its most concentrated `share` of rows.

    `rows`: group, s0, s1, ... (statistics). The start is the medians with the spread of the
    middle half; each step keeps the nearest rows and estimates anew.
    """
    each = [f"s{i}" for i in range(_SIZE)]
    quartiles = rows.groupBy("group").agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in each])
    spread = [(F.col(c)[2] - F.col(c)[0]) / 1.349 for c in each]
    cells = [spread[i] * spread[i] if i == j else F.lit(0.0) for i in range(_SIZE) for j in range(_SIZE)]
    model = quartiles.select("group", F.array(*[F.col(c)[1] for c in each]).alias("centre"), F.array(*cells).alias("covariance"))
    # The nearest share of a normal group varies less than the whole group by this factor.
    factor = share / _chi2_cdf(_chi2_quantile(share, _SIZE), _SIZE + 2)
    for _ in range(steps):
        model = staged(model.select("group", "centre", _inverse("covariance").alias("precision")), "outlier-model")
        measured = _distances(rows, model).select("group", "d2", *each)
        limits = measured.groupBy("group").agg(F.percentile_approx("d2", share, 1000).alias("limit"))
        near = measured.join(limits, "group").filter("d2 <= limit")
        cells = [F.covar_pop(a, b) * factor for a in each for b in each]
        model = near.groupBy("group").agg(F.array(*[F.avg(c) for c in each]).alias("centre"), F.array(*cells).alias("covariance"))
    return staged(model.select("group", "centre", _inverse("covariance").alias("precision")), "outlier-model")


def judge_texts(docs: DataFrame, quantile: float = 0.9999, least_rows: int = 50) -> DataFrame:
    """Counts, base rules and verdict of every text. `docs`: doc_id, text, lang, source.

    Adds the counts of `text_stats`, base_failed (under 50 words, or more than half of them
    repeated), distance (null where not measured) and kept.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = docs.select("doc_id", "lang", "source", count_text("text").alias("c")).select("doc_id", "lang", "source", "c.*")
    rows = staged(counted.withColumn("base_failed", failed), "text-counts")
    passed = F.when(~F.col("base_failed"), 1)
    groups = rows.groupBy("lang", "source").agg(F.count(passed).alias("n"))
    groups = groups.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        F.when(F.col("n") >= least_rows, F.to_json(F.struct("lang", "source"))).otherwise(F.to_json(F.struct("lang"))).alias("group"),
    )
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    rows = rows.join(groups, same).select("doc_id", *COUNTS, "base_failed", "group", *[s.alias(f"s{i}") for i, s in enumerate(statistics())])
    fit = staged(rows.filter("NOT base_failed").select("group", *[f"s{i}" for i in range(_SIZE)]), "outlier-rows")
    large = fit.groupBy("group").agg(F.count("*").alias("n")).filter(F.col("n") >= least_rows).select("group")
    model = robust_estimates(fit.join(large, "group", "left_semi"))
    centre = model.select(F.col("group").alias("_group"), "centre", "precision")
    gaps = [F.col(f"s{i}") - F.col("centre")[i] for i in range(_SIZE)]
    d2 = sum(gaps[i] * gaps[j] * F.col("precision")[i * _SIZE + j] for i in range(_SIZE) for j in range(_SIZE))
    judged = rows.join(centre, F.col("group") == F.col("_group"), "left").withColumn("distance", d2)
    inside = F.coalesce(F.col("distance") <= _chi2_quantile(quantile, _SIZE), F.lit(True))
    return judged.select("doc_id", *COUNTS, "base_failed", "distance", (~F.col("base_failed") & inside).alias("kept"))
