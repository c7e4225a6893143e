"""Quality classifier: evidence of the text combined with what its site is like.

A logistic model gives each document its own evidence of being acceptable, that is of good quality
and not toxic. It looks at the shape of the text and at words and word beginnings that labelled
bad documents have far more often than others. Sites then shift that evidence: the share of
acceptable documents is estimated per host and per path by empirical Bayes, where a path with few
documents leans on its host and a host with few on the whole corpus, and how much they lean
follows from how much sites differ. A document is kept if its posterior probability reaches the
threshold.

Only the logistic model is fitted on a sample, of at most `most_labels` labelled documents. Site
shares come from all documents.

Defined cases: a null or empty text has neutral evidence of its shape and is judged like others;
null hosts and paths are sites of their own; labels with a null are left out, of several labels of
a document the worst counts. Without labels of both kinds every document is kept. An empty table gives an
empty result.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import release_memory, staged, text_or_empty
from .text_stats import text_counts

_WORD = re.compile(r"\w+")
_CAPITALS = bytes(range(65, 91))
#: Letters of a word's beginning that count as a sign besides the word itself; compounds and endings share it.
_BEGINNING = 4
_MOST_SIGNS = 5000


@dataclass(frozen=True)
class TextModel:
    """Logistic model of the probability that a document is acceptable."""

    signs: dict[str, float]
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    base_rate: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Log odds of being acceptable."""
        return np.clip((features - self.centre) / self.scale @ self.weights[1:] + self.weights[0], -30, 30)


def text_features(text: str, signs: dict[str, float]) -> list[float]:
    """Signs of bad documents in the text and the shape of the text."""
    n_words, characters, symbols, lines, repeats = text_counts(text)
    words = set(_WORD.findall(text.lower()))
    found = (words | {w[:_BEGINNING] + "*" for w in words}) & signs.keys()
    raw = text.encode()
    n = max(1, n_words)
    return [
        min(sum(signs[s] for s in found), 8.0),
        min(math.sqrt(symbols / n), 1.0),
        math.sqrt((len(raw) - len(raw.translate(None, _CAPITALS))) / max(1, characters)),
        math.sqrt(min(lines / n, 1.0)),
        (repeats / n) ** 2,
        math.log(max(1, characters) / n),
    ]


def _find_signs(sample: DataFrame) -> dict[str, float]:
    """Words and word beginnings with their log odds of standing in a bad document. `sample`: text, good."""
    totals = sample.agg(F.sum((~F.col("good")).cast("long")), F.count("*")).first()
    bad, n = totals[0] or 0, totals[1]
    if not 0 < bad < n:
        return {}
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0)))
    begun = F.transform(words, lambda w: F.concat(F.substring(w, 1, _BEGINNING), F.lit("*")))
    signs = sample.select("good", F.explode(F.array_distinct(F.concat(words, begun))).alias("sign"))
    counts = signs.groupBy("sign").agg(F.sum((~F.col("good")).cast("double")).alias("bad"), F.count("*").cast("double").alias("n"))
    expected = F.col("n") * (bad / n)
    score = (F.col("bad") - expected) / F.sqrt(expected * (1 - bad / n))
    odds = F.log((F.col("bad") + 0.5) / (F.col("n") - F.col("bad") + 0.5) * ((n - bad) / bad))
    # More documents bring more words, some of which stand out by chance: the bar rises with them.
    found = counts.filter(score >= math.log2(n) / 2).select("sign", odds.alias("odds"), score.alias("score"))
    return {r["sign"]: r["odds"] for r in found.orderBy(F.desc("score"), "sign").limit(_MOST_SIGNS).collect() if r["odds"] > 1}


def _fit_logistic(x: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (constant first) by Newton's method with a ridge penalty."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([0.0] + [ridge] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + penalty + 1e-9 * np.eye(len(weights)), x.T @ (good - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_text_model(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> TextModel | None:
    """Fit on at most `most_labels` labelled documents, chosen by a hash of their id.

    `docs`: doc_id, text; `labels`: doc_id, quality, toxic. None if the labels are all of one kind.
    """
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    chosen = labels.groupBy("doc_id").agg(F.min(good).alias("good")).filter("doc_id IS NOT NULL AND good IS NOT NULL")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    # At most `most_labels` ids: small enough to send to all executors.
    sample = staged(docs.select("doc_id", text_or_empty("text").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "good"), "labelled-texts")
    signs = _find_signs(sample)
    rows = sample.select(_features(F.col("text"), signs).alias("x"), "good").collect()
    good = np.array([r["good"] for r in rows], float)
    if not 0 < good.sum() < len(good):
        return None
    x = np.array([r["x"] for r in rows])
    centre, scale = x.mean(0), x.std(0) + 1e-3
    return TextModel(signs, centre, scale, _fit_logistic((x - centre) / scale, good), float(good.mean()))


def _features(text: Column, signs: dict[str, float]) -> Column:
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t or "", signs) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return features(text)


def text_evidence(text: str | Column, model: TextModel) -> Column:
    """Log odds that a document is acceptable, from its text alone."""

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        features = np.array([text_features(t or "", model.signs) for t in texts.to_pylist()]).reshape(-1, len(model.centre))
        release_memory()
        return pa.array(model.evidence(features))

    return evidence(text)


def _strength(groups: DataFrame, parent: str) -> float:
    """Documents that a prior is worth, from how far the shares of groups spread beyond chance."""
    noise = F.col(parent) * (1 - F.col(parent))
    r = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col(parent), F.lit(2))).alias("spread"),
        F.sum(noise).alias("chance"), F.sum(F.col("n") * noise).alias("noise"), F.sum("n").alias("n"),
    ).first()
    between = ((r["spread"] or 0) - (r["chance"] or 0)) / (r["n"] or 1)
    within = (r["noise"] or 0) / (r["n"] or 1)
    return min(max(within / between - 1, 1.0), 1e6) if between > 0 else 1e6


def site_shares(scored: DataFrame) -> DataFrame:
    """Share of acceptable documents of each host and path. `scored`: host, path, p (from the text alone)."""
    paths = staged(scored.groupBy("host", "path").agg(F.sum("p").alias("good"), F.count("*").alias("n")), "site-paths")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    hosts = hosts.withColumn("all", F.lit(total or 0.5))
    strength = _strength(hosts, "all")
    hosts = hosts.select(F.col("host").alias("_host"), ((F.col("good") + strength * F.col("all")) / (F.col("n") + strength)).alias("host_share"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    strength = _strength(paths, "host_share")
    share = (F.col("good") + strength * F.col("host_share")) / (F.col("n") + strength)
    return paths.select("host", "path", "host_share", share.alias("path_share"))


def classify(docs: DataFrame, labels: DataFrame, host: str, path: str, threshold: float = 0.5, most_labels: int = 20_000) -> DataFrame:
    """All documents with `evidence`, `path_share`, `posterior` and `accepted`. `docs`: doc_id, text, host, path."""
    model = fit_text_model(docs, labels, most_labels)
    if model is None:
        return docs.withColumns({"evidence": F.lit(0.0), "path_share": F.lit(1.0), "posterior": F.lit(1.0), "accepted": F.lit(True)})
    own = text_evidence("text", model)
    sites = site_shares(docs.select(F.col(host).alias("host"), F.col(path).alias("path"), (1 / (1 + F.exp(-own))).alias("p")))
    sites = staged(sites.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "path_share"), "site-shares")
    same = F.col(host).eqNullSafe(F.col("_host")) & F.col(path).eqNullSafe(F.col("_path"))
    share = F.greatest(F.least("path_share", F.lit(0.999)), F.lit(0.001))
    odds = F.col("evidence") + F.log(share / (1 - share)) - math.log(model.base_rate / (1 - model.base_rate))
    posterior = 1 / (1 + F.exp(-odds))
    judged = docs.drop("evidence", "path_share", "posterior", "accepted").withColumn("evidence", own)
    return (
        judged.join(sites, same, "left").drop("_host", "_path")
        .withColumn("posterior", posterior).withColumn("accepted", F.col("posterior") >= threshold)
    )
