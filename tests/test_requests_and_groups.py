"""Trade requests of the caller's choice, and groups of unknown faces."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import connected_components
from ledgerspark.plans import faces


def reachable(n: int, links) -> list[int]:
    """Smallest node that each of `n` nodes reaches."""
    least = list(range(n))
    while True:
        before = list(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return least


def test_components_of_chains_stars_and_rings(spark):
    rng = np.random.default_rng(2)
    order = rng.permutation(400).tolist()
    links = [(order[i], order[i + 1]) for i in range(150)] + [(order[200], x) for x in order[201:300]] + [(order[300 + i], order[300 + (i + 1) % 50]) for i in range(50)]
    found = dict(connected_components(spark.createDataFrame(links + links[:9] + [(order[399], order[399])], "a long, b long")).collect())
    assert found == {i: c for i, c in enumerate(reachable(400, links)) if any(i in link for link in links)}


def test_groups_of_faces_equal_those_of_all_pairs(spark):
    """People as clouds of faces, a chain whose ends lie far apart, two clouds that one pair of faces joins, and loners."""
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.13, (30, 128))
    vectors = [c + rng.normal(0, 0.02, 128) for c in centres for _ in range(rng.integers(1, 9))]
    step = np.eye(128)[0] * 0.45
    vectors += [3 * np.eye(128)[1] + i * step for i in range(12)] + [-3 * np.eye(128)[2] + i * 1.02 * step * 1.09 for i in range(3)]
    vectors = np.array(vectors)
    away = np.sqrt(((vectors[:, None] - vectors[None]) ** 2).sum(2))
    wanted = reachable(len(vectors), np.argwhere(away <= 0.5).tolist())
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>").repartition(4)
    rows = faces.group_faces(table).collect()
    least = {g: min(r.id for r in rows if r.group == g) for g in {r.group for r in rows}}
    assert [least[r.group] for r in sorted(rows, key=lambda r: r.id)] == wanted


def test_links_that_hashing_misses_are_found(spark, monkeypatch):
    monkeypatch.setattr(faces, "approx_pairs_within", lambda p, g, t: faces.exact_pairs_within(p, g, t).filter("item_id % 3 = 0 AND gallery_item_id % 3 = 0"))
    test_groups_of_faces_equal_those_of_all_pairs(spark)


def test_unknown_faces_of_all_images(spark, sf001):
    items, people = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("face_items", "people"))
    unknown = faces.match_probe_faces(items, people).filter("status = 'unknown'").select("item_id", "position")
    rows = faces.probe_faces(items).join(unknown, ["item_id", "position"]).orderBy("item_id", "position").collect()
    vectors = np.array([r.vector for r in rows])
    squares = (vectors**2).sum(1)
    near = squares[:, None] + squares[None] - 2 * vectors @ vectors.T <= 0.25
    groups = reachable(len(rows), np.argwhere(near).tolist())
    wanted = {
        (r.item_id, r.position): (rows[g].item_id, rows[g].position, groups.count(g), len({rows[i].item_id for i, h in enumerate(groups) if h == g}))
        for r, g in zip(rows, groups, strict=True)
    }
    assert {(r[0], r[1]): tuple(r[3:]) for r in faces.group_unknown_faces(items, people).collect()} == wanted


def test_faces_of_different_blocks_are_compared(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(0, 0.1, (40, 128))
    vectors = np.array([c + rng.normal(0, 0.02, 128) for c in centres for _ in range(5)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    probes = table.select(F.col("id").alias("item_id"), F.lit(1).alias("position"), "vector")
    gallery = table.select(F.col("id").alias("gallery_item_id"), F.lit("").alias("label"), "vector")
    found = {(r.item_id, r.gallery_item_id) for r in faces.exact_pairs_within(probes, gallery, 0.5, block=30).collect()}
    away = np.sqrt(((vectors[:, None] - vectors[None]) ** 2).sum(2))
    assert found == {(a, b) for a, b in np.argwhere(away <= 0.5).tolist()}


def test_few_unlike_faces_are_measured_in_the_approximate_search(spark, monkeypatch):
    vectors = np.random.default_rng(7).normal(0, 0.09, (1500, 128)).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<double>")
    probes = table.select(F.col("id").alias("item_id"), F.lit(1).alias("position"), "vector")
    gallery = table.select(F.col("id").alias("gallery_item_id"), F.lit("").alias("label"), "vector")
    # Every pair that is measured counts as near.
    monkeypatch.setattr(faces, "euclidean_distance", lambda a, b: F.lit(0.0))
    assert 1500 <= faces.approx_pairs_within(probes, gallery, 0.5).count() < 1600


def test_a_block_of_faces_is_scored_in_little_memory():
    rng = np.random.default_rng(5)
    vectors = list(rng.normal(0, 0.1, (3000, 128)))
    probes = pd.DataFrame({"item_id": range(3000), "position": 1, "vector": vectors, "radius": 0.0})
    gallery = pd.DataFrame({"gallery_item_id": range(3000), "label": "a", "enrolled": vectors, "enrolled_radius": 0.0})
    tracemalloc.start()
    try:
        pairs = faces._score_block(0.5)(probes, gallery)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (pairs["item_id"] == pairs["gallery_item_id"]).all() and len(pairs) == 3000
    assert most < 100e6
