"""Mixing, sharding, archives, the classifier and the pipeline on small tables and the corpus folders."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerspark.llm import mixing, quality, sharding, warc
from ledgerspark.llm.common import read_table
from ledgerspark.session import work_dir


def brute_targets(sizes: dict, weights=(1, 2, 3)) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    targets, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not over:
            return targets | {s: level * weight[s] for s in free}
        targets |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free -= over
    return targets


def test_mix_meets_targets(spark):
    docs = [(i, s, 5 + i * 7919 % 300) for s, n in (("a", 3000), ("b", 40), ("é", 700), (None, 400), ("z", 5)) for i in range(n)]
    docs = [(k, s, size) for k, (_, s, size) in enumerate(docs)] + [(99999, "zero", None), (99998, "zero", 0)]
    df = spark.createDataFrame(docs, "doc_id long, source string, size long").repartition(6)
    rows = mixing.mix_sources(df).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    expected = brute_targets(sizes)
    assert len(rows) == len(docs)
    for s in sizes:
        assert abs(targets[s] - expected[s]) < 1e-6 * max(1, expected[s])
        assert abs(taken[s] - targets[s]) <= max(305 * 2, 0.01 * targets[s])
    again = mixing.mix_sources(df.repartition(3)).collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in rows}
    mixed = mixing.emit_copies(df, spark.createDataFrame(rows))
    assert mixed.count() == sum(r["copies"] for r in rows)


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    docs = [(i, f"text {i}" if i % 3 else "the same text", 50 + i % 90) for i in range(20000)]
    rows = spark.createDataFrame(docs, "doc_id long, text string, size long").withColumn("shard_key", sharding.shard_key("text", "doc_id")).drop("text")
    shards = defaultdict(list)
    for r in sharding.shard_by_bytes(rows, 7).collect():
        shards[r["shard"]].append((r["slot"], r["size"]))
    mean = sum(d[2] for d in docs) / 7
    assert sorted(shards) == list(range(7))
    for found in shards.values():
        assert sorted(s for s, _ in found) == list(range(len(found)))
        assert abs(sum(size for _, size in found) - mean) <= 0.02 * mean


def test_groups_of_equal_texts_share_a_shard(spark):
    docs = [(i, f"text {i // 4}", 100) for i in range(8000)]
    rows = spark.createDataFrame(docs, "doc_id long, text string, size long").withColumn("shard_key", sharding.shard_key("text", "doc_id"))
    shards = sharding.shard_by_bytes(rows, 5).groupBy("text").agg(F.count_distinct("shard").alias("n"))
    assert shards.filter("n > 1").count() == 0


def test_shards_of_few_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 10), (2, None), (2, 10)], "doc_id long, size long").withColumn("shard_key", F.xxhash64("doc_id"))
    assert sharding.shard_by_bytes(rows, 24).count() == 3
    assert sharding.shard_by_bytes(rows.limit(0), 24).count() == 0


def test_archives_round_trip(spark):
    long, other = "<p>" + "é" * 80, "<p>" + "other " * 40
    pages = [(i, f"http://a.example/{i}", f"<html>page {i} " + "text " * (i % 50)) for i in range(300)]
    pages += [(1000, "u", long), (1001, None, long), (900, "u\r\nX: y", long), (None, "n", long), (1002, "u", None), (1003, "u", ""), (1004, "u", "short"), (1005, "u", "short")]
    pages += [(2000, "u", other), (2000, "u", other)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    manifest = warc.write_archives(df, work_dir(spark, "archives"), archive_bytes=20_000)
    rows = warc.read_archives(manifest).collect()
    assert manifest.count() > 3
    assert len(rows) == len(pages)
    texts = defaultdict(set)
    for page_id, _, html in pages:
        texts[page_id].add((html or "").encode())
    revisits = {}
    for r in rows:
        (payload,) = texts[r["page_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        if r["record_type"] == "revisit":
            revisits[r["page_id"]] = r["refers_to"]
        else:
            assert bytes(r["payload"]) == payload and r["refers_to"] is None
    assert revisits == {1000: 900, 1001: 900, None: 900}
    assert warc.read_archives(warc.write_archives(df.limit(0), work_dir(spark, "archives"))).count() == 0


def test_classifier_on_held_out_labels(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    judged = quality.classify(docs, labels.filter(~held_out), host="source", path="lang").select("doc_id", "accepted")
    truth = labels.filter(held_out).select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    rows = judged.join(truth, "doc_id").collect()
    good = [r["accepted"] for r in rows if r["good"]]
    bad = [r["accepted"] for r in rows if not r["good"]]
    assert sum(good) >= 0.97 * len(good)
    assert sum(bad) <= 0.3 * len(bad)


def test_sparse_sites_lean_on_their_parents(spark):
    rows = [("big", "x", 0.1)] * 500 + [("other", "x", 0.9)] * 500 + [("big", "y", 0.9)] + [(None, None, 0.9)]
    shares = {(r["host"], r["path"]): r["path_share"] for r in quality.site_shares(spark.createDataFrame(rows, "host string, path string, p double")).collect()}
    assert abs(shares["big", "x"] - 0.1) < 0.02
    assert shares["big", "y"] < 0.5
    assert 0.4 < shares[None, None] < 0.9


def test_classifier_without_labels_keeps_all(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "t", "en", "s")], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(2, 1, 0), (None, 0, 0), (1, None, None)], "doc_id long, quality int, toxic int")
    assert quality.classify(docs, labels, "source", "lang").filter("accepted").count() == 2


def test_pipeline_stages_take_effect(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        path = work_dir(spark, "stage")
        stage(spark, docs, sf0001).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    encoded = corpus_pipeline.STAGES[4][1](spark, docs, sf0001)
    assert encoded.count() == docs.count()
    assert encoded.filter("n_tokens > 0").count() > 0
