"""Round trips of the file codecs, streaming restarts and properties of the statistics.

Rows and texts here are made up for the tests.
"""

from __future__ import annotations

import io
import os
import shutil
import tempfile
import zipfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from ledgerspark.plans import faces, fx
from ledgerspark.sources.archives import archive_lines, lines_to_zip
from ledgerspark.sources.fetch import fetch_payloads
from ledgerspark.streaming import ingest


def test_zip_round_trip_latin1():
    pdf = pd.DataFrame({"member": ["m1.csv", "m1.csv", "m2.csv"], "line_no": [2, 1, 1], "line": ["b;ç", "a", "z"]})
    got = list(archive_lines(lines_to_zip(pdf)))
    assert got == [("m1.csv", 1, "a"), ("m1.csv", 2, "b;ç"), ("m2.csv", 1, "z")]
    assert [g[0] for g in archive_lines(lines_to_zip(pdf), ["m2"])] == ["m2.csv"]


def test_fetch_with_injected_transport(spark):
    def transport(url, timeout):
        if url.endswith("fail"):
            raise ConnectionError("refused")
        if url.endswith("404"):
            return 404, b""
        return 200, url.encode()

    reqs = spark.createDataFrame([(1, "mem://ok"), (2, "mem://fail"), (3, "mem://404")], "request_id long, url string")
    got = {r.request_id: r for r in fetch_payloads(reqs, transport=transport).collect()}
    assert got[1].ok and got[1].body == "mem://ok"
    assert not got[2].ok and got[2].status == 0 and "refused" in got[2].error
    assert not got[3].ok and got[3].status == 404


def test_approximate_match_recall(spark, sf001):
    items = spark.read.parquet(os.path.join(sf001, "face_items.parquet"))
    people = spark.read.parquet(os.path.join(sf001, "people.parquet"))
    exact = faces.match_probe_faces(items, people, 0.5).filter("status = 'matched'").select("item_id", "position", "gallery_item_id", "distance").toPandas()
    approx = faces.match_probe_faces(items, people, 0.5, approximate=True).select("item_id", "position", "gallery_item_id", "distance", "status").toPandas()
    m = exact.merge(approx, on=["item_id", "position"], suffixes=("", "_a"))
    assert (m["status"] == "matched").mean() >= 0.95
    hit = m[m["status"] == "matched"]
    assert (hit["gallery_item_id"] == hit["gallery_item_id_a"]).mean() >= 0.9
    assert (approx.loc[approx["status"] == "matched", "distance"] <= 0.5).all()


def test_fx_stream_restart_equals_batch(spark, sf001):
    payloads = spark.read.parquet(os.path.join(sf001, "fx_payloads.parquet"))
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(base, "landing")
    pdf = payloads.toPandas()
    parts = np.array_split(pdf, 4)
    os.makedirs(landing)
    table, ckpt = os.path.join(base, "history"), os.path.join(base, "ckpt")
    for i, part in enumerate(parts[:2]):
        part.to_parquet(os.path.join(landing, f"part-{i}.parquet"), index=False, coerce_timestamps="us")
    ingest.stream_fx_ingest(spark, landing, table, ckpt, max_files=1)
    first = spark.read.parquet(table).count()
    for i, part in enumerate(parts[2:], start=2):
        part.to_parquet(os.path.join(landing, f"part-{i}.parquet"), index=False, coerce_timestamps="us")
    ingest.stream_fx_ingest(spark, landing, table, ckpt, max_files=1)
    # A replay of an already-merged file changes nothing.
    parts[0].to_parquet(os.path.join(landing, "part-0-again.parquet"), index=False, coerce_timestamps="us")
    ingest.stream_fx_ingest(spark, landing, table, ckpt, max_files=1)
    streamed = ingest.read_fx_history(spark, table)
    batch = fx.refresh_fx_history(payloads)
    assert first > 0
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    shutil.rmtree(base)



def test_scan_files_is_case_insensitive_and_not_recursive(spark):
    from ledgerspark.sources.landing import scan_files

    base = tempfile.mkdtemp(prefix="scan-")
    os.makedirs(os.path.join(base, "sub"))
    for name in ("a.XLSX", "b.xlsx", "c.txt", os.path.join("sub", "d.xlsx")):
        with open(os.path.join(base, name), "wb") as fh:
            fh.write(b"made up")
    got = sorted(os.path.basename(r.path) for r in scan_files(spark, base, [".xlsx"]).select("path").collect())
    assert got == ["a.XLSX", "b.xlsx"]
    one = scan_files(spark, os.path.join(base, "b.xlsx"), ["xlsx"]).collect()
    assert len(one) == 1 and bytes(one[0].content) == b"made up"
    with pytest.raises(FileNotFoundError):
        scan_files(spark, base, ["zip"])
    shutil.rmtree(base)


def test_bi_clusters_equal_the_clustering_job(spark, sf0001):
    from ledgerspark import jobs

    keys = ["path", "sheet", "row_no", "period", "company_id"]
    table = jobs.build_ledger_bi_table(spark, sf0001).select(*keys, F.col("cluster").alias("bi_cluster"))
    clusters = jobs.cluster_ledger_entries(spark, sf0001)
    cond = [table[k].eqNullSafe(clusters[k]) for k in keys]
    joined = table.join(clusters, cond, "full_outer")
    assert joined.filter(table["bi_cluster"].isNull() | clusters["cluster"].isNull()).count() == 0
    assert joined.filter(table["bi_cluster"] != clusters["cluster"]).count() == 0
    assert table.count() == clusters.count() > 0
