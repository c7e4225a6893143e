"""Watermarked window rollups against the batch rollup, and HTML element extraction.

The HTML page here is made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import weather
from ledgerspark.streaming.ingest import stream_rollup


def test_closed_stream_windows_equal_batch_daily_rollup(spark, sf001):
    hourly = weather.load_weather_hourly(spark.read.parquet(os.path.join(sf001, "weather_lines.parquet")))
    folder = tempfile.mkdtemp(prefix="hourly-stream-")
    hourly.select("station_code", "obs_time", "temp_c", "humidity_pct").write.mode("overwrite").parquet(folder)
    stream = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
    rolled = stream_rollup(stream, ["station_code"], "obs_time", ["temp_c", "humidity_pct"], "1 day", "1 hour")
    q = rolled.writeStream.outputMode("append").format("memory").queryName("rollup_check").trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.table("rollup_check").select(
        "station_code", F.to_date("window.start").alias("day"), "n_readings", "temp_c_mean", "humidity_pct_median"
    )
    batch = weather.weather_rollup(hourly, measures=["temp_c", "humidity_pct"]).select(
        "station_code", "day", F.col("n_hours").alias("n_readings"), "temp_c_mean", "humidity_pct_median"
    )
    emitted = {(r.station_code, r.day): r for r in got.collect()}
    expected = {(r.station_code, r.day): r for r in batch.collect()}
    assert emitted and len(emitted) <= len(expected)
    for k, r in emitted.items():
        e = expected[k]
        assert r.n_readings == e.n_readings
        assert r.temp_c_mean == pytest.approx(e.temp_c_mean)
        assert r.humidity_pct_median == pytest.approx(e.humidity_pct_median)
