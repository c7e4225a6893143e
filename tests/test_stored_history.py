"""Streams into stored history, and what counts as held or missing in it."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.plans import fx, ledger, weather
from ledgerspark.streaming import ingest


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_streams_read_folders_of_several_files(spark, odd, tmp_path):
    for name in ("fx_payloads", "trade_payloads"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert len([f for f in os.listdir(tmp_path / "fx_payloads.parquet") if f.endswith(".parquet")]) == 3
    for stream, batch in ((jobs.stream_fx_ingest, jobs.refresh_fx_history), (jobs.stream_trade_ingest, jobs.refresh_trade_history)):
        assert rows(stream(spark, str(tmp_path))) == rows(batch(spark, odd))


def test_workbook_landed_again_replaces_its_rows_after_a_new_checkpoint(spark, tmp_path):
    # Made-up workbook of one ledger sheet.
    def land(folder: str, sheet: str, amount: str) -> None:
        cells = ["7", "Rent", "Bank", "2024-01-05", amount, "2024-01-06", amount] + [None] * 44
        df = spark.createDataFrame([("a.xlsx", sheet, 1, 3, cells)], "path string, sheet string, sheet_no int, row_no int, cells array<string>")
        df.coalesce(1).write.parquet(f"{tmp_path}/{folder}")
        ingest.stream_ledger_ingest(spark, f"{tmp_path}/{folder}", f"{tmp_path}/ledger", f"{tmp_path}/checkpoint-{folder}")

    def amounts() -> list[int]:
        return [int(r.actual_amount) for r in ingest.read_ledger_history(spark, f"{tmp_path}/ledger").collect()]

    land("first", "Fluxo_de_Caixa2024", "10")
    assert amounts() == [10]
    land("second", "Fluxo_de_Caixa2024", "20")
    assert amounts() == [20]
    land("third", "Notes", "30")
    assert amounts() == []


def test_later_landing_of_a_workbook_in_one_batch_wins(spark, tmp_path):
    # Made-up workbook, landed twice before the stream runs; the later file has the earlier name.
    for name, amount, time in (("b", "10", 1_700_000_000), ("a", "20", 1_700_000_100)):
        cells = ["7", "Rent", "Bank", "2024-01-05", amount, "2024-01-06", amount] + [None] * 44
        df = spark.createDataFrame([("x.xlsx", "Fluxo_de_Caixa2024", 1, row, cells) for row in ((3, 4) if name == "b" else (3,))], "path string, sheet string, sheet_no int, row_no int, cells array<string>")
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}")
        [file] = (tmp_path / name).glob("*.parquet")
        (tmp_path / "landing").mkdir(exist_ok=True)
        file = file.rename(tmp_path / "landing" / f"{name}.parquet")
        os.utime(file, (time, time))
    ingest.stream_ledger_ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/ledger", f"{tmp_path}/checkpoint")
    assert [int(r.actual_amount) for r in ingest.read_ledger_history(spark, f"{tmp_path}/ledger").collect()] == [20]


def test_daily_statistics_follow_corrections_in_any_order(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/weather_lines.parquet")
    files = lines.select("member", "fetched_at").distinct().orderBy(F.desc("fetched_at"), "member").collect()
    chosen = [r for r in files if "2024" in r.member] + [r for r in files if "2024" not in r.member][:1]
    landing, state = str(tmp_path / "landing"), [str(tmp_path / n) for n in ("hourly", "daily", "checkpoint")]
    for r in chosen:  # the latest download first, so that the older one must not replace it
        lines.filter((F.col("member") == r.member) & (F.col("fetched_at") == r.fetched_at)).coalesce(1).write.mode("append").parquet(landing)
        ingest.stream_weather_daily(spark, landing, *state)
    wanted = weather.daily_measures(weather.load_weather_hourly(spark.read.parquet(landing)))
    assert len(chosen) >= 2
    assert rows(ingest.read_weather_daily(spark, state[1]).select(*wanted.columns)) == rows(wanted)


def test_held_and_missing_currency_days(spark, sf0001, odd):
    missing = jobs.missing_fx_requests(spark, sf0001)
    held = jobs.refresh_fx_history(spark, sf0001).filter("year(requested_day) = 2024").count()
    assert missing.select("currency_code").distinct().count() == len(fx.CURRENCY_SYMBOLS)
    assert missing.count() == 11 * 366 - held
    payloads = spark.read.parquet(f"{odd}/fx_payloads.parquet")
    assert jobs.refresh_fx_history(spark, odd).count() == payloads.filter("ok").select("currency_code", "requested_day").distinct().count()


def test_held_day_without_a_rate_keeps_its_ledger_rows(spark):
    history = spark.createDataFrame(
        [("USD", "2024-01-02", None), ("EUR", "2024-01-02", 5.5), ("EUR", "2024-01-03", 5.6)], "symbol string, requested_day string, sell_rate double"
    ).withColumn("requested_day", F.to_date("requested_day"))
    entries = spark.createDataFrame([("2024-01-02",), ("2024-01-03",)], "period string").select(
        F.to_date("period").alias("period"), F.lit(None).cast("date").alias("actual_date")
    )
    assert [(str(r.lookup_day), r.fx_usd, r.fx_eur) for r in fx.attach_rates(entries, history).collect()] == [("2024-01-02", None, 5.5)]


def test_counterparty_names_ignore_any_white_space_at_the_edges(spark):
    entries = spark.createDataFrame(
        [("p", "Shop", 1, 1), ("p", "\tshop ", 2, 2), ("p", "  ", 3, 3), ("p", None, 4, 4)],
        "path string, counterparty string, actual_amount int, planned_amount int",
    )
    assert [(r.name, r.n_entries) for r in ledger.counterparty_totals(entries).collect()] == [("SHOP", 2)]
