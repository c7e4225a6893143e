"""Hand-worked cases on small rows built here (all names, amounts and texts are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions import (
    ascii_only,
    extract_emails,
    parse_decimal_comma,
    parse_long_date,
    period_bounds,
    period_key,
    tax_id_digits,
)
from ledgerspark.operators import (
    date_spine,
    forward_fill,
    month_windows,
    upsert_latest,
)
from ledgerspark.plans import faces, ledger, workbooks

D = dt.date


def _planned_sheet(rows):
    """A ledger workbook grid: title row, 51-column header, then data rows."""
    header = ["id", "desConta", "fantasia"] + ["dtPrev", "vlPrev", "dtReal", "vlReal"] * 12
    grid = [("wb.xlsx", "Fluxo_de_Caixa2023", 3, 1, ["Fluxo de caixa 2023"] + [None] * 50),
            ("wb.xlsx", "Fluxo_de_Caixa2023", 3, 2, header)]
    for i, cells in enumerate(rows, start=3):
        grid.append(("wb.xlsx", "Fluxo_de_Caixa2023", 3, i, cells))
    return grid


def _row(account, month_blocks):
    cells = [str(account), "Conta", "LOJA"] + [None] * 48
    for month, (dp, vp, dr, vr) in month_blocks.items():
        base = 3 + 4 * (month - 1)
        cells[base : base + 4] = [dp, vp, dr, vr]
    return cells


GRID_SCHEMA = "path string, sheet string, sheet_no int, row_no int, cells array<string>"


def test_ledger_attainment_slip_and_imputed_dates(spark):
    rows = [
        _row(101, {1: ("2023-01-10", "100", "2023-01-12", "110")}),
        _row(102, {2: ("2023-02-10", "100", None, None)}),
        _row(103, {3: (None, "0", None, " ")}),
        _row(104, {3: (None, None, "em breve", "50")}),
        _row(105, {4: ("10/04/2023", "NA", "11/04/2023", "∑")}),
    ]
    cells = spark.createDataFrame(_planned_sheet(rows), GRID_SCHEMA)
    out = {(r.account_id, r.period.month): r for r in ledger.load_ledger(cells).collect()}
    assert set(out) == {(101, 1), (102, 2), (104, 3)}
    a = out[(101, 1)]
    assert a.attainment == pytest.approx(1.1) and a.slip_days == 2 and not a.actual_date_imputed
    b = out[(102, 2)]
    assert b.actual_date == D(2023, 2, 1) and b.attainment == 0.0 and b.slip_days == -9 and b.actual_date_imputed
    c = out[(104, 3)]
    assert c.actual_date is None and c.planned_amount is None and float(c.actual_amount) == 50.0


def test_actual_only_layout(spark):
    header = ["id", "desConta", "fantasia"] + ["dtReal", "vlReal"] * 12 + ["Realizado"]
    data = ["7", "Conta", None, "2023-01-05", "20.5"] + [None] * 22
    grid = [
        ("wb.xlsx", "Fluxo_de_Caixa2023", 0, 1, ["t"]),
        ("wb.xlsx", "Fluxo_de_Caixa2023", 0, 2, header),
        ("wb.xlsx", "Fluxo_de_Caixa2023", 0, 3, data),
        ("wb.xlsx", "Fluxo_de_Caixa2023", 0, 3, data),
    ]
    cells = spark.createDataFrame(grid, GRID_SCHEMA)
    rows = ledger.load_ledger(cells).collect()
    assert len(rows) == 1
    assert rows[0].planned_amount is None and float(rows[0].actual_amount) == 20.5
    layout = ledger.ledger_layouts(cells).collect()[0]
    assert layout.actual_only and layout.n_columns == 27 and layout.n_rows == 1


def test_income_expense_split(spark):
    df = spark.createDataFrame([("E", 10.0), ("S", 10.0), ("T", 10.0)], "type_id string, actual_amount double")
    from ledgerspark.operators import split_income_expense

    got = df.select(*split_income_expense("type_id", "actual_amount")).collect()
    assert [(r.income, r.expense) for r in got] == [(10.0, None), (None, 10.0), (None, None)]


def test_nearest_match_not_alphabetical(spark):
    items = spark.createDataFrame(
        [
            (1, "gallery", "/g/a.png", [[0.4, 0.0]]),
            (2, "gallery", "/g/b.png", [[0.1, 0.0]]),
            (3, "probe", "/p/x.jpg", [[0.0, 0.0]]),
            (4, "probe", "/p/empty.jpg", []),
        ],
        "item_id long, role string, path string, vectors array<array<double>>",
    )
    people = spark.createDataFrame([], "id long, suffix string, first_name string, middle_name string, last_name string, gen_suffix string")
    got = {r.item_id: r for r in faces.match_probe_faces(items, people, 0.5).collect()}
    assert got[3].label == "b" and got[3].distance == pytest.approx(0.1) and got[3].score == pytest.approx(90.0)
    assert [c.label for c in got[3].candidates] == ["b", "a"]
    assert got[4].status == "no_face" and got[4].position is None


def test_period_keys(spark):
    df = spark.createDataFrame([(D(2023, 5, 10),), (D(2024, 12, 30),), (D(2023, 2, 27),), (D(2023, 3, 6),)], "d date")
    got = df.select(period_key("d", "s").alias("s"), period_key("d", "w").alias("w"), period_key("d", "q").alias("q")).collect()
    assert got[0].s == 20231
    assert got[1].w == 202501
    assert got[2].q == 202309 and got[3].q == 202309


def test_spine_and_windows(spark):
    keys = spark.createDataFrame([(1,)], "k int")
    days = [r.day for r in date_spine(keys, D(2024, 1, 1), D(2024, 1, 6), 2).collect()]
    assert days == [D(2024, 1, 1), D(2024, 1, 3), D(2024, 1, 5)]
    assert date_spine(keys, D(2024, 1, 2), D(2024, 1, 1)).count() == 0
    wins = [(r.start_month, r.end_month) for r in month_windows(spark, "202401", "202406", 2).collect()]
    assert wins == [("202401", "202402"), ("202403", "202404"), ("202405", "202406")]


def test_text_and_number_parsing(spark):
    df = spark.createDataFrame(
        [("joão@x.example; b@y.example", "00.111.222/0001-33 r.9", "925,4", "15 de março de 1985 – atualidade", "fevereiro - 2024")],
        "e string, t string, n string, term string, period string",
    )
    pieces = F.split(ascii_only("term"), "-")
    start, end = period_bounds(F.col("period"))
    r = df.select(
        extract_emails("e").alias("e"),
        tax_id_digits("t").alias("t"),
        parse_decimal_comma("n").alias("n"),
        parse_decimal_comma(F.lit(",8")).alias("n2"),
        parse_decimal_comma(F.lit("")).alias("n3"),
        parse_long_date(F.trim(F.get(pieces, 0))).alias("s"),
        parse_long_date(F.trim(F.element_at(pieces, -1))).alias("x"),
        start.alias("ps"),
        end.alias("pe"),
    ).collect()[0]
    assert r.e == "joão@x.example,b@y.example"
    assert r.t == "00111222000133"
    assert (r.n, r.n2, r.n3) == (925.4, 0.8, None)
    assert (r.s, r.x) == (D(1985, 3, 15), None)
    assert (r.ps, r.pe) == (D(2024, 2, 1), D(2024, 2, 29))


def test_upsert_keeps_newest_whole_row(spark):
    stored = spark.createDataFrame([("k", 1, 1)], "key string, v int, version int")
    update = spark.createDataFrame([("k", None, 2)], "key string, v int, version int")
    got = upsert_latest(stored, update, ["key"], ["version"]).collect()
    assert [(r.key, r.v) for r in got] == [("k", None)]


def test_forward_fill_crosses_blocks(spark):
    rows = [("s", i, "A" if i == 1 else ("B" if i == 6 else None)) for i in range(1, 10)]
    df = spark.createDataFrame(rows, "sheet string, row_no int, label string")
    got = {r.row_no: r.label for r in forward_fill(df, ["label"], ["sheet"], "row_no", block_size=2).collect()}
    assert [got[i] for i in range(1, 10)] == ["A"] * 5 + ["B"] * 4


def test_four_hour_buckets_are_half_open(spark):
    from ledgerspark.plans import weather

    hours = [0, 3, 4, 7, 8, 23]
    hourly = spark.createDataFrame(
        [("S1", dt.datetime(2024, 1, 2, h), float(h)) for h in hours], "station_code string, obs_time timestamp, temp_c double"
    )
    got = {
        r.bucket: (r.n_hours, r.temp_c_min, r.temp_c_max)
        for r in weather.weather_rollup(hourly, hours=4, measures=["temp_c"]).collect()
    }
    assert got == {0: (2, 0.0, 3.0), 1: (2, 4.0, 7.0), 2: (1, 8.0, 8.0), 5: (1, 23.0, 23.0)}


def test_request_url_encodes_each_field(spark):
    from ledgerspark.functions import request_url

    df = spark.createDataFrame([("USD", "01/02/2024", 3)], "cur string, day string, n int")
    flt = F.to_json(F.struct(F.lit("2024-01").alias("from"), F.col("n").alias("months")))
    url = df.select(
        request_url("https://example.test/quotes?c={}&d={}", "cur", "day").alias("a"),
        request_url("https://example.test/trade?filter={}", flt).alias("b"),
    ).first()
    assert url.a == "https://example.test/quotes?c=USD&d=01%2F02%2F2024"
    assert url.b == "https://example.test/trade?filter=%7B%22from%22%3A%222024-01%22%2C%22months%22%3A3%7D"
    with pytest.raises(ValueError):
        request_url("{}/{}", "cur")


def test_strict_load_rejects_a_workbook_without_its_sheet(spark):
    sheets = ["Plano_Contas", "Empresas", "Parametros", "Fluxo_de_Caixa2024"]
    rows = [("whole.xlsx", s, i, 3, ["1"]) for i, s in enumerate(sheets)] + [("part.xlsx", s, i, 3, ["1"]) for i, s in enumerate(sheets[1:])]
    cells = spark.createDataFrame(rows, "path string, sheet string, sheet_no int, row_no int, cells array<string>")
    with pytest.raises(ValueError, match="Plano_Contas.*part.xlsx"):
        workbooks.require_complete_workbooks(cells)
