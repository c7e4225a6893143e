"""Faulty workbooks are listed and left out, and change nothing for the others. All workbooks here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions import parse_date
from ledgerspark.plans import ledger, workbooks

SCHEMA = "path string, sheet string, sheet_no int, row_no int, cells array<string>"
GOOD = ("Plano_Contas", "Empresas", "Parametros", "Fluxo_de_Caixa2024")


def workbook(path: str, planned: str | None = "2024-01-05", actual: str | None = None, sheets=GOOD) -> list[tuple]:
    entry = ["7", "Rent", "Bank", planned, "10", actual, "10"] + [None] * 44
    return [(path, sheet, i, 3, entry if sheet.startswith("Fluxo") else ["1"]) for i, sheet in enumerate(sheets)]


def test_each_fault_has_its_row(spark):
    rows = workbook("good") + workbook("lacks", sheets=GOOD[1:3]) + workbook("dates", "31/02/2024", "soon")
    rows += workbook("tokens", "NA", "∑") + workbook("spaces", "  ", " 05/01/2024 ") + workbook("dates", "31/02/2024", "soon")
    found = sorted(tuple(r)[:3] + tuple(r)[5:] for r in workbooks.workbook_load_errors(spark.createDataFrame(rows, SCHEMA)).collect())
    sheet = "Fluxo_de_Caixa2024"
    assert found == [
        ("dates", "bad_date", sheet, "actual_date", "soon"), ("dates", "bad_date", sheet, "planned_date", "31/02/2024"),
        ("lacks", "missing_sheet", "Fluxo_de_Caixa", None, None), ("lacks", "missing_sheet", "Plano_Contas", None, None),
    ]


def test_faulty_workbooks_change_nothing_for_others(spark, sf0001):
    cells = spark.read.parquet(f"{sf0001}/cashbook_cells.parquet")
    bad = spark.createDataFrame(workbook("lacks", sheets=GOOD[1:]) + workbook("dates", "soon"), SCHEMA)
    both = workbooks.complete_workbooks(cells.unionByName(bad.select(*cells.columns)))
    assert both.select("path").distinct().count() == cells.select("path").distinct().count() + 1
    for load in (ledger.load_ledger, ledger.load_chart_of_accounts, ledger.load_companies):
        assert sorted(map(str, load(both).filter("path <> 'dates'").collect())) == sorted(map(str, load(cells).collect()))


def test_strict_load_refuses_unreadable_dates(spark):
    cells = spark.createDataFrame(workbook("good") + workbook("dates", "soon") + workbook("lacks", sheets=GOOD[3:]), SCHEMA)
    assert [r.path for r in workbooks.load_ledger_strictly(cells).collect()] == ["good"]
    texts = spark.createDataFrame([("2024-01-05",), (" ",), (None,)], "t string")
    assert [str(r[0]) for r in texts.select(parse_date("t", strict=True)).collect()] == ["2024-01-05", "None", "None"]
    with pytest.raises(Exception, match="not a date: soon"):
        texts.select(parse_date(F.lit("soon"), strict=True)).collect()
