"""What is wrong with landed workbooks, and loads that leave the faulty ones out.

A workbook needs its chart, company and parameter sheets and at least one ledger sheet. Without one of them
its rows would vanish in later joins or appear half filled, so a lenient load leaves out that workbook and
no other. A strict load also refuses a workbook with a date that nobody can read. Errors are rows beside the
data, so one bad file never stops the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ledger import LEDGER_COLUMNS, LEDGER_SHEET_PREFIX, ledger_entries

REQUIRED_SHEETS = ("Plano_Contas", "Empresas", "Parametros")
#: Cell texts that stand for no date.
NO_DATE = ("NA", "∑")
#: Most workbooks to leave out by a broadcast list.
BROADCAST_PATHS = 100_000


def missing_sheets(cells: DataFrame) -> DataFrame:
    """path and sheet of every required sheet that a workbook lacks; a missing ledger goes by the common start of its sheets' names."""
    has = {s: F.bool_or(F.col("sheet") == s) for s in REQUIRED_SHEETS}
    has[LEDGER_SHEET_PREFIX] = F.bool_or(F.startswith("sheet", F.lit(LEDGER_SHEET_PREFIX)))
    lacks = cells.groupBy("path").agg(F.array_compact(F.array(*[F.when(~found, F.lit(s)) for s, found in has.items()])).alias("lacks"))
    return lacks.select("path", F.explode("lacks").alias("sheet"))


def unreadable_dates(cells: DataFrame) -> DataFrame:
    """path, sheet, row_no, period, field and value of every ledger date that is neither blank nor a calendar date."""
    fields = [
        F.struct(F.lit(f"{name}_date").alias("field"), F.col(f"{name}_text").alias("value"), F.col(f"{name}_date").alias("read"))
        for name in ("planned", "actual")
    ]
    dates = ledger_entries(cells).select("path", "sheet", "row_no", "period", F.inline(F.array(*fields)))
    unread = F.col("read").isNull() & (F.trim("value") != "") & ~F.col("value").isin(*NO_DATE)
    return dates.filter(unread).drop("read")


def workbook_load_errors(cells: DataFrame) -> DataFrame:
    """One row per reason for which a strict load refuses a workbook: a missing sheet or an unreadable date."""
    missing = missing_sheets(cells).select("path", F.lit("missing_sheet").alias("problem"), "sheet")
    dates = unreadable_dates(cells).withColumn("problem", F.lit("bad_date"))
    columns = ["path", "problem", "sheet", "row_no", "period", "field", "value"]
    return missing.unionByName(dates, allowMissingColumns=True).select(*columns)


def without_workbooks(cells: DataFrame, refused: DataFrame) -> DataFrame:
    """The cells of all workbooks but those in `refused` (path). The list is counted first: usually it is empty."""
    paths = refused.select("path").distinct()
    n = paths.count()
    if not n:
        return cells
    return cells.join(F.broadcast(paths) if n <= BROADCAST_PATHS else paths, "path", "left_anti")


def complete_workbooks(cells: DataFrame) -> DataFrame:
    """The cells of workbooks that have all required sheets."""
    return without_workbooks(cells, missing_sheets(cells))


def require_complete_workbooks(cells: DataFrame) -> None:
    """Raise if any workbook lacks a required sheet; the error counts the missing sheets and names one."""
    missing = missing_sheets(cells).agg(F.count("*").alias("n"), F.min(F.struct("path", "sheet")).alias("one")).first()
    if missing["n"]:
        raise ValueError(f"{missing['n']} required sheets are missing, such as {missing['one']['sheet']!r} in {missing['one']['path']!r}")


def load_ledger_strictly(cells: DataFrame) -> DataFrame:
    """The long ledger of workbooks without any load error."""
    return ledger_entries(without_workbooks(cells, workbook_load_errors(cells))).select(*LEDGER_COLUMNS)
