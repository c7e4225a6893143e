"""Cell grids: decoded spreadsheet sheets, one row per sheet row with its cell texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_rows(cells: DataFrame) -> DataFrame:
    """Count a sheet row landed more than once only once.

    A row landed twice (the same file read again) is a whole copy of the first, so a hash
    distinct over the full row removes it. Unlike keeping the first row per key, which over
    an array of cells plans as a sort-based aggregate, it combines map-side in a hash map,
    and filters on the cells still reach below it.
    """
    return cells.distinct()


def sheet_rows(
    cells: DataFrame,
    sheet: str | None = None,
    sheet_pattern: str | None = None,
    first_row: int = 1,
    sheet_prefix: str | None = None,
) -> DataFrame:
    """Rows of the sheets chosen by exact name, name prefix or regular expression, from
    `first_row` on.

    Name, prefix and row filters reach the Parquet scan; a regular expression cannot, so give
    its literal prefix too when it has one.
    """
    out = cells
    if sheet is not None:
        out = out.filter(F.col("sheet") == sheet)
    if sheet_prefix is not None:
        out = out.filter(F.col("sheet").startswith(sheet_prefix))
    if sheet_pattern is not None:
        out = out.filter(F.col("sheet").rlike(sheet_pattern))
    if first_row > 1:
        out = out.filter(F.col("row_no") >= first_row)
    return unique_rows(out)
