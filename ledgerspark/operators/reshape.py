"""Reshaping operators: cell-grid access, null handling, one-hot flags, spines and windows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null


def cell(i: int, cells: str = "cells") -> Column:
    """Text of the i-th cell (0-based, column A is 0); null past the end of the row."""
    return F.get(F.col(cells), i)


def col_index(letters: str) -> int:
    """Spreadsheet column letters to a 0-based index: 'A' -> 0, 'AB' -> 27."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def region(cells_df: DataFrame, first_col: str, names: Sequence[str], keep: Sequence[str] = ("path",)) -> DataFrame:
    """Columns cut by position from a cell grid, starting at `first_col`; 'NA' and blanks are null."""
    start = col_index(first_col)
    return cells_df.select(
        *keep, *[blank_to_null(cell(start + i)).alias(n) for i, n in enumerate(names)]
    )


def conform(df: DataFrame, schema: Sequence[tuple[str, str]], rename: dict[str, str] | None = None) -> DataFrame:
    """Rename, order and cast to a fixed column list; a missing column is an error."""
    rename = rename or {}
    out = df.withColumnsRenamed(rename) if rename else df
    missing = [n for n, _ in schema if n not in out.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return out.select(*[F.col(n).cast(t).alias(n) for n, t in schema])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop padding rows whose key is null."""
    return df.dropna(subset=list(keys))


def drop_empty_entries(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where every one of `cols` is null."""
    return df.dropna(how="all", subset=list(cols))


def one_hot(values: Sequence[str], col: str, prefix: str = "flag_") -> list[Column]:
    """One 0/1 column per value; a null input gives zeros."""
    return [F.col(col).eqNullSafe(v).cast("int").alias(f"{prefix}{v.lower()}") for v in values]


def split_income_expense(type_col: str, amount: str, income_types=("E",), expense_types=("S", "V", "I")) -> list[Column]:
    """Income and expense columns from a movement type; signs unchanged, other types null."""
    t = F.col(type_col)
    return [
        F.when(t.isin(*income_types), F.col(amount)).alias("income"),
        F.when(t.isin(*expense_types), F.col(amount)).alias("expense"),
    ]


def plan_attainment(actual: str, planned: str) -> Column:
    """coalesce(actual, 0) / planned as a double; null without a plan."""
    return F.try_divide(F.coalesce(F.col(actual), F.lit(0)).cast("double"), F.col(planned).cast("double"))


def schedule_slip(actual_date: str, planned_date: str) -> Column:
    """Days from plan to actual; positive is late; null if either date is null."""
    return F.datediff(F.col(actual_date), F.col(planned_date)).cast("int")


def day_sequence(start: Column, end_inclusive: Column, step_days: int = 1) -> Column:
    """Array of every step-th day from start to end; empty when start > end."""
    return F.when(
        start <= end_inclusive,
        F.sequence(start, end_inclusive, F.expr(f"INTERVAL {int(step_days)} DAY")),
    ).otherwise(F.array().cast("array<date>"))


def date_spine(keys: DataFrame, start: dt.date, end: dt.date, step_days: int = 1, name: str = "day") -> DataFrame:
    """Every step-th day of [start, end) for each key row; empty when start >= end.

    Each key row generates its own days, so no cross join is planned.
    """
    if start >= end:
        return keys.withColumn(name, F.lit(None).cast("date")).limit(0)
    last = end - dt.timedelta(days=1)
    return keys.withColumn(name, F.explode(day_sequence(F.lit(start), F.lit(last), step_days)))


def month_windows(spark, start_yyyymm: str, end_yyyymm: str, step_months: int) -> DataFrame:
    """Consecutive step-month windows from start, the last clipped at end; both ends inclusive."""
    s = dt.date(int(start_yyyymm[:4]), int(start_yyyymm[4:]), 1)
    e = dt.date(int(end_yyyymm[:4]), int(end_yyyymm[4:]), 1)
    n_months = (e.year - s.year) * 12 + (e.month - s.month) + 1
    if n_months <= 0:
        return spark.createDataFrame([], "start_month string, end_month string")
    n_windows = (n_months + step_months - 1) // step_months
    first = F.add_months(F.lit(s), (F.col("id") * step_months).cast("int"))
    last = F.least(F.add_months(first, step_months - 1), F.lit(e))
    return spark.range(n_windows).select(
        F.date_format(first, "yyyyMM").alias("start_month"),
        F.date_format(last, "yyyyMM").alias("end_month"),
    )
