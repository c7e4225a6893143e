"""Date and time expressions: format fallbacks, Portuguese long dates, calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numbers import map_codes

# Portuguese month names, lower case, with the spellings seen once accents are lost.
MONTHS_PT = {
    "janeiro": 1,
    "fevereiro": 2,
    "março": 3,
    "marco": 3,
    "maro": 3,
    "abril": 4,
    "maio": 5,
    "junho": 6,
    "julho": 7,
    "agosto": 8,
    "setembro": 9,
    "outubro": 10,
    "novembro": 11,
    "dezembro": 12,
}

# Calendar grains of the outlier limits, coarsest first.
GRAINS = ("f", "y", "s", "t", "b", "m", "q", "w", "d", "h")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, formats=("yyyy-MM-dd", "dd/MM/yyyy"), strict: bool = False) -> Column:
    """First format that parses, tried per row; null when none does.

    If `strict`, text that is not blank and has none of the formats stops the query with an error that names it.
    """
    t = F.trim(_col(c))
    parsed = [F.try_to_date(t, f) for f in formats]
    if strict:
        parsed.append(F.when(t != "", F.raise_error(F.concat(F.lit("not a date: "), t)).cast("date")))
    return F.coalesce(*parsed)


def parse_timestamp(c, formats=("yyyy-MM-dd HH:mm:ss.S", "yyyy-MM-dd HH:mm:ss")) -> Column:
    """Zone-less timestamp from the first format that parses."""
    t = F.trim(_col(c))
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)).cast("timestamp_ntz") for f in formats])


def combine_date_hour(date, hour_text) -> Column:
    """A date plus an hour written '1300 UTC' or '13:00', with no zone shift."""
    d = _col(date)
    h = F.regexp_extract(F.trim(_col(hour_text)), r"^(\d{1,2})", 1).try_cast("int")
    return F.try_make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), h, F.lit(0), F.lit(0))


def month_number(name) -> Column:
    """Portuguese month name, any case, to its number."""
    return map_codes(F.lower(F.trim(_col(name))), MONTHS_PT, "int")


_LONG_DATE = r"^(\d{1,2}) de ([^\s\d]+) de (\d{4})"


def parse_long_date(c) -> Column:
    """Leading 'd de <month> de yyyy', trailing text ignored; null for anything else."""
    t = F.trim(_col(c))
    day = F.regexp_extract(t, _LONG_DATE, 1).try_cast("int")
    month = month_number(F.regexp_extract(t, _LONG_DATE, 2))
    year = F.regexp_extract(t, _LONG_DATE, 3).try_cast("int")
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")


_MONTH_YEAR = r"^\s*([^\s\d-]+)\s*-\s*(\d{4})\s*$"


def period_bounds(text, start_text=None, end_text=None) -> tuple[Column, Column]:
    """'março - 2023' gives that month's first and last day; else explicit dates pass through."""
    t = _col(text)
    month = month_number(F.regexp_extract(t, _MONTH_YEAR, 1))
    year = F.regexp_extract(t, _MONTH_YEAR, 2).try_cast("int")
    first = F.when(t.rlike(_MONTH_YEAR), F.make_date(year, month, F.lit(1)))
    start = F.coalesce(first, parse_date(start_text if start_text is not None else t))
    end = F.coalesce(F.last_day(first), parse_date(end_text)) if end_text is not None else F.last_day(first)
    return start, end


def iso_year(d) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), _col(d))


def period_key(time, grain: str) -> Column:
    """Calendar bucket of a date or timestamp as a bigint.

    f whole table (0), y yyyy, s yyyy*10+half, t yyyy*10+quarter, b yyyy*100+odd month of
    its two-month pair, m yyyyMM, q ISO year*100+odd ISO week of its pair, w ISO year*100+ISO
    week, d yyyyMMdd, h yyyyMMdd*100+hour.
    """
    t = _col(time)
    y = F.year(t).cast("bigint")
    m = F.month(t).cast("bigint")
    wk = F.weekofyear(t).cast("bigint")
    if grain == "f":
        return F.lit(0).cast("bigint")
    if grain == "y":
        return y
    if grain == "s":
        return y * 10 + F.when(m <= 6, 1).otherwise(2)
    if grain == "t":
        return y * 10 + F.quarter(t)
    if grain == "b":
        return y * 100 + m - (m + 1) % 2
    if grain == "m":
        return y * 100 + m
    if grain == "q":
        return iso_year(t).cast("bigint") * 100 + wk - (wk + 1) % 2
    if grain == "w":
        return iso_year(t).cast("bigint") * 100 + wk
    if grain == "d":
        return y * 10000 + m * 100 + F.dayofmonth(t)
    if grain == "h":
        return (y * 10000 + m * 100 + F.dayofmonth(t)) * 100 + F.hour(t.cast("timestamp_ntz"))
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")
