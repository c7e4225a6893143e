"""Numeric parsing and code mapping expressions."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_long(c) -> Column:
    """Whole number from text such as '12', ' 12 ' or '12.0'; null otherwise."""
    t = F.trim(_col(c))
    as_double = t.try_cast("double")
    whole = F.when(as_double == F.floor(as_double), as_double.try_cast("bigint"))
    return F.coalesce(t.try_cast("bigint"), whole)


def to_double(c) -> Column:
    """Decimal-point number from text; null when it does not parse."""
    return F.trim(_col(c)).try_cast("double")


def parse_decimal_comma(c) -> Column:
    """Decimal-comma number: '925,4' -> 925.4, ',8' -> 0.8, '' -> null."""
    t = F.trim(_col(c))
    return F.when(t == "", F.lit(None)).otherwise(F.replace(t, F.lit(","), F.lit(".")).try_cast("double"))


def to_amount(c, tokens=("NA", "∑")) -> Column:
    """Ledger money: decimal(18,2); blank, null tokens and zero become null."""
    c = _col(c)
    # Blanks and tokens without a digit are no numbers anyway.
    numeric = [t for t in tokens if any(ch.isdigit() for ch in t)]
    if numeric:
        c = F.when(~c.isin(*numeric), c)
    v = F.trim(c).try_cast("decimal(18,2)")
    return F.when(v != 0, v)


def map_codes(c, mapping: Mapping, value_type: str | None = None) -> Column:
    """Look a key up in a literal map; null for an unknown key."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    out = F.try_element_at(m, _col(c))
    return out.cast(value_type) if value_type else out


def composite_key(*parts) -> Column:
    """Digits of the parts concatenated into one bigint; null if any part is null."""
    return F.concat(*[_col(p).cast("string") for p in parts]).try_cast("bigint")
