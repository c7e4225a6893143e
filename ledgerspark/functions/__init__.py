"""Column-to-Column expressions built from Spark's native functions."""

from .dates import (
    GRAINS,
    MONTHS_PT,
    combine_date_hour,
    month_number,
    month_start,
    parse_date,
    parse_long_date,
    parse_timestamp,
    period_bounds,
    period_key,
)
from .numbers import composite_key, map_codes, parse_decimal_comma, to_amount, to_double, to_long
from .text import (
    ascii_only,
    blank_to_null,
    count_char,
    count_items,
    display_name,
    extract_emails,
    file_name,
    file_stem,
    request_url,
    normalize_label,
    split_label,
    split_last,
    strip_markup,
    tax_id_digits,
)
from .vectors import euclidean_distance, match_score

__all__ = [
    "GRAINS",
    "MONTHS_PT",
    "ascii_only",
    "blank_to_null",
    "combine_date_hour",
    "composite_key",
    "count_char",
    "count_items",
    "display_name",
    "euclidean_distance",
    "extract_emails",
    "file_name",
    "file_stem",
    "request_url",
    "map_codes",
    "match_score",
    "month_number",
    "month_start",
    "normalize_label",
    "parse_date",
    "parse_decimal_comma",
    "parse_long_date",
    "parse_timestamp",
    "period_bounds",
    "period_key",
    "split_label",
    "split_last",
    "strip_markup",
    "tax_id_digits",
    "to_amount",
    "to_double",
    "to_long",
]
