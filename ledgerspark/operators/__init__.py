"""DataFrame-to-DataFrame operators; none mutates its input."""
from .components import connected_components
from .ordering import first_per_key, forward_fill, latest_per_key, number_rows, union_keep_first, upsert_latest
from .reshape import (
    cell,
    col_index,
    conform,
    date_spine,
    day_sequence,
    drop_empty_entries,
    drop_null_keys,
    month_windows,
    one_hot,
    plan_attainment,
    region,
    schedule_slip,
    split_income_expense,
)

__all__ = [
    "cell",
    "col_index",
    "conform",
    "connected_components",
    "date_spine",
    "day_sequence",
    "drop_empty_entries",
    "drop_null_keys",
    "first_per_key",
    "forward_fill",
    "latest_per_key",
    "month_windows",
    "number_rows",
    "one_hot",
    "plan_attainment",
    "region",
    "schedule_slip",
    "split_income_expense",
    "union_keep_first",
    "upsert_latest",
]
