"""Column expressions shared by the operators."""

from snapaudit.functions.rows import canonical_row, row_hash
from snapaudit.functions.labels import (
    format_field_list,
    is_archive_day,
    leading_us_date,
    run_label,
    utc_day,
)

__all__ = [
    "canonical_row",
    "row_hash",
    "format_field_list",
    "is_archive_day",
    "leading_us_date",
    "run_label",
    "utc_day",
]
