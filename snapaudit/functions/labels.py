"""Run labels, calendar rules and small text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SATURDAY = 5  # weekday(): Monday is 0


def run_label(day: Column) -> Column:
    """The ``YYYY-MM-DD`` label of a run on ``day``."""
    return F.date_format(day, "yyyy-MM-dd")


def is_archive_day(day: Column, force: bool = False) -> Column:
    """Archive copies are kept on Saturdays, or on any day when forced."""
    return F.lit(True) if force else (F.weekday(day) == SATURDAY)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def format_field_list(fields: Column) -> Column:
    """Join field names with each one followed by ``'; '``, the last included."""
    return F.array_join(F.transform(fields, lambda f: F.concat(f, F.lit("; "))), "")


# Leading M/D/YYYY date of the snapshot's date text, e.g. "3/9/2024 12:00:00 AM".
_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: .*)?$"


def leading_us_date(text: Column) -> Column:
    """Date from text that starts with ``M/D/YYYY``; null if absent or not a real date."""
    pattern = "(?s)" + _US_DATE
    matched = text.rlike(pattern)
    month = F.regexp_extract(text, pattern, 1)
    day = F.regexp_extract(text, pattern, 2)
    year = F.regexp_extract(text, pattern, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(matched, F.try_to_date(iso, "yyyy-MM-dd"))
