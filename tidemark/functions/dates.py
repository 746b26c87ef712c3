"""Date and timestamp Column helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date as YYYY-MM-DD (month and day may be unpadded).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Timestamp with a required fraction of 1 to 6 digits.
TIMESTAMP_FRACTION_PATTERN = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}$"
)


def parse_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` date, null when the text is anything else."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def parse_timestamp_fraction(text: Column) -> Column:
    """A zone-less timestamp that must carry a 1 to 6 digit fraction of a
    second (parsed in the session's UTC zone, so the wall-clock text is kept)."""
    return F.when(
        text.rlike(TIMESTAMP_FRACTION_PATTERN),
        F.try_to_timestamp(text, F.lit("yyyy-M-d H:m:s.SSSSSS")).cast("timestamp_ntz"),
    )


def parse_long_date(text: Column) -> Column:
    """A date written like 'March 4, 2019', null if it does not parse."""
    return F.try_to_date(text, "MMMM d, yyyy")


def format_datetime(t: Column, fmt: str) -> Column:
    return F.date_format(t, fmt)


def year_of(t: Column) -> Column:
    return F.year(t)


def month_of(t: Column) -> Column:
    return F.month(t)


def to_micros(t: Column) -> Column:
    """Microseconds since the epoch for a timestamp with or without zone."""
    return F.unix_micros(t.cast("timestamp"))


def minus_days(t: Column, days: int) -> Column:
    """Subtract whole days and keep the time of day (``date_sub`` would drop it)."""
    return t - F.make_dt_interval(F.lit(days))


def midnight(text_or_date: Column) -> Column:
    """A date or ``YYYY-MM-DD`` text as a zone-less timestamp at midnight."""
    return parse_date(text_or_date.cast("string")).cast("timestamp_ntz")


def week_bucket(days: Column) -> Column:
    """Week offset of a day offset, rounding toward minus infinity (-1 -> -1)."""
    return F.floor(days / F.lit(7))


def as_timestamp_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal from a naive datetime, a date or ISO text.

    Built from text, so neither the Python process's zone nor the session's
    shifts it."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
