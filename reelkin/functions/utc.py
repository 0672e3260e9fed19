"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_slot_index(epoch_micros: Column, length: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of ``length`` for a timestamp."""
    slot_micros = F.lit(to_micros(length))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, slot_micros), slot_micros
    )


def utc_month_start(timestamp_col: str) -> Column:
    """Return the first day of a timestamp's UTC calendar month."""
    epoch_day = time_slot_index(F.unix_micros(timestamp_col), timedelta(days=1))
    return F.trunc(F.date_from_unix_date(epoch_day.cast("int")), "month")


def format_month(month_col: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(month_col, "yyyy-MM")
