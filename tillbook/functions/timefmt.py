"""Time and date text as the export prints it.

Till clocks are local and carry no zone, so sale times are ``timestamp_ntz``.
Printed times follow the till's printer: six fraction digits appear only when
the microseconds are non-zero.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, plus ``.ffffff`` when the microseconds are
    non-zero; null for a null time.

    The text comes from a cast, which knows no time zone: formatting functions
    move times that a session zone's clock change skips.
    """
    text = _col(ts).cast("timestamp_ntz").cast("string")
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def time_of_day(ts: Column | str) -> Column:
    """``H:mm:ss`` with an unpadded hour (``9:05:03``), plus ``.ffffff`` when
    the microseconds are non-zero; null for a null time."""
    text = timestamp_text(ts)
    return F.when(F.substring(text, 12, 1) == "0", F.substring(text, 13, 14)).otherwise(F.substring(text, 12, 15))


def seconds_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, fraction dropped (status and report stamps)."""
    return F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 19)


def date_text(d: Column | str) -> Column:
    """``yyyy-MM-dd``."""
    return _col(d).cast("date").cast("string")


def as_date(value: date | str) -> date:
    """Accept a ``date`` or ISO ``yyyy-MM-dd`` text."""
    return value if isinstance(value, date) and not isinstance(value, datetime) else date.fromisoformat(str(value))


def as_datetime(value: datetime | str) -> datetime:
    """Accept a ``datetime`` or ISO text."""
    return value if isinstance(value, datetime) else datetime.fromisoformat(str(value))


def local_time(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal, made from text so that neither the process's
    nor the session's time zone moves it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(day: date) -> Column:
    """Midnight opening ``day``, as a ``timestamp_ntz`` literal."""
    return local_time(datetime(day.year, day.month, day.day))


def on_days(ts: Column | str, first: date, last: date) -> Column:
    """``ts`` falls on a calendar day from ``first`` to ``last`` inclusive.

    Written as a half-open range on the raw column, so Parquet and JDBC
    sources receive it as a pushed filter; null times never match.
    """
    t = _col(ts)
    return (t >= day_start(first)) & (t < day_start(last + timedelta(days=1)))
