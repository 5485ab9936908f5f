"""Time expressions. Epoch arithmetic is done on integers so results never depend on the
session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_ts(epoch: Column, unit: str = "s") -> Column:
    """Epoch seconds (``unit='s'``) or milliseconds (``'ms'``) to TIMESTAMP."""
    return F.timestamp_seconds(epoch) if unit == "s" else F.timestamp_millis(epoch)


def ts_to_epoch(ts: Column, unit: str = "s") -> Column:
    """TIMESTAMP to epoch seconds or milliseconds (BIGINT)."""
    return F.unix_seconds(ts) if unit == "s" else F.unix_millis(ts)


def utc_day(epoch: Column, unit: str = "s") -> Column:
    """UTC calendar date of an epoch value."""
    per_day = 86_400 if unit == "s" else 86_400_000
    return F.date_from_unix_date(F.floor(epoch / F.lit(per_day)).cast("int"))


def floor_to(value: Column, step: int) -> Column:
    """Largest multiple of ``step`` that is <= ``value`` (window start of a tumbling window)."""
    return value - F.pmod(value, F.lit(step))


def smallest_multiple_above(value: Column, step: int) -> Column:
    """Smallest multiple of ``step`` strictly greater than ``value``."""
    return value - F.pmod(value, F.lit(step)) + F.lit(step)


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse ``text`` with a datetime ``pattern`` as a UTC time; NULL when it is not a real time.

    The offset is appended explicitly, so the session time zone is irrelevant. Parsing is
    strict: day 31 of February or hour 25 give NULL.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " xx"))


def _two(v: Column) -> Column:
    return F.lpad(v.cast("string"), 2, "0")


def utc_text(epoch_s: Column, date_time_sep: str = " ", time_sep: str = ":", seconds: bool = True) -> Column:
    """Epoch seconds as UTC ``yyyy-MM-dd HH:mm:ss`` text, built from integer arithmetic so the
    session time zone never shifts it. ``date_time_sep`` / ``time_sep`` / ``seconds`` give
    variants such as ``yyyy-MM-dd--HHmm``."""
    day = F.date_from_unix_date(F.floor(epoch_s / F.lit(86_400)).cast("int"))
    of_day = F.pmod(epoch_s, F.lit(86_400))
    parts = [F.date_format(day, "yyyy-MM-dd"), F.lit(date_time_sep), _two(F.floor(of_day / 3600)),
             F.lit(time_sep), _two(F.floor(F.pmod(of_day, F.lit(3600)) / 60))]
    if seconds:
        parts += [F.lit(time_sep), _two(F.pmod(of_day, F.lit(60)))]
    return F.concat(*parts)


def next_utc_midnight(epoch_s: Column) -> Column:
    """The next UTC midnight after an epoch time, in epoch seconds (when daily counters reset)."""
    return (F.floor(epoch_s / F.lit(86_400)) + 1) * F.lit(86_400)
