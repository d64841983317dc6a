"""Parsing, formatting and arithmetic of ``timestamp_ntz`` values that hold UTC.

``timestampdiff``, ``date_format`` and ``date_trunc`` convert such values to the session time zone first, which moves
times around a change to summer time. The functions here avoid them.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from thawline.functions.numbers import integer_divide

MICROSECOND = timedelta(microseconds=1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_OFFSET_PATTERN = r"[+-][0-9]{2}:[0-9]{2}"
_ISO_LOCAL_PATTERN = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.[0-9]++)?"


def interval(span: timedelta) -> Column:
    """A constant interval. ``lit`` does not take a ``timedelta`` in a classic session."""
    return F.expr(f"INTERVAL '{span // MICROSECOND / MICROS_PER_SECOND:.6f}' SECOND")


def micros_between(start: Column, end: Column) -> Column:
    return integer_divide(end - start, interval(MICROSECOND))


def minutes_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / MICROS_PER_MINUTE


def hours_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR


def within(start: Column, end: Column, span: timedelta) -> Column:
    """Whether ``end`` is at most ``span`` after ``start``; null if either is null."""
    return end <= start + interval(span)


def add_micros(ts: Column, micros: Column) -> Column:
    return ts + interval(MICROSECOND) * micros


def midnight(day: Column) -> Column:
    """00:00 of a date, or of a time's date."""
    return day.cast("date").cast("timestamp_ntz")


def noon(day: Column) -> Column:
    """12:00 of a date, or of a time's date: the instant at which daily values stand."""
    return midnight(day) + interval(timedelta(hours=12))


def truncate_to_hour(ts: Column) -> Column:
    return midnight(ts) + interval(timedelta(hours=1)) * F.hour(ts)


def format_to_second(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, fractions cut off."""
    return F.substring(ts.cast("string"), 1, 19)


def format_to_minute(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm``, seconds cut off."""
    return F.substring(ts.cast("string"), 1, 16)


def format_iso(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, fractions cut off."""
    return F.translate(format_to_second(ts), " ", "T")


def format_time_range(start: Column, end: Column) -> Column:
    return F.concat(format_to_second(start), F.lit(" to "), format_to_second(end))


def parse_date(text: Column) -> Column:
    """A real date written exactly ``yyyy-MM-dd``, or null."""
    return F.when(text.rlike(rf"{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_file_time(text: Column, drop_offset: bool = False) -> Column:
    """A real time written ``yyyy-MM-dd[ HH:mm:ss]``, or null. ``drop_offset`` lets an offset follow, and ignores it."""
    offset = f"(?:{_OFFSET_PATTERN})?" if drop_offset else ""
    return F.when(
        text.rlike(rf"{_DATE_PATTERN}(?: {_TIME_PATTERN}{offset})?\z"),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def parse_iso_time(text: Column) -> Column:
    """An ISO 8601 time converted to UTC, or null. A time without an offset is UTC already."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    zoned = add_micros(epoch, F.unix_micros(text.try_cast("timestamp_ltz")))
    return F.when(
        text.rlike(rf"{_ISO_LOCAL_PATTERN}(?:Z|{_OFFSET_PATTERN})\z"), zoned
    ).when(text.rlike(rf"{_ISO_LOCAL_PATTERN}\z"), text.try_cast("timestamp_ntz"))
