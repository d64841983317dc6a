"""Calendar key and winter season expressions. Keys are integers for grouping and formatted as strings only for output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thawline.settings import WINTER, Season

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def month_day(ts: Column) -> Column:
    """Return the calendar day as an MMdd integer, so 29 February has its own key (229)."""
    return F.month(ts) * 100 + F.dayofmonth(ts)


def year_month(ts: Column) -> Column:
    """Return the month as a yyyyMM integer."""
    return F.year(ts) * 100 + F.month(ts)


def _format_dashed_key(key: Column, num_digits: int) -> Column:
    padded = F.lpad(key.cast("string"), num_digits, "0")
    return F.concat(
        F.substring(padded, 1, num_digits - 2),
        F.lit("-"),
        F.substring(padded, num_digits - 1, 2),
    )


def month_day_text(key: Column) -> Column:
    return _format_dashed_key(key, 4)


def year_month_text(key: Column) -> Column:
    return _format_dashed_key(key, 6)


def parse_dashed_key(text: Column) -> Column:
    """Parse ``MM-dd`` or ``yyyy-MM`` into an integer key."""
    return F.replace(text, F.lit("-"), F.lit("")).try_cast("int")


def month_name(month_no: Column) -> Column:
    return F.get(F.lit(list(MONTH_NAMES)), month_no - 1)


def month_number(name: Column) -> Column:
    return F.array_position(F.lit(list(MONTH_NAMES)), name).cast("int")


def is_season_day(day_key: Column, season: Season = WINTER) -> Column:
    """Return whether a ``month_day`` key falls within the season."""
    on_or_after_start = day_key >= season.first_month_day
    on_or_before_end = day_key <= season.last_month_day
    return (
        on_or_after_start | on_or_before_end
        if season.wraps
        else on_or_after_start & on_or_before_end
    )


def in_season(ts: Column, season: Season = WINTER) -> Column:
    return is_season_day(month_day(ts), season)


def winter_year(ts: Column, season: Season = WINTER) -> Column:
    """Return the year of the most recent season start, even if ``ts`` is outside the season."""
    return F.year(ts) - (month_day(ts) < season.first_month_day).cast("int")


def winter_label(year: Column) -> Column:
    """Format a winter's start year as a label, e.g. ``2018-2019`` for 2018."""
    return F.concat(year.cast("string"), F.lit("-"), (year + 1).cast("string"))


def season_start_date(year: Column, season: Season = WINTER) -> Column:
    month, day = divmod(season.first_month_day, 100)
    return F.date_add(F.make_date(year, F.lit(month), F.lit(1)), day - 1)


def season_end_date(year: Column, season: Season = WINTER) -> Column:
    """Return the end date of the season starting in ``year``. An end of 02-29 means the last day of February."""
    month, day = divmod(season.last_month_day, 100)
    month_start = F.make_date(year + int(season.wraps), F.lit(month), F.lit(1))
    if (month, day) == (2, 29):
        return F.last_day(month_start)
    return F.date_add(month_start, day - 1)


def day_of_winter_year(day: Column, season: Season = WINTER) -> Column:
    """Return the number of days since the most recent season start."""
    return F.datediff(day, season_start_date(winter_year(day, season), season))
