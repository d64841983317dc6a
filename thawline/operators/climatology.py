"""Eight summary statistics per series by day of year, year-month and month of year.

As in ``compute_percentiles``, ``census`` is a cheap proxy for the input, used to detect oversized series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.functions.calendars import (
    month_day,
    month_day_text,
    month_name,
    year_month,
    year_month_text,
)
from thawline.functions.numbers import round_whole
from thawline.operators.percentiles import (
    QUANTILES,
    listed_percentiles,
    compute_percentiles,
)
from thawline.operators.readings import get_current_readings, drop_null_timestamps
from thawline.operators.skew import apply_by_group_size, filter_to_oversized_groups
from thawline.series import SERIES_KEY

STATISTICS = ["min", "max", "mean", "median", "p5", "p25", "p75", "p95"]

DAY_OF_YEAR = "day_of_year"
YEAR_MONTH = "year_month"
MONTH_OF_YEAR = "month_of_year"
LEVELS = (DAY_OF_YEAR, YEAR_MONTH, MONTH_OF_YEAR)

_PERIOD_NUMBER = {
    DAY_OF_YEAR: month_day,
    YEAR_MONTH: year_month,
    MONTH_OF_YEAR: F.month,
}
_PERIOD_TEXT = {
    DAY_OF_YEAR: month_day_text,
    YEAR_MONTH: year_month_text,
    MONTH_OF_YEAR: month_name,
}


def _round_to_decimals(value: Column, decimals: int) -> Column:
    return (
        round_whole(value * 10**decimals) / 10**decimals
        if decimals
        else round_whole(value)
    )


def period_keys(level: str) -> list[str]:
    return [*SERIES_KEY, f"{level}_no"]


def with_period(df: DataFrame, level: str) -> DataFrame:
    """Drop null timestamps and add the period column for ``level``, unless that column already exists."""
    name = period_keys(level)[-1]
    return (
        df
        if name in df.columns
        else drop_null_timestamps(df).withColumn(
            name, _PERIOD_NUMBER[level](F.col("ts"))
        )
    )


def partition_readings_by_period(landed: DataFrame, level: str) -> DataFrame:
    """Return the current readings, partitioned so that statistics at this level need no further shuffle."""
    return get_current_readings(with_period(landed, level), together=period_keys(level))


def statistics(
    readings: DataFrame,
    levels: Sequence[str] = LEVELS,
    census: DataFrame | None = None,
    decimals: int = 0,
) -> DataFrame:
    """Compute ``n_values`` and summary statistics per series, ``level`` and ``period`` in a single pass.

    ``period_no`` sorts a level's periods in calendar order. Periods with no numeric readings have null statistics.
    Results are rounded half to even, to whole numbers by default; increase ``decimals`` for gage heights.
    """
    period_numbers = F.array(*(_PERIOD_NUMBER[level](F.col("ts")) for level in levels))
    periods = F.posexplode(period_numbers).alias("level_no", "period_no")
    # Each period falls within one month of the year, so these keys split no group. They let Spark reuse partitioning.
    partition_keys = [
        key
        for key in period_keys(MONTH_OF_YEAR if levels[1:] else levels[0])
        if key in readings.columns
    ]
    values = readings.select(*partition_keys, "value", periods)
    aggregates = [
        F.count("value").alias("n_values"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
    ]
    oversized = filter_to_oversized_groups(
        readings if census is None else census, SERIES_KEY
    ).select(*SERIES_KEY, periods)
    stats = compute_percentiles(
        values,
        [*partition_keys, "level_no", "period_no"],
        QUANTILES,
        aggregates,
        oversized,
        listed_percentiles,
    )
    level_no = F.col("level_no")
    period_no = F.col("period_no")
    labels = [
        F.when(level_no == index, _PERIOD_TEXT[level](period_no))
        for index, level in enumerate(levels)
    ]
    return stats.select(
        *SERIES_KEY,
        F.get(F.lit(list(levels)), level_no).alias("level"),
        period_no,
        F.coalesce(*labels).alias("period"),
        "n_values",
        *(_round_to_decimals(F.col(name), decimals).alias(name) for name in STATISTICS),
    )


def compute_current_statistics(landed: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Compute ``statistics`` for current readings. All levels share one shuffle, except for oversized series-months."""
    return apply_by_group_size(
        with_period(landed, MONTH_OF_YEAR),
        period_keys(MONTH_OF_YEAR),
        ordinary=lambda df: statistics(
            partition_readings_by_period(df, MONTH_OF_YEAR), levels, census=df.limit(0)
        ),
        crowded=lambda df: statistics(get_current_readings(df), levels, census=df),
    )


def compute_day_of_year_statistics(
    readings: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    stats = statistics(readings, [DAY_OF_YEAR], census)
    return stats.select(
        *SERIES_KEY, F.col("period").alias(DAY_OF_YEAR), "n_values", *STATISTICS
    )


def compute_year_month_statistics(
    readings: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    stats = statistics(readings, [YEAR_MONTH], census)
    return stats.select(
        *SERIES_KEY, F.col("period").alias(YEAR_MONTH), "n_values", *STATISTICS
    )


def month_of_year_statistics(
    readings: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    stats = statistics(readings, [MONTH_OF_YEAR], census)
    month_columns = [
        F.col("period_no").alias("month_no"),
        F.col("period").alias("month_name"),
    ]
    return stats.select(*SERIES_KEY, *month_columns, "n_values", *STATISTICS)
