"""Sketches and summaries whose size is independent of the number of input readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thawline.functions.calendars import (
    in_season,
    month_day,
    month_day_text,
    winter_year,
    year_month,
    year_month_text,
)
from thawline.functions.numbers import is_ice
from thawline.operators.percentiles import QUANTILES, unpack_array
from thawline.operators.readings import drop_null_values, drop_null_timestamps
from thawline.series import SERIES_KEY, SERIES_WINTER_KEY

# Spark's percentile sketch has a deterministic relative rank error bound of 1 / accuracy.
_ACCURACY = 1000
SUMMARY_POINTS = 100
_DECADE_QUANTILES = {"p5": 0.05, "median": 0.5, "p95": 0.95}


def estimate_day_of_year_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate day-of-year percentiles within 0.1% rank error, along with the exact count, minimum and maximum."""
    by_day = drop_null_values(readings).groupBy(
        *SERIES_KEY, month_day(F.col("ts")).alias("day_of_year")
    )
    daily_stats = by_day.agg(
        F.count("*").alias("n_values"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", list(QUANTILES.values()), _ACCURACY).alias(
            "estimates"
        ),
    )
    formatted = daily_stats.withColumn(
        "day_of_year", month_day_text(F.col("day_of_year"))
    )
    return unpack_array(formatted, "estimates", list(QUANTILES))


def build_winter_sketches(readings: DataFrame) -> DataFrame:
    """Build a quantile sketch per series and winter: ``n_values`` and 100 ``points``, each representing 1% of values."""
    ts = F.col("ts")
    quantiles = [(index + 0.5) / SUMMARY_POINTS for index in range(SUMMARY_POINTS)]
    by_winter = (
        drop_null_values(readings)
        .filter(in_season(ts))
        .withColumn("winter_year", winter_year(ts))
        .groupBy(*SERIES_WINTER_KEY)
    )
    return by_winter.agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("value", quantiles, _ACCURACY).alias("points"),
    )


def estimate_decade_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate percentiles per series and decade from winter sketches alone, within about 1% rank error.

    Merges the points of up to ten winters, weighting each point by its winter's value count.
    """
    group_keys = [*SERIES_KEY, "decade"]
    decade = F.col("winter_year") - F.pmod("winter_year", F.lit(10))
    points = sketches.select(
        *SERIES_KEY,
        decade.alias("decade"),
        "n_values",
        F.explode("points").alias("point"),
    )
    decade_window = Window.partitionBy(*group_keys)
    cdf = F.sum("n_values").over(decade_window.orderBy("point")) / F.sum(
        "n_values"
    ).over(decade_window)
    estimates = [
        F.min(F.when(F.col("reached") >= quantile, F.col("point"))).alias(name)
        for name, quantile in _DECADE_QUANTILES.items()
    ]
    by_decade = points.withColumn("reached", cdf).groupBy(*group_keys)
    return by_decade.agg(
        (F.count("*") / SUMMARY_POINTS).cast("bigint").alias("n_winters"),
        (F.sum("n_values") / SUMMARY_POINTS).cast("bigint").alias("n_values"),
        *estimates,
    )


def compute_network_coverage(raw_df: DataFrame) -> DataFrame:
    """Count reporting gages, gage-days and ice-affected gages per series type and month, with an ``all`` months rollup.

    Each gage-month is reduced to a 31-bit mask of reporting days before the shuffle. The masks merge like a
    distinct-count sketch but are lossless, so the counts are exact.
    """
    ts = F.col("ts")
    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth(ts) - 1)
    site_months = drop_null_timestamps(raw_df).groupBy(
        *SERIES_KEY, year_month(ts).alias("month")
    )
    monthly_stats = site_months.agg(
        F.bit_count(F.bit_or(day_bit)).alias("days"),
        F.bool_or(is_ice(F.col("raw_value"))).alias("iced"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )
    time_bounds = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    periods = monthly_stats.withColumn(
        "period", F.explode(F.array(year_month_text(F.col("month")), F.lit("all")))
    )
    site_stats = periods.groupBy(*SERIES_KEY, "period").agg(
        F.sum("days").alias("days"), F.bool_or("iced").alias("iced"), *time_bounds
    )
    return site_stats.groupBy("series_type", "period").agg(
        F.count("*").alias("n_sites"),
        F.sum("days").alias("n_site_days"),
        F.count_if("iced").alias("n_ice_sites"),
        *time_bounds,
    )
