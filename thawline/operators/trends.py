"""Long-term trend and change-point detection. Each gage is first aggregated to a small array of annual values."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.functions.calendars import day_of_winter_year, winter_year
from thawline.functions.nested import evaluate_once
from thawline.functions.numbers import sorted_median
from thawline.operators.flows import summarize_complete_years

MIN_REGIME_YEARS = 3
MIN_TREND_YEARS = 3


def _pairwise_slopes(years: Column) -> Column:
    """Return the sorted slopes between all pairs of a gage's years.

    The pairs stay in an array on the gage's row, whose size is bounded by the number of years on record.
    """

    def slopes_to_later_years(first: Column, index: Column) -> Column:
        later_years = F.slice(years, index + 2, F.size(years))
        return F.transform(
            later_years,
            lambda second: (second["day"] - first["day"])
            / (second["year"] - first["year"]),
        )

    return F.sort_array(F.flatten(F.transform(years, slopes_to_later_years)))


def breakup_date_trends(events: DataFrame) -> DataFrame:
    """Compute each gage's Theil-Sen slope and Mann-Kendall score for the last break-up day of each winter year."""
    event_date = F.col("event_date")
    last_breakups = events.groupBy(
        "site_no", winter_year(event_date).alias("year")
    ).agg(F.max(day_of_winter_year(event_date)).alias("day"))
    sites = last_breakups.groupBy("site_no").agg(
        F.sort_array(F.collect_list(F.struct("year", "day"))).alias("years")
    )
    with_slopes = sites.where(F.size("years") >= MIN_TREND_YEARS).withColumn(
        "slopes", evaluate_once(_pairwise_slopes(F.col("years")))
    )
    trend_score = F.aggregate(
        "slopes", F.lit(0.0), lambda acc, slope: acc + F.signum(slope)
    )
    return with_slopes.select(
        "site_no",
        F.size("years").alias("n_years"),
        sorted_median(F.sort_array("years.day")).alias("median_day"),
        sorted_median(F.col("slopes")).alias("slope_days_per_year"),
        trend_score.cast("bigint").alias("trend_score"),
    )


def _find_segments(means: Sequence[float]) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` segment bounds using binary segmentation.

    A segment is split where the sum of squared deviations is lowest, provided the split more than halves it. Costs
    use exact fractions of the means rounded to 12 significant digits, so floating-point error from summing flows
    cannot introduce or shift a change point.
    """
    exact_means = [Fraction(f"{mean:.11e}") for mean in np.nan_to_num(means)]
    prefix_sums = list(accumulate(exact_means, initial=0))
    prefix_squares = list(accumulate((mean * mean for mean in exact_means), initial=0))

    def cost(start: int, stop: int) -> Fraction:
        return (
            prefix_squares[stop]
            - prefix_squares[start]
            - (prefix_sums[stop] - prefix_sums[start]) ** 2 / (stop - start)
        )

    pending = [(0, len(means))]
    while pending:
        start, stop = pending.pop()
        splits = range(start + MIN_REGIME_YEARS, stop - MIN_REGIME_YEARS + 1)
        best = min(
            ((cost(start, split) + cost(split, stop), split) for split in splits),
            default=None,
        )
        if best and best[0] < cost(start, stop) / 2:
            pending += [(start, best[1]), (best[1], stop)]
        else:
            yield start, stop


def _segment_bounds(means: pd.Series) -> pd.Series:
    return means.map(
        lambda site_means: [[start, stop] for start, stop in _find_segments(site_means)]
    )


def detect_flow_regimes(flows: DataFrame) -> DataFrame:
    """Split each gage's complete years into regimes at change points in annual mean flow."""
    annual_means = F.sort_array(
        F.collect_list(F.struct("winter_year", "mean_flow"))
    ).alias("years")
    sites = summarize_complete_years(flows).groupBy("site_no").agg(annual_means)
    bounds = F.pandas_udf(_segment_bounds, "array<array<int>>")("years.mean_flow")
    segments = sites.withColumn("bounds", F.explode(bounds))
    start = F.get("bounds", 0)
    stop = F.get("bounds", 1)
    regimes = segments.select(
        "site_no", F.slice("years", start + 1, stop - start).alias("years")
    )
    sum_of_means = F.aggregate(
        "years.mean_flow", F.lit(0.0), lambda acc, mean: acc + mean
    )
    return regimes.select(
        "site_no",
        F.array_min("years.winter_year").alias("first_year"),
        F.array_max("years.winter_year").alias("last_year"),
        F.size("years").alias("n_years"),
        (sum_of_means / F.size("years")).alias("mean_flow"),
    )
