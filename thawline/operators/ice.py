"""Ice cover derived from readings that report ``Ice`` instead of a discharge value."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thawline.functions.calendars import in_season, winter_year
from thawline.operators.ordering import (
    find_partial_runs,
    merge_partial_runs,
    with_day_runs,
    with_neighbours,
)
from thawline.operators.readings import filter_series_types
from thawline.series import DISCHARGE_TYPES, EVENT_KEY, SERIES_KEY

MAX_GAP_IN_SPELL = timedelta(hours=24)
MIN_COVER_DAYS = 5
LISTED_DATE_TOLERANCE_DAYS = 3


def ice_spells(readings: DataFrame) -> DataFrame:
    """Find consecutive runs of ice-flagged discharge readings, with the last known flow before and the first after."""
    flow_columns = ["flow_before", "flow_after"]
    discharge = filter_series_types(readings, *DISCHARGE_TYPES)
    with_adjacent_flows = with_neighbours(
        discharge,
        SERIES_KEY,
        before={"flow_before": "value"},
        after={"flow_after": "value"},
    )
    partial_runs = find_partial_runs(
        with_adjacent_flows,
        SERIES_KEY,
        F.when(F.col("is_ice"), True),
        MAX_GAP_IN_SPELL,
        keep=flow_columns,
    )
    spells = merge_partial_runs(
        partial_runs, SERIES_KEY, MAX_GAP_IN_SPELL, keep=flow_columns
    )
    return spells.select(*SERIES_KEY, "start_ts", "end_ts", "n_readings", *flow_columns)


def summarize_discharge_days(readings: DataFrame) -> DataFrame:
    """Aggregate both discharge series per gage and ``day`` into ``iced`` (any ice-flagged reading) and ``max_flow``."""
    by_day = filter_series_types(readings, *DISCHARGE_TYPES).groupBy(
        "site_no", F.col("ts").cast("date").alias("day")
    )
    return by_day.agg(
        F.bool_or("is_ice").alias("iced"), F.max("value").alias("max_flow")
    )


def summarize_ice_seasons(readings: DataFrame) -> DataFrame:
    """Return first and last ice dates, ice days, and the count and maximum length of ice runs per gage and winter."""
    day = F.col("day")
    winter_key = ["site_no", "winter_year"]
    daily_summary = summarize_discharge_days(
        readings.filter(in_season(F.col("ts")))
    ).withColumn("winter_year", winter_year(day))
    ice_day = F.when(F.col("iced"), day)
    by_run = with_day_runs(
        daily_summary.repartition(*winter_key), [*winter_key, "iced"], "day"
    ).groupBy(*winter_key, "iced", "run_no")
    run_stats = by_run.agg(
        F.count("*").alias("observed_days"),
        F.count(ice_day).alias("ice_days"),
        F.min(ice_day).alias("first_ice"),
        F.max(ice_day).alias("last_ice"),
    )
    return run_stats.groupBy(*winter_key).agg(
        F.sum("observed_days").cast("int").alias("observed_days"),
        F.sum("ice_days").cast("int").alias("ice_days"),
        F.min("first_ice").alias("first_ice"),
        F.max("last_ice").alias("last_ice"),
        F.count_if("iced").cast("int").alias("n_covers"),
        F.max("ice_days").cast("int").alias("longest_cover_days"),
    )


def with_listed_date(df: DataFrame, day: Column, events: DataFrame) -> DataFrame:
    """Add ``listed_date``, the gage's nearest listed break-up within three days of ``day``.

    Ties resolve to the earlier date. Input rows must be distinct.
    """
    listed_date = F.col("listed_date")
    candidate_dates = F.sequence(
        F.date_sub(day, LISTED_DATE_TOLERANCE_DAYS),
        F.date_add(day, LISTED_DATE_TOLERANCE_DAYS),
    )
    listed_events = events.withColumn("listed_date", F.col("event_date"))
    matches = df.withColumn("event_date", F.explode(candidate_dates)).join(
        listed_events, EVENT_KEY, "left"
    )
    nearest_date = F.min_by(
        listed_date,
        F.when(
            listed_date.isNotNull(),
            F.struct(F.abs(F.datediff(listed_date, day)), listed_date),
        ),
    )
    return matches.groupBy(*df.columns).agg(nearest_date.alias("listed_date"))


def breakup_candidates(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Find the first ice-free day after each run of five or more ice days, with the nearest listed break-up, if any."""
    day = F.col("day")
    window = Window.partitionBy("site_no").orderBy("day")
    follows_ice_day = (
        F.lag("iced").over(window) & (F.datediff(day, F.lag(day).over(window)) == 1)
    ).eqNullSafe(True)
    daily_summary = summarize_discharge_days(readings).withColumn(
        "after_ice", follows_ice_day
    )
    cover_start = F.max(F.when(F.col("iced") & ~F.col("after_ice"), day)).over(window)
    first_ice_free_days = daily_summary.withColumn(
        "ice_days", F.datediff(day, cover_start)
    ).filter(F.col("after_ice") & ~F.col("iced"))
    eligible_days = first_ice_free_days.filter(
        F.col("max_flow").isNotNull() & (F.col("ice_days") >= MIN_COVER_DAYS)
    )
    candidates = eligible_days.select(
        "site_no", day.alias("candidate_date"), "ice_days", "max_flow"
    )
    return with_listed_date(candidates, F.col("candidate_date"), events)
