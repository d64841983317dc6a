"""Find the peak near each break-up event date and extract the normalised window around it.

The range join between events and readings runs as an equi-join on gage and week, followed by an exact range filter.
This needs no broadcast, distributes high-volume gages by week, and compares each reading only with nearby events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thawline.functions.numbers import earliest_time_of_max
from thawline.functions.times import interval, midnight
from thawline.operators.ordering import SLICE, slice_number, slices_between
from thawline.series import EVENT_KEY, SERIES_KEY, SERIES_EVENT_KEY, SERIES_TYPES
from thawline.settings import DEFAULT_EVENT_WINDOW, EventWindow

# The peak search runs from 00:00 on the day before the event to 00:00 on the day after, inclusive.
PEAK_SEARCH_RADIUS = timedelta(days=1)
PEAK_ONLY = EventWindow(0, 0)


def _time_bounds(
    centre: Column, before: timedelta, after: timedelta
) -> tuple[Column, Column]:
    return centre - interval(before), centre + interval(after)


def event_time_bounds(window: EventWindow) -> tuple[Column, Column]:
    """Return the earliest and latest timestamps that could fall in the window of the event on ``event_date``."""
    return _time_bounds(
        midnight(F.col("event_date")),
        PEAK_SEARCH_RADIUS + window.before,
        PEAK_SEARCH_RADIUS + window.after,
    )


def _join_events(
    df: DataFrame, events: DataFrame, window: EventWindow, how: str
) -> DataFrame:
    """Join rows to the events whose window they could fall in, also matching on ``series_type`` if events have it."""
    start, end = event_time_bounds(window)
    join_keys = [key for key in SERIES_KEY if key in events.columns]
    event_slices = events.select(
        *(F.col(key).alias(f"event_{key}") for key in join_keys),
        "event_date",
        slices_between(start, end).alias(SLICE),
    )
    key_conditions = [F.col(key) == F.col(f"event_{key}") for key in join_keys]
    return df.join(
        event_slices,
        [
            *key_conditions,
            slice_number(F.col("ts")) == F.col(SLICE),
            F.col("ts").between(start, end),
        ],
        how,
    )


def filter_near_events(
    df: DataFrame, events: DataFrame, window: EventWindow = DEFAULT_EVENT_WINDOW
) -> DataFrame:
    """Keep rows within any event's time bounds. Apply to landed rows to avoid deduplicating the full history."""
    return _join_events(df, events, window, "left_semi")


def assign_to_events(
    df: DataFrame, events: DataFrame, window: EventWindow = DEFAULT_EVENT_WINDOW
) -> DataFrame:
    """Return each row once per event whose time bounds contain it, adding that ``event_date``."""
    return _join_events(df, events, window, "inner").select(*df.columns, "event_date")


def _peak_candidate_value() -> Column:
    in_search_range = F.col("ts").between(
        *_time_bounds(
            midnight(F.col("event_date")), PEAK_SEARCH_RADIUS, PEAK_SEARCH_RADIUS
        )
    )
    return F.when(in_search_range, F.col("value"))


def _is_on_event_date() -> Column:
    return F.col("ts").cast("date") == F.col("event_date")


def _is_in_window(window: EventWindow) -> Column:
    return F.col("ts").between(
        *_time_bounds(F.col("peak_ts"), window.before, window.after)
    )


def find_event_peaks(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Find the peak for each series and event with a reading on the event date and a value in the search range."""
    grouped = assign_to_events(readings, events, PEAK_ONLY).groupBy(*SERIES_EVENT_KEY)
    peaks = grouped.agg(
        F.bool_or(_is_on_event_date()).alias("has_date"),
        earliest_time_of_max(F.col("value"), F.col("ts")).alias("peak_ts"),
        F.max("value").alias("peak_value"),
    )
    return peaks.filter(F.col("has_date") & F.col("peak_ts").isNotNull()).drop(
        "has_date"
    )


def _with_peaks(
    readings: DataFrame, events: DataFrame, window: EventWindow
) -> DataFrame:
    """Add ``has_date`` and the peak, if any, to each event's readings. Each window partition spans only a few days."""
    window_spec = Window.partitionBy(*SERIES_EVENT_KEY)
    candidate_value = _peak_candidate_value()
    sort_key = F.when(
        candidate_value.isNotNull(),
        F.struct((-candidate_value).alias("negated"), "ts", "value"),
    )
    event_columns = {
        "has_date": F.bool_or(_is_on_event_date()).over(window_spec),
        "best": F.min(sort_key).over(window_spec),
    }
    peak = F.when(F.col("has_date"), F.col("best"))
    event_readings = assign_to_events(readings, events, window).withColumns(
        event_columns
    )
    return event_readings.withColumns(
        {"peak_ts": peak["ts"], "peak_value": peak["value"]}
    ).drop("best")


def extract_event_windows(
    readings: DataFrame, events: DataFrame, window: EventWindow = DEFAULT_EVENT_WINDOW
) -> DataFrame:
    """Return the readings around each peak with ``q_over_qp`` (ratio to the peak) and ``dq`` (rise).

    The rise is measured from the minimum of the whole window, before or after the peak. The ratio can exceed 1
    because the window is wider than the peak search range.
    """
    value = F.col("value")
    event_readings = (
        _with_peaks(readings, events, window)
        .filter(_is_in_window(window))
        .drop("has_date")
    )
    window_min = F.min(value).over(Window.partitionBy(*SERIES_EVENT_KEY))
    return event_readings.withColumns(
        {
            "q_over_qp": F.try_divide(value, F.col("peak_value")),
            "dq": value - window_min,
        }
    )


def compute_event_outcomes(
    readings: DataFrame,
    events: DataFrame,
    series: DataFrame,
    window: EventWindow = DEFAULT_EVENT_WINDOW,
) -> DataFrame:
    """Return the peak and window minimum per event and series type, with a ``status`` explaining any missing peak.

    ``series`` must list every series that has any readings, since ``readings`` only needs to cover the events.
    """
    grouped = _with_peaks(readings, events, window).groupBy(
        *SERIES_EVENT_KEY, "has_date", "peak_ts", "peak_value"
    )
    event_stats = grouped.agg(
        F.min(F.when(_is_in_window(window), F.col("value"))).alias("window_min")
    )
    expected = events.withColumn("series_type", F.explode(F.lit(list(SERIES_TYPES))))
    stored_series = (
        series.select(*SERIES_KEY).distinct().withColumn("has_series", F.lit(True))
    )
    status = (
        F.when(F.col("has_series").isNull(), "no_series")
        .when(~F.col("has_date").eqNullSafe(True), "no_data_on_date")
        .when(F.col("peak_ts").isNull(), "no_value")
        .otherwise("ok")
    )
    outcomes = expected.join(stored_series, SERIES_KEY, "left").join(
        event_stats, SERIES_EVENT_KEY, "left"
    )
    return outcomes.select(
        *EVENT_KEY,
        "series_type",
        status.alias("status"),
        "peak_ts",
        "peak_value",
        "window_min",
    )
