"""Detect ice jams from their effects on stage and discharge.

Upstream of a jam, the stage is higher than the discharge predicts (backwater). Downstream, discharge dips while the jam
holds and surges on release, and the released ice may jam again. Rain raises stage and discharge together along the
rating curve, so it produces no backwater. Spikes are filtered out first, and constant readings indicate a stuck sensor.

Readings are aggregated to one row per gage and hour, so each window partition is bounded by the length of the record.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thawline.functions.calendars import in_season
from thawline.functions.numbers import (
    earliest_time_of_max,
    null_if_sentinel,
    median_of_three,
)
from thawline.functions.times import truncate_to_hour, interval, within
from thawline.models.rating import fit_ratings, rated_stage
from thawline.operators.ice import with_listed_date
from thawline.operators.ordering import SLICE, slice_number, slices_between
from thawline.operators.readings import when_series_type
from thawline.series import INST_HW, INST_QW
from thawline.settings import Season
from thawline.sinks.scratch import materialize

BACKWATER_FEET = 1.0
MIN_JAM_HOURS = 2
# A jam requires the gage to have reported ice within this lookback. Meters that measure under ice never report it, so
# the fallback requires ice season plus a signal at the downstream gage, which rules out a frozen sensor line.
ICE_LOOKBACK = timedelta(days=7)
ICE_SEASON = Season("11-01", "04-30")
# Maximum delay before a jam affects the downstream gage, and the minimum detrended hourly discharge change to flag.
TRAVEL_TIME = timedelta(hours=24)
SIGNIFICANT_CHANGE_RATIO = 0.1
# The time in an observer's note may be off by a full day.
NOTE_TOLERANCE = timedelta(hours=26)

_HOUR = timedelta(hours=1)
_NEIGHBOUR_OFFSETS = {"before": -1, "after": 1}
_JAM_KEYS = ["site_no", "start_ts"]


def _hourly_window() -> WindowSpec:
    return Window.partitionBy("site_no").orderBy("ts")


def _value_at_hour_offset(column: Column, offset_hours: int) -> Column:
    """Return the column's value exactly ``offset_hours`` from the current row, or null across a gap in the data."""
    ts = F.col("ts")
    is_contiguous = (
        F.lead(ts, offset_hours).over(_hourly_window())
        == ts + interval(_HOUR) * offset_hours
    )
    return F.when(is_contiguous, F.lead(column, offset_hours).over(_hourly_window()))


def _with_rolling_medians(hourly_df: DataFrame, **source_cols: str) -> DataFrame:
    """Set each named column to the centered three-hour median of its source column, or null if a value is missing."""
    neighbour_cols = {
        f"{name}_{suffix}": _value_at_hour_offset(F.col(name), offset)
        for name in source_cols.values()
        for suffix, offset in _NEIGHBOUR_OFFSETS.items()
    }

    def rolling_median(name: str) -> Column:
        before = F.col(f"{name}_before")
        value = F.col(name)
        after = F.col(f"{name}_after")
        return F.when(
            (before + value + after).isNotNull(), median_of_three(before, value, after)
        )

    return (
        hourly_df.withColumns(neighbour_cols)
        .withColumns(
            {
                output_col: rolling_median(name)
                for output_col, name in source_cols.items()
            }
        )
        .drop(*neighbour_cols)
    )


def _aggregate_hourly_readings(readings: DataFrame) -> DataFrame:
    """Return despiked ``stage`` and ``discharge`` and an ``after_ice`` flag for each gage and hour with a discharge."""
    ts = F.col("ts")
    value = null_if_sentinel(F.col("value"))
    relevant_readings = readings.filter(
        F.col("series_type").isin(INST_QW, INST_HW) | F.col("is_ice")
    )
    hourly_df = relevant_readings.groupBy(
        "site_no", truncate_to_hour(ts).alias("ts")
    ).agg(
        F.min(when_series_type(INST_HW, value)).alias("stage"),
        F.min(when_series_type(INST_QW, F.when(value > 0, value))).alias("discharge"),
        F.bool_or("is_ice").alias("iced"),
    )
    has_recent_ice = within(
        F.max(F.when(F.col("iced"), ts)).over(_hourly_window()), ts, ICE_LOOKBACK
    ).eqNullSafe(True)
    despiked = _with_rolling_medians(
        hourly_df.withColumn("after_ice", has_recent_ice),
        stage="stage",
        discharge="discharge",
    )
    return despiked.filter(F.col("discharge").isNotNull()).drop("iced")


def _find_backwater_episodes(hourly_df: DataFrame) -> DataFrame:
    """Find runs of hours with the stage above the gage's rating curve, excluding runs with a stuck sensor."""
    ts = F.col("ts")
    stage = F.col("stage")
    backwater = F.col("backwater")
    has_backwater = F.col("dammed")
    with_ratings = hourly_df.filter(stage.isNotNull()).join(
        fit_ratings(hourly_df), "site_no"
    )
    with_backwater = with_ratings.withColumn(
        "backwater", stage - rated_stage(F.col("discharge"))
    )
    with_backwater = with_backwater.withColumn(
        "dammed", (backwater >= BACKWATER_FEET).eqNullSafe(True)
    )

    continues_episode = F.lag(has_backwater).over(_hourly_window()) & within(
        F.lag(ts).over(_hourly_window()), ts, 4 * _HOUR
    )
    next_ts = F.lead(ts).over(_hourly_window())
    with_boundaries = with_backwater.withColumns(
        {
            "start_ts": F.when(~continues_episode.eqNullSafe(True), ts),
            "next_ts": F.when(within(ts, next_ts, 4 * _HOUR), next_ts),
        }
    )
    by_episode = (
        with_boundaries.filter(has_backwater)
        .withColumn("start_ts", F.max("start_ts").over(_hourly_window()))
        .groupBy(*_JAM_KEYS)
    )
    has_variation = (F.max(stage) > F.min(stage)) & (
        F.max("discharge") > F.min("discharge")
    )
    episodes = by_episode.agg(
        earliest_time_of_max(backwater, ts).alias("peak_ts"),
        F.max(ts).alias("end_ts"),
        F.max_by("next_ts", ts).alias("release_ts"),
        F.max(stage).alias("peak_stage"),
        F.max(backwater).alias("backwater_ft"),
        F.bool_or("after_ice").alias("after_ice"),
        (has_variation & (F.count("*") >= MIN_JAM_HOURS)).alias("is_jam"),
    )
    return episodes.filter("is_jam").drop("is_jam")


def _detect_jam_signals(hourly_df: DataFrame, jams: DataFrame) -> DataFrame:
    """Detect possible signals of an upstream jam: a discharge ``dip`` or ``surge``, or a ``jam`` at the gage itself."""
    log_discharge = F.ln("discharge")
    change = F.col("change")
    hourly_changes = _with_rolling_medians(
        hourly_df.withColumn(
            "step", log_discharge - _value_at_hour_offset(log_discharge, -1)
        ),
        trend="step",
    )
    significant_changes = hourly_changes.withColumn(
        "change", F.col("step") - F.col("trend")
    ).filter(F.abs(change) >= SIGNIFICANT_CHANGE_RATIO)
    discharge_signals = significant_changes.select(
        "site_no", "ts", F.when(change < 0, "dip").otherwise("surge").alias("echo")
    )
    return discharge_signals.unionByName(
        jams.select("site_no", F.col("peak_ts").alias("ts"), F.lit("jam").alias("echo"))
    )


def _with_downstream_signals(
    jams: DataFrame, signals: DataFrame, links: DataFrame
) -> DataFrame:
    """Add the time of the first downstream dip after each jam starts, and of the first surge and jam after it peaks."""
    ts = F.col("ts")
    search_start = F.col("start_ts")
    search_end = F.col("end_ts") + interval(TRAVEL_TIME)
    downstream_signals = signals.withColumnRenamed(
        "site_no", "downstream_site_no"
    ).withColumn(SLICE, slice_number(ts))
    linked_jams = jams.join(links, "site_no", "left")
    with_signals = linked_jams.withColumn(
        SLICE, slices_between(search_start, search_end)
    ).join(downstream_signals, ["downstream_site_no", SLICE], "left")
    min_ts_by_type = {
        "dip": search_start,
        "surge": F.col("peak_ts"),
        "jam": F.col("peak_ts"),
    }
    first_signal_aggs = [
        F.min(
            F.when((F.col("echo") == signal_type) & ts.between(min_ts, search_end), ts)
        ).alias(f"downstream_{signal_type}_ts")
        for signal_type, min_ts in min_ts_by_type.items()
    ]
    return with_signals.groupBy(*linked_jams.columns).agg(*first_signal_aggs)


def _detect_jams(hourly_df: DataFrame, links: DataFrame) -> DataFrame:
    episodes = materialize(_find_backwater_episodes(hourly_df), "episodes")
    candidates = _with_downstream_signals(
        episodes, _detect_jam_signals(hourly_df, episodes.filter("after_ice")), links
    )
    has_downstream_signal = F.coalesce(
        "downstream_dip_ts", "downstream_surge_ts"
    ).isNotNull()
    return candidates.filter(
        F.col("after_ice")
        | (has_downstream_signal & in_season(F.col("start_ts"), ICE_SEASON))
    ).drop("after_ice")


def detect_ice_jams(
    readings: DataFrame, events: DataFrame, links: DataFrame
) -> DataFrame:
    """Return one row per jam with its start, peak and release times and its maximum backwater.

    ``release_ts`` is null if the data stops before the release. A jam is ``confirmed`` if the downstream gage shows a
    dip followed by a surge, or also jams. ``listed_date`` is the nearest manually listed break-up and is not used for
    detection. Jams that form and release while discharge is missing due to ice cannot be measured; rapid-rise alerts
    cover those.
    """
    jams = _detect_jams(
        materialize(_aggregate_hourly_readings(readings), "hours"), links
    ).drop("end_ts")
    has_dip_then_surge = (
        F.col("downstream_dip_ts") < F.col("downstream_surge_ts")
    ).eqNullSafe(True)
    with_confirmation = jams.withColumn(
        "confirmed", has_dip_then_surge | F.col("downstream_jam_ts").isNotNull()
    )
    return with_listed_date(with_confirmation, F.col("peak_ts").cast("date"), events)


def score_against_notes(
    readings: DataFrame, notes: DataFrame, links: DataFrame
) -> DataFrame:
    """Count detected jams and observer notes per gage, and how many of each have a match in the other.

    Notes count only if the gage has both stage and discharge for that hour, since detection requires both.
    Small jams often go unreported, so ``n_jams_noted`` understates the number of true positives.
    """
    formed_at = F.col("formed_at")
    tolerance = interval(NOTE_TOLERANCE)
    match_start = F.col("start_ts") - tolerance
    match_end = F.col("end_ts") + tolerance
    hourly_df = materialize(_aggregate_hourly_readings(readings), "hours")
    measured_hours = hourly_df.dropna(subset="stage").select(
        "site_no", F.col("ts").alias("formed_at")
    )
    eligible_notes = notes.join(
        measured_hours, measured_hours.columns, "left_semi"
    ).withColumn(SLICE, slice_number(formed_at))
    jams = _detect_jams(hourly_df, links).withColumn(
        SLICE, slices_between(match_start, match_end)
    )
    by_site = jams.join(eligible_notes, ["site_no", SLICE], "full").groupBy("site_no")
    return by_site.agg(
        F.count_distinct("start_ts").alias("n_jams"),
        F.count_distinct(
            F.when(formed_at.between(match_start, match_end), F.col("start_ts"))
        ).alias("n_jams_noted"),
        F.count_distinct("report_id").alias("n_notes"),
        F.count_distinct(
            F.when(formed_at.between(match_start, match_end), F.col("report_id"))
        ).alias("n_notes_found"),
    )
