"""Gage and river metrics derived from the peaks and windows of break-up events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thawline.functions.calendars import winter_year
from thawline.functions.numbers import earliest_time_of_max, integer_divide
from thawline.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    hours_between,
    interval,
    micros_between,
    minutes_between,
    within,
)
from thawline.operators.events import find_event_peaks, extract_event_windows
from thawline.operators.ordering import SLICE, slice_number, slices_between
from thawline.operators.percentiles import bounded_percentiles
from thawline.operators.readings import (
    when_series_type,
    drop_null_values,
    filter_series_types,
)
from thawline.series import (
    DAILY_QW,
    DISCHARGE_TYPES,
    EVENT_KEY,
    INST_HW,
    INST_QW,
    MAX_REGULAR_INTERVAL,
    NO_DATA_VALUE,
    SERIES_KEY,
    SERIES_EVENT_KEY,
    SERIES_TYPES,
)
from thawline.settings import DEFAULT_EVENT_WINDOW

MAX_TRAVEL_TIME = timedelta(days=5)
SHAPE_DAYS = range(
    -DEFAULT_EVENT_WINDOW.days_before, DEFAULT_EVENT_WINDOW.days_after + 1
)


def compute_flood_metrics(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each break-up flood's starting flow, rise and fall metrics, and volume from instantaneous discharge."""
    ts = F.col("ts")
    value = F.col("value")
    peak_ts = F.col("peak_ts")
    window_spec = Window.partitionBy(*SERIES_EVENT_KEY).orderBy(ts)
    values = drop_null_values(
        extract_event_windows(filter_series_types(readings, INST_QW), events)
    ).withColumns(
        {
            "previous_ts": F.lag(ts).over(window_spec),
            "previous": F.lag(value).over(window_spec),
        }
    )
    previous_ts = F.col("previous_ts")
    previous = F.col("previous")
    is_regular = within(previous_ts, ts, MAX_REGULAR_INTERVAL)
    seconds = micros_between(previous_ts, ts) / MICROS_PER_SECOND
    rise_start = F.min(
        F.when(
            ts <= peak_ts, F.struct(value, hours_between(ts, peak_ts).alias("hours"))
        )
    )
    has_halved = (ts > peak_ts) & (value <= F.col("peak_value") / 2)
    floods = values.groupBy(*SERIES_EVENT_KEY, "peak_value").agg(
        rise_start["value"].alias("start_flow"),
        rise_start["hours"].alias("rise_hours"),
        F.min(F.when(has_halved, hours_between(peak_ts, ts))).alias("half_fall_hours"),
        F.max(
            F.when(is_regular, (value - previous) / hours_between(previous_ts, ts))
        ).alias("max_rise_per_hour"),
        F.sum(F.when(is_regular, (value + previous) / 2 * seconds)).alias(
            "volume_cubic_ft"
        ),
    )
    return floods.drop("series_type")


def build_composite_hydrographs(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate each gage's events by hourly offset from the peak. One ratio per event and hour gives equal weights."""
    values = drop_null_values(
        extract_event_windows(filter_series_types(readings, *DISCHARGE_TYPES), events)
    ).filter(F.col("peak_value") > 0)
    offset = (
        F.floor(hours_between(F.col("peak_ts"), F.col("ts")))
        .cast("int")
        .alias("offset_hours")
    )
    ratios = values.groupBy(*SERIES_EVENT_KEY, offset).agg(
        F.avg("q_over_qp").alias("value")
    )
    return bounded_percentiles(
        ratios,
        [*SERIES_KEY, "offset_hours"],
        {"p25_ratio": 0.25, "median_ratio": 0.5, "p75_ratio": 0.75},
        [F.count("*").alias("n_events"), F.avg("value").alias("mean_ratio")],
    )


def compare_peaks(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Return each event's three peaks, instantaneous-to-daily peak ratio, and lead time of stage over discharge."""
    value, ts = F.col("peak_value"), F.col("peak_ts")
    daily_peak = F.max(when_series_type(DAILY_QW, value))
    inst_peak = F.max(when_series_type(INST_QW, value))
    peaks = find_event_peaks(
        filter_series_types(readings, *SERIES_TYPES), events
    ).groupBy(*EVENT_KEY)
    return peaks.agg(
        daily_peak.alias("daily_peak"),
        inst_peak.alias("inst_peak"),
        F.max(when_series_type(INST_HW, value)).alias("stage_peak"),
        F.try_divide(inst_peak, daily_peak).alias("peak_ratio"),
        minutes_between(
            F.max(when_series_type(INST_HW, ts)), F.max(when_series_type(INST_QW, ts))
        ).alias("stage_lead_minutes"),
    )


def compute_stage_frequency(
    readings: DataFrame, events: DataFrame, full_record: DataFrame
) -> DataFrame:
    """Compute the annual exceedance probability of each year's maximum break-up stage.

    Years without a break-up also count, so ``full_record`` must hold all reading times, not only those near events.
    """
    value = F.col("peak_value")
    date = F.col("event_date")
    peaks = find_event_peaks(filter_series_types(readings, INST_HW), events).filter(
        value != NO_DATA_VALUE
    )
    annual_maxima = peaks.groupBy(
        "site_no", winter_year(date).alias("winter_year")
    ).agg(
        earliest_time_of_max(value, date).alias("event_date"),
        F.max(value).alias("stage"),
    )
    n_years = F.count_distinct(winter_year(F.col("ts"))).cast("int").alias("n_years")
    record_lengths = (
        filter_series_types(full_record, INST_HW).groupBy("site_no").agg(n_years)
    )
    rank = F.row_number().over(
        Window.partitionBy("site_no").orderBy(F.desc("stage"), "winter_year")
    )
    ranked = annual_maxima.withColumn("stage_rank", rank).join(
        record_lengths, "site_no"
    )
    return ranked.withColumn("exceedance", F.col("stage_rank") / (F.col("n_years") + 1))


def compute_downstream_lags(peaks: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the lag in hours from each peak to the nearest peak of its series type at the next downstream gage."""
    ts = F.col("peak_ts")
    downstream_ts = F.col("downstream_ts")
    max_lag = interval(MAX_TRAVEL_TIME)
    upstream = peaks.join(links, "site_no").withColumn(
        SLICE, slices_between(ts - max_lag, ts + max_lag)
    )
    downstream = peaks.select(
        F.col("site_no").alias("downstream_site_no"),
        "series_type",
        slice_number(ts).alias(SLICE),
        ts.alias("downstream_ts"),
        F.col("event_date").alias("downstream_event_date"),
    )
    pairs = upstream.join(downstream, ["downstream_site_no", "series_type", SLICE])
    sort_key = F.struct(
        F.abs(micros_between(ts, downstream_ts)).alias("distance"),
        hours_between(ts, downstream_ts).alias("lag_hours"),
        "downstream_event_date",
    )
    candidates = pairs.filter(
        downstream_ts.between(ts - max_lag, ts + max_lag)
    ).groupBy(*EVENT_KEY, "series_type", "downstream_site_no")
    nearest = F.min(sort_key)
    return candidates.agg(
        nearest["downstream_event_date"].alias("downstream_event_date"),
        nearest["lag_hours"].alias("lag_hours"),
    )


def compute_event_shapes(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Build ``shape`` by dividing the 11 daily flows around a positive peak by their max. Skip incomplete events."""
    offset_micros = micros_between(F.col("peak_ts"), F.col("ts"))
    values = drop_null_values(
        extract_event_windows(filter_series_types(readings, DAILY_QW), events)
    ).filter(F.col("peak_value") > 0)
    days = values.filter(offset_micros % MICROS_PER_DAY == 0).withColumn(
        "day", integer_divide(offset_micros, MICROS_PER_DAY)
    )
    flows = [F.max(F.when(F.col("day") == day, F.col("value"))) for day in SHAPE_DAYS]
    shapes = days.groupBy(*SERIES_EVENT_KEY).agg(
        F.count("*").alias("n_days"),
        F.array(*(F.try_divide(flow, F.max("value")) for flow in flows)).alias("shape"),
    )
    return shapes.filter(F.col("n_days") == len(SHAPE_DAYS)).select(*EVENT_KEY, "shape")
