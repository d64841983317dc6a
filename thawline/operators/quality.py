"""Data quality checks for time series: sampling intervals, gaps, stuck values and spikes."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thawline.functions.nested import evaluate_once
from thawline.functions.numbers import (
    is_ice,
    median_of_five,
    parse_number,
    integer_divide,
    round_micro,
)
from thawline.functions.times import (
    MICROS_PER_DAY,
    micros_between,
    minutes_between,
    format_time_range,
    within,
)
from thawline.operators.ordering import (
    SLICE,
    previous_non_null,
    find_partial_runs,
    slice_number,
    slice_window,
    merge_partial_runs,
    with_slice_overlap,
)
from thawline.operators.percentiles import compute_percentiles
from thawline.operators.readings import (
    get_current_raw_values,
    instantaneous,
    drop_null_values,
    drop_null_timestamps,
)
from thawline.series import (
    DAILY_INTERVAL_MINUTES,
    DAILY_QW,
    INST_HW,
    READING_KEY,
    MAX_REGULAR_INTERVAL,
    NO_DATA_VALUE,
    SERIES_KEY,
)

LATE_AFTER = timedelta(days=30)
MIN_STUCK_DURATION = timedelta(hours=12)
SPIKE_WINDOW_RADIUS = timedelta(hours=4)


def _is_regular(start: Column, end: Column) -> Column:
    return within(start, end, MAX_REGULAR_INTERVAL)


def series_quality(readings: DataFrame, census: DataFrame | None = None) -> DataFrame:
    """Compute each series' time range, record counts, sampling interval and completeness.

    The interval is the median time between readings, excluding gaps. Completeness is the record count, including ice
    readings, as a percentage of the count expected at that interval. It can exceed 100 if a logger temporarily sped up.
    """
    ts = F.col("ts")
    is_daily = F.col("series_type") == DAILY_QW
    previous_ts = F.col("previous_ts")
    inst_readings = with_slice_overlap(
        instantaneous(readings), back=MAX_REGULAR_INTERVAL
    )
    inst_readings = inst_readings.withColumn(
        "previous_ts", F.lag(ts).over(slice_window(SERIES_KEY))
    ).filter("own")
    intervals = inst_readings.unionByName(
        readings.filter(is_daily), allowMissingColumns=True
    )
    intervals = intervals.withColumn(
        "value", F.when(_is_regular(previous_ts, ts), minutes_between(previous_ts, ts))
    )
    aggregates = [
        F.count("*").alias("n_records"),
        F.count_if(F.col("is_ice") & (F.col("series_type") != INST_HW)).alias("n_ice"),
        F.min(ts).alias("start_ts"),
        F.max(ts).alias("end_ts"),
    ]
    series_stats = compute_percentiles(
        intervals, SERIES_KEY, {"median_step": 0.5}, aggregates, census
    )

    span = micros_between(F.col("start_ts"), F.col("end_ts"))
    sampling_interval = F.when(is_daily, DAILY_INTERVAL_MINUTES).otherwise(
        F.col("median_step")
    )
    periods = F.when(is_daily, integer_divide(span, MICROS_PER_DAY)).otherwise(
        minutes_between(F.col("start_ts"), F.col("end_ts")) / sampling_interval
    )
    return series_stats.withColumns(
        {
            "sampling_interval_minutes": sampling_interval,
            "expected_periods": periods + 1,
            "completeness_pct": 100 * F.col("n_records") / (periods + 1),
        }
    ).drop("median_step")


def major_gaps(df: DataFrame) -> DataFrame:
    """Find gaps in instantaneous series, except between the first two readings. Duplicate timestamps are allowed.

    A gap cannot fit inside a time bucket of width ``MAX_REGULAR_INTERVAL``, so only each bucket's first and last
    timestamps are shuffled. That is at most twelve pairs per day at any sampling rate, which bounds the window size.
    """
    ts = F.col("ts")
    bucket = F.floor(
        (F.hour(ts) * 60 + F.minute(ts))
        / (MAX_REGULAR_INTERVAL // timedelta(minutes=1))
    )
    bucketed = instantaneous(drop_null_timestamps(df)).groupBy(
        *SERIES_KEY, ts.cast("date").alias("day"), bucket.alias("stretch")
    )
    bucket_bounds = bucketed.agg(F.min(ts).alias("gap_end"), F.max(ts).alias("last_ts"))

    start = F.col("gap_start")
    end = F.col("gap_end")
    window = Window.partitionBy(*SERIES_KEY).orderBy("gap_end")
    intervals = bucket_bounds.withColumns(
        {
            "gap_start": F.lag("last_ts").over(window),
            "series_start": F.first(end).over(window),
        }
    )
    return intervals.filter(
        ~_is_regular(start, end) & (start > F.col("series_start"))
    ).select(
        *SERIES_KEY,
        start,
        end,
        minutes_between(start, end).alias("gap_minutes"),
        format_time_range(start, end).alias("gap_text"),
    )


def interval_changes(df: DataFrame) -> DataFrame:
    """Find sampling interval changes in instantaneous series. Duplicate timestamps are allowed.

    The first two readings set the initial interval, however far apart they are. Later gaps are ignored.

    Intervals are resolved within each slice, except for its first two readings and its first regular interval. Those
    are resolved in one window per series, along with the slice's last reading, which carries the active interval.
    """
    ts = F.col("ts")
    start = F.col("start_ts")
    step = F.col("step")
    active_interval = F.col("in_force")
    timestamps = (
        instantaneous(drop_null_timestamps(df))
        .select(*READING_KEY)
        .distinct()
        .withColumn(SLICE, slice_number(ts))
    )
    local_window = slice_window(SERIES_KEY)
    intervals = (
        timestamps.withColumns(
            {
                "start_ts": F.lag(ts).over(local_window),
                "is_last": F.lead(ts).over(local_window).isNull(),
            }
        )
        .withColumn("is_second", F.row_number().over(local_window) == 2)
        .withColumn("step", F.when(_is_regular(start, ts), minutes_between(start, ts)))
        .withColumn("in_force", previous_non_null("step", local_window))
    )
    at_boundary = (
        start.isNull()
        | F.col("is_second")
        | F.col("is_last")
        | (step.isNotNull() & active_interval.isNull())
    )
    candidates = intervals.filter(at_boundary | (step != active_interval)).withColumn(
        "inner_slice", F.when(~at_boundary, F.col(SLICE))
    )

    merge_window = Window.partitionBy(*SERIES_KEY, "inner_slice").orderBy(ts)
    is_first_step = F.col("inner_slice").isNull() & (
        F.row_number().over(merge_window) == 2
    )
    resolved = (
        candidates.withColumn(
            "start_ts", F.coalesce(start, F.lag(ts).over(merge_window))
        )
        .withColumn(
            "step",
            F.when(is_first_step | _is_regular(start, ts), minutes_between(start, ts)),
        )
        .withColumn("left_in_force", F.coalesce(step, active_interval))
        .withColumn(
            "in_force",
            F.coalesce(
                active_interval, previous_non_null("left_in_force", merge_window)
            ),
        )
    )
    return resolved.filter(step != active_interval).select(
        *SERIES_KEY,
        start,
        ts.alias("end_ts"),
        step.alias("interval_minutes"),
        active_interval.alias("previous_minutes"),
    )


def count_defects(raw_df: DataFrame) -> DataFrame:
    """Count each series' raw rows by quality status. The seven counts after ``n_rows`` sum to ``n_rows``.

    Each week is sorted once and each row is compared with the next. Rows with null timestamps are partitioned by ID hash.
    """
    ts = F.col("ts")
    raw_value = F.col("raw_value")
    number = F.col("number")
    status = F.col("fate")
    count_cols = [
        "n_redelivered",
        "n_untimed",
        "n_superseded",
        "n_ice",
        "n_sentinel",
        "n_numeric",
        "n_unreadable",
    ]
    redelivered, null_ts, superseded, ice, sentinel, numeric, unparseable = range(
        len(count_cols)
    )
    value_kind = (
        F.when(is_ice(raw_value), ice)
        .when(number == NO_DATA_VALUE, sentinel)
        .when(number.isNotNull(), numeric)
    )
    parsed = raw_df.withColumn("number", parse_number(raw_value)).withColumns(
        {
            "kind": value_kind.otherwise(unparseable),
            "late": ~within(ts, F.col("loaded_at"), LATE_AFTER),
            SLICE: F.when(ts.isNull(), F.hash("reading_id")).otherwise(
                slice_number(ts)
            ),
        }
    )

    version_cols = ["ts", "reading_id", "kind", "late"]
    window = Window.partitionBy(*SERIES_KEY, SLICE).orderBy(*version_cols)
    matches_next = {
        name: F.lead(name).over(window).eqNullSafe(F.col(name)) for name in version_cols
    }
    discard_reason = F.when(reduce(and_, matches_next.values()), redelivered).when(
        ts.isNull(), null_ts
    )
    classified = parsed.withColumn(
        "fate",
        discard_reason.when(matches_next["ts"], superseded).otherwise(F.col("kind")),
    )
    return classified.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(status == code).alias(name)
            for code, name in enumerate(count_cols)
        ),
        F.count_if((status == F.col("kind")) & F.col("late")).alias("n_late"),
    )


def preview_series(raw_df: DataFrame, length: int = 5) -> DataFrame:
    """Return each series' first ``length`` readings and total count, using a per-partition top-N to limit shuffling."""
    partition_window = Window.partitionBy(*SERIES_KEY, "source").orderBy("ts")
    with_partition_id = drop_null_timestamps(raw_df).withColumn(
        "source", F.spark_partition_id()
    )
    earliest = with_partition_id.withColumn(
        "rank", F.dense_rank().over(partition_window)
    ).filter(F.col("rank") <= length)
    row_no = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("ts"))
    preview = (
        get_current_raw_values(earliest)
        .withColumn("row_no", row_no)
        .filter(F.col("row_no") <= length)
    )
    counts = (
        drop_null_timestamps(raw_df)
        .groupBy(*SERIES_KEY)
        .agg(F.count_distinct("ts").alias("n_readings"))
    )
    return preview.join(counts, SERIES_KEY).select(
        *SERIES_KEY,
        "row_no",
        "ts",
        "raw_value",
        parse_number(F.col("raw_value")).alias("value"),
        "n_readings",
    )


def find_stuck_runs(
    readings: DataFrame, min_duration: timedelta = MIN_STUCK_DURATION
) -> DataFrame:
    """Find gap-free runs of a constant value in instantaneous series, which may indicate a stuck sensor."""
    partial_runs = find_partial_runs(
        instantaneous(readings), SERIES_KEY, F.col("value"), MAX_REGULAR_INTERVAL
    )
    runs = merge_partial_runs(
        partial_runs, SERIES_KEY, MAX_REGULAR_INTERVAL, min_duration
    )
    return runs.select(
        *SERIES_KEY, "start_ts", "end_ts", "n_readings", F.col("state").alias("value")
    )


def find_spikes(readings: DataFrame) -> DataFrame:
    """Find values that deviate from their centered five-point median by more than ``max(abs(median), 1)``.

    All four adjacent readings must be within ``SPIKE_WINDOW_RADIUS``.
    """
    ts = F.col("ts")
    value = F.col("value")
    median = F.col("local_median")
    window = slice_window(SERIES_KEY)
    window_bounds = {
        "first_ts": F.lag(ts, 2).over(window),
        "last_ts": F.lead(ts, 2).over(window),
    }
    neighbours = {
        f"value_{index}": F.lead(value, offset).over(window)
        for index, offset in enumerate((-2, -1, 1, 2))
    }
    sliced = with_slice_overlap(
        drop_null_values(instantaneous(readings)),
        back=SPIKE_WINDOW_RADIUS,
        ahead=SPIKE_WINDOW_RADIUS,
    )
    windowed = sliced.withColumns(window_bounds | neighbours).filter("own")
    with_median = windowed.withColumn(
        "local_median", evaluate_once(median_of_five(*map(F.col, neighbours), value))
    )
    is_outlier = round_micro(F.abs(value - median)) > F.greatest(
        F.abs(median), F.lit(1.0)
    )
    within_radius = within(F.col("first_ts"), ts, SPIKE_WINDOW_RADIUS) & within(
        ts, F.col("last_ts"), SPIKE_WINDOW_RADIUS
    )
    return with_median.filter(is_outlier & within_radius).select(
        *READING_KEY, value, median, (value - median).alias("deviation")
    )
