"""Order-dependent operations on time series too large for a single task.

A window over a whole series would send all rows of a high-volume gage to one task. Series are therefore split into
weekly slices and windows run per slice. Slice boundaries are handled in one of three ways:

* ``with_slice_overlap`` copies rows near a boundary into the adjacent slice, for bounded lookback or lookahead;
* ``with_neighbours`` propagates previous and next values across slices, for unbounded lookback or lookahead;
* ``merge_partial_runs`` merges runs that span a boundary.

Series-wide windows receive only one or two rows per slice, so their size is bounded by the number of weeks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thawline.functions.times import interval, within
from thawline.operators.skew import SkewAwareLookup

SLICE = "slice_no"
SLICE_DAYS = 7
_ZERO_DURATION = timedelta(0)
_MAX_TIME_RANGES = 32


def slice_number(ts: Column) -> Column:
    """Return the slice number of a timestamp or date.

    The result is non-nullable. Otherwise, joining on it would add a null filter to only one of two branches of the
    same input, preventing Spark from reusing the shuffle exchange.
    """
    return F.coalesce(
        F.floor(F.unix_date(ts.cast("date")) / SLICE_DAYS).cast("int"), F.lit(0)
    )


def with_slice(df: DataFrame) -> DataFrame:
    """Add the slice number of ``ts``. An existing slice column is kept to preserve its known partitioning."""
    return (
        df if SLICE in df.columns else df.withColumn(SLICE, slice_number(F.col("ts")))
    )


def slices_between(start: Column, end: Column) -> Column:
    """Explode a time range into the numbers of all slices it overlaps."""
    return F.explode(F.sequence(slice_number(start), slice_number(end)))


def filter_to_matching_slices(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys and slice also occur in ``other_df``. Use this to prefilter a large table before a join."""
    slice_no = slice_number(F.col("ts")).alias(SLICE)
    slice_lookup = SkewAwareLookup(
        other_df.select(*keys, slice_no).distinct(), [*keys, SLICE]
    )
    return slice_lookup.join(
        df.select("*", slice_no), spread_by=None, how="left_semi"
    ).drop(SLICE)


def prune_by_time_ranges(
    df: DataFrame, time_ranges: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Return a superset of the rows in the weeks covered by any ``start`` to ``end`` range in ``time_ranges``.

    The distinct weeks are few enough to collect and convert to literal range predicates. These are pushed down to the
    scan to skip files and row groups. If there are too many ranges, those separated by the smallest gaps are merged.
    """
    weeks = sorted(
        week
        for (week,) in time_ranges.select(slices_between(start, end))
        .distinct()
        .collect()
    )
    gaps = [
        (prev_week, next_week)
        for prev_week, next_week in pairwise(weeks)
        if next_week - prev_week > 1
    ]
    gaps = sorted(nlargest(_MAX_TIME_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    bounds = [*weeks[:1], *chain(*gaps), *weeks[-1:]]

    def week_start(week: int) -> Column:
        return F.date_from_unix_date(F.lit(week * SLICE_DAYS)).cast("timestamp_ntz")

    ts = F.col("ts")
    predicates = (
        (ts >= week_start(first)) & (ts < week_start(last + 1))
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return df.filter(reduce(or_, predicates, F.lit(False)))


def slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, SLICE).orderBy("ts")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def previous_non_null(col_name: str, window: WindowSpec) -> Column:
    """Return the last non-null value of a column in the preceding rows."""
    return F.last(col_name, ignorenulls=True).over(_preceding_frame(window))


def next_non_null(col_name: str, window: WindowSpec) -> Column:
    """Return the next non-null value of a column. Uses ``lead``, as an unbounded following frame would be quadratic."""
    return F.expr(f"lead(`{col_name}`) IGNORE NULLS").over(window)


def with_slice_overlap(
    df: DataFrame, back: timedelta, ahead: timedelta = _ZERO_DURATION
) -> DataFrame:
    """Extend each slice with copies of the rows up to ``back`` before it and ``ahead`` after it.

    After applying window functions over ``slice_window``, filter on the ``own`` column to drop the copies.
    """
    ts = F.col("ts")
    replicated = df.withColumn(
        SLICE,
        slices_between(ts - interval(ahead) if ahead else ts, ts + interval(back)),
    )
    return replicated.withColumn("own", F.col(SLICE) == slice_number(ts))


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    before: Mapping[str, str],
    after: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add previous and next non-null values and a 1-based ``row_no`` within each key group.

    ``before`` and ``after`` map output column names to source columns, taking the previous and next non-null value
    respectively. ``ts`` must be unique within each group.
    """
    after = after or {}
    ts = F.col("ts")
    sliced = df.withColumn(SLICE, slice_number(ts))

    def ts_if_not_null(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), ts)

    def last_non_null(column: str) -> Column:
        return F.max(ts) if column == "ts" else F.max_by(column, ts_if_not_null(column))

    slice_summaries = sliced.groupBy(*keys, SLICE).agg(
        F.count("*").alias("n"),
        *(last_non_null(column).alias(name) for name, column in before.items()),
        *(
            F.min_by(column, ts_if_not_null(column)).alias(name)
            for name, column in after.items()
        ),
    )
    series_window = Window.partitionBy(*keys).orderBy(SLICE)
    boundaries = slice_summaries.select(
        *keys,
        SLICE,
        F.coalesce(F.sum("n").over(_preceding_frame(series_window)), F.lit(0)).alias(
            "row_no"
        ),
        *(previous_non_null(name, series_window).alias(name) for name in before),
        *(next_non_null(name, series_window).alias(name) for name in after),
    )
    local_window = slice_window(keys)
    return sliced.join(boundaries.hint("shuffle_hash"), [*keys, SLICE]).withColumns(
        {
            "row_no": F.col("row_no") + F.row_number().over(local_window),
            **{
                name: F.coalesce(previous_non_null(column, local_window), F.col(name))
                for name, column in before.items()
            },
            **{
                name: F.coalesce(next_non_null(column, local_window), F.col(name))
                for name, column in after.items()
            },
        }
    )


def with_previous_time(
    df: DataFrame, keys: Sequence[str], timestamps: DataFrame
) -> DataFrame:
    """Add ``previous_ts``, taking slice boundaries from ``timestamps`` (same times as ``df``, duplicates allowed)."""
    series_window = Window.partitionBy(*keys).orderBy(SLICE)
    boundaries = (
        with_slice(timestamps)
        .groupBy(*keys, SLICE)
        .agg(F.lag(F.max("ts")).over(series_window).alias("previous_ts"))
    )
    joined = with_slice(df).join(boundaries.hint("shuffle_hash"), [*keys, SLICE])
    return joined.withColumn(
        "previous_ts", F.coalesce(F.lag("ts").over(slice_window(keys)), "previous_ts")
    )


def find_partial_runs(
    df: DataFrame,
    keys: Sequence[str],
    state: Column,
    max_gap: timedelta,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Find runs within each slice: consecutive rows with the same ``state``, at most ``max_gap`` apart.

    Rows with a null state also form partial runs, because they separate the runs on either side. The columns in
    ``keep`` are taken from the last row of each partial run.
    """
    ts, window = F.col("ts"), slice_window(keys)
    windowed = (
        with_slice(df)
        .withColumn("state", state)
        .withColumns(
            {
                "position": F.row_number().over(window),
                "previous_ts": F.lag(ts).over(window),
                "previous_state": F.lag("state").over(window),
                "next_ts": F.lead(ts).over(window),
                "next_state": F.lead("state").over(window),
            }
        )
    )

    def is_run_boundary(adjacent_state_col: str, start: Column, end: Column) -> Column:
        return ~(
            F.col(adjacent_state_col).eqNullSafe(F.col("state"))
            & within(start, end, max_gap)
        ).eqNullSafe(True)

    is_run_start = is_run_boundary("previous_state", F.col("previous_ts"), ts)
    with_run_start = windowed.withColumns(
        {
            f"start_{name}": F.max(F.when(is_run_start, F.col(name))).over(
                _cumulative_frame(window)
            )
            for name in ("ts", "position")
        }
    )
    return with_run_start.filter(
        is_run_boundary("next_state", ts, F.col("next_ts"))
    ).select(
        *keys,
        SLICE,
        "state",
        "start_ts",
        ts.alias("end_ts"),
        (F.col("position") - F.col("start_position") + 1)
        .cast("bigint")
        .alias("n_readings"),
        (F.col("start_position") == 1).alias("opens_slice"),
        F.col("next_ts").isNull().alias("closes_slice"),
        *keep,
    )


def merge_partial_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    min_duration: timedelta = _ZERO_DURATION,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Merge ``find_partial_runs`` output across slices, keeping non-null-state runs of at least ``min_duration``.

    The first and last partial runs of each slice are merged in one window per series. Interior runs are already
    complete and stay partitioned by slice.
    """
    start_ts = F.col("start_ts")
    end_ts = F.col("end_ts")
    state = F.col("state")
    at_boundary = F.col("opens_slice") | F.col("closes_slice")
    is_valid_run = state.isNotNull() & (end_ts - start_ts >= interval(min_duration))
    candidates = partial_runs.filter(at_boundary | is_valid_run).withColumn(
        "inner_slice", F.when(~at_boundary, F.col(SLICE))
    )

    window = Window.partitionBy(*keys, "inner_slice").orderBy(start_ts)
    is_continuation = (
        F.col("opens_slice")
        & (F.lag(state).over(window) == state)
        & within(F.lag(end_ts).over(window), start_ts, max_gap)
    )
    with_run_start = candidates.withColumn(
        "run_start", F.when(~is_continuation.eqNullSafe(True), start_ts)
    )
    forward_filled = with_run_start.withColumn(
        "run_start", F.max("run_start").over(_cumulative_frame(window))
    )
    runs = forward_filled.groupBy(
        *keys, "inner_slice", "state", F.col("run_start").alias("start_ts")
    ).agg(
        F.max(end_ts).alias("end_ts"),
        F.sum("n_readings").alias("n_readings"),
        *(F.max_by(name, end_ts).alias(name) for name in keep),
    )
    return runs.filter(is_valid_run).drop("inner_slice")


def with_day_runs(daily_df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Add a ``run_no`` shared by consecutive dates. Expects one row per key and date, which bounds the window size."""
    row_no = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return daily_df.withColumn("run_no", F.unix_date(date_col) - row_no)
