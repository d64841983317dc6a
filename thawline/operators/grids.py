"""Align winter readings to a regular time grid.

A daily series has a grid point at noon on each day of the season. Other series start at 00:00 on the first day and
advance by their sampling interval. Grid alignment is checked arithmetically, so grid rows are generated only when they
are part of the output, and only after the last shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thawline.functions.calendars import (
    season_start_date,
    in_season,
    season_end_date,
    winter_label,
    winter_year,
)
from thawline.functions.nested import evaluate_once
from thawline.functions.numbers import null_if_sentinel, integer_divide
from thawline.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    add_micros,
    micros_between,
    midnight,
    noon,
    within,
)
from thawline.operators.ordering import slice_window, with_slice_overlap
from thawline.operators.readings import instantaneous, filter_series_types
from thawline.operators.skew import SkewAwareLookup, estimate_task_count
from thawline.series import (
    DAILY_QW,
    DEFAULT_INTERVAL_MINUTES,
    MAX_REGULAR_INTERVAL,
    SERIES_KEY,
    SERIES_WINTER_KEY,
)
from thawline.settings import WINTER, Season
from thawline.sinks.scratch import materialize

MAX_DAILY_GAP = timedelta(hours=72)
INSTANTS_PER_BLOCK = 256
_INSTANTS_PER_TASK = 2_000_000
_MAX_STEP_MICROS = 367 * MICROS_PER_DAY


def _get_series_winters(readings: DataFrame, season: Season = WINTER) -> DataFrame:
    """Return the distinct series and winter combinations with at least one reading."""
    ts = F.col("ts")
    year = winter_year(ts, season).alias("winter_year")
    return readings.filter(in_season(ts, season)).select(*SERIES_KEY, year).distinct()


def completeness_percent() -> Column:
    return (100 * F.col("n_present") / F.col("n_expected")).alias("completeness_pct")


def _summary_line() -> Column:
    """Format a line like ``2018-2019: Completeness = 98.12%``. Ties are exact as doubles, so they round to even."""
    hundredths = F.rint(10_000 * F.col("n_present") / F.col("n_expected")).cast(
        "bigint"
    )
    label = winter_label(F.col("winter_year"))
    return F.format_string(
        "%s: Completeness = %d.%02d%%",
        label,
        integer_divide(hundredths, 100),
        hundredths % 100,
    )


class WinterGrids:
    """Time grids for all series. ``intervals`` supplies ``interval_minutes`` overrides for the 15-minute default."""

    def __init__(self, intervals: DataFrame, season: Season = WINTER):
        self._intervals = SkewAwareLookup(
            materialize(intervals.select(*SERIES_KEY, "interval_minutes"), "intervals"),
            SERIES_KEY,
        )
        self.season = season

    def _with_grid(self, df: DataFrame, spread_by: str | None) -> DataFrame:
        """Add ``grid_start``, ``step`` in microseconds and ``n_expected`` to rows that have a ``winter_year``."""
        is_daily = F.col("series_type") == DAILY_QW
        year = F.col("winter_year")
        start_date = season_start_date(year, self.season)
        interval_micros = F.rint(
            F.coalesce("interval_minutes", F.lit(DEFAULT_INTERVAL_MINUTES))
            * MICROS_PER_MINUTE
        )
        clamped_interval = F.greatest(
            F.least(interval_micros, F.lit(float(_MAX_STEP_MICROS))), F.lit(1.0)
        ).cast("bigint")
        step = F.when(is_daily, MICROS_PER_DAY).otherwise(clamped_interval)
        season_micros = (
            F.datediff(season_end_date(year, self.season), start_date).cast("bigint")
            * MICROS_PER_DAY
        )
        if self.season.whole_last_day:
            season_micros += MICROS_PER_DAY - 1
        grid_columns = {
            "grid_start": F.when(is_daily, noon(start_date)).otherwise(
                midnight(start_date)
            ),
            "step": step,
            "n_expected": integer_divide(season_micros, step) + 1,
        }
        return (
            self._intervals.join(df, spread_by, "left")
            .withColumns(grid_columns)
            .drop("interval_minutes")
        )

    def _grids_of(self, readings: DataFrame) -> DataFrame:
        """Return one row of grid parameters per series and winter with at least one reading."""
        return materialize(
            self._with_grid(_get_series_winters(readings, self.season), spread_by=None),
            "grids",
        )

    def place(self, readings: DataFrame) -> DataFrame:
        """Return in-season readings with their winter, grid parameters and grid ``position`` (null if off the grid)."""
        ts, step = F.col("ts"), F.col("step")
        winter_readings = readings.filter(in_season(ts, self.season)).withColumn(
            "winter_year", winter_year(ts, self.season)
        )
        elapsed = micros_between(F.col("grid_start"), ts)
        position = integer_divide(elapsed, step)
        on_grid = (
            (elapsed >= 0) & (elapsed % step == 0) & (position < F.col("n_expected"))
        )
        return self._with_grid(winter_readings, spread_by="ts").withColumn(
            "position", evaluate_once(F.when(on_grid, position))
        )

    def regularise(self, readings: DataFrame) -> DataFrame:
        """Return ``position``, ``value`` and ``observed`` for every grid point of each winter that has a reading.

        Only the readings and one marker row per block of grid points are shuffled. Each row is then exploded to cover
        its own position and the missing ones before the next row. The output is range-partitioned by series type and
        winter, ready for a partitioned write. Each block is contiguous and sorted by time.
        """
        position = F.col("position")
        grid_columns = ["grid_start", "step", "n_expected"]
        block_starts = F.sequence(
            F.lit(0).cast("bigint"), F.col("n_expected") - 1, F.lit(INSTANTS_PER_BLOCK)
        )
        grids = self._grids_of(readings)
        markers = grids.withColumn("position", F.explode(block_starts)).withColumn(
            "observed", F.lit(False)
        )
        aligned = self.place(readings).filter(position.isNotNull())
        observations = aligned.select(
            *SERIES_WINTER_KEY,
            *grid_columns,
            position,
            "value",
            F.lit(True).alias("observed"),
        )

        # Spark would size partitions by the small shuffle input rather than the much larger exploded output.
        n_grid_points = grids.agg(F.sum("n_expected")).first()[0] or 0
        n_partitions = estimate_task_count(
            readings.sparkSession, n_grid_points, _INSTANTS_PER_TASK
        )
        block_key = ["series_type", "winter_year", "site_no", "block"]
        blocks = observations.unionByName(markers, allowMissingColumns=True)
        blocks = blocks.withColumn(
            "block", integer_divide(position, INSTANTS_PER_BLOCK)
        ).repartitionByRange(n_partitions, *block_key)
        block_end = F.least(
            (F.col("block") + 1) * INSTANTS_PER_BLOCK, F.col("n_expected")
        )
        next_position = F.lead(position).over(
            Window.partitionBy(*block_key).orderBy(position, "observed")
        )
        spans = blocks.withColumn("stop", F.coalesce(next_position, block_end)).filter(
            F.col("stop") > position
        )

        grid_index = F.col("at")
        return spans.withColumn(
            "at", F.explode(F.sequence(position, F.col("stop") - 1))
        ).select(
            *SERIES_WINTER_KEY,
            add_micros(F.col("grid_start"), grid_index * F.col("step")).alias("ts"),
            F.when(grid_index == position, F.col("value")).alias("value"),
            (F.col("observed") & (grid_index == position)).alias("observed"),
            grid_index.alias("position"),
        )

    def completeness(self, readings: DataFrame) -> DataFrame:
        """Count expected grid points, grid points with a value and off-grid readings per series and winter."""
        on_grid = F.col("position").isNotNull()
        by_winter = self.place(readings).groupBy(*SERIES_WINTER_KEY, "n_expected")
        counts = by_winter.agg(
            F.count_if(on_grid & F.col("value").isNotNull()).alias("n_present"),
            F.count_if(~on_grid).alias("n_off_grid"),
        )
        return counts.select(
            "*", completeness_percent(), _summary_line().alias("summary_line")
        )

    def fill_holes(self, readings: DataFrame) -> DataFrame:
        """Linearly interpolate grid points in short gaps between valid readings, for winters that have a reading."""
        valid_readings = readings.filter(null_if_sentinel(F.col("value")).isNotNull())
        pairs = _pair_consecutive_readings(
            filter_series_types(valid_readings, DAILY_QW), MAX_DAILY_GAP
        ).unionByName(
            _pair_consecutive_readings(
                instantaneous(valid_readings), MAX_REGULAR_INTERVAL
            )
        )
        before_ts = F.col("before_ts")
        after_ts = F.col("after_ts")
        grid_start = F.col("grid_start")
        step = F.col("step")
        years = F.sequence(
            winter_year(before_ts, self.season), winter_year(after_ts, self.season)
        )
        grid_lookup = SkewAwareLookup(self._grids_of(readings), SERIES_WINTER_KEY)
        pairs_with_grid = grid_lookup.join(
            pairs.withColumn("winter_year", F.explode(years)), spread_by=after_ts
        )

        first_index = F.col("first")
        last_index = F.col("last")
        gaps = pairs_with_grid.filter(after_ts > grid_start).withColumns(
            {
                "first": F.when(before_ts < grid_start, 0).otherwise(
                    integer_divide(micros_between(grid_start, before_ts), step) + 1
                ),
                "last": F.least(
                    integer_divide(micros_between(grid_start, after_ts) - 1, step),
                    F.col("n_expected") - 1,
                ),
            }
        )
        missing_points = gaps.withColumn(
            "at",
            F.explode(
                F.when(first_index <= last_index, F.sequence(first_index, last_index))
            ),
        )
        missing_points = missing_points.withColumn(
            "ts", add_micros(grid_start, F.col("at") * step)
        )

        weight = micros_between(before_ts, F.col("ts")) / micros_between(
            before_ts, after_ts
        )
        value = (
            F.col("before_value")
            + (F.col("after_value") - F.col("before_value")) * weight
        )
        return missing_points.select(
            *SERIES_KEY, "ts", value.alias("value"), before_ts, after_ts
        )


def _pair_consecutive_readings(readings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pair consecutive readings of a series that are at most ``max_gap`` apart."""
    window = slice_window(SERIES_KEY)
    pairs = with_slice_overlap(readings, back=max_gap).select(
        *SERIES_KEY,
        "own",
        F.lag("ts").over(window).alias("before_ts"),
        F.lag("value").over(window).alias("before_value"),
        F.col("ts").alias("after_ts"),
        F.col("value").alias("after_value"),
    )
    return pairs.filter(
        F.col("own") & within(F.col("before_ts"), F.col("after_ts"), max_gap)
    ).drop("own")
