"""Plot data preparation: percentile bands, winter envelopes, line breaks and downsampling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thawline.functions.calendars import (
    in_season,
    is_season_day,
    season_end_date,
    winter_label,
    winter_year,
)
from thawline.functions.numbers import null_if_sentinel, positive_log10, integer_divide
from thawline.functions.times import interval, micros_between, noon, within
from thawline.operators.climatology import DAY_OF_YEAR, MONTH_OF_YEAR
from thawline.operators.ordering import SLICE, with_neighbours, with_slice
from thawline.operators.readings import filter_series_types
from thawline.series import DAILY_QW, DISCHARGE_TYPES, INST_QW, READING_KEY, SERIES_KEY
from thawline.settings import WINTER, Season

# Map each plot element to its (lower, upper) statistics. Bands are ordered from bottom to top.
BANDS = {
    "Min-P5": ("min", "p5"),
    "P5-P25": ("p5", "p25"),
    "P25-Median": ("p25", "median"),
    "Median-P75": ("median", "p75"),
    "P75-P95": ("p75", "p95"),
    "P95-Max": ("p95", "max"),
}
LINES = {
    "Min": ("min", "min"),
    "Max": ("max", "max"),
    "Mean": ("mean", "mean"),
    "Median": ("median", "median"),
}
PLOT_LEVELS = (DAY_OF_YEAR, MONTH_OF_YEAR)

LINE_BREAK_AFTER = timedelta(days=1)
PLOT_BUCKETS = 500


def select_plot_statistics(statistics: DataFrame) -> DataFrame:
    """Select the statistics to plot and format ``period`` as an axis label."""
    period = F.when(
        F.col("level") == MONTH_OF_YEAR, F.substring("period", 1, 3)
    ).otherwise(F.col("period"))
    return (
        filter_series_types(statistics, *DISCHARGE_TYPES)
        .filter(F.col("level").isin(*PLOT_LEVELS))
        .withColumn("period", period)
    )


def build_plot_elements(statistics: DataFrame) -> DataFrame:
    """Unpivot discharge statistics into one row for each of the four lines and six bands, with linear and log bounds."""
    elements = [
        F.struct(
            F.lit(name).alias("element"),
            F.col(lower).alias("lower"),
            F.col(upper).alias("upper"),
        )
        for name, (lower, upper) in (LINES | BANDS).items()
    ]
    df = select_plot_statistics(statistics).select(
        *SERIES_KEY, "level", "period_no", "period", F.inline(F.array(*elements))
    )
    return df.withColumns(
        {f"log_{bound}": positive_log10(F.col(bound)) for bound in ("lower", "upper")}
    )


def statistics_source(has_instantaneous: Column) -> Column:
    """Return the series type for a winter's reference statistics: instantaneous discharge if present, else daily."""
    return F.when(has_instantaneous, INST_QW).otherwise(DAILY_QW)


def build_winter_envelopes(
    winters: DataFrame, statistics: DataFrame, season: Season = WINTER
) -> DataFrame:
    """Return day-of-year P5, mean and P95 at noon of each winter day. The last day requires ``season.whole_last_day``.

    ``winters`` has one row per series and ``winter_year`` with readings. Each series' statistics are collected into one
    array of at most 366 days, so the join matches each winter once.
    """
    sources = filter_series_types(winters, *DISCHARGE_TYPES).groupBy(
        "site_no", "winter_year"
    )
    sources = sources.agg(
        statistics_source(F.bool_or(F.col("series_type") == INST_QW)).alias(
            "series_type"
        )
    )

    month_day = F.col("period_no")
    month = integer_divide(month_day, 100).cast("int")
    day_of_month = month_day % 100
    daily_stats = statistics.filter(
        (F.col("level") == DAY_OF_YEAR) & is_season_day(month_day, season)
    )
    series_stats = daily_stats.groupBy(*SERIES_KEY).agg(
        F.collect_list(F.struct("period_no", "p5", "mean", "p95")).alias("days")
    )
    exploded = sources.join(series_stats, SERIES_KEY).select(
        *SERIES_KEY, "winter_year", F.inline("days")
    )

    year = F.col("winter_year")
    month_start = F.make_date(
        year + (month_day < season.first_month_day).cast("int"), month, F.lit(1)
    )
    date = F.date_add(month_start, day_of_month - 1)
    end = season_end_date(year, season)
    is_valid_date = (F.month(date) == month) & (
        date <= end if season.whole_last_day else date < end
    )
    return exploded.filter(is_valid_date).select(
        "site_no",
        year,
        winter_label(year).alias("winter"),
        noon(date).alias("ts"),
        F.col("series_type").alias("stats_source"),
        "p5",
        "mean",
        "p95",
    )


def with_line_breaks(
    readings: DataFrame, longest_step: timedelta = LINE_BREAK_AFTER
) -> DataFrame:
    """Return winter instantaneous discharge, inserting a null row one second before each missing value or gap end."""
    ts = F.col("ts")
    value = F.col("value")
    inserted = F.col("inserted")
    winter_key = ["site_no", "winter_year"]
    discharge = (
        filter_series_types(readings, INST_QW)
        .filter(in_season(ts))
        .withColumn("winter_year", winter_year(ts))
    )
    lagged = with_neighbours(discharge, winter_key, before={"previous_ts": "ts"})
    needs_break = value.isNull() | ~within(F.col("previous_ts"), ts, longest_step)
    inserted_flags = F.when(needs_break, F.lit([True, False])).otherwise(F.lit([False]))
    return lagged.withColumn("inserted", F.explode(inserted_flags)).select(
        *winter_key,
        F.when(inserted, ts - interval(timedelta(seconds=1))).otherwise(ts).alias("ts"),
        inserted,
        F.when(~inserted, value).alias("value"),
    )


def downsample(readings: DataFrame, n_buckets: int = PLOT_BUCKETS) -> DataFrame:
    """Keep each series' first, last, minimum and maximum reading per equal-width time bucket (M4, Jugel et al. 2014).

    The series' time range is joined per slice to avoid skew from dense series. Readings already partitioned by slice
    are not reshuffled; only each bucket's candidate points are.
    """
    ts, value = F.col("ts"), F.col("value")
    valid_df = (
        with_slice(readings)
        .filter(null_if_sentinel(value).isNotNull())
        .select(*READING_KEY, value, SLICE)
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    spans = valid_df.groupBy(*SERIES_KEY, SLICE).agg(
        F.min(F.min(ts)).over(series_window).alias("first_ts"),
        F.max(F.max(ts)).over(series_window).alias("last_ts"),
    )
    elapsed = micros_between(F.col("first_ts"), ts)
    span = micros_between(F.col("first_ts"), F.col("last_ts"))
    # Fall back to slower decimal arithmetic if the product overflows a long, which only happens for spans of centuries.
    raw_bucket = F.coalesce(
        integer_divide(F.try_multiply(elapsed, F.lit(n_buckets)), span),
        integer_divide(elapsed.cast("decimal(30,0)") * n_buckets, span),
    )
    bucket = (
        F.when(span == 0, 0)
        .otherwise(F.least(raw_bucket, F.lit(n_buckets - 1)))
        .cast("int")
    )

    def make_point(ts_col: str, point_value: Column) -> Column:
        return F.struct(F.col(ts_col).alias("ts"), point_value.alias("value"))

    bucketed = valid_df.join(spans.hint("shuffle_hash"), [*SERIES_KEY, SLICE]).groupBy(
        *SERIES_KEY, bucket.alias("bucket")
    )
    extremes = bucketed.agg(
        F.min(ts).alias("start_ts"),
        F.min_by(value, ts).alias("start_value"),
        F.max(ts).alias("end_ts"),
        F.max_by(value, ts).alias("end_value"),
        F.min(F.struct(value, ts)).alias("low"),
        F.min(F.struct((-value).alias("negated"), ts)).alias("high"),
    )
    start_ts, end_ts, low_ts, high_ts = map(
        F.col, ("start_ts", "end_ts", "low.ts", "high.ts")
    )
    points = F.array(
        make_point("start_ts", F.col("start_value")),
        F.when(end_ts != start_ts, make_point("end_ts", F.col("end_value"))),
        F.when(
            ~low_ts.isin(start_ts, end_ts), make_point("low.ts", F.col("low.value"))
        ),
        F.when(
            ~high_ts.isin(start_ts, end_ts, low_ts),
            make_point("high.ts", -F.col("high.negated")),
        ),
    )
    return (
        extremes.select(*SERIES_KEY, "bucket", F.inline(points))
        .filter(ts.isNotNull())
        .select(*READING_KEY, "bucket", "value")
    )
