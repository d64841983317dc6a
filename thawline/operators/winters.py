"""Per-gage winter inventories, hourly aggregates and departures from the percentile envelope."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thawline.functions.calendars import in_season, month_day, winter_label, winter_year
from thawline.functions.numbers import null_if_sentinel, round_whole
from thawline.functions.times import truncate_to_hour
from thawline.operators.ordering import with_day_runs
from thawline.operators.percentiles import compute_percentiles
from thawline.operators.plot_data import statistics_source
from thawline.operators.readings import (
    when_series_type,
    drop_null_values,
    filter_series_types,
)
from thawline.series import (
    DAILY_QW,
    DISCHARGE_TYPES,
    INST_HW,
    INST_QW,
    SERIES_KEY,
    SERIES_TYPES,
    SERIES_WINTER_KEY,
)

_ENVELOPE_PERCENTILES = {"p5": 0.05, "p95": 0.95}


def inventory(readings: DataFrame) -> DataFrame:
    """List and number each gage's winters with discharge, with per-series counts and the plot's statistics source."""
    ts, year = F.col("ts"), F.col("winter_year")
    count_exprs = {
        f"n_{series_type}": F.count_if(F.col("series_type") == series_type)
        for series_type in SERIES_TYPES
    }
    by_winter = readings.filter(in_season(ts)).groupBy(
        "site_no", winter_year(ts).alias("winter_year")
    )
    winter_counts = by_winter.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return winter_counts.filter(F.col("n_daily_qw") + F.col("n_inst_qw") > 0).select(
        "site_no",
        year,
        winter_label(year).alias("winter"),
        F.row_number()
        .over(Window.partitionBy("site_no").orderBy(year))
        .alias("winter_no"),
        *count_exprs,
        statistics_source(F.col("n_inst_qw") > 0).alias("stats_source"),
    )


def build_hourly_table(readings: DataFrame) -> DataFrame:
    """Pivot each gage's three series into one row per winter hour that has an instantaneous reading."""
    ts = F.col("ts")
    valid_value = null_if_sentinel(F.col("value"))
    # Daily values are grouped under a null hour, then propagated to every hour of their date by a window function.
    hour = F.when(F.col("series_type") != DAILY_QW, truncate_to_hour(ts))
    winter_readings = filter_series_types(readings, *SERIES_TYPES).filter(in_season(ts))
    hourly = winter_readings.groupBy(
        "site_no", ts.cast("date").alias("day"), hour.alias("hour_ts")
    ).agg(
        F.avg(when_series_type(INST_QW, valid_value)).alias("discharge"),
        F.avg(when_series_type(INST_HW, valid_value)).alias("stage_mean"),
        F.max(when_series_type(INST_HW, valid_value)).alias("stage_max"),
        F.avg(when_series_type(DAILY_QW, valid_value)).alias("daily_flow"),
        F.bool_or(F.col("is_ice") & (F.col("series_type") == INST_QW)).alias("any_ice"),
    )
    with_daily_flow = hourly.withColumn(
        "daily_flow", F.max("daily_flow").over(Window.partitionBy("site_no", "day"))
    )
    return with_daily_flow.filter(F.col("hour_ts").isNotNull()).drop("day")


def envelope_departures(
    readings: DataFrame, sizing_df: DataFrame | None = None
) -> DataFrame:
    """Count each winter's discharge values outside the day-of-year P5-P95 range and find its longest run of high days."""
    ts = F.col("ts")
    value = F.col("value")
    day = F.col("day")
    day_of_year_key = [*SERIES_KEY, month_day(ts).alias("day_of_year")]
    winter_values = drop_null_values(
        filter_series_types(readings, *DISCHARGE_TYPES)
    ).filter(in_season(ts))
    # The join below filters null days on one side only. Filtering both sides here lets them reuse the same shuffle.
    values = winter_values.select(
        *day_of_year_key, ts.cast("date").alias("day"), value
    ).filter(day.isNotNull())
    sizing_df = values if sizing_df is None else sizing_df.select(*day_of_year_key)

    # Explode the envelope to one row per date, so the join distributes a dense series across all its dates.
    dates = F.collect_set(day).alias("dates")
    envelope = compute_percentiles(
        values, [*SERIES_KEY, "day_of_year"], _ENVELOPE_PERCENTILES, [dates], sizing_df
    )
    bounds = [round_whole(F.col(name)).alias(name) for name in _ENVELOPE_PERCENTILES]
    envelope_by_date = envelope.select(
        *SERIES_KEY, F.explode("dates").alias("day"), *bounds
    )
    by_day = values.join(
        envelope_by_date.hint("shuffle_hash"), [*SERIES_KEY, "day"]
    ).groupBy(*SERIES_KEY, day)
    daily_counts = by_day.agg(
        F.count("*").alias("n_values"),
        F.count_if(value > F.col("p95")).alias("n_above"),
        F.count_if(value < F.col("p5")).alias("n_below"),
    ).withColumns({"winter_year": winter_year(day), "is_high": F.col("n_above") > 0})

    sum_exprs = [F.sum(name).alias(name) for name in ("n_values", "n_above", "n_below")]
    with_run_no = with_day_runs(
        daily_counts.repartition(*SERIES_WINTER_KEY),
        [*SERIES_WINTER_KEY, "is_high"],
        "day",
    )
    runs = with_run_no.groupBy(*SERIES_WINTER_KEY, "is_high", "run_no").agg(
        *sum_exprs, F.count_if("is_high").alias("high_days")
    )
    return runs.groupBy(*SERIES_WINTER_KEY).agg(
        *sum_exprs, F.max("high_days").cast("int").alias("longest_high_days")
    )
