"""Queries that prepare and render plots. They first write the statistics and winter data that the plot jobs read."""

from pyspark.sql import DataFrame, SparkSession

from thawline.jobs import plots
from thawline.jobs.statistics import write_statistics
from thawline.jobs.winters import split_without_grid
from thawline.operators.climatology import (
    DAY_OF_YEAR,
    compute_current_statistics,
    statistics,
)
from thawline.operators.plot_data import PLOT_LEVELS, downsample, with_line_breaks
from thawline.operators.readings import get_current_readings, filter_series_types
from thawline.plans import inputs
from thawline.series import DISCHARGE_TYPES
from thawline.sinks.scratch import scratch_folder


def _load_raw_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_series_types(
        inputs.load_raw_readings(spark, data_dir), *DISCHARGE_TYPES
    )


def stats_plot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the six percentile bands and four lines of the discharge statistics plots, on linear and log scales."""
    raw_discharge = _load_raw_discharge(spark, data_dir)
    scratch_dir = scratch_folder(spark, "statistics-plots")
    write_statistics(
        compute_current_statistics(raw_discharge, PLOT_LEVELS),
        f"{scratch_dir}/statistics",
    )
    return plots.prepare_statistics_plots(
        spark, f"{scratch_dir}/statistics", f"{scratch_dir}/plots"
    )


def winter_plot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the P5-P95 envelope and mean for each winter's discharge plot, aligned to that winter's dates."""
    scratch_dir = scratch_folder(spark, "winter-plots")
    winter_readings = split_without_grid(
        get_current_readings(_load_raw_discharge(spark, data_dir)),
        f"{scratch_dir}/winters",
    )
    write_statistics(
        statistics(winter_readings, [DAY_OF_YEAR]), f"{scratch_dir}/statistics"
    )
    return plots.prepare_winter_plots(
        spark,
        f"{scratch_dir}/statistics",
        f"{scratch_dir}/winters",
        f"{scratch_dir}/plots",
    )


def plot_image_rendering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all statistics plots and winter envelope plots as 600 dpi TIFF files and return the file list."""
    raw_discharge = _load_raw_discharge(spark, data_dir)
    scratch_dir = scratch_folder(spark, "images")
    write_statistics(
        compute_current_statistics(raw_discharge, PLOT_LEVELS),
        f"{scratch_dir}/statistics",
    )
    split_without_grid(get_current_readings(raw_discharge), f"{scratch_dir}/winters")
    return plots.draw_plots(
        spark,
        f"{scratch_dir}/statistics",
        f"{scratch_dir}/winters",
        f"{scratch_dir}/plots",
    )


def winter_line_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert null rows into winter discharge so that plotted lines break at outages and ice-affected periods."""
    return with_line_breaks(inputs.readings(spark, data_dir))


def plot_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each full series to at most 2,000 points, preserving every peak and trough visible in a plot."""
    return downsample(inputs.load_readings_by_week(spark, data_dir))
