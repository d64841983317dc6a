"""Queries on the seasonal statistics (climatology) of each series."""

from pyspark.sql import DataFrame, SparkSession

from thawline.jobs.refresh import refresh_monthly_statistics
from thawline.jobs.statistics import compute_statistics
from thawline.operators import climatology, sketches
from thawline.operators.clipping import compute_clipped_ranges
from thawline.plans import inputs
from thawline.sinks.scratch import scratch_folder, materialise
from thawline.sources.folders import unpack_files
from thawline.sources.tables import read_table


def climatology_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived CSV files to a directory and compute the three statistics tables from them."""
    scratch_dir = scratch_folder(spark, "statistics-job")
    unpack_files(read_table(spark, data_dir, "series_files"), f"{scratch_dir}/series")
    return compute_statistics(
        spark, f"{scratch_dir}/series", f"{scratch_dir}/statistics"
    )


def climatology_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight statistics per series and day of year over the full period of record."""
    raw_readings = inputs.load_raw_readings(spark, data_dir)
    return climatology.compute_day_of_year_statistics(
        climatology.partition_readings_by_period(raw_readings, climatology.DAY_OF_YEAR),
        raw_readings,
    )


def climatology_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight statistics per series and calendar month over the full period of record."""
    raw_readings = inputs.load_raw_readings(spark, data_dir)
    return climatology.month_of_year_statistics(
        climatology.partition_readings_by_period(raw_readings, climatology.YEAR_MONTH),
        raw_readings,
    )


def climatology_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight statistics per series, year and month in one pass, without a stored table."""
    raw_readings = inputs.load_raw_readings(spark, data_dir)
    return climatology.compute_year_month_statistics(
        climatology.partition_readings_by_period(raw_readings, climatology.YEAR_MONTH),
        raw_readings,
    )


def monthly_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-series year-month statistics from rows loaded before 2023, then refresh incrementally with the rest."""
    raw_readings = inputs.load_raw_readings(spark, data_dir)
    scratch_dir = scratch_folder(spark, "monthly-statistics")
    initial_batch, incremental_batch = inputs.split_by_load_date(raw_readings)
    refresh_monthly_statistics(initial_batch, initial_batch, scratch_dir)
    return refresh_monthly_statistics(raw_readings, incremental_batch, scratch_dir)


def clipped_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plausible range per series and calendar month by iteratively removing outliers until none remain."""
    return compute_clipped_ranges(
        inputs.readings(spark, data_dir), inputs.load_raw_readings(spark, data_dir)
    )


def approx_day_of_year_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate day-of-year percentiles in bounded memory."""
    return sketches.estimate_day_of_year_percentiles(inputs.readings(spark, data_dir))


def winter_percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate winter percentiles per decade from one small materialized sketch per series and winter."""
    winter_sketches = sketches.build_winter_sketches(inputs.readings(spark, data_dir))
    return sketches.estimate_decade_percentiles(
        materialise(winter_sketches, scratch_folder(spark, "winter-summaries"))
    )


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting gages, gage-days and gages reporting ice, per month and overall."""
    return sketches.compute_network_coverage(inputs.load_raw_readings(spark, data_dir))
