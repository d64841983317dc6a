"""Data quality queries for the series and their archived files."""

from pyspark.sql import DataFrame, SparkSession

from thawline.jobs.reconciliation import reconcile_archive
from thawline.operators import quality
from thawline.operators.ordering import SLICE, with_slice
from thawline.operators.readings import get_current_readings, drop_exact_duplicates
from thawline.plans import inputs
from thawline.series import SERIES_KEY
from thawline.sinks.scratch import scratch_folder
from thawline.sources.folders import explode_packed_lines
from thawline.sources.series_files import audit_files
from thawline.sources.tables import read_table


def series_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each series: time range, record count, ice-affected count, sampling interval and completeness."""
    raw_readings = inputs.load_raw_readings(spark, data_dir)
    slice_keys = [*SERIES_KEY, SLICE]
    readings = get_current_readings(
        drop_exact_duplicates(with_slice(raw_readings), slice_keys), together=slice_keys
    )
    return quality.series_quality(readings, census=raw_readings)


def major_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages longer than two hours in the instantaneous series."""
    return quality.major_gaps(inputs.load_raw_readings(spark, data_dir))


def interval_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the readings at which an instantaneous series changes its sampling interval."""
    return quality.interval_changes(inputs.load_raw_readings(spark, data_dir))


def reading_defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw rows per series as duplicate, missing timestamp, superseded, iced, failed, unparseable or valid."""
    return quality.count_defects(inputs.load_raw_readings(spark, data_dir))


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five readings and the row count of each series, as a post-load sanity check."""
    return quality.preview_series(inputs.load_raw_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least 12 hours in which a sensor reports a constant value."""
    return quality.find_stuck_runs(inputs.readings(spark, data_dir))


def spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag isolated spikes that could be mistaken for flood peaks."""
    return quality.find_spikes(inputs.readings(spark, data_dir))


def series_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each archived CSV file's columns and its empty, invalid and duplicate timestamps."""
    return audit_files(
        explode_packed_lines(read_table(spark, data_dir, "series_files")),
        inputs.load_series_kinds(spark, data_dir),
    )


def archive_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archived files with stored readings per series: timestamps that match, differ or are in only one."""
    return reconcile_archive(spark, data_dir, scratch_folder(spark, "reconciliation"))
