"""Queries that build, merge, export and select the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from thawline.jobs import observations, series_export
from thawline.operators import catalog
from thawline.operators.readings import get_current_readings
from thawline.plans import inputs
from thawline.sinks.scratch import scratch_folder


def observations_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed row per series and timestamp, partitioned by series type and winter, and read the table back."""
    return observations.build_observations(
        spark, data_dir, scratch_folder(spark, "observations")
    )


def observations_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the downloads into the stored observations and return each row with its merge action."""
    return observations.upsert_observations(
        spark, data_dir, scratch_folder(spark, "merged-observations")
    )


def reading_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each revised reading with its validity interval."""
    return observations.record_revisions(
        spark, data_dir, scratch_folder(spark, "revisions")
    )


def series_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each series as a commented CSV file and read the files back."""
    return series_export.export_series(
        spark, data_dir, scratch_folder(spark, "series-export")
    )


def catalog_range_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of each configured series within its available date range, with value name and unit."""
    catalog_readings = catalog.filter_to_catalog(
        inputs.load_raw_readings(spark, data_dir), inputs.load_catalog(spark, data_dir)
    )
    return catalog.with_labels(
        get_current_readings(catalog_readings).drop("is_ice"),
        inputs.load_series_kinds(spark, data_dir),
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare configured and stored series: report missing or unlisted ones and the share of configured days with data."""
    return catalog.compute_coverage(
        inputs.load_raw_readings(spark, data_dir), inputs.load_catalog(spark, data_dir)
    )
