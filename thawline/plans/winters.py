"""Queries for winter seasons and ice cover."""

from pyspark.sql import DataFrame, SparkSession

from thawline.jobs.winters import (
    read_declared_grids,
    regularise_stored_winters,
    report_completeness,
    split_winters,
)
from thawline.operators import ice, winters
from thawline.operators.flows import compute_winter_low_flows
from thawline.plans import inputs
from thawline.sinks.scratch import scratch_folder
from thawline.sources.folders import SIDECAR_SUFFIX, unpack_files
from thawline.sources.tables import read_table


def winter_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived CSV files and sidecars, then split the series into winters on regular time grids."""
    scratch_dir = scratch_folder(spark, "winter-job")
    series_dir = f"{scratch_dir}/series"
    sidecar_dir = f"{scratch_dir}/sidecars"
    unpack_files(read_table(spark, data_dir, "series_files"), series_dir)
    unpack_files(
        read_table(spark, data_dir, "series_sidecars"), sidecar_dir, SIDECAR_SUFFIX
    )
    return split_winters(
        spark,
        series_dir,
        sidecar_dir,
        inputs.load_series_kinds(spark, data_dir),
        f"{scratch_dir}/winters",
    )


def winter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each series' winters to a regular time grid and write them partitioned by series type and winter."""
    return regularise_stored_winters(
        spark, data_dir, scratch_folder(spark, "winter-grid")
    )


def winter_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each winter's grid completeness and count of readings dropped by the grid, and write a text report."""
    return report_completeness(
        spark, data_dir, scratch_folder(spark, "winter-completeness")
    )


def winter_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate values for short gaps in the winter grids from the surrounding readings."""
    return read_declared_grids(spark, data_dir).fill_holes(
        inputs.readings(spark, data_dir)
    )


def winter_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the winters with discharge data for each gage, and the statistics their plots use."""
    return winters.inventory(inputs.readings(spark, data_dir))


def winter_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each gage's three series into a wide table of hourly winter values."""
    return winters.build_hourly_table(inputs.readings(spark, data_dir))


def winter_envelope_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and for how long each winter's discharge falls outside its P5 to P95 envelope."""
    return winters.envelope_departures(
        inputs.readings(spark, data_dir), inputs.load_raw_readings(spark, data_dir)
    )


def winter_low_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each winter's lowest seven-day mean discharge."""
    return compute_winter_low_flows(inputs.load_daily_flows(spark, data_dir))


def ice_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous periods of ice-affected discharge per gage, with the flow before and after each."""
    return ice.ice_spells(inputs.readings(spark, data_dir))


def winter_ice_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ice season per gage and winter: first ice, last ice, ice days and longest ice cover."""
    return ice.summarize_ice_seasons(inputs.readings(spark, data_dir))
