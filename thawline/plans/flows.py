"""Queries on discharge: flow distributions, floods, baseflow and the stage-discharge relation."""

from pyspark.sql import DataFrame, SparkSession

from thawline.operators import flows
from thawline.operators.baseflow import separate_baseflow
from thawline.operators.stage import with_latest_discharge
from thawline.operators.trends import detect_flow_regimes
from thawline.plans import inputs


def daily_flow_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile and gap-fill published daily discharge using the daily mean of instantaneous discharge."""
    return flows.merge_daily_flows(inputs.readings(spark, data_dir))


def stage_discharge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each gage height with the latest discharge reading in the preceding two hours."""
    return with_latest_discharge(inputs.readings(spark, data_dir))


def daily_flow_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each day's discharge to one of the six percentile bands for its day of year."""
    return flows.assign_flow_bands(inputs.load_daily_flows(spark, data_dir))


def flow_duration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gage's flow duration curves for winter, open water and the whole year."""
    return flows.compute_duration_curves(inputs.load_daily_flows(spark, data_dir))


def annual_peak_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each annual peak discharge with its rank and return period, flagging peaks near a break-up."""
    return flows.compute_annual_peaks(
        inputs.readings(spark, data_dir), inputs.load_events(spark, data_dir)
    )


def flood_frequency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each gage's 2-year to 100-year floods from its annual maxima."""
    return flows.estimate_flood_frequency(inputs.load_daily_flows(spark, data_dir))


def basin_monthly_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare river basins by monthly discharge per square mile."""
    return flows.compute_basin_yields(
        inputs.load_daily_flows(spark, data_dir), inputs.load_sites(spark, data_dir)
    )


def baseflow_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily discharge with its baseflow component, the baseline for measuring floods."""
    return separate_baseflow(inputs.load_daily_flows(spark, data_dir))


def flow_regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each gage's record at change points in mean flow, to show which years can be pooled in one climatology."""
    return detect_flow_regimes(inputs.load_daily_flows(spark, data_dir))
