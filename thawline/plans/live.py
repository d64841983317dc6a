"""Queries that stream a source table's available files into a live table and return its resulting contents."""

from pyspark.sql import DataFrame, SparkSession

from thawline.jobs.live import follow_readings, follow_responses
from thawline.sinks.scratch import scratch_folder


def _run_streaming_view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    return follow_readings(spark, data_dir, scratch_folder(spark, view), view)


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert observations from service responses as they arrive, keeping the latest download of each reading."""
    return follow_responses(spark, data_dir, scratch_folder(spark, "live-observations"))


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading and latest usable value for each series."""
    return _run_streaming_view(spark, data_dir, "latest-conditions")


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate instantaneous readings into daily counts, minimum, mean and maximum."""
    return _run_streaming_view(spark, data_dir, "daily-rollup")


def stream_coverage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each instantaneous series into periods of continuous reporting."""
    return _run_streaming_view(spark, data_dir, "coverage-sessions")


def stream_winter_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each winter's completeness against its expected time grid."""
    return _run_streaming_view(spark, data_dir, "winter-completeness")


def stream_rapid_rise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for gage height rises of at least two feet within three hours, which are typical of ice jams."""
    return _run_streaming_view(spark, data_dir, "rapid-rise-alerts")


def stream_high_flow_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for days when discharge exceeds the gage's 95th percentile for the month."""
    return _run_streaming_view(spark, data_dir, "high-flow-alerts")


def stream_ice_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each gage's freeze-up and ice-out transitions."""
    return _run_streaming_view(spark, data_dir, "ice-transitions")


def stream_stage_under_ice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily stage range while discharge is ice-affected."""
    return _run_streaming_view(spark, data_dir, "stage-under-ice")
