"""Queries that plan, fetch, validate and ingest downloads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from thawline.jobs import ingest
from thawline.jobs.fetch import replay_responses
from thawline.jobs.full_refresh import full_refresh
from thawline.operators import catalog
from thawline.plans import inputs
from thawline.sinks.scratch import scratch_folder
from thawline.sources import responses
from thawline.sources.tables import read_table

# Cutoff date of the study tables, and the end date of the recorded service requests.
STUDY_END = date(2025, 2, 28)


def _build_study_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.build_full_requests(
        inputs.load_catalog(spark, data_dir),
        inputs.load_series_kinds(spark, data_dir),
        STUDY_END,
    )


def download_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range to request for each configured series, resuming where its stored record ends."""
    return catalog.build_incremental_requests(
        _build_study_requests(spark, data_dir),
        inputs.load_raw_readings(spark, data_dir),
    )


def service_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded service responses, including retries, and return each configured series' fetch outcome."""
    recorded_attempts = read_table(spark, data_dir, "service_attempts")
    return replay_responses(
        _build_study_requests(spark, data_dir),
        recorded_attempts,
        scratch_folder(spark, "landing"),
    )


def download_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the usable responses, write series files and reports, and return the normalised records."""
    return ingest.ingest_downloads(spark, data_dir, scratch_folder(spark, "ingest"))


def download_metadata_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's completeness, sampling interval, outages and interval changes, and write them as JSON."""
    return ingest.report_metadata(
        spark, data_dir, scratch_folder(spark, "download-metadata")
    )


def download_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's time range and its total and ice-affected record counts, and write them as JSON."""
    return ingest.report_summaries(
        spark, data_dir, scratch_folder(spark, "download-summaries")
    )


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each raw response, quarantining those that cannot be ingested."""
    return ingest.validate_responses(
        spark, data_dir, scratch_folder(spark, "response-validation")
    )


def response_all_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records and qualifiers of every sensor block, including those that ingestion drops."""
    raw_responses = read_table(spark, data_dir, "service_responses")
    return responses.explode_method_records(
        responses.deduplicate_responses(raw_responses)
    )


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a restartable full refresh and return per-series counts of statistics, winters, events and plot data."""
    return full_refresh(spark, data_dir, scratch_folder(spark, "full-refresh"))
