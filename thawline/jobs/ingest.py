"""Ingest raw service responses into series files and their accompanying reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline.jobs.series_export import write_series_files
from thawline.operators import downloads
from thawline.operators.skew import spread
from thawline.series import SERIES_KEY
from thawline.sinks.concurrent import run_concurrently
from thawline.sinks.documents import write_documents
from thawline.sinks.reports import quarantine
from thawline.sinks.scratch import materialize, materialise
from thawline.sinks.versions import publishing
from thawline.sources import responses
from thawline.sources.folders import SERIES_STEM, SIDECAR_SUFFIX, SUMMARY_SUFFIX
from thawline.sources.tables import read_table

_KEEP_NULLS = {"ignoreNullFields": "false"}


def read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_responses = responses.deduplicate_responses(
        read_table(spark, data_dir, "service_responses")
    )
    return responses.parse_responses(
        raw_responses, read_table(spark, data_dir, "series_kinds")
    )


def quarantine_unusable_responses(parsed: DataFrame, folder: str) -> DataFrame:
    """Quarantine unusable responses under ``folder`` and return all responses, materialized to avoid reparsing."""
    parsed = materialize(responses.drop_usable_bodies(parsed), "responses")
    quarantine(
        responses.filter_unusable(parsed), f"{folder}/quarantine", "unusable responses"
    )
    return parsed


def write_metadata(parsed: DataFrame, folder: str) -> DataFrame:
    """Write one JSON metadata record per usable download, and return the metadata."""
    metadata = materialize(downloads.compute_download_metadata(parsed), "metadata")
    downloads.to_metadata_documents(metadata).write.options(**_KEEP_NULLS).json(
        f"{folder}/metadata"
    )
    return metadata


def write_summaries(parsed: DataFrame, folder: str) -> DataFrame:
    """Write one JSON summary per usable download, and return the summaries."""
    summaries = materialize(downloads.summarize_downloads(parsed), "summaries")
    downloads.to_summary_documents(summaries).write.json(f"{folder}/summaries")
    return summaries


def _write_sidecars(metadata: DataFrame, folder: str) -> None:
    """Write each series' latest download metadata to a sidecar file. The winter job reads the interval from it."""
    document = F.to_json(F.struct("*"), {**_KEEP_NULLS, "pretty": "true"})
    documents = downloads.to_metadata_documents(metadata).withColumn(
        "document", document
    )
    by_series = documents.withColumnRenamed("gage_number", "site_no").groupBy(
        *SERIES_KEY
    )
    latest = by_series.agg(
        F.max_by("document", F.struct("download_date", "response_id")).alias("document")
    )
    write_documents(
        latest,
        folder,
        f"{{series_type}}/{SERIES_STEM}{SIDECAR_SUFFIX}",
        F.col("document"),
    )


def _write_series_summaries(readings: DataFrame, folder: str) -> None:
    """Write a summary of the time range and record counts next to each series file."""
    summaries = downloads.to_summary_documents(downloads.summarize_series(readings))
    document = F.to_json(
        F.struct(*summaries.drop(*SERIES_KEY).columns), {"pretty": "true"}
    )
    write_documents(
        summaries, folder, f"{{series_type}}/{SERIES_STEM}{SUMMARY_SUFFIX}", document
    )


def _write_series(parsed: DataFrame, kinds: DataFrame, folder: str) -> None:
    """Write each series' file and summary, keeping the latest record per timestamp."""
    latest_records = materialize(
        downloads.deduplicate_records(responses.explode_response_records(parsed)),
        "downloaded",
    )
    arrival_times = responses.filter_usable(parsed).withColumnRenamed(
        "fetched_at", "arrived_at"
    )
    run_concurrently(
        parsed.sparkSession,
        lambda: write_series_files(latest_records, arrival_times, kinds, folder),
        lambda: _write_series_summaries(latest_records, folder),
    )


def ingest_downloads(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Archive the raw responses, convert the usable ones to series files, and return their records.

    Writes ``raw``, ``quarantine``, ``metadata``, ``summaries`` and ``series``. Where downloads overlap, the series file
    keeps the latest record per timestamp. Metadata and summary files are written next to each series file.
    """
    raw_responses = responses.deduplicate_responses(
        read_table(spark, data_dir, "service_responses")
    )
    kinds = read_table(spark, data_dir, "series_kinds")
    with publishing(spark, output) as version:
        archived = materialise(raw_responses, f"{version}/raw")
        parsed = quarantine_unusable_responses(
            responses.parse_responses(spread(archived), kinds), version
        )
        run_concurrently(
            spark,
            lambda: _write_series(parsed, kinds, f"{version}/series"),
            lambda: _write_sidecars(
                write_metadata(parsed, version), f"{version}/series"
            ),
            lambda: write_summaries(parsed, version),
        )
    return responses.explode_response_records(parsed).drop("fetched_at")


def report_metadata(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write and return each download's completeness, sampling interval, outages and interval changes."""
    with publishing(spark, output) as version:
        return write_metadata(read_parsed_responses(spark, data_dir), version).drop(
            "series_type", "fetched_at"
        )


def report_summaries(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write and return each download's time range, record count and ice-affected record count."""
    with publishing(spark, output) as version:
        return write_summaries(read_parsed_responses(spark, data_dir), version)


def validate_responses(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Quarantine responses that cannot be ingested, and return the validation result for every response."""
    with publishing(spark, output) as version:
        return downloads.build_validation_report(
            quarantine_unusable_responses(
                read_parsed_responses(spark, data_dir), version
            )
        )
