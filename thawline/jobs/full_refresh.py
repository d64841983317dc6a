"""Run ingest, statistics, winters, events and plot data for all gages as one resumable pipeline.

Each stage writes Parquet tables and is published independently. The next call with the same inputs and settings resumes
an interrupted run and skips its published stages. A run is not visible to readers until it is fully published.
"""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline.functions.numbers import is_ice
from thawline.jobs import ingest
from thawline.jobs.breakups import write_event_files, write_skipped_events
from thawline.jobs.winters import SPLITS_TABLE
from thawline.operators.climatology import statistics
from thawline.operators.downloads import deduplicate_records
from thawline.operators.events import extract_event_windows
from thawline.operators.grids import WinterGrids
from thawline.operators.plot_data import build_plot_elements, build_winter_envelopes
from thawline.operators.quality import series_quality
from thawline.series import DEFAULT_INTERVAL_MINUTES, SERIES_KEY
from thawline.settings import Settings
from thawline.sinks import versions
from thawline.sinks.concurrent import run_concurrently
from thawline.sinks.locations import Location
from thawline.sinks.scratch import materialise
from thawline.sinks.tables import read_by_winter, materialise_by_winter
from thawline.sources.event_lists import event_dates
from thawline.sources.responses import explode_response_records
from thawline.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

_INPUT_TABLES = ("service_responses", "series_kinds", "breakup_lines")


@dataclass(frozen=True)
class RunContext:
    """Gives a stage access to the inputs, the settings and the tables published by upstream stages."""

    spark: SparkSession
    data_dir: str
    folder: str
    settings: Settings

    def path(self, stage: str, table: str) -> str:
        return f"{versions.resolve_current_path(self.spark, f'{self.folder}/{stage}')}/{table}"

    def read(self, stage: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(stage, table))


def _run_ingest_stage(run: RunContext, folder: str) -> None:
    parsed = ingest.quarantine_unusable_responses(
        ingest.read_parsed_responses(run.spark, run.data_dir), folder
    )
    readings = deduplicate_records(explode_response_records(parsed)).withColumn(
        "is_ice", is_ice(F.col("raw_value"))
    )
    run_concurrently(
        run.spark,
        lambda: readings.write.parquet(f"{folder}/readings"),
        lambda: ingest.write_metadata(parsed, folder),
        lambda: ingest.write_summaries(parsed, folder),
    )


def _run_quality_stage(run: RunContext, folder: str) -> None:
    measured_interval = F.nullif(F.bround("sampling_interval_minutes", 2), F.lit(0.0))
    interval = F.coalesce(measured_interval, F.lit(DEFAULT_INTERVAL_MINUTES))
    quality = series_quality(run.read("ingest", "readings"))
    quality.withColumn("interval_minutes", interval).write.parquet(f"{folder}/series")


def _run_statistics_stage(run: RunContext, folder: str) -> None:
    statistics(run.read("ingest", "readings")).write.parquet(f"{folder}/statistics")


def _run_winters_stage(run: RunContext, folder: str) -> None:
    readings = run.read("ingest", "readings")
    grids = WinterGrids(run.read("quality", "series"), run.settings.season)
    run_concurrently(
        run.spark,
        lambda: materialise_by_winter(
            grids.regularise(readings).drop("position"), f"{folder}/{SPLITS_TABLE}"
        ),
        lambda: grids.completeness(readings).write.parquet(f"{folder}/completeness"),
    )


def _run_events_stage(run: RunContext, folder: str) -> None:
    readings = run.read("ingest", "readings").select(
        *SERIES_KEY, "ts", "raw_value", "value"
    )
    events = event_dates(read_table(run.spark, run.data_dir, "breakup_lines"))
    windows = materialise(
        extract_event_windows(readings, events, run.settings.event_window),
        f"{folder}/windows",
    )
    run_concurrently(
        run.spark,
        lambda: write_event_files(windows, f"{folder}/events"),
        lambda: write_skipped_events(readings, events, f"{folder}/skipped"),
    )


def _run_plots_stage(run: RunContext, folder: str) -> None:
    stats = run.read("statistics", "statistics")
    winters = run.read("winters", "completeness")
    run_concurrently(
        run.spark,
        lambda: build_plot_elements(stats).write.parquet(f"{folder}/elements"),
        lambda: build_winter_envelopes(
            winters, stats, run.settings.season
        ).write.parquet(f"{folder}/envelopes"),
    )


def _run_report_stage(run: RunContext, folder: str) -> None:
    """Write per-series row counts for the outputs of the other stages."""
    row_count = F.count("*")
    grid = read_by_winter(run.spark, run.path("winters", SPLITS_TABLE))
    table_aggs = [
        (run.read("ingest", "readings"), {"n_readings": row_count}),
        (
            run.read("quality", "series"),
            {"interval_minutes": F.max("interval_minutes")},
        ),
        (run.read("statistics", "statistics"), {"n_stat_rows": row_count}),
        (grid, {"n_grid_rows": row_count, "n_grid_values": F.count("value")}),
        (
            run.read("events", "windows"),
            {"n_events": F.count_distinct("event_date"), "n_event_rows": row_count},
        ),
    ]
    summaries = [
        table.groupBy(*SERIES_KEY).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
        for table, aggs in table_aggs
    ]
    report = reduce(lambda left, right: left.join(right, SERIES_KEY, "left"), summaries)
    report.fillna(0).write.parquet(f"{folder}/series")


STAGES: dict[str, Callable[[RunContext, str], None]] = {
    "ingest": _run_ingest_stage,
    "quality": _run_quality_stage,
    "statistics": _run_statistics_stage,
    "winters": _run_winters_stage,
    "events": _run_events_stage,
    "plots": _run_plots_stage,
    "report": _run_report_stage,
}


def _start_or_resume(
    spark: SparkSession, data_dir: str, output: str, settings: Settings
) -> Location:
    """Return the latest version if it is unpublished and has the same inputs and settings, or create a new one."""
    fingerprints = [
        Location(spark, table_path(data_dir, name)).fingerprint()
        for name in _INPUT_TABLES
    ]
    marker = f"_RUN_{hashlib.sha256(repr((fingerprints, settings)).encode()).hexdigest()[:16]}"
    folder = Location(spark, output)
    for latest_version in versions.list_versions(folder)[:1]:
        if (
            not versions.is_published(latest_version)
            and (latest_version / marker).exists()
        ):
            return latest_version
    version = versions.create_version(folder)
    (version / marker).touch()
    return version


def full_refresh(
    spark: SparkSession, data_dir: str, output: str, settings: Settings | None = None
) -> DataFrame:
    """Run all unfinished stages and return the output row counts per series."""
    settings = settings or Settings()
    version = _start_or_resume(spark, data_dir, output, settings)
    run = RunContext(spark, data_dir, version.path, settings)
    for name, stage in STAGES.items():
        if any(versions.iter_published_versions(version / name)):
            logger.info("stage %s skipped: it is finished", name)
            continue
        start_time = time.monotonic()
        try:
            with versions.publishing(spark, (version / name).path) as folder:
                stage(run, folder)
        except Exception:
            logger.error("stage %s failed; run again to resume here", name)
            raise
        logger.info("stage %s finished in %.1f s", name, time.monotonic() - start_time)
    versions.publish(version)
    return run.read("report", "series")
