"""Extract one normalised window per event and series from break-up date lists and series files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline.jobs.ingest import ingest_downloads
from thawline.operators.events import (
    PEAK_ONLY,
    compute_event_outcomes,
    extract_event_windows,
)
from thawline.series import EVENT_KEY, SERIES_KEY, SERIES_EVENT_KEY
from thawline.settings import DEFAULT_EVENT_WINDOW, EventWindow
from thawline.sinks.concurrent import run_concurrently
from thawline.sinks.documents import escape_csv_field, unescape_csv_field, write_csv
from thawline.sinks.reports import quarantine, write_report
from thawline.sinks.scratch import materialize, materialise
from thawline.sinks.versions import resolve_current_path, publishing
from thawline.sources.event_lists import classify_lines, event_dates, read_event_lists
from thawline.sources.folders import SERIES_STEM, many_small_files, read_series_lines
from thawline.sources.series_files import TIME_HEADER, parse_for_events
from thawline.sources.tables import read_table

_CSV_COLUMNS = {
    TIME_HEADER: "ts",
    "Value": "value",
    "Share of Peak (Q/Qp)": "q_over_qp",
    "Rise": "dq",
}
_RAW_VALUE_HEADER = "As Reported"


def write_skipped_events(readings: DataFrame, events: DataFrame, path: str) -> None:
    outcomes_df = compute_event_outcomes(
        readings, events, series=readings, window=PEAK_ONLY
    )
    skipped_df = outcomes_df.filter(F.col("status") != "ok").select(
        *EVENT_KEY, "series_type", "status"
    )
    write_report(skipped_df, path, "events skipped for a series")


def write_event_files(
    windows_df: DataFrame, folder: str, order: Sequence[str] = ("ts",)
) -> None:
    """Write a CSV file per gage, event date and series."""
    columns = {header: F.col(name) for header, name in _CSV_COLUMNS.items()}
    columns[_RAW_VALUE_HEADER] = escape_csv_field(F.col("raw_value"))
    write_csv(
        windows_df,
        folder,
        f"{{site_no}}/{SERIES_STEM}.{{event_date}}.csv",
        columns,
        order,
    )


def _write_windows(windows_df: DataFrame, folder: str) -> DataFrame:
    windows_df = materialise(windows_df, f"{folder}/windows")
    write_event_files(windows_df, f"{folder}/events", order=["ts", "line_no"])
    return windows_df


def _extract_event_windows(
    series_folder: str, event_lines_df: DataFrame, output: str, window: EventWindow
) -> DataFrame:
    spark = event_lines_df.sparkSession
    events = materialize(event_dates(event_lines_df), "events")
    parsed = parse_for_events(
        read_series_lines(spark, resolve_current_path(spark, series_folder))
    )
    windows_df = extract_event_windows(parsed.readings, events, window)
    windows_df = windows_df.select(
        *SERIES_EVENT_KEY, "line_no", *_CSV_COLUMNS.values(), "raw_value"
    )
    with publishing(spark, output) as version_path:
        written_df, *_ = run_concurrently(
            spark,
            lambda: _write_windows(windows_df, version_path),
            lambda: write_skipped_events(
                parsed.readings, events, f"{version_path}/skipped"
            ),
            lambda: write_report(
                parsed.rejected(), f"{version_path}/rejected", "unreadable series files"
            ),
        )
    return written_df


def extract_events(
    spark: SparkSession,
    series_folder: str,
    list_folder: str,
    output: str,
    window: EventWindow = DEFAULT_EVENT_WINDOW,
) -> DataFrame:
    """Extract and return the window around each event's peak from every series file for its gage.

    Accepts two-column exports and files written by the ingest and export jobs. Writes the ``windows`` table and a CSV
    file per gage, date and series under ``events``. Unreadable files are reported in ``rejected``, and events without a
    peak in ``skipped``.
    """
    with many_small_files(spark):
        return _extract_event_windows(
            series_folder, read_event_lists(spark, list_folder), output, window
        )


def read_event_files(spark: SparkSession, output: str) -> DataFrame:
    """Read event windows from the most recently published CSV files."""
    lines_df = read_series_lines(
        spark, f"{resolve_current_path(spark, output)}/events"
    ).filter(F.col("line_no") > 1)
    ts, *numeric_fields, raw_value = (
        F.nullif(F.get("fields", index), F.lit(""))
        for index in range(len(_CSV_COLUMNS) + 1)
    )
    return lines_df.withColumn(
        "fields", F.split("line", ",", len(_CSV_COLUMNS) + 1)
    ).select(
        *SERIES_KEY,
        F.split_part("file_path", F.lit("."), F.lit(-2))
        .cast("date")
        .alias("event_date"),
        ts.cast("timestamp_ntz").alias("ts"),
        unescape_csv_field(raw_value).alias("raw_value"),
        *(
            field.cast("double").alias(name)
            for field, name in zip(numeric_fields, ["value", "q_over_qp", "dq"])
        ),
    )


def extract_events_from_downloads(
    spark: SparkSession,
    data_dir: str,
    series_folder: str,
    output: str,
    window: EventWindow = DEFAULT_EVENT_WINDOW,
) -> DataFrame:
    """Ingest raw responses into ``series_folder`` and extract the listed events from the resulting files.

    Returns the windows as read back from the event files.
    """
    ingest_downloads(spark, data_dir, series_folder)
    _extract_event_windows(
        series_folder, read_table(spark, data_dir, "breakup_lines"), output, window
    )
    return read_event_files(spark, output)


def validate_event_lists(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the ``events`` table, quarantine invalid lines and return the validation status of every line."""
    lines_df = materialize(
        classify_lines(read_table(spark, data_dir, "breakup_lines")), "event-lines"
    )
    status = F.col("status")
    with publishing(spark, output) as version_path:
        lines_df.filter(status == "ok").select(*EVENT_KEY).write.parquet(
            f"{version_path}/events"
        )
        invalid_df = lines_df.filter(status == "invalid").select(
            "site_no", "line_no", "line_text"
        )
        quarantine(
            invalid_df, f"{version_path}/quarantine", "invalid lines in break-up lists"
        )
    return lines_df.select("site_no", "line_no", status, "event_date")
