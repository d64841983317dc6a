"""Command-line interface with one subcommand per job, plus one to run any registered query."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from thawline.jobs import (
    breakups,
    fetch,
    ingest,
    live,
    observations,
    plots,
    series_export,
    statistics,
    winters,
)
from thawline.jobs.full_refresh import full_refresh
from thawline.jobs.reconciliation import reconcile_archive
from thawline.jobs.refresh import refresh_event_windows, refresh_monthly_statistics
from thawline.operators import catalog
from thawline.plans import inputs
from thawline.plans.registry import QUERIES
from thawline.session import create_cluster_session, create_local_session
from thawline.settings import Settings
from thawline.sinks.versions import publishing
from thawline.sources.tables import standard_kinds

_OPTIONS = {
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "the query; see the command 'list'",
    },
    "view": {"choices": list(live.VIEWS), "help": "the table to keep up to date"},
    "--data": {"required": True, "help": "folder of the Parquet tables"},
    "--output": {"required": True, "help": "folder to write to"},
    "--series": {"required": True, "help": "folder of series CSV files"},
    "--sidecars": {"help": "folder of JSON sidecars (default: the series folder)"},
    "--lists": {
        "required": True,
        "help": "folder with a folder per gage that holds its Event_Dates.txt",
    },
    "--statistics": {
        "required": True,
        "help": "output folder of the command 'statistics'",
    },
    "--winters": {"required": True, "help": "output folder of the command 'winters'"},
    "--decimals": {
        "type": int,
        "default": 0,
        "help": "decimals to which statistics are rounded (default: 0)",
    },
    "--settings": {"help": "TOML file with the tables [season] and [event_window]"},
    "--season-start": {
        "dest": "start",
        "metavar": "MM-DD",
        "help": "first day of winter (default: 11-01)",
    },
    "--season-end": {
        "dest": "end",
        "metavar": "MM-DD",
        "help": "last day of winter (default: 03-31)",
    },
    "--days-before": {"type": int, "help": "days kept before a peak (default: 5)"},
    "--days-after": {"type": int, "help": "days kept after a peak (default: 5)"},
    "--since": {
        "required": True,
        "type": date.fromisoformat,
        "help": "take in the rows loaded from this day on",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: catch up and stop)"
    },
    "--service-url": {
        "required": True,
        "help": "address under which the service has dv/ and iv/",
    },
    "--until": {
        "type": date.fromisoformat,
        "help": "end of open ranges (default: today)",
    },
    "--only-new": {
        "action": "store_true",
        "help": "start each series where its stored readings end",
    },
    "--connections": {
        "type": int,
        "default": fetch.Pace.connections,
        "help": "requests sent at the same time",
    },
}
_SEASON_OPTIONS = ("--season-start", "--season-end")
_WINDOW_OPTIONS = ("--days-before", "--days-after")

Command = Callable[[SparkSession, argparse.Namespace], None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _resolve_settings(args: argparse.Namespace) -> Settings:
    """Load the settings file, or the defaults, and apply command-line overrides."""
    base = Settings.from_file(args.settings) if args.settings else Settings()

    def apply_overrides(section):
        overrides = {
            field.name: getattr(args, field.name, None)
            for field in dataclasses.fields(section)
        }
        return dataclasses.replace(
            section,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    return Settings(apply_overrides(base.season), apply_overrides(base.event_window))


@_register_command(
    "fetch", "--data", "--service-url", "--until", "--only-new", "--connections"
)
def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download the configured series and write the raw responses to the data folder."""
    requests_df = catalog.build_full_requests(
        inputs.load_catalog(spark, args.data),
        inputs.load_series_kinds(spark, args.data),
        args.until,
    )
    if args.only_new:
        requests_df = catalog.build_incremental_requests(
            requests_df, inputs.load_raw_readings(spark, args.data)
        )
    progress_df = fetch.fetch_responses(
        requests_df,
        args.service_url,
        args.data,
        fetch.Pace(connections=args.connections),
    )
    if pending_count := progress_df.filter(progress_df["outcome"] == "pending").count():
        raise SystemExit(
            f"{pending_count} requests are still unanswered; run again to resume"
        )


@_register_command("ingest", "--data", "--output")
def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert raw responses to series files with metadata and summaries."""
    ingest.ingest_downloads(spark, args.data, args.output)


@_register_command("statistics", "--series", "--output", "--decimals")
def _compute_statistics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write day-of-year, monthly and month-of-year statistics of series files."""
    statistics.compute_statistics(spark, args.series, args.output, args.decimals)


@_register_command(
    "winters", "--series", "--sidecars", "--output", "--settings", *_SEASON_OPTIONS
)
def _split_winters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split series files by winter and align them to a regular time grid."""
    sidecar_folder = args.sidecars or args.series
    winters.split_winters(
        spark,
        args.series,
        sidecar_folder,
        standard_kinds(spark),
        args.output,
        args.settings.season,
    )


@_register_command(
    "events", "--series", "--lists", "--output", "--settings", *_WINDOW_OPTIONS
)
def _extract_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the normalised window around each break-up from series files or two-column exports."""
    breakups.extract_events(
        spark, args.series, args.lists, args.output, args.settings.event_window
    )


@_register_command(
    "downloaded-events",
    "--data",
    "--series",
    "--output",
    "--settings",
    *_WINDOW_OPTIONS,
)
def _extract_downloaded_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest raw responses into the series folder and extract the listed break-ups from those files."""
    breakups.extract_events_from_downloads(
        spark, args.data, args.series, args.output, args.settings.event_window
    )


@_register_command("reconcile-archive", "--data", "--output")
def _reconcile_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report archived readings that differ from the stored readings or exist only in the archive."""
    reconcile_archive(spark, args.data, args.output)


@_register_command("statistics-plot-data", "--statistics", "--output")
def _prepare_statistics_plots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the band and line data for the statistics plots."""
    plots.prepare_statistics_plots(spark, args.statistics, args.output)


@_register_command(
    "winter-plot-data",
    "--statistics",
    "--winters",
    "--output",
    "--settings",
    *_SEASON_OPTIONS,
)
def _prepare_winter_plots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the climatology envelope for each winter's plot."""
    plots.prepare_winter_plots(
        spark, args.statistics, args.winters, args.output, args.settings.season
    )


@_register_command(
    "draw", "--statistics", "--winters", "--output", "--settings", *_SEASON_OPTIONS
)
def _draw_plots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Render the statistics plots and winter plots as TIFF files."""
    plots.draw_plots(
        spark, args.statistics, args.winters, args.output, args.settings.season
    )


@_register_command(
    "full-refresh",
    "--data",
    "--output",
    "--settings",
    *_SEASON_OPTIONS,
    *_WINDOW_OPTIONS,
)
def _full_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the full pipeline, from ingest to plot data."""
    full_refresh(spark, args.data, args.output, args.settings)


@_register_command("build-observations", "--data", "--output")
def _build_observations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the typed observations table from raw readings."""
    observations.build_observations(spark, args.data, args.output)


@_register_command("merge-downloads", "--data", "--output")
def _merge_downloads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert records from raw responses into an observations table."""
    observations.upsert_observations(spark, args.data, args.output)


@_register_command("export-series", "--data", "--output")
def _export_series(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export every stored series as a commented CSV file."""
    series_export.export_series(spark, args.data, args.output)


@_register_command("refresh-monthly", "--data", "--output", "--since")
def _refresh_monthly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the monthly statistics affected by newly loaded rows."""
    raw_df = inputs.load_raw_readings(spark, args.data)
    _, incremental_df = inputs.split_by_load_date(raw_df, args.since)
    refresh_monthly_statistics(raw_df, incremental_df, args.output)


@_register_command(
    "refresh-events", "--data", "--output", "--since", "--settings", *_WINDOW_OPTIONS
)
def _refresh_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the event windows affected by newly loaded rows or changes to the event date lists."""
    raw_df = inputs.load_raw_readings(spark, args.data)
    _, incremental_df = inputs.split_by_load_date(raw_df, args.since)
    refresh_event_windows(
        raw_df,
        incremental_df,
        inputs.load_events(spark, args.data),
        args.output,
        args.settings.event_window,
    )


@_register_command("follow-readings", "view", "--data", "--output", "--every")
def _stream_readings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a live table from the stream of incoming readings."""
    live.follow_readings(spark, args.data, args.output, args.view, args.every)


@_register_command("follow-responses", "--data", "--output", "--every")
def _stream_responses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update an observations table from the stream of incoming responses."""
    live.follow_responses(spark, args.data, args.output, args.every)


@_register_command("query", "name", "--data", "--output")
def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a registered query and write its result as Parquet."""
    with publishing(spark, args.output) as version_path:
        QUERIES[args.name](spark, args.data).write.parquet(
            f"{version_path}/{args.name}"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="thawline", description="River-gage and ice break-up analytics on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "settings" in args:
        try:
            args.settings = _resolve_settings(args)
        except (OSError, TypeError, ValueError) as error:
            parser.error(str(error))
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    handler(
        (
            create_local_session(args.local)
            if args.local
            else create_cluster_session(f"thawline {args.command}")
        ),
        args,
    )
