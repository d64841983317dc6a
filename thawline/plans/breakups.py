"""Queries on break-up events, at individual gages and along rivers."""

from pyspark.sql import DataFrame, SparkSession

from thawline.jobs.breakups import (
    extract_events_from_downloads,
    extract_events,
    validate_event_lists,
)
from thawline.jobs.refresh import refresh_event_windows
from thawline.models import shapes
from thawline.operators import breakups, ice, rivers
from thawline.operators.events import (
    PEAK_ONLY,
    compute_event_outcomes,
    find_event_peaks,
    extract_event_windows,
    filter_near_events,
)
from thawline.operators.readings import get_current_readings, drop_null_timestamps
from thawline.operators.trends import breakup_date_trends
from thawline.plans import inputs
from thawline.series import SERIES_EVENT_KEY
from thawline.settings import DEFAULT_EVENT_WINDOW, EventWindow
from thawline.sinks.scratch import materialize, scratch_folder
from thawline.sources.event_lists import unpack_event_lists
from thawline.sources.folders import unpack_files
from thawline.sources.tables import read_table


def _load_readings_and_events(
    spark: SparkSession, data_dir: str, window: EventWindow = DEFAULT_EVENT_WINDOW
) -> tuple[DataFrame, DataFrame]:
    """Return ``(readings, events)``, keeping only the current readings near an event."""
    events = inputs.load_events(spark, data_dir)
    return (
        get_current_readings(
            filter_near_events(
                inputs.load_raw_readings(spark, data_dir), events, window
            )
        ),
        events,
    )


def breakup_event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the plain exports and event lists to directories, then extract the normalised window around each event."""
    scratch_dir = scratch_folder(spark, "event-job")
    unpack_files(read_table(spark, data_dir, "plain_exports"), f"{scratch_dir}/series")
    unpack_event_lists(
        read_table(spark, data_dir, "breakup_lines"), f"{scratch_dir}/lists"
    )
    windows = extract_events(
        spark, f"{scratch_dir}/series", f"{scratch_dir}/lists", f"{scratch_dir}/events"
    )
    return windows.withColumn("line_no", windows["line_no"].cast("int")).drop(
        "raw_value"
    )


def downloaded_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write series and event files from the downloads and return the normalised window around each event."""
    scratch_dir = scratch_folder(spark, "downloaded-events")
    return extract_events_from_downloads(
        spark, data_dir, f"{scratch_dir}/series", f"{scratch_dir}/events"
    )


def breakup_list_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manual event lists: write the events, quarantine invalid lines and return each line's status."""
    return validate_event_lists(spark, data_dir, scratch_folder(spark, "event-lists"))


def breakup_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's peak in each of the three series, or the reason it is missing."""
    return compute_event_outcomes(
        *_load_readings_and_events(spark, data_dir),
        series=drop_null_timestamps(inputs.load_raw_readings(spark, data_dir)),
    )


def breakup_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the normalised window around each event's peak per stored series, flagging ice-affected readings."""
    windows = extract_event_windows(*_load_readings_and_events(spark, data_dir))
    return windows.select(
        *SERIES_EVENT_KEY,
        "ts",
        "peak_ts",
        "peak_value",
        "value",
        "is_ice",
        "q_over_qp",
        "dq",
    )


def breakup_windows_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalised event windows from rows loaded before 2023, then refresh incrementally with the rest."""
    raw_readings = inputs.load_raw_readings(spark, data_dir)
    events = inputs.load_events(spark, data_dir)
    scratch_dir = scratch_folder(spark, "event-windows")
    initial_batch, incremental_batch = inputs.split_by_load_date(raw_readings)
    refresh_event_windows(initial_batch, initial_batch, events, scratch_dir)
    return refresh_event_windows(raw_readings, incremental_batch, events, scratch_dir)


def breakup_event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each break-up flood's starting flow, rise time, steepest rise, recession time and volume."""
    return breakups.compute_flood_metrics(*_load_readings_and_events(spark, data_dir))


def breakup_composite_hydrograph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each gage's composite dimensionless break-up hydrograph, with its spread."""
    return breakups.build_composite_hydrographs(
        *_load_readings_and_events(spark, data_dir)
    )


def breakup_peak_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's three peaks: how much daily means understate the peak and how far stage leads discharge."""
    return breakups.compare_peaks(
        *_load_readings_and_events(spark, data_dir, PEAK_ONLY)
    )


def breakup_stage_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual exceedance probability of break-up stages for each gage."""
    return breakups.compute_stage_frequency(
        *_load_readings_and_events(spark, data_dir, PEAK_ONLY),
        inputs.load_raw_readings(spark, data_dir),
    )


def breakup_date_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the long-term trend in each gage's break-up date."""
    return breakup_date_trends(inputs.load_events(spark, data_dir))


def breakup_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate break-up dates from the end of each ice cover, flagging those missing from the manual lists."""
    return ice.breakup_candidates(
        inputs.readings(spark, data_dir), inputs.load_events(spark, data_dir)
    )


def breakup_downstream_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the travel time of each break-up peak to the next gage downstream."""
    peaks = materialize(
        find_event_peaks(*_load_readings_and_events(spark, data_dir, PEAK_ONLY)),
        "peaks",
    )
    return breakups.compute_downstream_lags(
        peaks, rivers.get_downstream_links(inputs.load_sites(spark, data_dir))
    )


def breakup_analogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each break-up's five most similar events across all gages, by dimensionless hydrograph."""
    return shapes.find_similar_events(
        breakups.compute_event_shapes(*_load_readings_and_events(spark, data_dir))
    )


def breakup_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster break-ups into three groups by the shape of their dimensionless hydrographs."""
    return shapes.cluster_shapes(
        breakups.compute_event_shapes(*_load_readings_and_events(spark, data_dir))
    )


def breakup_fronts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events at neighbouring gages into break-up fronts that propagated along a river."""
    return rivers.assign_fronts(
        inputs.load_events(spark, data_dir), inputs.load_sites(spark, data_dir)
    )


def river_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each gage downstream to its river's outlet gage, which orders gages along the path of a break-up."""
    return rivers.find_outlets(inputs.load_sites(spark, data_dir))
