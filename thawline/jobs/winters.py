"""Jobs that split time series by winter, align them to a regular time grid and report completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline.functions.calendars import in_season, winter_year
from thawline.functions.numbers import integer_divide
from thawline.operators.catalog import (
    cross_join_series_types,
    find_missing_series,
    with_labels,
)
from thawline.operators.grids import INSTANTS_PER_BLOCK, WinterGrids
from thawline.operators.readings import get_current_readings
from thawline.series import SERIES_KEY, SERIES_TYPES
from thawline.settings import WINTER, Season
from thawline.sinks.concurrent import run_concurrently
from thawline.sinks.documents import write_csv, write_documents
from thawline.sinks.reports import write_report
from thawline.sinks.scratch import materialize, materialise
from thawline.sinks.tables import WINTER_PARTITION_COLUMNS, materialise_by_winter
from thawline.sinks.versions import resolve_current_path, publishing
from thawline.sources.folders import (
    SERIES_STEM,
    SIDECAR_SUFFIX,
    many_small_files,
    read_series_folder,
    read_series_lines,
)
from thawline.sources.series_files import TIME_HEADER, parse_for_winters
from thawline.sources.sidecars import parse_declared_intervals
from thawline.sources.tables import read_table

SPLITS_TABLE = "splits"


def _write_winter_files(
    grid_df: DataFrame, series_types: DataFrame, output_dir: str
) -> None:
    """Write one CSV file per series and winter. Each grid block is formatted in the task that expands it."""
    labeled_df = with_labels(grid_df, series_types).withColumns(
        {
            "spring_year": F.col("winter_year") + 1,
            "block": integer_divide(F.col("position"), INSTANTS_PER_BLOCK),
        }
    )
    columns = {TIME_HEADER: F.col("ts"), "{value_name}": F.col("value")}
    path_template = f"{{site_no}}/{SERIES_STEM}.{{winter_year}}-{{spring_year}}.csv"
    write_csv(
        labeled_df,
        output_dir,
        path_template,
        columns,
        order=["ts"],
        sliced_by="block",
        in_order=True,
    )


def write_completeness(completeness_df: DataFrame, output_dir: str) -> None:
    """Write one text file per series, with a summary line for each winter."""
    line = F.concat("summary_line", F.lit("\n"))
    write_documents(
        completeness_df, output_dir, f"{SERIES_STEM}.txt", line, order=["winter_year"]
    )


def _read_sidecars(
    spark: SparkSession, sidecar_dir: str, season: Season
) -> tuple[DataFrame, WinterGrids]:
    """Read the sidecar files in a directory and return them with the time grids they declare."""
    sidecars_df = materialize(
        read_series_folder(
            spark, resolve_current_path(spark, sidecar_dir), SIDECAR_SUFFIX
        ),
        "sidecars",
    )
    return sidecars_df, WinterGrids(parse_declared_intervals(sidecars_df), season)


def split_winters(
    spark: SparkSession,
    series_dir: str,
    sidecar_dir: str,
    series_types: DataFrame,
    output_dir: str,
    season: Season = WINTER,
) -> DataFrame:
    """Align each winter of every valid series file to its time grid and return the result.

    Writes the ``splits`` table, CSV files under ``winters`` and text reports under ``summaries``. Invalid files are
    reported in ``rejected``, and series for which a gage has no file are reported in ``missing``.
    """
    with many_small_files(spark):
        (sidecars_df, grids), parsed = run_concurrently(
            spark,
            lambda: _read_sidecars(spark, sidecar_dir, season),
            lambda: parse_for_winters(
                read_series_lines(spark, resolve_current_path(spark, series_dir)),
                series_types,
                season,
            ),
        )
    grid_df = grids.regularise(parsed.readings).drop("observed")
    expected_df = cross_join_series_types(
        parsed.files.select("site_no").unionByName(sidecars_df.select("site_no")),
        SERIES_TYPES,
    )
    with publishing(spark, output_dir) as version_dir:
        splits_df, *_ = run_concurrently(
            spark,
            lambda: materialise_by_winter(
                grid_df.drop("position"), f"{version_dir}/{SPLITS_TABLE}"
            ),
            lambda: _write_winter_files(
                grid_df, series_types, f"{version_dir}/winters"
            ),
            lambda: write_completeness(
                grids.completeness(parsed.readings), f"{version_dir}/summaries"
            ),
            lambda: write_report(
                parsed.rejected(), f"{version_dir}/rejected", "rejected series files"
            ),
            lambda: write_report(
                find_missing_series(expected_df, parsed.files),
                f"{version_dir}/missing",
                "series without a file",
            ),
        )
    return splits_df


def read_declared_grids(
    spark: SparkSession, data_dir: str, season: Season = WINTER
) -> WinterGrids:
    """Read the time grids declared in the ``series_sidecars`` table."""
    return WinterGrids(
        parse_declared_intervals(read_table(spark, data_dir, "series_sidecars")), season
    )


def regularise_stored_winters(
    spark: SparkSession, data_dir: str, output_dir: str, season: Season = WINTER
) -> DataFrame:
    """Write and return the ingested readings aligned to their time grids, partitioned by series type and winter."""
    readings_df = get_current_readings(read_table(spark, data_dir, "gage_readings"))
    grid_df = (
        read_declared_grids(spark, data_dir, season)
        .regularise(readings_df)
        .drop("position")
    )
    with publishing(spark, output_dir) as version_dir:
        return materialise_by_winter(grid_df, f"{version_dir}/{SPLITS_TABLE}")


def report_completeness(
    spark: SparkSession, data_dir: str, output_dir: str, season: Season = WINTER
) -> DataFrame:
    """Write per-winter completeness of the ingested readings as a table and text summaries, and return the table."""
    readings_df = get_current_readings(read_table(spark, data_dir, "gage_readings"))
    with publishing(spark, output_dir) as version_dir:
        completeness_df = materialise(
            read_declared_grids(spark, data_dir, season).completeness(readings_df),
            f"{version_dir}/completeness",
        )
        write_completeness(completeness_df, f"{version_dir}/summaries")
    return completeness_df


def split_without_grid(
    readings_df: DataFrame, output_dir: str, season: Season = WINTER
) -> DataFrame:
    """Write and return in-season readings without grid alignment, partitioned by series type and winter."""
    ts = F.col("ts")
    year = winter_year(ts, season).alias("winter_year")
    in_season_df = readings_df.filter(in_season(ts, season)).select(
        *SERIES_KEY, year, ts, "value"
    )
    with publishing(readings_df.sparkSession, output_dir) as version_dir:
        return materialise_by_winter(
            in_season_df.hint("rebalance", *WINTER_PARTITION_COLUMNS),
            f"{version_dir}/{SPLITS_TABLE}",
        )
