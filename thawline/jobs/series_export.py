"""Export series to CSV files with comment headers, and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline.functions.times import format_iso, minutes_between
from thawline.operators.ordering import SLICE, with_previous_time, with_slice
from thawline.operators.readings import get_current_raw_values, drop_null_timestamps
from thawline.operators.skew import SkewAwareLookup
from thawline.series import READING_KEY, SERIES_KEY
from thawline.sinks.documents import escape_csv_field, write_csv
from thawline.sinks.scratch import materialize
from thawline.sinks.versions import publishing
from thawline.sources.folders import SERIES_SUFFIX, SERIES_STEM, read_series_lines
from thawline.sources.series_files import SIGNATURE, TIME_HEADER, split_fields
from thawline.sources.tables import broadcast_kinds, read_table

_PROVENANCE_HEADER = f"# Gage: {{site_no}}\n# Downloaded: {{downloaded}}\n{SIGNATURE}\n"


def write_series_files(
    readings: DataFrame,
    arrival_times: DataFrame,
    kinds: DataFrame,
    folder: str,
    timestamps: DataFrame | None = None,
) -> None:
    """Write one CSV per series of a known kind: three comment lines, then value, timestamp and gap in minutes.

    ``readings`` has one ``raw_value`` per reading key. A series' download time is its latest ``arrived_at`` in
    ``arrival_times``. Each series is one file regardless of size, with its weeks formatted in parallel. If ``readings``
    is expensive to compute, pass a cheaper DataFrame with the same reading keys as ``timestamps``.
    """
    ts = F.col("ts")
    download_times = arrival_times.groupBy(*SERIES_KEY).agg(
        format_iso(F.max("arrived_at")).alias("downloaded")
    )
    header_fields = download_times.join(
        broadcast_kinds(kinds, "value_name"), "series_type"
    )
    header_lookup = SkewAwareLookup(
        materialize(header_fields, "file-heads"), SERIES_KEY
    )

    rows = header_lookup.join(
        with_slice(readings).select(*READING_KEY, SLICE, "raw_value"), spread_by=ts
    )
    rows = with_previous_time(
        rows, SERIES_KEY, readings if timestamps is None else timestamps
    )
    gap = minutes_between(F.col("previous_ts"), ts)
    columns = {
        "{value_name}": escape_csv_field(F.col("raw_value")),
        TIME_HEADER: ts,
        "gap": gap,
    }
    path_template = f"{{series_type}}/{SERIES_STEM}{SERIES_SUFFIX}"
    write_csv(
        rows,
        folder,
        path_template,
        columns,
        order=["ts"],
        comments=_PROVENANCE_HEADER,
        sliced_by=SLICE,
        in_order=True,
    )


def read_exported_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported series files, deriving ``row_no`` from the line position and truncating timestamps to seconds."""
    value, timestamp, gap = (
        F.nullif(F.get("fields", index), F.lit("")) for index in range(3)
    )
    return split_fields(read_series_lines(spark, folder)).select(
        *SERIES_KEY,
        (F.col("line_no") - F.col("header_no")).alias("row_no"),
        F.get("header", 0).alias("value_name"),
        value.alias("raw_value"),
        F.substring_index(timestamp, ".", 1).alias("ts_text"),
        gap.cast("double").alias("gap_minutes"),
    )


def export_series(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Export the current readings of every series, and return them as read back from the files."""
    raw_readings = read_table(spark, data_dir, "gage_readings")
    arrival_times = raw_readings.withColumnRenamed("loaded_at", "arrived_at")
    readings = get_current_raw_values(
        with_slice(raw_readings), together=[*SERIES_KEY, SLICE]
    )
    with publishing(spark, output) as version:
        write_series_files(
            readings,
            arrival_times,
            read_table(spark, data_dir, "series_kinds"),
            version,
            drop_null_timestamps(raw_readings),
        )
    return read_exported_series(spark, version)
