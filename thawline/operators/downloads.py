"""Per-download reports and deduplication of overlapping downloads. Inputs are parsed responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.functions.calendars import year_month
from thawline.functions.nested import evaluate_once
from thawline.functions.numbers import is_ice, parse_number, sorted_median
from thawline.functions.times import (
    format_iso,
    format_to_minute,
    minutes_between,
    format_time_range,
)
from thawline.operators.readings import get_latest_per_timestamp
from thawline.series import (
    DAILY_INTERVAL_MINUTES,
    DAILY_SERVICE,
    DISCHARGE_PARAMETER,
    DISCHARGE_TYPES,
    READING_KEY,
    MAX_REGULAR_INTERVAL,
    SERIES_KEY,
)
from thawline.sources.responses import normalise_value_text, filter_usable

_MAX_REGULAR_STEP_MINUTES = MAX_REGULAR_INTERVAL.total_seconds() / 60


def build_validation_report(parsed: DataFrame) -> DataFrame:
    """Return each response's status and record counts. Counts are null for unreadable responses."""
    is_readable = ~F.col("status").isin("http_error", "unknown_series", "malformed")
    records_by_metric = {
        "n_records": F.col("records"),
        "n_bad_times": F.filter("records", lambda record: record["ts"].isNull()),
        "n_non_numeric": F.filter(
            "records", lambda record: parse_number(record["text"]).isNull()
        ),
    }
    counts = [
        F.when(is_readable, F.size(records)).cast("bigint").alias(name)
        for name, records in records_by_metric.items()
    ]
    return parsed.select("response_id", "site_no", "status", *counts)


def summarize_downloads(parsed: DataFrame) -> DataFrame:
    """Return the time range, record count and ice-affected record count for each usable download."""
    ice_count = F.size(
        F.filter("records", lambda record: is_ice(normalise_value_text(record)))
    )
    return filter_usable(parsed).select(
        "response_id",
        "site_no",
        "series_type",
        format_to_minute(F.array_min("records.ts")).alias("start_text"),
        format_to_minute(F.array_max("records.ts")).alias("end_text"),
        F.size("records").cast("bigint").alias("total_records"),
        F.when(F.col("param_cd") == DISCHARGE_PARAMETER, ice_count)
        .otherwise(0)
        .cast("bigint")
        .alias("ice_records"),
    )


def summarize_series(readings: DataFrame) -> DataFrame:
    """Return the time range, record count and ice-affected record count for each series."""
    is_ice_affected = F.col("series_type").isin(*DISCHARGE_TYPES) & is_ice(
        F.col("raw_value")
    )
    return readings.groupBy(*SERIES_KEY).agg(
        format_to_minute(F.min("ts")).alias("start_text"),
        format_to_minute(F.max("ts")).alias("end_text"),
        F.count("*").alias("total_records"),
        F.count_if(is_ice_affected).alias("ice_records"),
    )


def to_summary_documents(summaries: DataFrame) -> DataFrame:
    """Rename summary columns to their JSON field names."""
    return summaries.withColumnsRenamed(
        {
            "start_text": "Start Date",
            "end_text": "End Date",
            "total_records": "Total Records",
            "ice_records": "Ice Records",
        }
    )


def _with_steps(parsed: DataFrame) -> DataFrame:
    """Add sorted ``times``, the ``steps`` between them and the ``regular`` subset. Daily downloads have no steps."""

    def build_step(end: Column, index: Column) -> Column:
        start = F.get("times", index)
        return F.struct(
            start.alias("start_ts"),
            end.alias("end_ts"),
            minutes_between(start, end).alias("interval_minutes"),
            (index == 0).alias("is_first"),
        )

    end_times = F.slice(
        "times",
        2,
        F.when(F.col("service") == DAILY_SERVICE, 0).otherwise(F.size("times")),
    )
    return (
        parsed.withColumn("times", evaluate_once(F.sort_array("records.ts")))
        .withColumn("steps", evaluate_once(F.transform(end_times, build_step)))
        .withColumn(
            "regular",
            evaluate_once(
                F.filter(
                    "steps",
                    lambda step: step["interval_minutes"] <= _MAX_REGULAR_STEP_MINUTES,
                )
            ),
        )
    )


def compute_download_metadata(parsed: DataFrame) -> DataFrame:
    """Compute completeness, sampling interval, major gaps and interval changes for each usable download.

    The first step of a download is only a baseline and is never reported as a gap or an interval change.
    """

    def is_major_gap(step: Column) -> Column:
        return ~step["is_first"] & (
            step["interval_minutes"] > _MAX_REGULAR_STEP_MINUTES
        )

    def is_interval_change(step: Column, index: Column) -> Column:
        previous_interval = F.get("regular", index - 1)["interval_minutes"]
        return ~step["is_first"] & ~step["interval_minutes"].eqNullSafe(
            previous_interval
        )

    downloads = _with_steps(filter_usable(parsed)).withColumn(
        "minutes", evaluate_once(F.sort_array("regular.interval_minutes"))
    )
    sampling_interval = F.when(
        F.col("service") == DAILY_SERVICE, DAILY_INTERVAL_MINUTES
    ).otherwise(sorted_median(F.col("minutes")))
    expected_count = (
        F.try_divide(
            minutes_between(F.array_min("times"), F.array_max("times")),
            sampling_interval,
        )
        + 1
    )
    gaps = F.transform(
        F.filter("steps", is_major_gap),
        lambda step: format_time_range(step["start_ts"], step["end_ts"]),
    )
    changes = F.transform(
        F.filter("regular", is_interval_change),
        lambda step: step.dropFields("is_first"),
    )
    return downloads.select(
        "response_id",
        "site_no",
        "param_cd",
        "service",
        "start_date",
        "end_date",
        F.bround(100.0 * F.size("times") / expected_count, 2).alias(
            "completeness_percent"
        ),
        F.bround(sampling_interval, 2).alias("sampling_interval_minutes"),
        gaps.alias("major_gaps"),
        changes.alias("interval_changes"),
        "series_type",
        "fetched_at",
    )


def to_metadata_documents(metadata: DataFrame) -> DataFrame:
    """Map metadata columns to the fields used in sidecar files."""
    renamed = metadata.withColumnsRenamed(
        {"site_no": "gage_number", "param_cd": "parameter"}
    )
    return renamed.withColumn("download_date", format_iso(F.col("fetched_at"))).drop(
        "fetched_at"
    )


def download_order() -> Column:
    """Return the deduplication sort key, which prefers the latest download, then latest request, then last record."""
    return F.struct("fetched_at", "response_id", "record_no")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each series and timestamp.

    Output is clustered by series and month, which gives compact storage and effective map-side aggregation later.
    """
    df = records.select(*READING_KEY, download_order().alias("order"), "raw_value")
    df = df.withColumn("month", year_month(F.col("ts")))
    latest = get_latest_per_timestamp(
        df, [*SERIES_KEY, "month"], "order", "raw_value"
    ).select(*READING_KEY, "order.*", "raw_value")
    return latest.withColumn("value", parse_number(F.col("raw_value")))
