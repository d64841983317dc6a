"""Parse single-series CSV files whose column names and order vary from file to file.

Spark's CSV reader applies one header to all files, so this module works on the numbered lines from ``sources.folders``
instead. Headers are extracted into a small table with one row per file, and validation errors are aggregated per file.
No file has to fit in a single row or be parsed by a single task.

External files use no quoting and are split at every comma. Files written by this library, identified by their
signature line, may quote their first field.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.functions.calendars import in_season
from thawline.functions.numbers import parse_number
from thawline.functions.times import parse_file_time
from thawline.operators.skew import SkewAwareLookup
from thawline.series import SERIES_KEY
from thawline.settings import WINTER, Season
from thawline.sinks.documents import unescape_csv_field
from thawline.sinks.scratch import materialize
from thawline.sources.tables import broadcast_kinds

TIME_HEADER = "Date & Time"
SIGNATURE = "# Written by thawline"

_FILE_KEY = ["file_path", *SERIES_KEY]
# Header keywords used to detect the time and value columns.
_TIME_HEADER_KEYWORD = "Date"
_VALUE_HEADER_PATTERN = "Discharge|Gage Height"


class ParsedFiles(NamedTuple):
    """All files with their ``fault`` (null if valid), and the timestamped readings from the valid files."""

    files: DataFrame
    readings: DataFrame

    def rejected(self) -> DataFrame:
        return self.files.filter(F.col("fault").isNotNull())


def _is_non_blank() -> Column:
    """Check that a line is not blank, skipping the trim in the common case that it starts with a visible character."""
    return (F.col("line") >= "!") | (F.btrim("line", F.lit(" \t\r")) != "")


def _extract_headers(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each file's ``header`` (the names in its first non-blank, non-comment line) and ``is_own`` flag.

    The header's line number is computed first and its text joined afterwards, because aggregating the text directly
    would make Spark sort all lines.
    """
    line, line_no = F.col("line"), F.col("line_no")
    header_no = F.min(F.when(_is_non_blank() & ~line.startswith("#"), line_no))
    has_signature = (F.min(F.when(line == SIGNATURE, line_no)) < header_no).eqNullSafe(
        True
    )
    files = lines.groupBy(*_FILE_KEY).agg(
        header_no.alias("header_no"), has_signature.alias("is_own"), *aggregates
    )
    files = materialize(files, "header-numbers")
    max_header_no = files.agg(F.max("header_no")).first()[0] or 0
    candidates = lines.filter(line_no <= max_header_no).groupBy(
        "file_path", line_no.alias("header_no")
    )
    return files.join(
        candidates.agg(F.split(F.min(line), ",").alias("header")),
        ["file_path", "header_no"],
        "left",
    )


def _last_index(predicate: Callable[[Column], Column]) -> Column:
    return F.array_max(
        F.transform("header", lambda name, index: F.when(predicate(name), index))
    )


def _index_of(name: Column) -> Column:
    return (F.nullif(F.array_position("header", name), F.lit(0)) - 1).cast("int")


def _with_column_indices(
    headers: DataFrame, time_index: Column, value_index: Column
) -> DataFrame:
    fault = F.when(F.col("header").isNull(), "no_header").when(
        (time_index + value_index).isNull(), "missing_column"
    )
    return headers.withColumns(
        {"time_index": time_index, "value_index": value_index, "fault": fault}
    )


def _with_detected_columns(headers: DataFrame) -> DataFrame:
    return _with_column_indices(
        headers,
        time_index=_last_index(lambda name: name.contains(_TIME_HEADER_KEYWORD)),
        value_index=_last_index(
            lambda name: ~name.contains(_TIME_HEADER_KEYWORD)
            & name.rlike(_VALUE_HEADER_PATTERN)
        ),
    )


def _with_value_name(headers: DataFrame, kinds: DataFrame) -> DataFrame:
    return headers.join(broadcast_kinds(kinds, "value_name"), "series_type", "left")


def _with_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join non-blank data lines to the materialized ``headers`` and split them into ``fields``."""
    line = F.col("line")
    last_two = F.substring_index("line", ",", -2)
    first_field = F.left(line, F.length(line) - F.length(last_two) - 1)
    unescaped_fields = F.array_prepend(
        F.split(last_two, ","), unescape_csv_field(first_field)
    )
    fields = F.when(F.col("is_own") & line.startswith('"'), unescaped_fields).otherwise(
        F.split(line, ",")
    )
    joined = SkewAwareLookup(headers, ["file_path"]).join(
        lines.drop(*SERIES_KEY).filter(_is_non_blank()), spread_by="line_no"
    )
    return joined.filter(F.col("line_no") > F.col("header_no")).withColumn(
        "fields", fields
    )


def _parse_records(
    lines: DataFrame, headers: DataFrame, drop_offset: bool = False
) -> DataFrame:
    """Parse each data line into ``has_time``, ``ts`` (null if invalid), ``raw_value`` and numeric ``value``."""
    time_text, value_text = (
        F.get("fields", F.col(index)) for index in ("time_index", "value_index")
    )
    ts = F.when(F.col("is_own"), time_text.try_cast("timestamp_ntz")).otherwise(
        parse_file_time(time_text, drop_offset)
    )
    return _with_fields(lines, headers).select(
        *_FILE_KEY,
        "line_no",
        (time_text != "").eqNullSafe(True).alias("has_time"),
        ts.alias("ts"),
        F.nullif(value_text, F.lit("")).alias("raw_value"),
        parse_number(value_text).alias("value"),
    )


def _has_bad_time() -> Column:
    return F.col("has_time") & F.col("ts").isNull()


def _count_duplicates(ts: Column) -> Column:
    return F.count(ts) - F.count_distinct(ts)


def _parse_strictly(
    lines: DataFrame, headers: DataFrame, line_fault: Column
) -> ParsedFiles:
    """Parse files, rejecting any with an invalid header or an error reported by the ``line_fault`` aggregate."""
    headers = materialize(headers, "file-heads")
    records = materialize(
        _parse_records(lines, headers.filter(F.col("fault").isNull())), "file-records"
    )
    validated = headers.join(
        records.groupBy("file_path").agg(line_fault.alias("line_fault")),
        "file_path",
        "left",
    )
    files = materialize(
        validated.select(*_FILE_KEY, F.coalesce("fault", "line_fault").alias("fault")),
        "file-faults",
    )
    rejected = SkewAwareLookup(
        files.dropna(subset="fault").select("file_path"), ["file_path"]
    )
    return ParsedFiles(
        files,
        rejected.join(
            records.dropna(subset="ts").drop("has_time"), "line_no", "left_anti"
        ),
    )


def parse_by_detection(lines: DataFrame) -> ParsedFiles:
    """Parse files, detecting columns by header keyword. If several columns match, the last is used.

    Possible ``fault`` values are ``no_header``, ``missing_column`` and ``bad_time``.
    """
    return _parse_strictly(
        lines,
        _with_detected_columns(_extract_headers(lines)),
        F.when(F.bool_or(_has_bad_time()), "bad_time"),
    )


def parse_for_winters(
    lines: DataFrame, kinds: DataFrame, season: Season = WINTER
) -> ParsedFiles:
    """Parse files, requiring standard headers and, for gridding, no duplicate winter timestamps (``repeated_time``)."""
    headers = _with_value_name(_extract_headers(lines), kinds)
    headers = _with_column_indices(
        headers, _index_of(F.lit(TIME_HEADER)), _index_of(F.col("value_name"))
    )
    winter_ts = F.when(in_season(F.col("ts"), season), F.col("ts"))
    fault = F.when(F.bool_or(_has_bad_time()), "bad_time").when(
        _count_duplicates(winter_ts) > 0, "repeated_time"
    )
    return _parse_strictly(lines, headers, fault)


def parse_for_events(lines: DataFrame) -> ParsedFiles:
    """Parse files written by this library, and plain exports (any two-column header on line 1, then time and value).

    An invalid timestamp drops only its own line, and UTC offsets are discarded rather than applied. Possible ``fault``
    values for a plain export are ``no_header`` and ``not_two_columns``.
    """
    n_columns = F.max(F.when(F.col("line_no") == 1, F.size(F.split("line", ","))))
    fault = F.when(~F.bool_or(_is_non_blank()), "no_header").when(
        n_columns != 2, "not_two_columns"
    )
    plain_overrides = {
        "header_no": 1,
        "time_index": 0,
        "value_index": 1,
        "fault": F.col("plain_fault"),
    }
    headers = _with_detected_columns(
        _extract_headers(lines, fault.alias("plain_fault"))
    ).withColumns(
        {
            name: F.when(F.col("is_own"), F.col(name)).otherwise(value)
            for name, value in plain_overrides.items()
        }
    )
    headers = materialize(headers, "file-heads")
    records = materialize(
        _parse_records(
            lines, headers.filter(F.col("fault").isNull()), drop_offset=True
        ),
        "file-records",
    )
    return ParsedFiles(
        headers.select(*_FILE_KEY, "fault"),
        records.dropna(subset="ts").drop("has_time"),
    )


def split_fields(lines: DataFrame) -> DataFrame:
    """Split each data line into string ``fields``, and add its file's ``header`` and ``header_no``."""
    return _with_fields(lines, materialize(_extract_headers(lines), "file-heads"))


def audit_files(lines: DataFrame, kinds: DataFrame) -> DataFrame:
    """Report each file's detected columns, whether its header is standard, and its counts of invalid lines."""
    has_time_col = F.col("time_index").isNotNull()
    has_value_col = F.col("value_index").isNotNull()
    metrics = {
        "n_lines": (F.count("*"), F.lit(True)),
        "n_empty_times": (F.count_if(~F.col("has_time")), has_time_col),
        "n_bad_times": (F.count_if(_has_bad_time()), has_time_col),
        "n_repeated_times": (_count_duplicates(F.col("ts")), has_time_col),
        "n_non_numeric": (F.count_if(F.col("value").isNull()), has_value_col),
    }
    headers = materialize(
        _with_detected_columns(_with_value_name(_extract_headers(lines), kinds)),
        "file-heads",
    )
    counts = (
        _parse_records(lines, headers)
        .groupBy("file_path")
        .agg(*(n.alias(name) for name, (n, _) in metrics.items()))
    )
    is_standard = F.array_contains("header", TIME_HEADER) & F.array_contains(
        "header", F.col("value_name")
    )
    return headers.join(counts, "file_path", "left").select(
        "file_path",
        F.get("header", F.col("time_index")).alias("time_column"),
        F.get("header", F.col("value_index")).alias("value_column"),
        is_standard.eqNullSafe(True).alias("schema_ok"),
        *(
            F.when(is_applicable, F.zeroifnull(name)).alias(name)
            for name, (_, is_applicable) in metrics.items()
        ),
    )
