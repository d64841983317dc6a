"""Parse responses from the water-data service.

Each response is one row containing a JSON document. It is parsed, validated and normalised within that row using
array functions, so validation does not shuffle its records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.functions.nested import evaluate_once, parse_json
from thawline.functions.numbers import is_ice, parse_number
from thawline.functions.times import noon, parse_iso_time
from thawline.series import DAILY_SERVICE, DISCHARGE_PARAMETER, ICE, NO_DATA_VALUE
from thawline.sources.tables import broadcast_kinds

HTTP_OK = 200
STATUS_OK = "ok"

_RESPONSE_SCHEMA_TEMPLATE = "struct<value:struct<timeSeries:array<struct<values:array<struct<value:array<struct<{}>>{}>>>>>>"
_VALUES_AND_TIMES_SCHEMA = _RESPONSE_SCHEMA_TEMPLATE.format(
    "value:string,dateTime:string", ""
)
_METHODS_SCHEMA = _RESPONSE_SCHEMA_TEMPLATE.format(
    "value:string,qualifiers:array<string>,dateTime:string",
    ",method:array<struct<methodID:bigint>>",
)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep one row per request. Redelivered rows are exact duplicates."""
    return responses.dropDuplicates(["response_id"])


def _parse_time_series(schema: str) -> Column:
    return parse_json(F.col("body"), schema)["value"]["timeSeries"]


def is_readable() -> Column:
    """Check that ``body`` is a complete document with a list of series, not an error page or a truncated response."""
    return _parse_time_series(_VALUES_AND_TIMES_SCHEMA).isNotNull()


def _parse_record_time(record: Column) -> Column:
    ts = parse_iso_time(record["dateTime"])
    return F.when(F.col("service") == DAILY_SERVICE, noon(ts)).otherwise(ts)


def _parse_record(record: Column) -> Column:
    return F.struct(
        _parse_record_time(record).alias("ts"), record["value"].alias("text")
    )


def normalise_value_text(record: Column) -> Column:
    """Return a record's value text, replacing a discharge of exactly -999999 with ``Ice``."""
    is_ice_sentinel = (F.col("param_cd") == DISCHARGE_PARAMETER) & (
        record["text"] == str(NO_DATA_VALUE)
    )
    return F.when(is_ice_sentinel, ICE).otherwise(record["text"])


def parse_responses(responses: DataFrame, kinds: DataFrame) -> DataFrame:
    """Add ``series_type``, ``records`` and ``status`` to deduplicated responses.

    ``records`` lists ``ts`` and ``text`` from the first sensor block of each series, in document order. Timestamps are
    UTC, and daily values are timestamped at noon. ``status`` is ``ok`` or the first failed check: ``http_error``,
    ``unknown_series``, ``malformed``, ``empty`` or ``bad_time``.
    """
    first_blocks = F.transform(
        _parse_time_series(_VALUES_AND_TIMES_SCHEMA),
        lambda series: F.coalesce(F.get(series["values"], 0)["value"], F.array()),
    )
    kind_lookup = broadcast_kinds(kinds, "param_cd", "service")
    parsed = responses.join(kind_lookup, ["param_cd", "service"], "left").withColumn(
        "records", evaluate_once(F.transform(F.flatten(first_blocks), _parse_record))
    )
    records = F.col("records")
    status = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(F.col("series_type").isNull(), "unknown_series")
        .when(records.isNull(), "malformed")
        .when(F.size(records) == 0, "empty")
        .when(F.exists(records, lambda record: record["ts"].isNull()), "bad_time")
        .otherwise(STATUS_OK)
    )
    return parsed.withColumn("status", status)


def filter_usable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == STATUS_OK)


def drop_usable_bodies(parsed: DataFrame) -> DataFrame:
    """Null out ``body`` for usable responses (nearly all of them) before storage, as it is no longer needed."""
    return parsed.withColumn(
        "body", F.when(F.col("status") != STATUS_OK, F.col("body"))
    )


def filter_unusable(parsed: DataFrame) -> DataFrame:
    """Return the unusable responses with their original columns and ``status``."""
    return parsed.filter(F.col("status") != STATUS_OK).drop("records", "series_type")


def explode_response_records(parsed: DataFrame) -> DataFrame:
    """Explode usable responses into one row per record. ``record_no`` is 1-based, in document order."""
    exploded = filter_usable(parsed).select(
        "*", F.posexplode("records").alias("position", "record")
    )
    text = normalise_value_text(F.col("record"))
    return exploded.select(
        "response_id",
        (F.col("position") + 1).alias("record_no"),
        "site_no",
        "series_type",
        "record.ts",
        text.alias("raw_value"),
        parse_number(text).alias("value"),
        is_ice(text).alias("is_ice"),
        "fetched_at",
    )


def explode_method_records(responses: DataFrame) -> DataFrame:
    """Explode all sensor blocks of deduplicated responses into one row per record, with qualifiers and raw values."""
    request_cols = ["response_id", "site_no", "param_cd", "service"]
    series = responses.filter(F.col("http_status") == HTTP_OK).select(
        *request_cols,
        F.posexplode(_parse_time_series(_METHODS_SCHEMA)).alias("series_at", "series"),
    )
    blocks = series.select(
        *request_cols,
        "series_at",
        F.posexplode("series.values").alias("block_at", "block"),
    )
    blocks = blocks.select(
        *request_cols,
        "series_at",
        "block_at",
        F.get("block.method", 0)["methodID"].alias("method_id"),
        F.col("block.value").alias("records"),
    )
    records = blocks.select("*", F.posexplode("records").alias("record_at", "record"))
    qualifiers = F.coalesce(F.col("record.qualifiers"), F.array())
    return records.select(
        "response_id",
        (F.col("series_at") + 1).alias("series_no"),
        (F.col("block_at") + 1).alias("block_no"),
        (F.col("record_at") + 1).alias("record_no"),
        "site_no",
        "param_cd",
        "method_id",
        _parse_record_time(F.col("record")).alias("ts"),
        F.col("record.value").alias("raw_value"),
        qualifiers.alias("qualifiers"),
        F.array_contains(qualifiers, "P").eqNullSafe(True).alias("provisional"),
    )
