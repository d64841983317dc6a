"""Read a gage network's Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PACKED_FILES_SCHEMA = (
    "file_path string, site_no string, series_type string, body string"
)
_RAW_READINGS_SCHEMA = "reading_id bigint, site_no string, series_type string, ts timestamp_ntz, raw_value string, loaded_at timestamp_ntz"

SCHEMAS = {
    "gage_readings": _RAW_READINGS_SCHEMA,
    "reach_readings": _RAW_READINGS_SCHEMA,
    "service_responses": (
        "response_id bigint, site_no string, param_cd string, service string, start_date date, end_date date, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "service_attempts": (
        "site_no string, param_cd string, service string, start_date date, end_date date, attempt_no int, "
        "http_status int, body string"
    ),
    "series_files": _PACKED_FILES_SCHEMA,
    "series_sidecars": _PACKED_FILES_SCHEMA,
    "plain_exports": _PACKED_FILES_SCHEMA,
    "breakup_lines": "site_no string, line_no int, line_text string",
    "jam_reports": "report_id bigint, site_no string, formed_at timestamp_ntz, released_at timestamp_ntz",
    "series_catalog": "site_no string, series_type string, avail_start date, avail_end date",
    "gage_sites": "site_no string, site_name string, basin_cd string, drainage_sq_mi double, downstream_site_no string",
    "series_kinds": "series_type string, param_cd string, service string, value_name string, unit_cd string",
}

# The three series kinds, as (series type, parameter code, service code, value column header, unit).
STANDARD_KINDS = [
    ("daily_qw", "00060", "dv", "Discharge (cfs)", "ft3/s"),
    ("inst_qw", "00060", "iv", "Discharge (cfs)", "ft3/s"),
    ("inst_hw", "00065", "iv", "Gage Height (ft)", "ft"),
]


def standard_kinds(spark: SparkSession) -> DataFrame:
    """Build ``series_kinds`` for file-based jobs that have no input tables."""
    return spark.createDataFrame(STANDARD_KINDS, SCHEMAS["series_kinds"])


def broadcast_kinds(kinds: DataFrame, *columns: str) -> DataFrame:
    """Broadcast ``series_type`` and the given columns of ``series_kinds``, a fixed three-row lookup table."""
    return F.broadcast(kinds.select("series_type", *columns))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but fail on missing or mistyped columns. Missing ones would otherwise be read as nulls."""
    actual_types = {
        field.name: field.dataType
        for field in spark.read.parquet(table_path(data_dir, name)).schema
    }
    mismatched = [
        field
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatched:
        expected = ", ".join(field.simpleString() for field in mismatched)
        raise ValueError(
            f"{table_path(data_dir, name)} lacks these columns or has other types for them: {expected}"
        )
    return read_table(spark, data_dir, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table's files as they arrive. The braces make the path a glob, so single-file tables also work."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Copied archives keep their modification times, and by default Spark skips files a week older than the newest.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    )
