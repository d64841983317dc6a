"""Build the observations table, upsert downloads into it, and record revision history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thawline.functions.numbers import parse_number
from thawline.jobs.ingest import read_parsed_responses
from thawline.operators.downloads import deduplicate_records
from thawline.operators.ordering import slice_number
from thawline.operators.readings import (
    get_current_raw_values,
    observations,
    build_revision_history,
    drop_null_timestamps,
)
from thawline.series import READING_KEY
from thawline.sinks.reports import quarantine
from thawline.sinks.scratch import materialize, materialise
from thawline.sinks.tables import read_by_winter, materialise_by_winter
from thawline.sinks.upsert import UpsertTable, partition_by_period
from thawline.sinks.versions import resolve_current_path, publishing
from thawline.sources.responses import explode_response_records
from thawline.sources.tables import read_checked_table, read_table

_OBSERVATIONS_SCHEMA = (
    "site_no string, series_type string, ts timestamp_ntz, reading_id bigint, raw_value string, value double, "
    "is_ice boolean, winter_year int, n_versions bigint"
)


def build_observations(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write and return typed current readings, partitioned by series type and winter. Quarantine null timestamps."""
    raw_readings = read_checked_table(spark, data_dir, "gage_readings")
    with publishing(spark, output) as version:
        quarantine(
            raw_readings.filter(F.col("ts").isNull()),
            f"{version}/quarantine",
            "readings without a time",
        )
        return materialise_by_winter(
            observations(raw_readings), f"{version}/observations"
        )


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table published by ``build_observations``.

    Operators accept it in place of the output of ``get_current_readings``.
    """
    return read_by_winter(
        spark,
        f"{resolve_current_path(spark, folder)}/observations",
        _OBSERVATIONS_SCHEMA,
    )


def _to_store_schema(rows: DataFrame, key: Sequence[str], action: Column) -> DataFrame:
    return rows.select(
        *key,
        "raw_value",
        parse_number(F.col("raw_value")).alias("value"),
        action.alias("action"),
    )


def _merge_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key, preferring the downloaded record over the stored row."""
    key_window = Window.partitionBy(*key).orderBy("is_downloaded")
    action = (
        F.when(F.col("is_downloaded").isNull(), F.col("action"))
        .when(F.lag("ts").over(key_window).isNull(), "inserted")
        .when(
            F.col("raw_value").eqNullSafe(F.lag("raw_value").over(key_window)),
            "unchanged",
        )
        .otherwise("updated")
    )
    compared = rows.withColumns(
        {"action": action, "is_last": F.lead("ts").over(key_window).isNull()}
    )
    return _to_store_schema(compared.filter("is_last"), key, F.col("action"))


def merge_records(table: UpsertTable, records: DataFrame) -> None:
    """Upsert downloaded records into ``table`` by reading key.

    Only partitions with a downloaded record are read and rewritten. ``action`` records the result of each row's latest
    merge: ``inserted``, ``updated`` or ``unchanged``.
    """
    latest_records = materialize(
        deduplicate_records(records).select(*READING_KEY, "raw_value"), "downloaded"
    )
    table.merge(latest_records.withColumn("is_downloaded", F.lit(True)), _merge_by_key)


def upsert_observations(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Upsert downloaded records into the table at ``output``, seeding it from the raw readings if it does not exist."""
    table = UpsertTable(
        spark, output, READING_KEY, partition_by_period(slice_number(F.col("ts")))
    )
    if not table.exists():
        raw_readings = drop_null_timestamps(
            read_table(spark, data_dir, "gage_readings")
        ).drop("loaded_at")
        table.merge(
            raw_readings,
            lambda rows, key: _to_store_schema(
                get_current_raw_values(rows, key), key, F.lit("kept")
            ),
        )
    merge_records(
        table, explode_response_records(read_parsed_responses(spark, data_dir))
    )
    return table.read()


def record_revisions(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write and return every version of the readings that were revised."""
    with publishing(spark, output) as version:
        return materialise(
            build_revision_history(read_table(spark, data_dir, "gage_readings")),
            f"{version}/history",
        )
