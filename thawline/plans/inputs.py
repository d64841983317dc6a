"""Loaders for the input tables shared by most queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline.functions.times import midnight
from thawline.operators.flows import compute_daily_flows
from thawline.operators.ordering import SLICE, with_slice
from thawline.operators.readings import get_current_readings
from thawline.series import SERIES_KEY
from thawline.sources.event_lists import event_dates
from thawline.sources.tables import read_table

# Refresh queries build their table from rows loaded before this date, then apply the remaining rows incrementally.
INITIAL_LOAD_CUTOFF = date(2023, 1, 1)


def load_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gage_readings")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_readings(load_raw_readings(spark, data_dir))


def load_readings_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current readings, partitioned by series and week."""
    return get_current_readings(
        with_slice(load_raw_readings(spark, data_dir)), together=[*SERIES_KEY, SLICE]
    )


def load_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_flows(readings(spark, data_dir))


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_dates(read_table(spark, data_dir, "breakup_lines"))


def load_series_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_kinds")


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_catalog")


def load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gage_sites")


def split_by_load_date(
    df: DataFrame, cutoff: date = INITIAL_LOAD_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those loaded before ``cutoff`` and those loaded on or after it."""
    is_before_cutoff = F.col("loaded_at") < midnight(F.lit(cutoff))
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
