"""Reconcile archived series files with the stored readings to find data that retiring the archive would lose."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline.functions.times import noon
from thawline.operators.readings import get_current_readings
from thawline.series import DAILY_QW, READING_KEY, SERIES_KEY
from thawline.sinks.reports import write_report
from thawline.sinks.scratch import materialize
from thawline.sinks.versions import publishing
from thawline.sources.folders import explode_packed_lines
from thawline.sources.series_files import parse_by_detection
from thawline.sources.tables import read_table

_OUTCOMES = ["equal", "different", "archive_only", "store_only"]


def compare_readings(file_readings: DataFrame, stored_readings: DataFrame) -> DataFrame:
    """Full outer join archived and stored readings, returning ``archive_value``, ``store_value`` and ``outcome``.

    Daily archive readings are aligned to noon. For duplicate keys, keep the last line of the file whose path sorts last.
    """
    ts = (
        F.when(F.col("series_type") == DAILY_QW, noon(F.col("ts")))
        .otherwise(F.col("ts"))
        .alias("ts")
    )
    latest_value = F.max_by("value", F.struct("file_path", "line_no")).alias(
        "archive_value"
    )
    archive = file_readings.groupBy(*SERIES_KEY, ts).agg(
        latest_value, F.lit(True).alias("is_archived")
    )
    store = stored_readings.select(
        *READING_KEY,
        F.col("value").alias("store_value"),
        F.lit(True).alias("is_stored"),
    )
    outcome = (
        F.when(F.col("is_stored").isNull(), "archive_only")
        .when(F.col("is_archived").isNull(), "store_only")
        .when(F.col("archive_value").eqNullSafe(F.col("store_value")), "equal")
        .otherwise("different")
    )
    joined = archive.join(store, READING_KEY, "full")
    return joined.select(
        *READING_KEY, "archive_value", "store_value", outcome.alias("outcome")
    )


def reconcile_archive(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Compare archived files with the current readings and return outcome counts per series.

    Writes mismatched and archive-only readings to ``differences``, and lists invalid files in ``rejected``.
    """
    parsed = parse_by_detection(
        explode_packed_lines(read_table(spark, data_dir, "series_files"))
    )
    readings = get_current_readings(read_table(spark, data_dir, "gage_readings"))
    compared = materialize(compare_readings(parsed.readings, readings), "compared")
    outcome = F.col("outcome")
    with publishing(spark, output) as version:
        write_report(parsed.rejected(), f"{version}/rejected", "rejected series files")
        compared.filter(outcome.isin("different", "archive_only")).write.parquet(
            f"{version}/differences"
        )
    by_series = compared.unionByName(parsed.files, allowMissingColumns=True).groupBy(
        *SERIES_KEY
    )
    return by_series.agg(
        F.count("file_path").alias("n_files"),
        F.count("fault").alias("n_rejected"),
        *(F.count_if(outcome == name).alias(f"n_{name}") for name in _OUTCOMES),
        F.max(F.abs(F.col("archive_value") - F.col("store_value"))).alias(
            "max_difference"
        ),
    )
