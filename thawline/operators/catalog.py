"""Reconcile the catalog of configured series with stored data."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.operators.readings import drop_null_timestamps
from thawline.operators.skew import SkewAwareLookup
from thawline.series import DAILY_QW, INST_QW, SERIES_KEY
from thawline.sources.tables import broadcast_kinds

# Earliest dates available from the service, used when the catalog has no start date.
FIRST_DAILY_DISCHARGE = date(1932, 10, 1)
FIRST_INSTANT_DISCHARGE = date(1986, 10, 1)
FIRST_GAGE_HEIGHT = date(2007, 10, 1)


def _is_available(day: Column) -> Column:
    start = F.col("avail_start")
    end = F.col("avail_end")
    return (start.isNull() | (day >= start)) & (end.isNull() | (day <= end))


def build_full_requests(
    catalog: DataFrame, kinds: DataFrame, default_end: date | None = None
) -> DataFrame:
    """Build a full-range request per configured series. Open-ended ranges end on ``default_end``, or today if unset."""
    default_end = default_end or datetime.now(UTC).date()
    series_type = F.col("series_type")
    default_start = (
        F.when(series_type == DAILY_QW, FIRST_DAILY_DISCHARGE)
        .when(series_type == INST_QW, FIRST_INSTANT_DISCHARGE)
        .otherwise(FIRST_GAGE_HEIGHT)
    )
    requests = catalog.join(
        broadcast_kinds(kinds, "param_cd", "service"), "series_type"
    ).select(
        *SERIES_KEY,
        "param_cd",
        "service",
        F.coalesce("avail_start", default_start).alias("start_date"),
        F.coalesce("avail_end", F.lit(default_end)).alias("end_date"),
    )
    return requests.filter(F.col("start_date") <= F.col("end_date"))


def build_incremental_requests(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Resume each request from its series' last stored day, which may be incomplete, and drop completed requests."""
    watermarks = (
        drop_null_timestamps(landed)
        .groupBy(*SERIES_KEY)
        .agg(F.max("ts").cast("date").alias("last_date"))
    )
    resumed = requests.join(watermarks, SERIES_KEY, "left").withColumns(
        {
            "start_date": F.greatest("start_date", "last_date"),
            "first_download": F.col("last_date").isNull(),
        }
    )
    return resumed.filter(F.col("start_date") <= F.col("end_date")).drop("last_date")


def filter_to_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows that belong to a configured series and fall within its available date range."""
    joined = SkewAwareLookup(catalog, SERIES_KEY).join(
        drop_null_timestamps(df), spread_by="ts"
    )
    return joined.filter(_is_available(F.col("ts").cast("date"))).select(*df.columns)


def with_labels(df: DataFrame, kinds: DataFrame) -> DataFrame:
    """Add ``value_name`` and ``unit_cd``, which are null for unknown series types."""
    labelled = df.join(
        broadcast_kinds(kinds, "value_name", "unit_cd"), "series_type", "left"
    )
    return labelled.select(*df.columns, "value_name", "unit_cd")


def find_missing_series(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the series keys in ``expected`` that have no rows in ``actual``."""
    return (
        expected.select(*SERIES_KEY)
        .distinct()
        .join(actual.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_anti")
    )


def cross_join_series_types(
    sites: DataFrame, series_types: tuple[str, ...]
) -> DataFrame:
    """Return one row per combination of site and series type."""
    return (
        sites.select("site_no")
        .distinct()
        .withColumn("series_type", F.explode(F.lit(list(series_types))))
    )


def compute_coverage(landed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each series as ``missing``, ``unlisted`` or ``present``, and count the configured days with data."""
    day = F.col("day")
    is_listed = F.col("listed").isNotNull()
    days = (
        drop_null_timestamps(landed)
        .select(*SERIES_KEY, F.col("ts").cast("date").alias("day"))
        .distinct()
    )
    joined = days.join(
        catalog.withColumn("listed", F.lit(True)).hint("shuffle_hash"),
        SERIES_KEY,
        "full",
    )
    totals = joined.groupBy(*SERIES_KEY, "listed", "avail_start", "avail_end").agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count(F.when(is_listed & _is_available(day), day)).alias("days_inside"),
        F.count(day).alias("days"),
    )
    configured_days = F.datediff("avail_end", "avail_start") + 1
    return totals.select(
        *SERIES_KEY,
        F.when(F.col("days") == 0, "missing")
        .when(is_listed, "present")
        .otherwise("unlisted")
        .alias("status"),
        "first_date",
        "last_date",
        "days_inside",
        (F.col("days") - F.col("days_inside")).alias("days_outside"),
        F.when(configured_days > 0, 100 * F.col("days_inside") / configured_days).alias(
            "coverage_pct"
        ),
    )
