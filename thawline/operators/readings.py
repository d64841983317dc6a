"""Deduplicate raw rows into current readings.

A raw row may be redelivered, corrected years later, or have a null timestamp. The *current reading* for a series and
timestamp is the row with the highest ``reading_id``. Using an aggregation removes duplicates map-side, before the shuffle.

That aggregation partitions a series by timestamp. If the next step needs coarser groups, such as weeks, pass their key
columns as ``together``. Rows are then shuffled once by those columns, and the next step reuses the partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thawline.functions.calendars import winter_year
from thawline.functions.numbers import is_ice, parse_number
from thawline.series import DAILY_QW, READING_KEY


def drop_null_timestamps(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(F.col("ts").isNotNull())


def filter_series_types(rows: DataFrame, *series_types: str) -> DataFrame:
    return rows.filter(F.col("series_type").isin(*series_types))


def instantaneous(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("series_type") != DAILY_QW)


def drop_null_values(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("value").isNotNull())


def when_series_type(series_type: str, column: Column) -> Column:
    """Return ``column`` for rows of ``series_type`` and null otherwise. Used to pivot series within an aggregation."""
    return F.when(F.col("series_type") == series_type, column)


def drop_exact_duplicates(raw_df: DataFrame, together: Sequence[str]) -> DataFrame:
    """Return distinct timestamped rows. Each ``together`` group is shuffled as one set, so keep it small (e.g. a week)."""
    versions = F.collect_set(F.struct("ts", "reading_id", "raw_value")).alias(
        "versions"
    )
    return (
        drop_null_timestamps(raw_df)
        .groupBy(*together)
        .agg(versions)
        .select(*together, F.inline("versions"))
    )


def get_latest_per_timestamp(
    rows: DataFrame, together: Sequence[str], *order_by: str
) -> DataFrame:
    """Return the last row per timestamp by ``order_by``. ``together`` is the series key plus columns derived from ``ts``."""
    next_ts = F.lead("ts").over(Window.partitionBy(*together).orderBy("ts", *order_by))
    return (
        rows.withColumn("is_last", ~next_ts.eqNullSafe(F.col("ts")))
        .filter("is_last")
        .drop("is_last")
    )


def get_current_readings(
    raw_df: DataFrame, extra_keys: Sequence[str] = (), together: Sequence[str] = ()
) -> DataFrame:
    """Return ``site_no``, ``series_type``, ``ts``, ``value`` and ``is_ice`` for each current reading.

    The raw value is first encoded as a double, with NaN representing ice. This reduces shuffle size and lets Spark use
    hash aggregation, which it cannot do for strings.
    """
    raw_value = F.col("raw_value")
    encoded = F.when(is_ice(raw_value), float("nan")).otherwise(parse_number(raw_value))
    keys = list(dict.fromkeys([*READING_KEY, *extra_keys, *together]))
    rows = drop_null_timestamps(raw_df).select(
        *keys, "reading_id", encoded.alias("coded")
    )
    if together:
        latest = get_latest_per_timestamp(rows, [*together, *extra_keys], "reading_id")
    else:
        latest = rows.groupBy(*keys).agg(F.max_by("coded", "reading_id").alias("coded"))
    ice_flag = F.isnan("coded")
    return latest.select(
        *keys,
        F.when(~ice_flag, F.col("coded")).alias("value"),
        ice_flag.alias("is_ice"),
    )


def observations(raw_df: DataFrame) -> DataFrame:
    """Return current readings with their raw value, reading ID, winter year and version count.

    Duplicates and corrections are resolved in one shuffle and sort. The result is range-partitioned by series type and
    winter, so writing a table partitioned by those columns produces few files without another shuffle.
    """
    partition_cols = ["series_type", "winter_year", "site_no", "ts"]
    rows = drop_null_timestamps(raw_df).select(*READING_KEY, "reading_id", "raw_value")
    partitioned = rows.withColumn(
        "winter_year", winter_year(F.col("ts"))
    ).repartitionByRange(*partition_cols)
    window = Window.partitionBy(*partition_cols).orderBy("reading_id", "raw_value")
    version_cols = {
        "n_versions": F.dense_rank().over(window).cast("bigint"),
        "next_ts": F.lead("ts").over(window),
    }
    latest = partitioned.withColumns(version_cols).filter(F.col("next_ts").isNull())
    raw_value = F.col("raw_value")
    parsed = latest.withColumns(
        {"value": parse_number(raw_value), "is_ice": is_ice(raw_value)}
    )
    return parsed.select(
        *READING_KEY,
        "reading_id",
        "raw_value",
        "value",
        "is_ice",
        "winter_year",
        "n_versions",
    )


def get_current_raw_values(
    raw_df: DataFrame, together: Sequence[str] = ()
) -> DataFrame:
    """Return ``site_no``, ``series_type``, ``ts`` and the unparsed ``raw_value`` for each current reading."""
    if together:
        latest = get_latest_per_timestamp(
            drop_null_timestamps(raw_df), together, "reading_id"
        )
        return latest.select(*dict.fromkeys([*READING_KEY, *together]), "raw_value")
    return (
        drop_null_timestamps(raw_df)
        .groupBy(*READING_KEY)
        .agg(F.max_by("raw_value", "reading_id").alias("raw_value"))
    )


def build_revision_history(raw_df: DataFrame) -> DataFrame:
    """Return all versions of readings whose raw value changed, with their validity periods (SCD Type 2).

    Revisions are rare, so a lightweight aggregation finds the revised keys first and only their rows are sorted.
    """
    has_multiple_ids = (F.min("reading_id") < F.max("reading_id")).alias("several_rows")
    revised_keys = (
        drop_null_timestamps(raw_df)
        .groupBy(*READING_KEY)
        .agg(has_multiple_ids)
        .filter("several_rows")
    )
    rows = raw_df.join(
        revised_keys.hint("shuffle_hash"), READING_KEY, "left_semi"
    ).distinct()

    raw_value = F.col("raw_value")
    window = Window.partitionBy(*READING_KEY).orderBy("reading_id")
    is_new_version = (F.row_number().over(window) == 1) | ~F.lag(raw_value).over(
        window
    ).eqNullSafe(raw_value)
    versions = (
        rows.withColumn("opens", is_new_version)
        .filter("opens")
        .withColumn("value", parse_number(raw_value))
    )
    history = versions.select(
        *READING_KEY,
        F.row_number().over(window).alias("version_no"),
        "reading_id",
        "raw_value",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(window).alias("valid_to"),
        (F.col("value") - F.lag("value").over(window)).alias("value_change"),
    )
    return history.filter((F.col("version_no") > 1) | F.col("valid_to").isNotNull())
