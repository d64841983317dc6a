"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thawline.operators.skew import SkewAwareLookup
from thawline.sinks.scratch import scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BROADCAST_ROWS = 200_000


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def checkpoint_to_scratch(
    df: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to the shared scratch folder as Parquet and read it back.

    The upstream shuffle files are never read again, so Spark is configured to clean them up immediately. Shuffles of
    full texts would otherwise accumulate on the executors' disks.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    with with_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(compression="zstd", **(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def build_lookup(
    df: DataFrame, join_keys: Sequence[str], label: str
) -> SkewAwareLookup:
    """Checkpoint a lookup table for skewed joins. It is broadcast if its row count is small, and salted otherwise."""
    return SkewAwareLookup(
        checkpoint_to_scratch(df, label), join_keys, _MAX_BROADCAST_ROWS
    )


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the maximum ``order_col`` for each key.

    Uniqueness is checked on the key column first, to avoid shuffling the texts when there are no duplicates.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.agg(F.count(key) == F.count_distinct(key)).first()[0]:
        return non_null_df
    row = F.struct("*")
    packed_df = non_null_df.select(
        F.col(key).alias("key"),
        row.alias("row"),
        F.struct(order_col, F.to_json(row)).alias("rank"),
    )
    return (
        packed_df.groupBy("key")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def get_document_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``doc_id``, a non-null ``text`` and ``extra_cols``, deduplicated by ``doc_id``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return deduplicate_by_key(
        documents.select(F.col("doc_id").cast("long"), text, *extra_cols),
        "doc_id",
        "text",
    )


def total_text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[str], Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the sum, min or max of ``value`` over preceding rows with the same keys; null if none.

    To avoid sending all rows of a key to one task, the rows are range-partitioned and each partition is seeded with
    the aggregate of the partitions before it. Range boundaries are determined by sampling, so the partitioned rows are
    checkpointed before being reused.
    """

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return agg_func(name).over(window)

    partitioned_df = df.repartitionByRange(*keys, *order_cols).withColumn(
        "range_no", F.spark_partition_id()
    )
    partitioned_df = checkpoint_to_scratch(partitioned_df, "ranges").withColumns(
        {name: value, "is_own": F.lit(True)}
    )
    partition_totals = partitioned_df.groupBy(*keys, "range_no").agg(
        agg_func(name).alias(name)
    )
    seed_rows = partition_totals.withColumns(
        {name: aggregate_preceding(keys, ["range_no"]), "is_own": F.lit(False)}
    ).dropna(subset=name)
    seeded_df = partitioned_df.unionByName(seed_rows, allowMissingColumns=True)
    cumulative_df = seeded_df.withColumn(
        name, aggregate_preceding([*keys, "range_no"], ["is_own", *order_cols])
    )
    return cumulative_df.filter("is_own").drop("range_no", "is_own")
