"""Row-count checks that mitigate data skew from high-volume gages and avoid broadcasting oversized tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline.sinks.scratch import materialize

MAX_GROUP_ROWS = "spark.thawline.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.thawline.maxBroadcastRows"
_DEFAULTS = {MAX_GROUP_ROWS: 2_000_000, MAX_BROADCAST_ROWS: 1_000_000}
_MAX_SALTED_KEYS = 10_000
_LOAD_BALANCING_WAVES = 8


def get_row_limit(spark: SparkSession, setting: str) -> int:
    return int(spark.conf.get(setting, str(_DEFAULTS[setting])))


def estimate_task_count(spark: SparkSession, work: int, work_per_task: int) -> int:
    """Return a task count that targets ``work_per_task`` units of work per task, with at least one task per core."""
    return max(spark.sparkContext.defaultParallelism, work // work_per_task)


def spread(df: DataFrame) -> DataFrame:
    """Repartition compute-heavy rows across cores, unless there are already enough partitions to balance the load."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if df.rdd.getNumPartitions() < _LOAD_BALANCING_WAVES * n_cores
        else df
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of salt buckets (``salts``) each needs.

    The result is capped to the largest keys so it can be broadcast. Any omitted key holds a negligible share of rows.
    """
    max_group_rows = get_row_limit(df.sparkSession, MAX_GROUP_ROWS)
    hot_keys = (
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / max_group_rows).alias("salts"))
        .filter(F.col("salts") > 1)
    )
    return materialize(
        hot_keys.orderBy(F.desc("salts")).limit(_MAX_SALTED_KEYS), "hot-keys"
    )


class SkewAwareLookup:
    """A lookup table with few rows per key, for joining to a DataFrame whose join keys may be skewed.

    The table is counted once and re-read by every join, so it should be materialized or cheap to compute. It is
    broadcast if it has at most ``spark.thawline.maxBroadcastRows`` rows; pass a lower ``max_rows`` for wide rows.
    Larger tables use a sort-merge join in which only the hot keys are salted.
    """

    def __init__(
        self, lookup_df: DataFrame, keys: Sequence[str], max_rows: float = math.inf
    ):
        self._table = lookup_df
        self._keys = list(keys)
        self.n_rows = lookup_df.count()
        self._fits = self.n_rows <= min(
            max_rows, get_row_limit(lookup_df.sparkSession, MAX_BROADCAST_ROWS)
        )

    def join(
        self, df: DataFrame, spread_by: Column | str | None, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to the lookup table.

        ``spread_by`` is hashed to derive the salt and should vary within a key. Pass ``None`` if no key can be hot.
        """
        if self._fits:
            return df.join(F.broadcast(self._table), self._keys, how)
        if spread_by is None:
            return df.join(self._table.hint("merge"), self._keys, how)
        hot_keys = F.broadcast(_find_hot_keys(df, self._keys))
        n_salts = F.coalesce("salts", F.lit(1))
        salted_lookup = self._table.join(hot_keys, self._keys, "left").withColumn(
            "salt", F.explode(F.sequence(F.lit(1), n_salts))
        )
        salted_df = df.join(hot_keys, self._keys, "left").withColumn(
            "salt", F.pmod(F.hash(spread_by), n_salts) + 1
        )
        return (
            salted_df.drop("salts")
            .join(salted_lookup.drop("salts").hint("merge"), [*self._keys, "salt"], how)
            .drop("salt")
        )


def _find_oversized_groups(census: DataFrame, keys: Sequence[str]) -> SkewAwareLookup:
    is_oversized = F.col("count") > get_row_limit(census.sparkSession, MAX_GROUP_ROWS)
    return SkewAwareLookup(
        materialize(
            census.groupBy(*keys).count().filter(is_oversized).drop("count"),
            "crowded-groups",
        ),
        keys,
    )


def filter_to_oversized_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of groups larger than ``spark.thawline.maxGroupRows``.

    The excluded rows cannot form an oversized group under any finer grouping.
    """
    oversized_groups = _find_oversized_groups(df, keys)
    return (
        oversized_groups.join(df, F.struct(*df.columns), "left_semi")
        if oversized_groups.n_rows
        else df.limit(0)
    )


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    crowded: Callable[[DataFrame], DataFrame],
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply ``ordinary`` to groups within ``spark.thawline.maxGroupRows`` and ``crowded`` to the rest, then union them.

    If ``df`` is expensive to compute, pass a cheaper DataFrame as ``census`` to estimate group sizes. It must have at
    least as many rows per shared key, such as the raw readings before deduplication. It is counted once, and only the
    rows of oversized groups are materialized, because ``crowded`` reads them several times.
    """
    census = df if census is None else census
    oversized_groups = _find_oversized_groups(
        census, [key for key in keys if key in census.columns]
    )
    if not oversized_groups.n_rows:
        return ordinary(df)
    regular_df, oversized_df = (
        oversized_groups.join(df, F.struct(*df.columns), how)
        for how in ("left_anti", "left_semi")
    )
    return ordinary(regular_df).unionByName(
        crowded(materialize(oversized_df, "crowded-rows"))
    )
