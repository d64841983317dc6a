"""A partitioned Parquet table where each batch rewrites only the affected partitions."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thawline.sinks.locations import Location
from thawline.sinks.scratch import cached
from thawline.sinks.versions import iter_published_versions, publishing

PERIOD_WEEKS_CONF = "spark.thawline.periodWeeks"
BUCKETS_CONF = "spark.thawline.buckets"
MAX_VERSIONS_PER_PARTITION = 8
_MANIFEST_FILE = "partitions.json"


class PartitionSpec(NamedTuple):
    """Maps keys to partitions. The Spark config value is read at table creation and persisted with the table."""

    setting: str
    default: int
    part: Callable[[int], Column]


def partition_by_period(week_no: Column) -> PartitionSpec:
    return PartitionSpec(PERIOD_WEEKS_CONF, 52, lambda weeks: F.floor(week_no / weeks))


def partition_by_bucket(key: str) -> PartitionSpec:
    return PartitionSpec(
        BUCKETS_CONF, 8, lambda buckets: F.pmod(F.xxhash64(key), F.lit(buckets))
    )


class _Manifest(NamedTuple):
    """Table metadata: the period length or bucket count, the schema, and the versions holding each partition's files."""

    size: int
    schema: dict
    parts: dict[str, list[str]]


class UpsertTable:
    """A table where each write publishes the changed partitions and a manifest of all current partitions.

    Writes are therefore atomic, and files are never modified or deleted. ``spec`` must depend only on the key
    columns; it defaults to hash bucketing on the first key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        spec: PartitionSpec | None = None,
    ):
        self._spark = spark
        self._folder = Location(spark, folder)
        self._keys = list(keys)
        self._layout = spec or partition_by_bucket(keys[0])

    def exists(self) -> bool:
        return any(iter_published_versions(self._folder))

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the full table, or only the partitions that the keys in ``near`` map to."""
        manifest = self._index()
        return self._read(
            manifest, manifest.parts if near is None else self._parts_of(manifest, near)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._publish(
            _Manifest(self._configured_size(), df.schema.jsonValue(), {}),
            df,
            replaced=(),
        )

    def merge(
        self, df: DataFrame, resolve: Callable[[DataFrame, list[str]], DataFrame]
    ) -> None:
        """Merge ``df`` into the table, rewriting the affected partitions with a single shuffle.

        ``resolve`` receives the union of ``df`` and those partitions' existing rows, plus the columns to partition a
        per-key window by without another shuffle. It must return the rows to keep, including those columns.
        """
        exists = self.exists()
        manifest = (
            self._index()
            if exists
            else _Manifest(self._configured_size(), df.schema.jsonValue(), {})
        )
        affected = self._parts_of(manifest, df) if exists else []
        if exists and not affected:
            return
        unioned = (
            df.unionByName(self._read(manifest, affected), allowMissingColumns=True)
            if exists
            else df
        )
        keys = ["part", *self._keys]
        merged = resolve(
            unioned.withColumn(
                "part", self._layout.part(manifest.size)
            ).repartitionByRange(*keys),
            keys,
        )
        self._write(
            manifest._replace(schema=merged.drop("part").schema.jsonValue()),
            merged,
            replaced=affected,
        )

    def upsert(self, df: DataFrame, cleared: DataFrame | None = None) -> None:
        """Replace the rows for each key in ``df``. Existing rows for keys in ``cleared`` are also deleted."""
        if not self.exists():
            self.overwrite(df)
            return
        manifest = self._index()
        with cached(df):
            keys = df.select(*self._keys)
            if cleared is not None:
                keys = keys.union(cleared.select(*self._keys))
            if affected := self._parts_of(manifest, keys):
                unchanged = self._read(manifest, affected).join(
                    keys, self._keys, "left_anti"
                )
                self._publish(manifest, df.unionByName(unchanged), replaced=affected)

    def append(self, df: DataFrame) -> None:
        """Append rows, and compact any partitions that are fragmented across too many versions."""
        if not self.exists():
            self.overwrite(df)
            return
        manifest = self._index()
        to_compact = [
            part
            for part, versions in manifest.parts.items()
            if len(versions) >= MAX_VERSIONS_PER_PARTITION
        ]
        self._publish(
            manifest,
            df.unionByName(self._read(manifest, to_compact)),
            replaced=to_compact,
        )

    def _configured_size(self) -> int:
        return int(
            self._spark.conf.get(self._layout.setting, str(self._layout.default))
        )

    def _index(self) -> _Manifest:
        latest = next(iter_published_versions(self._folder), None)
        if latest is None:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        return _Manifest(**json.loads((latest / _MANIFEST_FILE).read_text()))

    def _parts_of(self, manifest: _Manifest, df: DataFrame) -> list[str]:
        """Return the partitions that ``df`` maps to. The collect is bounded by the number of periods or buckets."""
        return [
            f"part={part}"
            for (part,) in df.select(self._layout.part(manifest.size))
            .distinct()
            .collect()
        ]

    def _read(self, manifest: _Manifest, parts: Collection[str]) -> DataFrame:
        folders = [
            self._folder / version / "rows" / part
            for part in parts
            for version in manifest.parts.get(part, [])
        ]
        return self._spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *(folder.path for folder in folders)
        )

    def _publish(
        self, manifest: _Manifest, df: DataFrame, replaced: Collection[str]
    ) -> None:
        self._write(
            manifest,
            df.withColumn("part", self._layout.part(manifest.size)).hint(
                "rebalance", "part"
            ),
            replaced,
        )

    def _write(
        self, manifest: _Manifest, partitioned: DataFrame, replaced: Collection[str]
    ) -> None:
        parts = {
            part: versions
            for part, versions in manifest.parts.items()
            if part not in replaced
        }
        with publishing(self._spark, self._folder.path) as path:
            version = Location(self._spark, path)
            partitioned.sortWithinPartitions("part", *self._keys).write.partitionBy(
                "part"
            ).parquet(f"{path}/rows")
            for part in (version / "rows").names("part=*"):
                parts[part] = [*parts.get(part, []), path.rpartition("/")[2]]
            (version / _MANIFEST_FILE).write_text(
                json.dumps(manifest._replace(parts=parts)._asdict())
            )
