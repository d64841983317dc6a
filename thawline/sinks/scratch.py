"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@functools.cache
def _local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="thawline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def _shared_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_scratch_root()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_shared_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet table at ``path`` and read it back."""
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Checkpoint a DataFrame to a scratch Parquet table, computing it once and truncating its lineage.

    The table survives executor loss and gives Spark accurate size statistics for choosing a join strategy.
    """
    return materialise(rows, scratch_folder(rows.sparkSession, prefix), options)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block.

    Intended for streaming jobs, which would otherwise leave a scratch table behind per micro-batch. Lineage is
    preserved, so partitions lost with an executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
