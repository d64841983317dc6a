"""Reports of rejected or skipped records, written alongside a job's output with their counts logged."""

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


def write_report(
    df: DataFrame, path: str, description: str, file_format: str = "json"
) -> None:
    """Write a report of rejected, skipped or missing records, and log a warning if there are any."""
    df.write.format(file_format).save(path)
    if count := df.sparkSession.read.load(path, file_format, df.schema).count():
        logger.warning("%d %s, listed in %s", count, description, path)


def quarantine(df: DataFrame, path: str, description: str) -> None:
    """Write invalid records to Parquet, preserving their types so that they can be fixed and reprocessed."""
    write_report(df, path, description, "parquet")
