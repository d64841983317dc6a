"""Read and unpack folders of per-gage files.

Any sub-folder layout is supported, since the file name identifies the series:
``<site>_<series type>[.<anything>]<suffix>``, e.g. ``01234567_Daily_Qw.csv``. The series type is case-insensitive.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thawline.operators.skew import SkewAwareLookup, spread
from thawline.series import SERIES_KEY
from thawline.sinks.documents import write_documents
from thawline.sinks.scratch import materialize

SERIES_SUFFIX = ".csv"
SIDECAR_SUFFIX = "_metadata.json"
SUMMARY_SUFFIX = "_summary.json"
LINE_END = r"\r?\n"
SERIES_STEM = "{site_no}_{series_type}"
# Spark packs the largest files into one scan task. Small row groups let downstream stages split its lines evenly.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(1 << 20)}


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune file listing and scanning for small files, without overriding configs set on the session.

    By default Spark assigns each file a 4 MB open cost and lists each sub-folder in a separate task. The task startup
    overhead far exceeds the time needed to read a gage's few kilobytes.
    """
    configs = {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
    }
    unset_keys = [key for key in configs if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, configs[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def decode_name_part(name_part: Column) -> Column:
    """Decode a percent-encoded part of a file name."""
    decoded = F.try_url_decode(F.replace(name_part, F.lit("+"), F.lit("%2B")))
    return F.when(name_part == "%", "").otherwise(F.coalesce(decoded, name_part))


def read_whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively read the files matching a glob as ``file_path`` and ``body``. Spark skips empty files."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files.select(
        F.col("path").alias("file_path"), F.col("content").cast("string").alias("body")
    )


def parse_series_key(path: Column, suffix: str = SERIES_SUFFIX) -> list[Column]:
    """Extract ``site_no`` and ``series_type`` from a file name."""
    pattern = rf"/([^/_]+)_([^/.]+?)(?:\.[^/]*)?{re.escape(suffix)}\z"
    return [
        decode_name_part(F.regexp_extract(path, pattern, 1)).alias("site_no"),
        decode_name_part(F.lower(F.regexp_extract(path, pattern, 2))).alias(
            "series_type"
        ),
    ]


def read_series_folder(
    spark: SparkSession, folder: str, suffix: str = SERIES_SUFFIX
) -> DataFrame:
    """Read small files as ``body`` plus series key, repartitioning because Spark packs the largest files together."""
    files = spread(read_whole_files(spark, folder, f"*_*{suffix}"))
    return files.select(
        "file_path", *parse_series_key(F.col("file_path"), suffix), "body"
    )


def read_series_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line`` of a folder's CSV files with its ``file_path``, series key and 1-based ``line_no``.

    Large files are read in splits. Lines are numbered per split, then offset by the line counts of preceding splits.
    """
    split_key = {
        "uri": F.col("_metadata.file_path"),
        "first_byte": F.col("_metadata.file_block_start"),
    }
    with many_small_files(spark):
        text = spark.read.text(
            folder,
            lineSep="\n",
            recursiveFileLookup=True,
            pathGlobFilter=f"*_*{SERIES_SUFFIX}",
        )
        lines = text.withColumns(
            {**split_key, "place": F.monotonically_increasing_id()}
        )
        lines = materialize(lines, "lines", _SMALL_ROW_GROUPS)

    path = decode_name_part(F.col("uri"))
    running_count = F.sum("n").over(Window.partitionBy("uri").orderBy("first_byte"))
    sizes = lines.groupBy(*split_key).agg(
        F.count("*").alias("n"), F.max("place").alias("last")
    )
    splits = sizes.select(
        *split_key,
        path.alias("file_path"),
        *parse_series_key(path),
        (running_count - F.col("last")).alias("shift"),
    )
    value = F.col("value")
    line = (
        F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("line")
    )
    joined = SkewAwareLookup(materialize(splits, "splits"), list(split_key)).join(
        lines, spread_by=None
    )
    return joined.select(
        "file_path",
        *SERIES_KEY,
        (F.col("place") + F.col("shift")).alias("line_no"),
        line,
    )


def explode_packed_lines(packed: DataFrame) -> DataFrame:
    """Explode a table with one file per row into lines, with the same schema as ``read_series_lines``."""
    lines = F.posexplode(F.split(F.coalesce("body", F.lit("")), LINE_END)).alias(
        "position", "line"
    )
    exploded = spread(packed).select("file_path", *SERIES_KEY, lines)
    return exploded.select(
        "file_path",
        *SERIES_KEY,
        (F.col("position") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def unpack_files(packed: DataFrame, folder: str, suffix: str = SERIES_SUFFIX) -> None:
    """Write a table of packed files to a folder. Empty bodies become a blank line, since Spark skips empty files."""
    files = packed.withColumn("copy", F.lower(F.hex(F.xxhash64("file_path"))))
    body = F.coalesce(F.nullif("body", F.lit("")), F.lit("\n"))
    write_documents(
        files, folder, f"{{series_type}}/{SERIES_STEM}.{{copy}}{suffix}", body
    )
