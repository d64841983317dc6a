"""Compute the three statistics tables from series files and write them as CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline.functions.calendars import parse_dashed_key, month_number
from thawline.operators.climatology import LEVELS, MONTH_OF_YEAR, STATISTICS, statistics
from thawline.series import SERIES_KEY
from thawline.sinks.concurrent import run_concurrently
from thawline.sinks.documents import write_csv
from thawline.sinks.locations import Location
from thawline.sinks.reports import write_report
from thawline.sinks.scratch import materialize
from thawline.sinks.versions import resolve_current_path, publishing
from thawline.sources.folders import (
    LINE_END,
    SERIES_STEM,
    read_series_folder,
    read_series_lines,
)
from thawline.sources.series_files import parse_by_detection

_CSV_COLUMNS = ["period", *STATISTICS]
_CSV_SCHEMA = ", ".join(["period string", *(f"{name} double" for name in STATISTICS)])


def write_statistics(stats: DataFrame, folder: str) -> None:
    """Write statistics to ``<level>/<site>_<series type>.csv``, with each file sorted in calendar order."""
    columns = {name.capitalize(): F.col(name) for name in _CSV_COLUMNS}
    write_csv(
        stats, folder, f"{{level}}/{SERIES_STEM}.csv", columns, order=["period_no"]
    )


def read_statistics(
    spark: SparkSession, folder: str, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Read the output of ``write_statistics``. Files are small, so each is read whole and its name is parsed once."""
    level, period = F.col("level"), F.col("period")
    version = Location(spark, resolve_current_path(spark, folder))
    level_glob = f"{{{','.join(levels)}}}"
    files = read_series_folder(
        spark, (version / level_glob if version.names(level_glob) else version).path
    )
    files = files.withColumn(
        "level", F.regexp_extract("file_path", r"/([^/]*)/[^/]*\z", 1)
    ).filter(level.isin(*levels))
    lines = files.select(
        *SERIES_KEY,
        level,
        F.posexplode(F.split("body", LINE_END)).alias("position", "line"),
    )
    data_lines = lines.filter((F.col("position") > 0) & (F.col("line") != ""))
    stats = data_lines.select(
        *SERIES_KEY, level, F.inline(F.array(F.from_csv("line", _CSV_SCHEMA)))
    )
    period_no = F.when(level == MONTH_OF_YEAR, month_number(period)).otherwise(
        parse_dashed_key(period)
    )
    return stats.withColumn("period_no", period_no)


def compute_statistics(
    spark: SparkSession, series_folder: str, output: str, decimals: int = 0
) -> DataFrame:
    """Write and return statistics for every readable series file. Unreadable files are listed in ``rejected``."""
    parsed = parse_by_detection(
        read_series_lines(spark, resolve_current_path(spark, series_folder))
    )
    stats = materialize(
        statistics(
            parsed.readings.select(*SERIES_KEY, "ts", "value"), decimals=decimals
        ),
        "statistics",
    )
    with publishing(spark, output) as version:
        run_concurrently(
            spark,
            lambda: write_statistics(stats, version),
            lambda: write_report(
                parsed.rejected(), f"{version}/rejected", "rejected series files"
            ),
        )
    return stats.select(*SERIES_KEY, "level", "period", *STATISTICS)
