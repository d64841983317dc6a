"""Manually maintained lists of break-up dates: one text file per gage, one ``yyyy-MM-dd`` per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline.functions.times import parse_date
from thawline.series import EVENT_KEY
from thawline.sinks.documents import write_documents
from thawline.sinks.locations import Location
from thawline.sources.folders import decode_name_part, read_whole_files


def read_event_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``site_no``, ``line_no`` and ``line_text`` from ``<folder>/<site>[_<name>]/.../Event_Dates*.txt``."""
    depth = len(
        [
            segment
            for segment in Location(spark, folder).qualified().split("/")
            if segment
        ]
    )
    gage_folder = F.get(F.split("file_path", "/+"), depth)
    lines = read_whole_files(spark, folder, "Event_Dates*.txt").select(
        decode_name_part(F.substring_index(gage_folder, "_", 1)).alias("site_no"),
        F.posexplode(F.split(F.regexp_replace("body", r"\n\z", ""), "\n")).alias(
            "position", "line_text"
        ),
    )
    return lines.select(
        "site_no", (F.col("position") + 1).alias("line_no"), "line_text"
    )


def unpack_event_lists(lines: DataFrame, folder: str) -> None:
    """Write a table of event list lines as one text file per gage."""
    line = F.concat(
        F.translate(F.coalesce("line_text", F.lit("")), "\n", " "), F.lit("\n")
    )
    write_documents(lines, folder, "{site_no}/Event_Dates.txt", line, order=["line_no"])


def _trim_line_text() -> Column:
    return F.btrim(F.col("line_text"), F.lit(" \t\r\n"))


def event_dates(lines: DataFrame) -> DataFrame:
    """Return each gage's distinct break-up dates, skipping comments, blank lines and invalid dates."""
    dates = lines.select("site_no", parse_date(_trim_line_text()).alias("event_date"))
    return dates.filter(F.col("event_date").isNotNull()).distinct()


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (``blank``, ``comment``, ``invalid``, ``repeat`` or ``ok``) and ``event_date`` to every line."""
    text = _trim_line_text()
    parsed = lines.withColumn("event_date", parse_date(text))
    undated_status = F.when(F.coalesce(text, F.lit("")) == "", "blank").when(
        text.startswith("#"), "comment"
    )
    undated = parsed.filter(F.col("event_date").isNull()).withColumn(
        "status", undated_status.otherwise("invalid")
    )

    dated = parsed.filter(F.col("event_date").isNotNull())
    first_occurrences = dated.groupBy(*EVENT_KEY).agg(F.min("line_no").alias("line_no"))
    flagged = dated.join(
        first_occurrences.withColumn("status", F.lit("ok")),
        [*EVENT_KEY, "line_no"],
        "left",
    )
    return undated.unionByName(flagged.fillna({"status": "repeat"}))
