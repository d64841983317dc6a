"""From stored statistics and winter splits to the data under the plots, and to the plots themselves."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline.functions.numbers import positive_log10
from thawline.jobs.statistics import read_statistics
from thawline.jobs.winters import SPLITS_TABLE
from thawline.operators.catalog import cross_join_series_types
from thawline.operators.climatology import DAY_OF_YEAR, STATISTICS
from thawline.operators.figures import build_statistics_figures, build_winter_figures
from thawline.operators.plot_data import (
    BANDS,
    LINES,
    PLOT_LEVELS,
    build_plot_elements,
    select_plot_statistics,
    build_winter_envelopes,
)
from thawline.operators.skew import estimate_task_count
from thawline.series import DISCHARGE_TYPES, SERIES_KEY
from thawline.settings import WINTER, Season
from thawline.sinks import images
from thawline.sinks.concurrent import run_concurrently
from thawline.sinks.documents import TaskFolder, file_name, write_csv, write_documents
from thawline.sinks.locations import Location
from thawline.sinks.reports import write_report
from thawline.sinks.scratch import materialize, materialise
from thawline.sinks.tables import read_by_winter
from thawline.sinks.versions import resolve_current_path, publishing
from thawline.sources.folders import SERIES_STEM, many_small_files

_FIGURES_PER_TASK = 500


def _find_missing_statistics(statistics: DataFrame) -> DataFrame:
    found = statistics.select(*SERIES_KEY, "level").distinct()
    wanted = cross_join_series_types(found, DISCHARGE_TYPES).withColumn(
        "level", F.explode(F.lit(list(PLOT_LEVELS)))
    )
    return wanted.join(found, found.columns, "left_anti")


def _load_statistics(
    spark: SparkSession, folder: str, levels: Sequence[str] = PLOT_LEVELS
) -> DataFrame:
    with many_small_files(spark):
        return materialize(read_statistics(spark, folder, levels), "statistics")


def _write_elements(statistics: DataFrame, folder: str) -> None:
    """Write ``plot_elements`` as CSV. A period is sorted as one row, and each of its numbers is formatted once."""
    numbers = {name: F.col(name) for name in STATISTICS}
    fields = {
        "period": F.col("period"),
        **numbers,
        **{f"log_{name}": positive_log10(F.col(name)) for name in numbers},
    }
    texts = {
        name: F.coalesce(field.cast("string"), F.lit(""))
        for name, field in fields.items()
    }
    lines = [
        F.concat_ws(
            ",", "period", F.lit(element), lower, upper, f"log_{lower}", f"log_{upper}"
        )
        for element, (lower, upper) in sorted((LINES | BANDS).items())
    ]
    name = f"{{site_no}}/{SERIES_STEM}.{{level}}.csv"
    head = "period,element,lower,upper,log_lower,log_upper\n"
    text = F.concat_ws("\n", *lines, F.lit(""))
    write_documents(
        select_plot_statistics(statistics),
        folder,
        name,
        text,
        ["period_no"],
        head,
        parts=texts,
    )


def prepare_statistics_plots(
    spark: SparkSession, statistics_folder: str, output: str
) -> DataFrame:
    """Write and return the bands and lines of every discharge statistics plot; list absent tables in ``missing``."""
    statistics = _load_statistics(spark, statistics_folder)
    with publishing(spark, output) as version:
        run_concurrently(
            spark,
            lambda: _write_elements(statistics, f"{version}/plots"),
            lambda: write_report(
                _find_missing_statistics(statistics),
                f"{version}/missing",
                "absent statistics tables",
            ),
        )
    return build_plot_elements(statistics).drop("period_no")


def _build_winter_envelopes(
    spark: SparkSession, statistics: DataFrame, winter_folder: str, season: Season
) -> DataFrame:
    """The envelope of every winter found in the stored splits."""
    splits = read_by_winter(
        spark, f"{resolve_current_path(spark, winter_folder)}/{SPLITS_TABLE}"
    )
    return build_winter_envelopes(splits, statistics, season)


def prepare_winter_plots(
    spark: SparkSession,
    statistics_folder: str,
    winter_folder: str,
    output: str,
    season: Season = WINTER,
) -> DataFrame:
    """Write and return the P5 to P95 envelope and the mean under each gage's plot of each of its winters."""
    statistics = _load_statistics(spark, statistics_folder, [DAY_OF_YEAR])
    envelopes = materialize(
        _build_winter_envelopes(spark, statistics, winter_folder, season), "envelopes"
    )
    columns = {
        name: F.col(name) for name in ("ts", "stats_source", "p5", "mean", "p95")
    }
    with publishing(spark, output) as version:
        write_csv(
            envelopes,
            f"{version}/envelopes",
            "{site_no}/{site_no}_{winter}.csv",
            columns,
            order=["ts"],
        )
    return envelopes


def _render_files(figures: DataFrame, folder: str) -> DataFrame:
    """One row per file, painted and written by the task that gives the row. A repeated task writes the same files."""
    target = Location(figures.sparkSession, folder).qualified()

    def paint_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_folder = TaskFolder(target)
        for batch in batches:
            for figure, points in zip(
                batch.drop_columns("points").to_pylist(), batch["points"]
            ):
                slots, heights = points.values.flatten()
                heights = (
                    heights.flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(len(slots), -1)
                )
                image = images.encode_tiff(
                    images.render_figure(figure, slots.to_numpy(), heights)
                )
                key = {"site_no": figure["site_no"], "plot": figure["plot"]}
                name = file_name("{site_no}/{site_no}_{plot}.tif", key)
                task_folder.write(name, [image])
                facts = {
                    "is_empty": figure["is_empty"],
                    "file_name": name,
                    "n_bytes": len(image),
                }
                yield pa.RecordBatch.from_pylist([key | facts])

    tasks = estimate_task_count(
        figures.sparkSession, figures.count(), _FIGURES_PER_TASK
    )
    dealt = figures.repartition(tasks, "site_no", "plot")
    schema = "site_no string, plot string, is_empty boolean, file_name string, n_bytes bigint"
    return dealt.mapInArrow(paint_partition, schema)


def draw_plots(
    spark: SparkSession,
    statistics_folder: str,
    winter_folder: str,
    output: str,
    season: Season = WINTER,
) -> DataFrame:
    """Draw every statistics plot and winter envelope plot into ``images``, and write and return their ``index``."""
    statistics = _load_statistics(spark, statistics_folder)
    winters = build_winter_figures(
        _build_winter_envelopes(spark, statistics, winter_folder, season), season
    )
    figures = materialize(
        build_statistics_figures(statistics).unionByName(winters), "figures"
    )
    size = {
        "width": F.lit(images.WIDTH),
        "height": F.lit(images.HEIGHT),
        "dpi": F.lit(images.DPI),
    }
    with publishing(spark, output) as version:
        return materialise(
            _render_files(figures, f"{version}/images").withColumns(size),
            f"{version}/index",
        )
