"""Plot layouts: one row per figure, with coordinates normalized to the unit square and ready to render.

A figure has ``n_slots`` evenly spaced positions on its x axis. Each entry in ``points`` holds the y values
(``heights``) of the plotted statistics at one ``slot``. Each entry in ``layers`` holds the indices into ``heights`` of
a plot element's lower and upper bounds.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.functions.calendars import season_start_date, season_end_date, month_name
from thawline.functions.nested import evaluate_once
from thawline.functions.numbers import is_finite, integer_divide
from thawline.operators.climatology import DAY_OF_YEAR, STATISTICS
from thawline.operators.plot_data import BANDS, LINES, PLOT_LEVELS
from thawline.operators.readings import filter_series_types
from thawline.series import DAILY_QW, DISCHARGE_TYPES, SERIES_KEY
from thawline.settings import WINTER, Season

_ENVELOPE = {"P5-P95": ("p5", "p95"), "Mean": ("mean", "mean")}
# Winter plots share a y axis from 10 to 100,000 cubic feet per second, extended only if a gage's values fall outside.
_WINTER_DECADES = (1.0, 5.0)
_LEAP_YEAR = 2000
_FIGURE_COLUMNS = [
    "site_no",
    "plot",
    "is_empty",
    "title",
    "y_label",
    "n_slots",
    "x_ticks",
    "y_ticks",
    "layers",
    "points",
]


def _collect_points(slot: Column, stat_names: Sequence[str]) -> Column:
    """Collect a figure's points into an array with one entry per period (at most 366)."""
    return F.collect_list(
        F.struct(slot.alias("slot"), F.array(*stat_names).alias("heights"))
    ).alias("points")


def _build_layers(
    elements: Mapping[str, tuple[str, str]], stat_names: Sequence[str]
) -> Column:
    layers = [
        F.struct(
            F.lit(name), F.lit(stat_names.index(lower)), F.lit(stat_names.index(upper))
        )
        for name, (lower, upper) in elements.items()
    ]
    return F.array(*layers).cast("array<struct<element:string,lower:int,upper:int>>")


def _tick(position: Column, label: Column) -> Column:
    return F.struct(position.alias("at"), label.alias("label"))


def _month_ticks(start: Column, end: Column, by_day: Column) -> Column:
    """Return a tick for each month start between two dates, on a daily axis if ``by_day`` and a monthly one if not."""

    def build_tick(day: Column) -> Column:
        slot = F.when(by_day, F.datediff(day, start)).otherwise(F.month(day) - 1)
        return _tick(
            slot / F.greatest(F.col("n_slots") - 1, F.lit(1)),
            F.substring(month_name(F.month(day)), 1, 3),
        )

    return F.transform(
        F.filter(F.sequence(start, end), lambda day: F.dayofmonth(day) == 1), build_tick
    )


def _map_heights(func: Callable[[Column], Column]) -> Column:
    return F.transform(
        "points",
        lambda point: point.withField("heights", F.transform(point["heights"], func)),
    )


def _scale_to_axis(
    figures: DataFrame, min_range: tuple[float | None, float | None] = (None, None)
) -> DataFrame:
    """Normalize heights to a y axis with round tick values. Set ``is_empty`` on figures with no plottable values."""
    is_log = F.col("is_log")
    step = F.col("step")
    low = F.col("low")
    high = F.col("high")
    axis_points = _map_heights(
        lambda value: F.when(~is_finite(value), None)
        .when(is_log, F.log10(value))
        .otherwise(value)
    )
    heights = F.flatten("points.heights")
    min_height = F.array_min(heights)
    max_height = F.array_max(heights)
    transformed = figures.withColumn("points", evaluate_once(axis_points)).withColumn(
        "is_empty", min_height.isNull()
    )

    raw_step = F.greatest(max_height / 8 - min_height / 8, F.lit(1.0))
    magnitude = F.pow(10, F.floor(F.log10(raw_step)))
    rounded_step = F.coalesce(
        *(
            F.when(raw_step <= factor * magnitude, factor * magnitude)
            for factor in (1, 2, 5)
        ),
        10 * magnitude,
    )
    min_tick = F.zeroifnull(
        F.least(F.floor(min_height / step), F.lit(min_range[0]))
    ).cast("bigint")
    max_tick = F.greatest(
        F.ceil(max_height / step), F.lit(min_range[1]), min_tick + 1
    ).cast("bigint")
    with_axis = transformed.withColumn(
        "step", evaluate_once(F.when(is_log, 1.0).otherwise(rounded_step))
    )
    with_axis = with_axis.withColumn("low", evaluate_once(min_tick)).withColumn(
        "high", evaluate_once(max_tick)
    )

    def build_tick(tick_index: Column) -> Column:
        value = F.when(is_log, F.pow(10, tick_index)).otherwise(tick_index * step)
        return _tick(
            (tick_index - low) / (high - low),
            F.regexp_replace(value.cast("string"), r"\.0\z", ""),
        )

    return with_axis.withColumns(
        {
            "y_ticks": F.transform(F.sequence(low, high), build_tick),
            "points": _map_heights(lambda height: (height / step - low) / (high - low)),
        }
    ).select(*_FIGURE_COLUMNS)


def build_statistics_figures(statistics: DataFrame) -> DataFrame:
    """Build linear and log-scale figures of each discharge series' day-of-year and monthly statistics."""
    period = F.col("period_no")
    by_day = F.col("level") == DAY_OF_YEAR
    is_log = F.col("is_log")
    day = F.make_date(
        F.lit(_LEAP_YEAR), integer_divide(period, 100).cast("int"), period % 100
    )
    slot = F.when(by_day, F.dayofyear(day)).otherwise(period) - 1
    plot_stats = filter_series_types(statistics, *DISCHARGE_TYPES).filter(
        F.col("level").isin(*PLOT_LEVELS)
    )
    figures = plot_stats.groupBy(*SERIES_KEY, "level").agg(
        _collect_points(slot, STATISTICS)
    )

    plot_name = F.concat_ws(
        "_", "series_type", "level", F.when(is_log, "log").otherwise("linear")
    )
    series_label = F.when(
        F.col("series_type") == DAILY_QW, "Daily discharge"
    ).otherwise("Instantaneous discharge")
    period_label = F.when(by_day, "by day of the year").otherwise("by month")
    year_bounds = [
        F.lit(f"{_LEAP_YEAR}-{day}").cast("date") for day in ("01-01", "12-31")
    ]
    with_metadata = figures.withColumn(
        "is_log", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            "plot": plot_name,
            "title": F.concat_ws(
                " ",
                "site_no",
                F.lit("-"),
                series_label,
                period_label,
                F.when(is_log, "(log scale)"),
            ),
            "y_label": F.concat(series_label, F.lit(" (cfs)")),
            "n_slots": F.when(by_day, 366).otherwise(12),
            "layers": _build_layers(BANDS | LINES, STATISTICS),
        }
    )
    return _scale_to_axis(
        with_metadata.withColumn("x_ticks", _month_ticks(*year_bounds, by_day))
    )


def build_winter_figures(envelopes: DataFrame, season: Season = WINTER) -> DataFrame:
    """Build a log-scale figure of each winter's P5-P95 envelope and mean."""
    stat_names = ["p5", "mean", "p95"]
    start = season_start_date(F.col("winter_year"), season)
    end = season_end_date(F.col("winter_year"), season)
    slot = F.datediff(F.col("ts").cast("date"), start)
    figures = envelopes.groupBy("site_no", "winter_year", "winter").agg(
        _collect_points(slot, stat_names)
    )
    with_metadata = figures.withColumns(
        {
            "plot": F.format_string("winter_%s_log", "winter"),
            "title": F.format_string("%s - Winter %s (log scale)", "site_no", "winter"),
            "y_label": F.lit("Discharge (cfs)"),
            "n_slots": F.datediff(end, start) + 1,
            "layers": _build_layers(_ENVELOPE, stat_names),
            "is_log": F.lit(True),
        }
    )
    return _scale_to_axis(
        with_metadata.withColumn("x_ticks", _month_ticks(start, end, F.lit(True))),
        _WINTER_DECADES,
    )
