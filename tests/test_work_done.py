"""Tests for the number of shuffles, sorts and scans that jobs perform."""

import re
from collections.abc import Iterator
from functools import partial
from threading import Barrier

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    make_landed_rows,
    iso_date,
    make_response,
    make_response_body,
    collect_sorted_tuples,
    write_table,
)
from tests.test_plan_shapes import get_executed_plan
from thawline.jobs import breakups, fetch, ingest
from thawline.jobs.full_refresh import STAGES, RunContext
from thawline.jobs.plots import prepare_statistics_plots
from thawline.jobs.refresh import refresh_monthly_statistics
from thawline.jobs.statistics import write_statistics
from thawline.jobs.winters import split_winters
from thawline.operators.climatology import LEVELS, compute_current_statistics
from thawline.operators.downloads import deduplicate_records
from thawline.plans.registry import QUERIES
from thawline.settings import Settings
from thawline.sources.event_lists import event_dates
from thawline.sources.responses import explode_response_records
from thawline.sources.service import REQUEST_KEY
from thawline.sources.tables import STANDARD_KINDS, read_table, standard_kinds


@pytest.fixture
def gage(tmp_path) -> str:
    """Write one series with a correction, a duplicate row, an ice reading about a week later, and a null timestamp."""
    entries = [
        ("2020-01-01 00:00", "7"),
        ("2020-01-01 00:00", "10"),
        ("2020-01-01 00:15", "100"),
    ]
    entries += [("2020-01-09 00:15", "Ice"), (None, "1")]
    rows = make_landed_rows(
        ("A", "inst_qw", ts, raw_value) for ts, raw_value in entries
    )
    write_table(tmp_path, "gage_readings", [*rows, rows[1]])
    write_table(tmp_path, "series_kinds", STANDARD_KINDS)
    return str(tmp_path)


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the physical plans of the DataFrames written during a test."""
    plans = []

    def capture_plan(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_executed_plan(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    for method_name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            capture_plan(getattr(DataFrameWriter, method_name)),
        )
    return plans


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"Exchange (?:hash|range)partitioning.*", plan)


def test_plot_statistics_share_shuffle_and_do_not_explode_periods(spark, gage, written):
    elements_df = QUERIES["stats_plot_job"](spark, gage).filter("element = 'Median'")
    assert collect_sorted_tuples(elements_df, "period", "lower") == [
        ("01-01", 55),
        ("01-09", None),
        ("Jan", 55),
    ]
    statistics_plan, plot_plan = (plan for plan in written if "MapInArrow" in plan)
    assert len(find_shuffles(statistics_plan)) == 2 and "Generate" not in plot_plan


def test_plot_files_contain_returned_elements_in_order(spark, gage, tmp_path):
    write_statistics(
        compute_current_statistics(read_table(spark, gage, "gage_readings"), LEVELS),
        f"{gage}/statistics",
    )
    elements_df = prepare_statistics_plots(
        spark, f"{gage}/statistics", f"{gage}/out"
    ).filter("level = 'day_of_year'")
    header, *lines = (
        (tmp_path / "out/v000001/plots/%41/%41_inst_qw.day_of_year.csv")
        .read_text()
        .splitlines()
    )
    rows = collect_sorted_tuples(elements_df, *header.split(","))
    assert lines == [
        ",".join("" if field is None else str(field) for field in row) for row in rows
    ]


def test_initial_load_and_upsert_each_shuffle_observations_once(
    spark, gage, tmp_path, written
):
    records = [
        ("2020-01-01T00:00:00", "10"),
        ("2020-01-01T00:15:00", "2"),
        ("2020-01-01T00:30:00", "3"),
    ]
    write_table(
        tmp_path, "service_responses", [make_response(1, make_response_body(records))]
    )
    merged_rows = collect_sorted_tuples(
        QUERIES["observations_upsert"](spark, gage), "value", "action"
    )
    assert merged_rows == [
        (2, "updated"),
        (3, "inserted"),
        (10, "unchanged"),
        (None, "kept"),
    ]
    assert [len(find_shuffles(plan)) for plan in written if "part#" in plan] == [1, 1]


def test_export_does_not_shuffle_by_timestamp_or_sort_to_find_header(
    spark, gage, written
):
    exported_df = QUERIES["series_csv_export"](spark, gage)
    assert collect_sorted_tuples(exported_df, "raw_value", "gap_minutes") == [
        ("10", None),
        ("100", 15),
        ("Ice", 8 * 1440),
    ]
    assert not any(
        " ts#" in shuffle for plan in written for shuffle in find_shuffles(plan)
    )
    assert "Sort" not in next(
        plan for plan in written if "header_no" in plan or "StartsWith" in plan
    )


def test_winter_files_are_time_ordered_without_sorting_exploded_grid(
    spark, tmp_path, written
):
    series_dir = tmp_path / "series"
    series_dir.mkdir()
    (series_dir / "01_inst_qw.csv").write_text(
        "Date & Time,Discharge (cfs)\n2020-02-01,2\n2019-11-01,1\n"
    )
    split_winters(
        spark,
        str(series_dir),
        str(series_dir),
        standard_kinds(spark),
        str(tmp_path / "out"),
    )
    _, *lines = (
        (tmp_path / "out/v000001/winters/01/01_inst_qw.2019-2020.csv")
        .read_text()
        .splitlines()
    )
    assert (
        lines == sorted(set(lines))
        and len(lines) == 151 * 96 + 1
        and lines[0] == "2019-11-01 00:00:00,1.0"
    )
    (plan,) = (plan for plan in written if plan.count("MapInArrow") == 2)
    assert "Sort" not in plan[plan.rindex("MapInArrow") : plan.index("Generate")]


def test_replay_reads_recording_once_across_request_batches(
    spark, tmp_path, written, monkeypatch
):
    # Synthetic recording in which every request succeeds on the first attempt.
    attempt = (
        "00060",
        "iv",
        iso_date("2020-01-01"),
        iso_date("2020-12-31"),
        1,
        200,
        make_response_body([]),
    )
    write_table(
        tmp_path, "service_attempts", [(str(site), *attempt) for site in range(12)]
    )
    attempts_df = read_table(spark, str(tmp_path), "service_attempts")
    monkeypatch.setattr(fetch, "Pace", partial(fetch.Pace, requests_per_wave=4))
    progress_df = fetch.replay_responses(
        attempts_df.select(*REQUEST_KEY), attempts_df, str(tmp_path)
    )
    assert (
        collect_sorted_tuples(progress_df, "outcome", "n_attempts")
        == [("fetched", 1)] * 12
    )
    assert len(list(tmp_path.glob("service_responses.parquet/*.parquet"))) > 1
    assert sum(bool(re.search("Join.*attempt_no", plan)) for plan in written) == 1


def test_latest_conditions_reuse_deduplication_shuffle_for_weekly_aggregation(
    spark, gage, written
):
    assert collect_sorted_tuples(
        QUERIES["stream_latest_conditions"](spark, gage), "raw_value", "good_value"
    ) == [("Ice", 100)]
    assert written and not any(
        " ts#" in shuffle for plan in written for shuffle in find_shuffles(plan)
    )


@pytest.fixture
def default_open_cost(spark) -> Iterator[str]:
    config_key = "spark.sql.files.openCostInBytes"
    original_value = spark.conf.get(config_key)
    spark.conf.unset(config_key)
    yield config_key
    spark.conf.set(config_key, original_value)


def test_small_event_list_files_are_packed_into_few_partitions(
    spark, tmp_path, default_open_cost, monkeypatch
):
    for site in range(400):
        (tmp_path / f"in/{site}").mkdir(parents=True)
        (tmp_path / f"in/{site}/Event_Dates.txt").write_text("2020-03-01\n")
    (tmp_path / "in/7/7_daily_qw.csv").write_text("time,value\n2020-03-01,5\n")
    partition_counts = []

    def event_dates_spy(lines_df):
        partition_counts.append(lines_df.rdd.getNumPartitions())
        return event_dates(lines_df)

    monkeypatch.setattr(breakups, "event_dates", event_dates_spy)
    windows_df = breakups.extract_events(
        spark, str(tmp_path / "in/7"), str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert collect_sorted_tuples(windows_df, "site_no", "value") == [("7", 5)]
    assert (
        partition_counts == [spark.sparkContext.defaultParallelism]
        and spark.conf.get(default_open_cost, None) is None
    )


def test_observations_are_built_in_one_shuffle(spark, gage, written):
    observations_df = QUERIES["observations_build"](spark, gage)
    assert collect_sorted_tuples(observations_df, "raw_value", "n_versions") == [
        ("10", 2),
        ("100", 1),
        ("Ice", 1),
    ]
    assert sum(len(find_shuffles(plan)) for plan in written) == 1


def test_deduplicated_records_of_same_month_share_partition(
    spark, gage, tmp_path, as_if_huge
):
    days = [f"2020-01-{day:02d}T00:00:00" for day in range(1, 21)]
    downloads = [
        make_response(number, make_response_body([(day, str(number)) for day in days]))
        for number in (2, 1)
    ]
    write_table(tmp_path, "service_responses", downloads)
    deduplicated_df = deduplicate_records(
        explode_response_records(ingest.read_parsed_responses(spark, gage))
    )
    rows = collect_sorted_tuples(
        deduplicated_df.selectExpr("value", "spark_partition_id()")
    )
    assert rows == [(2, rows[0][1])] * 20


def test_downsampling_does_not_shuffle_by_timestamp(spark, gage):
    points_df = QUERIES["plot_downsample"](spark, gage)
    assert not any(
        " ts#" in shuffle for shuffle in find_shuffles(get_executed_plan(points_df))
    )
    assert collect_sorted_tuples(points_df, "bucket", "value") == [(0, 10), (499, 100)]


def test_series_quality_does_not_shuffle_by_timestamp(spark, gage):
    quality_df = QUERIES["series_quality"](spark, gage)
    assert not any(
        " ts#" in shuffle for shuffle in find_shuffles(get_executed_plan(quality_df))
    )
    assert collect_sorted_tuples(
        quality_df, "n_records", "n_ice", "sampling_interval_minutes"
    ) == [(3, 1, 15)]


def test_monthly_statistics_use_one_shuffle(spark, gage):
    statistics_df = QUERIES["climatology_year_month"](spark, gage)
    assert len(find_shuffles(get_executed_plan(statistics_df))) == 1
    assert collect_sorted_tuples(statistics_df, "year_month", "n_values", "median") == [
        ("2020-01", 2, 55)
    ]


def test_day_of_year_statistics_use_one_shuffle_and_skip_day_counts_for_sparse_series(
    spark, gage, written
):
    statistics_df = QUERIES["climatology_day_of_year"](spark, gage)
    assert len(find_shuffles(get_executed_plan(statistics_df))) == 1
    assert not any("period_no" in plan and "FileScan" in plan for plan in written)
    assert collect_sorted_tuples(
        statistics_df, "day_of_year", "n_values", "median"
    ) == [("01-01", 2, 55), ("01-09", 0, None)]


def test_monthly_refresh_does_not_shuffle_by_timestamp(spark, gage, written):
    raw_df = read_table(spark, gage, "gage_readings")
    initial_df = raw_df.filter("reading_id = 1")
    incremental_df = raw_df.filter("reading_id > 1")
    refresh_monthly_statistics(initial_df, initial_df, f"{gage}/out")
    assert collect_sorted_tuples(
        refresh_monthly_statistics(raw_df, incremental_df, f"{gage}/out"),
        "median",
        "refreshed",
    ) == [(55, True)]
    assert not any(
        " ts#" in shuffle for plan in written for shuffle in find_shuffles(plan)
    )


def test_full_refresh_stage_writes_outputs_concurrently(
    spark, gage, tmp_path, monkeypatch
):
    write_table(
        tmp_path,
        "service_responses",
        [make_response(1, make_response_body([("2020-01-01T00:00:00", "3")]))],
    )
    barrier = Barrier(2, timeout=30)
    for name in ("write_metadata", "write_summaries"):
        monkeypatch.setattr(ingest, name, lambda *_: barrier.wait())
    STAGES["ingest"](RunContext(spark, gage, f"{gage}/out", Settings()), f"{gage}/out")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{gage}/out/readings"), "value"
    ) == [(3,)]


def test_defect_counts_shuffle_rows_once_and_totals_once(spark, gage):
    counts_df = QUERIES["reading_defect_counts"](spark, gage)
    assert len(find_shuffles(get_executed_plan(counts_df))) == 2
    assert collect_sorted_tuples(counts_df) == [
        ("A", "inst_qw", 6, 1, 1, 1, 1, 0, 2, 0, 3)
    ]
