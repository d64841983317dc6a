"""Tests that live tables reach the same state regardless of batching, arrival order and restarts."""

import random
import shutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    at,
    connect_duckdb,
    diff_tables,
    make_landed_rows,
    make_response,
    make_response_body,
    collect_sorted_tuples,
    write_table,
)
from thawline.jobs.live import VIEWS, follow_readings, follow_responses
from thawline.plans.specifications import load_specifications
from thawline.sinks.upsert import UpsertTable
from thawline.sources.tables import STANDARD_KINDS, standard_kinds
from thawline.streaming.responses import LiveObservations

STREAMS = [*VIEWS, "response-ingest"]


def stream_in_pieces(spark, folder: Path, stream: str) -> str:
    """Write shuffled source rows as three files, restart the stream for each, and diff the result against the SQL."""
    tables = generate_edge_case_tables(seed=2)
    data_dir = folder / "data"
    source = "gage_readings" if stream in VIEWS else "service_responses"
    run_stream = (
        partial(follow_readings, view=stream) if stream in VIEWS else follow_responses
    )
    for name in ("series_kinds", "series_sidecars"):
        write_table(data_dir, name, tables[name])
    rows = random.Random(3).sample(tables[source], len(tables[source]))
    if stream == "high-flow-alerts":
        rows.sort(key=lambda row: row[2] != "daily_qw")
    midpoint = len(rows) // 2
    for index, batch in enumerate([rows[:midpoint], rows[midpoint:-25], rows[-25:]]):
        write_table(data_dir, source, batch, f"part-{index}")
        result_df = run_stream(spark, str(data_dir), str(folder / "live"))
    sql = load_specifications()[f"stream_{stream.replace('-', '_')}"]
    return diff_tables(
        result_df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )


@pytest.fixture(scope="class")
def streamed(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected streams concurrently."""
    streams = [
        item.callspec.params["stream"]
        for item in request.session.items
        if "streamed" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            stream: pool.submit(
                stream_in_pieces, spark, tmp_path_factory.mktemp(stream), stream
            )
            for stream in streams
        }
        pool.shutdown(cancel_futures=True)


class TestInPieces:
    @pytest.mark.parametrize("stream", STREAMS)
    def test_restarted_stream_matches_batch_result(self, streamed, stream):
        assert streamed[stream].result() == ""


def test_correction_in_previous_week_retracts_alert(spark, tmp_path):
    # Weeks start on Thursday, so 2 January 2020 is a week boundary.
    before_ts = "2020-01-01 22:00"
    after_ts = "2020-01-02 01:00"
    run_stream = partial(
        follow_readings,
        spark,
        str(tmp_path),
        str(tmp_path / "live"),
        "rapid-rise-alerts",
    )
    write_table(
        tmp_path,
        "gage_readings",
        make_landed_rows(
            [("A", "inst_hw", before_ts, "1.1"), ("A", "inst_hw", after_ts, "3.1")]
        ),
    )
    assert collect_sorted_tuples(run_stream(), "ts", "rise") == [(at(after_ts), 2)]
    write_table(
        tmp_path,
        "gage_readings",
        make_landed_rows([("A", "inst_hw", before_ts, "3")], first_id=9),
        "part-1",
    )
    assert run_stream().isEmpty()


def test_batch_of_unrelated_series_leaves_view_unchanged(spark, tmp_path):
    for part, series_type in enumerate(["inst_hw", "daily_qw"]):
        write_table(
            tmp_path,
            "gage_readings",
            make_landed_rows([("A", series_type, "2020-01-01", "1")], part),
            str(part),
        )
        result_df = follow_readings(
            spark, str(tmp_path), str(tmp_path / "live"), "daily-rollup"
        )
        assert collect_sorted_tuples(result_df, "series_type", "n_readings") == [
            ("inst_hw", 1)
        ]


def test_failed_batch_is_replayed_after_processed_files_are_deleted(
    spark, tmp_path, monkeypatch
):
    run_stream = partial(
        follow_readings,
        spark,
        str(tmp_path),
        str(tmp_path / "live"),
        "latest-conditions",
    )
    write_table(
        tmp_path,
        "gage_readings",
        make_landed_rows(
            [("A", "inst_qw", "2001-01-01", "5"), ("A", "inst_qw", "2020-01-01", "6")]
        ),
    )
    assert collect_sorted_tuples(run_stream(), "raw_value", "good_value") == [("6", 6)]

    shutil.rmtree(tmp_path / "gage_readings.parquet")
    write_table(
        tmp_path,
        "gage_readings",
        make_landed_rows([("A", "inst_qw", "2020-01-01", "Ice")], first_id=9),
        "part-1",
    )
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        run_stream()
    assert collect_sorted_tuples(run_stream(), "raw_value", "good_value") == [
        ("Ice", 5)
    ]


def test_ignores_stale_response_and_quarantines_malformed_response_once(
    spark, tmp_path
):
    def make_body(value):
        return make_response_body([("2020-01-01T00:00:00", value)])

    write_table(tmp_path, "series_kinds", STANDARD_KINDS)
    newer = make_response(1, make_body("2"), fetched_at=at("2024-02-01"))
    older = make_response(2, make_body("1"), fetched_at=at("2024-01-01"))
    for part, response in enumerate([newer, older]):
        write_table(
            tmp_path,
            "service_responses",
            [response, make_response(3, "<html>")],
            f"part-{part}",
        )
        result_df = follow_responses(spark, str(tmp_path), str(tmp_path / "live"))
        assert collect_sorted_tuples(result_df, "response_id", "value") == [(1, 2)]
    quarantine_df = LiveObservations(
        spark, str(tmp_path / "live"), standard_kinds(spark)
    ).read_quarantine()
    assert collect_sorted_tuples(quarantine_df, "response_id", "status", "body") == [
        (3, "malformed", "<html>")
    ]
