"""Tests that each query with a SQL specification returns the same rows as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    at,
    connect_duckdb,
    diff_tables,
    make_landed_rows,
    collect_sorted_tuples,
    write_table,
)
from thawline.plans.registry import QUERIES
from thawline.plans.specifications import load_specifications
from thawline.sources.tables import SCHEMAS, STANDARD_KINDS

SQL = load_specifications()
WITHOUT_EXCEPTIONS = [
    "plot_image_rendering",
    "breakup_analogs",
    "breakup_shape_clusters",
]
SIZE_SENSITIVE_QUERIES = [
    "catalog_range_extract",
    "climatology_month_of_year",
    "series_quality",
    "series_csv_export",
    "winter_completeness",
    "winter_envelope_departures",
    "breakup_peaks",
]


@pytest.fixture(scope="module")
def empty_network(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(folder, name, STANDARD_KINDS if name == "series_kinds" else [])
    return str(folder)


def compare(spark, name: str, data_dir: str) -> tuple[str, bool]:
    """Return the diff between a query's output and its SQL specification, and whether the SQL returned any rows."""
    expected = connect_duckdb(data_dir).sql(SQL[name]).to_arrow_table()
    return (
        diff_tables(QUERIES[name](spark, data_dir).toArrow(), expected),
        len(expected) > 0,
    )


@pytest.fixture(scope="class")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since each is too small to use all cores."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                compare, spark, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


class TestAgainstSql:
    @pytest.mark.parametrize("name", SQL)
    @pytest.mark.parametrize(
        "data", ["awkward_network", "small_network", "empty_network"]
    )
    def test_query_matches_sql_specification(self, comparisons, name, data):
        assert comparisons[name, data].result() == ("", data != "empty_network")


@pytest.mark.parametrize("name", SIZE_SENSITIVE_QUERIES)
def test_large_input_code_paths_match_sql_specification(
    spark, awkward_network, as_if_huge, name
):
    assert compare(spark, name, awkward_network) == ("", True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty_network, name):
    assert QUERIES[name](spark, empty_network).collect() == []


@pytest.mark.parametrize("name", [*WITHOUT_EXCEPTIONS, "flow_regime_changes"])
def test_numeric_overflow_at_one_gage_does_not_fail_other_gages(spark, tmp_path, name):
    flows = {
        "junk": ["1e-5", "-1e308", "-1e308"],
        "one": ["1", "2", "3"],
        "other": ["4", "2", "3"],
    }
    timestamps = [at("2019-11-01 12:00") + timedelta(days=day) for day in range(210)]
    entries = [
        (site, "daily_qw", *entry)
        for site, raw_values in flows.items()
        for entry in zip(timestamps, raw_values * 70)
    ]
    write_table(tmp_path, "gage_readings", make_landed_rows(entries))
    write_table(tmp_path, "breakup_lines", [(site, 1, "2020-03-01") for site in flows])
    sites = set(collect_sorted_tuples(QUERIES[name](spark, str(tmp_path)), "site_no"))
    assert {("one",), ("other",)} <= sites and (
        ("junk",) in sites or name not in WITHOUT_EXCEPTIONS
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"**{name}**" not in query_docs] == []


def test_every_sql_specification_has_a_registered_query():
    assert SQL.keys() <= QUERIES.keys()
