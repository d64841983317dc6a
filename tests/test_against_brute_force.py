"""Test operators that cannot be expressed in SQL against brute-force implementations on synthetic data."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import (
    at,
    make_df,
    query_duckdb,
    make_landed_rows,
    iso_date,
    collect_dicts,
    collect_sorted_tuples,
)
from thawline.models.shapes import MAX_PROBED_CELLS, find_similar_events, cluster_shapes
from thawline.operators import rivers, sketches
from thawline.operators.baseflow import separate_baseflow
from thawline.operators.clipping import compute_clipped_ranges
from thawline.operators.nearest import find_nearest_neighbours
from thawline.operators.percentiles import QUANTILES, compute_percentiles
from thawline.operators.readings import get_current_readings
from thawline.operators.trends import breakup_date_trends, detect_flow_regimes
from thawline.plans import breakups

EVENTS_SCHEMA = "site_no string, event_date date"
FLOWS_SCHEMA = "site_no string, flow_date date, flow double"
SHAPES_SCHEMA = "site_no string, event_date date, shape array<double>"


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(params=["ordinary", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sorted(expected)):
        assert actual_row == tuple(
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected_row
        )


def test_percentiles_match_numpy(spark, rng, either_size):
    groups = {
        "distinct": [rng.gauss(0, 1) for _ in range(1001)],
        "tied": [float(rng.randrange(4)) for _ in range(500)] + [None],
        "constant": [0.1] * 300,
        "nearly empty": [None] * 200 + [-1.0],
        "empty": [None] * 200,
        "small": [1.0, 2.0],
    }
    rows = [(site, value) for site, values in groups.items() for value in values]
    quantiles = {"least": 0.0, **QUANTILES, "odd": 0.33333, "greatest": 1.0}
    expected = []
    for site, values in groups.items():
        non_null = [value for value in values if value is not None]
        expected.append(
            (
                site,
                *(
                    np.quantile(non_null, q) if non_null else None
                    for q in quantiles.values()
                ),
            )
        )
    assert_rows_equal(
        collect_sorted_tuples(
            compute_percentiles(
                make_df(spark, rows, "site_no string, value double"),
                ["site_no"],
                quantiles,
            )
        ),
        expected,
    )


def test_sigma_clipping_iterates_until_convergence(spark, rng, either_size):
    groups = {
        "cascade": [rng.gauss(10, 1) for _ in range(200)] + [-999999.0, 3e3, 40.0],
        "constant": [0.1] * 50,
        "single": [3.0],
        "too few to lose any": [0.0] * 16 + [1e6],
        "just enough": [0.0] * 17 + [1e6],
    }
    entries = [
        (site, "inst_hw", at("2020-01-01") + timedelta(minutes=step), text)
        for site, values in groups.items()
        for step, text in enumerate([*map(repr, values), "Ice", None])
    ]
    expected = []
    for site, values in groups.items():
        inliers = values
        for iterations in itertools.count():
            mean, max_deviation = (
                statistics.fmean(inliers),
                4 * statistics.pstdev(inliers) + 1e-6,
            )
            if all(abs(value - mean) <= max_deviation for value in inliers):
                expected.append(
                    (
                        site,
                        "inst_hw",
                        1,
                        len(values),
                        len(inliers),
                        iterations,
                        min(inliers),
                        mean,
                        max(inliers),
                    )
                )
                break
            inliers = [value for value in inliers if abs(value - mean) <= max_deviation]
    assert max(row[5] for row in expected) >= 3
    assert_rows_equal(
        collect_sorted_tuples(
            compute_clipped_ranges(
                get_current_readings(
                    make_df(spark, make_landed_rows(entries), "gage_readings")
                )
            )
        ),
        expected,
    )


def test_baseflow_matches_three_pass_recursive_filter(spark, rng, either_size):
    def apply_filter(flows):
        baseflows = flows[:1]
        for prev_flow, flow in itertools.pairwise(flows):
            baseflows.append(
                min(flow, 0.925 * baseflows[-1] + 0.0375 * (flow + prev_flow))
            )
        return baseflows

    rows, expected, run_start = [], [], iso_date("1965-01-01")
    for length in [1, 2, 3, 1, 12_000, *range(1, 40)]:
        flows = [
            rng.choice([0.0] + [rng.lognormvariate(3, 1)] * 200) for _ in range(length)
        ]
        dates = [run_start + timedelta(days=offset) for offset in range(length)]
        baseflows = apply_filter(apply_filter(apply_filter(flows)[::-1])[::-1])
        rows += [("A", *pair) for pair in zip(dates, flows)]
        rows += [("A", dates[-1] + timedelta(days=1), -1.0)] * (length % 2)
        expected += [
            ("A", day, run_start, flow, baseflow)
            for day, flow, baseflow in zip(dates, flows, baseflows)
        ]
        run_start = dates[-1] + timedelta(days=2)
    actual = collect_sorted_tuples(
        separate_baseflow(make_df(spark, rows, FLOWS_SCHEMA))
    )
    assert_rows_equal(actual, expected)
    assert all(0 <= baseflow <= flow for *_, flow, baseflow in actual)


def test_regimes_match_recursive_binary_segmentation(spark, rng):
    def cost(segment):
        return statistics.pvariance([mean for _, mean in segment]) * len(segment)

    def split(segment):
        candidates = [
            (cost(segment[:i]) + cost(segment[i:]), i)
            for i in range(3, len(segment) - 2)
        ]
        if not candidates or min(candidates)[0] >= cost(segment) / 2:
            return [segment]
        return split(segment[: min(candidates)[1]]) + split(
            segment[min(candidates)[1] :]
        )

    levels = {
        "steps": [level + rng.random() for level in [10] * 4 + [30] * 5 + [200] * 3],
        "flat": [0.1] * 8,
        "short": [1.0, 1.0, 50.0, 50.0, 50.0],
        "tie": [0.0] * 3 + [5.0] + [10.0] * 3,
    }
    yearly_means = {
        site: list(zip(range(1990, 2030, 2), means)) for site, means in levels.items()
    }
    rows = [
        ("thin", iso_date("1990-11-01") + timedelta(days=day), 1.0)
        for day in range(199)
    ]
    for site, means in yearly_means.items():
        rows += [
            (site, date(year, 11, 1) + timedelta(days=day), mean)
            for year, mean in means
            for day in range(year - 1790)
        ]
    expected = [
        (
            site,
            segment[0][0],
            segment[-1][0],
            len(segment),
            statistics.fmean(mean for _, mean in segment),
        )
        for site, means in yearly_means.items()
        for segment in split(means)
    ]
    assert_rows_equal(
        collect_sorted_tuples(detect_flow_regimes(make_df(spark, rows, FLOWS_SCHEMA))),
        expected,
    )


def test_trends_match_brute_force_pairwise_slopes(spark, rng):
    rows = [
        ("two years", iso_date("2001-03-01")),
        ("two years", iso_date("2002-03-01")),
    ]
    expected = []
    for site in map(str, range(40)):
        years = sorted(rng.sample(range(1850, 2024), rng.choice([3, 4, 5, 30, 90])))
        days = {year: rng.randrange(10, rng.choice([11, 14, 365])) for year in years}
        rows += [
            (site, date(year, 11, 1) + timedelta(days=day - offset))
            for year, day in days.items()
            for offset in (0, 9)
        ]
        slopes = [
            (days[end] - days[start]) / (end - start)
            for start, end in itertools.combinations(years, 2)
        ]
        expected.append(
            (
                site,
                len(years),
                statistics.median(days.values()),
                statistics.median(slopes),
                np.sign(slopes).sum(),
            )
        )
    assert_rows_equal(
        collect_sorted_tuples(breakup_date_trends(make_df(spark, rows, EVENTS_SCHEMA))),
        expected,
    )


def generate_river_network(rng) -> dict[str, str | None]:
    """Return a mapping from each site to its downstream site.

    The graph includes a long chain, a hub, cycles with and without tributaries, dangling links and a self-loop.
    """
    downstream = {f"r{i:02d}": f"r{i - 1:02d}" for i in range(40)}
    downstream |= {f"h{i}": "r20" for i in range(30)} | {
        "self": "self",
        "last": None,
        "é": "self",
    }
    downstream |= {f"l{i}": f"l{(i + 4) % 11}" for i in range(11)} | {
        "x": "y",
        "y": "x",
    }
    for i in range(40):
        downstream[f"a{i}"] = rng.choice(list(downstream)[-25:])
    return downstream


def make_site_rows(downstream) -> list[tuple]:
    return [
        (site, None, None, None, next_site) for site, next_site in downstream.items()
    ]


def test_outlets_match_downstream_traversal(spark, rng, either_size):
    downstream = generate_river_network(rng)
    paths = {}
    for site in downstream:
        path = paths[site] = [site]
        while downstream[path[-1]] in downstream and downstream[path[-1]] not in path:
            path.append(downstream[path[-1]])
    upstream_counts = Counter(
        visited_site for path in paths.values() for visited_site in path[1:]
    )
    expected = []
    for site, path in paths.items():
        has_cycle = downstream[path[-1]] in path[:-1]
        expected.append(
            (
                site,
                *((None, None) if has_cycle else (path[-1], len(path) - 1)),
                has_cycle,
                upstream_counts[site],
            )
        )
    assert collect_sorted_tuples(
        rivers.find_outlets(make_df(spark, make_site_rows(downstream), "gage_sites"))
    ) == sorted(expected)


def test_fronts_match_breadth_first_search(spark, rng, either_size):
    downstream = generate_river_network(rng)
    events = {
        (iso_date("2020-03-01") + timedelta(days=rng.randrange(12)), site)
        for site in [*downstream, "unlisted"] * 2
    }
    events |= {
        (iso_date("2019-03-01") + timedelta(days=2 * abs(i - 13)), f"r{i:02d}")
        for i in range(40)
    }
    expected, unvisited = [], set(events)
    while unvisited:
        front = [unvisited.pop()]
        for day, site in front:
            candidates = {
                other for other in unvisited if abs((other[0] - day).days) <= 2
            }
            neighbours = {
                other
                for other in candidates
                if other[1] in (site, downstream.get(site))
                or downstream.get(other[1]) == site
            }
            unvisited -= neighbours
            front.extend(neighbours)
        summary = (
            *min(front)[::-1],
            len(front),
            len({site for _, site in front}),
            (max(front)[0] - min(front)[0]).days,
        )
        expected += [(site, day, *summary) for day, site in front]
    events_df = make_df(spark, [event[::-1] for event in events], EVENTS_SCHEMA)
    assert collect_sorted_tuples(
        rivers.assign_fronts(
            events_df, make_df(spark, make_site_rows(downstream), "gage_sites")
        )
    ) == sorted(expected)


@pytest.mark.parametrize("count", [1, 4, 400])
def test_nearest_neighbours_are_exact(spark, rng, count):
    vectors = [[rng.gauss(0, scale) for scale in (3, 1, 0.1)] for _ in range(count)]
    vectors[: count // 3] = [[0.0, 0.0, 0.0]] * (count // 3)
    vectors[-1] = [-1e6, 0.0, 1.0]
    neighbour_distances = defaultdict(dict)
    points_df = make_df(spark, enumerate(vectors), "id bigint, vector array<double>")
    for point_id, neighbour_id, distance in collect_sorted_tuples(
        find_nearest_neighbours(points_df, 5, cell_points=8),
        "id",
        "neighbour",
        "distance",
    ):
        assert point_id != neighbour_id and distance == pytest.approx(
            math.dist(vectors[point_id], vectors[neighbour_id])
        )
        neighbour_distances[point_id][neighbour_id] = distance
    for point_id, vector in enumerate(vectors):
        assert sorted(neighbour_distances[point_id].values()) == pytest.approx(
            sorted(math.dist(vector, other) for other in vectors)[1:6]
        )


@pytest.fixture(scope="module")
def shapes(network) -> dict[tuple, np.ndarray]:
    flows = query_duckdb(
        network,
        """WITH $readings, $events, $peaks
        SELECT site_no, event_date, list(value ORDER BY ts) FROM peak_windows
        WHERE series_type = 'daily_qw' AND peak_value > 0 AND ts::TIME = peak_ts::TIME
        GROUP BY ALL HAVING count(value) = 11""",
    )
    return {(site, day): np.array(values) / max(values) for site, day, values in flows}


def test_analogs_are_the_five_nearest_shapes(spark, network, shapes):
    analog_distances = defaultdict(list)
    for site, day, *analog, distance in collect_sorted_tuples(
        breakups.breakup_analogs(spark, network)
    ):
        assert distance == pytest.approx(
            math.dist(shapes[site, day], shapes[tuple(analog)])
        )
        analog_distances[site, day].append(distance)
    for event, shape in shapes.items():
        assert sorted(analog_distances[event]) == pytest.approx(
            sorted(math.dist(shape, other) for other in shapes.values())[1:6]
        )


def test_extreme_shapes_get_five_analogs_with_exact_distances(spark):
    levels = [-1e110, -1e200, *(i / 10 for i in range(6))]
    rows = [
        (str(i), iso_date("2020-03-01"), [level] + [1.0] * 10)
        for i, level in enumerate(levels)
    ]
    actual = collect_sorted_tuples(
        find_similar_events(make_df(spark, rows, SHAPES_SCHEMA)), "site_no", "distance"
    )
    assert actual[:10] == [("0", 1e110)] * 5 + [("1", 1e200)] * 5 and len(actual) == 40


def test_approximate_search_reaches_90_percent_recall(spark, shapes):
    np_rng = np.random.default_rng(0)
    vectors = np_rng.choice(list(shapes.values()), 4000) + np_rng.normal(
        0, 0.02, (4000, 11)
    )
    points_df = make_df(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    actual = collect_sorted_tuples(
        find_nearest_neighbours(
            points_df, 5, cell_points=32, most_visits=MAX_PROBED_CELLS
        ),
        "id",
        "distance",
    )
    kth_distances = [
        np.partition(np.linalg.norm(vectors - vector, axis=1), 5)[5]
        for vector in vectors
    ]
    assert (
        len(actual) == 5 * 4000
        and np.mean(
            [
                distance <= kth_distances[point_id] + 1e-12
                for point_id, distance in actual
            ]
        )
        >= 0.9
    )


def test_shape_clusters_converge_and_explain_variance(spark, network, shapes):
    rows = collect_sorted_tuples(breakups.breakup_shape_clusters(spark, network))
    assert [row[:2] for row in rows] == sorted(shapes)
    points = np.array([shapes[row[:2]] for row in rows])
    labels = np.array([row[2] for row in rows])
    distances = np.linalg.norm(
        points[:, None] - [points[labels == label].mean(axis=0) for label in range(3)],
        axis=2,
    )
    assert [row[3] for row in rows] == pytest.approx(
        distances[np.arange(len(rows)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        sum(row[3] ** 2 for row in rows)
        <= 0.85 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "levels", [[0.5], [0.5] * 9 + [0.2], [0.5] * 90 + [0.2, 0.2001]]
)
def test_clustering_handles_few_distinct_shapes(spark, levels):
    rows = [
        (str(i), iso_date("2020-03-01"), [level] * 10 + [1.0])
        for i, level in enumerate(levels)
    ]
    actual = collect_sorted_tuples(
        cluster_shapes(make_df(spark, rows, SHAPES_SCHEMA)), "cluster", "distance"
    )
    assert len({cluster for cluster, _ in actual}) == len(set(levels))
    assert [distance for _, distance in actual] == pytest.approx(
        [0] * len(levels), abs=1e-9
    )


def is_within_rank_error(
    estimate: float, values: list[float], quantile: float, error: float
) -> bool:
    ordered = sorted(values)
    max_rank = len(values) - 1
    return (
        ordered[math.floor((quantile - error) * max_rank)]
        <= estimate
        <= ordered[math.ceil((quantile + error) * max_rank)]
    )


def test_sketches_stay_within_rank_error_bounds(spark, rng):
    sizes_by_site = {
        "one": [1],
        "few": [2, 1, 3],
        "uneven": [9000, 5, 150],
        "even": [99, 100, 101],
    }
    values_by_site = defaultdict(list)
    entries = [("iced", "inst_qw", "2011-01-05", "Ice")]
    for site, winter_sizes in sizes_by_site.items():
        for year, size in enumerate(winter_sizes, 2011):
            values = [
                rng.choice([-999999.0] + [rng.gauss(year, 1)] * 30) for _ in range(size)
            ]
            values_by_site[site] += values
            start = at(f"{year}-01-05")
            entries += [
                (site, "inst_qw", start + timedelta(seconds=step), repr(value))
                for step, value in enumerate(values)
            ]
    readings_df = get_current_readings(
        make_df(spark, make_landed_rows(entries), "gage_readings")
    )
    quantiles = {"p5": 0.05, "p25": 0.25, "median": 0.5, "p75": 0.75, "p95": 0.95}
    day_rows = collect_dicts(sketches.estimate_day_of_year_percentiles(readings_df))
    decade_rows = collect_dicts(
        sketches.estimate_decade_percentiles(
            sketches.build_winter_sketches(readings_df)
        )
    )

    assert {row["site_no"]: (row["min"], row["max"]) for row in day_rows} == {
        site: (min(v), max(v)) for site, v in values_by_site.items()
    }
    assert {
        row["site_no"]: (row["decade"], row["n_winters"]) for row in decade_rows
    } == {site: (2010, len(v)) for site, v in sizes_by_site.items()}
    for rows, error in ((day_rows, 0.01), (decade_rows, 0.02)):
        for row in rows:
            values = values_by_site[row["site_no"]]
            assert row["n_values"] == len(values)
            assert all(
                is_within_rank_error(row[name], values, quantiles[name], error)
                for name in quantiles.keys() & row.keys()
            )
