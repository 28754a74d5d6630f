"""Tests that compare fitted models against brute-force reference solutions."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from steelyard.models.calibration import fit_twin_calibration
from steelyard.models.operating_states import cluster_scale_hours
from steelyard.models.tare_levels import find_optimal_boundaries, segment_tare_levels
from steelyard.plans.predictions import queries
from tests.comparing import run_duckdb_query, collect_sorted_rows
from tests.tables import at, make_dataframe, make_weighing


@pytest.fixture(params=["plant", "odd"])
def folder(request, data_dir, odd_dir) -> str:
    return {"plant": str(data_dir / "sf0.001"), "odd": odd_dir}[request.param]


def assert_minimizes_huber_loss(fit, points):
    """Assert that the fit minimizes the Huber loss. The loss is convex, so a zero gradient suffices."""
    _, count, slope, intercept, loss = fit
    x, y = np.array(points, dtype=float).T
    residuals = y - intercept - slope * x
    clipped_residuals = np.clip(residuals, -1, 1)
    assert count == len(points)
    assert loss == pytest.approx(
        (clipped_residuals * (residuals - clipped_residuals / 2)).sum(),
        rel=1e-9,
        abs=1e-7,
    )
    assert abs(clipped_residuals.mean()) < 1e-6
    assert abs((clipped_residuals * (x - x.mean())).mean()) < 1e-6 * x.std()


def test_calibration_minimizes_huber_loss(spark, folder):
    weekly_points = run_duckdb_query(
        folder,
        """
        SELECT date_trunc('week', day)::DATE AS week, list([x, y])
        FROM (
            SELECT dt_created::DATE AS day, max(netto_weight) FILTER (scale_no = 48) AS x,
                max(netto_weight) FILTER (scale_no = 49) AS y
            FROM weighings WHERE mode_code = 3 AND element_id IS NOT NULL GROUP BY day, element_id
        )
        WHERE x + y IS NOT NULL GROUP BY week HAVING count(DISTINCT x) >= 3
        """,
    )
    points_by_week = dict(collect_sorted_rows(weekly_points))
    fits = collect_sorted_rows(queries.twin_calibration_robust(spark, folder))
    assert [fit[0] for fit in fits] == list(points_by_week) != []
    for fit in fits:
        assert_minimizes_huber_loss(fit, points_by_week[fit[0]])


def test_calibration_handles_clean_collinear_noisy_and_outlier_points(spark):
    rng = random.Random(3)
    points_by_week = {
        "02-22": [(90, 90.25), (95, 94.5), (100, 100.5), (105, 105.75)],
        "03-01": [(90, 181), (100, 201), (110, 221)],
        "03-08": [(rng.randint(0, 500), rng.randint(0, 5000)) for _ in range(9)],
        "03-15": [(x, x + rng.randint(-1, 1)) for x in range(80, 110)]
        + [(99_999, 3), (95, -9e6)],
        "03-22": [
            (rng.randint(-9, 9), rng.randint(-(10**6), 10**6)) for _ in range(40)
        ],
        "03-29": [(90, 90), (90, 91), (100, 100)],
    }
    rows = [
        make_weighing(0, element, scale, f"{day} 08:00", weight)
        for day, points in points_by_week.items()
        for element, point in enumerate(points)
        for scale, weight in zip((48, 49), point)
    ]
    fits = collect_sorted_rows(fit_twin_calibration(make_dataframe(spark, rows)))
    assert [f"{fit[0]:%m-%d}" for fit in fits] == list(points_by_week)[:-1]
    assert fits[1][2:] == pytest.approx((2, 1, 0), abs=1e-9)
    for fit, points in zip(fits, points_by_week.values()):
        assert_minimizes_huber_loss(fit, points)


def brute_force_segments(values) -> list[int]:
    def sort_key(boundaries):
        segments = [
            [Fraction(value) for value in values[start:end]]
            for start, end in pairwise(boundaries)
        ]
        squared_error = sum(
            (value - sum(segment) / len(segment)) ** 2
            for segment in segments
            for value in segment
        )
        return squared_error + Fraction(len(segments), 4), len(segments), boundaries

    split_indices = range(1, len(values))
    candidates = (
        splits
        for size in range(len(values))
        for splits in combinations(split_indices, size)
    )
    return min(([0, *splits, len(values)] for splits in candidates), key=sort_key)


def test_optimal_boundaries_match_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        # Multiples of 0.25 are exact in floating point and produce many equal-cost segmentations.
        values = [10 + rng.randint(0, 4) / 4 for _ in range(rng.randint(1, 8))]
        assert find_optimal_boundaries(np.array(values), 0.25) == brute_force_segments(
            values
        ), values


def test_tare_segmentation_detects_change_point_and_ignores_spikes(spark):
    tares = {
        8: [10.0, 10.5, 99.0, 9.0],
        9: [10.25, None],
        11: [12.0, float("nan")],
        15: [12.5],
    }
    rows = [
        make_weighing(10 * hour + n, 1, 22, f"04-14 {hour:02}:{n:02}", tare=tare)
        for hour, readings in tares.items()
        for n, tare in enumerate(readings)
    ]
    assert collect_sorted_rows(
        segment_tare_levels(make_dataframe(spark, rows + rows[2:3] * 5))
    ) == [
        (22, 1, at("04-14 08:00"), at("04-14 09:00"), 2, 10.25),
        (22, 2, at("04-14 11:00"), at("04-14 15:00"), 2, 12.25),
    ]


def test_tare_segmentation_minimizes_cost(spark, folder):
    medians = run_duckdb_query(
        folder,
        """
        SELECT scale_no, list(tare ORDER BY hour)
        FROM (
            SELECT scale_no, date_trunc('hour', dt_created) AS hour, median(tarra) AS tare
            FROM (SELECT DISTINCT * FROM weighings)
            WHERE mode_code = 3 AND isfinite(tarra) AND scale_no IN (22, 26, 27, 48, 49)
            GROUP BY ALL
        ) GROUP BY scale_no
        """,
    )
    segment_rows = collect_sorted_rows(queries.tare_level_shifts(spark, folder))
    for scale, series in collect_sorted_rows(medians):
        min_costs = [0.0]
        for end in range(1, len(series) + 1):
            costs = (
                min_costs[start] + np.var(series[start:end]) * (end - start)
                for start in range(end)
            )
            min_costs.append(min(costs) + 0.25)
        *_, sizes, levels = zip(*(row for row in segment_rows if row[0] == scale))
        segments = np.split(series, np.cumsum(sizes)[:-1])
        assert sum(sizes) == len(series)
        assert levels == pytest.approx([segment.mean() for segment in segments])
        assert sum(
            segment.var() * len(segment) + 0.25 for segment in segments
        ) == pytest.approx(min_costs[-1])


def test_clustering_converges_with_low_within_cluster_variance(spark, folder):
    counts = run_duckdb_query(
        folder,
        """
        SELECT scale_no, date_trunc('hour', dt_created), coalesce(mode_code, 9), count(*)
        FROM weighings WHERE scale_no IN (22, 26, 27, 48, 49) GROUP BY ALL
        """,
    )
    mode_histograms = defaultdict(lambda: np.zeros(10))
    for scale, hour, mode, count in collect_sorted_rows(counts):
        mode_histograms[scale, hour][mode] = count
    assignments = collect_sorted_rows(queries.scale_hour_clusters(spark, folder))
    assert [row[:3] for row in assignments] == [
        (*key, histogram.sum()) for key, histogram in mode_histograms.items()
    ]

    points = np.array(
        [histogram / histogram.sum() for histogram in mode_histograms.values()]
    )
    labels, distances = (
        np.array([row[column] for row in assignments]) for column in (3, 4)
    )
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(np.choose(labels, distance_matrix.T), abs=1e-6)
    assert distances == pytest.approx(distance_matrix.min(axis=1), abs=1e-6)
    assert (distances**2).sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("modes", [[None], [3, 3, 1], [3] * 20 + [1, 0, None]])
def test_fewer_than_k_distinct_mode_distributions_get_separate_clusters(spark, modes):
    rows = [
        make_weighing(n, 1, 48, f"04-14 {n:02}:00", mode=mode)
        for n, mode in enumerate(modes)
    ]
    assignments = collect_sorted_rows(cluster_scale_hours(make_dataframe(spark, rows)))
    assert {row[3] for row in assignments} == set(range(len(set(modes))))
    assert [row[4] for row in assignments] == pytest.approx([0] * len(modes))
