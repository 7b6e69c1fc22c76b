"""Tests for nearest-neighbour search and SMOTE oversampling against brute-force results."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecast.indicators import MEETING_LAGS
from ratecast.ml.smote import oversample
from ratecast.operators.kdtree import KdTree, find_k_nearest
from ratecast.operators.neighbours import with_nearest_neighbours
from ratecast.queries import models
from tests.compare import collect_sorted_rows

POINT_SCHEMA = "id long, label string, x double, y double, z double"


def brute_force_knn(
    points: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int
) -> list[tuple]:
    return sorted(
        zip(((points - query) ** 2).sum(axis=1).round(9).tolist(), ids.tolist())
    )[:k]


def make_labelled_points() -> list[tuple]:
    """Generate a coarse-grid class (one third duplicates of one point), a scattered class and two tiny classes."""
    rng = np.random.default_rng(6)
    points_by_label = {
        "grid": np.vstack(
            [rng.integers(-4, 4, (400, 3)) / 10, np.full((200, 3), -0.0)]
        ),
        "scattered": np.vstack([rng.normal(size=(250, 3)), [[1e3, 1e3, 1e3]]]),
        "three": rng.normal(size=(3, 3)),
        "single": np.ones((1, 3)),
    }
    rows = [
        (label, *point)
        for label, points in points_by_label.items()
        for point in points.tolist()
    ]
    return [
        (int(point_id), *row) for point_id, row in zip(rng.permutation(len(rows)), rows)
    ]


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.integers(0, 2**32 - 1),
    st.integers(1, 600),
    st.integers(1, 6),
    st.integers(1, 8),
    st.integers(0, 3),
)
def test_kdtree_search_matches_brute_force(seed, size, dimensions, k, decimals):
    rng = np.random.default_rng(seed)
    points, queries = (
        rng.normal(size=(n, dimensions)).round(decimals) for n in (size, 30)
    )
    ids = rng.permutation(size)
    query_indices, distances, neighbour_ids = find_k_nearest(
        points, ids, queries, np.full(30, np.inf), k
    )
    for i, point in enumerate(queries):
        assert list(
            zip(distances[query_indices == i], neighbour_ids[query_indices == i])
        ) == brute_force_knn(points, ids, point, k)


def test_outliers_do_not_degrade_kdtree_pruning():
    points = np.random.default_rng(2).normal(size=(8000, 3)) * [1, 1, 1e-3]
    points[:2000:2, 2] = np.geomspace(1e-3, 1e30, 1000)
    tree = KdTree.fit(points, 250)
    inliers = points[2000:]
    query_indices, _ = tree.reach(inliers, np.full(len(inliers), 0.02**2))
    assert len(query_indices) < 1.5 * len(inliers)


@pytest.mark.parametrize("offset", [1e7, 1e120])
def test_kdtree_search_matches_brute_force_with_outliers(offset):
    rng = np.random.default_rng(3)
    points = rng.integers(0, 12, (900, 3)) / 4
    ids = np.arange(900)
    points[::30, 0] += offset
    query_indices, distances, neighbour_ids = find_k_nearest(
        points, ids, points[:90], np.full(90, np.inf), 5
    )
    for i, point in enumerate(points[:90]):
        assert list(
            zip(distances[query_indices == i], neighbour_ids[query_indices == i])
        ) == brute_force_knn(points, ids, point, 5)


def test_neighbours_are_exact_across_cells(frame, any_piece_size):
    rows = make_labelled_points()
    result = with_nearest_neighbours(
        frame(rows, POINT_SCHEMA), by=["label"], id_column="id", features="xyz", k=5
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        candidates = [
            other for other in rows if other[1] == row.label and other[0] != row.id
        ]
        points = np.array([other[2:] for other in candidates]).reshape(-1, 3)
        expected = brute_force_knn(
            points, np.array([other[0] for other in candidates]), np.array(row[2:5]), 5
        )
        assert [neighbour.id for neighbour in row.neighbours] == [
            point_id for _, point_id in expected
        ]


def assert_balanced(rows: list[tuple], too_small=()) -> None:
    """Assert valid, balanced SMOTE output. Each row is (base ID, copy number, label, neighbour ID, gap, features)."""
    originals = {row[0]: row for row in rows if row[1] == 0}
    class_sizes = Counter(row[2] for row in rows if row[2] not in too_small)
    assert set(class_sizes.values()) == {
        max(Counter(row[2] for row in originals.values()).values())
    }
    points_by_label = {
        label: np.array([row[5] for row in originals.values() if row[2] == label])
        for label in class_sizes
    }
    rows_per_base = Counter(row[0] for row in rows)
    assert len({row[:2] for row in rows}) == len(rows) and all(
        row[1] < rows_per_base[row[0]] for row in rows
    )
    for label in class_sizes:
        assert (
            np.ptp(
                [
                    rows_per_base[base_id]
                    for base_id, row in originals.items()
                    if row[2] == label
                ]
            )
            <= 1
        )
    for base_id, _, label, neighbour_id, gap, features in (
        row for row in rows if row[1] > 0
    ):
        base_point = np.array(originals[base_id][5])
        neighbour_point = np.array(originals[neighbour_id][5])
        assert (
            neighbour_id != base_id
            and originals[neighbour_id][2] == originals[base_id][2] == label
            and 0 <= gap < 1
        )
        assert (
            np.abs(base_point + gap * (neighbour_point - base_point) - features).max()
            < 1e-9
        )
        squared_radius = np.sort(
            ((points_by_label[label] - base_point) ** 2).sum(axis=1)
        )[:6].max()
        assert ((neighbour_point - base_point) ** 2).sum() <= squared_radius + 1e-9
    assert np.mean([row[4] for row in rows if row[1] > 0]) == pytest.approx(
        0.5, abs=0.05
    )


def test_oversampling_is_balanced_deterministic_and_reports_singleton_classes(frame):
    points_df = frame(make_labelled_points(), POINT_SCHEMA)

    def run_smote(df, seed):
        return oversample(df, id_column="id", label="label", features="xyz", seed=seed)

    balanced = run_smote(points_df, 42)
    rows = collect_sorted_rows(balanced.rows)
    assert balanced.too_small == ["single"]
    assert_balanced([(*row[:5], row[5:]) for row in rows], too_small=["single"])
    assert collect_sorted_rows(run_smote(points_df.repartition(3), 42).rows) == rows
    assert collect_sorted_rows(run_smote(points_df, 43).rows) != rows


def test_smote_balances_meeting_classes(spark, small, tiny_pieces):
    rows = collect_sorted_rows(models.smote_balance(spark, small))
    assert {len(row[5]) for row in rows} == {len(MEETING_LAGS)}
    assert_balanced(rows)


def test_only_tied_neighbours_are_sorted_by_id(monkeypatch):
    points = np.random.default_rng(4).normal(size=(2000, 4))
    ids = np.arange(2000)
    points[1], sort_sizes, original_lexsort = points[0], [], np.lexsort

    def spy_lexsort(keys):
        sort_sizes.append(len(keys[0]))
        return original_lexsort(keys)

    monkeypatch.setattr(np, "lexsort", spy_lexsort)
    query_indices, distances, neighbour_ids = find_k_nearest(
        points, ids, points, np.full(2000, np.inf), 5
    )
    assert sum(sort_sizes) < 200
    for i, point in enumerate(points[:50]):
        assert list(
            zip(distances[query_indices == i], neighbour_ids[query_indices == i])
        ) == brute_force_knn(points, ids, point, 5)
