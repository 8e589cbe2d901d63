"""Test that the detector's optimizations match the naive implementation."""

import io

import numpy as np

from tests.helpers import get_physical_plan, readings, make_reading_series
from wattledger.detection import detector, forest


def test_features_are_derived_after_shuffle(spark):
    plan = get_physical_plan(
        detector.detect_anomalies(readings(spark, make_reading_series(1, range(10))))
    )
    exchange_input = plan.partition(") Exchange\n")[2].splitlines()[0]
    assert exchange_input.startswith("Input [7]") and "_hour" not in exchange_input


def test_selects_highest_priority_non_constant_feature():
    rng = np.random.default_rng(1)
    node_samples = np.float32(rng.random((500, 3, 6)) < 0.1)
    priorities = rng.random((500, 6))
    has_variance = np.ptp(node_samples, axis=1) > 0
    selected_features, _, low, high = forest._choose_features(
        node_samples.reshape(-1, 6),
        np.repeat(np.arange(500), 3),
        np.full(500, 3),
        priorities.copy(),
    )
    assert np.array_equal(low < high, has_variance.any(axis=1))
    assert np.array_equal(
        selected_features[low < high],
        (priorities * has_variance).argmax(axis=1)[low < high],
    )


def test_points_equal_to_split_threshold_go_left_at_every_level():
    rng = np.random.default_rng(2)
    trees = forest.build_trees(np.float32(rng.normal(size=(3, 256, 2))), rng)
    points = np.repeat(
        trees["threshold"][np.isfinite(trees["threshold"])][:, None], 2, axis=1
    )
    node = np.tile(np.arange(3), (len(points), 1))
    level_offset = 0
    for _ in range(8):
        node = 2 * node + (points[:, :1] > trees["threshold"][level_offset + node])
        level_offset = 2 * level_offset + 3
    assert np.array_equal(
        forest.mean_relative_depth(points, **trees),
        trees["depth"][node].mean(axis=1, dtype=float),
    )


def test_packed_forest_is_compact_and_matches_padded_forest_scores(monkeypatch):
    points = np.random.default_rng(3).normal(size=(2_000, 6))
    fit_args = (
        points[detector.DEFAULT_SPEC.draws(len(points))],
        forest.power_sums(points),
        42,
    )
    packed_model = forest.fit(*fit_args)
    assert len(packed_model) < 100_000
    monkeypatch.setattr(forest, "_pack", dict)
    padded_model = forest.fit(*fit_args)
    assert len(np.load(io.BytesIO(padded_model))["depth"]) == 100 * 256
    assert np.array_equal(
        forest.score(2 * points, packed_model), forest.score(2 * points, padded_model)
    )
