"""Tests for trees trained on binned features: brute-force comparison, signal recovery and save/load round trips."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecast.ml import binned, trees
from ratecast.ml.classifier import Classifier
from ratecast.ml.fitting import MAX_UNBINNED_ROWS, fit_classifiers
from ratecast.session import scoped_setting
from tests.compare import collect_sorted_rows
from tests.samples import FAST_MODEL_SETTINGS

FEATURE_COLUMNS = ["noise", "constant", "signal"]


def make_synthetic_df(spark, num_rows: int):
    columns = (
        "double(hash(id)) AS noise",
        "7d AS constant",
        "double(id % 9) AS signal",
        "string(id % 9 div 3) AS y",
    )
    return spark.range(num_rows).selectExpr("id", *columns)


def fit(df, name: str, **overrides) -> Classifier:
    settings = replace(FAST_MODEL_SETTINGS, **overrides)
    return fit_classifiers(
        df,
        key=["id"],
        features=FEATURE_COLUMNS,
        label="y",
        settings=settings,
        names=[name],
    )[name]


def test_leaves_and_splits_match_brute_force():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, trees.BINS, (4, 3000))
    labels = rng.integers(0, 3, 3000)
    codes = bins[::2] * trees.BINS + bins[1::2]
    stats = np.vstack([np.eye(3)[labels].T, np.ones(3000)])

    def impurity(node_labels: np.ndarray) -> float:
        return len(node_labels) - (np.bincount(node_labels) ** 2).sum() / max(
            len(node_labels), 1
        )

    boxes = trees.root(4)
    for level in range(12):
        sums = trees.histogram(trees.locate(boxes, codes), len(boxes), codes, stats)
        boxes, values, gains = trees.split_leaves(boxes, sums)
        if not level:
            left_masks = (
                feature_bins <= threshold
                for feature_bins in bins
                for threshold in range(trees.BINS)
            )
            min_impurity = min(
                impurity(labels[mask]) + impurity(labels[~mask]) for mask in left_masks
            )
            assert gains.sum() == pytest.approx(impurity(labels) - min_impurity)
    leaves = trees.locate(boxes, codes)
    assert (
        len(boxes) > 128
        and ((boxes[leaves, :, 0] <= bins.T) & (bins.T <= boxes[leaves, :, 1])).all()
    )
    assert np.allclose(
        values, [stats[:3, leaves == leaf].mean(axis=1) for leaf in range(len(boxes))]
    )


def test_boosting_a_large_table_makes_one_pass_per_level_for_all_classes(spark):
    df = make_synthetic_df(spark, 108_000)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        boosted = fit(df, "boosted", boosted_rounds=12, boosted_depth=2)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 24 <= len(sc.statusTracker().getJobIdsForGroup("boosting")) < 40
    (model,) = boosted.models
    # With uniform class probabilities, every row of a class has a residual and a Hessian of 2/3.
    assert len(model.boxes) == 12 and model.values[0].max() == pytest.approx(
        0.3 * 24_000 / 24_001, abs=1e-6
    )
    assert (
        boosted.predict(df, "answer")
        .where(~F.col("answer").eqNullSafe(F.col("y")))
        .isEmpty()
    )


@pytest.mark.parametrize("name", ["forest", "boosted"])
def test_binned_trees_are_deterministic_and_round_trip_through_save_and_load(
    spark, lake, name
):
    df = make_synthetic_df(spark, 900)
    with scoped_setting(spark, MAX_UNBINNED_ROWS, "0"):
        fitted = fit(df, name)
        refitted = fit(df.repartition(3), name)
        two_class = fit(df.where("y < 2"), name)
    assert fitted.models[0].to_json() == refitted.models[0].to_json()
    for classifier in two_class, fitted:
        classifier.save(spark, lake.path("model"))
    with_nulls_df = df.withColumns(
        {column: F.when(F.col("id") > 0, F.col(column)) for column in ("signal", "y")}
    )
    predictions_df = Classifier.load(spark, lake.path("model")).predict(
        fitted.predict(with_nulls_df, "before"), "after"
    )
    assert all(
        len(set(row)) == 1
        for row in collect_sorted_rows(predictions_df, "y", "before", "after")
    )


def test_forest_on_large_table_has_diverse_trees_and_finds_signal_feature(spark):
    forest = fit(make_synthetic_df(spark, 108_000), "forest", forest_trees=20)
    noise, constant, signal = forest.importances()
    assert constant == 0 and signal > 0.9 and noise + signal == pytest.approx(1)
    boxes = forest.models[0].boxes
    assert len(boxes) == 20 and len({tree.tobytes() for tree in boxes}) > 3


@pytest.fixture
def cells_counted(spark, monkeypatch):
    """Yield an accumulator that counts the cells aggregated into histograms."""
    cell_count = spark.sparkContext.accumulator(0)
    original_histogram = trees.histogram

    def counting_histogram(groups, num_groups, codes, stats):
        cell_count.add(len(groups))
        return original_histogram(groups, num_groups, codes, stats)

    monkeypatch.setattr(binned, "histogram", counting_histogram)
    with scoped_setting(spark, MAX_UNBINNED_ROWS, "0"):
        yield cell_count


def test_boosting_aggregates_at_most_half_the_cells_below_the_root(
    spark, cells_counted
):
    df = make_synthetic_df(spark, 900).withColumn(
        "noise", (F.col("id") % 25).cast("double")
    )
    fit(df, "boosted", boosted_rounds=1, boosted_depth=3)
    assert 9 * 25 < cells_counted.value <= 2 * 9 * 25


def test_forest_does_not_aggregate_every_cell_at_every_level(spark, cells_counted):
    df = make_synthetic_df(spark, 9000).withColumn(
        "noise", (F.col("id") % 25).cast("double")
    )
    fit(df, "forest", forest_trees=4, forest_depth=3)
    assert 4 * 9 * 25 < cells_counted.value < 2.2 * 4 * 9 * 25
