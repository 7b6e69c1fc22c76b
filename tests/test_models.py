"""Tests for splits, classifiers and metrics against exact optima, hand-computed cases and holdout data."""

import math
from collections import Counter
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ratecast.indicators import ANNUAL_LAGS, MEETING_LAGS
from ratecast.ml import metrics
from ratecast.ml.classifier import Classifier
from ratecast.ml.fitting import MODEL_NAMES, compute_feature_importance, fit_classifiers
from ratecast.ml.group_logistic import fit_logistic_per_group
from ratecast.ml.split import random_split
from ratecast.queries import annual, marts, models
from tests.compare import assert_same_rows, mean_recall, collect_sorted_rows
from tests.samples import FEW_ROUNDS_SETTINGS, FAST_MODEL_SETTINGS

CONFUSION_MATRIX_SCHEMA = "model_name string, actual_direction string, predicted_direction string, forecast_count long"


@pytest.mark.parametrize("rows, expected", [(0, 0), (1, 1), (15, 3), (16, 4)])
def test_random_split_has_exact_test_size(spark, rows, expected):
    assert (
        random_split(spark.range(rows), ["id"], 0.2, 42).where("is_test").count()
        == expected
    )


def test_random_split_depends_only_on_seed(spark):
    def collect_split(df, seed):
        return collect_sorted_rows(random_split(df, ["id"], 0.2, seed))

    assert (
        collect_split(spark.range(500), 42)
        == collect_split(spark.range(499, -1, -1, 3), 42)
        != collect_split(spark.range(500), 43)
    )


def test_random_split_is_unbiased_by_label_date_and_id(spark, small):
    split_pdf = models.random_holdout_split(spark, small).toPandas()
    assert split_pdf.is_test.sum() == math.ceil(len(split_pdf) / 5)
    upper_half_masks = (
        split_pdf[column].rank() > len(split_pdf) / 2
        for column in ("decision_date", "decision_id")
    )
    for groups in (split_pdf.direction, *upper_half_masks):
        assert split_pdf.is_test.groupby(groups).mean().between(0.15, 0.25).all()


def test_metrics_match_hand_computed_values(frame):
    counts = [
        ("hold", "hold", 3),
        ("hold", "cut", 1),
        ("cut", "cut", 1),
        ("cut", "hold", 1),
        ("raise", "hold", 2),
    ]
    confusion_df = frame([("m", *cell) for cell in counts], CONFUSION_MATRIX_SCHEMA)
    assert_same_rows(
        metrics.compute_model_scores(confusion_df),
        [("m", 8, 0.5, 0.375, 0.5, 0.425, 0.5)],
    )
    assert_same_rows(
        metrics.build_classification_report(confusion_df),
        [
            ("m", "class", "cut", 0.5, 0.5, 0.5, 2, 2, 1),
            ("m", "class", "hold", 0.5, 0.75, 0.6, 4, 6, 3),
            ("m", "class", "raise", 0, 0, 0, 2, 0, 0),
            ("m", "macro", "all", 1 / 3, 1.25 / 3, 1.1 / 3, 8, 8, 4),
            ("m", "weighted", "all", 0.375, 0.5, 0.425, 8, 8, 4),
        ],
    )


@pytest.mark.parametrize(
    "results, winner",
    [
        ({"analyst": (1, 2), "boosted": (2, 4), "forest": (3, 6)}, "forest"),
        ({"b": (1, 1), "Z": (2, 2), "logistic": (0, 1)}, "Z"),
        ({"logistic": (10**11, 1), "analyst": (10**11 + 1, 1)}, "analyst"),
    ],
)
def test_model_selection_compares_exact_fractions(frame, results, winner):
    confusion_rows = [
        (name, "a", predicted, n)
        for name, counts in results.items()
        for predicted, n in zip("ab", counts)
    ]
    assert (
        metrics.select_best_models(
            frame(confusion_rows, CONFUSION_MATRIX_SCHEMA), [], MODEL_NAMES
        )
        .first()
        .model_name
        == winner
    )


@pytest.mark.parametrize("labels", ["", "a", "ab", "abc"])
def test_classifiers_learn_synthetic_signal_and_round_trip_through_save_and_load(
    frame, lake, labels
):
    rows = [
        (class_index * 100 + i, label, class_index + i / 100, 7.0)
        for class_index, label in enumerate(labels)
        for i in range(10)
    ]
    df = frame(
        [*rows, (-1, None, None, 7.0)],
        "id long, label string, signal double, constant double",
    )
    features = ["signal", "constant"]
    classifiers = fit_classifiers(
        df.dropna(),
        key=["id"],
        features=features,
        label="label",
        settings=FAST_MODEL_SETTINGS,
    )
    for classifier in classifiers.values():
        classifier.save(lake.spark, lake.path("model"))
        predictions_df = Classifier.load(lake.spark, lake.path("model")).predict(
            classifier.predict(df, "before"), "after"
        )
        assert all(
            len(set(row)) == 1
            for row in collect_sorted_rows(predictions_df, "label", "before", "after")
        )
    importances = dict(
        collect_sorted_rows(
            compute_feature_importance(lake.spark, classifiers["forest"]),
            "feature",
            "importance",
        )
    )
    assert importances == {"signal": float(len(labels) > 1), "constant": 0.0}


def test_load_raises_when_model_is_missing(lake):
    with pytest.raises(FileNotFoundError):
        Classifier.load(lake.spark, lake.path("model"))


@pytest.mark.parametrize("size", [199, 200])
def test_boosting_runs_all_rounds_without_validation_split(spark, size):
    df = spark.range(size).selectExpr("id", "double(id) AS x", "string(id > 99) AS y")
    settings = replace(FAST_MODEL_SETTINGS, boosted_rounds=12, boosted_depth=1)
    classifiers = fit_classifiers(
        df, key=["id"], features=["x"], label="y", settings=settings, names=["boosted"]
    )
    (model,) = classifiers["boosted"].models
    assert model.getNumTrees == 12 and not model.isSet("validationIndicatorCol")


def compute_reference_probabilities(
    features: np.ndarray, one_hot_labels: np.ndarray
) -> np.ndarray:
    """Return class probabilities from an L2-regularised multinomial logistic regression fitted by Newton's method."""
    design_matrix = np.column_stack(
        [np.ones(len(features)), features - features.mean(axis=0)]
    )
    num_classes = one_hot_labels.shape[1]
    num_columns = design_matrix.shape[1]
    penalty_mask = np.tile(np.arange(num_columns) > 0, num_classes)
    weights = np.zeros(num_classes * num_columns)
    for _ in range(60):
        probabilities = np.exp(
            design_matrix @ weights.reshape(num_classes, num_columns).T
        )
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        softmax_jacobian = probabilities[:, :, None] * (
            np.eye(num_classes) - probabilities[:, None, :]
        )
        hessian = np.einsum(
            "nab,ni,nj->aibj",
            softmax_jacobian,
            design_matrix,
            design_matrix,
            optimize=True,
        ).reshape(len(weights), -1)
        gradient = (
            (probabilities - one_hot_labels).T @ design_matrix
        ).ravel() + penalty_mask * weights
        weights -= np.linalg.lstsq(hessian + np.diag(penalty_mask), gradient)[0] / 2
    return probabilities


@pytest.mark.parametrize("tables", ["tiny", "small"])
def test_logistic_probabilities_match_reference_solver(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    predictions_pdf = (
        marts.build_labelled_meetings(spark, input_dir)
        .toPandas()
        .merge(models.decision_logistic(spark, input_dir).toPandas())
    )
    probabilities = predictions_pdf[
        [f"p_{name}" for name in models.DIRECTIONS]
    ].to_numpy()
    one_hot_labels = predictions_pdf.direction.to_numpy()[:, None] == np.array(
        models.DIRECTIONS
    )
    assert (
        np.abs(
            probabilities
            / compute_reference_probabilities(
                predictions_pdf[list(MEETING_LAGS)].to_numpy(), one_hot_labels
            )
            - 1
        ).max()
        < 0.01
    )
    assert (
        predictions_pdf.predicted_direction
        == np.array(models.DIRECTIONS)[probabilities.argmax(axis=1)]
    ).all()


def assert_at_optimum(fit: tuple, examples: list[tuple]) -> None:
    """Assert that the gradient is near zero at the fitted coefficients. Each example is `(label, *features)`."""
    _, row_count, intercept, *weights, objective = fit
    data = np.array(examples, float)
    weights = np.array(weights)
    margin = intercept + data[:, 1:] @ weights
    residual = np.exp(-np.logaddexp(0, -margin)) - data[:, 0]
    assert row_count == len(examples)
    assert np.abs([residual.sum(), *(data[:, 1:].T @ residual + weights)]).max() < 1e-7
    loss = (np.logaddexp(0, margin) - data[:, 0] * margin).sum()
    assert objective == pytest.approx(loss + weights @ weights / 2, abs=1e-9)


def test_per_country_logistic_fits_reach_optimum(spark, small):
    rows = collect_sorted_rows(
        annual.annual_features(spark, small),
        "country_id",
        F.col("direction") == "up",
        *ANNUAL_LAGS,
    )
    fits = collect_sorted_rows(models.annual_logistic_by_country(spark, small))
    classes_per_country = Counter(country for country, _ in {row[:2] for row in rows})
    assert [fit[0] for fit in fits] == sorted(
        country for country, count in classes_per_country.items() if count == 2
    )
    for fit in fits:
        assert_at_optimum(fit, [row[1:] for row in rows if row[0] == fit[0]])


def test_separable_constant_and_extreme_groups_converge(frame):
    groups = {
        "separable": [(False, -5.0), (True, 5.0)],
        "constant": [(False, 3.0), (True, 3.0), (True, 3.0)],
        "extreme": [(False, 1.0), (False, 2.0), (True, 1.5), (True, 2e4)],
        "one-sided": [(True, 1.0)],
    }
    df = frame(
        [(name, *row) for name, rows in groups.items() for row in rows],
        "name string, up boolean, x double",
    )
    fits = collect_sorted_rows(
        fit_logistic_per_group(df, "name", {"w": "x"}, F.col("up"))
    )
    assert [fit[0] for fit in fits] == ["constant", "extreme", "separable"]
    for fit in fits:
        assert_at_optimum(fit, groups[fit[0]])


def test_fit_raises_when_group_does_not_converge(frame):
    df = frame(
        [("a", False, 1.0), ("a", True, 2.0)], "name string, up boolean, x double"
    )
    with mock.patch("ratecast.ml.group_logistic._MAX_NEWTON_STEPS", 1), pytest.raises(
        PythonException, match="Newton"
    ):
        fit_logistic_per_group(df, "name", {"w": "x"}, F.col("up")).collect()


def test_random_forest_meets_holdout_recall_threshold(spark, small):
    predictions_pdf = models.decision_forest(spark, small).toPandas()
    probabilities = predictions_pdf[[f"p_{name}" for name in models.DIRECTIONS]]
    assert (
        np.allclose(probabilities.sum(axis=1), 1)
        and (
            probabilities.idxmax(axis=1) == "p_" + predictions_pdf.predicted_direction
        ).all()
    )
    assert (
        mean_recall(predictions_pdf[predictions_pdf.is_test], "predicted_direction")
        >= 0.7
    )


def test_boosted_trees_meet_holdout_recall_threshold(spark, small):
    predictions_pdf = models.decision_boosted_trees(
        spark, small, FEW_ROUNDS_SETTINGS
    ).toPandas()
    assert (
        mean_recall(predictions_pdf[predictions_pdf.is_test], "predicted_direction")
        >= 0.7
    )


def test_inflation_has_highest_feature_importance(spark, small):
    rows = collect_sorted_rows(
        models.feature_importance(spark, small), "place", "feature", "importance"
    )
    assert rows[0][:2] == (1, "trimmed_mean_yoy_lag1")
    assert sum(row[2] for row in rows) == pytest.approx(1)


def test_chronological_holdout_uses_latest_20_percent_as_test_set(spark, small):
    meetings = collect_sorted_rows(
        marts.build_labelled_meetings(spark, small), "decision_date", "decision_id"
    )
    holdout_pdf = models.chronological_holdout(spark, small).toPandas()
    assert (
        sorted(zip(holdout_pdf.decision_date, holdout_pdf.decision_id))
        == meetings[-math.ceil(len(meetings) / 5) :]
    )
    assert set(holdout_pdf.baseline_direction) == {"hold"}
    assert mean_recall(holdout_pdf, "predicted_direction") >= 0.7
