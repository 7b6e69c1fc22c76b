"""Fit one small logistic regression per group, each solved locally within a single task."""

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Serialise this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NEWTON_STEPS = 200


def fit_logistic_per_group(
    df: DataFrame, by: str, weight_columns: Mapping[str, str], is_positive: Column
) -> DataFrame:
    """Fit a binary logistic regression for every group that contains both classes.

    `weight_columns` maps output column names to feature columns. The coefficients minimise `objective`: the
    summed log loss plus half the squared L2 norm of the weights. Each group is collected into a single row,
    so its size must be bounded, for example to one row per year.
    """

    @F.arrow_udf("array<double>")
    def fit_groups(groups: pa.Array) -> pa.Array:
        matrices = (
            group.values.flatten().to_numpy().reshape(len(group), -1)
            for group in groups
        )
        return pa.array(
            [_minimise_log_loss(matrix[:, 1:], matrix[:, 0]) for matrix in matrices],
            pa.list_(pa.float64()),
        )

    grouped_df = df.groupBy(by).agg(
        F.count("*").alias("row_count"),
        (F.bool_or(is_positive) & F.bool_or(~is_positive)).alias("has_both"),
        F.sort_array(
            F.collect_list(
                F.array(is_positive.cast("double"), *weight_columns.values())
            )
        ).alias("examples"),
    )
    fitted_df = grouped_df.where("has_both").withColumn(
        "solution", fit_groups("examples")
    )
    result_columns = (
        F.get("solution", i).alias(name)
        for i, name in enumerate(["intercept", *weight_columns, "objective"])
    )
    return fitted_df.select(by, "row_count", *result_columns)


def _minimise_log_loss(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Return the intercept, weights and objective value found by the damped Newton method.

    Centring the features affects only the intercept, which is not regularised.
    """
    feature_means = features.mean(axis=0)
    design = np.column_stack([np.ones(len(features)), features - feature_means])
    penalty_mask = np.r_[0.0, np.ones(features.shape[1])]

    def objective(beta: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ beta)).sum()
            + (penalty_mask * beta) @ beta / 2
        )

    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probability = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = design.T @ (probability - labels) + penalty_mask * coefficients
        hessian = (design.T * (probability * (1 - probability))) @ design + np.diag(
            penalty_mask + 1e-12
        )
        step = np.linalg.solve(hessian, gradient)
        decrement = gradient @ step
        step_size = 1.0
        loss = objective(coefficients)
        while (
            step_size * decrement > 1e-9
            and objective(coefficients - step_size * step)
            > loss - step_size * decrement / 4
        ):
            step_size /= 2
        coefficients -= step_size * step
        if decrement < 1e-16:
            return [
                coefficients[0] - feature_means @ coefficients[1:],
                *coefficients[1:],
                objective(coefficients),
            ]
    raise ArithmeticError(
        f"a logistic model did not converge in {_MAX_NEWTON_STEPS} Newton steps"
    )
