"""Train the three classifier types with MLlib, using binned rows for tree models on large datasets."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.ml import binned
from ratecast.ml.classifier import Classifier
from ratecast.ml.matrix import TrainingMatrix, build_feature_vector
from ratecast.operators.reshape import stack_rows
from ratecast.session import run_concurrently
from ratecast.storage.scratch import cached

MODEL_NAMES = ("logistic", "forest", "boosted")

# Config key for the maximum row count at which MLlib trains tree models with three or more classes. MLlib stores
# a count per row and tree, and boosts each class separately.
MAX_UNBINNED_ROWS = "spark.ratecast.maxUnbinnedRows"

# Every training step is a Spark job, so tasks must be large enough to amortise startup but still fit in memory.
_MIN_TASK_ROWS = 40_000
_MAX_TASK_ROWS = 500_000
_SMALL_TASKS = 64


@dataclass(frozen=True)
class ModelSettings:
    """Random seed and model hyperparameters.

    Every model is fitted on all training rows with exactly these settings. Each level of each boosted tree takes
    one pass over the data, so `boosted_rounds` times `boosted_depth` determines the cost of a training run.
    """

    seed: int = 42
    logistic_iterations: int = 100
    logistic_tolerance: float = 1e-6
    forest_trees: int = 100
    forest_depth: int = 6
    boosted_rounds: int = 100
    boosted_depth: int = 6
    boosted_learning_rate: float = 0.3


def fit_classifiers(
    df: DataFrame,
    *,
    key: Sequence[str],
    features: Sequence[str],
    label: str,
    settings: ModelSettings,
    names: Sequence[str] = MODEL_NAMES,
    class_sizes: dict[str, int] | None = None,
) -> dict[str, Classifier]:
    """Fit the named classifiers concurrently on cached copies of `df`, which should be a materialised table.

    Rows are partitioned and sorted by their unique `key`, with the partition count derived from the row count.
    MLlib samples by position within a partition, so this keeps training reproducible on any cluster and after
    executor loss.
    """
    spark = df.sparkSession
    training_df = df.select(*key, F.col(label).alias("_class"), *features)
    matrix = TrainingMatrix.assemble(training_df, features, "_class", class_sizes)
    if len(matrix.labels) < 2:
        return {name: Classifier(name, features, matrix.labels) for name in names}
    preferred_partitions = min(
        _SMALL_TASKS, math.ceil(matrix.row_count / _MIN_TASK_ROWS)
    )
    num_partitions = max(
        2, preferred_partitions, math.ceil(matrix.row_count / _MAX_TASK_ROWS)
    )
    partitioned_df = matrix.rows.repartition(num_partitions, *key)
    if len(matrix.labels) > 2 and matrix.row_count > int(
        spark.conf.get(MAX_UNBINNED_ROWS, "100000")
    ):
        models = _fit_large_dataset(matrix, partitioned_df, key, settings, names)
    else:
        fit_functions = {
            "logistic": _fit_logistic,
            "forest": _fit_forest,
            "boosted": _fit_boosted,
        }
        with cached(
            partitioned_df.sortWithinPartitions(*key).select("features", "label")
        ) as cached_df:
            fit_jobs = [
                partial(fit_functions[name], replace(matrix, rows=cached_df), settings)
                for name in names
            ]
            models = dict(zip(names, run_concurrently(spark, *fit_jobs)))
    return {
        name: Classifier(name, features, matrix.labels, models[name]) for name in names
    }


def compute_feature_importance(spark: SparkSession, forest: Classifier) -> DataFrame:
    """Return each feature's share of the forest's impurity decrease, ranked from 1 in descending order."""
    ranked = sorted(
        zip(forest.features, forest.importances()), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [
        {
            "feature": F.lit(feature),
            "importance": F.lit(importance),
            "place": F.lit(rank),
        }
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return spark.range(1, numPartitions=1).select(
        F.lit(forest.name).alias("model_name"), stack_rows(rows)
    )


def _fit_large_dataset(
    matrix: TrainingMatrix,
    partitioned_df: DataFrame,
    key: Sequence[str],
    settings: ModelSettings,
    names: Sequence[str],
) -> dict[str, list]:
    """Fit tree models on binned rows and logistic regression on `partitioned_df`, preparing both inputs concurrently.

    Logistic regression does no sampling and caches its own blocks, so its input is neither sorted nor cached here.
    """

    def fit_tree_models() -> dict[str, list]:
        if not (tree_model_names := [name for name in names if name != "logistic"]):
            return {}
        with binned.binned_rows(matrix, key, settings.seed) as binned_data:
            fit_jobs = [
                partial(_fit_binned, name, binned_data, settings)
                for name in tree_model_names
            ]
            return dict(
                zip(
                    tree_model_names,
                    run_concurrently(partitioned_df.sparkSession, *fit_jobs),
                )
            )

    def fit_logistic_model() -> dict[str, list]:
        if "logistic" not in names:
            return {}
        # Build the vectors after the shuffle, since scalar columns are cheaper to shuffle.
        training_df = partitioned_df.select(
            build_feature_vector(matrix.features).alias("features"), "label"
        )
        return {"logistic": _fit_logistic(replace(matrix, rows=training_df), settings)}

    if unknown_names := set(names) - set(MODEL_NAMES):
        raise KeyError(*sorted(unknown_names))
    tree_models, linear_models = run_concurrently(
        partitioned_df.sparkSession, fit_tree_models, fit_logistic_model
    )
    return tree_models | linear_models


def _fit_logistic(matrix: TrainingMatrix, settings: ModelSettings) -> list:
    """Minimise the summed log loss plus half the squared L2 norm. MLlib averages the loss, so `regParam` is 1 / n."""
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1 / matrix.row_count,
        standardization=False,
        maxIter=settings.logistic_iterations,
        tol=settings.logistic_tolerance,
    )
    return [estimator.fit(matrix.rows)]


def _fit_binned(name: str, rows: binned.BinnedRows, settings: ModelSettings) -> list:
    if name == "forest":
        return [
            binned.fit_random_forest(
                rows,
                trees=settings.forest_trees,
                depth=settings.forest_depth,
                seed=settings.seed,
            )
        ]
    params = {"rounds": settings.boosted_rounds, "depth": settings.boosted_depth}
    return [
        binned.fit_boosted_trees(
            rows, **params, learning_rate=settings.boosted_learning_rate
        )
    ]


def _fit_forest(matrix: TrainingMatrix, settings: ModelSettings) -> list:
    estimator = RandomForestClassifier(
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_depth,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        seed=settings.seed,
    )
    return [estimator.fit(matrix.rows)]


def _fit_boosted(matrix: TrainingMatrix, settings: ModelSettings) -> list:
    """Fit gradient-boosted trees, using one-vs-rest for multiclass labels because `GBTClassifier` is binary only."""

    def fit_binary(class_index: int):
        estimator = GBTClassifier(
            maxIter=settings.boosted_rounds,
            maxDepth=settings.boosted_depth,
            stepSize=settings.boosted_learning_rate,
            seed=settings.seed,
        )
        return estimator.fit(
            matrix.rows.withColumn(
                "label", (F.col("label") == class_index).cast("double")
            )
        )

    positive_classes = [1] if len(matrix.labels) == 2 else range(len(matrix.labels))
    return run_concurrently(
        matrix.rows.sparkSession,
        *(partial(fit_binary, index) for index in positive_classes),
    )
