"""Classification metrics. Predictions are aggregated once into a confusion matrix, from which all metrics derive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.reshape import stack_rows

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def confusion(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix: counts by `model_name`, `by`, `actual_direction` and `predicted_direction`."""
    group_columns = ("model_name", *by, "actual_direction", "predicted_direction")
    return predictions_df.groupBy(*group_columns).agg(
        F.count("*").alias("forecast_count")
    )


def compute_class_counts(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the predicted, actual and correct counts for each model and direction."""
    count = F.col("forecast_count")
    zero = F.lit(0).cast("long")
    count_rows = [
        {
            "direction": F.col("predicted_direction"),
            "predicted": count,
            "actual": zero,
            "correct": zero,
        },
        {
            "direction": F.col("actual_direction"),
            "predicted": zero,
            "actual": count,
            "correct": _correct_count(),
        },
    ]
    totals = (
        F.sum(name).alias(f"{name}_count")
        for name in ("predicted", "actual", "correct")
    )
    return (
        confusion_df.select("model_name", *by, stack_rows(count_rows))
        .groupBy("model_name", *by, "direction")
        .agg(*totals)
    )


def build_classification_report(confusion_df: DataFrame) -> DataFrame:
    """Return per-class precision, recall, F1 and counts for each model, plus macro and weighted averages."""
    unit_weight = F.lit(1).cast("long")
    support = F.col("actual_count")
    scopes = [
        {
            "scope": F.lit("class"),
            "class_label": F.col("direction"),
            "weight": unit_weight,
        },
        {"scope": F.lit("macro"), "class_label": F.lit("all"), "weight": unit_weight},
        {"scope": F.lit("weighted"), "class_label": F.lit("all"), "weight": support},
    ]
    return (
        _compute_class_scores(confusion_df)
        .select("*", stack_rows(scopes))
        .groupBy("model_name", "scope", "class_label")
        .agg(
            *(_weighted_mean(score, "weight").alias(score) for score in _SCORE_COLUMNS),
            F.sum(support).alias("support"),
            *(F.sum(name).alias(name) for name in ("predicted_count", "correct_count")),
        )
    )


def compute_model_scores(confusion_df: DataFrame) -> DataFrame:
    """Return one row of metrics per model. `majority_accuracy` is the majority-class baseline."""
    accuracy = F.sum("correct_count") / F.sum("actual_count")
    return (
        _compute_class_scores(confusion_df)
        .groupBy("model_name")
        .agg(
            F.sum("actual_count").alias("forecast_count"),
            accuracy.alias("accuracy"),
            _weighted_mean("precision_score", "actual_count").alias(
                "weighted_precision"
            ),
            accuracy.alias("weighted_recall"),
            _weighted_mean("f1_score", "actual_count").alias("weighted_f1"),
            (F.max("actual_count") / F.sum("actual_count")).alias("majority_accuracy"),
        )
    )


def select_best_models(
    confusion_df: DataFrame, by: Sequence[str], preference: Sequence[str]
) -> DataFrame:
    """Return the most accurate model per group. Ties follow `preference` order, with unlisted models last by name."""
    model_counts_df = confusion_df.groupBy(*by, "model_name").agg(
        F.sum("forecast_count").alias("forecast_count"),
        F.sum(_correct_count()).alias("correct"),
    )
    # 25 decimal places distinguish any two unequal ratios of counts up to 10^12; doubles do not.
    exact_accuracy = F.col("correct").cast("decimal(25, 12)") / F.col(
        "forecast_count"
    ).cast("decimal(13, 0)")
    preference_rank = F.array_position(F.lit(list(preference)), F.col("model_name"))
    sort_key = F.struct(
        -exact_accuracy, preference_rank == 0, preference_rank, "model_name"
    )
    summary = F.struct(
        "model_name",
        "forecast_count",
        (F.col("correct") / F.col("forecast_count")).alias("accuracy"),
    )
    best_df = model_counts_df.groupBy(*by).agg(
        F.min_by(summary, sort_key).alias("best"), F.count("*").alias("model_count")
    )
    return best_df.select(*by, "best.*", "model_count")


def _correct_count() -> Column:
    is_correct = F.col("actual_direction") == F.col("predicted_direction")
    return F.when(is_correct, F.col("forecast_count")).otherwise(0)


def _compute_class_scores(confusion_df: DataFrame) -> DataFrame:
    correct = F.col("correct_count")
    predicted = F.col("predicted_count")
    actual = F.col("actual_count")
    ratios = (
        (correct, predicted),
        (correct, actual),
        (2 * correct, predicted + actual),
    )
    scores = {
        name: F.coalesce(F.try_divide(*ratio), F.lit(0.0))
        for name, ratio in zip(_SCORE_COLUMNS, ratios)
    }
    return compute_class_counts(confusion_df).withColumns(scores)


def _weighted_mean(value_column: str, weight_column: str) -> Column:
    return F.sum(F.col(value_column) * F.col(weight_column)) / F.sum(weight_column)
