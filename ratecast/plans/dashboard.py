"""Dashboard tables, computed from the stored mart and the published model results."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions.numbers import format_percent, parse_signed, round_metric
from ratecast.indicators import MEETING_LAGS
from ratecast.ml.fitting import MODEL_NAMES
from ratecast.operators.ordered import with_position
from ratecast.operators.ranking import latest_per_key
from ratecast.operators.reshape import stack_rows
from ratecast.operators.slicing import Slicing
from ratecast.plans.decisions import DECISION_KEY

TRENDS_START_DATE = date(2020, 1, 1)

_CHARTED_FEATURES = ("trimmed_mean_yoy", "unemployment_rate", "gdp_growth")
_DISPLAYED_METRICS = {
    "accuracy": "accuracy",
    "precision": "weighted_precision",
    "recall": "weighted_recall",
    "f1": "weighted_f1",
}


def conditions(mart: DataFrame) -> DataFrame:
    """Return each economy's latest features, formatted for display, with their change from the previous mart row."""
    metrics = [
        {
            "feature": F.lit(feature),
            "current_value": F.col(feature),
            "previous_value": F.col(lag),
        }
        for lag, feature in MEETING_LAGS.items()
    ]
    latest = latest_per_key(
        mart.drop("rate_change", "cash_rate"), ["economy_id"], ["mart_index"]
    )
    return latest.select("economy_id", "decision_date", stack_rows(metrics)).select(
        "economy_id",
        "feature",
        "decision_date",
        "current_value",
        round_metric(F.col("current_value") - F.col("previous_value")).alias("delta"),
        format_percent(F.col("current_value")).alias("display"),
    )


def trends(mart: DataFrame, since: date = TRENDS_START_DATE) -> DataFrame:
    """Return each economy's chart data: three features and the cash rate at every meeting on or after `since`."""
    recent = mart.where(F.col("decision_date") >= since)
    points = recent.withColumn("cash_rate", parse_signed(F.col("cash_rate")))
    slicing = Slicing.measure(recent, ["economy_id"], ["mart_index"])
    numbered = slicing.apply(points, partial(with_position, name="point_no"))
    return numbered.select(*DECISION_KEY, "point_no", *_CHARTED_FEATURES, "cash_rate")


def build_model_panels(
    scores: DataFrame, importance: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Union scores, feature importances (ranked ascending) and each economy's forecast into one long-format table."""
    score_rows = scores.select(
        F.lit("score").alias("section"),
        F.col("model_name").alias("subject"),
        stack_rows(
            [
                {"metric": F.lit(metric), "amount": F.col(column)}
                for metric, column in _DISPLAYED_METRICS.items()
            ]
        ),
    )
    importance_rows = importance.select(
        F.lit("importance").alias("section"),
        F.col("feature").alias("subject"),
        F.lit("importance").alias("metric"),
        F.col("importance").alias("amount"),
        F.row_number()
        .over(Window.partitionBy("model_name").orderBy("importance", "feature"))
        .alias("place"),
    )
    forecast_rows = forecasts.select(
        F.lit("forecast").alias("section"),
        F.col("economy_id").cast("string").alias("subject"),
        F.lit("direction").alias("metric"),
        F.initcap("predicted_direction").alias("caption"),
    )
    panels = (score_rows, importance_rows, forecast_rows)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), panels
    )


def build_binary_model_report(
    confusion_matrix: DataFrame,
    scores: DataFrame,
    importance: DataFrame,
    labels: Sequence[str],
) -> DataFrame:
    """Return each model's test confusion counts, scores and feature importances as `section, model_name, item, amount`.

    Every model gets a count for each (actual, predicted) label pair and all four scores. Missing values default to 0.
    """

    def build_section(
        name: str, df: DataFrame, amount_exprs: dict[str, Column]
    ) -> DataFrame:
        row_structs = [
            F.struct(
                F.lit(model).alias("model_name"),
                F.lit(item).alias("item"),
                F.zeroifnull(F.sum(F.when(F.col("model_name") == model, amount)))
                .cast("double")
                .alias("amount"),
            )
            for model in MODEL_NAMES
            for item, amount in amount_exprs.items()
        ]
        return df.agg(F.array(*row_structs).alias("rows")).select(
            F.lit(name).alias("section"), F.inline("rows")
        )

    label_pair = F.concat_ws("_", "actual_direction", "predicted_direction")
    count_exprs = {
        name: F.when(label_pair == name, F.col("forecast_count"))
        for name in map("_".join, product(labels, labels))
    }
    score_exprs = {
        metric: F.col(column) for metric, column in _DISPLAYED_METRICS.items()
    }
    importance_rows = importance.select(
        F.lit("importance"), "model_name", "feature", "importance"
    )
    return (
        build_section("count", confusion_matrix, count_exprs)
        .union(build_section("score", scores, score_exprs))
        .union(importance_rows)
    )
