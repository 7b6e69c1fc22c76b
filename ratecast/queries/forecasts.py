"""Queries that evaluate logged forecasts against actual decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.ml import metrics
from ratecast.ml.fitting import MODEL_NAMES
from ratecast.plans.forecasts import join_actual_outcomes
from ratecast.queries.decisions import DECISION_STAGING_SQL, staged
from ratecast.queries.sql_fragments import direction_sql, signed_number_sql, sql_list
from ratecast.sources.tables import Inputs


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_actual_outcomes(
        Inputs(spark, data_dir).table("forecast_log"), staged(spark, data_dir)
    )


_SCORED_FORECASTS_SQL = f"""
SELECT economy_id, meeting_date, model_name, actual_direction, forecast AS predicted_direction
FROM forecast_log
JOIN (SELECT economy_id, decision_date AS meeting_date,
             {direction_sql(signed_number_sql("rate_change"))} AS actual_direction
      FROM ({DECISION_STAGING_SQL})
      QUALIFY decision_id = max(decision_id) OVER (PARTITION BY economy_id, decision_date))
USING (economy_id, meeting_date)
WHERE actual_direction IS NOT NULL AND forecast IS NOT NULL
"""


def forecast_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return metrics.confusion(_scored(spark, data_dir))


FORECAST_CONFUSION_SQL = f"""
SELECT model_name, actual_direction, predicted_direction, count(*) AS forecast_count
FROM ({_SCORED_FORECASTS_SQL})
GROUP BY ALL
"""


def predicted_vs_actual_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted, actual and correct counts by model, year and direction."""
    forecasts_df = _scored(spark, data_dir).withColumn(
        "meeting_year", F.year("meeting_date")
    )
    return metrics.compute_class_counts(
        metrics.confusion(forecasts_df, ["meeting_year"]), ["meeting_year"]
    )


PREDICTED_VS_ACTUAL_BY_YEAR_SQL = f"""
SELECT model_name, year(meeting_date)::INT AS meeting_year, direction,
       count(*) FILTER (predicted_direction = direction) AS predicted_count,
       count(*) FILTER (actual_direction = direction) AS actual_count,
       count(*) FILTER (actual_direction = predicted_direction) AS correct_count
FROM (SELECT *, unnest(list_distinct([actual_direction, predicted_direction])) AS direction
      FROM ({_SCORED_FORECASTS_SQL}))
GROUP BY ALL
"""
_CLASS_SCORES_SQL = f"""
SELECT model_name, direction, sum(actual_count)::BIGINT AS support, sum(correct_count) AS correct,
       coalesce(correct / nullif(sum(predicted_count), 0), 0) AS p,
       coalesce(correct / nullif(support, 0), 0) AS r,
       coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
FROM ({PREDICTED_VS_ACTUAL_BY_YEAR_SQL})
GROUP BY model_name, direction
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, with macro and weighted averages."""
    return metrics.build_classification_report(
        forecast_confusion(spark, data_dir)
    ).drop("predicted_count", "correct_count")


CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS ({_CLASS_SCORES_SQL})
SELECT model_name, 'class' AS scope, direction AS class_label,
       p AS precision_score, r AS recall_score, f AS f1_score, support
FROM classes
UNION ALL
SELECT model_name, 'macro', 'all', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', 'all', wavg(p, support), wavg(r, support), wavg(f, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of evaluation metrics per model, including the majority-class baseline accuracy."""
    return metrics.compute_model_scores(forecast_confusion(spark, data_dir))


MODEL_SCORES_SQL = f"""
SELECT model_name, sum(support)::BIGINT AS forecast_count, sum(correct) / sum(support) AS accuracy,
       wavg(p, support) AS weighted_precision, wavg(r, support) AS weighted_recall,
       wavg(f, support) AS weighted_f1, max(support) / sum(support) AS majority_accuracy
FROM ({_CLASS_SCORES_SQL})
GROUP BY model_name
"""


def best_model_per_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the highest accuracy for each economy."""
    confusion_df = metrics.confusion(_scored(spark, data_dir), ["economy_id"])
    return metrics.select_best_models(confusion_df, ["economy_id"], MODEL_NAMES)


BEST_MODEL_PER_ECONOMY_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY economy_id) AS model_count
FROM (SELECT economy_id, model_name, count(*) AS forecast_count,
             count(*) FILTER (actual_direction = predicted_direction) / count(*) AS accuracy
      FROM ({_SCORED_FORECASTS_SQL}) GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY economy_id ORDER BY
    accuracy DESC, list_position([{sql_list(MODEL_NAMES)}], model_name) NULLS LAST, model_name) = 1
"""
