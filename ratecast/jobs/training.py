"""Training runs: compare three classifiers, publish the results and forecast with the best model.

Each experiment publishes under `models/<name>/`, so experiments never overwrite each other's tables. A run's tables,
model and forecasts are published atomically; until then, readers see the previous run.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.nulls import all_not_null
from ratecast.indicators import MEETING_LAGS
from ratecast.lake import Lake
from ratecast.ml import metrics
from ratecast.ml.classifier import Classifier
from ratecast.ml.experiment import LABEL, MEETINGS, YEARS, Experiment
from ratecast.ml.fitting import MODEL_NAMES, ModelSettings, compute_feature_importance
from ratecast.operators.ranking import latest_per_key
from ratecast.operators.reshape import stack_rows
from ratecast.plans import annual, mart
from ratecast.plans.decisions import DECISION_KEY
from ratecast.session import narrow_rows, run_concurrently
from ratecast.storage.parquet import overwrite
from ratecast.storage.tables import Table

log = logging.getLogger(__name__)

_FORECAST = (
    "economy_id long, run_date date, decision_id long, decision_date date, last_direction string, "
    "predicted_direction string, ahead_direction string"
)


class TrainingRun(NamedTuple):
    """The best classifier, and all examples with an `is_test` flag and each model's predictions on test rows."""

    best: Classifier
    rows: DataFrame


@dataclass(frozen=True)
class TrainingArtifacts:
    """The tables, model and forecasts in a training run's output directory."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a result table: scores, class_scores, confusion, importance, predictions or test_rows."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one of the run's tables and return the stored table."""
        return overwrite(df, f"{self.folder}/{name}")

    def model(self) -> Classifier:
        """Load the best classifier of a meeting run."""
        return Classifier.load(self.spark, f"{self.folder}/model")

    @property
    def forecasts(self) -> Table:
        """The best classifier's forecast per economy, which can be overwritten without retraining."""
        return Table(self.spark, f"{self.folder}/forecast", _FORECAST)


def get_meeting_artifacts(lake: Lake) -> TrainingArtifacts:
    """Return the artifacts of the latest completed meeting run."""
    return TrainingArtifacts(
        lake.spark, lake.training_runs(MEETINGS.name).current_copy()
    )


def get_annual_artifacts(lake: Lake) -> TrainingArtifacts:
    """Return the artifacts of the latest completed annual run."""
    return TrainingArtifacts(lake.spark, lake.training_runs(YEARS.name).current_copy())


def train_annual_models(
    lake: Lake, indicators: DataFrame, settings: ModelSettings = ModelSettings()
) -> TrainingRun:
    """Compare up/down classifiers on the annual indicators."""

    def train(folder: str) -> TrainingRun:
        return compare_models(
            TrainingArtifacts(lake.spark, folder),
            YEARS,
            annual.build_training_set(indicators),
            settings,
        )

    return lake.training_runs(YEARS.name).replace_with(train)


def train_meeting_models(
    lake: Lake, run_date: date, settings: ModelSettings = ModelSettings()
) -> TrainingRun:
    """Compare raise/hold/cut classifiers on the stored mart, save the best and forecast with it."""
    mart_rows = lake.decision_mart.read()

    def train(folder: str) -> TrainingRun:
        results = TrainingArtifacts(lake.spark, folder)
        run, _, latest_meetings = run_concurrently(
            lake.spark,
            partial(
                compare_models,
                results,
                MEETINGS,
                mart.training_set(mart_rows),
                settings,
            ),
            partial(quarantine_changes, lake, mart_rows),
            partial(
                results.save, "work/last-meetings", _get_latest_meetings(mart_rows)
            ),
        )
        run.best.save(lake.spark, f"{folder}/model")
        _forecast(results, latest_meetings, run_date)
        return run

    return lake.training_runs(MEETINGS.name).replace_with(train)


def quarantine_changes(lake: Lake, mart_rows: DataFrame) -> None:
    """Quarantine the mart rows excluded from training because their rate change is unparseable."""
    lake.save("quarantine/rate_changes", mart.find_unparseable_changes(mart_rows))


def compare_models(
    results: TrainingArtifacts,
    experiment: Experiment,
    training_set: DataFrame,
    settings: ModelSettings,
) -> TrainingRun:
    """Split the data, fit and evaluate the models, and write scores, per-class scores, importance and predictions."""

    def materialise(df: DataFrame, name: str) -> DataFrame:
        return results.save(f"work/{name}", df)

    split = experiment.split(
        experiment.examples(training_set, materialise), settings.seed
    )
    classifiers = experiment.fit(split, settings, store=materialise)

    test_rows = split.where("is_test")
    for name, classifier in classifiers.items():
        test_rows = classifier.predict(test_rows, f"{name}_direction")
    with narrow_rows(results.spark):
        test_rows = results.save("test_rows", test_rows)
    model_predictions = [
        {"model_name": F.lit(name), "predicted_direction": F.col(f"{name}_direction")}
        for name in classifiers
    ]
    confusion_matrix = results.save(
        "confusion",
        metrics.confusion(test_rows.select(LABEL, stack_rows(model_predictions))),
    )
    best_score = metrics.select_best_models(confusion_matrix, [], MODEL_NAMES).first()
    best = classifiers[best_score.model_name or MODEL_NAMES[0]]
    log.info(
        "Best %s model: %s, with test accuracy %s",
        experiment.name,
        best.name,
        best_score.accuracy,
    )

    best_name = F.lit(best.name)
    best_prediction = F.col(f"{best.name}_direction").alias("predicted_direction")
    input_columns = (*experiment.context, *experiment.features)
    tables = {
        "scores": metrics.compute_model_scores(confusion_matrix),
        "class_scores": metrics.build_classification_report(
            confusion_matrix
        ).withColumn("is_best", F.col("model_name") == best_name),
        "importance": compute_feature_importance(results.spark, classifiers["forest"]),
        "predictions": test_rows.select(
            *input_columns, best_name.alias("model_name"), best_prediction, LABEL
        ),
    }
    run_concurrently(
        results.spark,
        *(partial(results.save, name, table) for name, table in tables.items()),
    )

    all_rows = test_rows.unionByName(
        split.where(~F.col("is_test")), allowMissingColumns=True
    )
    result_columns = ("is_test", LABEL, *(f"{name}_direction" for name in classifiers))
    return TrainingRun(
        best,
        all_rows.select(
            *experiment.context,
            *result_columns,
            best_name.alias("best_model"),
            best_prediction,
        ),
    )


def forecast_next_decisions(lake: Lake, run_date: date) -> DataFrame:
    """Overwrite the forecast table by scoring each economy's latest complete meeting with the stored model.

    `predicted_direction` is predicted from that row's lagged features. `ahead_direction` is predicted from its
    current features, which become the lagged features of the next meeting.
    """
    return _forecast(
        get_meeting_artifacts(lake),
        _get_latest_meetings(lake.decision_mart.read()),
        run_date,
    )


def predict_next_meeting(
    model: Classifier, meetings: DataFrame, output: str
) -> DataFrame:
    """Add an `output` column with the model's prediction for the meeting after each row."""
    return model.predict(
        meetings, output, [MEETING_LAGS[lag] for lag in model.features]
    )


def score_mart(lake: Lake) -> DataFrame:
    """Score every mart row with the stored model. `predicted_direction` is null unless the row is `scorable`."""
    model = get_meeting_artifacts(lake).model()
    rows = lake.decision_mart.read().withColumn(
        "scorable", all_not_null(model.features)
    )
    return model.predict(rows, "predicted_direction")


def _get_latest_meetings(mart_rows: DataFrame) -> DataFrame:
    """Return each economy's latest complete meeting, with only the columns needed for forecasting."""
    columns = (
        *DECISION_KEY,
        "mart_index",
        "direction",
        *MEETING_LAGS,
        *MEETING_LAGS.values(),
    )
    return latest_per_key(
        mart.training_set(mart_rows).select(*columns), ["economy_id"], ["mart_index"]
    )


def _forecast(
    results: TrainingArtifacts, latest_meetings: DataFrame, run_date: date
) -> DataFrame:
    model = results.model()
    predictions = predict_next_meeting(
        model, model.predict(latest_meetings, "predicted_direction"), "ahead_direction"
    )
    results.forecasts.replace(
        predictions.withColumns(
            {"run_date": F.lit(run_date), "last_direction": F.col("direction")}
        )
    )
    return results.forecasts.read()
