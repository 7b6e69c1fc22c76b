"""Queries for feature preparation, classifier training and inference."""

from dataclasses import replace
from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.indicators import ANNUAL_LAGS, MEETING_LAGS
from ratecast.jobs import monthly, reports, training
from ratecast.lake import Lake
from ratecast.ml import fitting
from ratecast.ml.classifier import Classifier
from ratecast.ml.experiment import LABEL, MEETINGS
from ratecast.ml.fitting import ModelSettings
from ratecast.ml.group_logistic import fit_logistic_per_group
from ratecast.ml.matrix import TrainingMatrix, count_rows_per_class, decode_label
from ratecast.ml.smote import oversample
from ratecast.ml.split import chronological_split, random_split
from ratecast.operators.neighbours import with_nearest_neighbours
from ratecast.plans.decisions import DECISION_KEY
from ratecast.queries.annual import annual_features, read_annual_indicators
from ratecast.queries.marts import (
    DECISION_TRAINING_SET_SQL,
    build_labelled_meetings,
    create_lake_with_mart,
)
from ratecast.session import narrow_rows, configure_session
from ratecast.sources.tables import Inputs

RUN_DATE = date(2026, 6, 1)
DIRECTIONS = ("cut", "hold", "raise")
DEFAULT_SETTINGS = ModelSettings()


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return MEETINGS.examples(build_labelled_meetings(spark, data_dir))


def _split_and_fit(
    spark: SparkSession, data_dir: str, name: str, settings: ModelSettings
) -> tuple[DataFrame, Classifier]:
    split_df = MEETINGS.split(_load_examples(spark, data_dir), settings.seed)
    return split_df, MEETINGS.fit(split_df, settings, [name])[name]


def create_trained_lake(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings,
    run_date: date = RUN_DATE,
) -> Lake:
    """Create a scratch lake and train the meeting models in it, for queries that read the training artifacts."""
    lake = create_lake_with_mart(spark, data_dir)
    training.train_meeting_models(lake, run_date, settings)
    return lake


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meeting model inputs: an ordered array of six lagged features and the encoded and decoded label."""
    matrix = TrainingMatrix.assemble(
        _load_examples(spark, data_dir), MEETINGS.features, LABEL
    )
    return matrix.rows.select(
        "decision_id",
        vector_to_array("features").alias("features"),
        F.col(LABEL).alias("direction"),
        F.col("label").cast("int"),
        decode_label(matrix.labels, F.col("label")).alias("decoded_direction"),
    )


FEATURE_MATRIX_SQL = f"""
SELECT decision_id, [{", ".join(MEETING_LAGS)}] AS features, direction,
       (dense_rank() OVER (ORDER BY direction) - 1)::INT AS label, direction AS decoded_direction
FROM ({DECISION_TRAINING_SET_SQL})
"""


def random_holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = MEETINGS.test_share,
    seed: int = DEFAULT_SETTINGS.seed,
) -> DataFrame:
    """Flag an exact, reproducible random fraction of the meetings as the test set."""
    split_df = random_split(
        _load_examples(spark, data_dir), MEETINGS.key, test_share, seed
    )
    return split_df.select(*DECISION_KEY, F.col(LABEL).alias("direction"), "is_test")


def class_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each meeting's `k` nearest neighbours within the same economy and class."""
    neighbours_df = with_nearest_neighbours(
        _load_examples(spark, data_dir),
        by=["economy_id", LABEL],
        id_column="decision_id",
        features=MEETINGS.features,
        k=k,
    )
    return neighbours_df.select(
        "*", F.posexplode("neighbours").alias("position", "neighbour")
    ).select(
        "decision_id",
        (F.col("position") + 1).alias("place"),
        "economy_id",
        F.col(LABEL).alias("direction"),
        F.col("neighbour.id").alias("neighbour_id"),
        "neighbour.squared_distance",
    )


_DISTANCE_SQL = " + ".join(
    f"(a.{name} - b.{name}) * (a.{name} - b.{name})" for name in MEETING_LAGS
)
CLASS_NEIGHBOURS_SQL = f"""
WITH examples AS MATERIALIZED ({DECISION_TRAINING_SET_SQL})
SELECT decision_id, row_number() OVER (PARTITION BY decision_id ORDER BY squared_distance, neighbour_id)::INT AS place,
       economy_id, direction, neighbour_id, squared_distance
FROM (SELECT a.decision_id, economy_id, direction, b.decision_id AS neighbour_id,
             round({_DISTANCE_SQL}, 9) AS squared_distance
      FROM examples a JOIN examples b USING (economy_id, direction)
      WHERE a.decision_id <> b.decision_id)
QUALIFY place <= 5
"""


def smote_balance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SETTINGS.seed
) -> DataFrame:
    """Return all meetings plus the synthetic SMOTE samples that balance the three direction classes."""
    examples_df = _load_examples(spark, data_dir).withColumnRenamed(LABEL, "direction")
    features = MEETINGS.features
    balanced = oversample(
        examples_df,
        id_column="decision_id",
        label="direction",
        features=features,
        seed=seed,
    )
    return balanced.rows.withColumn("features", F.array(*features)).drop(*features)


def decision_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multinomial logistic regression to convergence on all meetings and return their class probabilities."""
    examples_df = _load_examples(spark, data_dir)
    settings = replace(
        DEFAULT_SETTINGS, logistic_iterations=1000, logistic_tolerance=1e-9
    )
    classifiers = fitting.fit_classifiers(
        examples_df,
        key=MEETINGS.key,
        features=MEETINGS.features,
        label=LABEL,
        settings=settings,
        names=["logistic"],
    )
    scored_df = classifiers["logistic"].predict_with_chances(
        examples_df, "predicted_direction", DIRECTIONS
    )
    return scored_df.select(
        "decision_id",
        LABEL,
        *(f"p_{direction}" for direction in DIRECTIONS),
        "predicted_direction",
    )


def decision_forest(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict class probabilities for every meeting with a random forest fitted on the balanced training set."""
    split_df, forest = _split_and_fit(spark, data_dir, "forest", settings)
    input_df = split_df.select("decision_id", "is_test", LABEL, *forest.features)
    return forest.predict_with_chances(
        input_df, "predicted_direction", DIRECTIONS
    ).drop(*forest.features)


def decision_boosted_trees(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict every meeting's direction with boosted trees fitted on the balanced training set."""
    split_df, model = _split_and_fit(spark, data_dir, "boosted", settings)
    return model.predict(split_df, "predicted_direction").select(
        "decision_id", "is_test", LABEL, "predicted_direction"
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the six lagged features by random forest feature importance."""
    _, forest = _split_and_fit(spark, data_dir, "forest", settings)
    return fitting.compute_feature_importance(spark, forest).drop("model_name")


def chronological_holdout(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the latest meetings with a random forest fitted on earlier ones, alongside a majority-class baseline."""
    split_df = chronological_split(
        _load_examples(spark, data_dir),
        "decision_date",
        "decision_id",
        MEETINGS.test_share,
    )
    forest = MEETINGS.fit(split_df, settings, ["forest"])["forest"]
    class_counts = count_rows_per_class(split_df.where(~F.col("is_test")), LABEL)
    majority_class = F.lit(max(class_counts, key=class_counts.get, default=None)).cast(
        "string"
    )
    return forest.predict(split_df.where("is_test"), "predicted_direction").select(
        *DECISION_KEY,
        LABEL,
        majority_class.alias("baseline_direction"),
        "predicted_direction",
    )


def decision_training_run(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the three meeting models and return all examples, each model's test predictions and the best model."""
    return training.train_meeting_models(
        create_lake_with_mart(spark, data_dir), RUN_DATE, settings
    ).rows.drop("mart_index")


def decision_predictions(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a meeting training run's published predictions: test rows with mart index, actual and predicted label."""
    return training.get_meeting_artifacts(
        create_trained_lake(spark, data_dir, settings)
    ).table("predictions")


def decision_class_report(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each meeting model's test-set classification report for cuts, holds and raises."""
    report_df = training.get_meeting_artifacts(
        create_trained_lake(spark, data_dir, settings)
    ).table("class_scores")
    count_cols = ("support", "predicted_count", "correct_count")
    metric_cols = ("precision_score", "recall_score", "f1_score")
    return report_df.select(
        "model_name", "scope", "class_label", *count_cols, *metric_cols, "is_best"
    )


def next_decision_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return each economy's forecast from the best model after a save/load round trip."""
    return training.get_meeting_artifacts(
        create_trained_lake(spark, data_dir, settings, run_date)
    ).forecasts.read()


def stored_model_scoring(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score the full mart with both the persisted model and the original in-memory model."""
    lake = create_lake_with_mart(spark, data_dir)
    original_model = training.train_meeting_models(lake, RUN_DATE, settings).best
    scored_df = original_model.predict(training.score_mart(lake), "original_direction")
    predictions_df = scored_df.select(
        *DECISION_KEY, "scorable", "predicted_direction", "original_direction"
    )
    with narrow_rows(spark):
        return lake.save("work/scored-mart", predictions_df)


def dashboard_model_report(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the dashboard's model panels after a training run: metrics, feature importance and forecasts."""
    return reports.build_model_report(create_trained_lake(spark, data_dir, settings))


def annual_training_run(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the three annual models and return all examples, each model's test predictions and the best model."""
    return training.train_annual_models(
        Lake.scratch(spark), read_annual_indicators(spark, data_dir), settings
    ).rows


def annual_predictions(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return an annual training run's published predictions: test rows with features, actual and predicted label."""
    lake = Lake.scratch(spark)
    training.train_annual_models(
        lake, read_annual_indicators(spark, data_dir), settings
    )
    return training.get_annual_artifacts(lake).table("predictions").drop("model_name")


def annual_model_report(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return an annual training run's published metrics and feature importance, with the underlying test counts."""
    lake = Lake.scratch(spark)
    training.train_annual_models(
        lake, read_annual_indicators(spark, data_dir), settings
    )
    return reports.build_annual_model_report(lake)


def annual_logistic_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a binary (up/down) logistic regression per country and return the coefficients."""
    weight_to_feature = {f"w_{lag.removesuffix('_lag1')}": lag for lag in ANNUAL_LAGS}
    return fit_logistic_per_group(
        annual_features(spark, data_dir),
        "country_id",
        weight_to_feature,
        F.col("direction") == "up",
    )


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the full scheduled pipeline for `run_date` and summarise the marts per country and economy."""
    lake = Lake.scratch(spark)
    inputs = Inputs(configure_session(spark), data_dir)
    monthly.run_monthly_refresh(
        lake, inputs, inputs.table("rate_decisions"), run_date, settings
    )
    return monthly.summarise_marts(lake)
