"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The model is fitted on a bounded sample of the labelled documents and scores each document using only its full text.
Scoring returns one row per input row, including duplicates and null ids, and treats null text as empty.
Null labels are ignored, and conflicting labels resolve to toxic. If the labels do not contain both classes, no model
is trained: every document is scored with the fraction of toxic labels, or 0 if there are no labels.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.corpus import stored
from ratecast.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    learn_lexicon,
    with_features,
)

_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class ToxicitySettings:
    """`max_labelled` caps the sample size and `max_terms` the lexicon size. One fold is held out for calibration."""

    max_labelled: int = 20_000
    max_terms: int = 20_000
    folds: int = 5
    trees: int = 30
    depth: int = 3
    step: float = 0.2
    min_leaf_share: float = 0.005
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """Model returned by `fit_toxicity`. Only `toxic_share` is set if the labels did not contain both classes."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id, score`, where `score` is the calibrated probability that the text is toxic."""
        return self._score(docs, F.col("doc_id")).toDF("doc_id", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter `docs` to rows scoring below `threshold`, preserving all columns. Uses one scan and no shuffle."""
        return (
            self._score(docs, F.struct("*"))
            .where(F.col("score") < threshold)
            .select("carried.*")
        )

    def _score(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        if self.trees is None:
            return docs.select(
                passthrough_col.alias("carried"), F.lit(self.toxic_share).alias("score")
            )
        features = _with_feature_vector(
            docs.select(
                passthrough_col.alias("carried"), "text", F.lit(-1).alias("fold")
            ),
            self.lexicon,
        )
        calibrated_df = self.calibration.transform(
            _with_raw_score(features, self.trees)
        )
        # The isotonic curve has flat regions, so blend in a small fraction of the raw score to break ties.
        return calibrated_df.select(
            "carried",
            ((999 * F.col("score") + F.col("raw_score")) / 1000).alias("score"),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the lexicon, boosted trees and calibration. `labels` has columns `doc_id` and `toxic` (0 or 1)."""
    examples = stored(
        _sample_training_data(docs, labels, settings), "toxicity-examples"
    )
    num_examples, toxic_share = examples.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()
    if toxic_share in (0, 1):
        return ToxicityModel(toxic_share)
    lexicon = learn_lexicon(examples, settings.folds, toxic_share, settings.max_terms)
    features = stored(
        _with_feature_vector(examples, lexicon).select(
            "example", "fold", "label", "features"
        ),
        "toxicity-features",
    )

    # A very small sample may fall entirely into the calibration fold; in that case, train on that fold too.
    train_df = features.where(F.col("fold") > 0)
    train_df = features if train_df.isEmpty() else train_df
    gbt = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step,
        minWeightFractionPerNode=settings.min_leaf_share,
        maxBins=256,
        seed=settings.seed,
    )
    gbt_model = gbt.fit(
        train_df.coalesce(
            math.ceil(num_examples / _ROWS_PER_TASK)
        ).sortWithinPartitions("example")
    )

    # Anchor points on y = x keep the calibrated score close to the raw score where held-out data is sparse.
    anchor_df = docs.sparkSession.range(11, numPartitions=1).select(
        F.col("id") / 10, F.col("id") / 10
    )
    calibration_df = (
        _with_raw_score(features.where(F.col("fold") == 0), gbt_model)
        .select("raw_score", "label")
        .union(anchor_df)
    )
    calibration = IsotonicRegression(
        featuresCol="raw_score", predictionCol="score"
    ).fit(calibration_df)
    return ToxicityModel(toxic_share, lexicon, gbt_model, calibration)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample up to `max_labelled` ids by hash and return `example, text, label, fold`, deduplicated by text."""
    valid_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id"
    ).limit(settings.max_labelled)
    labelled_texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).join(F.broadcast(sampled_labels), "doc_id")
    examples = labelled_texts.groupBy(F.xxhash64("text").alias("example")).agg(
        F.first("text").alias("text"), F.max("label").alias("label")
    )
    return examples.withColumn(
        "fold", F.pmod("example", F.lit(settings.folds)).cast("int")
    )


def _with_feature_vector(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    return with_features(df, lexicon).withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )


def _with_raw_score(
    features: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(features).withColumn(
        "raw_score", vector_to_array(F.col("probability"))[1]
    )
