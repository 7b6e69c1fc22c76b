"""A fitted classifier bundled with the feature order and labels needed for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.nulls import all_not_null
from ratecast.ml.matrix import decode_label, build_feature_vector
from ratecast.ml.trees import TreeEnsemble
from ratecast.session import run_concurrently
from ratecast.storage import files

_MODEL_TYPES = {
    "logistic": LogisticRegressionModel,
    "forest": RandomForestClassificationModel,
    "boosted": GBTClassificationModel,
}
_MANIFEST_SCHEMA = "name string, features array<string>, labels array<string>, model_count int, is_binned boolean"


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier. `models` holds either a single multiclass model or one one-vs-rest model per label.

    `models` is empty if the training data had nothing to fit. The prediction is then the only label, or null
    if there are no labels.
    """

    name: str
    features: Sequence[str]
    labels: Sequence[str]
    models: Sequence[ProbabilisticClassificationModel | TreeEnsemble] = ()

    def predict(
        self, df: DataFrame, output: str, inputs: Sequence[str] | None = None
    ) -> DataFrame:
        """Add the predicted label as `output`, or null if any input is null. Ties are broken alphabetically.

        `inputs` overrides the feature columns and must be in the same order as `features`.
        """
        return (
            self._scored(df, inputs or self.features)
            .withColumn(output, self._likeliest())
            .drop("_chances")
        )

    def predict_with_chances(
        self, df: DataFrame, output: str, labels: Sequence[str]
    ) -> DataFrame:
        """Add the predicted label and a `p_<label>` probability for each of `labels` (0 if unseen in training)."""
        probability_cols = {
            f"p_{label}": (
                F.get("_chances", self.labels.index(label))
                if label in self.labels
                else F.lit(0.0)
            )
            for label in labels
        }
        return (
            self._scored(df, self.features)
            .withColumns({**probability_cols, output: self._likeliest()})
            .drop("_chances")
        )

    def importances(self) -> list[float]:
        """Return feature importances as normalised split gain, or all zeros if there are no splits."""
        if not self.models:
            return [0.0] * len(self.features)
        return (
            self.models[0].importances
            if self._is_binned
            else self.models[0].featureImportances.toArray().tolist()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to the directory at `path`, overwriting any existing one."""
        manifest = spark.range(1, numPartitions=1).select(
            F.lit(self.name).alias("name"),
            F.lit(list(self.features)).alias("features"),
            F.lit(list(self.labels)).cast("array<string>").alias("labels"),
            F.lit(len(self.models)).alias("model_count"),
            F.lit(self._is_binned).alias("is_binned"),
        )
        if self._is_binned:
            write_tasks = [
                partial(
                    files.write_text,
                    spark,
                    f"{path}/trees.json",
                    self.models[0].to_json(),
                )
            ]
        else:
            writers = (model.write().overwrite() for model in self.models)
            write_tasks = [
                partial(writer.save, f"{path}/model-{n}")
                for n, writer in enumerate(writers)
            ]
        run_concurrently(
            spark,
            partial(manifest.write.mode("overwrite").json, f"{path}/manifest"),
            *write_tasks,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a saved classifier from the directory at `path`."""
        if not files.exists(spark, f"{path}/manifest"):
            raise FileNotFoundError(f"no model has been saved under {path}")
        manifest = spark.read.schema(_MANIFEST_SCHEMA).json(f"{path}/manifest").first()
        if manifest.is_binned:
            models = [
                TreeEnsemble.from_json(files.read_text(spark, f"{path}/trees.json"))
            ]
        else:
            models = [
                _MODEL_TYPES[manifest.name].load(f"{path}/model-{n}")
                for n in range(manifest.model_count)
            ]
        return cls(manifest.name, manifest.features, manifest.labels, models)

    @property
    def _is_binned(self) -> bool:
        return any(isinstance(model, TreeEnsemble) for model in self.models)

    def _scored(self, df: DataFrame, inputs: Sequence[str]) -> DataFrame:
        """Add `_chances`, an array of per-label probabilities, or null if any input is null."""
        if self._is_binned:
            return df.withColumn(
                "_chances", F.when(all_not_null(inputs), self.models[0].chances(inputs))
            )
        scored_df = df.withColumn("_vector", build_feature_vector(inputs))
        outputs = []
        for n, model in enumerate(self.models):
            column_params = {
                model.featuresCol: "_vector",
                model.probabilityCol: f"_model_{n}",
            }
            scored_df = model.transform(
                scored_df,
                {**column_params, model.rawPredictionCol: "", model.predictionCol: ""},
            )
            outputs.append(vector_to_array(f"_model_{n}"))
        if len(outputs) > 1:
            one_vs_rest_scores = [F.get(output, 1) for output in outputs]
            probabilities = F.array(
                *(score / sum(one_vs_rest_scores) for score in one_vs_rest_scores)
            )
        else:
            probabilities = outputs[0] if outputs else F.array(F.lit(1.0))
        return scored_df.select(
            *df.columns, F.when(all_not_null(inputs), probabilities).alias("_chances")
        )

    def _likeliest(self) -> Column:
        return decode_label(
            self.labels, F.array_position("_chances", F.array_max("_chances")) - 1
        )
