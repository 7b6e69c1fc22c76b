"""Definitions of the meeting and annual experiments, and their training pipeline."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.indicators import ANNUAL_LAGS, MEETING_LAGS
from ratecast.ml.classifier import Classifier
from ratecast.ml.fitting import MODEL_NAMES, ModelSettings, fit_classifiers
from ratecast.ml.smote import oversample
from ratecast.ml.split import random_split
from ratecast.operators.ordered import with_position
from ratecast.operators.slicing import Slicing
from ratecast.session import narrow_rows
from ratecast.storage.scratch import materialize

LABEL = "actual_direction"

# Writes an intermediate DataFrame under the given name and returns the materialized result.
MaterializeFn = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class Experiment:
    """A classification experiment. `context` columns identify rows in reports; only `features` are model inputs.

    `key` must be unique and non-null. `identify` adds it to the examples if it is not part of `context`.
    """

    name: str
    key: tuple[str, ...]
    context: tuple[str, ...]
    features: tuple[str, ...]
    test_share: float
    balance: bool
    identify: Callable[[DataFrame, MaterializeFn], DataFrame] = (
        lambda examples, _store: examples
    )

    def examples(
        self, training_set: DataFrame, store: MaterializeFn = materialize
    ) -> DataFrame:
        """Select the columns the experiment needs and materialize them, since they are scanned many times."""
        label = F.col("direction").alias(LABEL)
        return self.identify(
            store(
                training_set.select(*self.context, *self.features, label), "examples"
            ),
            store,
        )

    def split(self, examples: DataFrame, seed: int) -> DataFrame:
        """Add an `is_test` column that flags a random `test_share` fraction of the examples."""
        return random_split(examples, self.key, self.test_share, seed)

    def fit(
        self,
        split: DataFrame,
        settings: ModelSettings,
        names: Sequence[str] = MODEL_NAMES,
        store: MaterializeFn = materialize,
    ) -> dict[str, Classifier]:
        """Fit classifiers on the training split. `is_test` rows are excluded from both oversampling and fitting."""
        train_df = split.where(~F.col("is_test"))
        key = self.key
        class_sizes = None
        with narrow_rows(split.sparkSession):
            if self.balance:
                (id_column,) = self.key
                balanced = oversample(
                    train_df,
                    id_column=id_column,
                    label=LABEL,
                    features=self.features,
                    seed=settings.seed,
                )
                train_df = store(balanced.rows.drop("neighbour_id", "gap"), "balanced")
                key, class_sizes = ("base_id", "copy_no"), balanced.sizes
            return fit_classifiers(
                train_df,
                key=key,
                features=self.features,
                label=LABEL,
                settings=settings,
                names=names,
                class_sizes=class_sizes,
            )


def _with_example_id(meetings: DataFrame, store: MaterializeFn) -> DataFrame:
    """Set `example_id` to `decision_id`, or if that is null, to a sequential id above the maximum, in mart order."""
    decision_id = F.col("decision_id")
    max_id, null_id_count = meetings.agg(
        F.max(decision_id), F.count_if(decision_id.isNull())
    ).first()
    existing_id_df = meetings.where(decision_id.isNotNull()).withColumn(
        "example_id", decision_id
    )
    if not null_id_count:
        return existing_id_df
    missing_id_df = meetings.where(decision_id.isNull())
    slicing = Slicing.measure(missing_id_df, [], ["economy_id", "mart_index"])
    numbered_df = slicing.apply(
        missing_id_df, partial(with_position, name="example_id")
    )
    generated_id_df = numbered_df.withColumn(
        "example_id", F.col("example_id") + (max_id or 0) + 1
    )
    return existing_id_df.unionByName(store(generated_id_df, "numbered-examples"))


MEETINGS = Experiment(
    name="meeting",
    key=("example_id",),
    context=("decision_id", "economy_id", "decision_date", "mart_index"),
    features=tuple(MEETING_LAGS),
    test_share=0.2,
    balance=True,
    identify=_with_example_id,
)
YEARS = Experiment(
    name="annual",
    key=("country_id", "obs_year"),
    context=("country_id", "obs_year"),
    features=tuple(ANNUAL_LAGS),
    test_share=0.5,
    balance=False,
)
