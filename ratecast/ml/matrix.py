"""Feature vector assembly and label encoding for MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_CLASSES = 100


def count_rows_per_class(df: DataFrame, label: str) -> dict[str, int]:
    """Return the row count of each class, sorted alphabetically by label."""
    class_counts = df.groupBy(label).count().limit(_MAX_CLASSES + 1).collect()
    if len(class_counts) > _MAX_CLASSES:
        raise ValueError(
            f"{label} has more than {_MAX_CLASSES} values and cannot be a class label"
        )
    return dict(sorted(class_counts))


def build_feature_vector(features: Sequence[str]) -> Column:
    """Assemble the columns into an unscaled dense vector. Nulls become NaN because vectors cannot hold null."""
    return array_to_vector(
        F.array(*(F.coalesce(name, F.lit(math.nan)) for name in features))
    )


def decode_label(labels: Sequence[str], index: Column) -> Column:
    """Return the label at a zero-based index."""
    return F.get(_label_array(labels), index.cast("int"))


@dataclass(frozen=True)
class TrainingMatrix:
    """Training rows with a `features` vector column and a `label` column holding the class's index in `labels`."""

    rows: DataFrame
    features: Sequence[str]
    labels: Sequence[str]
    row_count: int

    @classmethod
    def assemble(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        class_sizes: dict[str, int] | None = None,
    ) -> "TrainingMatrix":
        """Build the matrix, indexing classes alphabetically rather than by frequency.

        Pass `class_sizes`, if known, to avoid counting the rows.
        """
        class_sizes = class_sizes or count_rows_per_class(df, label)
        labels = sorted(class_sizes)
        label_index = (F.array_position(_label_array(labels), F.col(label)) - 1).cast(
            "double"
        )
        # The metadata saves MLlib a pass over the rows to count the classes.
        metadata = {"ml_attr": {"type": "nominal", "vals": labels}}
        encoded_df = df.select(
            "*",
            build_feature_vector(features).alias("features"),
            label_index.alias("label", metadata=metadata),
        )
        return cls(encoded_df, features, labels, sum(class_sizes.values()))


def _label_array(labels: Sequence[str]) -> Column:
    return F.lit(list(labels)).cast("array<string>")
