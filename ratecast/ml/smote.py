"""SMOTE: synthetic minority oversampling (Chawla, Bowyer, Hall and Kegelmeyer, JAIR 16, 2002)."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.ml.matrix import count_rows_per_class
from ratecast.operators.joins import lookup_join
from ratecast.operators.neighbours import with_nearest_neighbours
from ratecast.operators.selection import build_smallest_n_condition
from ratecast.session import run_concurrently

log = logging.getLogger(__name__)


class OversamplingResult(NamedTuple):
    """The oversampled rows, the classes skipped for having only one row, and the resulting class sizes."""

    rows: DataFrame
    too_small: list[str]
    sizes: dict[str, int]


def oversample(
    df: DataFrame,
    *,
    id_column: str,
    label: str,
    features: Sequence[str],
    seed: int,
    k: int = 5
) -> OversamplingResult:
    """Oversample each class to the majority class size by interpolating between rows and their `k` nearest neighbours.

    The output has `base_id`, `copy_no`, the label, `neighbour_id`, `gap` and the features; original rows have
    `copy_no` 0. Synthetic rows are distributed evenly across base rows. Every random choice is a hash of the
    seed and the synthetic row's key, so task retries produce the same rows. `df` is scanned several times.
    """
    original_df = df.select(
        F.col(id_column).cast("long").alias("base_id"),
        F.lit(0).cast("long").alias("copy_no"),
        label,
        F.lit(None).cast("long").alias("neighbour_id"),
        F.lit(None).cast("double").alias("gap"),
        *features,
    )
    class_sizes = count_rows_per_class(df, label)
    target_size = max(class_sizes.values(), default=0)
    minority_sizes = {
        name: size for name, size in class_sizes.items() if 1 < size < target_size
    }
    singleton_classes = [
        name for name, size in class_sizes.items() if size == 1 < target_size
    ]
    if singleton_classes:
        log.warning(
            "Classes with a single row cannot be oversampled: %s",
            ", ".join(singleton_classes),
        )
    if not minority_sizes:
        return OversamplingResult(original_df, singleton_classes, class_sizes)

    minority_df = original_df.where(F.col(label).isin(*minority_sizes)).select(
        "base_id", label, *features
    )
    base_df, *class_copy_counts = run_concurrently(
        df.sparkSession,
        partial(
            with_nearest_neighbours,
            minority_df,
            by=[label],
            id_column="base_id",
            features=features,
            k=k,
        ),
        *(
            partial(_share, minority_df, F.col(label) == name, size, target_size, seed)
            for name, size in minority_sizes.items()
        ),
    )
    copy_count = F.coalesce(*class_copy_counts)
    copies_df = base_df.where(copy_count > 0).withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), copy_count))
    )
    neighbour_index = F.floor(
        _deterministic_uniform(seed, "neighbour") * F.size("neighbours")
    ).cast("int")
    sampled_df = copies_df.withColumns(
        {
            "neighbour_id": F.get("neighbours", neighbour_index).id,
            "gap": _deterministic_uniform(seed, "gap"),
        }
    )
    neighbour_df = minority_df.select(
        F.col("base_id").alias("neighbour_id"), F.struct(*features).alias("end")
    )
    interpolated = {
        name: F.col(name) + F.col("gap") * (F.col("end")[name] - F.col(name))
        for name in features
    }
    synthetic_df = lookup_join(sampled_df, neighbour_df, ["neighbour_id"]).withColumns(
        interpolated
    )
    oversampled_df = original_df.unionByName(synthetic_df.select(*original_df.columns))
    return OversamplingResult(
        oversampled_df,
        singleton_classes,
        class_sizes | dict.fromkeys(minority_sizes, target_size),
    )


def _share(
    members: DataFrame, in_class: Column, size: int, target: int, seed: int
) -> Column:
    """Return the number of synthetic rows per base row of a class. A seeded hash picks which rows get one extra."""
    min_copies, remainder = divmod(target - size, size)
    sort_keys = [F.xxhash64(F.lit(seed), F.lit("turn"), "base_id"), F.col("base_id")]
    return F.when(
        in_class,
        build_smallest_n_condition(members.where(in_class), sort_keys, remainder).cast(
            "long"
        )
        + min_copies,
    )


def _deterministic_uniform(seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1) determined by the seed, the salt and the synthetic row's key."""
    return (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(salt), "base_id", "copy_no"), 11
        )
        / 2.0**53
    )
