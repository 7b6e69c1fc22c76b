"""Many-to-one joins, and the corrections and change detection built on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to `lookup_df`, which has few rows per key.

    Spark broadcasts `lookup_df` if it is small enough, and otherwise splits skewed keys across several
    tasks. It skips this skew optimisation when an aggregate before or after the join shares the join's
    partitioning. Adding a hash of the key to the join keys gives the join its own shuffle.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in on)
    ).alias("_key_hash")
    joined_df = df.select("*", key_hash).join(
        lookup_df.select("*", key_hash), ["_key_hash", *on], how
    )
    lookup_columns = [
        name for name in joined_df.columns if name not in (*df.columns, "_key_hash")
    ]
    return joined_df.select(*df.columns, *lookup_columns)


def apply_corrections(
    df: DataFrame,
    corrections_df: DataFrame,
    on: Sequence[str],
    flag_column: str = "patched",
) -> DataFrame:
    """Overwrite values from `corrections_df`, which has one row per key; `flag_column` marks the matched rows.

    A null in a correction keeps the existing value, and corrections for unmatched keys are ignored.
    """
    value_columns = [name for name in corrections_df.columns if name not in on]
    joined_df = lookup_join(
        df,
        corrections_df.select(*on, F.struct(*value_columns).alias("_fix")),
        on,
        "left",
    )
    corrected_columns = {
        name: F.coalesce(F.col("_fix")[name], F.col(name)) for name in value_columns
    }
    return joined_df.withColumns(
        {**corrected_columns, flag_column: F.col("_fix").isNotNull()}
    ).drop("_fix")


def with_change_kind(
    after_df: DataFrame,
    before_df: DataFrame,
    key: Sequence[str],
    changed_label: str = "updated",
) -> DataFrame:
    """Add `change_kind` ('inserted', `changed_label` or 'unchanged'), comparing only the columns in `before_df`."""
    values = F.struct(*(name for name in before_df.columns if name not in key))
    joined_df = after_df.join(
        before_df.select(*key, values.alias("_before")), list(key), "left"
    )
    old_values = F.col("_before")
    change_kind = (
        F.when(old_values.isNull(), "inserted")
        .when(old_values != values, changed_label)
        .otherwise("unchanged")
    )
    return joined_df.select(*after_df.columns, change_kind.alias("change_kind"))
