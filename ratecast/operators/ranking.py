"""Select the first or last rows per key, with a map-side reduction before the shuffle."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order`, with its nulls preserved, plus any per-key `aggregates`."""
    sort_columns = [name for name in dict.fromkeys(order) if name not in key]
    value_columns = [name for name in df.columns if name not in (*key, *sort_columns)]
    if sort_columns and not any(
        re.search("map<|variant", dtype) for _, dtype in df.dtypes
    ):
        # Comparing whole rows avoids sorting and shuffling the `order` columns twice.
        latest_row = F.max(F.struct(*sort_columns, *value_columns))
    else:
        latest_row = F.max_by(F.struct(*sort_columns, *value_columns), F.struct(*order))
    latest_df = df.groupBy(*key).agg(
        latest_row.alias("_winner"),
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return latest_df.select(*key, "_winner.*", *aggregates).select(
        *df.columns, *aggregates
    )


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `n` rows per key by `order`, numbered from 1 in `rank_column`."""
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked_df.where(F.col(rank_column) <= n)


def last_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the last `n` rows per key by `order`, numbered from 1 in ascending order in `rank_column`."""
    last_n_df = top_n_per_key(df, key, [F.desc(name) for name in order], n, rank_column)
    return last_n_df.withColumn(
        rank_column,
        F.max(rank_column).over(Window.partitionBy(*key)) - F.col(rank_column) + 1,
    )
