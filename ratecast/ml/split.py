"""Train/test splits with an exact test fraction. Both splits scan `df` a few times and never shuffle it."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.operators.selection import build_smallest_n_condition


def random_split(
    df: DataFrame, key: Sequence[str], test_fraction: float, seed: int
) -> DataFrame:
    """Add an `is_test` flag for a random `test_fraction` of the rows, rounded up.

    Rows are sampled by a hash of their unique `key`, so the split does not depend on row order or partitioning.
    """
    sort_keys = [F.xxhash64(F.lit(seed), F.lit(salt), *key) for salt in range(2)]
    return df.withColumn(
        "is_test",
        build_smallest_n_condition(
            df, sort_keys, _compute_test_size(df.count(), test_fraction)
        ),
    )


def chronological_split(
    df: DataFrame, date_column: str, id_column: str, test_fraction: float
) -> DataFrame:
    """Add an `is_test` flag for the latest `test_fraction` of the rows, rounded up, ordered by date and then ID."""
    row_count = df.count()
    is_train = build_smallest_n_condition(
        df,
        [F.unix_date(date_column), F.col(id_column)],
        row_count - _compute_test_size(row_count, test_fraction),
    )
    return df.withColumn("is_test", ~is_train)


def _compute_test_size(row_count: int, test_fraction: float) -> int:
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    # Use exact arithmetic, since floating-point error can push a whole-number product up to the next integer.
    return math.ceil(row_count * Fraction(str(test_fraction)))
