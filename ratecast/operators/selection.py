"""Exact selection of the n smallest rows of a DataFrame without a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HISTOGRAM_BITS = 12


def build_smallest_n_condition(
    df: DataFrame, sort_keys: Sequence[Column], n: int
) -> Column:
    """Build a filter condition that matches exactly the first `n` rows of `df` by `sort_keys`.

    The keys must be non-null integers that together identify a row. Each pass builds a histogram of the
    remaining candidates with about 4,096 bins and narrows to the bin containing the n-th row, so only counts
    are shuffled or collected.
    """
    if n <= 0:
        return F.lit(False)
    if not sort_keys:
        raise ValueError("rows with equal keys lie on both sides of the cut")
    key = sort_keys[0].cast("long")
    tie_breakers = sort_keys[1:]
    low, high = -(2**63), 2**63 - 1
    while low < high:
        shift = max(0, (high - low).bit_length() - _HISTOGRAM_BITS)
        candidates_df = df.where(key.between(low, high))
        histogram_df = candidates_df.groupBy(F.shiftright(key, shift)).agg(
            F.count("*"), F.min(key), F.max(key)
        )
        for _, bin_count, low, high in sorted(histogram_df.collect()):
            if n <= bin_count:
                break
            n -= bin_count
        else:
            return F.lit(True)
        if n == bin_count:
            return key <= high
    return (key < low) | (
        (key == low) & build_smallest_n_condition(df.where(key == low), tie_breakers, n)
    )
