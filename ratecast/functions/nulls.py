"""Null-check predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return reduce(operator.and_, map(F.isnotnull, columns))
