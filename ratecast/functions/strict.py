"""Fail-fast wrapper around lenient parsers, for loads that must not silently ignore malformed values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_or_raise(parser: Callable[[Column], Column], text: Column) -> Column:
    """Return `parser(text)`, raising an error that includes the input if it is non-null and cannot be parsed."""
    parse_error = F.raise_error(
        F.concat(F.lit(f"{parser.__name__} cannot read: "), text)
    )
    return F.coalesce(parser(text), F.when(text.isNotNull(), parse_error))
