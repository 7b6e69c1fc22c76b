"""Parse numbers from scraped text and format them for display. Missing values are always represented as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts '1d', 'NaN' and hexadecimal floats. These are invalid in source data.
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null. Supports Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and surrounding spaces. Return null otherwise."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def parse_signed(text: Column) -> Column:
    """Remove all plus signs and apply `parse_number`. Rate changes are quoted as '+0.25'."""
    return parse_number(F.replace(text, F.lit("+"), F.lit("")))


def is_range(text: Column) -> Column:
    """Return whether a rate is quoted as a range, such as '4.00 to 4.50'. Null input returns false."""
    return F.coalesce(text.contains("to"), F.lit(False))


def range_midpoint(text: Column) -> Column:
    """Return the midpoint of an 'a to b' range, or the parsed number if the text is not a range."""
    bounds = F.split(text, " to ")
    midpoint = parse_number(F.get(bounds, 0)) / 2 + parse_number(F.get(bounds, 1)) / 2
    return F.when(~is_range(text), parse_number(text)).when(
        F.size(bounds) == 2, midpoint
    )


def percent_growth(value: Column, base: Column) -> Column:
    """Return the percentage change from `base` to `value`, or null if `base` is zero."""
    return (F.try_divide(value, base) - 1) * 100


def round_metric(value: Column) -> Column:
    """Round half to even at two decimals. Rounding to nine first keeps floating-point error from breaking ties."""
    return F.bround(F.round(value, 9), 2)


def format_percent(value: Column) -> Column:
    """Format a metric as a percentage for the dashboard, e.g. '-1.50%'."""
    return F.when(value.isNotNull(), F.format_string("%.2f%%", round_metric(value)))
