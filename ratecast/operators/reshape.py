"""Helpers for reshaping DataFrames and renaming their columns."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def pivot_wide(
    df: DataFrame,
    key: Sequence[str],
    pivot_column: str,
    value_column: str,
    names_by_code: Mapping[str, str],
    prefer: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one row per key, with a column for each code in `names_by_code`. Other codes are ignored.

    If a key has several values for a code, the row that sorts highest by `prefer` is used, with ties broken
    by highest value. Without `prefer`, conflicting values fail the job.
    """

    def aggregate_code(code: str) -> Column:
        matches_code = F.col(pivot_column) == code
        if prefer is not None:
            return F.max(F.when(matches_code, F.struct(*prefer, value_column)))[
                value_column
            ]
        min_value = F.min(F.when(matches_code, F.col(value_column)))
        max_value = F.max(F.when(matches_code, F.col(value_column)))
        error_message = F.concat(
            F.lit(f"several values of {code} for "), F.to_json(F.struct(*key))
        )
        return F.when(min_value != max_value, F.raise_error(error_message)).otherwise(
            max_value
        )

    aggregates = (
        aggregate_code(code).alias(name) for code, name in names_by_code.items()
    )
    return (
        df.where(F.col(pivot_column).isin(*names_by_code))
        .groupBy(*key)
        .agg(*aggregates)
    )


def stack_rows(rows: Sequence[Mapping[str, Column]]) -> Column:
    """Return a generator expression that explodes one row into `rows`.

    Each output row is a `name: expression` mapping, and all must have the same names.
    """
    return F.inline(
        F.array(
            *(
                F.struct(*(expr.alias(name) for name, expr in row.items()))
                for row in rows
            )
        )
    )


def with_computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns, such as parsed text, so that each is evaluated once per row.

    Predicate pushdown copies an expression into every filter on its result, but a generator blocks this.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    computed_df = df.withColumns(dict(columns))
    return computed_df.select(
        *passthrough_columns, F.inline(F.array(F.struct(*columns)))
    ).select(*computed_df.columns)


def add_missing_columns(df: DataFrame, schema: str) -> DataFrame:
    """Add a null column for each field in `schema` that is missing from `df`."""
    missing_fields = [
        field for field in StructType.fromDDL(schema) if field.name not in df.columns
    ]
    return df.select(
        "*",
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ),
    )


def sanitise_column_name(name: str) -> str:
    """Replace '%' and '$' with '_' so that the name can be used in SQL without quoting."""
    return re.sub(r"[%$]", "_", name)


def sanitise_column_names(df: DataFrame) -> DataFrame:
    """Apply `sanitise_column_name` to every column, raising an error if the new names collide case-insensitively."""
    names = [sanitise_column_name(name) for name in df.columns]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"column names collide once made safe: {', '.join(duplicates)}"
        )
    return df.toDF(*names)
