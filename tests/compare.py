"""Helpers for order-insensitive DataFrame comparison and for checking queries against their SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from ratecast.sources.tables import SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "DOUBLE[]": "array<double>",
}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_nulls_first_key
    )


def assert_same_rows(df: DataFrame, expected, tolerance: float = 1e-9) -> None:
    """Assert that `df` has the expected rows, including duplicates, in any order. Floats may differ by `tolerance`."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_nulls_first_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as DuckDB returns for `sql` over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            part_files = [
                str(part)
                for part in (path.glob("*.parquet") if path.is_dir() else [path])
            ]
            if part_files:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet({part_files})"
                )
        relation = connection.sql(sql)
        expected_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types))
        assert_same_rows(df, relation.fetchall())


def mean_recall(pdf: pd.DataFrame, prediction_col: str) -> float:
    """Return the macro-averaged recall over the `actual_direction` classes."""
    return (
        (pdf[prediction_col] == pdf.actual_direction)
        .groupby(pdf.actual_direction)
        .mean()
        .mean()
    )


def _nulls_first_key(value):
    if isinstance(value, (tuple, list)):
        return 1, tuple(map(_nulls_first_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 7))
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
    return actual == expected
