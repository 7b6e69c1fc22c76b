"""Declarative not-null checks on the source tables of the modelled layer."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.indicators import SERIES
from ratecast.lake import Lake
from ratecast.operators.quality import run_not_null_checks
from ratecast.sources.tables import Inputs


class NotNullCheck(NamedTuple):
    """A not-null constraint on a table's columns. If `series` is set, each series is checked as a separate source."""

    table: str
    columns: tuple[str, ...]
    series: tuple[str, ...] = ()


NOT_NULL_CHECKS = (
    NotNullCheck("annual_indicators", ("obs_year", "indicator_id", "countryiso3code")),
    NotNullCheck("rate_decisions", ("date_text", "cash_rate_text")),
    NotNullCheck("observations", ("date_ns", "measure_1", "measure_2"), tuple(SERIES)),
)


class ChecksFailed(Exception):
    """Raised when a source has missing values in a required column."""


def run_checks(inputs: Inputs) -> DataFrame:
    """Return one check result per source and required column, scanning each table once."""
    results = []
    for table, columns, series in NOT_NULL_CHECKS:
        source_filters = {name: F.col("series") == name for name in series} or {
            table: F.lit(True)
        }
        results.append(
            run_not_null_checks(inputs.table(table), source_filters, columns)
        )
    return reduce(DataFrame.unionByName, results)


def enforce_checks(lake: Lake, inputs: Inputs) -> None:
    """Run all checks and save the report, then raise `ChecksFailed` if any check failed."""
    failed_checks = (
        lake.save("reports/source_checks", run_checks(inputs))
        .where(~F.col("passed"))
        .collect()
    )
    if failed_checks:
        raise ChecksFailed(
            "; ".join(
                f"{row.source_name}.{row.column_name}: {row.failures} missing"
                for row in failed_checks
            )
        )
