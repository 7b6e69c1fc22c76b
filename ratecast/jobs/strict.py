"""Strict loads, for consumers that need all-or-nothing data per envelope or economy.

The standard jobs quarantine individual unparseable values. Here, one unparseable year rejects the entire envelope,
and one unparseable rate change rejects the entire economy.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.lake import Lake
from ratecast.operators.joins import lookup_join
from ratecast.operators.quality import summarise_invalid_values
from ratecast.plans import mart
from ratecast.session import run_concurrently
from ratecast.sources.responses import ENVELOPE_KEY, flatten_envelopes
from ratecast.storage.tables import Table


class JunkFound(ValueError):
    """Raised when a load with `fail_on_junk` set encounters an invalid value."""


class _StrictLoad(NamedTuple):
    """One flow's validation results for `column` (`units`) and the typed `rows` to write to `table` if accepted."""

    name: str
    unit: str
    column: str
    units: DataFrame
    rows: DataFrame
    table: Table


def load(lake: Lake, envelopes: DataFrame, *, fail_on_junk: bool = False) -> DataFrame:
    """Rebuild the strict annual rows from `envelopes` and the strict training rows from the stored mart.

    Save and return a report with one row per flow and unit (envelope or economy). With `fail_on_junk`, the first
    invalid value raises `JunkFound` instead, and neither table is modified.
    """
    flows = run_concurrently(
        lake.spark,
        partial(_build_annual_load, lake, envelopes),
        partial(_build_meeting_load, lake),
    )
    if fail_on_junk:
        for flow in flows:
            if (
                invalid := flow.units.where(F.col("junk_count") > 0)
                .orderBy("unit_id")
                .first()
            ):
                raise JunkFound(
                    f"{flow.column} {invalid.junk_text!r} is unreadable in {flow.unit} {invalid.unit_id}"
                )
    annual_report, meeting_report = run_concurrently(
        lake.spark, *(partial(_write_accepted_rows, flow) for flow in flows)
    )
    return lake.save("reports/strict_load", annual_report.unionByName(meeting_report))


def _build_annual_load(lake: Lake, envelopes: DataFrame) -> _StrictLoad:
    records = lake.save("work/strict/records", flatten_envelopes(envelopes))
    validation_summary = summarise_invalid_values(
        records, "envelope_id", "record_pos", "period", F.col("obs_year").isNull()
    )
    # Left join from the envelopes so that those with no records are still reported.
    latest_envelope_ids = (
        envelopes.groupBy(*ENVELOPE_KEY)
        .agg(F.max("envelope_id").alias("unit_id"))
        .select("unit_id")
    )
    units = latest_envelope_ids.join(validation_summary, "unit_id", "left").fillna(
        0, ["value_count", "junk_count"]
    )
    units = lake.save("work/strict/envelopes", units)
    return _StrictLoad(
        "annual", "envelope_id", "date", units, records, lake.strict_annual_rows
    )


def _build_meeting_load(lake: Lake) -> _StrictLoad:
    mart_rows = lake.decision_mart.read()
    units = summarise_invalid_values(
        mart_rows,
        "economy_id",
        "decision_id",
        "rate_change",
        mart.has_unparseable_change(),
    )
    units = lake.save("work/strict/economies", units)
    return _StrictLoad(
        "meeting",
        "economy_id",
        "rate_change",
        units,
        mart.training_set(mart_rows),
        lake.strict_training_rows,
    )


def _write_accepted_rows(flow: _StrictLoad) -> DataFrame:
    """Write the rows of accepted units and return a per-unit report with row counts read back from the table."""
    is_accepted = F.col("junk_count") == 0
    rejected_ids = flow.units.where(~is_accepted).select(
        F.col("unit_id").alias(flow.unit)
    )
    flow.table.replace(lookup_join(flow.rows, rejected_ids, [flow.unit], "left_anti"))
    stored_counts = flow.table.read().groupBy(F.col(flow.unit).alias("unit_id")).count()
    return flow.units.join(stored_counts, "unit_id", "left").select(
        F.lit(flow.name).alias("flow"),
        "unit_id",
        is_accepted.alias("accepted"),
        *flow.units.columns[1:],
        F.zeroifnull("count").alias("stored_rows"),
    )
