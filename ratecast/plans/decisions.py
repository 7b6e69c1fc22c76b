"""Staging, numbering and manual correction of scraped rate decisions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.dates import parse_month_name_date
from ratecast.functions.numbers import finite, is_range, parse_signed, range_midpoint
from ratecast.operators.joins import apply_corrections
from ratecast.operators.ordered import with_position
from ratecast.operators.ranking import latest_per_key
from ratecast.operators.reshape import with_computed_once
from ratecast.operators.slicing import Slicing
from ratecast.storage.scratch import materialize

DECISION_KEY = ("decision_id", "economy_id", "decision_date")
MEETING_KEY = ("economy_id", "decision_date")
CHRONOLOGICAL_ORDER = ("decision_date", "decision_id")

# Within a meeting, historical decisions sort first by ID, followed by messages in publication order.
_ARRIVAL_ORDER = ("published_at", "message_id", "decision_id")


def get_arrival_order(staged: DataFrame) -> list[str]:
    """Return the columns that order decisions within a meeting, nulls first."""
    return [name for name in _ARRIVAL_ORDER if name in staged.columns]


def with_decision_date(decisions: DataFrame) -> DataFrame:
    """Add `decision_date`, parsed from `date_text`. Invalid dates become null."""
    return with_computed_once(
        decisions, {"decision_date": parse_month_name_date(F.col("date_text"))}
    )


def rename_to_staging_columns(dated_decisions: DataFrame) -> DataFrame:
    """Rename the rate columns to the names used by the marts and drop `date_text`. Rates remain strings."""
    renamed = dated_decisions.withColumns(
        {"rate_change": F.col("change_text"), "cash_rate": F.col("cash_rate_text")}
    )
    return renamed.drop("date_text", "change_text", "cash_rate_text")


def stage_decisions(decisions: DataFrame) -> DataFrame:
    """Return the decisions that have a valid date, staged for the marts."""
    return rename_to_staging_columns(
        with_decision_date(decisions).where(F.col("decision_date").isNotNull())
    )


def find_invalid_dates(decisions: DataFrame) -> DataFrame:
    """Return the rows that `stage_decisions` filters out, unchanged."""
    return decisions.where(parse_month_name_date(F.col("date_text")).isNull())


def build_meeting_slicing(staged: DataFrame) -> Slicing:
    """Build a `Slicing` that partitions decisions by economy and orders them chronologically."""
    return Slicing.measure(staged, ["economy_id"], CHRONOLOGICAL_ORDER)


def compute_high_water_marks(staged: DataFrame) -> DataFrame:
    """Return each economy's latest decision date as `stored_mark`. Values are compared as dates, not strings."""
    return staged.groupBy("economy_id").agg(F.max("decision_date").alias("stored_mark"))


def coverage(decisions: DataFrame) -> DataFrame:
    """Summarize each economy's row counts, date range and number of rates quoted as ranges."""
    return (
        with_decision_date(decisions)
        .groupBy("economy_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count("decision_date").alias("valid_count"),
            F.min("decision_date").alias("first_date"),
            F.max("decision_date").alias("high_water_mark"),
            F.count_if(is_range(F.col("cash_rate_text"))).alias("range_count"),
        )
    )


def parse_quoted_rates(decisions: DataFrame) -> DataFrame:
    """Parse each cash rate as a number, using the midpoint for ranges."""
    rate_text = F.col("cash_rate_text")
    return decisions.select(
        "decision_id",
        "economy_id",
        is_range(rate_text).alias("is_range"),
        range_midpoint(rate_text).alias("cash_rate"),
    )


def ordinals(staged: DataFrame) -> DataFrame:
    """Return each decision's chronological index, both globally and within its economy."""
    df = staged.select(*DECISION_KEY)
    df = materialize(
        build_meeting_slicing(df).apply(
            df, partial(with_position, name="economy_index")
        ),
        "ordinals",
    )
    numbered = Slicing.measure(df, [], CHRONOLOGICAL_ORDER).apply(
        df, partial(with_position, name="global_index")
    )
    return numbered.select(*DECISION_KEY, "global_index", "economy_index")


def apply_manual_corrections(staged: DataFrame, corrections: DataFrame) -> DataFrame:
    """Parse the rates as numbers and override them with the latest manual correction for each meeting."""
    rate_cols = ("rate_change", "cash_rate")
    latest_corrections = latest_per_key(corrections, MEETING_KEY, ["fix_id"])
    return apply_corrections(
        staged.withColumns({name: parse_signed(F.col(name)) for name in rate_cols}),
        latest_corrections.select(
            *MEETING_KEY, *(finite(F.col(name)).alias(name) for name in rate_cols)
        ),
        MEETING_KEY,
    )
