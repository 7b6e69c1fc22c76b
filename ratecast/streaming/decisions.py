"""Streaming consumers that persist decision messages and track their high-water marks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.lake import Lake
from ratecast.operators.joins import lookup_join
from ratecast.operators.ranking import latest_per_key
from ratecast.plans.decisions import (
    MEETING_KEY,
    get_arrival_order,
    compute_high_water_marks,
    rename_to_staging_columns,
)
from ratecast.plans.feed import to_decision_records
from ratecast.session import run_concurrently
from ratecast.sources.messages import (
    filter_invalid_messages,
    decode_messages,
    filter_valid_messages,
)
from ratecast.storage.scratch import cached
from ratecast.streaming.runner import run_deduplicated_stream, run_stream


def subscribe(
    lake: Lake,
    messages: DataFrame,
    *,
    continuous: bool = False,
    name: str = "subscriber"
) -> None:
    """Append valid messages to the decisions table and invalid ones to the dead-letter table, exactly once.

    `name` identifies the checkpoint and must be unique per message source.
    """

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        run_concurrently(
            lake.spark,
            partial(
                lake.decisions.append,
                to_decision_records(filter_valid_messages(batch_df), "message"),
                tag,
            ),
            partial(lake.dead_letters.append, filter_invalid_messages(batch_df), tag),
        )

    run_deduplicated_stream(lake, name, messages, write_batch, continuous)


def upsert_current_decisions(
    lake: Lake, messages: DataFrame, staged_df: DataFrame, *, continuous: bool = False
) -> None:
    """Upsert the latest published message per meeting, falling back to the meeting's latest row in `staged_df`.

    The merge is idempotent, so redelivered messages need no deduplication state.
    """
    table = lake.current_decisions
    if not table.exists():
        initial_df = latest_per_key(
            staged_df, MEETING_KEY, get_arrival_order(staged_df)
        )
        table.replace(
            initial_df.withColumns({name: F.lit(None) for name in table.precedence})
        )

    def upsert_batch(batch_df: DataFrame, _tag: str) -> None:
        with cached(decode_messages(batch_df)) as decoded_df:
            valid_df = rename_to_staging_columns(filter_valid_messages(decoded_df))
            run_concurrently(
                lake.spark,
                partial(
                    table.merge, latest_per_key(valid_df, MEETING_KEY, table.precedence)
                ),
                partial(
                    lake.rejected_corrections.merge,
                    filter_invalid_messages(decoded_df).distinct(),
                ),
            )

    run_stream(lake, "current_decisions", messages, upsert_batch, continuous)


def track_high_water_marks(
    lake: Lake, messages: DataFrame, staged_df: DataFrame, *, continuous: bool = False
) -> None:
    """Count total and stale messages per economy against its high-water mark in `staged_df`, fixed on the first run."""
    if not lake.starting_marks.exists():
        lake.starting_marks.replace(compute_high_water_marks(staged_df))

    def aggregate_batch(batch_df: DataFrame, tag: str) -> None:
        joined_df = lookup_join(
            filter_valid_messages(batch_df),
            lake.starting_marks.read(),
            ["economy_id"],
            "left",
        )
        counts_df = joined_df.groupBy("economy_id", "stored_mark").agg(
            F.greatest("stored_mark", F.max("decision_date")).alias("final_mark"),
            F.count("*").alias("message_count"),
            F.count_if(F.col("decision_date") <= F.col("stored_mark")).alias(
                "stale_count"
            ),
        )
        lake.message_tallies.append(counts_df, tag)

    run_deduplicated_stream(lake, "marks", messages, aggregate_batch, continuous)


def read_high_water_marks(lake: Lake) -> DataFrame:
    """Return each economy's initial and final high-water marks, with its total and stale message counts."""
    return (
        lake.message_tallies.read()
        .groupBy("economy_id", "stored_mark")
        .agg(
            F.max("final_mark").alias("final_mark"),
            F.sum("message_count").alias("message_count"),
            F.sum("stale_count").alias("stale_count"),
        )
    )
