"""Decision feed jobs: ingest landed pages into the decisions table and build the decision mart from it."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.jobs import gold
from ratecast.lake import Lake
from ratecast.plans.decisions import (
    MEETING_KEY,
    compute_high_water_marks,
    find_invalid_dates,
    stage_decisions,
    with_decision_date,
)
from ratecast.plans.feed import (
    to_messages,
    to_decision_records,
    get_latest_page_rows,
    find_new_decisions,
    reconcile_reload,
)
from ratecast.plans.mart import Readings
from ratecast.session import run_concurrently
from ratecast.sources.decision_pages import (
    filter_decision_rows,
    read_pages,
    unusable_pages,
)
from ratecast.streaming.decisions import subscribe


def import_history(lake: Lake, decisions: DataFrame) -> None:
    """Import historical decisions that predate the feed. Calls after the first are no-ops."""
    lake.decisions.append(to_decision_records(decisions, "history"), tag="history")


def parse_pages(lake: Lake, pages: DataFrame) -> DataFrame:
    """Parse pages into table rows and materialize them. Already parsed input is returned unchanged.

    Any job in this module accepts the result as `pages`, until parsing other pages overwrites it.
    """
    return (
        pages
        if "row_no" in pages.columns
        else lake.save("work/publish/page_rows", read_pages(pages))
    )


def extract_decisions(lake: Lake, pages: DataFrame) -> DataFrame:
    """Extract decision rows, parsing each page once, and report pages without a usable table."""
    parsed_df = parse_pages(lake, pages)
    lake.save("reports/unusable_pages", unusable_pages(parsed_df))
    return filter_decision_rows(parsed_df).drop("url")


def publish(lake: Lake, pages: DataFrame, *, latest_only: bool = True) -> None:
    """Run an initial load for economies with no stored decisions, and publish newer decisions for the rest.

    Use each economy's latest usable page, or all its pages in fetch order if `latest_only` is false. Each
    economy's rows are committed atomically, so an interruption never advances its high-water mark past a missing row.
    A republished decision keeps its message id, so the subscriber deduplicates it.
    """
    extracted_df = extract_decisions(lake, pages)
    candidates_df = get_latest_page_rows(extracted_df) if latest_only else extracted_df
    new_decisions_df, _ = run_concurrently(
        lake.spark,
        partial(
            lake.save,
            "work/publish/new_rows",
            find_new_decisions(
                candidates_df, compute_high_water_marks(read_staged_decisions(lake))
            ),
        ),
        partial(lake.save, "quarantine/page_rows", find_invalid_dates(candidates_df)),
    )
    # Write initial loads first; otherwise the messages would set a high-water mark for those economies.
    lake.decisions.append(
        to_decision_records(new_decisions_df.where(F.col("route") == "batch"), "batch")
    )
    messages = to_messages(
        new_decisions_df.where(F.col("route") == "message"),
        lake.deleted_messages.read(),
    )
    lake.decision_topic.publish(messages, together_by="economy_id")


def replay_pages(lake: Lake, pages: DataFrame) -> None:
    """Replay all pages through the feed: load, publish, and consume messages until caught up."""
    publish(lake, pages, latest_only=False)
    subscribe(lake, lake.decision_topic.stream())


def build_mart_from_feed(
    lake: Lake, pages: DataFrame, readings: Readings, *, refreshable: bool = False
) -> DataFrame:
    """Replay all pages, build the decision mart from the feed's decisions table, and return the stored mart."""
    replay_pages(lake, pages)
    gold.quarantine_decisions(lake, lake.decisions.read())
    return gold.write_decision_mart(
        lake, read_staged_decisions(lake), readings, refreshable=refreshable
    )


def backfill_decisions(
    lake: Lake, pages: DataFrame, readings: Readings, since: date
) -> DataFrame:
    """Delete decisions dated on or after `since`, reload them from the latest pages, and refresh the mart.

    Save and return a reconciliation report covering every meeting. If interrupted, rerun the job.
    """
    # Drain in-flight messages first, or they would arrive after the delete and duplicate their replacements.
    subscribe(lake, lake.decision_topic.stream())
    counts_df = (
        read_staged_decisions(lake)
        .groupBy(*MEETING_KEY)
        .agg(F.count("*").alias("rows_before"))
    )
    counts_before_df = lake.save("work/reload/before", counts_df)
    delete_where(lake, F.col("decision_date") >= since)
    publish(lake, pages)
    subscribe(lake, lake.decision_topic.stream())
    gold.refresh_decision_mart(lake, read_staged_decisions(lake), readings, since=None)
    return lake.save(
        "reports/reload",
        reconcile_reload(
            counts_before_df,
            read_staged_decisions(lake),
            lake.decision_mart.read(),
            since,
        ),
    )


def read_staged_decisions(lake: Lake) -> DataFrame:
    """Return imported history, initial loads and streamed decisions as a single staged view."""
    return stage_decisions(lake.decisions.read())


def delete_decisions(lake: Lake, date_text: str) -> None:
    """Delete stored decisions whose raw date string exactly matches `date_text`."""
    delete_where(lake, F.col("date_text") == date_text)


def delete_where(lake: Lake, predicate: Column) -> None:
    """Delete stored decisions matching `predicate`, which may reference the parsed `decision_date`.

    Deleted message ids are recorded first so that the publisher can republish those decisions.
    """

    def apply_delete(stored_df: DataFrame) -> DataFrame:
        dated_df = with_decision_date(stored_df)
        should_delete = predicate.eqNullSafe(True)
        lake.deleted_messages.append(
            dated_df.where(F.col("message_id").isNotNull() & should_delete)
        )
        return dated_df.where(~should_delete)

    lake.decisions.rewrite(apply_delete)
