"""Incremental ingestion: detect new scraped decisions and route them to a batch load or to messages."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.operators.joins import lookup_join
from ratecast.operators.reshape import add_missing_columns
from ratecast.plans.decisions import MEETING_KEY, get_arrival_order, with_decision_date
from ratecast.sources.decision_pages import TEXT_COLUMNS
from ratecast.sources.messages import encode_payload


def get_latest_page_rows(page_rows: DataFrame) -> DataFrame:
    """Return the rows of each economy's most recently fetched non-empty page."""
    latest_pages = page_rows.groupBy("economy_id").agg(
        F.max(F.struct("fetched_at", "page_id")).page_id.alias("page_id")
    )
    return page_rows.join(latest_pages, ["economy_id", "page_id"], "left_semi")


def find_new_decisions(page_rows: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Return the rows that loading each economy's pages sequentially would insert, each with its `route`.

    A page inserts the rows dated after the high-water mark, which advances the mark to the page's latest date.
    A date is therefore inserted by the first page that lists it, unless an earlier page lists a later date.
    This takes one pass over the distinct dates instead of one job per page. The first page of an economy with
    no high-water mark is an initial load and is routed to 'batch'; all other rows are routed to 'message'.
    """
    dated_rows = with_decision_date(page_rows).where(F.col("decision_date").isNotNull())
    occurrence = F.struct(
        F.struct("fetched_at", "page_id").alias("page"), "row_no", *TEXT_COLUMNS
    )
    first_occurrences = (
        dated_rows.groupBy(*MEETING_KEY)
        .agg(F.min(occurrence).alias("listing"))
        .select(*MEETING_KEY, "listing.*")
    )
    high_water_mark = F.col("stored_mark")
    page = F.col("page")
    new_rows = lookup_join(
        first_occurrences, high_water_marks, ["economy_id"], "left"
    ).where(high_water_mark.isNull() | (F.col("decision_date") > high_water_mark))
    date_desc_window = Window.partitionBy("economy_id").orderBy(F.desc("decision_date"))
    unbounded_window = date_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    routed = new_rows.withColumns(
        {
            "in_time": page == F.min(page).over(date_desc_window),
            "route": F.when(
                high_water_mark.isNull() & (page == F.min(page).over(unbounded_window)),
                "batch",
            ).otherwise("message"),
        }
    )
    return routed.where("in_time").select(
        *MEETING_KEY, "route", *TEXT_COLUMNS, "page.*"
    )


def to_messages(decisions: DataFrame, deleted_messages: DataFrame) -> DataFrame:
    """Build one message per decision, with a deterministic ID.

    The ID is a hash of the meeting key and that meeting's count of `deleted_messages`. Retries reuse the ID and are
    therefore idempotent, while a decision that is resent after deletion gets a new ID.
    """
    deletion_counts = deleted_messages.groupBy(*MEETING_KEY).agg(
        F.count_distinct("message_id").alias("deletions")
    )
    return decisions.join(deletion_counts, list(MEETING_KEY), "left").select(
        F.xxhash64(*MEETING_KEY, "deletions").alias("message_id"),
        "economy_id",
        F.col("fetched_at").alias("published_at"),
        encode_payload().alias("payload"),
        "page_id",
    )


def to_decision_records(decisions: DataFrame, origin: str) -> DataFrame:
    """Build rows for the decisions table, tagged with `origin`. Columns that do not apply to that origin are null."""
    metadata_schema = (
        "decision_id long, page_id long, message_id long, published_at timestamp_ntz"
    )
    return add_missing_columns(decisions, metadata_schema).withColumn(
        "origin", F.lit(origin)
    )


def reconcile_reload(
    counts_before: DataFrame, staged: DataFrame, mart: DataFrame, since: date
) -> DataFrame:
    """Report each meeting's outcome after a reload starting at `since`. `counts_before` has `rows_before` per meeting."""
    latest_rates = F.max_by(
        F.struct("rate_change", "cash_rate"), F.struct(*get_arrival_order(staged))
    )
    counts_after = staged.groupBy(*MEETING_KEY).agg(
        F.count("*").alias("rows_after"), latest_rates.alias("last")
    )
    mart_counts = mart.groupBy(*MEETING_KEY).agg(F.count("*").alias("mart_rows"))
    outcome = (
        F.when(F.col("rows_before").isNull(), "added")
        .when(F.col("rows_after").isNull(), "removed")
        .when(F.col("decision_date") >= since, "reloaded")
        .otherwise("kept")
    )
    count_cols = (
        F.zeroifnull(name).alias(name)
        for name in ("rows_before", "rows_after", "mart_rows")
    )
    meetings = counts_before.join(
        counts_after.join(mart_counts, list(MEETING_KEY), "left"),
        list(MEETING_KEY),
        "full",
    )
    return meetings.select(
        *MEETING_KEY, outcome.alias("outcome"), *count_cols, "last.*"
    )
