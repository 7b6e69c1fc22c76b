"""Queries that run the decision feed, from landed pages to stored decisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.jobs import feed
from ratecast.lake import Lake
from ratecast.plans.decisions import MEETING_KEY, with_decision_date
from ratecast.plans.mart import MART_VALUE_COLUMNS
from ratecast.queries.marts import readings
from ratecast.sources.decision_pages import TEXT_COLUMNS
from ratecast.sources.messages import decode_messages
from ratecast.sources.tables import Inputs


def _create_lake_with_history(inputs: Inputs) -> Lake:
    lake = Lake.scratch(inputs.spark)
    feed.import_history(lake, inputs.table("rate_decisions"))
    return lake


def decision_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the decisions from each page as raw text, reporting pages without a usable table."""
    pages_df = Inputs(spark, data_dir).documents("decision_pages")
    return feed.extract_decisions(Lake.scratch(spark), pages_df).select(
        "page_id", "row_no", "economy_id", *TEXT_COLUMNS
    )


def decision_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publisher once on the latest pages and return the decisions it batch-loaded or sent as messages."""
    inputs = Inputs(spark, data_dir)
    lake = _create_lake_with_history(inputs)
    feed.publish(lake, inputs.documents("decision_pages"))
    batch_df = with_decision_date(
        lake.decisions.read().where(F.col("origin") == "batch")
    )
    published_df = decode_messages(lake.decision_topic.read())

    def with_route(df: DataFrame, route: str) -> DataFrame:
        return df.select(*MEETING_KEY, F.lit(route).alias("route"), *TEXT_COLUMNS)

    return with_route(batch_df, "batch").unionByName(
        with_route(published_df, "message")
    )


def decision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all pages through the feed and return the staged decisions with their origin."""
    inputs = Inputs(spark, data_dir)
    lake = _create_lake_with_history(inputs)
    feed.replay_pages(lake, inputs.documents("decision_pages"))
    return feed.read_staged_decisions(lake).select(
        *MEETING_KEY, "rate_change", "cash_rate", "origin", "page_id"
    )


def decision_feed_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the decision mart from the feed's table so that it includes initial loads and streamed decisions."""
    inputs = Inputs(spark, data_dir)
    mart_df = feed.build_mart_from_feed(
        _create_lake_with_history(inputs),
        inputs.documents("decision_pages"),
        readings(spark, data_dir),
    )
    return mart_df.select(
        "economy_id",
        "mart_index",
        "decision_date",
        "origin",
        "decision_id",
        "page_id",
        *MART_VALUE_COLUMNS
    )


def decision_reload_job(
    spark: SparkSession, data_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Delete meetings on or after `since`, backfill them from the latest pages and return each meeting's outcome."""
    inputs = Inputs(spark, data_dir)
    lake = _create_lake_with_history(inputs)
    readings_df = readings(spark, data_dir)
    pages = feed.parse_pages(lake, inputs.documents("decision_pages"))
    feed.build_mart_from_feed(lake, pages, readings_df, refreshable=True)
    return feed.backfill_decisions(lake, pages, readings_df, since)
