"""Streaming consumers that enrich decision messages with features and forecasts.

Features come from the lake's daily readings table; each micro-batch reads only the buckets for its economies. The
first run populates that table from `readings`; `gold.index_readings` and mart refreshes keep it up to date.
"""

from pyspark.sql import DataFrame

from ratecast.indicators import MEETING_FEATURES
from ratecast.jobs import gold
from ratecast.jobs.training import get_meeting_artifacts, predict_next_meeting
from ratecast.lake import Lake
from ratecast.operators.joins import lookup_join
from ratecast.plans.decisions import MEETING_KEY
from ratecast.plans.mart import Readings, get_features_as_of
from ratecast.session import narrow_rows
from ratecast.sources.messages import filter_valid_messages
from ratecast.streaming.runner import run_deduplicated_stream


def enrich_decisions(
    lake: Lake, messages: DataFrame, readings: Readings, *, continuous: bool = False
) -> None:
    """Append each decision with its features as of the decision date, even for late-arriving messages."""
    _ensure_readings_indexed(lake, readings)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        lake.enriched_decisions.append(_join_features(lake, batch_df), tag)

    run_deduplicated_stream(lake, "enrichment", messages, write_batch, continuous)


def forecast_following_meetings(
    lake: Lake, messages: DataFrame, readings: Readings, *, continuous: bool = False
) -> None:
    """Append the saved model's next-meeting forecast for each decision with no missing features."""
    model = get_meeting_artifacts(lake).model()
    _ensure_readings_indexed(lake, readings)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        features_df = _join_features(lake, batch_df).dropna(subset=MEETING_FEATURES)
        with narrow_rows(lake.spark):
            lake.live_forecasts.append(
                predict_next_meeting(model, features_df, "predicted_direction"), tag
            )

    run_deduplicated_stream(lake, "forecasts", messages, write_batch, continuous)


def _ensure_readings_indexed(lake: Lake, readings: Readings) -> None:
    if not lake.daily_readings.exists():
        gold.index_readings(lake, readings)


def _join_features(lake: Lake, batch_df: DataFrame) -> DataFrame:
    decisions_df = filter_valid_messages(batch_df).select("message_id", *MEETING_KEY)
    daily_readings = gold.read_daily_readings(
        lake, decisions_df.select("economy_id").distinct()
    )
    return lookup_join(
        decisions_df, get_features_as_of(decisions_df, daily_readings), MEETING_KEY
    )
