"""Tests that streaming results match batch results regardless of arrival order, failures and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from ratecast.jobs import gold
from ratecast.plans.decisions import stage_decisions
from ratecast.plans.mart import Readings
from ratecast.queries import streams
from ratecast.sources.decision_pages import TEXT_COLUMNS
from ratecast.sources.tables import Inputs
from ratecast.storage import files
from ratecast.streaming import decisions, enrichment, series
from tests import plain
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.samples import make_csv_text, day, parse_timestamp, payload


@pytest.fixture
def stored(spark, tiny) -> Inputs:
    return Inputs(spark, tiny)


@pytest.fixture
def rough_ride(inputs, deliver, tiny):
    """Return a function that streams a sample table through a job in three micro-batches, in random row order.

    The job fails after writing the second batch but before committing it to the checkpoint, so that batch is replayed.
    """

    def run_with_replay(table_name: str, job) -> None:
        rows = [tuple(row.values()) for row in plain.table(tiny, table_name)]
        random.Random(9).shuffle(rows)
        create_marker = files.create_marker

        def commit_then_fail(*args):
            create_marker(*args)
            raise OSError("made-up failure")

        deliver(table_name, rows[0::3])
        job(inputs.stream(table_name, files_per_batch=1))
        deliver(table_name, rows[1::3])
        deliver(table_name, rows[2::3])
        with mock.patch.object(files, "create_marker", commit_then_fail), pytest.raises(
            StreamingQueryException
        ):
            job(inputs.stream(table_name, files_per_batch=1))
        job(inputs.stream(table_name, files_per_batch=1))

    return run_with_replay


def test_subscriber_matches_batch(lake, tiny, rough_ride):
    rough_ride(
        "decision_messages", lambda messages_df: decisions.subscribe(lake, messages_df)
    )
    decisions_df = lake.decisions.read().select(
        "message_id", "economy_id", *TEXT_COLUMNS
    )
    assert_matches_sql(decisions_df, streams.DECISION_SUBSCRIBE_JOB_SQL, tiny)
    assert_matches_sql(lake.dead_letters.read(), streams.STREAM_DEAD_LETTERS_SQL, tiny)


def test_decision_upsert_matches_batch(lake, tiny, stored, rough_ride):
    staged_df = stage_decisions(stored.table("rate_decisions"))
    rough_ride(
        "decision_messages",
        lambda messages_df: decisions.upsert_current_decisions(
            lake, messages_df, staged_df
        ),
    )
    assert_matches_sql(
        lake.current_decisions.read().drop("published_at"),
        streams.STREAM_DECISION_UPSERT_SQL,
        tiny,
    )
    assert_matches_sql(
        lake.rejected_corrections.read(), streams.STREAM_DEAD_LETTERS_SQL, tiny
    )


def test_high_water_marks_match_batch(lake, tiny, stored, rough_ride):
    staged_df = stage_decisions(stored.table("rate_decisions"))
    rough_ride(
        "decision_messages",
        lambda messages_df: decisions.track_high_water_marks(
            lake, messages_df, staged_df
        ),
    )
    assert_matches_sql(
        decisions.read_high_water_marks(lake), streams.STREAM_HIGH_WATER_MARK_SQL, tiny
    )


def test_enrichment_matches_batch(lake, tiny, stored, rough_ride):
    readings = Readings.from_observations(stored.table("observations"))
    rough_ride(
        "decision_messages",
        lambda messages_df: enrichment.enrich_decisions(lake, messages_df, readings),
    )
    assert_matches_sql(
        lake.enriched_decisions.read(), streams.STREAM_DECISION_FEATURES_SQL, tiny
    )


def test_daily_readings_lookup_prunes_buckets(lake, stored, frame):
    gold.index_readings(lake, Readings.from_observations(stored.table("observations")))
    pruned_df = gold.read_daily_readings(lake, frame([(2,)], "economy_id long")).rows
    assert (
        len(pruned_df.inputFiles()) == 1 < len(lake.daily_readings.read().inputFiles())
    )
    assert collect_sorted_rows(pruned_df) == collect_sorted_rows(
        lake.daily_readings.read().where("economy_id = 2")
    )


def test_latest_deltas_match_batch(lake, tiny, rough_ride):
    rough_ride(
        "observations",
        lambda observations_df: series.upsert_latest_periods(lake, observations_df),
    )
    assert_matches_sql(
        series.read_latest_deltas(lake), streams.STREAM_LATEST_DELTA_SQL, tiny
    )


def compute_expected_latest_records(input_dir: str) -> list[tuple]:
    usable_files = [
        file
        for file in plain.table(input_dir, "series_files")
        if plain.clean_records(file)
    ]
    latest_files = plain.get_latest_per_key(
        usable_files,
        lambda f: (f["economy_id"], f["series"]),
        lambda f: (f["fetched_at"], f["file_id"]),
    )
    return [
        (f["economy_id"], f["series"], f["file_id"], *row)
        for f in latest_files
        for row in plain.clean_records(f)
    ]


def test_latest_downloads_match_reference(spark, lake, tiny, small, rough_ride):
    rough_ride(
        "series_files",
        lambda downloads_df: series.upsert_latest_downloads(lake, downloads_df),
    )
    assert_same_rows(
        series.read_latest_records(lake), compute_expected_latest_records(tiny)
    )
    assert_same_rows(
        streams.stream_series_files(spark, small),
        compute_expected_latest_records(small),
    )


def test_only_newer_usable_file_replaces_series(lake, inputs, deliver):
    full_history_csv = make_csv_text("gdp", [("31/3/2020", 1, 1), ("30/6/2020", 1, 1)])
    downloads = [
        (2, full_history_csv),
        (3, make_csv_text("gdp", [("31/3/2020", 2, 2)])),
        (4, "error page"),
        (1, full_history_csv),
    ]
    for n, text in downloads:
        deliver("series_files", [(n, 1, "gdp", parse_timestamp(f"2026-06-0{n}"), text)])
    series.upsert_latest_downloads(
        lake, inputs.stream("series_files", files_per_batch=1)
    )
    assert collect_sorted_rows(series.read_latest_records(lake)) == [
        (1, "gdp", 3, day("2020-03-31"), 2.0, 2.0)
    ]
    assert collect_sorted_rows(lake.unusable_downloads.read(), "file_id") == [(4,)]


def test_messages_are_reprocessed_after_failed_write(lake, inputs, deliver):
    deliver(
        "decision_messages",
        [(1, 1, parse_timestamp("2024-01-01"), payload("4 Jun 2019"))],
    )
    with mock.patch.object(files, "create_marker", side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        decisions.subscribe(lake, inputs.stream("decision_messages"))
    assert lake.decisions.read().count() == 0
    decisions.subscribe(lake, inputs.stream("decision_messages"))
    assert lake.decisions.read().count() == 1


def test_continuous_subscriber_runs_until_stopped(spark, lake, inputs, deliver):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            decisions.subscribe,
            lake,
            inputs.stream("decision_messages"),
            continuous=True,
        )
        for n in (1, 2):
            deliver(
                "decision_messages",
                [(n, 1, parse_timestamp("2024-01-01"), payload("4 Jun 2019"))],
            )
            deadline = time.monotonic() + 120
            while (
                lake.decisions.read().count() < n
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    future.result()
    assert collect_sorted_rows(lake.decisions.read(), "message_id") == [(1,), (2,)]
