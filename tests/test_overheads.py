"""Tests for optimisations that reduce job overhead without changing results."""

import platform
import subprocess
import sys
from datetime import date, datetime
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

from ratecast.jobs import feed, gold, training
from ratecast.ml import experiment
from ratecast.queries import streams
from ratecast.queries.feed import decision_reload_job
from ratecast.session import ARROW_BATCH_BYTES_KEY, narrow_rows, scoped_setting
from tests.compare import collect_sorted_rows
from tests.samples import FAST_MODEL_SETTINGS


def test_fit_temporarily_disables_arrow_batch_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(
        experiment,
        "fit_classifiers",
        lambda *_, **__: spark.conf.get(ARROW_BATCH_BYTES_KEY),
    )
    with scoped_setting(spark, ARROW_BATCH_BYTES_KEY, "1m"):
        assert experiment.YEARS.fit(
            spark.sql("SELECT false AS is_test"), FAST_MODEL_SETTINGS
        ) == str(2**31 - 1)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "1m"


def test_narrow_rows_keeps_row_limit_and_overlapping_contexts_restore_byte_limit(spark):
    first_context = narrow_rows(spark)
    second_context = narrow_rows(spark)
    with scoped_setting(spark, ARROW_BATCH_BYTES_KEY, "1k"):
        first_context.__enter__()
        with second_context:
            first_context.__exit__(None, None, None)
            df = spark.range(25_000, numPartitions=1)
            batch_starts_df = df.mapInArrow(
                lambda batches: (batch[:1] for batch in batches), "id long"
            )
            assert [row.id for row in batch_starts_df.collect()] == [0, 10_000, 20_000]
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "1k"


def test_block_processing_reuses_allocated_memory():
    script = """
import resource
import numpy as np
from ratecast.ml.binned import _measure_each

def fresh_pages(size):
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    np.ones(size) * np.ones(size) + np.ones(size) * np.ones(size)
    return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before

print(sum(list(_measure_each(fresh_pages, [200_000] * 12))[2:]))
"""
    page_faults = int(
        subprocess.check_output(
            [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
        )
    )
    assert page_faults < 200 or platform.libc_ver()[0] != "glibc"


def test_feed_and_reload_parse_pages_once(spark, inputs, deliver, monkeypatch):
    # Synthetic page for this test.
    html = "<table><tr><th>Date<th>Change<th>Rate<th>Related Documents<tr><td>4 Feb 2025<td>0.00<td>4.10<td></table>"
    deliver(
        "decision_pages", [(1, 1, "https://bank.example", datetime(2025, 3, 1), html)]
    )
    monkeypatch.setattr(feed, "read_pages", Mock(wraps=feed.read_pages))
    report_df = decision_reload_job(spark, inputs.folder)
    assert collect_sorted_rows(report_df) == [
        (1, date(2025, 2, 4), "reloaded", 1, 1, 0, "0.00", "4.10")
    ]
    assert feed.read_pages.call_count == 1


def test_stream_forecast_indexes_readings_concurrently_with_training(
    spark, inputs, monkeypatch
):
    barrier = Barrier(2, timeout=20)
    monkeypatch.setattr(training, "train_meeting_models", lambda *_: barrier.wait())
    monkeypatch.setattr(gold, "index_readings", lambda *_: barrier.wait())
    monkeypatch.setattr(streams.enrichment, "forecast_following_meetings", Mock())
    streams.stream_forecast(spark, inputs.folder, FAST_MODEL_SETTINGS)
    assert streams.enrichment.forecast_following_meetings.call_count == 1
