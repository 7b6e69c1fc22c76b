"""Tests that forecast inputs are prepared concurrently with model training."""

import time
from datetime import date
from pathlib import Path

from ratecast.indicators import MEETING_LAGS, SERIES
from ratecast.jobs import training
from ratecast.ml.classifier import Classifier
from ratecast.queries.marts import create_lake_with_mart
from tests.compare import collect_sorted_rows


def test_latest_meetings_are_written_concurrently_with_training(
    spark, inputs, deliver, monkeypatch
):
    rate_changes = {1: "0.00", 2: "0.00", 3: "+0.25", 4: None}
    deliver(
        "rate_decisions",
        [(n, 1, f"{n} Feb 2025", change, "4.10") for n, change in rate_changes.items()],
    )
    deliver(
        "observations",
        [(n, 1, name, date(2025, 1, 1), 0, 1.0, 2.0) for n, name in enumerate(SERIES)],
    )

    def fake_compare_models(artifacts, *_):
        success_marker = Path(
            artifacts.folder.removeprefix("file:"), "work/last-meetings/_SUCCESS"
        )
        deadline = time.monotonic() + 60
        while not success_marker.exists():
            assert time.monotonic() < deadline
            time.sleep(0.05)
        return training.TrainingRun(
            Classifier("forest", tuple(MEETING_LAGS), ["hold"]), None
        )

    monkeypatch.setattr(training, "compare_models", fake_compare_models)
    lake = create_lake_with_mart(spark, inputs.folder)
    run_date = date(2025, 3, 1)
    training.train_meeting_models(lake, run_date)
    forecasts_df = training.get_meeting_artifacts(lake).forecasts.read()
    assert collect_sorted_rows(forecasts_df) == [
        (1, run_date, 3, date(2025, 2, 3), "raise", "hold", "hold")
    ]
