"""End-to-end tests for training runs, their published artifacts, and the monthly refresh that ends with training."""

import math
from collections import Counter
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from ratecast.indicators import ANNUAL_LAGS, MEETING_FEATURES, MEETING_LAGS, SERIES
from ratecast.jobs import monthly, reports, series, training
from ratecast.ml import experiment
from ratecast.ml.fitting import MODEL_NAMES
from ratecast.queries import annual, marts, models, streams
from ratecast.sources.tables import Inputs
from ratecast.streaming.enrichment import forecast_following_meetings
from tests import samples
from tests.compare import mean_recall, collect_sorted_rows
from tests.samples import (
    FEW_ROUNDS_SETTINGS,
    NAN,
    FAST_MODEL_SETTINGS,
    make_csv_text,
    day,
    parse_timestamp,
    to_epoch_nanos,
    payload,
    record,
    make_response_body,
)

SNAPSHOT_DATE = day("2026-06-01")


@pytest.fixture(scope="module")
def trained(spark, small):
    """Return a lake and its meeting and annual training runs, using default model sizes with fewer boosting rounds."""
    lake = marts.create_lake_with_mart(spark, small)
    meeting_run = training.train_meeting_models(
        lake, SNAPSHOT_DATE, FEW_ROUNDS_SETTINGS
    )
    return (
        lake,
        meeting_run,
        training.train_annual_models(
            lake, annual.read_annual_indicators(spark, small), FEW_ROUNDS_SETTINGS
        ),
    )


def held_out(run: training.TrainingRun, test_fraction: float):
    """Check the train/test split and best model selection, then return the test rows and each model's test accuracy."""
    run_pdf = run.rows.toPandas()
    test_pdf = run_pdf[run_pdf.is_test]
    accuracy = {
        name: (test_pdf[f"{name}_direction"] == test_pdf.actual_direction).mean()
        for name in MODEL_NAMES
    }
    best_model = max(accuracy, key=accuracy.get)
    assert len(test_pdf) == math.ceil(len(run_pdf) * test_fraction)
    assert (
        run_pdf[~run_pdf.is_test][
            [f"{name}_direction" for name in (*MODEL_NAMES, "predicted")]
        ]
        .isna()
        .all(axis=None)
    )
    assert set(run_pdf.best_model) == {
        best_model
    } and test_pdf.predicted_direction.equals(test_pdf[f"{best_model}_direction"])
    return test_pdf, accuracy


def test_meeting_run_meets_recall_threshold_and_publishes_artifacts(trained):
    lake, run, _ = trained
    test_pdf, accuracy = held_out(run, 0.2)
    assert (
        min(mean_recall(test_pdf, f"{name}_direction") for name in MODEL_NAMES) >= 0.7
    )
    artifacts = training.get_meeting_artifacts(lake)
    assert dict(
        collect_sorted_rows(artifacts.table("scores"), "model_name", "accuracy")
    ) == pytest.approx(accuracy)
    assert artifacts.table("class_scores").count() == 3 * 5
    predictions_df = artifacts.table("predictions")
    assert predictions_df.count() == len(test_pdf) and set(MEETING_LAGS) < set(
        predictions_df.columns
    )


def test_classification_report_counts_match_test_set(trained):
    lake, run, _ = trained
    test_pdf, _ = held_out(run, 0.2)
    for row in (
        training.get_meeting_artifacts(lake)
        .table("class_scores")
        .where("scope = 'class'")
        .collect()
    ):
        actual, predicted = (
            test_pdf[f"{prefix}_direction"] == row.class_label
            for prefix in ("actual", row.model_name)
        )
        counts = actual.sum(), predicted.sum(), (actual & predicted).sum()
        assert (row.support, row.predicted_count, row.correct_count) == counts
        assert row.is_best == (row.model_name == run.best.name)


def test_published_meeting_predictions_have_correct_mart_index(spark, small, trained):
    lake, run, _ = trained
    mart_pdf = (
        marts.decision_mart(spark, small)
        .toPandas()
        .sort_values(["decision_date", "decision_id"])
    )
    mart_pdf["mart_index"] = mart_pdf.groupby("economy_id").cumcount()
    predictions_pdf = (
        training.get_meeting_artifacts(lake).table("predictions").toPandas()
    )
    assert len(predictions_pdf.merge(mart_pdf)) == len(predictions_pdf) > 0
    assert predictions_pdf.mart_index.min() > 0 and set(predictions_pdf.model_name) == {
        run.best.name
    }


def test_annual_report_matches_test_set_metrics(trained):
    lake, _, run = trained
    test_pdf, accuracy = held_out(run, 0.5)
    report = {
        row[:3]: row[3]
        for row in collect_sorted_rows(reports.build_annual_model_report(lake))
    }
    assert len(report) == 28
    for name in MODEL_NAMES:
        confusion_counts = Counter(
            test_pdf.actual_direction + "_" + test_pdf[f"{name}_direction"]
        )
        assert {
            item: report["count", name, item] for item in confusion_counts
        } == confusion_counts
        assert (
            report["score", name, "accuracy"]
            == report["score", name, "recall"]
            == pytest.approx(accuracy[name])
        )
    importances = {lag: report["importance", "forest", lag] for lag in ANNUAL_LAGS}
    assert max(importances, key=importances.get) == "cpi_lag1" and sum(
        importances.values()
    ) == pytest.approx(1)


def test_failed_run_leaves_previous_artifacts_intact(spark, tiny):
    lake = models.create_trained_lake(spark, tiny, FAST_MODEL_SETTINGS)

    def collect_published_results():
        return collect_sorted_rows(
            reports.build_model_report(lake)
        ), collect_sorted_rows(training.score_mart(lake))

    before = collect_published_results()
    with mock.patch.object(training, "_forecast", side_effect=OSError), pytest.raises(
        OSError
    ):
        training.train_meeting_models(
            lake, SNAPSHOT_DATE, replace(FAST_MODEL_SETTINGS, seed=7)
        )
    assert collect_published_results() == before


def test_annual_run_meets_accuracy_threshold_and_publishes_separate_artifacts(trained):
    lake, _, run = trained
    _, accuracy = held_out(run, 0.5)
    assert min(accuracy.values()) >= 0.68
    artifact_sets = training.get_annual_artifacts(lake), training.get_meeting_artifacts(
        lake
    )
    assert [artifacts.table("importance").count() for artifacts in artifact_sets] == [
        4,
        6,
    ]


def test_published_predictions_include_matching_features_and_label(spark, small):
    columns = "country_id", "obs_year", *ANNUAL_LAGS
    examples = collect_sorted_rows(
        annual.annual_features(spark, small), *columns, "direction"
    )
    predictions_df = models.annual_predictions(spark, small, FAST_MODEL_SETTINGS)
    predictions = collect_sorted_rows(
        predictions_df, *columns, "actual_direction", "predicted_direction"
    )
    assert len(predictions) == math.ceil(len(examples) / 2) and {
        row[:-1] for row in predictions
    } < set(examples)
    assert sum(row[-1] == row[-2] for row in predictions) >= 0.68 * len(predictions)


def test_forecasts_cover_every_economy(spark, small, trained):
    forecasts_pdf = (
        training.get_meeting_artifacts(trained[0]).forecasts.read().toPandas()
    )
    meetings_pdf = (
        marts.build_labelled_meetings(spark, small)
        .toPandas()
        .sort_values(["decision_date", "decision_id"])
    )
    assert sorted(forecasts_pdf.decision_id) == sorted(
        meetings_pdf.groupby("economy_id").decision_id.last()
    )
    assert (
        set(forecasts_pdf.predicted_direction)
        == set(forecasts_pdf.ahead_direction)
        == set(models.DIRECTIONS)
    )
    assert (
        forecasts_pdf.predicted_direction == forecasts_pdf.last_direction
    ).mean() >= 0.55
    assert set(forecasts_pdf.run_date) == {SNAPSHOT_DATE}


def test_dashboard_shows_published_tables(trained):
    lake = trained[0]
    reports.publish_dashboard(lake)
    panels = dict(list(lake.load("dashboard/models").toPandas().groupby("section")))
    assert len(panels["score"]) == 12 and panels["score"].amount.between(0.55, 1).all()
    assert panels["importance"].sort_values("amount").place.tolist() == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert set(panels["forecast"].caption) == {"Cut", "Hold", "Raise"}


def test_streaming_forecasts_match_batch(spark, small, trained):
    lake, run, _ = trained
    forecast_following_meetings(
        lake,
        Inputs(spark, small).stream("decision_messages"),
        marts.readings(spark, small),
    )
    features_df = (
        streams.stream_decision_features(spark, small).dropna().drop("matched_series")
    )
    forecasts_df = lake.live_forecasts.read()
    assert collect_sorted_rows(forecasts_df) == collect_sorted_rows(
        run.best.predict(features_df, "predicted_direction", MEETING_FEATURES)
    )
    mean_inflation = collect_sorted_rows(
        forecasts_df.groupBy("predicted_direction").agg(F.avg("trimmed_mean_yoy"))
    )
    assert [
        direction for direction, _ in sorted(mean_inflation, key=lambda row: row[1])
    ] == ["cut", "hold", "raise"]


def test_reloaded_model_predictions_match_original(spark, tiny):
    rows = collect_sorted_rows(
        models.stored_model_scoring(spark, tiny, FAST_MODEL_SETTINGS)
    )
    assert {row[3] for row in rows} == {True, False}
    assert all(
        loaded == original and (loaded is not None) == scorable
        for *_, scorable, loaded, original in rows
    )


def test_holdout_rows_do_not_leak_into_class_balancing_or_fitting(spark, tiny):
    split_df = experiment.MEETINGS.split(
        experiment.MEETINGS.examples(marts.build_labelled_meetings(spark, tiny)), 42
    )
    with mock.patch.object(experiment, "fit_classifiers") as mock_fit:
        experiment.MEETINGS.fit(split_df, FAST_MODEL_SETTINGS)
        experiment.MEETINGS.fit(split_df.where(~F.col("is_test")), FAST_MODEL_SETTINGS)
    with_test_rows, without_test_rows = (
        collect_sorted_rows(call.args[0]) for call in mock_fit.call_args_list
    )
    assert with_test_rows == without_test_rows
    assert len(set(Counter(row[2] for row in without_test_rows).values())) == 1


@pytest.fixture
def planted(inputs, deliver) -> str:
    """Write synthetic economies whose next rate change depends only on inflation, plus rows that must be filtered out."""
    months = [day(f"{2020 + n // 12}-{n % 12 + 1:02}-01") for n in range(31)]
    inflation = {
        (economy, n): (0.0, 2.0, 2.1, 4.0)[(economy + n) % 4]
        for economy in range(4)
        for n in range(-1, 31)
    }
    rate_changes = {0.0: "-0.25", 4.0: "+0.25"}
    observations, meetings = [
        (0, "cpi", SNAPSHOT_DATE, None, 1.0, 1.0),
        (0, "cpi", SNAPSHOT_DATE, to_epoch_nanos("2021-01-02"), NAN, 1.0),
    ], []
    for economy in range(4):
        for n, month in enumerate(months):
            values = {
                name: inflation[economy, n] if name == "cpi" else 1.0 for name in SERIES
            }
            observations += [
                (economy, name, month, to_epoch_nanos(str(month)), value, 1.0)
                for name, value in values.items()
            ]
            meetings.append(
                (
                    economy,
                    f"5 {month:%b %Y}",
                    rate_changes.get(inflation[economy, n - 1], "0.00"),
                    "1",
                )
            )
        meetings += [
            (economy, "99 May 2099", "0", "1"),
            (economy, "1 Jan 2030", "n/a", "1"),
            (9, None, None, None),
        ]
    deliver("observations", [(n, *row) for n, row in enumerate(observations)])
    deliver("rate_decisions", [(n, *row) for n, row in enumerate(meetings)])
    published_at = parse_timestamp("2022-07-05")
    deliver(
        "decision_messages",
        [(n, n, published_at, payload("5 Jul 2022")) for n in (0, 1, 1, 2, 9)]
        + [(5, 0, published_at, None)],
    )
    return inputs.folder


def test_all_models_learn_synthetic_rule(spark, planted):
    run_pdf = models.decision_training_run(
        spark, planted, FEW_ROUNDS_SETTINGS
    ).toPandas()
    assert len(run_pdf) == 4 * 30 and set(run_pdf.best_model) == {"logistic"}
    assert [
        mean_recall(run_pdf[run_pdf.is_test], f"{name}_direction")
        for name in MODEL_NAMES
    ] == [1, 1, 1]


def test_next_decision_forecast_uses_current_feature_values(spark, planted):
    forecasts_df = models.next_decision_forecast(spark, planted, FAST_MODEL_SETTINGS)
    assert collect_sorted_rows(
        forecasts_df,
        "economy_id",
        "last_direction",
        "predicted_direction",
        "ahead_direction",
    ) == [
        (0, "hold", "hold", "hold"),
        (1, "hold", "hold", "raise"),
        (2, "raise", "raise", "cut"),
        (3, "cut", "cut", "hold"),
    ]


def test_stream_forecast_deduplicates_and_skips_decisions_without_features(
    spark, planted
):
    forecasts = collect_sorted_rows(
        streams.stream_forecast(spark, planted, FAST_MODEL_SETTINGS),
        "message_id",
        "predicted_direction",
    )
    assert forecasts == [(0, "hold"), (1, "raise"), (2, "cut")]


@pytest.fixture
def downloads(deliver):
    """Write series files and API responses for one economy and country on the run date, and another the day before."""
    files = [
        (
            name,
            make_csv_text(
                name,
                [(f"{day(period):%d/%m/%Y}", *values) for period, *values in history],
            ),
        )
        for name, history in samples.SERIES_HISTORIES.items()
    ]
    for economy, fetched_at in (
        (1, parse_timestamp("2026-06-01T00:00")),
        (2, parse_timestamp("2026-05-31T23:59")),
    ):
        body = make_response_body(
            *(record(year, 1.0, f"X{economy}") for year in ("2024", "2025", "2025"))
        )
        deliver(
            "api_responses",
            [(economy, f"X{economy}", "FR.INR.LEND", fetched_at, 200, body)],
        )
        deliver(
            "series_files",
            [
                (economy * 10 + n, economy, name, fetched_at, text)
                for n, (name, text) in enumerate(files)
            ],
        )
        deliver("rate_decisions", samples.decisions(economy))


def test_monthly_refresh_resumes_after_branch_failure(lake, inputs, downloads):
    decisions_df = inputs.table("rate_decisions")
    with mock.patch.object(series, "transform", side_effect=OSError), pytest.raises(
        OSError
    ):
        monthly.run_monthly_refresh(
            lake, inputs, decisions_df, SNAPSHOT_DATE, FAST_MODEL_SETTINGS
        )
    assert not lake.annual_mart.exists() and not lake.decision_mart.exists()
    monthly.run_monthly_refresh(
        lake, inputs, decisions_df, SNAPSHOT_DATE, FAST_MODEL_SETTINGS
    )
    annual_summary, meeting_summary = collect_sorted_rows(monthly.summarise_marts(lake))
    assert annual_summary == ("annual", "X1", 2, "2025", None)
    assert (
        meeting_summary[:4] == ("meeting", "1", 4, "2019-10-01")
        and meeting_summary[4] in models.DIRECTIONS
    )


def test_monthly_refresh_returns_no_rows_without_downloads(spark, inputs):
    assert (
        models.monthly_refresh(spark, inputs.folder, FAST_MODEL_SETTINGS).count() == 0
    )


def test_monthly_refresh_warns_when_run_date_has_no_downloads(
    lake, inputs, downloads, caplog
):
    monthly.run_monthly_refresh(
        lake,
        inputs,
        inputs.table("rate_decisions"),
        day("2026-07-01"),
        FAST_MODEL_SETTINGS,
    )
    assert all(
        f"Nothing of the {flow} flow landed on 2026-07-01" in caplog.text
        for flow in ("annual", "series")
    )
    assert lake.load("reports/outages").count() == 4 * 6
