"""Tests for the marts and their downstream queries, using cases small enough to verify by hand."""

from datetime import timedelta

import numpy as np
import pytest

from ratecast.indicators import (
    ANNUAL_INDICATORS,
    MEETING_FEATURES,
    MEETING_LAGS,
    SERIES,
)
from ratecast.jobs import gold
from ratecast.plans import annual, dashboard, mart
from ratecast.plans.decisions import stage_decisions
from ratecast.plans.mart import Readings
from tests import samples
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.samples import INF, NAN, day, to_epoch_nanos
from tests.test_queries_sql import QUERIES_WITH_SQL

FEATURE_ROWS = [
    (day("2019-04-02"), 1.6, 5.1, 1.1, 1.8, 6.0, -0.5),
    (day("2019-06-04"), 1.6, 5.2, 1.25, 1.8, 6.0, -0.5),
    (day("2019-06-30"), 1.5, 5.2, 1.25, 1.8, 5.5, -0.5),
    (day("2019-10-01"), 1.5, 5.3, 0.9, 1.8, 5.5, 0.2),
]


@pytest.fixture
def sources(frame):
    """Return a factory for the sample economy's staged decisions and readings, with optional extra rows."""

    def build_sources(decisions=(), observations=()):
        staged_df = stage_decisions(
            frame([*samples.decisions(), *decisions], "rate_decisions")
        )
        return staged_df, Readings.from_observations(
            frame([*samples.observations(), *observations], "observations")
        )

    return build_sources


def test_features_use_latest_complete_values_and_lags_use_previous_row(sources):
    mart_df = mart.decision_mart(*sources())
    assert (
        collect_sorted_rows(mart_df, "decision_date", *MEETING_FEATURES) == FEATURE_ROWS
    )
    lags = [
        row[1:] for row in collect_sorted_rows(mart_df, "decision_date", *MEETING_LAGS)
    ]
    assert lags == [(None,) * 6, *(row[1:] for row in FEATURE_ROWS[:-1])]
    assert collect_sorted_rows(
        mart.training_set(mart_df), "decision_id", "direction"
    ) == [(102, "cut"), (103, "raise"), (104, "hold")]


def test_duplicate_date_lags_from_same_date_and_zero_price_yields_null(sources):
    zero_price = (
        900,
        1,
        "commodity_prices",
        day("2019-07-01"),
        to_epoch_nanos("2019-06-04") + 5,
        0.0,
        1.0,
    )
    mart_df = mart.decision_mart(
        *sources([(900, 1, "04 JUNE 2019", "n/a", None)], [zero_price])
    )
    columns = (
        "decision_id",
        "unemployment_rate_lag1",
        "ratio_commodity",
        "ratio_commodity_lag1",
    )
    assert collect_sorted_rows(mart_df.where("month(decision_date) = 6"), *columns) == [
        (102, 5.1, None, 1.1),
        (103, 5.2, None, None),
        (900, 5.2, None, None),
    ]
    assert collect_sorted_rows(
        mart.find_unparseable_changes(mart_df), "decision_id"
    ) == [(900,)]


def test_unmatched_decisions_are_reported_with_reasons(sources):
    staged_df, readings = sources(
        [(900, 1, "1 Jan 2019", "0", "1"), (901, 2, "1 Jan 2019", "0", "1")]
    )
    assert collect_sorted_rows(
        mart.decision_mart(staged_df, readings), "decision_date"
    ) == [row[:1] for row in FEATURE_ROWS]
    unmatched_df = mart.find_unmatched_decisions(staged_df, readings)
    assert collect_sorted_rows(unmatched_df, "decision_id", "series", "reason") == [
        (100, "productivity", "incomplete"),
        (900, "commodity_prices", "too_early"),
        (900, "labour_force", "too_early"),
        (900, "productivity", "incomplete"),
        *((901, name, "no_series") for name in sorted(SERIES)),
    ]


def test_dashboard_conditions(sources):
    conditions = collect_sorted_rows(
        dashboard.conditions(mart.decision_mart(*sources())),
        "feature",
        "delta",
        "display",
    )
    displays = "1.50%", "5.30%", "0.90%", "1.80%", "5.50%", "0.20%"
    assert conditions == sorted(
        zip(MEETING_FEATURES, (0.0, 0.1, -0.35, 0.0, 0.0, 0.7), displays)
    )


def test_incremental_refresh_writes_only_changes_and_matches_full_rebuild(
    lake, sources
):
    unchanged_economy = samples.decisions(2), samples.observations(2)
    gold.write_decision_mart(lake, *sources(*unchanged_economy), refreshable=True)
    gold.register_marts(lake)
    late_decision = (900, 1, "1 Nov 2019", "0", "1")
    revision = (
        900,
        1,
        "labour_force",
        day("2020-01-01"),
        to_epoch_nanos("2019-05-31"),
        9.9,
        9.9,
    )
    staged_df, readings = sources(
        [*unchanged_economy[0], late_decision], [*unchanged_economy[1], revision]
    )
    for expected_rewrites in (1, 0):
        folders_before = lake.decision_mart.folders()
        gold.refresh_decision_mart(
            lake, staged_df, readings.where("obs_id = 900"), day("2020-01-01")
        )
        assert (
            sum(
                old != new
                for old, new in zip(folders_before, lake.decision_mart.folders())
            )
            == expected_rewrites
        )
        changes_df = gold.diff_against_last_build(lake).where(
            "change_kind != 'unchanged'"
        )
        changed_rows = collect_sorted_rows(changes_df, "decision_id", "change_kind")
        assert changed_rows == [
            (102, "updated"),
            (103, "updated"),
            (104, "updated"),
            (900, "inserted"),
        ]
    assert collect_sorted_rows(
        lake.spark.table("mart_decisions").drop("bucket")
    ) == collect_sorted_rows(mart.decision_mart(staged_df, readings))


@pytest.mark.parametrize("refreshable", [False, True])
def test_refresh_removes_deleted_decisions_and_economies(lake, sources, refreshable):
    staged_df, readings = sources(samples.decisions(2), samples.observations(2))
    gold.write_decision_mart(lake, staged_df, readings, refreshable=refreshable)
    gold.register_marts(lake)
    remaining_df = staged_df.where("economy_id = 1 AND decision_id != 102")
    gold.refresh_decision_mart(lake, remaining_df, readings, since=None)
    rebuilt_rows = collect_sorted_rows(mart.decision_mart(remaining_df, readings))
    assert (
        collect_sorted_rows(lake.spark.table("mart_decisions").drop("bucket"))
        == rebuilt_rows
        and len(rebuilt_rows) == 3
    )


def test_daily_refreshes_report_same_changes_as_single_refresh(lake, sources):
    run_dates = [day("2020-01-01") + timedelta(n) for n in range(10)]
    revisions = [
        (900 + n, 1, "cpi", run_date, to_epoch_nanos("2019-06-30"), 1.5 + (9 - n), 0.4)
        for n, run_date in enumerate(run_dates)
    ]
    staged_df, readings = sources([(900, 1, "1 Nov 2019", "0", "1")], revisions)
    gold.write_decision_mart(lake, *sources(), refreshable=True)
    for run_date in run_dates:
        gold.refresh_decision_mart(
            lake, staged_df, readings.where(f"snapshot_date <= '{run_date}'"), run_date
        )
        if run_date == run_dates[4]:
            lake.daily_readings.compact()
            gold.register_marts(lake)
    # The last revision restores the original value.
    change_kinds = collect_sorted_rows(
        gold.diff_against_last_build(lake), "decision_id", "change_kind"
    )
    assert change_kinds == [
        *((n, "unchanged") for n in range(101, 105)),
        (900, "inserted"),
    ]


def test_mart_index_is_sequential_with_many_duplicate_dates(sources, any_piece_size):
    mart_df = mart.decision_mart(
        *sources([(900 + n, 1, "4 Jun 2019", "0", "1") for n in range(40)])
    )
    assert collect_sorted_rows(mart_df, "mart_index", "decision_id") == list(
        enumerate([101, 102, *range(900, 940), 103, 104])
    )


def test_gold_layer_names_measure_columns_and_can_be_rebuilt(
    spark, lake, frame, sources
):
    decisions_df = frame(
        [*samples.decisions(), (900, 1, "99 May 2099", "0", "1")], "rate_decisions"
    )
    annual_df = frame(
        [(name, name, "", "code", "", 2020, 1.0, day("2026-01-01")) for name in "AB"],
        "annual_indicators",
    )
    gold.build_gold_layer(lake, annual_df, sources()[1], decisions_df)
    assert spark.table("mart_annual").count() == 2
    gold.build_gold_layer(lake, annual_df, sources()[1], decisions_df, country_name="B")
    assert collect_sorted_rows(spark.table("mart_annual"), "country_id") == [("B",)]
    assert {"GDP__", "ratio_exp_to_imp"} <= set(spark.table("stg_gdp").columns)
    assert spark.table("mart_decisions").count() == len(FEATURE_ROWS)
    assert collect_sorted_rows(lake.load("quarantine/decisions"), "decision_id") == [
        (900,)
    ]


def test_feature_view_and_mart_share_one_asof_join(
    spark, lake, frame, sources, plans_writing, capsys
):
    gold.build_gold_layer(
        lake,
        frame([], "annual_indicators"),
        sources()[1],
        frame(samples.decisions(), "rate_decisions"),
    )
    spark.table("int_features").explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sum("partial_max" in plan for plan in plans_writing("gold/")) == 1
    assert collect_sorted_rows(spark.table("int_features")) == [
        (1, *row) for row in FEATURE_ROWS
    ]


def test_feature_view_handles_duplicates_and_null_keys_and_reflects_rebuild(
    spark, lake, frame, sources
):
    # Synthetic bad records: a duplicate row, a null economy and a null date.
    bad_rows = [
        *[(900, 1, "4 Jun 2019", None, None)] * 2,
        (901, None, "4 Jun 2019", "0", "1"),
        (902, 1, None, "0", "1"),
    ]
    staged_df, readings = sources(
        bad_rows, [(obs_id, None, *rest) for obs_id, _, *rest in samples.observations()]
    )
    annual_df = frame([], "annual_indicators")
    gold.build_gold_layer(
        lake,
        annual_df,
        readings,
        frame([*samples.decisions(), *bad_rows], "rate_decisions"),
    )
    view_df = spark.table("int_features")
    features_df = mart.build_meeting_features(staged_df, readings)
    assert view_df.dtypes == features_df.dtypes
    assert collect_sorted_rows(view_df) == [
        (None, *FEATURE_ROWS[1]),
        *((1, *row) for row in FEATURE_ROWS),
    ]
    assert collect_sorted_rows(lake.decision_mart.read()) == collect_sorted_rows(
        mart.decision_mart(staged_df, readings)
    )
    gold.build_gold_layer(lake, annual_df, readings, frame([], "rate_decisions"))
    assert (
        spark.table("int_features").count()
        == spark.table("mart_decisions").count()
        == 0
    )


def test_annual_lags_are_row_based_and_unchanged_rate_is_labelled_down(frame):
    values_by_year = {
        2015: (5.0, 1.0),
        2016: (5.5, 2.0),
        2017: (5.5, 3.0),
        2019: (5.0, 4.0),
    }

    def make_row(code, year, value, snapshot="2026-01-01"):
        return "XA", "A", "QXA", code, "", year, value, day(snapshot)

    rows = [
        make_row(
            code,
            year,
            {"FR.INR.LEND": lending_rate, "FP.CPI.TOTL.ZG": cpi}.get(code, 1.0),
        )
        for year, (lending_rate, cpi) in values_by_year.items()
        for code in ANNUAL_INDICATORS
    ]
    rows += [
        rows[0],
        make_row("FR.INR.LEND", 2016, 9.0, "2025-01-01"),
        make_row("FR.INR.LEND", 2016, NAN, "2027-01-01"),
    ]
    rows += [
        make_row("FR.INR.LEND", 2018, None),
        make_row("OTHER", 2018, 1.0),
        make_row("FR.INR.LEND", None, 1.0),
    ]
    result_df = annual.build_training_set(frame(rows, "annual_indicators"))
    assert collect_sorted_rows(
        result_df, "obs_year", "lending_rate_change", "direction", "cpi_lag1"
    ) == [
        (2016, 0.5, "up", 1.0),
        (2017, 0.0, "down", 2.0),
        (2019, -0.5, "down", 3.0),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "asof_join_as_known",
        "asof_join_left",
        "exploration_dataset",
        "mart_incremental_refresh",
        "mart_lost_decisions",
        "series_gap_fill",
    ],
)
def test_queries_match_sql_on_dense_edge_cases_around_unix_epoch(
    spark, inputs, deliver, name
):
    rng = np.random.default_rng(7)

    def random_choice(*options):
        return options[rng.integers(len(options))]

    def random_date_near_epoch():
        return day("1970-01-01") + timedelta(int(rng.integers(-8, 8)))

    def random_measure():
        return random_choice(
            None, NAN, INF, 0.0, *rng.integers(1, 9, 12).astype(float).tolist()
        )

    def make_observation(obs_id):
        snapshot_date = random_choice(
            random_date_near_epoch(), random_date_near_epoch(), day("2025-06-01")
        )
        timestamp_ns = random_choice(
            None,
            *(
                to_epoch_nanos(str(random_date_near_epoch())) + offset
                for offset in (0, 0, 0, -1, 1)
            ),
        )
        return (
            obs_id,
            random_choice(1, 1, 1, 2),
            random_choice(*SERIES, "CPI"),
            snapshot_date,
            timestamp_ns,
            random_measure(),
            random_measure(),
        )

    deliver("observations", map(make_observation, range(400)))
    deliver(
        "decision_fixes",
        [
            (n, 1, random_date_near_epoch(), random_measure(), random_measure())
            for n in range(10)
        ],
    )
    raw_decisions = [
        (
            f"{random_date_near_epoch():%d %b %Y}",
            random_choice("0", "+1", None),
            random_choice("1", "1", "x"),
        )
        for _ in range(90)
    ]
    deliver(
        "rate_decisions",
        [(n, random_choice(1, 1, 2, 3), *row) for n, row in enumerate(raw_decisions)],
    )
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, inputs.folder), sql, inputs.folder)


def test_features_use_revised_readings_without_prior_deduplication(lake, frame, capsys):
    initial_rows = [
        (
            n,
            1,
            "cpi",
            day("2020-02-01"),
            to_epoch_nanos("2020-01-01") - n * 10**14,
            n / 7,
            1.0,
        )
        for n in range(1000)
    ]
    gold.index_readings(
        lake, Readings.from_observations(frame(initial_rows, "observations"))
    )
    revision_df = frame(
        [(-1, 1, "cpi", day("2020-03-01"), to_epoch_nanos("2020-01-01"), -5.0, 1.0)],
        "observations",
    )
    gold.index_readings(
        lake, Readings.from_observations(revision_df), day("2020-03-01")
    )
    dates_df = frame([(1, day("2020-04-01"))], "economy_id long, decision_date date")
    readings = gold.read_daily_readings(lake, dates_df.select("economy_id"))
    readings.rows.explain()
    assert "Aggregate" not in capsys.readouterr().out and readings.rows.count() == 1001
    assert collect_sorted_rows(
        mart.get_features_as_of(dates_df, readings), "trimmed_mean_yoy"
    ) == [(-5.0,)]
