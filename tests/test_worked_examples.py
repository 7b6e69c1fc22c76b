"""End-to-end tests of the predefined queries on small synthetic tables with hand-computed expected results."""

import pytest

from ratecast.indicators import ANNUAL_INDICATORS, SERIES
from ratecast.queries import (
    alignment,
    annual,
    decisions,
    exploration,
    forecasts,
    ingest,
    marts,
    series,
    streams,
)
from tests import samples
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import (
    NAN,
    day,
    parse_timestamp,
    to_epoch_nanos,
    payload,
    record,
    make_response_body,
)

SNAPSHOT_DATE = day("2026-06-01")


@pytest.fixture
def run(spark, inputs):
    """Return a function that runs a query against the input tables written so far."""
    return lambda query, *args: query(spark, inputs.folder, *args)


@pytest.fixture
def economy(deliver):
    """Write the sample observations and rate decisions. CPI row IDs are 100 to 103; decision IDs are 100 to 104."""
    deliver("observations", samples.observations())
    deliver("rate_decisions", samples.decisions())


def test_asof_joins_report_observation_age_and_lookahead(run, economy, deliver):
    deliver(
        "observations",
        [(900, 1, "cpi", day("2019-05-01"), to_epoch_nanos("2019-03-31"), 9.0, 9.0)],
    )
    matches = collect_sorted_rows(
        run(alignment.asof_join_inner).where("series = 'cpi'"),
        "decision_id",
        "obs_id",
        "age_days",
    )
    assert matches == [
        (100, 100, 36),
        (101, 900, 2),
        (102, 900, 65),
        (103, 102, 0),
        (104, 102, 93),
    ]
    lookahead_df = run(alignment.asof_join_as_known).where("uses_hindsight")
    assert collect_sorted_rows(
        lookahead_df, "decision_id", "hindsight_obs_id", "known_obs_id", "measure_1"
    ) == [(101, 900, 101, 1.6)]


def test_computes_commodity_growth_and_indicator_chart_values(run, economy):
    growth_df = run(series.commodity_growth, day("2019-01-01"), 1).select(
        "obs_date", "overall_growth", "bulk_growth"
    )
    assert_same_rows(
        growth_df,
        [(day("2019-05-31"), 20, 400 / 11), (day("2019-09-30"), -100 / 6, -40)],
    )
    charts_df = run(series.indicator_charts, day("2019-05-01"), 1).where(
        "obs_date = '2019-09-30'"
    )
    expected = {
        "trimmed_mean_yoy": 1.7,
        "unemployment_rate": 5.3,
        "unemployed_trend": 5.2,
        "overall_growth": -100 / 6,
        "bulk_growth": -40,
        "year_ended_wage_growth": 2.2,
        "year_ended_productivity_growth": 0.2,
    }
    assert_same_rows(charts_df.select("line_name", "line_value"), expected.items())


def test_series_coverage_and_order_check_handle_duplicate_null_and_unsorted_periods(
    run, deliver
):
    periods = [
        to_epoch_nanos("1970-01-02"),
        to_epoch_nanos("1970-01-02"),
        None,
        -1,
        to_epoch_nanos("1970-03-01"),
    ]
    deliver(
        "observations",
        [
            (i, 1, "gdp", SNAPSHOT_DATE, period, None, None)
            for i, period in enumerate(periods)
        ],
    )
    assert collect_sorted_rows(run(series.series_coverage)) == [
        (1, "gdp", 5, 3, day("1969-12-31"), day("1970-03-01"), SNAPSHOT_DATE)
    ]
    assert collect_sorted_rows(run(series.series_order_check)) == [
        (1, "gdp", 5, 1, 1, False)
    ]


def test_decision_coverage_handles_invalid_and_null_dates(run, economy, deliver):
    deliver(
        "rate_decisions",
        [(900, 1, "99 May 2099", None, "1 to 2"), (901, 2, None, None, None)],
    )
    expected = [
        (1, 6, 5, day("2019-02-05"), day("2019-10-01"), 1),
        (2, 1, 0, None, None, 0),
    ]
    assert collect_sorted_rows(run(decisions.decision_coverage)) == expected


def test_annual_pivot_conflicts_reports_keys_with_differing_values(run, deliver):
    versions_by_year = {
        2020: [(1.0, 1), (1.0, 1), (5.0, 1), (2.0, 2), (NAN, 3)],
        2021: [(0.0, 1), (-0.0, 2)],
    }
    for year, versions in versions_by_year.items():
        rows = [
            ("X", "", "", "I", "", year, value, day(f"2026-01-0{day_of_month}"))
            for value, day_of_month in versions
        ]
        deliver("annual_indicators", rows)
    assert collect_sorted_rows(run(annual.annual_pivot_conflicts)) == [
        ("X", "I", 2020, 3, 4, 1.0, 5.0, 2.0)
    ]


def test_dashboard_trends_breaks_date_ties_by_id_and_nulls_invalid_rates(
    run, economy, deliver
):
    deliver(
        "rate_decisions",
        [(901, 1, "4 Feb 2020", "0", "junk"), (900, 1, "4 Feb 2020", "0", "+0.75")],
    )
    assert collect_sorted_rows(
        run(marts.dashboard_trends),
        "decision_id",
        "point_no",
        "unemployment_rate",
        "cash_rate",
    ) == [
        (900, 0, 5.3, 0.75),
        (901, 1, 5.3, None),
    ]


def test_computes_forecast_confusion_matrix_and_yearly_counts(run, economy, deliver):
    predictions = [
        *[("2019-06-04", "cut")] * 2,
        ("2019-10-01", "Hold"),
        ("2019-10-02", "cut"),
        ("2019-04-02", None),
    ]
    deliver(
        "forecast_log",
        [
            (i, 1, day(meeting_date), "m", label)
            for i, (meeting_date, label) in enumerate(predictions)
        ],
    )
    assert collect_sorted_rows(run(forecasts.forecast_confusion)) == [
        ("m", "cut", "cut", 2),
        ("m", "hold", "Hold", 1),
    ]
    yearly_counts = collect_sorted_rows(run(forecasts.predicted_vs_actual_by_year))
    assert yearly_counts == [
        ("m", 2019, "Hold", 1, 0, 0),
        ("m", 2019, "cut", 2, 2, 2),
        ("m", 2019, "hold", 0, 1, 0),
    ]


def test_exploration_queries_apply_fixes_report_nulls_and_drop_incomplete_rows(
    run, economy, deliver
):
    deliver("decision_fixes", [(1, 1, day("2019-06-04"), 7.0, None)])
    merged_rows = collect_sorted_rows(
        run(exploration.exploration_merge),
        "decision_id",
        "cash_rate",
        "trimmed_mean_yoy",
        "gdp_growth",
    )
    assert merged_rows[2:] == [
        (102, 7.0, 1.6, 1.8),
        (103, 1.5, 1.5, None),
        (104, 1.5, 1.7, None),
    ]
    assert collect_sorted_rows(
        run(exploration.exploration_missing_cells), "decision_id", "column_name"
    ) == [
        (100, "year_ended_wage_growth"),
        (103, "gdp_growth"),
        (104, "gdp_growth"),
        (104, "trimmed_mean_quarterly"),
    ]
    null_profile_df = run(exploration.exploration_null_profile).where(
        "column_name = 'gdp_growth'"
    )
    assert collect_sorted_rows(null_profile_df) == [
        (1, "gdp_growth", "double", 2, 3, day("2019-10-01"))
    ]
    assert collect_sorted_rows(
        run(exploration.exploration_dataset), "decision_id", "row_index"
    ) == [(100, 0), (101, 1), (102, 2)]


def test_stream_upserts_decisions_and_advances_high_water_mark(run, economy, deliver):
    messages = [
        (1, "2019-12-09", "1 Oct 2019", "2"),
        (2, "2019-12-01", "1 Oct 2019", "3"),
        (3, "2019-12-05", "3 Dec 2019", "4"),
    ]
    deliver(
        "decision_messages",
        [
            (message_id, 1, parse_timestamp(ts), payload(date_text, cash_rate=rate))
            for message_id, ts, date_text, rate in messages * 2
        ],
    )
    upserted_rows = collect_sorted_rows(
        run(streams.stream_decision_upsert), "decision_date", "cash_rate", "message_id"
    )
    assert upserted_rows[3:] == [
        (day("2019-06-30"), "1.50", None),
        (day("2019-10-01"), "2", 1),
        (day("2019-12-03"), "4", 3),
    ]
    assert collect_sorted_rows(run(streams.stream_high_water_mark)) == [
        (1, day("2019-10-01"), day("2019-12-03"), 3, 2)
    ]


def test_stream_latest_delta_uses_late_arriving_revision(run, economy, deliver):
    deliver(
        "observations",
        [(900, 1, "cpi", SNAPSHOT_DATE, to_epoch_nanos("2019-06-30"), 1.0, None)],
    )
    deltas_df = run(streams.stream_latest_delta).where("series IN ('cpi', 'gdp')")
    assert_same_rows(
        deltas_df.select("series", "previous_value", "delta"),
        [("cpi", 1.0, 0.7), ("gdp", 1.8, None)],
    )


def test_strict_load_rejects_entire_unit_if_any_record_is_invalid(
    run, economy, deliver
):
    deliver("observations", samples.observations(2))
    deliver("rate_decisions", samples.decisions(2))
    deliver(
        "rate_decisions",
        [(900, 2, "5 Nov 2019", "n/a", "1"), (901, 1, "5 Nov 2019", None, "1")],
    )
    valid_record = record("2020", 1.0)
    invalid_record = record("Q3", 1.0)
    # Envelope 1 supersedes envelope 0.
    records_by_envelope = [
        [invalid_record],
        [valid_record, record("2021", None)],
        [valid_record, None, invalid_record],
        None,
    ]
    deliver(
        "indicator_envelopes",
        [
            (i, f"X{max(i, 1)}", "I", SNAPSHOT_DATE, "", "", 0, records)
            for i, records in enumerate(records_by_envelope)
        ],
    )
    assert collect_sorted_rows(run(marts.strict_load_job)) == [
        ("annual", 1, True, 2, 0, None, None, 2),
        ("annual", 2, False, 3, 2, 1, None, 0),
        ("annual", 3, True, 0, 0, None, None, 0),
        ("meeting", 1, True, 5, 0, None, None, 3),
        ("meeting", 2, False, 5, 1, 900, "n/a", 0),
    ]


def test_outage_report_classifies_item_entity_and_flow_outages(run, deliver):
    may = parse_timestamp("2026-05-01")
    june = parse_timestamp("2026-06-01")
    deliver("rate_decisions", [(1, 2, None, None, None)])
    deliver(
        "series_files",
        [
            (i, 1, name, may if name == "gdp" else june, "")
            for i, name in enumerate(SERIES)
        ],
    )
    deliver("series_files", [(9, 2, "unexpected", june, "")])
    lending_rate_code = "FR.INR.LEND"
    deliver(
        "api_responses",
        [
            (1, "X", lending_rate_code, may, 200, make_response_body()),
            (2, "X", lending_rate_code, june, 500, ""),
        ],
    )
    assert collect_sorted_rows(
        run(ingest.download_outage_report, [SNAPSHOT_DATE, SNAPSHOT_DATE]).drop(
            "run_date"
        )
    ) == [
        *(
            (
                "annual",
                "X",
                code,
                "flow",
                may.date() if code == lending_rate_code else None,
            )
            for code in sorted(ANNUAL_INDICATORS)
        ),
        ("series", "1", "gdp", "item", may.date()),
        *(("series", "2", name, "entity", None) for name in sorted(SERIES)),
    ]
