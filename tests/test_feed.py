"""Tests for the decision feed against a page-by-page replay in plain Python. The pages built here are synthetic."""

import random
from unittest import mock

import pytest

from ratecast.jobs import feed, training
from ratecast.plans import dashboard, mart
from ratecast.plans.mart import Readings
from ratecast.queries.feed import (
    decision_feed,
    decision_feed_to_mart,
    decision_publish_job,
    decision_reload_job,
)
from ratecast.storage.tables import Table
from ratecast.storage.topic import Topic
from ratecast.streaming.decisions import subscribe
from tests import plain, samples
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import FAST_MODEL_SETTINGS, day, parse_timestamp, page, payload

STAGED_COLUMNS = (
    "economy_id",
    "decision_date",
    "rate_change",
    "cash_rate",
    "origin",
    "page_id",
)


@pytest.fixture
def jumbled(inputs, deliver) -> str:
    """Write pages with random, duplicate and invalid dates, and with out-of-order and tied fetch timestamps."""
    rng = random.Random(8)
    dates = [
        f"{n} {month} 2019"
        for n in (1, 5, 31)
        for month in ("Feb", "Oct", "November", "Dec")
    ]

    def make_random_page():
        return page(
            *(
                (text, rng.choice(["", "+1"]), rng.random())
                for text in rng.choices(dates, k=3)
            )
        )

    fetch_times = [parse_timestamp(f"2026-06-0{rng.randint(1, 4)}") for _ in range(60)]
    deliver(
        "decision_pages",
        [
            (n, n % 8, "", ts, make_random_page() if n % 7 else "error")
            for n, ts in enumerate(fetch_times)
        ],
    )
    deliver(
        "rate_decisions",
        [
            *samples.decisions(1),
            *samples.decisions(2),
            (900, 3, "99 May 2099", "0", "1"),
        ],
    )
    return inputs.folder


@pytest.fixture(params=["small", "jumbled"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def compute_expected_replay(input_dir: str) -> list[tuple]:
    existing_rows = plain.table(input_dir, "rate_decisions")
    history_rows = [
        (
            row["economy_id"],
            date,
            row["change_text"],
            row["cash_rate_text"],
            "history",
            None,
        )
        for row in existing_rows
        if (date := plain.decision_date(row["date_text"]))
    ]
    new_rows = plain.replay(plain.table(input_dir, "decision_pages"), existing_rows)
    return history_rows + [
        (economy, date, change, rate, route, page_id)
        for economy, date, route, _, change, rate, page_id in new_rows
    ]


def test_feed_matches_sequential_page_replay(spark, folder):
    assert_same_rows(decision_feed(spark, folder), compute_expected_replay(folder))


def test_publisher_uses_latest_usable_page(spark, folder):
    usable_pages = [
        row
        for row in plain.table(folder, "decision_pages")
        if plain.page_rows(row["html"])
    ]
    latest_pages = plain.get_latest_per_key(
        usable_pages,
        lambda row: row["economy_id"],
        lambda row: (row["fetched_at"], row["page_id"]),
    )
    expected = [
        row[:-1]
        for row in plain.replay(latest_pages, plain.table(folder, "rate_decisions"))
    ]
    assert {"batch", "message"} == {row[2] for row in expected}
    assert_same_rows(decision_publish_job(spark, folder), expected)


def test_failures_and_reruns_do_not_lose_or_duplicate_rows(lake, inputs, jumbled):
    pages_df = inputs.table("decision_pages")
    for target, step in ((Topic, "publish"), (feed, "subscribe")):
        feed.import_history(lake, inputs.table("rate_decisions"))
        with mock.patch.object(target, step, side_effect=OSError), pytest.raises(
            OSError
        ):
            feed.replay_pages(lake, pages_df)
    for _ in range(2):
        feed.replay_pages(lake, pages_df)
        assert_same_rows(
            feed.read_staged_decisions(lake).select(*STAGED_COLUMNS),
            compute_expected_replay(jumbled),
        )
    decision_keys = collect_sorted_rows(
        lake.decisions.read(), "decision_id", "economy_id", "date_text"
    )
    assert len(set(decision_keys)) == len(decision_keys)
    assert set(collect_sorted_rows(lake.load("quarantine/page_rows"), "date_text")) == {
        ("31 Feb 2019",),
        ("31 November 2019",),
    }
    assert lake.load("reports/unusable_pages").count() == 9


def test_unreadable_high_water_marks_fail_the_run_instead_of_reloading_history(
    lake, inputs, jumbled
):
    with mock.patch.object(Table, "read", side_effect=OSError), pytest.raises(OSError):
        feed.publish(lake, inputs.table("decision_pages"))
    assert not lake.decisions.exists()


def test_corrected_page_restores_deleted_decision(lake, frame):
    feed.import_history(lake, frame(samples.decisions(), "rate_decisions"))

    def replay_and_collect_streamed_rates(rate: str) -> list[tuple]:
        html = page(("3 Dec 2019", "-0.25", rate))
        feed.replay_pages(
            lake,
            frame([(1, 1, "", parse_timestamp("2019-12-04"), html)], "decision_pages"),
        )
        return collect_sorted_rows(
            lake.decisions.read().where("origin = 'message'"), "cash_rate_text"
        )

    assert replay_and_collect_streamed_rates("12.5") == [("12.5",)]
    feed.delete_decisions(lake, "3 Dec 2019")
    assert (
        replay_and_collect_streamed_rates("1.25")
        == replay_and_collect_streamed_rates("1.25")
        == [("1.25",)]
    )


def test_same_day_decisions_are_ordered_by_message_timestamp(
    lake, inputs, deliver, frame
):
    feed.import_history(lake, frame(samples.decisions(), "rate_decisions"))
    messages = [
        (
            9 - n,
            1,
            parse_timestamp(f"2019-10-0{n}"),
            payload("1 Oct 2019", cash_rate=str(n)),
        )
        for n in range(1, 6)
    ]
    deliver("decision_messages", messages)
    subscribe(lake, inputs.stream("decision_messages"))
    readings = Readings.from_observations(frame(samples.observations(), "observations"))
    trends_df = dashboard.trends(
        mart.decision_mart(feed.read_staged_decisions(lake), readings),
        day("2019-10-01"),
    )
    assert collect_sorted_rows(trends_df, "point_no", "cash_rate") == list(
        enumerate([1.5, 1, 2, 3, 4, 5])
    )


@pytest.fixture
def two_economies(inputs, deliver) -> str:
    """Economy 1 has history and a page that drops one meeting and adds one; economy 2 has only two pages."""
    deliver("observations", [*samples.observations(1), *samples.observations(2)])
    deliver("rate_decisions", [*samples.decisions(1), (900, 1, "1 Oct 2019", "0", "9")])
    june = ("4 Jun 2019", "-0.25", "1")
    october = ("1 Oct 2019", "0", "2")
    december = ("3 Dec 2019", "+0.25", "3")
    pages = [
        (1, page(december, october, ("6 Aug 2019", "0", "4"), june)),
        (2, page(june)),
        (2, page(october, june)),
    ]
    for page_id, (economy, html) in enumerate(pages, start=1):
        deliver(
            "decision_pages",
            [(page_id, economy, "", parse_timestamp(f"2020-01-0{page_id}"), html)],
        )
    return inputs.folder


def test_mart_includes_history_initial_loads_and_messages(spark, two_economies):
    columns = (
        "economy_id",
        "mart_index",
        "origin",
        "decision_id",
        "page_id",
        "unemployment_rate_lag1",
    )
    assert collect_sorted_rows(
        decision_feed_to_mart(spark, two_economies), *columns
    ) == [
        (1, 0, "history", 101, None, None),
        (1, 1, "history", 102, None, 5.1),
        (1, 2, "history", 103, None, 5.2),
        (1, 3, "history", 104, None, 5.2),
        (1, 4, "history", 900, None, 5.3),
        (1, 5, "message", None, 1, 5.3),
        (2, 0, "batch", None, 2, None),
        (2, 1, "message", None, 3, 5.2),
    ]


def test_decisions_with_null_id_are_included_in_training_and_forecasts(
    lake, inputs, two_economies
):
    feed.import_history(lake, inputs.table("rate_decisions"))
    feed.build_mart_from_feed(
        lake,
        inputs.table("decision_pages"),
        Readings.from_observations(inputs.table("observations")),
    )
    run = training.train_meeting_models(lake, day("2020-01-05"), FAST_MODEL_SETTINGS)
    assert collect_sorted_rows(run.rows.groupBy("is_test").count()) == [
        (False, 4),
        (True, 2),
    ]
    forecasts = collect_sorted_rows(
        training.get_meeting_artifacts(lake).forecasts.read(),
        "economy_id",
        "decision_id",
        "decision_date",
    )
    assert forecasts == [(1, None, day("2019-12-03")), (2, None, day("2019-10-01"))]


def test_reload_reconciles_every_meeting(spark, two_economies):
    assert collect_sorted_rows(
        decision_reload_job(spark, two_economies, day("2019-06-05")).drop("rate_change")
    ) == [
        (1, day("2019-02-05"), "kept", 1, 1, 0, "1.50"),
        (1, day("2019-04-02"), "kept", 1, 1, 1, "1.50"),
        (1, day("2019-06-04"), "kept", 1, 1, 1, "1.25"),
        (1, day("2019-06-30"), "removed", 1, 0, 0, None),
        (1, day("2019-08-06"), "added", 0, 1, 1, "4"),
        (1, day("2019-10-01"), "reloaded", 2, 1, 1, "2"),
        (1, day("2019-12-03"), "reloaded", 1, 1, 1, "3"),
        (2, day("2019-06-04"), "kept", 1, 1, 1, "1"),
        (2, day("2019-10-01"), "reloaded", 1, 1, 1, "2"),
    ]
