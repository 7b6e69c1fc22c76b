"""Tests for the per-series as-of join against a brute-force reference."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ratecast.operators.asof import AsOfHistory
from ratecast.operators.timelines import asof_join_per_series
from ratecast.plans import alignment
from tests.compare import assert_same_rows


@pytest.mark.parametrize("out_of_order", [False, True])
def test_asof_join_selects_highest_ranked_visible_row_per_series(
    frame, any_piece_size, out_of_order
):
    choice = random.Random(4).choice
    dates = [None, *(date(1969, 12, 20) + timedelta(n) for n in range(25))]
    history_rows = [
        (
            choice([None, 1, 2]),
            choice([None, "a", "é"]),
            choice(dates),
            choice([None, *range(40)]),
            n,
        )
        for n in range(300)
    ]
    history_rows += [(3, "a", dates[5], 0, 301)]
    left_rows = [(key, day) for key in (None, 1, 1, 2, 3, 4) for day in dates]
    value_exprs = {
        "any": F.col("id"),
        "even": F.when(F.col("id") % 2 == 0, F.col("id")),
    }
    history_df = frame(
        history_rows, "key int, series string, seen date, rank long, id long"
    ).repartition(3)
    history = AsOfHistory(history_df, "seen", ["rank", "id"], value_exprs, out_of_order)

    expected = []
    for key, day in filter(all, left_rows):
        for series in None, "a", "é":
            candidates = [
                row
                for row in history_rows
                if row[:2] == (key, series) and row[2] and row[2] <= day
            ]
            candidates.sort(
                key=lambda row: (
                    out_of_order or row[2],
                    -1 if row[3] is None else row[3],
                    row[4],
                )
            )
            if ids := [row[4] for row in reversed(candidates)]:
                expected.append(
                    (
                        key,
                        day,
                        series,
                        ids[0],
                        next((n for n in ids if n % 2 == 0), None),
                    )
                )
    assert_same_rows(
        asof_join_per_series(
            frame(left_rows, "key long, day date"), history, ["key"], "series", "day"
        ),
        expected,
    )


def assert_one_shuffle_per_side(join_fn, frame, capsys) -> None:
    staged_df = frame(
        [(1, 1, date(2020, 1, 1))],
        "decision_id long, economy_id long, decision_date date",
    )
    join_fn(
        staged_df, frame([(1, 1, "cpi", date(2019, 1, 1), 0, 1.0, 2.0)], "observations")
    ).explain()
    plan = capsys.readouterr().out
    # Exclude the shuffles that compute per-bucket row counts.
    assert plan.count("Exchange hashpartitioning") - plan.count("partial_count") == 2
    assert "SortAggregate" not in plan and "Window" not in plan


def test_latest_as_known_avoids_extra_sorts_and_shuffles(frame, capsys):
    assert_one_shuffle_per_side(alignment.latest_as_known, frame, capsys)


def test_latest_of_every_series_avoids_extra_sorts_and_shuffles(frame, capsys):
    assert_one_shuffle_per_side(alignment.latest_of_every_series, frame, capsys)
