"""Tests for ordered operators and as-of joins against pandas, with both sliced and unsliced groups."""

from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratecast.operators import ordered
from ratecast.operators.asof import AsOfHistory, asof_join, history_join
from ratecast.operators.ordered import SLICE_COLUMN, RowOrder
from ratecast.operators.slicing import Slicing
from ratecast.session import scoped_setting
from tests.compare import assert_same_rows, collect_sorted_rows

parametrize_group_keys = pytest.mark.parametrize(
    "by", [["key"], []], ids=["keyed", "keyless"]
)


def to_tuples(pdf: pd.DataFrame) -> list[tuple]:
    return list(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    )


@pytest.fixture
def series() -> pd.DataFrame:
    """Return data covering a hot key with long gaps, a null key, a key with only null values and a single-row key."""
    rng = np.random.default_rng(1)
    keys = ["hot"] * 90 + [None] * 25 + ["empty"] * 12 + ["single"]
    pdf = pd.DataFrame(
        {
            "key": keys,
            "step": np.arange(len(keys)) // 3,
            "tie": np.arange(len(keys)) % 3,
        }
    )
    pdf["value"] = np.where(rng.random(len(keys)) < 0.4, np.nan, rng.random(len(keys)))
    pdf.loc[[*range(14), *range(40, 65), *range(115, 127)], "value"] = np.nan
    return pdf


@pytest.fixture
def rows(frame, series):
    return frame(
        to_tuples(series.sample(frac=1, random_state=2)),
        "key string, step long, tie long, value double",
    )


def apply_ordered(df, by, transform):
    return Slicing.measure(df, by, ["step", "tie"]).apply(df, transform)


def group_values(series: pd.DataFrame, by):
    return series.groupby(series["key"].fillna("") if by else np.zeros(len(series)))[
        "value"
    ]


def test_only_oversized_groups_are_sliced(spark):
    df = spark.range(900_000).withColumn(
        "key", F.when(F.col("id") < 300_000, -1).otherwise(F.col("id") % 500)
    )
    slicing = Slicing.measure(df, ["key"], ["id"])
    slice_sizes = collect_sorted_rows(
        slicing.with_slice(df).groupBy(SLICE_COLUMN).count()
    )
    assert collect_sorted_rows(slicing.cuts, "key") == [(-1,)]
    assert max(count for _, count in slice_sizes) < 170_000
    assert Slicing.measure(df.where("key >= 0"), ["key"], ["id"]).cuts is None


def test_hot_key_slices_are_spread_across_partitions(spark, tiny_pieces):
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") < 10_000, -1).otherwise(F.col("id") % 500)
    )
    numbered_df = Slicing.measure(df, ["key"], ["id"]).apply(
        df, partial(ordered.with_position, name="position")
    )
    partitions_pdf = numbered_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert partitions_pdf[partitions_pdf.key == -1].task.value_counts().max() < 5_000


def test_slicing_scales_to_tens_of_thousands_of_slices(spark, tiny_pieces):
    df = spark.range(100_000).withColumn("key", F.col("id") % 2)
    with scoped_setting(spark, "spark.sql.shuffle.partitions", "5000"):
        slicing = Slicing.measure(df, ["key"], ["id"])
    lagged_df = slicing.apply(df, partial(ordered.with_lags, lags={"previous": "id"}))
    assert slicing.most_cuts >= 10_000
    assert lagged_df.where("previous = id - 2").count() == 100_000 - 2


@parametrize_group_keys
def test_positions_match_pandas_cumcount(rows, series, by, any_piece_size):
    result_df = apply_ordered(rows, by, partial(ordered.with_position, name="position"))
    assert_same_rows(
        result_df,
        to_tuples(series.assign(position=group_values(series, by).cumcount())),
    )


@parametrize_group_keys
@pytest.mark.parametrize("offset", [1, 12])
def test_lags_span_short_slices(rows, series, by, offset, any_piece_size):
    result_df = apply_ordered(
        rows, by, partial(ordered.with_lags, lags={"lag": "value"}, offset=offset)
    )
    assert_same_rows(
        result_df, to_tuples(series.assign(lag=group_values(series, by).shift(offset)))
    )


@parametrize_group_keys
def test_forward_and_backward_fills_span_all_null_slices(
    rows, series, by, any_piece_size
):
    def fill_both_directions(df, order):
        return ordered.fill_backward(
            ordered.fill_forward(df, order, {"earlier": "value"}),
            order,
            {"later": "value"},
        )

    result_df = apply_ordered(rows, by, fill_both_directions)
    grouped_values = group_values(series, by)
    assert_same_rows(
        result_df,
        to_tuples(
            series.assign(earlier=grouped_values.ffill(), later=grouped_values.bfill())
        ),
    )


def test_fill_gaps_records_value_origin(frame):
    df = frame(
        [(1, 1, None), (1, 2, 5.0), (1, 3, None), (1, 4, 6.0), (2, 1, None)],
        "key int, step int, x double",
    )
    assert collect_sorted_rows(
        ordered.fill_gaps(df, RowOrder(["key"], ["step"]), ["x"]),
        "key",
        "step",
        "x",
        "x_origin",
    ) == [
        (1, 1, 5.0, "backward"),
        (1, 2, 5.0, "own"),
        (1, 3, 5.0, "forward"),
        (1, 4, 6.0, "own"),
        (2, 1, None, "none"),
    ]


@parametrize_group_keys
def test_empty_input_returns_no_rows(rows, by, tiny_pieces):
    assert (
        apply_ordered(
            rows.limit(0), by, partial(ordered.with_position, name="position")
        ).count()
        == 0
    )


@parametrize_group_keys
@pytest.mark.parametrize("how", ["left", "inner"])
def test_asof_join_matches_pandas(frame, by, how):
    rng = np.random.default_rng(3)

    def make_random_pdf(size: int) -> pd.DataFrame:
        columns = {
            "id": np.arange(size),
            "key": rng.integers(0, 4, size),
            "t": rng.integers(0, 30, size),
        }
        return pd.DataFrame(columns).sort_values(["t", "id"])

    events_pdf = make_random_pdf(60).assign(t=lambda pdf: pdf["t"] - 5)
    readings_pdf = (
        make_random_pdf(80).rename(columns={"id": "version"}).query("key < 3")
    )
    readings_pdf["value"] = np.where(
        rng.random(len(readings_pdf)) < 0.3, np.nan, rng.random(len(readings_pdf))
    )
    expected_pdf = pd.merge_asof(
        events_pdf, readings_pdf[[*by, "t", "version", "value"]], on="t", by=by or None
    )

    date_col = F.date_from_unix_date(F.col("t").cast("int"))
    left_df = frame(to_tuples(events_pdf), "id long, key long, t long").withColumn(
        "day", date_col
    )
    right_df = frame(
        to_tuples(readings_pdf), "version long, key long, t long, value double"
    ).withColumn("seen", date_col)
    history = AsOfHistory(
        right_df, "seen", ["t", "version"], {"match": F.struct("version", "value")}
    )
    result_df = asof_join(left_df, history, by, "day", how).select(
        "id", "key", "t", "match.*"
    )
    assert_same_rows(
        result_df,
        to_tuples(
            expected_pdf.dropna(subset="version") if how == "inner" else expected_pdf
        ),
    )


def test_history_join_spans_blocks(frame, any_piece_size):
    start = date(2020, 1, 1)
    history_rows = [(1, n, start + timedelta(n // 4)) for n in range(700)] + [
        (2, 0, start)
    ]
    event_rows = [
        (key, start + timedelta(n)) for key in (1, 1, 3) for n in (-1, 0, 63, 64, 400)
    ]
    history_df = frame(history_rows, "key int, n int, seen date")
    slicing = Slicing.measure(history_df, ["key"], ["n"])
    result_df = history_join(
        frame(event_rows, "key int, day date"),
        history_df,
        slicing,
        on="day",
        visible_from="seen",
    )
    expected = [
        (key, day, n, recency)
        for key, day in set(event_rows)
        for recency, n in enumerate(
            (
                n
                for history_key, n, seen in history_rows[::-1]
                if history_key == key and seen <= day
            ),
            start=1,
        )
    ]
    assert_same_rows(result_df.select("key", "day", "n", "recency"), expected)
