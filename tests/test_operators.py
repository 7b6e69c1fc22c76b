"""Tests for the ranking, join, reshape, selection, statistics and data quality operators."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ratecast.operators import joins, quality, ranking, reshape, statistics
from ratecast.operators.selection import build_smallest_n_condition
from ratecast.queries.series import series_quartiles_approx
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import INF, NAN, day


def test_latest_per_key_preserves_nulls(frame):
    df = frame(
        [("a", 1, 9, 1.0), ("a", 2, 1, None), (None, 1, 1, 3.0)],
        "key string, day int, id int, x double",
    )
    assert collect_sorted_rows(ranking.latest_per_key(df, ["key"], ["day", "id"])) == [
        (None, 1, 1, 3.0),
        ("a", 2, 1, None),
    ]


def test_top_n_and_last_n_rank_in_ascending_order(frame):
    df = frame([("a", 3), ("a", 1), ("a", 2), ("b", 7)], "key string, n int")
    assert collect_sorted_rows(ranking.last_n_per_key(df, ["key"], ["n"], 2)) == [
        ("a", 2, 1),
        ("a", 3, 2),
        ("b", 7, 1),
    ]
    assert collect_sorted_rows(ranking.top_n_per_key(df, [], ["n"], 2)) == [
        ("a", 1, 1),
        ("a", 2, 2),
    ]


def test_apply_corrections_ignores_nulls_and_inserts_no_rows(frame):
    df = frame(
        [(1, 1.0, 2.0), (1, None, None), (2, 5.0, 6.0)], "key int, a double, b double"
    )
    corrections_df = frame(
        [(1, None, 9.0), (3, 0.0, 0.0)], "key int, a double, b double"
    )
    corrected_df = joins.apply_corrections(df, corrections_df, ["key"])
    assert collect_sorted_rows(corrected_df) == [
        (1, None, 9.0, True),
        (1, 1.0, 9.0, True),
        (2, 5.0, 6.0, False),
    ]
    assert collect_sorted_rows(
        joins.apply_corrections(corrected_df, corrections_df, ["key"])
    ) == collect_sorted_rows(corrected_df)


def test_lookup_join_matches_int_and_long_keys(frame):
    joined_df = joins.lookup_join(
        frame([(1,)], "key long"), frame([(1, "found")], "key int, x string"), ["key"]
    )
    assert collect_sorted_rows(joined_df) == [(1, "found")]


def test_change_detection_uses_null_safe_equality(frame):
    before_df = frame([(1, None), (2, None), (3, 1.0), (4, 0.0)], "key int, x double")
    after_df = frame(
        [(1, None), (2, 1.0), (3, None), (4, -0.0), (5, None)], "key int, x double"
    )
    change_kinds = [
        kind
        for _, kind in collect_sorted_rows(
            joins.with_change_kind(after_df, before_df, ["key"]), "key", "change_kind"
        )
    ]
    assert change_kinds == ["unchanged", "updated", "updated", "unchanged", "inserted"]


def test_strict_pivot_accepts_duplicates_and_rejects_conflicting_values(frame):
    df = frame(
        [
            (1, "A.B", 1.0, 1),
            (1, "A.B", 1.0, 2),
            (2, "A.B", 5.0, 1),
            (2, "A.B", 4.0, 2),
            (3, "other", 0.0, 1),
        ],
        "year int, code string, x double, version int",
    )
    pivot_args = ["year"], "code", "x", {"A.B": "ab", "C": "c"}
    assert collect_sorted_rows(
        reshape.pivot_wide(df, *pivot_args, prefer=["version"])
    ) == [(1, 1.0, None), (2, 4.0, None)]
    assert collect_sorted_rows(
        reshape.pivot_wide(df.where("year = 1"), *pivot_args)
    ) == [(1, 1.0, None)]
    with pytest.raises(SparkRuntimeException, match="several values of A.B"):
        reshape.pivot_wide(df, *pivot_args).collect()


def test_sanitise_column_names_replaces_unsafe_characters_and_rejects_collisions(frame):
    assert reshape.sanitise_column_names(
        frame([], "`GDP_%` int, `bulk_AU$` int")
    ).columns == ["GDP__", "bulk_AU_"]
    with pytest.raises(ValueError, match="collide"):
        reshape.sanitise_column_names(frame([], "`a%` int, `A$` int"))


@pytest.mark.parametrize("n", [0, 1, 4_999, 10_000, 17_001, 30_000, 30_001])
def test_selects_exactly_n_smallest_rows(spark, n):
    # A third of the rows tie on the first sort key, and the second key spans the full range of a long.
    sort_keys = F.greatest(F.col("id") - 15_000, F.lit(-5_000)).alias(
        "first"
    ), F.xxhash64("id").alias("second")
    df = spark.range(30_000).select(*sort_keys)
    selected_df = df.where(
        build_smallest_n_condition(df, [F.col("first"), F.col("second")], n)
    )
    assert collect_sorted_rows(selected_df) == collect_sorted_rows(df)[:n]


@pytest.mark.parametrize(
    "describe", [statistics.describe, statistics.describe_short_groups]
)
def test_summary_statistics_match_pandas(frame, describe, any_piece_size):
    values = (
        np.random.default_rng(4).normal(1e6, 1, 200).round(1).tolist() + [1e6] * 100
    )
    rows = [("many", value, None) for value in values] + [
        ("one", 2.0, 1.0),
        ("one", None, 3.0),
    ]
    assert_same_rows(
        describe(frame(rows, "key string, x double, y double"), ["key"], ["x", "y"]),
        [
            ("many", "x", *pd.Series(values).describe()),
            ("many", "y", 0, *[None] * 7),
            ("one", "x", 1, 2.0, None, 2.0, 2.0, 2.0, 2.0, 2.0),
            ("one", "y", *pd.Series([1.0, 3.0]).describe()),
        ],
    )


def test_approximate_quartiles_are_input_values_within_rank_tolerance(
    spark, inputs, deliver
):
    values = np.random.default_rng(10).exponential(size=30_000).round(3)
    values[::3] = 0.5
    for batch in np.array_split(values, 3):
        indexed_values = enumerate([None, NAN, INF, -INF, *batch.tolist()])
        deliver(
            "observations",
            [
                (n, n % 2, "cpi", day("2020-05-01"), None, x, NAN)
                for n, x in indexed_values
            ],
        )
    ((*group_key, count, min_value, q25, q50, q75, max_value),) = collect_sorted_rows(
        series_quartiles_approx(spark, inputs.folder)
    )
    assert (group_key, count, min_value, max_value) == (
        ["cpi", 2020, "measure_1"],
        len(values),
        values.min(),
        values.max(),
    )
    for probability, quartile in ((0.25, q25), (0.5, q50), (0.75, q75)):
        assert (
            quartile in values
            and (values < quartile).mean() - 0.002
            <= probability
            <= (values <= quartile).mean() + 0.002
        )


def test_correlation_is_null_for_a_constant_column(frame):
    pdf = pd.DataFrame(
        np.random.default_rng(5).random((30, 2)), columns=["a", "b"]
    ).assign(c=0.1)
    expected_pdf = pdf.corr()
    result_df = statistics.compute_correlation_matrix(
        frame(pdf.values.tolist(), "a double, b double, c double"), [], "abc"
    )
    assert_same_rows(
        result_df,
        [
            (x, y, 30, None if "c" in x + y else expected_pdf[x][y])
            for x in "abc"
            for y in "abc"
        ],
    )


def test_value_counts_exclude_nulls_and_break_ties_by_value(frame):
    df = frame(
        [(1, label) for label in ["b", "a", "c", "c", None]], "key int, label string"
    )
    assert collect_sorted_rows(statistics.value_counts(df, ["key"], "label")) == [
        (1, "a", 1, 0.25, 2),
        (1, "b", 1, 0.25, 3),
        (1, "c", 2, 0.5, 1),
    ]


def test_not_null_checks_count_null_and_nan_and_pass_on_empty_source(frame):
    df = frame([(NAN, "NaN"), (None, ""), (INF, "junk")], "x double, text string")
    assert collect_sorted_rows(
        quality.run_not_null_checks(
            df, {"all": F.lit(True), "none": F.lit(False)}, ["x", "text"]
        )
    ) == [
        ("all", "text", 3, 0, True),
        ("all", "x", 3, 2, False),
        ("none", "text", 0, 0, True),
        ("none", "x", 0, 0, True),
    ]


def test_finds_missing_items_per_key(frame):
    df = frame([(1, "a"), (1, "a"), (2, "A"), (3, None)], "key int, item string")
    missing_df = quality.find_missing_items(df, ["key"], "item", ["a", "b"])
    assert collect_sorted_rows(missing_df) == [
        (1, "b"),
        (2, "a"),
        (2, "b"),
        (3, "a"),
        (3, "b"),
    ]
