"""Tests for the contents and shuffle counts of the daily readings table. All readings are synthetic."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from ratecast.jobs import gold
from ratecast.operators.ranking import latest_per_key
from ratecast.operators.slicing import Slicing
from ratecast.plans import mart
from ratecast.plans.decisions import stage_decisions
from ratecast.plans.mart import Readings
from ratecast.session import scoped_setting
from ratecast.storage.buckets import BUCKET_COUNT_CONF
from tests import samples
from tests.compare import collect_sorted_rows
from tests.samples import NAN, day, to_epoch_nanos

KNOWN = day("2019-07-01")
JUNE = to_epoch_nanos("2019-06-01")
EDGE_CASE_READINGS = [
    *[(900, 1, "cpi", KNOWN, JUNE, 1.0, 2.0)] * 2,
    (901, 1, "cpi", None, JUNE, 3.0, 4.0),
    (None, 1, "cpi", KNOWN, JUNE, 5.0, 6.0),
    (902, 1, "cpi", KNOWN, JUNE + 1, NAN, 1.0),
    (903, 1, "cpi", KNOWN, None, 1.0, 1.0),
    (904, 1, None, KNOWN, JUNE, 1.0, 1.0),
    (905, None, "cpi", KNOWN, JUNE, 7.0, 8.0),
    *(
        (1000 + n, economy, "gdp", KNOWN, JUNE + n % 7, float(n), 1.0)
        for n in range(60)
        for economy in (1, None)
    ),
]


@pytest.fixture
def readings(frame) -> Readings:
    rows = [*samples.observations(1), *samples.observations(2), *EDGE_CASE_READINGS]
    return Readings.from_observations(frame(rows, "observations"))


@pytest.fixture
def staged(frame):
    edge_cases = [
        *[(900, 1, "4 Jun 2019", None, None)] * 2,
        (901, None, "4 Jun 2019", "0", "1"),
        (902, 3, None, "0", "1"),
    ]
    return stage_decisions(
        frame(
            [*samples.decisions(1), *samples.decisions(3), *edge_cases],
            "rate_decisions",
        )
    )


def test_indexing_readings_shuffles_once(lake, readings, plans_writing):
    gold.index_readings(lake, readings)
    (plan,) = plans_writing("clean/daily_readings")
    assert plan.count("Exchange") == 1


def test_edge_case_readings_are_indexed_in_correct_buckets(
    lake, readings, frame, any_piece_size
):
    table = lake.daily_readings
    expected_df = mart.deduplicate_daily_readings(readings, mark_disputes=True).select(
        *table.read().columns
    )
    gold.index_readings(lake, readings.where(F.lit(False)))
    assert table.exists() and table.read().isEmpty()
    with scoped_setting(lake.spark, BUCKET_COUNT_CONF, "5"):
        gold.index_readings(lake, readings)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(expected_df)
    economy_df = table.read(table.buckets_of(frame([(1,)], "economy_id long"))).where(
        "economy_id = 1"
    )
    assert collect_sorted_rows(
        economy_df.where("obs_date = '2019-06-01'"), "series", "measure_1"
    ) == [("cpi", 1.0), ("gdp", 55.0)]


def test_skewed_days_are_deduplicated_before_repartitioning(
    lake, readings, tiny_pieces
):
    key, df = lake.daily_readings.key, readings.rows
    keep_latest = partial(latest_per_key, key=key, order=readings.order)
    assert (
        Slicing.measure(df, key, ["obs_date"]).shrink_oversized(df, keep_latest).count()
        == df.count() - 2 * 59
    )


def test_single_economy_is_spread_across_partitions(spark, lake):
    df = spark.range(8000).selectExpr(
        "1L AS economy_id", "'cpi' AS series", "date_from_unix_date(id) AS obs_date"
    )
    with scoped_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        partition_sizes = collect_sorted_rows(
            lake.daily_readings.gather(df).groupBy(F.spark_partition_id()).count(),
            "count",
        )
    assert max(partition_sizes) < (2000,)


@pytest.mark.parametrize("has_merges", [False, True])
def test_as_of_join_on_indexed_readings_shuffles_once(
    lake, readings, staged, monkeypatch, capsys, has_merges
):
    monkeypatch.setattr("ratecast.storage.buckets._needs_compacting", lambda _: False)
    gold.index_readings(lake, readings)
    if has_merges:
        gold.index_readings(lake, readings.where(F.col("obs_id") == 1000), KNOWN)
    decisions_df = staged.where("economy_id IS NOT NULL")
    indexed_readings = gold.read_daily_readings(
        lake, decisions_df.select("economy_id").distinct()
    )
    features_df = mart.get_features_as_of(decisions_df, indexed_readings, "repeats")
    features_df.explain()
    _, before_last_shuffle = capsys.readouterr().out.split("Exchange", 1)
    assert (
        "partial_max" not in before_last_shuffle
        and bool(indexed_readings.order) == has_merges
    )
    assert collect_sorted_rows(features_df) == collect_sorted_rows(
        mart.get_features_as_of(decisions_df, readings, "repeats")
    )


def test_refreshable_mart_is_built_from_indexed_readings(
    lake, readings, staged, plans_writing
):
    mart_df = gold.write_decision_mart(lake, staged, readings, refreshable=True)
    (plan,) = plans_writing("gold/mart_decisions")
    assert "clean/daily_readings" in plan and "obs_id" not in plan
    assert (
        collect_sorted_rows(mart_df)
        == collect_sorted_rows(mart.decision_mart(staged, readings))
        and mart_df.count() == 6
    )
    assert gold.write_decision_mart(
        lake, staged, readings.where(F.lit(False)), refreshable=True
    ).isEmpty()


@pytest.mark.parametrize("obs_id", [900, None])
def test_conflicting_readings_with_same_id_resolve_to_max_feature_value(
    lake, frame, staged, obs_id
):
    conflicting_rows = [
        (obs_id, 1, "productivity", KNOWN, JUNE, *measures)
        for measures in ((1.0, 9.0), (2.0, 3.0))
    ]
    readings = Readings.from_observations(
        frame([*samples.observations(), *conflicting_rows], "observations")
    )
    mart_df = gold.write_decision_mart(lake, staged, readings, refreshable=True)
    assert collect_sorted_rows(
        mart_df.where("decision_id = 102"), "year_ended_productivity_growth"
    ) == [(9.0,)]
