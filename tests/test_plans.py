"""Tests for the physical plan properties that let the jobs scale to large, skewed tables."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from ratecast.operators.joins import lookup_join
from ratecast.operators.slicing import Slicing
from ratecast.plans import mart
from ratecast.queries import alignment, decisions, ingest, marts, series
from ratecast.session import scoped_setting
from ratecast.sources.decision_pages import read_pages
from ratecast.sources.downloads import with_snapshot_date
from ratecast.sources.tables import Inputs
from ratecast.storage.snapshots import filter_by_snapshot_date
from tests.samples import day


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with scoped_setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_mart_scans_observations_once_and_stays_distributed(spark, tiny, plan_of):
    plan = plan_of(
        mart.decision_mart(decisions.staged(spark, tiny), marts.readings(spark, tiny))
    )
    assert not re.search("NestedLoop|Cartesian|SinglePartition|Python", plan)
    assert plan.count("observations.parquet") == 1
    assert "partial_max" in plan and "In(series" in plan


@pytest.mark.parametrize(
    "query", [alignment.asof_join_inner, alignment.asof_join_as_known]
)
def test_asof_join_scans_observations_once(spark, tiny, plan_of, query):
    joined_df = query(spark, tiny)
    joined_df.collect()
    final_plan, _ = plan_of(joined_df).split("== Initial Plan ==")
    assert final_plan.count("observations.parquet") == 1


def test_slicing_computes_sizes_and_boundaries_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = (
        spark.range(600_000)
        .mapInArrow(count_rows, "id long")
        .withColumn("key", F.col("id") % 2)
    )
    assert Slicing.measure(df, ["key"], ["id"]).cuts is not None
    assert rows_read.value == 600_000


def test_decision_ordinals_avoid_single_partition_sort(spark, tiny, plan_of):
    leading_window_columns = re.findall(
        r"windowspecdefinition\((\w+)#",
        plan_of(decisions.decision_ordinals(spark, tiny)),
    )
    assert leading_window_columns and "decision_date" not in leading_window_columns


def test_series_head_tail_limits_rows_before_shuffle(spark, tiny, plan_of):
    assert (
        len(
            re.findall(
                "WindowGroupLimit.*Partial",
                plan_of(series.series_head_tail(spark, tiny)),
            )
        )
        == 2
    )


def page_rows(spark, folder):
    return read_pages(Inputs(spark, folder).documents("decision_pages"))


@pytest.mark.parametrize(
    "query",
    [
        page_rows,
        ingest.series_column_scan,
        ingest.cube_series_labels,
        ingest.api_response_split,
    ],
)
def test_documents_are_parsed_in_jvm_without_grouping(spark, tiny, plan_of, query):
    assert not re.search(
        "EvalPython|InArrow|InPandas|hashpartitioning", plan_of(query(spark, tiny))
    )


def test_response_and_cube_bodies_are_parsed_once(spark, tiny, plan_of):
    response_plan, cube_plan = (
        plan_of(query(spark, tiny))
        for query in (ingest.api_response_split, ingest.cube_series_labels)
    )
    assert (
        response_plan.count("parseJson") == 1 and "get_json_object" not in response_plan
    )
    assert cube_plan.count('{"framed"') == 1 and "get_json_object(body" not in cube_plan


def test_gap_report_prunes_content_columns(spark, tiny, plan_of):
    assert not re.search("csv_text|records", plan_of(ingest.snapshot_gaps(spark, tiny)))


def test_snapshot_date_filter_is_pushed_down(spark, tiny, plan_of):
    responses_df = with_snapshot_date(Inputs(spark, tiny).documents("api_responses"))
    assert "GreaterThanOrEqual(fetched_at" in plan_of(
        filter_by_snapshot_date(responses_df, day("2026-06-01"))
    )


def test_skew_join_optimization_applies_between_aggregations_on_join_key(
    spark, plan_of
):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.shuffle.partitions": "64",
    }
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    skewed_df = spark.range(90_000, numPartitions=8).select(key, F.rand(1).alias("x"))
    means_df = skewed_df.groupBy("key").agg(F.avg("x").alias("mean"))
    with ExitStack() as stack:
        for setting in skew_join_conf.items():
            stack.enter_context(scoped_setting(spark, *setting))
        max_deviation_df = (
            lookup_join(skewed_df, means_df, ["key"])
            .groupBy("key")
            .agg(F.max(F.col("x") - F.col("mean")))
        )
        max_deviation_df.collect()
    assert "skew=true" in plan_of(max_deviation_df)
