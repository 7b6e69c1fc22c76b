"""Tests for scoring multiple batches of rows with binned trees."""

import numpy as np

from ratecast.ml import trees
from tests.compare import collect_sorted_rows


def test_tree_lookups_are_built_once_per_task(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_lookups = trees._lookups

    def count_lookup_calls(leaf_bounds):
        call_count.add(1)
        return original_lookups(leaf_bounds)

    monkeypatch.setattr(trees, "_lookups", count_lookup_calls)
    stump = np.array([[[0, 0]], [[1, trees.BINS - 1]]])
    forest = trees.TreeEnsemble(
        False,
        [1.0],
        [np.array([9.5])],
        [stump, trees.root(1)],
        [np.eye(2), np.eye(2)[:1]],
    )
    probability_counts_df = (
        spark.range(30_000, numPartitions=1)
        .groupBy(forest.chances(["id"]).alias("chances"))
        .count()
    )
    assert collect_sorted_rows(probability_counts_df) == [
        ([0.5, 0.5], 29_990),
        ([1.0, 0.0], 10),
    ]
    assert call_count.value == 2
