"""Exact k-nearest-neighbour search within groups of any size.

1. Duplicate points are limited to the few with the lowest ids, as the rest can never be selected as neighbours.
2. A group too large for one task is partitioned into cells by a k-d tree fitted to a bounded sample.
3. Each point is queried against its home cell, which gives an upper bound on the distance to its neighbours.
4. It is then queried against only the other cells within that distance, and the results are merged.
"""

import sys
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators import kdtree
from ratecast.operators.balance import sample_for_splitting
from ratecast.operators.joins import lookup_join
from ratecast.operators.kdtree import KdTree, group_indices, find_k_nearest
from ratecast.operators.ranking import top_n_per_key
from ratecast.operators.workers import warm_up_worker
from ratecast.session import get_shuffle_parallelism
from ratecast.storage.scratch import materialize

# Serialise these modules with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(kdtree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_CELL_ROWS = 20_000
_TARGET_CELL_ROWS = 100_000
_BUCKET_ROWS = 20_000
_NEIGHBOURS_SCHEMA = "array<struct<squared_distance double, id long>>"


def with_nearest_neighbours(
    df: DataFrame, *, by: Sequence[str], id_column: str, features: Sequence[str], k: int
) -> DataFrame:
    """Add `neighbours`: the `k` nearest other rows in the group, as structs of `squared_distance` and `id`.

    Squared Euclidean distances over `features`, which must be finite, are rounded to nine decimals, and ties
    are broken by lowest id. `df` is scanned several times, so it should be materialised.
    """
    point = F.struct(*(F.col(name).cast("double").alias(name) for name in features))
    # Build a single string key per group. Hex encoding stops values colliding with the separator or the null marker.
    group_key = F.concat_ws(
        "|",
        *(F.coalesce(F.hex(F.col(name).cast("string")), F.lit("null")) for name in by),
    )
    keyed_df = df.withColumns({"_group": group_key, "_point": point})
    points_df = keyed_df.select(
        "_group", "_point", F.col(id_column).cast("long").alias("id")
    )
    # Request one extra neighbour, because each point also matches itself.
    neighbours_df = _find_neighbours_per_group(points_df, k + 1)
    without_self = F.filter("found", lambda neighbour: neighbour.id != F.col(id_column))
    return lookup_join(keyed_df, neighbours_df, ["_group", "_point"]).select(
        *df.columns, F.slice(without_self, 1, k).alias("neighbours")
    )


def _find_neighbours_per_group(points_df: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest rows for each distinct point in each group."""
    spark = points_df.sparkSession
    row_count = points_df.count()
    # Larger cells mean that each point has to search fewer of them.
    cell_rows = min(
        max(row_count // spark.sparkContext.defaultParallelism, _MIN_CELL_ROWS),
        _TARGET_CELL_ROWS,
    )
    trees = _build_kd_trees(points_df, cell_rows)
    search = partial(
        _search_cells,
        k=k,
        buckets=max(get_shuffle_parallelism(spark), row_count // _BUCKET_ROWS),
    )

    def limit_duplicates(df: DataFrame) -> DataFrame:
        ranked_df = top_n_per_key(df, ["_group", "_point"], ["id"], k)
        return ranked_df.select(
            "_group",
            "_point",
            "id",
            F.when(F.col("place") == 1, np.inf).alias("radius"),
        )

    def search_single_cell(df: DataFrame) -> DataFrame:
        return search(
            limit_duplicates(df).withColumn("cell", F.lit(0).cast("long"))
        ).drop("cell")

    if not trees:
        return search_single_cell(points_df)

    # Safe to broadcast: the number of split groups is bounded by the sampler's cap on the number of pieces.
    split_groups_df = F.broadcast(
        spark.createDataFrame(pa.table({"_group": list(trees)}))
    )
    single_cell_results_df = search_single_cell(
        points_df.join(split_groups_df, "_group", "left_anti")
    )
    # Broadcast the trees as plain tuples, because broadcast variables pickle classes by reference.
    broadcast_trees = spark.sparkContext.broadcast(
        {name: tuple(tree) for name, tree in trees.items()}
    )
    assigned_df = limit_duplicates(
        points_df.join(split_groups_df, "_group", "left_semi")
    ).withColumn("cell", _assign_home_cell(broadcast_trees))
    cell_points_df = materialize(assigned_df, "residents")
    home_results_df = materialize(search(cell_points_df), "neighbours")
    bounded_df = home_results_df.withColumn(
        "radius", F.coalesce(F.get("found", k - 1).squared_distance, F.lit(np.inf))
    )
    queries_df = bounded_df.select(
        "_group",
        "_point",
        "radius",
        F.explode(_find_overlapping_cells(broadcast_trees)).alias("cell"),
    )
    cross_cell_results_df = search(
        cell_points_df.drop("radius").unionByName(queries_df, allowMissingColumns=True)
    )
    merged_top_k = F.slice(
        F.sort_array(F.flatten(F.collect_list("found"))), 1, k
    ).alias("found")
    return single_cell_results_df.unionByName(
        home_results_df.unionByName(cross_cell_results_df)
        .groupBy("_group", "_point")
        .agg(merged_top_k)
    )


def _build_kd_trees(points_df: DataFrame, cell_rows: int) -> dict[str, KdTree]:
    """Fit a tree for each group that needs more than one cell. The sample size cap bounds their total size."""
    with sample_for_splitting(points_df.drop("id"), ["_group"], cell_rows) as sample:
        if sample is None:
            return {}
        sample_table = sample.rows.toArrow()
    matrix = _to_numpy_matrix(sample_table["_point"].combine_chunks())
    groups = _group_indices_by_name(sample_table["_group"].combine_chunks())
    return {
        name: KdTree.fit(matrix[indices], sample.per_piece)
        for name, indices in groups
        if len(indices) > sample.per_piece
    }


def _assign_home_cell(trees: Broadcast) -> Column:
    @F.arrow_udf("long")
    def home_cell(group: pa.Array, point: pa.Array) -> pa.Array:
        matrix = _to_numpy_matrix(point)
        cells = np.zeros(len(group), np.int64)
        for name, indices in _group_indices_by_name(group):
            cells[indices] = KdTree(*trees.value[name]).locate(matrix[indices])
        return pa.array(cells)

    return home_cell("_group", "_point")


def _find_overlapping_cells(trees: Broadcast) -> Column:
    @F.arrow_udf("array<long>")
    def other_cells(
        group: pa.Array, point: pa.Array, radius: pa.Array, home_cell: pa.Array
    ) -> pa.Array:
        matrix = _to_numpy_matrix(point)
        radii = radius.to_numpy()
        row_cell_pairs = [np.empty((2, 0), np.int64)]
        for name, indices in _group_indices_by_name(group):
            point_idx, cells = KdTree(*trees.value[name]).reach(
                matrix[indices], radii[indices]
            )
            row_cell_pairs.append(np.stack([indices[point_idx], cells]))
        row_idx, cell_ids = np.concatenate(row_cell_pairs, axis=1)
        non_home_idx = np.flatnonzero(cell_ids != home_cell.to_numpy()[row_idx])
        non_home_idx = non_home_idx[np.argsort(row_idx[non_home_idx])]
        return _to_list_array(
            row_idx[non_home_idx], pa.array(cell_ids[non_home_idx]), len(group)
        )

    return other_cells("_group", "_point", "radius", "cell")


def _search_cells(rows: DataFrame, k: int, buckets: int) -> DataFrame:
    """Run a nearest-neighbour search in each cell. Rows with a `radius` are queries; rows with an `id` are candidates.

    Small cells are batched into buckets, because one Python call per cell would cost more than the search itself.
    """

    def search_bucket(table: pa.Table) -> pa.Table:
        warm_up_worker()
        matrix = _to_numpy_matrix(table["_point"].combine_chunks())
        cells = table["cell"].to_numpy()
        ids = table["id"].fill_null(0).to_numpy()
        radii = table["radius"].to_numpy()
        is_candidate = table["id"].is_valid().to_numpy()
        results = [(ids[:0], radii[:0], ids[:0])]
        for _, group_rows in _group_indices_by_name(table["_group"].combine_chunks()):
            for _, cell_idx in group_indices(cells[group_rows]):
                indices = group_rows[cell_idx]
                candidate_rows = indices[is_candidate[indices]]
                query_rows = indices[~np.isnan(radii[indices])]
                if len(candidate_rows) and len(query_rows):
                    query_idx, distances, neighbour_ids = find_k_nearest(
                        matrix[candidate_rows],
                        ids[candidate_rows],
                        matrix[query_rows],
                        radii[query_rows],
                        k,
                    )
                    results.append((query_rows[query_idx], distances, neighbour_ids))
        row_idx, distances, neighbour_ids = map(np.concatenate, zip(*results))
        order = np.argsort(row_idx, kind="stable")
        entries = pa.StructArray.from_arrays(
            [distances[order], neighbour_ids[order]], ["squared_distance", "id"]
        )
        neighbour_lists = _to_list_array(row_idx[order], entries, len(table))
        return (
            table.select(["_group", "_point", "cell"])
            .append_column("found", neighbour_lists)
            .take(np.unique(row_idx))
        )

    # A group's cell ids are nearly consecutive, so adding them to the hash spreads its cells evenly across buckets.
    bucket_id = F.pmod(F.hash("_group") + F.col("cell"), F.lit(buckets)).cast("int")
    bucketed_df = rows.withColumn("bucket", bucket_id).repartitionById(
        buckets, "bucket"
    )
    schema = rows.select(
        "_group", "_point", "cell", F.lit(None).cast(_NEIGHBOURS_SCHEMA).alias("found")
    ).schema
    return bucketed_df.groupBy("bucket").applyInArrow(search_bucket, schema)


def _to_numpy_matrix(points: pa.StructArray) -> np.ndarray:
    return np.column_stack([axis.to_numpy() for axis in points.flatten()])


def _group_indices_by_name(names: pa.Array) -> list[tuple[str, np.ndarray]]:
    encoded = names.dictionary_encode()
    unique_names = encoded.dictionary.to_pylist()
    return [
        (unique_names[code], indices)
        for code, indices in group_indices(encoded.indices.to_numpy())
    ]


def _to_list_array(
    sorted_rows: np.ndarray, values: pa.Array, row_count: int
) -> pa.Array:
    offsets = np.searchsorted(sorted_rows, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
