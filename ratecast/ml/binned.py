"""Histogram-based training of random forests and gradient-boosted trees on large tables.

Trees only use binned feature values, so Spark first aggregates rows with the same label and bins into weighted cells
and packs those into blocks. Each tree level then takes one job that sums the per-block histograms. Every level uses
all rows, and only histograms are collected to the driver. The sums are exact, so fits are reproducible on any cluster.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ratecast.ml.matrix import TrainingMatrix
from ratecast.ml.trees import (
    BINS,
    GrowingTree,
    TreeEnsemble,
    encode,
    histogram,
    locate,
    members,
    softmax,
)
from ratecast.operators.workers import warm_up_worker
from ratecast.storage.scratch import get_scratch_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, bin edges are computed from sample quantiles.
_EDGE_SAMPLE_ROWS = 20_000
_BLOCK_ROWS = 200_000
_TASK_BLOCKS = 40
_MAX_DIRECT_HISTOGRAMS = 256
_CHECKPOINT_ROUNDS = 10
# With the default storage level, Spark would decompress every block on every pass.
_UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER
# Gradients are quantised to multiples of this value so that their sums do not depend on summation order.
_GRAIN = 2.0**-20

# Block id, followed by the bin codes, label and row count of each cell in the block.
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray]
# One tree's bootstrap sample counts for the cells of a block, as (dtype, compressed counts).
Bootstrap = tuple[np.dtype, bytes]


class BinnedRows(NamedTuple):
    """Binned training data as cached blocks, with each feature's bin edges and the number of classes."""

    blocks: RDD
    cuts: list[np.ndarray]
    classes: int


@contextmanager
def binned_rows(
    matrix: TrainingMatrix, key: Sequence[str], seed: int
) -> Iterator[BinnedRows]:
    """Bin the training rows and cache them on the executors until the context exits. `key` must be unique."""
    spark = matrix.rows.sparkSession
    features = [F.col(name).cast("double") for name in matrix.features]
    is_sampled = (
        F.xxhash64(F.lit(seed), F.lit("edges"), *key)
        % math.ceil(matrix.row_count / _EDGE_SAMPLE_ROWS)
        == 0
    )
    bin_edges = [
        _compute_bin_edges(column.to_numpy())
        for column in matrix.rows.where(is_sampled).select(*features).toArrow().columns
    ]
    column_names = [f"code_{pair}" for pair in range(math.ceil(len(bin_edges) / 2))] + [
        "label"
    ]

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, label = batch.columns
            yield pa.record_batch(
                [*encode(columns, bin_edges).astype(np.int16), label], column_names
            )

    def serialize_block(cells: pa.Table) -> pa.Table:
        stacked_columns = np.stack([cells[name].to_numpy() for name in column_names])
        order = np.lexsort(stacked_columns)
        arrays = {
            "lines": stacked_columns[:, order],
            "counts": cells["count"].to_numpy()[order],
        }
        return pa.table(
            {
                "block": cells["block"][:1],
                **{name: [array.tobytes()] for name, array in arrays.items()},
            }
        )

    num_blocks = max(2, math.ceil(matrix.row_count / _BLOCK_ROWS))
    num_partitions = min(
        num_blocks,
        max(spark.sparkContext.defaultParallelism, num_blocks // _TASK_BLOCKS),
    )
    labelled_df = matrix.rows.select(*features, F.col("label").cast("short"))
    cells = (
        labelled_df.mapInArrow(
            encode_batches, ", ".join(f"{name} short" for name in column_names)
        )
        .groupBy(*column_names)
        .count()
    )
    bucketed_df = cells.withColumn(
        "block", F.pmod(F.xxhash64(*column_names), num_blocks).cast("int")
    )
    by_block = bucketed_df.repartitionById(num_partitions, "block").groupBy("block")
    blocks = by_block.applyInArrow(
        serialize_block, "block int, lines binary, counts binary"
    ).rdd.map(_deserialize_block)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_scratch_dir(spark, "boosting"))
    try:
        blocks.persist(_UNCOMPRESSED).count()
        yield BinnedRows(blocks, bin_edges, len(matrix.labels))
    finally:
        blocks.unpersist()


def fit_random_forest(
    rows: BinnedRows, *, trees: int, depth: int, seed: int
) -> TreeEnsemble:
    """Grow all trees together, each on its own bootstrap sample, with Gini splits over sqrt(n) random features."""
    num_features = len(rows.cuts)
    rng = np.random.default_rng(seed % 2**64)
    subset_mask = np.arange(num_features) < math.sqrt(num_features)
    forest = [GrowingTree(num_features) for _ in range(trees)]
    gains = np.zeros((trees, num_features))
    bootstrapped_rdd = rows.blocks.map(
        partial(_add_bootstrap_samples, trees, seed)
    ).persist(_UNCOMPRESSED)
    try:
        for _ in range(max(depth, 1)):
            pending_leaves = [tree.wanted for tree in forest]
            histograms = _aggregate_histograms(
                bootstrapped_rdd,
                partial(_compute_class_histograms, pending_leaves, rows.classes),
                trees,
            )
            for tree, tree_gains, counts in zip(
                forest,
                gains,
                np.split(histograms, np.cumsum([*map(len, pending_leaves)]), axis=1),
            ):
                feature_mask = rng.permuted(
                    np.tile(subset_mask & (depth > 0), (len(tree.boxes), 1)), axis=1
                )
                tree_gains += tree.deepen(
                    np.stack([*counts, counts.sum(axis=0)]), feature_mask
                )
    finally:
        bootstrapped_rdd.unpersist()
    boxes = [tree.boxes for tree in forest]
    values = [tree.values for tree in forest]
    return TreeEnsemble(
        False, _shares(sum(map(_shares, gains))).tolist(), rows.cuts, boxes, values
    )


def fit_boosted_trees(
    rows: BinnedRows, *, rounds: int, depth: int, learning_rate: float
) -> TreeEnsemble:
    """Fit boosted trees on multinomial log loss. Each round adds one tree whose leaves hold a score update per class."""
    boxes = []
    values = []
    gains = np.zeros(len(rows.cuts))
    scored = rows.blocks.map(partial(_init_scores, rows.classes))
    cached_rdds = []
    try:
        for iteration in range(rounds):
            cached_rdds.append(scored.persist(_UNCOMPRESSED))
            if iteration and iteration % _CHECKPOINT_ROUNDS == 0:
                scored.checkpoint()
            tree = GrowingTree(len(rows.cuts))
            for _ in range(max(depth, 1)):
                gains += tree.deepen(
                    _aggregate_histograms(
                        scored, partial(_compute_gradient_histograms, tree.wanted)
                    ),
                    depth > 0,
                    penalty=1.0,
                )
            if iteration:
                cached_rdds.pop(0).unpersist()
            boxes.append(tree.boxes)
            values.append(learning_rate * tree.values)
            scored = scored.map(partial(_update_scores, boxes[-1], values[-1]))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return TreeEnsemble(True, _shares(gains).tolist(), rows.cuts, boxes, values)


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Compute approximately equal-frequency bin edges, using midpoints between adjacent distinct values."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= BINS:
        return midpoints
    return np.unique(
        midpoints.take(
            counts.cumsum().searchsorted(np.arange(1, BINS) * len(sample) / BINS),
            mode="clip",
        )
    )


def _deserialize_block(row: Row) -> Block:
    counts = np.frombuffer(row.counts, np.int64)
    stacked_columns = np.frombuffer(row.lines, np.int16).reshape(-1, len(counts))
    return (
        row.block,
        stacked_columns[:-1],
        stacked_columns[-1].astype(np.uint8),
        counts.astype(np.min_scalar_type(counts.max())),
    )


def _aggregate_histograms(blocks: RDD, measure: Callable, trees: int = 1) -> np.ndarray:
    """Sum the per-block histograms. When there are many, use `treeReduce` to pre-aggregate on the executors."""
    is_small = trees * blocks.getNumPartitions() <= _MAX_DIRECT_HISTOGRAMS
    histograms = blocks.mapPartitions(partial(_measure_each, measure))
    return histograms.reduce(add) if is_small else histograms.treeReduce(add)


def _measure_each(measure: Callable, blocks: Iterable) -> Iterator[np.ndarray]:
    warm_up_worker()
    return map(measure, blocks)


def _add_bootstrap_samples(
    trees: int, seed: int, block: Block
) -> tuple[Block, list[Bootstrap]]:
    """Draw a Poisson bootstrap per tree. Sampling costs more than building histograms, so all levels reuse it."""
    block_id, _, _, counts = block
    bootstraps = []
    for tree_index in range(trees):
        sample_counts = np.random.default_rng(
            [seed % 2**64, block_id, tree_index]
        ).poisson(counts)
        dtype = np.min_scalar_type(sample_counts.max())
        bootstraps.append(
            (dtype, pa.compress(sample_counts.astype(dtype), "zstd", asbytes=True))
        )
    return block, bootstraps


def _compute_class_histograms(
    forest: Sequence[np.ndarray], classes: int, drawn: tuple[Block, list[Bootstrap]]
) -> np.ndarray:
    """Compute per-class histograms for the given leaves of all trees."""
    (_, codes, labels, _), bootstraps = drawn
    codes, tree_histograms = codes.astype(np.intp), []
    for boxes, (dtype, compressed) in zip(forest, bootstraps):
        rows, leaves = members(boxes, codes)
        sample_counts = np.frombuffer(
            pa.decompress(compressed, len(labels) * dtype.itemsize, "zstd"), dtype
        )
        selected_codes, selected_labels, sample_counts = _select_rows(
            rows, codes, labels, sample_counts
        )
        sums = histogram(
            leaves * classes + selected_labels,
            len(boxes) * classes,
            selected_codes,
            [sample_counts.astype(np.float64)],
        )
        tree_histograms.append(sums.reshape(len(boxes), classes, 2 * len(codes), BINS))
    return np.concatenate(tree_histograms).swapaxes(0, 1)


def _init_scores(classes: int, block: Block) -> tuple[Block, np.ndarray]:
    return block, np.zeros((classes, len(block[-1])), np.float32)


def _update_scores(
    boxes: np.ndarray, values: np.ndarray, scored: tuple[Block, np.ndarray]
) -> tuple[Block, np.ndarray]:
    block, scores = scored
    return block, scores + values.T.astype(np.float32).take(
        locate(boxes, block[1]), axis=1
    )


def _compute_gradient_histograms(
    boxes: np.ndarray, scored: tuple[Block, np.ndarray]
) -> np.ndarray:
    """Compute histograms of the per-class residuals and of the Hessian trace, an upper bound on the curvature."""
    (_, codes, labels, counts), scores = scored
    rows, leaves = members(boxes, codes)
    codes, labels, counts, scores = _select_rows(rows, codes, labels, counts, scores)
    probabilities = softmax(scores)
    weights = counts * _GRAIN
    gradient_stats = [
        (labels == label) - probability
        for label, probability in enumerate(probabilities[:-1])
    ]
    gradient_stats.append(1 - np.square(probabilities).sum(axis=0))
    sums = histogram(
        leaves,
        len(boxes),
        codes,
        [np.rint(stat / _GRAIN) * weights for stat in gradient_stats],
    )
    # Residuals sum to zero across classes, so derive the last class from the others.
    return np.insert(sums, -1, -sums[:-1].sum(axis=0), axis=0)


def _select_rows(rows: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Select `rows` along the last axis of each array. Skip the copy if all are selected, as at the root node."""
    return [
        array if len(rows) == array.shape[-1] else array.take(rows, axis=-1)
        for array in arrays
    ]


def _shares(gains: np.ndarray) -> np.ndarray:
    return gains / (gains.sum() or 1)
