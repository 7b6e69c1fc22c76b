"""Histogram-based training and scoring of decision trees over binned features.

The bin indices of each pair of features are packed into one code, so a single lookup or count covers both.
"""

import json
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
_MASK_BITS = 64

# For up to 64 leaves: the bitmask of all leaves and, per feature pair, a table of leaf bitmasks indexed by code.
_LeafLookup = tuple[np.unsignedinteger, dict[int, np.ndarray]]


class TreeEnsemble(NamedTuple):
    """A trained random forest or gradient-boosted ensemble.

    For each tree, `boxes` holds each leaf's minimum and maximum bin per feature, and `values` holds each leaf's
    value per class. Values sum to log odds for boosted trees and to votes for a forest.
    """

    is_boosted: bool
    importances: list[float]
    cuts: list[np.ndarray]
    boxes: list[np.ndarray]
    values: list[np.ndarray]

    def chances(self, inputs: Sequence[str]) -> Column:
        """Return the class probabilities as an array column."""
        is_boosted, _, bin_edges, boxes, values = self

        @F.arrow_udf("array<double>")
        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lookups = [_lookups(tree_boxes) for tree_boxes in boxes]
            for batch in batches:
                codes = encode(batch.flatten(), bin_edges)
                scores = np.zeros((len(batch), values[0].shape[1]))
                for lookup, leaf_values in zip(lookups, values):
                    scores += leaf_values.take(
                        _find_leaf_indices(lookup, codes), axis=0
                    )
                probs = (
                    softmax(scores.T).T
                    if is_boosted
                    else scores / scores.sum(axis=1, keepdims=True)
                )
                yield pa.ListArray.from_arrays(
                    np.arange(0, probs.size + 1, probs.shape[1], np.int32),
                    probs.ravel(),
                )

        return predict_probabilities(
            F.struct(
                *(
                    F.col(name).cast("double").alias(f"_{i}")
                    for i, name in enumerate(inputs)
                )
            )
        )

    def to_json(self) -> str:
        """Serialise the ensemble to JSON without loss of precision."""
        return json.dumps(self, default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "TreeEnsemble":
        """Deserialise an ensemble written by `to_json`."""
        is_boosted, importances, *array_fields = json.loads(text)
        return cls(
            is_boosted,
            importances,
            *([*map(np.array, field)] for field in array_fields),
        )


def encode(columns: Sequence[pa.Array], bin_edges: Sequence[np.ndarray]) -> np.ndarray:
    """Bin the feature columns and pack them into codes of shape (feature pairs, rows)."""
    bins = np.zeros((len(bin_edges) + len(bin_edges) % 2, len(columns[0])), np.intp)
    for feature, (column, edges) in enumerate(zip(columns, bin_edges)):
        bins[feature] = edges.searchsorted(column.to_numpy(zero_copy_only=False))
    return bins[::2] * BINS + bins[1::2]


def root(features: int) -> np.ndarray:
    """Return the bounding boxes of an unsplit tree: a single leaf that spans all bins."""
    return np.tile(np.array([0, BINS - 1], np.uint8), (1, features, 1))


def locate(boxes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return each row's leaf index, or an out-of-range index if no box contains the row."""
    return _find_leaf_indices(_lookups(boxes), codes).astype(np.intp)


def members(boxes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the rows that fall in the given leaves, and the leaf index of each."""
    leaf_indices = _find_leaf_indices(_lookups(boxes), codes)
    row_indices = np.flatnonzero(leaf_indices < len(boxes))
    return row_indices, leaf_indices.take(row_indices).astype(np.intp)


def _lookups(boxes: np.ndarray) -> list[_LeafLookup]:
    """Build tables that map each code to a bitmask of matching leaves, skipping feature pairs no leaf constrains."""
    lookups, num_features = [], boxes.shape[1]
    for start in range(0, len(boxes), _MASK_BITS):
        chunk = boxes[start : start + _MASK_BITS]
        mask_type = np.min_scalar_type(2 ** len(chunk) - 1).type
        full_mask, in_bounds = mask_type(2 ** len(chunk) - 1), np.ones(
            (len(chunk), num_features + num_features % 2, BINS), mask_type
        )
        in_bounds[:, :num_features] = (chunk[..., :1] <= np.arange(BINS)) & (
            np.arange(BINS) <= chunk[..., 1:]
        )
        masks = (
            in_bounds << np.arange(len(chunk), dtype=mask_type)[:, None, None]
        ).sum(axis=0, dtype=mask_type)
        tables = enumerate(masks[::2, :, None] & masks[1::2, None])
        lookups.append(
            (
                full_mask,
                {pair: table for pair, table in tables if table.min() != full_mask},
            )
        )
    return lookups


def _find_leaf_indices(lookups: Sequence[_LeafLookup], codes: np.ndarray) -> np.ndarray:
    """Intersect the bitmasks of each row's codes. At most one bit remains set, and its position is the leaf index."""
    leaf_indices = np.zeros(
        codes.shape[1], np.min_scalar_type(len(lookups) * _MASK_BITS)
    )
    for chunk_index, (mask, tables) in enumerate(lookups):
        for pair, table in tables.items():
            mask &= table.take(codes[pair])
        trailing_zeros = np.bitwise_count(np.subtract(mask, 1))
        leaf_indices += (
            trailing_zeros * (leaf_indices == chunk_index * _MASK_BITS)
            if chunk_index
            else trailing_zeros
        )
    return leaf_indices


def histogram(
    groups: np.ndarray, count: int, codes: np.ndarray, amounts: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum each array in `amounts` by group, feature and bin."""
    hist = np.empty((len(amounts), count, 2 * len(codes), BINS))
    group_offsets = groups * BINS**2
    for pair, pair_codes in enumerate(codes):
        flat_indices = group_offsets + pair_codes
        for sums, weights in zip(hist, amounts):
            joint_hist = np.bincount(flat_indices, weights, count * BINS**2).reshape(
                count, BINS, BINS
            )
            sums[:, 2 * pair], sums[:, 2 * pair + 1] = np.einsum(
                "gij->gi", joint_hist
            ), np.einsum("gij->gj", joint_hist)
    return hist


def split_leaves(
    boxes: np.ndarray,
    hist: np.ndarray,
    feature_mask: np.ndarray | bool = True,
    penalty: float = 0.0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply each leaf's best split within `feature_mask`, returning the new boxes, leaf values and gain per feature.

    `hist` holds one histogram per class followed by a weight histogram. A leaf value is the class total divided
    by the weight. The gain is the decrease in Gini impurity for class counts, or in the second-order loss
    approximation for gradients and Hessians.
    """

    def node_score(stats: np.ndarray) -> np.ndarray:
        return np.square(stats[:-1]).sum(axis=0) / np.maximum(stats[-1] + penalty, 1)

    num_leaves, num_features, _ = boxes.shape
    left = hist[:, :, :num_features].cumsum(axis=3)
    parent = left[:, :, :1, -1:]
    right = parent - left
    is_valid = (left[-1] >= 1) & (right[-1] >= 1) & np.expand_dims(feature_mask, -1)
    gains = np.where(
        is_valid, node_score(left) + node_score(right) - node_score(parent), 0
    ).reshape(num_leaves, -1)
    to_split = np.flatnonzero(gains.max(axis=1) > 1e-12 * node_score(parent).ravel())
    feature, split_bin = np.divmod(gains[to_split].argmax(axis=1), BINS)
    new_boxes = np.concatenate([boxes, boxes[to_split]])
    (
        new_boxes[to_split, feature, 1],
        new_boxes[num_leaves + np.arange(len(to_split)), feature, 0],
    ) = (split_bin, split_bin + 1)
    totals = np.concatenate(
        [parent[:, :, 0, 0], right[:, to_split, feature, split_bin]], axis=1
    )
    totals[:, to_split] = left[:, to_split, feature, split_bin]
    values = totals[:-1] / np.maximum(totals[-1] + penalty, 1)
    return (
        new_boxes,
        values.T.copy(),
        np.bincount(feature, gains[to_split].max(axis=1), num_features),
    )


def get_child_indices(
    boxes: np.ndarray, new_boxes: np.ndarray, hist: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in `new_boxes` of the smaller and larger child, by weight, of each split leaf in `boxes`."""
    left = np.flatnonzero((new_boxes[: len(boxes)] != boxes).any(axis=(1, 2)))
    right = np.arange(len(boxes), len(new_boxes))
    cum_weights = hist[-1, left, : boxes.shape[1]].cumsum(axis=2)
    is_left_smaller = (
        2
        * np.take_along_axis(cum_weights, new_boxes[left, :, 1:], axis=2).min(
            axis=(1, 2)
        )
        <= cum_weights[:, 0, -1]
    )
    return np.where(is_left_smaller, left, right), np.where(
        is_left_smaller, right, left
    )


class GrowingTree:
    """State of a tree between training passes. Each pass only needs histograms for the leaves in `wanted`.

    These are the smaller children of the latest splits. Their siblings' histograms are derived by subtracting
    from the parents' histograms.
    """

    def __init__(self, features: int) -> None:
        self.boxes = self.wanted = root(features)
        self.values = self._sums = self._halves = None

    def deepen(
        self,
        leaf_hist: np.ndarray,
        feature_mask: np.ndarray | bool = True,
        penalty: float = 0.0,
    ) -> np.ndarray:
        """Grow the tree by one level from the histogram of the `wanted` leaves, and return the gain per feature."""
        boxes, hist = self.boxes, leaf_hist
        if self._halves:
            smaller, larger = self._halves
            hist = np.concatenate([self._sums, leaf_hist], axis=1)
            hist[:, smaller], hist[:, larger] = (
                leaf_hist,
                self._sums[:, np.minimum(smaller, larger)] - leaf_hist,
            )
        self.boxes, self.values, gains = split_leaves(
            boxes, hist, feature_mask, penalty
        )
        self._sums, self._halves = hist, get_child_indices(boxes, self.boxes, hist)
        self.wanted = self.boxes[self._halves[0]]
        return gains


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities, with classes along axis 0."""
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
