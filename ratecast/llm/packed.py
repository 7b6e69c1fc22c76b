"""Group word-level entries by hash key. Entries are shuffled as packed arrays, as one row each is too expensive."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratecast.llm import tokens
from ratecast.llm.corpus import stored
from ratecast.operators.workers import warm_up_worker
from ratecast.session import get_shuffle_parallelism

# Equal-length arrays by column name. The `key` column is a signed 64-bit hash.
ColumnArrays = dict[str, np.ndarray]
# Returns the indices of the keys that belong to the current pass.
KeyFilter = Callable[[np.ndarray], np.ndarray]

_BUCKET_ENTRIES = 500_000
_PASS_ENTRIES = 10_000_000


def reduce_by_key(
    rows: DataFrame,
    map_fn: Callable[[Iterable[pa.RecordBatch], KeyFilter], Iterator[ColumnArrays]],
    dtypes: dict[str, type],
    reduce_fn: Callable[[ColumnArrays], pa.Table],
    schema: str,
    expected_entries: int,
    max_passes: int,
) -> DataFrame:
    """Hash-partition the entries from `map_fn` by key, apply `reduce_fn` to each key-sorted bucket, and materialise.

    If `expected_entries` is large, the keys are split across multiple passes over `rows` to limit peak disk usage.
    """
    n_passes = min(max_passes, 1 + expected_entries // _PASS_ENTRIES)
    n_buckets = max(
        get_shuffle_parallelism(rows.sparkSession),
        expected_entries // (n_passes * _BUCKET_ENTRIES),
    )

    def pack(
        pass_id: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        warm_up_worker()
        for entries in map_fn(
            batches,
            lambda keys: np.flatnonzero((keys & 0xFFFF) * n_passes >> 16 == pass_id),
        ):
            bucket_ids = ((entries["key"] >> 16) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            bounds = group_bounds(bucket_ids[order])
            columns = {
                name: _to_binary_array(entries[name][order].astype(dtype), bounds)
                for name, dtype in dtypes.items()
            }
            yield pa.record_batch(
                {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64), **columns}
            )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        warm_up_worker()
        entries = {
            name: np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
            for name, dtype in dtypes.items()
        }
        return reduce_fn(take(entries, np.argsort(entries["key"])))

    packed_schema = ", ".join(["bucket long", *(f"{name} binary" for name in dtypes)])
    groups = (
        rows.mapInArrow(partial(pack, pass_id), packed_schema).groupBy("bucket")
        for pass_id in range(n_passes)
    )
    return reduce(
        DataFrame.union,
        [
            stored(group.applyInArrow(reduce_bucket, schema), "reduced")
            for group in groups
        ],
    )


def take(entries: ColumnArrays, indexer: np.ndarray) -> ColumnArrays:
    """Select entries by integer indices or a boolean mask."""
    return {name: values[indexer] for name, values in entries.items()}


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total length."""
    return np.append(np.flatnonzero(tokens.run_start_mask(keys)), len(keys))


def any_in_group(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group has at least one true value in `mask`."""
    return np.repeat(
        np.diff(tokens.counts_to_offsets(mask)[bounds]) > 0, np.diff(bounds)
    )


def varies_in_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group has more than one distinct value."""
    changes = tokens.run_start_mask(values)
    changes[bounds[:-1]] = False
    return any_in_group(changes, bounds)


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a signed 64-bit hash for each row of the given integer columns."""
    hashes = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        hashes = tokens.splitmix64(hashes + column.astype(np.uint64))
    return hashes.view(np.int64)


def distinct_row_indices(*columns: np.ndarray) -> np.ndarray:
    """Return one index per distinct row of the given integer columns, in ascending order."""
    hashes = hash_rows(*columns)
    order = np.argsort(hashes)
    return np.sort(order[tokens.run_start_mask(hashes[order])])


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )
