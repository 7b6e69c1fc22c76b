"""Approximate prefilter that drops rare keys before exact counting, shuffling about one byte per key.

Several keys share a counter, so counts are never underestimated. Counters that reach the threshold are recorded in
a bitmap of bounded size. Both steps can produce false positives, but neither produces false negatives.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.corpus import stored
from ratecast.llm.packed import group_bounds

_KEYS_PER_COUNTER = 6
_BUCKET_BITS = 18
_BITS_PER_FREQUENT_KEY = 256
_MAX_BITMAP_BITS = 1 << 27


class FrequentKeys(NamedTuple):
    """A bitmap marking which of the `counters` reached the threshold, and the total `occurrences` those counted."""

    counters: int
    bitmap: Broadcast
    occurrences: int

    def admits(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that selects every frequent key, plus a few false positives."""
        bit_indices = keys % self.counters % (64 * len(self.bitmap.value))
        return self.bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1 > 0


def frequent_keys(
    df: DataFrame,
    extract_keys: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]],
    min_count: int,
    expected_keys: int,
) -> FrequentKeys:
    """Build a filter for the keys that `extract_keys` yields at least `min_count` times.

    Keys are signed 64-bit hashes, and `expected_keys` estimates how many are yielded in total.
    """
    n_counters = max(expected_keys // _KEYS_PER_COUNTER, 1 << _BUCKET_BITS)

    def encode_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in filter(len, extract_keys(batches)):
            buckets, offsets = np.divmod(np.sort(keys % n_counters), 1 << _BUCKET_BITS)
            bounds = group_bounds(buckets)
            deltas = (
                np.diff(part, prepend=0).astype(np.int32)
                for part in np.split(offsets, bounds[1:-1])
            )
            compressed = [pa.compress(part, "zstd", asbytes=True) for part in deltas]
            yield pa.record_batch(
                {
                    "bucket": buckets[bounds[:-1]],
                    "size": np.diff(bounds),
                    "steps": compressed,
                }
            )

    def count_bucket(bucket: pa.Table) -> pa.Table:
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for size, compressed in zip(
            bucket["size"].to_pylist(), bucket["steps"].to_pylist()
        ):
            np.add.at(
                counts,
                np.frombuffer(
                    pa.decompress(compressed, 4 * size, "zstd"), np.int32
                ).cumsum(),
                1,
            )
        frequent = np.flatnonzero(counts >= min_count)
        return pa.table(
            {
                "counter": frequent + (bucket["bucket"][0].as_py() << _BUCKET_BITS),
                "keys": counts[frequent],
            }
        )

    by_bucket = df.mapInArrow(
        encode_buckets, "bucket long, size long, steps binary"
    ).groupBy("bucket")
    frequent_counters = stored(
        by_bucket.applyInArrow(count_bucket, "counter long, keys long"), "frequent-keys"
    )
    n_frequent, occurrences = frequent_counters.agg(
        F.count("*"), F.zeroifnull(F.sum("keys"))
    ).first()
    bitmap = np.zeros(
        min(n_frequent * _BITS_PER_FREQUENT_KEY, n_counters, _MAX_BITMAP_BITS) // 64
        + 1,
        np.int64,
    )
    bit_indices = frequent_counters.select(
        (F.col("counter") % (64 * len(bitmap))).alias("bit")
    )
    bitmap_words = (
        bit_indices.groupBy(F.shiftright("bit", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")))
        .toArrow()
    )
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return FrequentKeys(
        n_counters, df.sparkSession.sparkContext.broadcast(bitmap), occurrences
    )
