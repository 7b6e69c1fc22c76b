"""Vectorised tokenisation and hashing of Arrow text batches, without creating a Python object per token."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables for `bytes.translate`: 1 for token bytes, 0 for delimiters.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

CHUNK_BYTES = 2 << 20

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Tokens of several texts, stored as byte ranges of `data`. Text i spans tokens `bounds[i]:bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_ranges(self.data, self.starts, self.ends - self.starts)

    def strings(self) -> pa.Array:
        """Return the tokens as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        tokens_and_delimiters = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return tokens_and_delimiters.take(np.arange(0, len(tokens_and_delimiters), 2))


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `size` bytes of `column` to bound task memory. Longer rows stay intact."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        chunk_starts = np.flatnonzero(
            run_start_mask((np.cumsum(lengths) - lengths) // size)
        ).tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def concatenate(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Join texts into a space-padded UTF-8 buffer and return it with their offsets. Nulls are treated as empty."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    # The padding lets `hash_ranges` read eight bytes from the last position.
    return b" ".join([b"", *parts, b" " * 8]), counts_to_offsets(
        [len(part) + 1 for part in parts]
    )


def tokenise(
    data: bytes, offsets: np.ndarray, word_bytes: bytes = NON_SPACE
) -> TokenizedTexts:
    """Split concatenated texts into tokens, defined as maximal runs of `word_bytes`."""
    is_token_byte = np.frombuffer(data.translate(word_bytes), np.bool_)
    boundaries = np.flatnonzero(is_token_byte[1:] != is_token_byte[:-1]) + 1
    starts, ends = np.ascontiguousarray(boundaries.reshape(-1, 2).T)
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))


def tokenise_lowercase(
    texts: pa.Array, word_bytes: bytes = NON_SPACE
) -> TokenizedTexts:
    """Tokenise `texts`, lowercasing ASCII letters only."""
    data, offsets = concatenate(texts)
    return tokenise(data.lower(), offsets, word_bytes)


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = splitmix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_RATIO_64
    )
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        counts = (lengths[long_indices] - 1) // 8
        range_ids = np.repeat(long_indices, counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tail_blocks = (
            uint64_view[starts[range_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - byte_offsets, 8)]
        )
        sums = np.add.reduceat(
            splitmix64(tail_blocks + byte_offsets.astype(np.uint64) * _GOLDEN_RATIO_64),
            counts_to_offsets(counts)[:-1],
        )
        hashes[long_indices] = splitmix64(
            hashes[long_indices] * _GOLDEN_RATIO_64 + sums
        )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a signed 64-bit hash of each sliding window of `width` token hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return splitmix64(combined).view(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts) -> np.ndarray:
    """Return the cumulative sum of `counts` with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets in `bounds`."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), np.bool_)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Sorting is faster here than hash-based `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by `bounds` as float64. Empty segments sum to 0."""
    sums = np.add.reduceat(np.append(values, 0.0), bounds[:-1], dtype=np.float64)
    return np.where(np.diff(bounds) > 0, sums, 0.0)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of the positions in `[0, length)` covered by any of the half-open intervals."""
    deltas = (
        np.bincount(starts, minlength=length)[:length]
        - np.bincount(ends, minlength=length)[:length]
    )
    return np.cumsum(deltas) > 0


def to_chunk_ranges(
    ranges: pa.ListArray, bounds: np.ndarray, margin: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text token ranges to chunk-level ranges, clipped to `margin` tokens before the end of each text."""
    row_indices = ranges.value_parent_indices().to_numpy()
    flat_ranges = ranges.flatten()
    limit = np.maximum(bounds[row_indices + 1] - margin, bounds[row_indices])
    return tuple(
        np.minimum(bounds[row_indices] + flat_ranges.field(name).to_numpy(), limit)
        for name in ("start", "end")
    )


def to_list_array(values, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment delimited by `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
