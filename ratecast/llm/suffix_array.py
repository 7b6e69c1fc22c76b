"""Build and binary search a word-level suffix array over one shard of texts."""

import math
from typing import NamedTuple

import numpy as np

from ratecast.llm.tokens import run_start_mask


class SuffixArray(NamedTuple):
    """Texts concatenated into one `stream` of word ids, with the suffix start positions sorted in `order`.

    Text i occupies `bounds[i]:bounds[i + 1]`. Its last position holds a unique sentinel, so matches never cross
    text boundaries.
    """

    stream: np.ndarray
    bounds: np.ndarray
    order: np.ndarray

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range of suffixes with a common `depth`-word prefix to those whose next word is the given id."""
        low = self._first_at_least(low, high, depth, word_ids)
        return low, self._first_at_least(low, high, depth, word_ids + 1)

    def agrees_with_previous(self, depth: int) -> np.ndarray:
        """Return a mask, in sorted order, of suffixes that share their first `depth` words with the previous suffix."""
        indices = np.arange(1, len(self.order))
        for offset in range(depth):
            indices = indices[
                self.stream[self.order[indices] + offset]
                == self.stream[self.order[indices - 1] + offset]
            ]
        shares_prefix = np.zeros(len(self.order), np.bool_)
        shares_prefix[indices] = True
        return shares_prefix

    def _first_at_least(
        self, low: np.ndarray, high: np.ndarray, depth: int, word_ids: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.stream[self.order[middle] + depth] < word_ids[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def build_suffix_array(
    word_ids: np.ndarray, bounds: np.ndarray, depth: float = math.inf
) -> SuffixArray:
    """Build a suffix array over non-negative word ids, sorting suffixes by at least their first `depth` words.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied (Larsson and Sadakane).
    """
    n_texts = len(bounds) - 1
    stream = np.insert(word_ids.astype(np.int64), bounds[1:], -1 - np.arange(n_texts))
    length = len(stream)
    rank = np.append(stream + n_texts + 1, 0)
    radix = max(rank.max(), length) + 1
    order = np.arange(length)
    tied = np.arange(length)
    prefix_length = 1
    while len(tied) and (prefix_length == 1 or prefix_length < depth):
        suffixes = order[tied]
        keys = (
            rank[suffixes] * radix + rank[np.minimum(suffixes + prefix_length, length)]
        )
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_indices]
        is_group_start = run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return SuffixArray(stream, bounds + np.arange(n_texts + 1), order)
