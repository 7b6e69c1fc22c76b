"""Collinear chaining of seed matches between two texts, and word-level alignment along a chain.

A segment is a row (x, y, length): `length` words at offset x in the later text match those at offset y in its source.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ratecast.llm.tokens import concat_ranges, run_start_mask, hash_windows

# Beyond the ends of a chain, an alignment needs this many matching words to resume after a few mismatches.
MIN_RESUME_WORDS = 3
MAX_SKIP = 3
# A matching word scores 1 and an edit -1. Extension stops once the score drops this far below the best so far.
_X_DROP_THRESHOLD = 6
_SEGMENT_BATCH_SIZE = 4096


class Alignment(NamedTuple):
    """An alignment of the words `start:end` to the source words `source_start:source_end`, with `edits` word edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    def identity(self) -> float:
        """Return the fraction of the longer span that needs no edits."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (value, index) entries. Queries exclude the given position."""

    NOTHING = (-np.inf, -1)

    def __init__(self, size: int) -> None:
        self._nodes = [self.NOTHING] * (size + 1)

    def enter(self, position: int, entry: tuple[float, int]) -> None:
        node = position + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], entry)
            node += node & -node

    def best_below(self, position: int) -> tuple[float, int]:
        best = self.NOTHING
        while position:
            best = max(best, self._nodes[position])
            position -= position & -position
        return best


def merge_seeds(
    xs: np.ndarray, ys: np.ndarray, seed_length: int, max_spacing: int
) -> np.ndarray:
    """Merge seeds into segments where they share a diagonal and start at most `max_spacing` words apart."""
    order = np.lexsort([xs, xs - ys])
    xs, ys = xs[order], ys[order]
    starts = np.flatnonzero(
        run_start_mask(xs - ys) | (np.diff(xs, prepend=0) > max_spacing)
    )
    return np.column_stack(
        [
            xs[starts],
            ys[starts],
            np.maximum.reduceat(xs, starts) - xs[starts] + seed_length,
        ]
    )


def count_common_words(words: np.ndarray, source: np.ndarray) -> int:
    """Return the size of the multiset intersection of two texts, an upper bound on the matches in any alignment."""
    sorted_words = np.sort(words)
    sorted_source = np.sort(source)
    ranks = np.arange(len(sorted_words)) - sorted_words.searchsorted(sorted_words)
    return int(
        np.count_nonzero(
            ranks
            < sorted_source.searchsorted(sorted_words, "right")
            - sorted_source.searchsorted(sorted_words)
        )
    )


def compute_alignment_bounds(
    words: np.ndarray, source: np.ndarray, min_identity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate starts of an alignment with `min_identity`, and an upper bound on the end for each.

    Such an alignment starts and ends with words that occur in the source, and at least `min_identity` of its words
    occur there.
    """
    sorted_source = np.sort(source)
    starts = np.flatnonzero(
        sorted_source.take(sorted_source.searchsorted(words), mode="clip") == words
    )
    surplus = np.arange(len(starts)) - min_identity * starts
    suffix_max = np.maximum.accumulate(surplus[::-1])
    return (
        starts,
        starts[::-1][suffix_max.searchsorted(surplus - (1 - min_identity) - 1e-6)] + 1,
    )


def find_maximal_matches(
    words: np.ndarray, source: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the maximal exact matches of at least `min_length` words in two texts of 32-bit words, as segments.

    Equal k-mers are paired only if their preceding words differ, which avoids matching repetitive text word by word.
    """
    combined = np.concatenate([words, source]).astype(np.uint64)
    low_mask = np.uint64(0xFFFFFFFF)
    prev_words = np.roll(combined, 1)
    prev_words[:1], prev_words[len(words) : len(words) + 1] = 0, 1
    kmers = hash_windows(combined, min_length).view(np.uint64)
    keys = kmers & ~low_mask | prev_words[: len(kmers)]
    order = np.argsort(keys[len(words) :])
    query_keys = keys[: max(len(words) - min_length + 1, 0)]
    source_keys = keys[len(words) :][order]
    lows = source_keys.searchsorted(query_keys & ~low_mask)
    highs = source_keys.searchsorted(query_keys | low_mask, "right")
    xs = np.flatnonzero(lows < highs)
    range_starts = np.append(
        lows[xs], source_keys.searchsorted(query_keys[xs], "right")
    )
    counts = (
        np.append(source_keys.searchsorted(query_keys[xs]), highs[xs]) - range_starts
    )
    segments = []
    for x, y in zip(
        np.append(xs, xs).repeat(counts).tolist(),
        order[concat_ranges(range_starts, counts)].tolist(),
    ):
        if (match_length := _common_prefix_length(words[x:], source[y:])) >= min_length:
            segments.append((x, y, match_length))
    return np.array(segments, np.int64).reshape(-1, 3)


def find_extendable_segments(
    segments: np.ndarray, words: np.ndarray, source: np.ndarray, max_gap_edits: int
) -> np.ndarray:
    """Return the segments where the texts share enough words beyond either end for an alignment to resume."""
    max_edits = max(max_gap_edits, MAX_SKIP)
    window = max_edits + MIN_RESUME_WORDS
    offsets = np.arange(window + max_edits)
    extendable = []
    padded_words = np.append(words, -1 - offsets)
    padded_source = np.append(source, (1 << 32) + offsets)
    for batch_start in range(0, len(segments) or 1, _SEGMENT_BATCH_SIZE):
        batch = segments[batch_start : batch_start + _SEGMENT_BATCH_SIZE]
        starts = batch[:, :2].T[:, None, :, None]
        xs, ys = np.concatenate(
            [starts - 1 - offsets, starts + batch[:, 2:] + offsets], axis=1
        )
        is_match = padded_words[xs][..., None] == padded_source[ys][..., None, :]
        n_common = np.minimum(
            is_match[..., :window, :].any(axis=3).sum(axis=2),
            is_match[..., :window].any(axis=2).sum(axis=2),
        )
        extendable.append(batch[n_common.max(axis=0) >= MIN_RESUME_WORDS])
    return np.concatenate(extendable)


def chain_segments(
    segments: np.ndarray, overlap: int, gap_cost: float, max_gap: int
) -> Iterator[list[list[int]]]:
    """Partition the segments into collinear chains, yielding the highest-scoring chain first.

    A chain's score is the total length of its segments, minus `gap_cost` per word skipped in either text. Adjacent
    segments may share `overlap` words. The gap penalty separates into one term per segment, so a sweep along x with
    prefix maxima over y finds each best predecessor in O(log n). Chains are split at gaps longer than `max_gap` words.
    """
    rows = segments.tolist()
    x_ends, y_ends = ([row[axis] + row[2] - overlap for row in rows] for axis in (0, 1))
    y_coords = sorted(set(y_ends))
    indices = range(len(rows))
    pending = sorted(indices, key=x_ends.__getitem__, reverse=True)
    tree = MaxFenwickTree(len(y_coords))
    scores = [0.0] * len(rows)
    predecessors = [-1] * len(rows)
    for current in sorted(indices, key=rows.__getitem__):
        x, y, length = rows[current]
        while pending and x_ends[pending[-1]] <= x:
            candidate = pending.pop()
            priority = scores[candidate] + gap_cost * (
                x_ends[candidate] + y_ends[candidate]
            )
            tree.enter(bisect_left(y_coords, y_ends[candidate]), (priority, candidate))
        best_priority, best_index = tree.best_below(bisect_right(y_coords, y))
        gain = best_priority - gap_cost * (x + y)
        scores[current], predecessors[current] = (
            (length + gain, best_index) if gain > 0 else (length, -1)
        )

    visited = {-1}
    for current in sorted(indices, key=scores.__getitem__, reverse=True):
        chain = []
        while current not in visited:
            x, y, length = rows[current]
            if chain and max(chain[-1][0] - x, chain[-1][1] - y) - length > max_gap:
                yield chain[::-1]
                chain = []
            chain.append(rows[current])
            visited.add(current)
            current = predecessors[current]
        if chain:
            yield chain[::-1]


def align_chain(
    words: np.ndarray,
    source: np.ndarray,
    chain: np.ndarray,
    max_gap_edits: int,
    min_identity: float,
) -> Iterator[Alignment]:
    """Align two texts along a chain, starting a new alignment after any gap of more than `max_gap_edits` edits."""
    current = None
    for x, y, length in chain.tolist():
        if current:
            overlap = min(max(current.end - x, current.source_end - y, 0), length)
            x = x + overlap
            y = y + overlap
            length = length - overlap
            gap_edits = edit_distance(
                words[current.end : x].tolist(), source[current.source_end : y].tolist()
            )
            if gap_edits <= max_gap_edits:
                current = current._replace(edits=current.edits + gap_edits)
            else:
                yield _extend_alignment(current, words, source, min_identity)
                current = None
        current = current or Alignment(x, x, y, y, 0)
        mismatches = int(
            np.count_nonzero(words[x : x + length] != source[y : y + length])
        )
        current = current._replace(
            end=x + length, source_end=y + length, edits=current.edits + mismatches
        )
    yield _extend_alignment(current, words, source, min_identity)


def edit_distance(left: list[int], right: list[int]) -> int:
    """Compute the Levenshtein distance, encoding each DP column as two bit vectors (Myers, 1999)."""
    if not left:
        return len(right)
    match_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    vert_pos = full_mask = (1 << len(left)) - 1
    vert_neg = 0
    for word in right:
        match_bits = match_masks.get(word, 0) | vert_neg
        diag_zero = ((match_bits & vert_pos) + vert_pos) ^ vert_pos | match_bits
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def _extend_alignment(
    core: Alignment, words: np.ndarray, source: np.ndarray, min_identity: float
) -> Alignment:
    """Extend an alignment in both directions while the texts stay similar and it still meets `min_identity`."""
    left_endpoints = _find_extension_endpoints(
        words[: core.start][::-1], source[: core.source_start][::-1]
    )
    right_endpoints = _find_extension_endpoints(
        words[core.end :], source[core.source_end :]
    )
    candidates = (
        Alignment(
            core.start - left_length,
            core.end + right_length,
            core.source_start - left_source_length,
            core.source_end + right_source_length,
            core.edits + left_edits + right_edits,
        )
        for left_length, left_source_length, left_edits in left_endpoints
        for right_length, right_source_length, right_edits in right_endpoints
    )
    valid_candidates = (
        candidate for candidate in candidates if candidate.identity() >= min_identity
    )
    return max(
        valid_candidates,
        key=lambda candidate: (candidate.end - candidate.start, -candidate.edits),
        default=core,
    )


def _common_prefix_length(words: np.ndarray, source: np.ndarray) -> int:
    """Return the length of the longest common prefix, in words."""
    limit = min(len(words), len(source))
    first_mismatch = (words[:limit] != source[:limit]).tobytes().find(1)
    return limit if first_mismatch < 0 else first_mismatch


def _find_extension_endpoints(
    words: np.ndarray, source: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return the candidate endpoints of a prefix alignment, as (text length, source length, edits).

    Uses greedy X-drop extension: each additional edit is tried on all diagonals until the score falls too far below
    the best so far (Zhang et al., 2000).
    """
    words_view = memoryview(words)
    source_view = memoryview(source)
    endpoints = [(0, 0, 0)]
    frontier = {0: 0}
    best_score = 0
    edits = 0
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, start in frontier.items():
            x = start
            limit = min(len(words_view), len(source_view) - diagonal)
            while x < limit and words_view[x] == source_view[x + diagonal]:
                x += 1
            score = x + max(diagonal, 0) - 2 * edits
            if (
                x > start
                and score > best_score
                or x >= start + MIN_RESUME_WORDS
                and score == best_score
            ):
                endpoints.append((x, x + diagonal, edits))
                best_score = score
            if x < limit and score > best_score - _X_DROP_THRESHOLD:
                for next_diagonal, next_x in (
                    (diagonal, x + 1),
                    (diagonal - 1, x + 1),
                    (diagonal + 1, x),
                ):
                    if next_frontier.get(next_diagonal, -1) < next_x:
                        next_frontier[next_diagonal] = next_x
        frontier, edits = next_frontier, edits + 1
    return endpoints
