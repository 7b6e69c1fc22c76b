"""Detect benchmark text in training documents with suffix arrays, and drop the contaminated documents.

Each task splits its documents into shards and builds a word-level suffix array per shard. Searching it for every
suffix of every benchmark item gives the positions and lengths of all exact matches. The search shuffles no text.
The benchmark is sent to the tasks in blocks of bounded size, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null or empty texts have
no words, and long texts are never truncated. Rows with the same id and text produce one result row; a null id is
reported as null. Items that share an id count as one item. An item with a null id still contaminates documents,
but is not listed among their items. If the benchmark is empty, every document is clean.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm import tokens
from ratecast.llm.corpus import (
    batch_column,
    broadcast_if_small,
    column_ddl,
    row_key,
    stored,
    limit_arrow_batch_size,
)
from ratecast.llm.suffix_array import SuffixArray, build_suffix_array


@dataclass(frozen=True)
class SearchSettings:
    """Benchmark search settings. A match is `window` consecutive words of an item, or the whole of a shorter item.

    `shard_bytes` and `block_bytes` set the text size per suffix array and per benchmark block. They bound memory use
    and never affect the results.
    """

    window: int = 10
    shard_bytes: int = 3 << 20
    block_bytes: int = 8 << 20


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return `doc_id, n_words, n_hit, matches` for every document, given a benchmark of `item_id, text`.

    `matches` lists each run of words covered by windows of a single item: its `start` and `end` word offsets, the
    length of the `longest` exact match starting in it, and the `item_id`. `n_hit` counts the words covered by any run.
    """
    by_document = _search_blocks(
        docs, _partition_benchmark(benchmark, settings), settings
    ).groupBy("key", "n_words")
    doc_matches = by_document.agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("matches")))).alias(
            "matches"
        )
    )
    return doc_matches.select(
        "key.doc_id",
        "n_words",
        _count_covered_words(F.col("matches")).alias("n_hit"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the rows of `docs` with no benchmark match, keeping all columns. Clean rows are not deduplicated.

    The first benchmark block is applied as a filter during the scan. Any remaining blocks use an anti join.
    """
    first_block, *remaining_blocks = _partition_benchmark(benchmark, settings)
    if remaining_blocks:
        contaminated = broadcast_if_small(
            _search_blocks(docs, remaining_blocks, settings)
            .where(F.size("matches") > 0)
            .select("key")
        )
        docs = docs.join(contaminated, row_key() == contaminated["key"], "left_anti")
    return limit_arrow_batch_size(docs).where(
        F.size(_match_benchmark_block(first_block, settings).matches) == 0
    )


def _partition_benchmark(
    benchmark: DataFrame, settings: SearchSettings
) -> list[DataFrame]:
    """Deduplicate the non-empty items and hash-partition them into one or more blocks of about `block_bytes`."""
    items = benchmark.select("item_id", "text").where(F.col("text") != "").distinct()
    # Estimate each item's size as its text plus eight bytes for the id.
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / settings.block_bytes)
    return [
        items.where(F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id)
        for block_id in range(n_blocks)
    ]


def _search_blocks(
    docs: DataFrame, blocks: list[DataFrame], settings: SearchSettings
) -> DataFrame:
    """Return `key, n_words, matches`, with one row per document and benchmark block."""
    results = (
        docs.select(
            row_key().alias("key"),
            _match_benchmark_block(block, settings).alias("found"),
        )
        for block in blocks
    )
    return reduce(
        DataFrame.union,
        (stored(result.select("key", "found.*"), "matches") for result in results),
    )


def _match_benchmark_block(block: DataFrame, settings: SearchSettings) -> Column:
    """Build a struct column with each text's `n_words` and its `matches` against one benchmark block."""
    match_schema = f"start long, end long, longest long, {column_ddl(block, 'item_id')}"
    search_fn = partial(_search_shards, block.toArrow(), settings)
    return batch_column(
        search_fn,
        f"struct<n_words long, matches array<struct<{match_schema}>>>",
        "text",
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one run. The runs must be sorted by start."""

    def add_run(acc: Column, run: Column) -> Column:
        max_end = F.greatest(acc.reach, run.end)
        return F.struct(
            (acc.total + max_end - F.greatest(acc.reach, run.start)).alias("total"),
            max_end.alias("reach"),
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("total"), zero.alias("reach")), add_run
    ).total


def _search_shards(
    items: pa.Table, settings: SearchSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Array]:
    item_ids = items["item_id"].combine_chunks()
    item_words = tokens.tokenise_lowercase(
        items["text"].combine_chunks(), tokens.ALPHANUMERIC
    )
    item_strings = item_words.strings()
    for shard in tokens.chunks(batches, size=settings.shard_bytes):
        words = tokens.tokenise_lowercase(shard["text"], tokens.ALPHANUMERIC)
        word_ids = (
            pa.concat_arrays([item_strings, words.strings()])
            .dictionary_encode()
            .indices.to_numpy()
        )
        index = build_suffix_array(word_ids[len(item_strings) :], words.bounds)
        suffix_matches = _match_suffixes(
            index, word_ids[: len(item_strings)], item_words.bounds, settings.window
        )
        item_idx, start, end, longest = _merge_runs(*suffix_matches, len(index.stream))
        doc_start = index.bounds[np.searchsorted(index.bounds, start, side="right") - 1]
        runs = pa.StructArray.from_arrays(
            [start - doc_start, end - doc_start, longest, item_ids.take(item_idx)],
            ["start", "end", "longest", "item_id"],
        )
        matches = tokens.to_list_array(runs, np.searchsorted(start, index.bounds))
        yield pa.StructArray.from_arrays(
            [np.diff(words.bounds), matches], ["n_words", "matches"]
        )


def _match_suffixes(
    index: SuffixArray, words: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the item index, shard position and length of the item suffix matches that meet the minimum length.

    All suffixes are searched together, one word deeper per iteration. When a suffix array range narrows, the
    positions dropped from it have matched exactly `depth` words.
    """
    items = tokens.segment_ids(bounds)
    suffix_lengths = bounds[items + 1] - np.arange(len(words))
    min_lengths = np.minimum(np.diff(bounds), window)[items]
    suffixes = np.flatnonzero(suffix_lengths >= min_lengths)
    size = len(index.order)
    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, size)
    matches, depth = [np.empty((3, 0), np.int64)], 0
    while len(suffixes):
        has_next = suffix_lengths[suffixes] > depth
        next_words = words.take(suffixes + depth, mode="clip")
        new_low, new_high = index.narrow(
            low, np.where(has_next, high, low), depth, next_words
        )
        narrowed = np.flatnonzero(
            (min_lengths[suffixes] <= depth) & (new_high - new_low < high - low)
        )
        if len(narrowed):
            lower_ranges = np.stack(
                [items[suffixes[narrowed]], low[narrowed], new_low[narrowed]]
            )
            upper_ranges = np.stack(
                [lower_ranges[0], new_high[narrowed], high[narrowed]]
            )
            # Deduplicate the ranges, since identical suffixes of a repetitive item drop the same one.
            item_idx, start, end = np.unique(
                np.hstack([lower_ranges, upper_ranges]), axis=1
            )
            positions = index.order[tokens.concat_ranges(start, end - start)]
            matches.append(
                np.stack(
                    [
                        np.repeat(item_idx, end - start),
                        positions,
                        np.full_like(positions, depth),
                    ]
                )
            )
            if sum(part.shape[1] for part in matches[1:]) > size or len(matches) > 64:
                matches = [_keep_longest_matches(np.hstack(matches))]
        is_active = new_low < new_high
        suffixes = suffixes[is_active]
        low = new_low[is_active]
        high = new_high[is_active]
        depth = depth + 1
    return tuple(_keep_longest_matches(np.hstack(matches)))


def _keep_longest_matches(matches: np.ndarray) -> np.ndarray:
    """Keep the longest match per item and position, sorted by those keys. Each column is (item, position, length)."""
    matches = matches[:, np.lexsort([-matches[2], matches[1], matches[0]])]
    return matches[
        :, tokens.run_start_mask(matches[0]) | tokens.run_start_mask(matches[1])
    ]


def _merge_runs(
    item_idx: np.ndarray, start: np.ndarray, length: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Merge each item's overlapping or adjacent matches into runs (item, start, end, longest), sorted by start."""
    item_offset = item_idx * size
    max_end = np.maximum.accumulate(item_offset + start + length)
    first_idx = np.flatnonzero(item_offset + start > np.append(-1, max_end)[:-1])
    runs = (
        item_idx[first_idx],
        start[first_idx],
        np.maximum.reduceat(start + length, first_idx),
        np.maximum.reduceat(length, first_idx),
    )
    order = np.argsort(start[first_idx])
    return tuple(column[order] for column in runs)
