"""Find all document pairs where a shared k-mer extends across an edit, without a full self-join on k-mers.

An alignment with edits contains a junction: an exact match of at least k words ends, and the documents then match
again, either on a few nearby words or on another run of at least k words. Both documents contain the words on either
side of the edit, so those words form the junction's join key. Documents that only share a common line have no
junction key in common, no matter how many of them there are.

Input documents have columns `doc_id, all_words`, with each word encoded as a 32-bit hash.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm import tokens
from ratecast.llm.chaining import MAX_SKIP, MIN_RESUME_WORDS
from ratecast.llm.corpus import broadcast_if_small, stored
from ratecast.llm.packed import (
    ColumnArrays,
    KeyFilter,
    any_in_group,
    hash_rows,
    group_bounds,
    distinct_row_indices,
    reduce_by_key,
    take,
    varies_in_group,
)

_MAX_PASSES = 5
_ANCHORS_AT_ONCE = 10_000
_BLOCK_WORDS = 64
_KMER = {
    "key": np.int64,
    "doc_id": np.int64,
    "before": np.uint32,
    "after": np.uint32,
    "is_open": np.bool_,
}
_PLACES = ("start", "end", "low", "high")
_JUNCTION = {
    **dict.fromkeys(("key", "doc_id", "sketch"), np.int64),
    **dict.fromkeys(("side", *_PLACES), np.int32),
    **dict.fromkeys(("is_open", "mixed"), np.bool_),
}


def find_junctions(
    encoded_docs: DataFrame, removed_spans: DataFrame, k: int, max_gap: int, reach: int
) -> DataFrame:
    """Return the junctions where documents diverge, for keys that are open in a document other than the earliest.

    A junction spans the words `start:end`; `low:high` extends that span to the ends of exact matches within `reach`.
    `is_open` is true unless the extended span is fully covered by the document's `cuts` in `removed_spans`. `side`
    hashes the words at which the matches stop, and `sketch` summarises the words between the matches. Repeats of a
    junction within a document are merged into one row, with `mixed` set if their sketches differ.
    A document probes for matches with every k-mer within `reach` of a k-mer that has no removed words.
    """
    total_words = (encoded_docs.agg(F.sum(F.length("all_words"))).first()[0] or 0) // 4
    schema = "doc_id long, key long, begins boolean, ends boolean"
    docs = encoded_docs.join(
        broadcast_if_small(removed_spans, F.size("cuts")), "doc_id", "left"
    )
    anchors = reduce_by_key(
        docs,
        partial(_generate_kmers, k, reach),
        _KMER,
        _select_anchors,
        schema,
        total_words,
        _MAX_PASSES,
    )
    anchor_aggs = (
        F.collect_list(F.when(F.col(name), F.col("key"))).alias(name)
        for name in ("begins", "ends")
    )
    anchors_by_doc = anchors.repartition("doc_id").groupBy("doc_id").agg(*anchor_aggs)
    # Materialise the documents with their anchors so they are shuffled and searched once rather than on every pass.
    schema = f"{docs.schema.toDDL()}, begins array<int>, ends array<int>"
    anchored_docs = stored(
        docs.join(anchors_by_doc, "doc_id").mapInArrow(
            partial(_locate_anchors, k), schema
        ),
        "anchored",
    )
    positions_ddl = ", ".join(f"{name} int" for name in _PLACES)
    schema = f"key long, doc_id long, sketch long, side int, {positions_ddl}, is_open boolean, mixed boolean"
    mapper = partial(_generate_junctions, k, max_gap, reach)
    return reduce_by_key(
        anchored_docs,
        mapper,
        _JUNCTION,
        _filter_divergent_junctions,
        schema,
        total_words,
        _MAX_PASSES,
    )


def first_holders(junctions: DataFrame) -> DataFrame:
    """Return `key, doc_id` with the smallest document id for each junction key."""
    return junctions.groupBy("key").agg(F.min("doc_id").alias("doc_id"))


def meetings(
    query_junctions: DataFrame, source_junctions: DataFrame, max_gap_edits: int
) -> DataFrame:
    """Match query documents to earlier source documents that share a junction key.

    Returns `doc_id, source_id, start, end, source_start, source_end`. Sources with the same `side` as the query have
    no edit at that junction, and are filtered out before pairs are generated.
    """
    source_cols = (
        F.col(name).alias(f"source_{name}")
        for name in ("side", "start", "end", "sketch", "mixed")
    )
    sources = source_junctions.select(
        "key", F.col("doc_id").alias("source_id"), *source_cols
    )
    earliest_by_side = sources.groupBy("key", "source_side").agg(
        F.min("source_id").alias("earliest")
    )
    divergent = query_junctions.join(earliest_by_side, "key").where(
        "side != source_side and earliest < doc_id"
    )
    # Each edit flips at most two bits of a sketch.
    within_edit_limit = (
        F.bit_count(F.col("sketch").bitwiseXOR(F.col("source_sketch")))
        <= 2 * max_gap_edits
    )
    pairs = divergent.join(sources, ["key", "source_side"]).where(
        F.col("source_id") < F.col("doc_id")
    )
    by_pair = pairs.where(
        within_edit_limit | F.col("mixed") | F.col("source_mixed")
    ).groupBy("doc_id", "source_id")
    return by_pair.agg(
        *(F.min(name).alias(name) for name in ("start", "source_start")),
        *(F.max(name).alias(name) for name in ("end", "source_end")),
    )


def _decode_words(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's word hashes and document offsets."""
    buffers = chunk["all_words"].to_pylist()
    words = np.frombuffer(b"".join(buffers), np.uint32).astype(np.uint64)
    return words, tokens.counts_to_offsets([len(buffer) // 4 for buffer in buffers])


def _decode_kmers(
    chunk: pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's word hashes, document offsets, k-mer positions and k-mer hashes."""
    words, bounds = _decode_words(chunk)
    positions = tokens.concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - k + 1, 0)
    )
    return words, bounds, positions, tokens.hash_windows(words, k)[positions]


def _cumulative_removed_words(chunk: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Return the number of removed words before each position in a chunk."""
    return tokens.counts_to_offsets(
        tokens.coverage_mask(*tokens.to_chunk_ranges(chunk["cuts"], bounds), bounds[-1])
    )


def _generate_kmers(
    k: int, reach: int, batches: Iterable[pa.RecordBatch], pick: KeyFilter
) -> Iterator[ColumnArrays]:
    for chunk in tokens.chunks(batches, "all_words"):
        words, bounds, positions, keys = _decode_kmers(chunk, k)
        removed_cumsum = _cumulative_removed_words(chunk, bounds)
        selected = pick(keys)
        is_intact = np.zeros(len(words), np.bool_)
        is_intact[positions] = (removed_cumsum[k:] == removed_cumsum[:-k])[positions]
        intact_cumsum = tokens.counts_to_offsets(is_intact)
        positions = positions[selected]
        keys = keys[selected]
        doc_idx = tokens.segment_ids(bounds)[positions]
        low = np.maximum(positions - reach, bounds[doc_idx])
        high = np.minimum(positions + reach + 1, bounds[doc_idx + 1])
        prev_words = np.where(positions > bounds[doc_idx], words[positions - 1], 0)
        next_words = np.where(
            positions + k < bounds[doc_idx + 1],
            words.take(positions + k, mode="clip"),
            0,
        )
        entries = {
            "key": keys,
            "doc_id": chunk["doc_id"].to_numpy()[doc_idx],
            "before": prev_words,
            "after": next_words,
        }
        entries["is_open"] = intact_cumsum[low] < intact_cumsum[high]
        yield take(
            entries,
            distinct_row_indices(
                keys + 2 * doc_idx + entries["is_open"], prev_words << 32 | next_words
            ),
        )


def _filter_open_keys(entries: ColumnArrays) -> ColumnArrays:
    """Keep the entries whose key is open in at least one document other than its earliest."""
    entries = take(
        entries, varies_in_group(entries["doc_id"], group_bounds(entries["key"]))
    )
    bounds = group_bounds(entries["key"])
    is_later = entries["doc_id"] > np.minimum.reduceat(
        entries["doc_id"], bounds[:-1]
    ).repeat(np.diff(bounds))
    return take(entries, any_in_group(entries["is_open"] & is_later, bounds))


def _select_anchors(kmers: ColumnArrays) -> pa.Table:
    """Select the k-mers that can begin or end an exact match between two documents."""
    kmers = _filter_open_keys(kmers)
    begins, ends = (
        varies_in_group(kmers[name], group_bounds(kmers["key"]))
        for name in ("before", "after")
    )
    candidates = {
        "doc_id": kmers["doc_id"],
        "key": kmers["key"],
        "begins": begins,
        "ends": ends,
    }
    return pa.table(take(candidates, begins | ends))


def _locate_anchors(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the k-mer hashes in `begins` and `ends` with their positions in each document."""
    for chunk in tokens.chunks(batches, "all_words"):
        _, bounds, positions, keys = _decode_kmers(chunk, k)
        for name in ("begins", "ends"):
            anchor_positions = positions[
                pc.is_in(pa.array(keys), chunk[name].flatten()).to_numpy(
                    zero_copy_only=False
                )
            ]
            list_offsets = anchor_positions.searchsorted(bounds)
            doc_positions = (
                anchor_positions - bounds[:-1].repeat(np.diff(list_offsets))
            ).astype(np.int32)
            chunk = chunk.set_column(
                chunk.schema.get_field_index(name),
                name,
                tokens.to_list_array(doc_positions, list_offsets),
            )
        yield chunk


def _generate_junctions(
    k: int, max_gap: int, reach: int, batches: Iterable[pa.RecordBatch], pick: KeyFilter
) -> Iterator[ColumnArrays]:
    for chunk in tokens.chunks(batches, "all_words"):
        words, bounds = _decode_words(chunk)
        begins, ends = (
            bounds[chunk[name].value_parent_indices().to_numpy()]
            + chunk[name].flatten().to_numpy()
            for name in ("begins", "ends")
        )
        anchors = tokens.distinct(np.append(begins, ends))
        word_to_doc = tokens.segment_ids(bounds)
        removed_cumsum = _cumulative_removed_words(chunk, bounds)
        for junctions in _enumerate_edit_paths(
            words, bounds, begins, ends, k, max_gap, pick
        ):
            start, end, doc_idx = (
                junctions["start"],
                junctions["end"],
                word_to_doc[junctions["start"]],
            )
            first_anchor = anchors[
                np.searchsorted(anchors, np.maximum(start - reach, bounds[doc_idx]))
            ]
            last_anchor = anchors[
                np.searchsorted(
                    anchors,
                    np.minimum(end + reach, bounds[doc_idx + 1]) - k,
                    side="right",
                )
                - 1
            ]
            low, high = np.minimum(start, first_anchor), np.maximum(
                end, last_anchor + k
            )
            junctions |= {
                name: position - bounds[doc_idx]
                for name, position in zip(_PLACES, (start, end, low, high))
            }
            junctions |= {
                "doc_id": chunk["doc_id"].to_numpy()[doc_idx],
                "is_open": removed_cumsum[high] - removed_cumsum[low] < high - low,
            }
            yield _merge_duplicates(junctions)


def _enumerate_edit_paths(
    words: np.ndarray,
    bounds: np.ndarray,
    begins: np.ndarray,
    ends: np.ndarray,
    k: int,
    max_gap: int,
    pick: KeyFilter,
) -> Iterator[ColumnArrays]:
    """Yield a candidate junction for every way an alignment can extend from the k-mers at `begins` and `ends`."""
    word_to_doc = tokens.segment_ids(bounds)
    kmers = tokens.hash_windows(words, k)
    resume_hashes = tokens.hash_windows(words, MIN_RESUME_WORDS)

    def build_short_junctions(
        keys: np.ndarray,
        starts: np.ndarray,
        mismatch_positions: np.ndarray,
        length: int,
    ) -> ColumnArrays:
        junctions = take(
            {"key": keys, "side": words[mismatch_positions], "start": starts},
            pick(keys),
        )
        zeros = np.zeros_like(junctions["key"])
        return junctions | {
            "end": junctions["start"] + length,
            "sketch": zeros,
            "mixed": zeros > 0,
        }

    def collapse_repeated_anchors(
        positions: np.ndarray, mismatch_offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last position of each distinct anchor within a block.

        This limits fan-out on repetitive documents, which can have an anchor at every word.
        """
        block_starts = (
            positions - (positions - bounds[word_to_doc[positions]]) % _BLOCK_WORDS
        )
        group_keys = hash_rows(
            kmers[positions],
            block_starts,
            words.take(positions + mismatch_offset, mode="clip"),
        )
        order = np.argsort(group_keys, kind="stable")
        group_offsets = group_bounds(group_keys[order])
        first = positions[order[group_offsets[:-1]]]
        last = positions[order[group_offsets[1:] - 1]]
        return np.sort(first), last[np.argsort(first)]

    for step in range(MIN_RESUME_WORDS, MIN_RESUME_WORDS + MAX_SKIP + 1):
        positions = begins[begins - step >= bounds[word_to_doc[begins]]]
        yield build_short_junctions(
            hash_rows(resume_hashes[positions - step], kmers[positions]),
            positions - step,
            positions - 1,
            k + step,
        )
        positions = ends[ends + k + step <= bounds[word_to_doc[ends] + 1]]
        yield build_short_junctions(
            hash_rows(
                kmers[positions], resume_hashes[positions + k + step - MIN_RESUME_WORDS]
            ),
            positions,
            positions + k,
            k + step,
        )

    prefix_xor = np.append(
        0, np.bitwise_xor.accumulate(np.uint64(1) << (words & 63)).view(np.int64)
    )
    (first_ends, last_ends), (first_begins, last_begins) = collapse_repeated_anchors(
        ends, k
    ), collapse_repeated_anchors(begins, -1)
    for batch_idx in np.array_split(
        np.arange(len(first_ends)), 1 + len(first_ends) // _ANCHORS_AT_ONCE
    ):
        doc_idx = word_to_doc[first_ends[batch_idx]]
        range_starts = first_begins.searchsorted(
            np.maximum(first_ends[batch_idx] - _BLOCK_WORDS, bounds[doc_idx])
        )
        counts = (
            first_begins.searchsorted(
                np.minimum(last_ends[batch_idx] + k + max_gap + 1, bounds[doc_idx + 1])
            )
            - range_starts
        )
        end_idx = np.repeat(batch_idx, counts)
        begin_idx = tokens.concat_ranges(range_starts, counts)
        selected = pick(
            keys := hash_rows(kmers[first_ends[end_idx]], kmers[last_begins[begin_idx]])
        )
        selected = selected[
            first_ends[end_idx[selected]] < last_begins[begin_idx[selected]]
        ]
        left = first_ends[end_idx[selected]]
        right = last_begins[begin_idx[selected]]
        yield {
            "key": keys[selected],
            "side": hash_rows(words[left + k], words[right - 1]),
            "start": left,
            "end": right + k,
            "sketch": prefix_xor[left + k] ^ prefix_xor[right],
            "mixed": (left < last_ends[end_idx[selected]])
            | (first_begins[begin_idx[selected]] < right),
        }


def _merge_duplicates(junctions: ColumnArrays) -> ColumnArrays:
    group_keys = hash_rows(junctions["key"], junctions["doc_id"], junctions["side"])
    order = np.argsort(group_keys)
    junctions, bounds = take(junctions, order), group_bounds(group_keys[order])
    junctions["mixed"] |= varies_in_group(junctions["sketch"], bounds)
    merged = take(junctions, bounds[:-1])
    for reducer, names in (np.minimum, ("start", "low")), (
        np.maximum,
        ("end", "high", "is_open", "mixed"),
    ):
        merged |= {
            name: reducer.reduceat(junctions[name], bounds[:-1]) for name in names
        }
    return take(merged, np.argsort(order[bounds[:-1]]))


def _filter_divergent_junctions(junctions: ColumnArrays) -> pa.Table:
    junctions = _filter_open_keys(junctions)
    return pa.table(
        take(
            junctions,
            varies_in_group(junctions["side"], group_bounds(junctions["key"])),
        )
    )
