"""Remove exact and near-duplicate passages across documents using seed-chain-align.

1. Seeds are the minimizers of each text's word k-mers. Every occurrence of a seed is joined to its first occurrence
   in the corpus, so the number of matches is linear rather than quadratic in the seed's frequency.
2. The matches between two documents are chained in order, with a gap penalty (see `chaining`).
3. The words along each chain are aligned. Long, high-identity alignments are duplicate passages of the later document.
4. A passage whose seeds first occur in several different documents has no single chain, so the remaining ranges of
   shared seeds are compared with a sliding window. After this step, no sequence of `min_words` consecutive words
   remains intact in two documents.
5. Remaining near duplicates are searched for using all k-mers and all earlier documents (see `junctions`). A single
   shared k-mer is enough to trigger alignment. The first document containing a junction is tried first, which
   resolves large clusters of near duplicates. Unresolved junctions are then compared with every other such document.

The document with the smallest id keeps a passage, and repeats within a document are retained. Text is tokenised on
ASCII whitespace, with A to Z lowercased. Null and empty texts have no passages, and long texts are never truncated.
Rows with the same id are assumed to be duplicates and get the same removals. Rows with a null id are unchanged.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm import chaining, junctions, tokens
from ratecast.llm.corpus import broadcast_if_small, stored

_WORD_BYTES = 4
_SEEDS_SCHEMA = "seed long, doc_id long, place int"
_PASSAGES_SCHEMA = "doc_id long, start long, end long, source_id long, source_start long, source_end long, identity double"


@dataclass(frozen=True)
class DedupSettings:
    """Thresholds for substring deduplication.

    A duplicate passage has at least `min_words` words and an alignment identity of at least `min_identity`.
    Seeds are k-mers of `seed_words` words. The first pass uses one minimizer per `seed_window` k-mers, and the last
    pass uses all k-mers. Chains are penalised `gap_cost` per skipped word, and a single gap can span at most
    `max_gap` words and `max_gap_edits` edits.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 6
    seed_window: int = 10
    gap_cost: float = 0.05
    max_gap: int = 100
    max_gap_edits: int = 12

    def __post_init__(self) -> None:
        if self.min_words < self.seed_words + 2 * self.seed_window:
            raise ValueError(
                "min_words must leave room for two seeds: seed_words + 2 * seed_window"
            )


def find_duplicate_passages(
    docs_df: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Find word ranges that duplicate text in an earlier document.

    Returns `doc_id, start, end, source_id, source_start, source_end, identity`.
    """
    texts_df = docs_df.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )
    seeds_df = texts_df.mapInArrow(
        partial(_generate_minimizers, settings), _SEEDS_SCHEMA
    )
    shared_seeds_df = stored(
        _with_first_occurrence(seeds_df, F.lit(True)), "shared-seeds"
    )
    encoded_df = texts_df.mapInArrow(_encode, "doc_id long, all_words binary")
    encoded_df = stored(
        encoded_df.groupBy("doc_id").agg(F.max("all_words").alias("all_words")), "words"
    )
    aligned_df = _align_pairs(
        _build_chains(shared_seeds_df, settings), encoded_df, settings
    )
    passages_df = aligned_df.union(
        stored(
            _find_remaining_exact_matches(
                texts_df, shared_seeds_df, aligned_df, settings
            ),
            "verbatim-passages",
        )
    )
    return _add_remaining_fuzzy_matches(passages_df, encoded_df, settings)


def remove_passages(docs_df: DataFrame, passages_df: DataFrame) -> DataFrame:
    """Remove the passages and return `doc_id, shares_passage, n_words, n_removed_words, source_ids, text` per row.

    `shares_passage` is also true for source documents, which keep a passage that is removed from later ones.
    """
    source_ids_df = passages_df.select(F.col("source_id").alias("doc_id")).distinct()
    grouped = passages_df.unionByName(source_ids_df, allowMissingColumns=True).groupBy(
        "doc_id"
    )
    removals_df = stored(
        grouped.agg(
            _cuts(), F.sort_array(F.collect_set("source_id")).alias("source_ids")
        ),
        "cuts",
    )
    texts_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    joined_df = texts_df.join(
        broadcast_if_small(removals_df, 1 + F.size("cuts") + F.size("source_ids")),
        "doc_id",
        "left",
    )
    stats_schema = "shares_passage boolean, n_words long, n_removed_words long"
    return joined_df.withColumn(
        "source_ids", F.coalesce("source_ids", F.array())
    ).mapInArrow(
        _remove_word_ranges,
        f"doc_id long, {stats_schema}, source_ids array<long>, text string",
    )


def _cuts() -> Column:
    """Aggregate a document's passages into disjoint removal ranges. Repetitive text may have one passage per word.

    With starts and ends sorted independently, a new range begins wherever a start exceeds the previous end.
    """

    def merge_intervals(intervals: Column) -> Column:
        def starts_new_range(index: Column) -> Column:
            return F.coalesce(
                F.get(intervals, index).start > F.get(intervals, index - 1).end,
                F.lit(True),
            )

        first_intervals = F.filter(intervals, lambda _, index: starts_new_range(index))
        last_intervals = F.filter(
            intervals, lambda _, index: starts_new_range(index + 1)
        )
        return F.arrays_zip(
            first_intervals.start.alias("start"), last_intervals.end.alias("end")
        )

    # Bind the arrays to a lambda argument so they are sorted once instead of once per element.
    sorted_intervals = F.arrays_zip(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end"))
    )
    return F.transform(F.array(sorted_intervals), merge_intervals)[0].alias("cuts")


def _with_first_occurrence(seeds_df: DataFrame, condition: Column) -> DataFrame:
    """Join rows matching `condition` to their seed's first occurrence, adding `source_id, source_place`.

    A seed is kept only if it has a matching row in a document later than its first occurrence.
    """
    last_doc_id = F.max(F.when(condition, F.col("doc_id"))).alias("last")
    first_seen_df = seeds_df.groupBy("seed").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), last_doc_id
    )
    shared_seeds_df = first_seen_df.where(F.col("first.doc_id") < F.col("last")).select(
        "seed", "first.*"
    )
    sources_df = stored(
        shared_seeds_df.toDF("seed", "source_id", "source_place"), "first-seeds"
    )
    return seeds_df.where(condition).join(sources_df, "seed").drop("seed")


def _build_chains(shared_seeds_df: DataFrame, settings: DedupSettings) -> DataFrame:
    """Return `doc_id, source_id, segments` for chains long enough to align. A pair has at most one match per seed."""
    min_chain_length = (
        settings.min_words - 2 * settings.seed_window - settings.max_gap_edits
    )
    grouped_matches = shared_seeds_df.where(
        F.col("doc_id") != F.col("source_id")
    ).groupBy("doc_id", "source_id")
    pairs_df = grouped_matches.agg(
        F.collect_list("place").alias("xs"), F.collect_list("source_place").alias("ys")
    )

    def chain_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, flat_chains = [], []
            for row_index, (xs, ys) in enumerate(zip(batch["xs"], batch["ys"])):
                positions = (
                    side.values.to_numpy().astype(np.int64) for side in (xs, ys)
                )
                segments = chaining.merge_seeds(
                    *positions, settings.seed_words, settings.seed_window
                )
                for chain in chaining.chain_segments(
                    segments,
                    settings.seed_words - 1,
                    settings.gap_cost,
                    settings.max_gap,
                ):
                    if chain[-1][0] + chain[-1][2] - chain[0][0] >= min_chain_length:
                        row_indices.append(row_index)
                        flat_chains.append(np.ravel(chain))
            if row_indices:
                yield batch.select(["doc_id", "source_id"]).take(
                    row_indices
                ).append_column("segments", pa.array(flat_chains))

    # Most pairs share only one line or a few distant phrases. Prefilter on length, counting only gaps a chain can span.
    def accumulate_length(acc: Column, position: Column) -> Column:
        increment = F.when(
            position - acc.last <= settings.max_gap + settings.seed_words,
            position - acc.last,
        )
        return F.struct(
            (acc.length + F.zeroifnull(increment)).alias("length"),
            position.alias("last"),
        )

    initial = F.struct(
        F.lit(settings.seed_words).alias("length"),
        F.lit(None).cast("int").alias("last"),
    )
    candidates_df = pairs_df.where(
        F.aggregate(F.sort_array("xs"), initial, accumulate_length).length
        >= min_chain_length
    )
    chains_df = candidates_df.mapInArrow(
        chain_pairs, "doc_id long, source_id long, segments array<long>"
    )
    for side, prefix in enumerate(("", "source_")):
        end = F.element_at("segments", side - 3) + F.element_at("segments", -1)
        chains_df = chains_df.withColumns(
            {f"{prefix}start": F.col("segments")[side], f"{prefix}end": end}
        )
    return chains_df


def _align_pairs(
    pairs_df: DataFrame, encoded_df: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Fetch the words around each pair of ranges and align them along `segments` if present, else along all chains."""
    pairs_df = stored(pairs_df, "pairs")
    doc_ids_df = stored(
        pairs_df.select(
            F.explode(F.array("doc_id", "source_id")).alias("doc_id")
        ).distinct(),
        "involved",
    )
    paired_docs_df = encoded_df.join(
        broadcast_if_small(doc_ids_df), "doc_id", "left_semi"
    )

    def attach_words(df: DataFrame, join_key: str, prefix: str) -> DataFrame:
        start = F.greatest(F.col(f"{prefix}start") - settings.max_gap, F.lit(0))
        end = F.col(f"{prefix}end") + settings.max_gap
        words = F.substring(
            "all_words",
            _WORD_BYTES * start.cast("int") + 1,
            _WORD_BYTES * (end - start).cast("int"),
        )
        joined_df = df.join(
            paired_docs_df.withColumnRenamed("doc_id", join_key), join_key
        )
        sliced_df = joined_df.withColumns(
            {f"{prefix}first": start, f"{prefix}words": words}
        )
        return sliced_df.drop("all_words", f"{prefix}start", f"{prefix}end")

    pair_words_df = attach_words(
        attach_words(pairs_df, "source_id", "source_"), "doc_id", ""
    )
    return stored(
        pair_words_df.mapInArrow(partial(_align_batches, settings), _PASSAGES_SCHEMA),
        "passages",
    )


def _add_remaining_fuzzy_matches(
    passages_df: DataFrame, encoded_df: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return `passages_df` plus the near-duplicate passages that it does not already cover."""

    def build_removals(df: DataFrame) -> DataFrame:
        return stored(df.groupBy("doc_id").agg(_cuts()), "cuts")

    def filter_uncovered(
        df: DataFrame, removals_df: DataFrame, start_col: str, end_col: str
    ) -> DataFrame:
        is_covered = F.exists(
            "cuts",
            lambda removal: (removal.start <= F.col(start_col))
            & (F.col(end_col) <= removal.end),
        )
        joined_df = df.join(
            broadcast_if_small(removals_df, F.size("cuts")), "doc_id", "left"
        )
        return joined_df.where(~F.coalesce(is_covered, F.lit(False))).drop("cuts")

    def find_new_passages(
        queries_df: DataFrame, sources_df: DataFrame, removals_df: DataFrame
    ) -> DataFrame:
        pairs_df = junctions.meetings(queries_df, sources_df, settings.max_gap_edits)
        pairs_df = pairs_df.join(
            broadcast_if_small(removals_df, F.size("cuts")), "doc_id", "left"
        )
        return filter_uncovered(
            _align_pairs(pairs_df, encoded_df, settings), removals_df, "start", "end"
        ).distinct()

    removals_df = build_removals(passages_df)
    junctions_df = junctions.find_junctions(
        encoded_df,
        removals_df,
        settings.seed_words,
        settings.max_gap,
        settings.min_words,
    )
    queries_df = junctions_df.where("is_open")
    first_seen_df = stored(junctions.first_holders(junctions_df), "first-holders")
    passages_df = stored(
        passages_df.union(
            find_new_passages(
                queries_df,
                junctions_df.join(first_seen_df, first_seen_df.columns, "left_semi"),
                removals_df,
            )
        ),
        "passages",
    )
    removals_df = build_removals(passages_df)
    remaining_df = find_new_passages(
        filter_uncovered(queries_df, removals_df, "low", "high"),
        junctions_df.join(first_seen_df, first_seen_df.columns, "left_anti"),
        removals_df,
    )
    return passages_df.union(stored(remaining_df, "edited-passages"))


def _find_remaining_exact_matches(
    texts_df: DataFrame,
    shared_seeds_df: DataFrame,
    aligned_df: DataFrame,
    settings: DedupSettings,
) -> DataFrame:
    """Return passages for `min_words`-word windows that occur in an earlier text and are not covered by `aligned_df`.

    A removed window can still serve as the first occurrence, unless it lies within a single exact-match passage.
    """
    removals_df = aligned_df.select("doc_id", "start", "end", "identity")
    seeds_and_removals_df = shared_seeds_df.select("doc_id", "place").unionByName(
        removals_df, allowMissingColumns=True
    )
    exact_ranges = F.collect_list(
        F.when(F.col("identity") == 1, F.array("start", "end"))
    ).alias("copies")
    per_doc_df = seeds_and_removals_df.groupBy("doc_id").agg(
        F.collect_list("place").alias("places"), _cuts(), exact_ranges
    )
    ranges_df = per_doc_df.where(F.size("places") > 1).mapInArrow(
        partial(_find_candidate_ranges, settings),
        "doc_id long, stretches array<struct<start long, end long, is_open boolean>>",
    )
    candidates_df = texts_df.join(
        broadcast_if_small(stored(ranges_df, "stretches"), F.size("stretches")),
        "doc_id",
    )
    windows_df = candidates_df.mapInArrow(
        partial(_hash_candidate_windows, settings.min_words),
        f"{_SEEDS_SCHEMA}, is_open boolean",
    )
    duplicates_df = _with_first_occurrence(windows_df, F.col("is_open"))
    shift = (F.col("source_place") - F.col("place")).alias("shift")
    diagonals = duplicates_df.where(F.col("doc_id") != F.col("source_id")).groupBy(
        "doc_id", "source_id", shift
    )
    positions = F.col("places")
    run_starts = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index - 1).eqNullSafe(position - 1),
    )
    run_ends = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index + 1).eqNullSafe(position + 1),
    )
    runs_df = diagonals.agg(
        F.sort_array(F.collect_set(F.col("place").cast("long"))).alias("places")
    ).select(
        "doc_id",
        "source_id",
        "shift",
        F.inline(F.arrays_zip(run_starts.alias("start"), run_ends.alias("last"))),
    )
    start = F.col("start")
    end = F.col("last") + settings.min_words
    passages_df = runs_df.select(
        "doc_id",
        start,
        end,
        "source_id",
        start + F.col("shift"),
        end + F.col("shift"),
        F.lit(1.0),
    )
    return passages_df.toDF(*aligned_df.columns)


def _build_seed_batch(
    chunk: pa.RecordBatch,
    words: tokens.TokenizedTexts,
    hashes: np.ndarray,
    positions: np.ndarray,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(words.bounds, positions, side="right") - 1
    doc_positions = (positions - words.bounds[row_indices]).astype(np.int32)
    return pa.record_batch(
        {
            "seed": hashes[positions],
            "doc_id": chunk["doc_id"].take(row_indices),
            "place": doc_positions,
        }
    )


def _generate_minimizers(
    settings: DedupSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the k-mer with the smallest hash in each window of k-mers, choosing the leftmost on ties."""
    span = settings.seed_words + settings.seed_window - 1
    for chunk in tokens.chunks(batches):
        words = tokens.tokenise_lowercase(chunk["text"])
        kmers = tokens.hash_windows(words.hashes(), settings.seed_words)
        starts = tokens.concat_ranges(
            words.bounds[:-1], np.maximum(np.diff(words.bounds) - span + 1, 0)
        )
        if len(starts):
            minimizer_offsets = np.lib.stride_tricks.sliding_window_view(
                kmers, settings.seed_window
            ).argmin(axis=1)
            positions = starts + minimizer_offsets[starts]
            yield _build_seed_batch(
                chunk, words, kmers, positions[tokens.run_start_mask(positions)]
            )


def _encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in tokens.chunks(batches):
        words = tokens.tokenise_lowercase(chunk["text"])
        hashes_per_doc = np.split(words.hashes().astype(np.uint32), words.bounds[1:-1])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "all_words": [hashes.tobytes() for hashes in hashes_per_doc],
            }
        )


def _align_chains(
    words: np.ndarray,
    source_words: np.ndarray,
    chains: Iterable,
    settings: DedupSettings,
) -> Iterator[chaining.Alignment]:
    """Align only chains near an uncovered k-mer, since repetitive text can have thousands of chains per passage."""
    uncovered = np.ones(len(words), np.bool_)
    margin = settings.min_words
    for chain in map(np.array, chains):
        if uncovered[
            max(chain[0, 0] - margin, 0) : chain[-1, 0] + chain[-1, 2] + margin
        ].any():
            for alignment in chaining.align_chain(
                words,
                source_words,
                chain,
                settings.max_gap_edits,
                settings.min_identity,
            ):
                if (
                    alignment.end - alignment.start >= settings.min_words
                    and alignment.identity() >= settings.min_identity
                ):
                    uncovered[
                        max(
                            alignment.start - settings.seed_words + 1, 0
                        ) : alignment.end
                    ] = False
                    uncovered[len(words) - settings.seed_words + 1 :] = False
                    yield alignment


def _can_extend_removals(
    words: np.ndarray,
    source_words: np.ndarray,
    offset: int,
    removals: list[dict],
    settings: DedupSettings,
) -> bool:
    """Check whether a passage in `words`, which start at `offset` in their text, could extend beyond `removals`.

    The check may return false positives, but never false negatives.
    """
    min_common_words = int(settings.min_identity * settings.min_words)
    if len(words) < settings.min_words or len(source_words) < max(min_common_words, 1):
        return False
    starts, ends = chaining.compute_alignment_bounds(
        words, source_words, settings.min_identity
    )
    is_candidate = ends - starts >= settings.min_words
    for removal in removals:
        is_candidate &= (offset + starts < removal["start"]) | (
            offset + ends > removal["end"]
        )
    if not is_candidate.any():
        return False
    span = words[starts[is_candidate][0] : ends[is_candidate].max()]
    return chaining.count_common_words(span, source_words) >= min_common_words


def _align_batches(
    settings: DedupSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in tokens.chunks(batches, "words"):
        passages = []
        for row in chunk.to_pylist():
            words, source_words = np.frombuffer(row["words"], np.uint32), np.frombuffer(
                row["source_words"], np.uint32
            )
            offset, source_offset = row["first"], row["source_first"]
            if "segments" in row:
                chains = [
                    np.reshape(row["segments"], (-1, 3)) - [offset, source_offset, 0]
                ]
                # A chain can be out of bounds only if the same id was used for different texts.
                if (
                    chains[0][-1, :2] + chains[0][-1, 2]
                    > [len(words), len(source_words)]
                ).any():
                    continue
            elif not _can_extend_removals(
                words, source_words, offset, row["cuts"] or [], settings
            ):
                continue
            else:
                segments = chaining.find_maximal_matches(
                    words, source_words, settings.seed_words
                )
                segments = chaining.find_extendable_segments(
                    segments, words, source_words, settings.max_gap_edits
                )
                chains = chaining.chain_segments(
                    segments,
                    settings.seed_words - 1,
                    settings.gap_cost,
                    settings.max_gap,
                )
            passages += (
                {
                    "doc_id": row["doc_id"],
                    "start": offset + alignment.start,
                    "end": offset + alignment.end,
                    "source_id": row["source_id"],
                    "source_start": source_offset + alignment.source_start,
                    "source_end": source_offset + alignment.source_end,
                    "identity": alignment.identity(),
                }
                for alignment in _align_chains(words, source_words, chains, settings)
            )
        if passages:
            yield pa.RecordBatch.from_pylist(passages)


def _find_candidate_ranges(
    settings: DedupSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of positions where a duplicate `min_words`-word window can start.

    A window is a candidate if each of its minimizer windows contains a shared seed. `is_open` marks windows that
    are not already fully removed.
    """
    n_seed_windows = settings.min_words - settings.seed_words - settings.seed_window + 2
    for batch in batches:
        rows = []
        other_columns = (
            batch[name].to_pylist() for name in ("doc_id", "cuts", "copies")
        )
        for positions, doc_id, removals, exact_ranges in zip(
            batch["places"], *other_columns
        ):
            positions = positions.values.to_numpy()
            length = int(positions.max()) + settings.min_words + 1
            first_windows = np.maximum(positions - settings.seed_window + 1, 0)
            seeded_cumsum = tokens.counts_to_offsets(
                tokens.coverage_mask(first_windows, positions + 1, length)
            )
            starts = np.flatnonzero(
                seeded_cumsum[n_seed_windows:] - seeded_cumsum[:-n_seed_windows]
                == n_seed_windows
            )
            if len(starts) and exact_ranges:
                range_starts, range_ends = np.array(exact_ranges).T
                starts = starts[
                    ~tokens.coverage_mask(
                        range_starts, range_ends - settings.min_words + 1, length
                    )[starts]
                ]
            if len(starts):
                bounds = np.array(
                    [(removal["start"], removal["end"]) for removal in removals],
                    np.int64,
                ).reshape(-1, 2)
                removed_cumsum = tokens.counts_to_offsets(
                    tokens.coverage_mask(*bounds.T, length)
                )
                is_open = (
                    removed_cumsum[starts + settings.min_words] - removed_cumsum[starts]
                    < settings.min_words
                )
                breaks = np.flatnonzero((np.diff(starts) > 1) | np.diff(is_open))
                range_starts = np.append(0, breaks + 1)
                range_lasts = np.append(breaks, -1)
                ranges = zip(
                    starts[range_starts],
                    starts[range_lasts] + 1,
                    is_open[range_starts].tolist(),
                )
                rows.append({"doc_id": doc_id, "stretches": list(ranges)})
        range_type = pa.struct(
            {"start": pa.int64(), "end": pa.int64(), "is_open": pa.bool_()}
        )
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema({"doc_id": pa.int64(), "stretches": pa.list_(range_type)})
        )


def _hash_candidate_windows(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in tokens.chunks(batches):
        words = tokens.tokenise_lowercase(chunk["text"])
        starts, ends = tokens.to_chunk_ranges(
            chunk["stretches"], words.bounds, width - 1
        )
        hashes = tokens.hash_windows(words.hashes(), width)
        is_open = (
            chunk["stretches"].flatten().field("is_open").to_numpy(zero_copy_only=False)
        )
        windows = _build_seed_batch(
            chunk, words, hashes, tokens.concat_ranges(starts, ends - starts)
        )
        yield windows.append_column("is_open", pa.array(is_open.repeat(ends - starts)))


def _remove_word_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each word in the `cuts` ranges along with its trailing whitespace."""
    for chunk in tokens.chunks(batches):
        data, offsets = tokens.concatenate(chunk["text"])
        words = tokens.tokenise(data, offsets)
        is_removed = tokens.coverage_mask(
            *tokens.to_chunk_ranges(chunk["cuts"], words.bounds), len(words.starts)
        )
        removed_counts = np.diff(tokens.counts_to_offsets(is_removed)[words.bounds])
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        for row in np.flatnonzero(removed_counts):
            word_slice = slice(words.bounds[row], words.bounds[row + 1])
            lengths = np.diff(
                words.starts[word_slice],
                prepend=offsets[row] + 1,
                append=offsets[row + 1],
            )
            texts[row] = np.frombuffer(texts[row], np.uint8)[
                np.repeat(np.append(True, ~is_removed[word_slice]), lengths)
            ].tobytes()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "shares_passage": chunk["cuts"].is_valid(),
                "n_words": np.diff(words.bounds),
                "n_removed_words": removed_counts,
                "source_ids": chunk["source_ids"],
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
            }
        )
