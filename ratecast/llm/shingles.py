"""Build word shingle sets and cheaply prune documents that cannot have a near duplicate."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm import tokens

# Oversampling factor relative to the minimum number of shingles needed to prove that a document is isolated.
_PRUNING_MARGIN = 1.5


def build_shingle_sets(docs_df: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Return `doc_id, size, fingerprint, shingles` with each text's distinct `width`-word shingles as 64-bit hashes.

    A text shorter than `width` has one shingle, and a text without words has none. `size` and the 128-bit
    `fingerprint` describe the full set. `shingles` contains only hashes in the lowest `share` of the hash range,
    so sampling is consistent across texts.
    """
    schema = "doc_id long, size long, fingerprint binary, shingles array<long>"
    texts_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        partial(_shingle_batches, width, int(share * 2**64) - 2**63 - 1), schema
    )


def find_isolated_documents(
    docs_df: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Return `doc_id, size` for documents with too many unique shingles to be `threshold_percent` similar to another.

    Counting document frequencies over part of the hash range is enough to prove this for most of a corpus. The
    result may omit isolated documents, but has no false positives.
    """
    share = min(1.0, _PRUNING_MARGIN * (101 - threshold_percent) / 100)
    postings_df = build_shingle_sets(docs_df, width, share).select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    doc_freq_df = postings_df.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
    )
    unique_shingles_df = doc_freq_df.where(F.col("holders") == 1)
    unique_counts_df = unique_shingles_df.groupBy("doc_id").agg(
        F.max("size").alias("size"), F.count("*").alias("own")
    )
    return unique_counts_df.where(
        100 * (F.col("size") - F.col("own")) < threshold_percent * F.col("size")
    ).drop("own")


def _shingle_batches(
    width: int, highest: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in tokens.chunks(batches):
        words = tokens.tokenise_lowercase(chunk["text"])
        # Zero-pad each text so that one shorter than `width` still produces a shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
        window_hashes = tokens.hash_windows(padded, width)
        lengths = np.diff(words.bounds)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        starts = words.bounds[:-1] + (width - 1) * np.arange(len(chunk))
        shingle_sets = [
            tokens.distinct(window_hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]
        sampled = [shingles[shingles <= highest] for shingles in shingle_sets]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "shingles": tokens.to_list_array(
                    np.concatenate(sampled),
                    tokens.counts_to_offsets([*map(len, sampled)]),
                ),
            }
        )
