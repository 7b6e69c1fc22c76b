"""Tests for multi-pass junction detection."""

import numpy as np

from ratecast.llm import junctions, packed
from tests.compare import collect_sorted_rows


def test_multi_pass_matches_single_pass_without_rejoining_texts(frame, monkeypatch):
    # Synthetic word hashes: the second text differs from the first by one word.
    original = np.arange(1, 61, dtype=np.uint32)
    edited = np.where(original == 31, 999, original)
    encoded_df = frame(
        [(1, original.tobytes()), (2, edited.tobytes()), (3, b"")],
        "doc_id long, all_words binary",
    )
    cuts_df = frame([], "doc_id long, cuts array<struct<start long, end long>>")
    single_pass_rows = collect_sorted_rows(
        junctions.find_junctions(encoded_df, cuts_df, 6, 100, 50)
    )
    plans = []

    def reduce_by_key_spy(df, *args):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return packed.reduce_by_key(df, *args)

    monkeypatch.setattr(packed, "_PASS_ENTRIES", 100)
    monkeypatch.setattr(junctions, "reduce_by_key", reduce_by_key_spy)
    result_df = junctions.find_junctions(encoded_df, cuts_df, 6, 100, 50)
    assert collect_sorted_rows(result_df) == single_pass_rows and (
        2,
        24,
        37,
    ) in collect_sorted_rows(result_df, "doc_id", "start", "end")
    assert "Join" not in plans[-1]
