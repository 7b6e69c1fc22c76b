"""Test substring deduplication against injected duplicates and a brute-force sliding window reference."""

from ratecast.llm import queries
from ratecast.llm.substring_dedup import (
    DedupSettings,
    remove_passages,
    find_duplicate_passages,
)
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, apply_random_edits, words

PASSAGE_WORDS = words("passage", 120)


def surround_with_random_words(seed, passage: list[str]) -> str:
    return " ".join(words(f"before {seed}", 30) + passage + words(f"after {seed}", 30))


def changed(passage: list[str], step: int, replacement: str = "changed") -> list[str]:
    """Replace every `step`th word to create a synthetic near-duplicate for the tests."""
    return [
        replacement if position % step == step // 2 else word
        for position, word in enumerate(passage)
    ]


def assert_sound_and_complete(
    texts: dict, passages: list[tuple], window_size: int = 50
) -> None:
    """Assert that passages match an earlier text with at least the reported identity and cover all duplicate windows."""
    words_by_doc = {
        doc_id: plain.tokenize_lowercase(text) for doc_id, text in texts.items()
    }
    covered_positions = {doc_id: set() for doc_id in texts}
    for doc_id, start, end, source_id, source_start, source_end, identity in passages:
        passage = words_by_doc[doc_id][start:end]
        source = words_by_doc[source_id][source_start:source_end]
        assert (
            source_id < doc_id
            and len(passage) == end - start >= window_size
            and identity >= 0.8
        )
        if passage != source and len(passage) < 400:
            assert (
                1
                - plain.edit_distance(passage, source) / max(len(passage), len(source))
                >= identity
            )
        covered_positions[doc_id].update(range(start, end))
    assert all(
        positions <= covered_positions[doc_id]
        for doc_id, positions in plain.find_duplicate_word_positions(
            texts, window_size
        ).items()
    )


def test_deduplicates_sample_corpus(spark, small, documents, sample_texts):
    passages = collect_sorted_rows(find_duplicate_passages(documents(sample_texts)))
    assert_sound_and_complete(sample_texts, passages)
    affected_ids, source_ids = ({row[column] for row in passages} for column in (0, 3))
    for row in queries.substring_dedup(spark, small).collect():
        assert (
            (row.text != sample_texts[row.doc_id])
            == bool(row.source_ids)
            == (row.doc_id in affected_ids)
        )
        assert row.shares_passage == (row.doc_id in affected_ids | source_ids)
        assert (
            len(plain.tokenize_lowercase(row.text)) == row.n_words - row.n_removed_words
        )


def test_finds_exact_edited_and_reordered_passages_and_ignores_short_ones(
    documents, no_broadcasts
):
    injected = [
        PASSAGE_WORDS,
        PASSAGE_WORDS[10:60],
        PASSAGE_WORDS[10:59],
        PASSAGE_WORDS[60:] + PASSAGE_WORDS[:60],
    ]
    injected += (apply_random_edits(PASSAGE_WORDS, n, 6) for n in range(8))
    texts = {
        n: surround_with_random_words(n, passage) for n, passage in enumerate(injected)
    } | {50: surround_with_random_words(50, words("own", 60) * 2)}
    passages = collect_sorted_rows(find_duplicate_passages(documents(texts)))
    assert_sound_and_complete(texts, passages)
    assert passages[:3] == [
        (1, 30, 80, 0, 40, 90, 1.0),
        (3, 30, 90, 0, 90, 150, 1.0),
        (3, 90, 150, 0, 30, 90, 1.0),
    ]
    fuzzy_match_ids = {
        doc_id
        for doc_id, start, end, *_, identity in passages
        if end - start > 105 and identity < 1
    }
    assert fuzzy_match_ids == set(range(4, 12)) and passages[-1][0] == 11


def test_finds_passage_whose_fragments_appear_in_earlier_documents(documents):
    fragments = {
        n: surround_with_random_words(n, PASSAGE_WORDS[start : start + 40])
        for n, start in enumerate(range(0, 100, 20))
    }
    texts = fragments | {
        10: surround_with_random_words(10, PASSAGE_WORDS),
        11: surround_with_random_words(11, PASSAGE_WORDS),
    }
    assert collect_sorted_rows(find_duplicate_passages(documents(texts))) == [
        (11, 30, 150, 10, 30, 150, 1.0)
    ]


def test_finds_edited_passage_whose_fragments_appear_in_earlier_documents(
    documents, no_broadcasts
):
    fragments = {
        n: surround_with_random_words(n, PASSAGE_WORDS[start : start + 40])
        for n, start in enumerate(range(0, 100, 20))
    }
    texts = fragments | {
        10: surround_with_random_words(10, PASSAGE_WORDS),
        11: surround_with_random_words(11, changed(PASSAGE_WORDS, 40)),
    }
    assert collect_sorted_rows(find_duplicate_passages(documents(texts))) == [
        (11, 30, 150, 10, 30, 150, 0.975)
    ]


def test_finds_short_heavily_edited_passages_even_from_single_seed(documents):
    originals = [words(f"short {n}", 60) for n in range(21)]
    copies = [changed(passage[:56], 8) + passage[56:] for passage in originals[:20]]
    copies.append(
        changed(originals[20][:30], 6)
        + originals[20][30:31]
        + changed(originals[20][31:55], 6)
    )
    texts = {
        n: surround_with_random_words(n, passage)
        for n, passage in enumerate(originals + copies)
    }
    passages = collect_sorted_rows(find_duplicate_passages(documents(texts)))
    assert_sound_and_complete(texts, passages)
    assert [row[:4] for row in passages] == [
        (21 + n, 30, 30 + len(copy), n) for n, copy in enumerate(copies)
    ]


def test_window_spanning_two_removed_passages_is_still_a_source(documents):
    # Seeds at the boundary between the two halves match the first document, so they do not form a chain.
    injected = [
        PASSAGE_WORDS[40:80],
        PASSAGE_WORDS[:60],
        PASSAGE_WORDS[60:],
        PASSAGE_WORDS,
        PASSAGE_WORDS[30:90],
    ]
    texts = {
        n: surround_with_random_words(n, passage) for n, passage in enumerate(injected)
    }
    passages = collect_sorted_rows(find_duplicate_passages(documents(texts)))
    assert_sound_and_complete(texts, passages)
    assert passages[-1] == (4, 30, 90, 3, 60, 120, 1.0)


def test_edge_case_rows_are_deduplicated_consistently_or_unchanged(documents):
    shared_passage = " ".join(PASSAGE_WORDS[:30])
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, shared_passage),
        *[(51, f"  é\n{shared_passage.upper()}\t\nend ")] * 2,
        (None, shared_passage),
    ]
    docs = documents(rows)
    cleaned_df = remove_passages(
        docs, find_duplicate_passages(docs, DedupSettings(min_words=30))
    )
    expected_edge_cases = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:-2], "", ""]
    expected = [
        (None, shared_passage),
        *enumerate(expected_edge_cases),
        (50, shared_passage),
        *[(51, "  é\nend ")] * 2,
    ]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == expected


def test_empty_input(documents):
    assert (
        remove_passages(documents([]), find_duplicate_passages(documents([]))).count()
        == 0
    )
