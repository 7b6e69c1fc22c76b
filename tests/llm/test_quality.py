"""Test line rules on hand-written texts and statistics against a pure Python reference. The low-quality text is synthetic."""

import random

from ratecast.llm import queries
from ratecast.llm.quality import LINE_RULES, clean_lines
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, make_prose

STATISTICS_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_sample_corpus_matches_reference_statistics_and_labels(
    spark, small, sample, sample_texts
):
    rows = collect_sorted_rows(
        queries.quality_rules(spark, small), *STATISTICS_COLUMNS, "kept"
    )
    assert [row[:-1] for row in rows] == sorted(
        (doc_id, *plain.compute_text_statistics(text))
        for doc_id, text in sample_texts.items()
    )
    kept_by_doc = {doc_id: kept for doc_id, *_, failed, kept in rows if not failed}
    labels = dict(sample("labels", "doc_id", "quality"))
    for label in (0, 1):
        predictions = [
            kept for doc_id, kept in kept_by_doc.items() if labels.get(doc_id) == label
        ]
        assert predictions.count(bool(label)) >= 0.95 * len(predictions) > 0


def test_statistics_match_reference_for_edge_case_and_repetitive_texts(documents):
    rng = random.Random(5)
    random_texts = (
        "".join(rng.choices(["a ", "a ", "a ", "#b ", "\n", "\r"], k=size))
        for size in range(0, 300, 3)
    )
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, "\n".join(map(str, range(20_000))) * 2]
        ),
        (None, "a"),
        (None, "a"),
    ]
    expected = [(doc_id, *plain.compute_text_statistics(text)) for doc_id, text in rows]
    assert_same_rows(clean_lines(documents(rows)).select(*STATISTICS_COLUMNS), expected)


def test_removes_failing_lines_and_rejects_documents_that_lose_too_much_text(documents):
    first = make_prose(1, 7)
    second = make_prose(2, 40)
    low_quality_lines = [
        "Home | News | About | Contact.",
        "Log in",
        "© 2020 Us. All rights reserved.",
        "no full stop",
        "GO!! GO!!",
    ]
    texts = [
        [first, *low_quality_lines, "", second, first],
        [*low_quality_lines, "Short line."],
        ["Too short."],
    ]
    cleaned_df = clean_lines(documents(enumerate(map("\n".join, texts))))
    assert collect_sorted_rows(
        cleaned_df,
        "doc_id",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "base_failed",
        "kept",
        "text",
    ) == [
        (0, 2, 2, 2, False, True, f"{first}\n\n{second}"),
        (1, 1, 2, 2, False, False, "Short line."),
        (2, 0, 0, 0, True, False, "Too short."),
    ]


def test_empty_input(documents):
    assert clean_lines(documents([])).count() == 0
