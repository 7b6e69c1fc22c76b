"""Test mixing targets against a pure Python reference and the schedule against a naive van der Corput sequence."""

from collections import Counter, defaultdict

import pytest

from ratecast.llm import mixing, queries
from ratecast.llm.mixing import MixSettings
from ratecast.session import scoped_setting
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, make_prose

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SMALL_BLOCK_SETTINGS = MixSettings(block_words=16)
DOCUMENT_ROWS = [
    *(
        (n, make_prose(n, 5 + n % 40), ("hot", "hot", "B", "a", None, "é")[n % 6])
        for n in range(120)
    ),
    *((200 + n, text, "hot") for n, text in enumerate(EDGE_CASE_TEXTS[:-1])),
    (300, "a tiny source.", "tiny"),
    (300, "a tiny source.", "tiny"),
    (301, "", "blank"),
    (None, "no id", "a"),
]


@pytest.fixture
def mix(documents):
    def build(rows):
        sizes = mixing.compute_document_sizes(documents(rows, SOURCE_DOCUMENT_SCHEMA))
        targets = mixing.allocate_source_targets(
            sizes, mixing.assign_cyclic_weights(sizes, (3, 1, 2))
        )
        return (
            sizes,
            targets,
            mixing.build_schedule(sizes, targets, SMALL_BLOCK_SETTINGS),
        )

    return build


def assert_targets_are_met(report_df, rows) -> None:
    sizes = {
        doc_id: (len(plain.tokenize_lowercase(text)), source)
        for doc_id, text, source in rows
        if doc_id is not None
    }
    source_sizes, sampled_words = Counter(), Counter()
    for size, source in sizes.values():
        source_sizes[source] += size
    targets = plain.compute_mix_targets(source_sizes)
    report_rows = report_df.collect()
    assert sorted(row.doc_id for row in report_rows) == sorted(sizes)
    for row in report_rows:
        assert (row.size, row.source, row.source_size) == (
            *sizes[row.doc_id],
            source_sizes[row.source],
        )
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_sample_corpus_meets_targets(spark, small, sample):
    assert_targets_are_met(
        queries.source_mixing(spark, small),
        sample("documents", "doc_id", "text", "source"),
    )


def test_edge_case_rows_meet_targets(mix, no_broadcasts):
    rows = [*DOCUMENT_ROWS, (400, EDGE_CASE_TEXTS[-1], "long")]
    assert_targets_are_met(mixing.count_sampled_words(*mix(rows)), rows)


def test_slots_follow_van_der_corput_sequence_and_match_document_words(mix, documents):
    _, targets, pieces = mix(DOCUMENT_ROWS)
    block_sources = [
        source
        for source, _, target in collect_sorted_rows(targets)
        for _ in range(-(-int(target + 0.5) // 16))
    ]
    block_order = sorted(
        range(len(block_sources)), key=lambda index: f"{index:020b}"[::-1]
    )
    slots = defaultdict(list)
    words_by_doc = {
        doc_id: plain.WORD_PATTERN.findall(text or "")
        for doc_id, text, _ in DOCUMENT_ROWS
    }
    for piece in sorted(
        mixing.with_piece_text(
            pieces, documents(DOCUMENT_ROWS, SOURCE_DOCUMENT_SCHEMA)
        ).collect()
    ):
        assert (piece.source, piece.slot_offset) == (
            block_sources[block_order[piece.slot]],
            len(slots[piece.slot]),
        )
        assert (
            plain.WORD_PATTERN.findall(piece.text)
            == words_by_doc[piece.doc_id][piece.start : piece.start + piece.taken]
        )
        slots[piece.slot] += [
            (piece.doc_id, piece.epoch, piece.start + n) for n in range(piece.taken)
        ]
    assert list(slots) == list(range(len(block_sources)))
    assert sum(len(slot_words) != 16 for slot_words in slots.values()) <= len(
        set(block_sources)
    )
    assert (
        max(
            Counter(
                word for slot_words in slots.values() for word in slot_words
            ).values()
        )
        == 1
    )


def test_schedule_is_independent_of_row_order_and_partitioning(spark, mix):
    expected = collect_sorted_rows(mix(DOCUMENT_ROWS)[2])
    with scoped_setting(spark, "spark.sql.shuffle.partitions", "33"):
        assert collect_sorted_rows(mix(DOCUMENT_ROWS[::-1])[2]) == expected


def test_targets_are_capped_and_zero_for_sources_without_weight(documents, frame):
    sizes = mixing.compute_document_sizes(
        documents(
            [(1, "a b", "x"), (2, "c " * 9, "y"), (3, "d", "z")], SOURCE_DOCUMENT_SCHEMA
        )
    )
    weights = frame(
        [("x", 1.0), ("z", 0.0), ("absent", 5.0)], "source string, weight double"
    )
    targets = mixing.allocate_source_targets(sizes, weights)
    assert collect_sorted_rows(targets) == [("x", 2, 4.0), ("y", 9, 0.0), ("z", 1, 0.0)]


def test_empty_input(mix):
    assert mixing.count_sampled_words(*mix([])).count() == 0
