"""Tests for benchmark decontamination, checked against a brute-force n-gram lookup."""

import random

from pyspark.sql import functions as F

from ratecast.llm import queries
from ratecast.llm.decontamination import (
    SearchSettings,
    find_benchmark_matches,
    drop_contaminated,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, make_prose, words

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEM_WORDS = words("item", 25)


def test_sample_corpus_matches_reference(spark, small, sample, sample_texts):
    expected = list(
        plain.compute_contamination(
            sample_texts, sample("benchmark", "item_id", "text")
        )
    )
    assert_same_rows(
        queries.decontamination(spark, small).drop("longest_match"), expected
    )
    assert any(row[-1] for row in expected)


def test_reports_match_offsets_and_longest_lengths(documents, frame):
    text = (
        " ".join(
            [
                "before",
                *BENCHMARK_ITEM_WORDS[:12],
                "between",
                *BENCHMARK_ITEM_WORDS[3:12],
                "nine",
                "only",
            ]
        )
        + "; "
        + "-".join(BENCHMARK_ITEM_WORDS[10:]).upper()
    )
    matches_df = find_benchmark_matches(
        documents({1: text}),
        frame(
            [(7, " ".join(BENCHMARK_ITEM_WORDS)), (8, "Nine, only!")], BENCHMARK_SCHEMA
        ),
    )
    assert collect_sorted_rows(matches_df.select(F.inline("matches"))) == [
        (1, 13, 12, 7),
        (23, 25, 2, 8),
        (25, 40, 15, 7),
    ]
    assert collect_sorted_rows(matches_df, "n_words", "n_hit") == [(40, 29)]


def test_handles_repetitive_and_edge_case_texts_across_shards_and_blocks(documents):
    rng = random.Random(4)

    def make_repetitive_text(max_words: int) -> str:
        return " ".join(rng.choices("ab", k=rng.randint(0, max_words)))

    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(make_repetitive_text(40) for _ in range(60))])
    )
    items = [(n % 10, make_repetitive_text(14)) for n in range(14)] + [
        (20, "again " * 200),
        (21, None),
        (22, "?"),
        (None, "one"),
    ] * 2
    matches_df = find_benchmark_matches(
        documents(texts),
        documents(items, BENCHMARK_SCHEMA),
        SearchSettings(7, 300, 600),
    )
    n_items = F.size(F.array_distinct(F.array_compact("matches.item_id")))
    expected = [row[:4] for row in plain.compute_contamination(texts, items, 7)]
    assert_same_rows(matches_df.select("doc_id", "n_words", "n_hit", n_items), expected)


def test_drop_contaminated_filters_by_text_with_null_or_duplicate_ids(
    documents, frame, no_broadcasts
):
    contaminated = " ".join(BENCHMARK_ITEM_WORDS)
    clean = make_prose(1, 30)
    docs_df = documents(
        [
            (None, contaminated),
            (None, clean),
            (1, contaminated),
            (1, clean),
            (2, clean),
            (2, clean),
            (3, None),
        ]
    )
    clean_df = drop_contaminated(docs_df, frame([(1, contaminated)], BENCHMARK_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, clean),
        (1, clean),
        (2, clean),
        (2, clean),
        (3, None),
    ]


def test_drop_contaminated_is_single_pass_and_preserves_schema(
    documents, frame, no_broadcasts, capsys
):
    docs_df = documents(
        {1: " ".join(BENCHMARK_ITEM_WORDS), 2: make_prose(1, 30)}
    ).withColumn("a.b", F.create_map(F.lit("id"), "doc_id"))
    clean_df = drop_contaminated(
        docs_df, frame([(1, " ".join(BENCHMARK_ITEM_WORDS))], BENCHMARK_SCHEMA)
    )
    clean_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert clean_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        clean_df
    ) == collect_sorted_rows(docs_df.where("doc_id = 2"))


def test_drop_contaminated_checks_every_benchmark_block(
    documents, frame, no_broadcasts
):
    docs_df = documents({n: f"see {make_prose(n, 12)}" for n in range(16)})
    benchmark_df = frame([(n, make_prose(n, 12)) for n in range(12)], BENCHMARK_SCHEMA)
    clean_df = drop_contaminated(docs_df, benchmark_df, SearchSettings(block_bytes=500))
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs_df.where("doc_id >= 12")
    )


def test_handles_empty_inputs(documents, frame):
    assert (
        find_benchmark_matches(
            documents([]), frame([(1, "a")], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert collect_sorted_rows(
        find_benchmark_matches(documents([(1, "a b")] * 2), frame([], BENCHMARK_SCHEMA))
    ) == [(1, 2, 0, [])]
