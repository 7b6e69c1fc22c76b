"""Test unigram counts against a pure Python reference and evaluate the neural model on held-out text."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from ratecast.llm import queries
from ratecast.llm.language_model import ModelSettings, score_texts
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, make_prose

COUNT_COLUMNS = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"


def test_sample_corpus_counts_match_reference_and_model_beats_baseline(
    spark, small, sample_texts
):
    scores = queries.lm_scoring(spark, small)
    assert_same_rows(
        scores.select(*COUNT_COLUMNS),
        plain.compute_unigram_scores(
            sample_texts, lambda doc_id: plain.fold(doc_id, 7) != 2
        ),
        1e-6,
    )
    held_out = collect_sorted_rows(
        scores.where("held_out"), "doc_id", "base_score", "score"
    )
    assert [row[0] for row in held_out] == sorted(
        doc_id for doc_id in sample_texts if plain.fold(doc_id, 7) == 2
    )
    assert sum(
        base_score < score < 0 for _, base_score, score in held_out
    ) >= 0.95 * len(held_out)


def test_learns_word_order_over_multiple_rounds_regardless_of_partitioning(documents):
    rng = random.Random(7)
    starts = rng.choices(range(20), k=2000)
    cyclic_sequences = {
        n: [f"w{(start + step) % 20}" for step in range(200)]
        for n, start in enumerate(starts)
    }
    texts = {
        -1: cyclic_sequences[0],
        -2: rng.sample(cyclic_sequences[0], 200),
        **cyclic_sequences,
    }
    docs = documents({doc_id: " ".join(words) for doc_id, words in texts.items()})
    settings = ModelSettings(shard_tokens=40_000)
    perplexities = [
        dict(
            collect_sorted_rows(
                score_texts(df, F.col("doc_id") > 0, settings).where("doc_id < 0"),
                "doc_id",
                "perplexity",
            )
        )
        for df in (docs, docs.repartition(5))
    ]
    assert perplexities[0][-1] < 2 < 20 < perplexities[0][-2]
    assert perplexities[0] == pytest.approx(perplexities[1], rel=1e-3)


def test_edge_case_rows_when_most_token_counts_come_from_join(documents, no_broadcasts):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_prose(1, 500), make_prose(2, 500)]
        )
    )
    docs = documents([*texts.items(), (None, "one"), (None, "one")])
    settings = ModelSettings(frequent_tokens=40, own_symbols=3, shared_symbols=2)
    scores = score_texts(docs, F.col("doc_id") % 2 == 0, settings)
    expected = list(
        plain.compute_unigram_scores(
            {**texts, None: "one"},
            lambda doc_id: doc_id is not None and doc_id % 2 == 0,
        )
    )
    assert_same_rows(scores.select(*COUNT_COLUMNS), [*expected, expected[-1]], 1e-6)
    assert all(-1e9 < score < 0 for (score,) in collect_sorted_rows(scores, "score"))


def test_short_text_probabilities_sum_to_nearly_one(documents):
    """Training texts have at most one word, so longer texts get little probability mass."""
    vocabulary = ["a", "b", "c", "once", "unknown"]
    short_texts = [
        " ".join(words)
        for length in range(3)
        for words in product(vocabulary, repeat=length)
    ]
    training_texts = ["once", *["", "a", "a", "b", "c"] * 20_000]
    docs = documents(
        [*((-1, text) for text in short_texts), *enumerate(training_texts)]
    )
    scores = score_texts(
        docs, F.col("doc_id") >= 0, ModelSettings(own_symbols=2, shared_symbols=1)
    )
    assert (
        0.98
        < sum(
            10**score
            for (score,) in collect_sorted_rows(scores.where("doc_id < 0"), "score")
        )
        <= 1 + 1e-5
    )


def test_empty_training_set(documents):
    assert collect_sorted_rows(
        score_texts(documents({1: "a b"}), F.lit(False)), *COUNT_COLUMNS
    ) == [(1, 3, 0, 0, 0.0)]
    assert score_texts(documents([]), F.lit(True)).count() == 0
