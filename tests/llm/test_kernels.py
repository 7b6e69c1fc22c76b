"""The array code that runs inside tasks, against plain Python."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecast.llm import chaining, log_bilinear, tokens
from ratecast.llm.suffix_array import build_suffix_array
from tests.llm import plain

property_test_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
places = st.integers(0, 60)
symbols = st.lists(st.integers(0, 2), max_size=30)


@property_test_settings
@given(st.lists(st.none() | st.text("aAb é\U0001f600\n\x00.", max_size=40), max_size=5))
def test_words_and_their_hashes(texts):
    for table, pattern in (
        (tokens.NON_SPACE, plain.WORD_PATTERN),
        (tokens.ALPHANUMERIC, plain.ALPHANUMERIC_PATTERN),
    ):
        words = tokens.tokenise_lowercase(pa.array(texts, pa.string()), table)
        found = [word.decode() for word in words.strings().to_pylist()]
        by_text = [
            found[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
        assert by_text == [plain.tokenize_lowercase(text, pattern) for text in texts]
        hashes = words.hashes().tolist()
        assert len(set(zip(found, hashes))) == len(set(found)) == len(set(hashes))


def test_chunks_keep_every_row_and_bound_their_bytes():
    texts = ["abcd", None, "e" * 50, "", "fg", "hijk", "lmno"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in tokens.chunks([pa.record_batch({"text": texts})], size=8)
    ]
    assert chunks == [texts[:3], texts[3:5], texts[5:]]


@property_test_settings
@given(st.lists(symbols, min_size=1, max_size=4))
def test_suffixes_are_sorted(texts):
    index = build_suffix_array(
        np.array(sum(texts, []), int), tokens.counts_to_offsets([*map(len, texts)])
    )
    stream = index.stream.tolist()
    assert index.order.tolist() == sorted(
        range(len(stream)), key=lambda start: stream[start:]
    )
    heads = [stream[start : start + 3] for start in index.order]
    assert index.agrees_with_previous(3).tolist() == [
        False,
        *(a == b for a, b in zip(heads, heads[1:])),
    ]


@property_test_settings
@given(symbols, symbols)
def test_edit_distance(left, right):
    assert chaining.edit_distance(left, right) == plain.edit_distance(left, right)


@property_test_settings
@given(symbols, symbols.filter(len))
def test_no_alignment_passes_the_farthest_end_of_its_start(left, right):
    shared = [place for place, word in enumerate(left) if word in right]
    expected = [
        (
            start,
            1
            + max(
                last
                for count, last in enumerate(shared[n:], 1)
                if 5 * count >= 4 * (last + 1 - start)
            ),
        )
        for n, start in enumerate(shared)
    ]
    assert (
        list(
            zip(
                *chaining.compute_alignment_bounds(
                    np.array(left, int), np.array(right), 0.8
                )
            )
        )
        == expected
    )


@property_test_settings
@given(
    st.lists(
        st.tuples(places, places, st.integers(1, 9)),
        min_size=1,
        max_size=12,
        unique=True,
    )
)
def test_the_first_chain_is_the_best_and_every_segment_is_in_one(segments):
    def step(before, after) -> float:
        gaps = [after[side] - before[side] - before[2] for side in (0, 1)]
        return after[2] - sum(gaps) / 4 if min(gaps) >= 0 else -np.inf

    best = {}
    for segment in sorted(segments):
        best[segment] = max(
            [
                segment[2],
                *(score + step(before, segment) for before, score in best.items()),
            ]
        )
    chains = list(
        chaining.chain_segments(
            np.array(segments), overlap=0, gap_cost=0.25, max_gap=100
        )
    )
    assert chains[0][0][2] + sum(map(step, chains[0], chains[0][1:])) == max(
        best.values()
    )
    assert sorted(map(tuple, sum(chains, []))) == sorted(segments)


@pytest.fixture
def model() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(1)
    return random.normal(
        0, 0.5, log_bilinear.init_parameters(5, 4, 0).shape
    ), random.dirichlet(np.ones(5))


def test_log_bilinear_probabilities_sum_to_one_in_every_context(model):
    scorer = log_bilinear.build_scorer(*model)
    for context in np.ndindex(5, 5):
        chances = [
            np.exp(scorer.log_probabilities(np.array([*context, symbol]))[-1])
            for symbol in range(5)
        ]
        assert sum(chances) == pytest.approx(1)


def test_the_noise_contrastive_gradient_matches_finite_differences(model):
    matrix, frequencies = model
    stream = np.array([1, 2, 0, 3])
    noise = np.array([[4, 1, 1], [0, 2, 3]])
    contexts = log_bilinear.build_contexts(stream)

    def objective(at: np.ndarray) -> float:
        scorer = log_bilinear.build_scorer(at, frequencies)
        predicted = scorer.near[contexts[:, 0]] + scorer.far[contexts[:, 1]]
        odds = (
            predicted @ scorer.targets.T
            + log_bilinear.unpack_weights(at).targets[:, -1]
            - np.log(3)
        )
        fakes = np.take_along_axis(odds, noise.repeat(2, axis=0), axis=1)
        return (
            -np.logaddexp(0, -odds[np.arange(4), stream]).sum()
            - np.logaddexp(0, fakes).sum()
        )

    nudges = 1e-6 * np.eye(matrix.size).reshape(-1, *matrix.shape)
    slopes = [
        (objective(matrix + nudge) - objective(matrix - nudge)) / 2e-6
        for nudge in nudges
    ]
    assert log_bilinear.nce_gradient(
        matrix, contexts, stream, noise
    ).ravel() == pytest.approx(slopes, abs=1e-5)
