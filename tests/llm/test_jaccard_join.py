"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest

from ratecast.llm import queries
from ratecast.llm.components import connected_components
from ratecast.llm.jaccard_join import (
    JoinSettings,
    choose_size_boundary,
    drop_near_duplicates,
    count_links,
    find_similar_pairs,
    cluster_similar_documents,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, apply_random_edits, make_prose, words

GROUP_COLUMNS = "doc_id", "n_shingles", "component_id"


@pytest.fixture(scope="module")
def families() -> dict[int, str | None]:
    """Build short and long near-duplicates around the threshold, an edit chain, a shared prefix, and edge cases."""
    texts = [
        apply_random_edits(words(size, size), variant, variant % 4)
        for size in (2, 5, 9, 14, 30, 60, 200)
        for variant in range(12)
    ]
    chain_words = words("chain", 70)
    texts += [
        chain_words := apply_random_edits(chain_words, step, 1) for step in range(25)
    ]
    texts += [words("line", 12) + words(n, n % 5) for n in range(20)]
    all_texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
    ]
    return dict(
        zip(random.Random(1).sample(range(-50, 500), len(all_texts)), all_texts)
    )


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(4, 85),
        JoinSettings(2, 70, boundary=0, block_sets=3),
        JoinSettings(3, 80, boundary=300, block_sets=2),
    ],
)
def test_clusters_are_independent_of_boundary_and_block_size(
    documents, families, settings
):
    expected = plain.compute_similarity_groups(
        families, settings.shingle_words, settings.percent
    )
    assert_same_rows(
        cluster_similar_documents(documents(families), settings).select(*GROUP_COLUMNS),
        expected,
    )


def test_pairs_and_membership_cover_all_links(documents, families, no_broadcasts):
    links_df, membership_df = find_similar_pairs(
        documents(families), JoinSettings(2, 60, boundary=13, block_sets=4)
    )
    representatives = {set_id for _, set_id in collect_sorted_rows(membership_df)}
    assert all(
        plain.shingles(families[a], 2) == plain.shingles(families[b], 2)
        for a, b in collect_sorted_rows(membership_df)
    )
    expected = plain.links(
        {doc_id: families[doc_id] for doc_id in representatives}, 2, 60
    )
    assert_same_rows(
        links_df, [(*pair, similarity) for pair, similarity in expected.items()]
    )
    assert 1.0 not in expected.values() and 0.6 in expected.values()

    degrees = Counter(
        doc_id for pair in plain.links(families, 2, 60) for doc_id in pair
    )
    assert_same_rows(
        count_links(links_df, membership_df),
        [(doc_id, degrees[doc_id]) for doc_id in families],
    )


def test_sample_corpus_matches_reference(spark, small, sample_texts):
    assert_same_rows(
        queries.jaccard_join(spark, small).select(*GROUP_COLUMNS),
        plain.compute_similarity_groups(sample_texts, 4, 85),
    )


def test_size_boundary_depends_on_scan_cost(frame):
    def get_boundary(scan_cost: int) -> int:
        set_stats = [(5, 1, 2), (20, 4, scan_cost), (900, 140, 280)]
        return choose_size_boundary(
            frame(set_stats, "size long, prefix int, scanned long")
        )

    assert (get_boundary(8), get_boundary(100_000)) == (6, 21)


def test_drop_near_duplicates_keeps_one_row_per_cluster(documents):
    text = make_prose(1, 80)
    docs_df = documents(
        [
            (3, text),
            (4, None),
            (5, None),
            *[(2, text + " end"), (6, text), (None, text)] * 2,
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted_rows(
        deduplicated_df, "doc_id"
    ) == [(None,), (None,), (2,), (4,), (5,)]


def test_handles_empty_input(documents):
    assert cluster_similar_documents(documents([])).count() == 0


def test_connected_components_on_shuffled_path_and_star_graphs(frame):
    path = random.Random(2).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(200, 230)),
        (400, 400),
    ]
    component_ids = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, component)
        for node, component in component_ids.items()
        if node != component
    ]
    assert_same_rows(connected_components(frame(edges, "a long, b long")), expected)
