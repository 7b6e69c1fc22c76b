"""Test toxicity scoring on held-out documents. The insults and surrounding texts are synthetic."""

import random

import pytest

from ratecast.llm import queries
from ratecast.llm.corpus import read_table
from ratecast.llm.toxicity import ToxicitySettings, fit_toxicity
from ratecast.llm.toxicity_features import learn_lexicon, with_features
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, make_prose, words

LABEL_SCHEMA = "doc_id long, toxic int"
SMALL_MODEL_SETTINGS = ToxicitySettings(trees=5)


def test_held_out_accuracy_on_sample_corpus(spark, small, sample):
    rows = {
        row[0]: row[1:] for row in collect_sorted_rows(queries.toxicity(spark, small))
    }
    assert len(rows) == read_table(spark, small, "documents").count()
    assert all(
        row == (plain.fold(doc_id, 5) == 0, min(max(row[1], 0), 1), row[1] >= 0.5)
        for doc_id, row in rows.items()
    )
    outcomes = [
        (toxic, rows[doc_id][2])
        for doc_id, toxic in sample("labels", "doc_id", "toxic")
        if rows[doc_id][0]
    ]
    assert sum(toxic == predicted for toxic, predicted in outcomes) >= 0.92 * len(
        outcomes
    )
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))


def test_learns_unknown_insult_by_stem_and_detects_obfuscated_variants(
    documents, frame, no_broadcasts, capsys
):
    rng = random.Random(6)
    insults_by_doc = {
        n: " ".join(f"blork{suffix}" for suffix in words(n, 2)) if n % 4 == 0 else ""
        for n in range(400)
    }
    docs = documents(
        {
            n: f"{make_prose(n, rng.randint(5, 60))} {insults}"
            for n, insults in insults_by_doc.items()
        }
    )
    labels = frame(
        [
            *((n, int(bool(insults))) for n, insults in insults_by_doc.items()),
            (None, 1),
            (1, None),
            (999, 1),
        ],
        LABEL_SCHEMA,
    )
    model = fit_toxicity(docs, labels, SMALL_MODEL_SETTINGS)

    toxic_rows = [
        (-1, make_prose("a", 30) + " Blorkish bl0rkers!"),
        (None, EDGE_CASE_TEXTS[-1] + " blorky blorkest"),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (50, "twice"),
        (50, "twice"),
    ]
    unseen_df = documents(toxic_rows + clean_rows)
    assert (
        sorted(score >= 0.5 for _, score in collect_sorted_rows(model.score(unseen_df)))
        == [False] * len(clean_rows) + [True] * 2
    )
    filtered_df = model.drop_toxic(unseen_df)
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert filtered_df.dtypes == unseen_df.dtypes and collect_sorted_rows(
        filtered_df
    ) == collect_sorted_rows(documents(clean_rows))


def test_features_match_hand_computed_values(frame):
    df = frame(
        [("YOU utter id1ot!", 0, 0), ("Stupid", 0, 0), ("you", 0, 0)],
        "text string, label int, fold int",
    )
    features_df = with_features(df, learn_lexicon(df, 2, 0.5, 10))
    feature_columns = (
        "second_person_proximity",
        "insult_density",
        "second_person_density",
        "capital_rate",
        "obfuscation_rate",
    )
    assert collect_sorted_rows(features_df, *feature_columns) == [
        (0, 0, 1, 0, 0),
        (0, 1, 0, 1 / 7, 0),
        (1 / 2, 1 / 3, 1 / 3, 3 / 17, 1 / 17),
    ]


@pytest.mark.parametrize(
    "labels, score", [([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_single_class_labels_give_constant_score(documents, frame, labels, score):
    docs = documents({1: "idiot", 2: None})
    assert collect_sorted_rows(
        fit_toxicity(docs, frame(labels, LABEL_SCHEMA)).score(docs)
    ) == [(1, score), (2, score)]


def test_fits_on_two_examples_and_handles_empty_input(documents, frame):
    model = fit_toxicity(
        documents({1: "idiot", 2: None}),
        frame([(1, 1), (2, 0)], LABEL_SCHEMA),
        SMALL_MODEL_SETTINGS,
    )
    assert all(
        0 <= score <= 1
        for _, score in collect_sorted_rows(model.score(documents({1: "idiot", 2: ""})))
    )
    assert model.score(documents([])).count() == 0
