"""Test language identification on held-out documents. The toy languages are synthetic."""

from ratecast.llm import queries
from ratecast.llm.language_id import LanguageSettings, fit_language_model
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import make_prose

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi nu".split(),
    "bb": "str ich öz eng".split(),
    "cc": "до ре ми фа".split(),
}


def test_held_out_predictions_are_accurate_and_calibrated(spark, small, sample):
    languages = dict(sample("documents", "doc_id", "lang"))
    rows = collect_sorted_rows(
        queries.language_id(spark, small), "doc_id", "held_out", "lang_pred", "score"
    )
    assert [row[:2] for row in rows] == [
        (doc_id, plain.fold(doc_id, 4) == 2) for doc_id in sorted(languages)
    ]
    held_out = [
        (predicted == languages[doc_id], score)
        for doc_id, is_held_out, predicted, score in rows
        if is_held_out
    ]
    accuracy, confidence = (sum(column) / len(held_out) for column in zip(*held_out))
    assert accuracy >= 0.98 and abs(accuracy - confidence) < 0.03


def test_handles_rare_languages_edge_cases_and_unknown_scripts(documents):
    labels = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 5
    training_rows = [
        (n, make_prose(n, 40, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate(labels)
    ]
    ignored_rows = [(None, None, "aa"), (900, "123", "dd"), (901, "text", None)]
    model = fit_language_model(
        documents(training_rows * 2 + ignored_rows, LABELLED_DOCUMENT_SCHEMA),
        LanguageSettings(max_labelled=60, steps=4000),
    )
    assert model.languages == ["aa", "bb", "cc"]

    long_text = "ka lo " * 200 + make_prose(0, 50_000, SYLLABLES_BY_LANGUAGE["bb"])
    texts = [
        *(
            make_prose("new", 10, syllables)
            for syllables in SYLLABLES_BY_LANGUAGE.values()
        ),
        long_text,
    ]
    rows = [
        *enumerate([*texts, None, "", "12 + 3 €"]),
        (None, texts[0]),
        (None, texts[0]),
    ]
    predictions = collect_sorted_rows(
        model.predict(documents(rows)), "doc_id", "lang_pred", "accepted"
    )
    assert [row[1] for row in predictions] == [
        "aa",
        "aa",
        "aa",
        "bb",
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert all(accepted == (lang != "und") for _, lang, accepted in predictions)
    assert collect_sorted_rows(
        model.predict(documents({1: "漢字文化圏" * 20})), "accepted"
    ) == [(False,)]
    assert model.predict(documents([])).count() == 0


def test_single_language_and_empty_training_sets(documents):
    docs = documents([(1, "ka lo", "aa")], LABELLED_DOCUMENT_SCHEMA)
    assert collect_sorted_rows(fit_language_model(docs).predict(docs)) == [
        (1, "aa", 1.0, True)
    ]
    assert collect_sorted_rows(
        fit_language_model(documents([], LABELLED_DOCUMENT_SCHEMA)).predict(docs)
    ) == [(1, "und", 0.0, False)]
