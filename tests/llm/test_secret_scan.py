"""Test secret spans against a Python regex reference. All credentials are fake test data."""

import random

from ratecast.llm import queries
from ratecast.llm.secret_scan import BASE_KINDS, find_secrets, redact_secrets
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS

ACCESS = "AKIA" + "MADEUP00" * 2
RANDOM = "madeUp0123456789forTheTestOnly"
HEX = "0123456789abcdef"
EXPECTED_SECRETS_BY_TEXT = {
    f"key {RANDOM} alone": [],
    "user=maria and https://db.example.com, but no secret": [],
    "password=short1": [],
    f"{ACCESS}\n{RANDOM}": [("access", ACCESS), ("secret", RANDOM)],
    f"{ACCESS}\n\n{RANDOM}": [("access", ACCESS)],
    f"{ACCESS}\n[other]\n{RANDOM}": [("access", ACCESS)],
    f"{ACCESS}{' ' * 200}{RANDOM}": [("access", ACCESS), ("secret", RANDOM)],
    f"{ACCESS}{' ' * 201}{RANDOM}": [("access", ACCESS)],
    f"é\U0001f600 login: maria token={HEX}": [
        ("identifier", "maria"),
        ("assign", HEX),
        ("hex", HEX),
    ],
    "db://maria:p4ss!@db.example.com:5432/x": [
        ("identifier", "maria"),
        ("secret", "p4ss!"),
        ("endpoint", "db.example.com:5432"),
    ],
    "host=db.example.com;pwd=short1": [("secret", "short1")],
}


def collect_secret_spans(docs) -> dict:
    return {
        row.doc_id: [tuple(span) for span in row.spans]
        for row in find_secrets(docs).collect()
    }


def test_sample_corpus_matches_reference(spark, small, sample_texts):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = plain.base_secrets(text, whole_matches=True)
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        expected.append(
            (doc_id, *counts, plain.digest(formatted_spans), ",".join(formatted_spans))
        )
    assert_same_rows(queries.secret_scan(spark, small), expected)
    assert any(row[-1] for row in expected)


def test_reported_assignment_span_starts_at_key_name(spark, documents, tmp_path):
    documents({1: f"\U0001f600 Token = '{HEX}' secret=short"}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    formatted_spans = ["assign:2:27", "hex:11:27"]
    assert_same_rows(
        queries.secret_scan(spark, str(tmp_path)),
        [(1, 1, 0, 1, plain.digest(formatted_spans), ",".join(formatted_spans))],
    )


def test_base_spans_match_reference_for_random_and_edge_case_texts(documents):
    rng = random.Random(8)
    names = ["Token", "secret", "api_key", "ſecret"]
    values = ["\U0001f600", "AKIA", ACCESS, HEX, HEX[:9]]
    fragments = [*names, *"=: '\n", " = ", "\n\n", *values]
    random_texts = ("".join(rng.choices(fragments, k=25)) for _ in range(400))
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                f"token=secret = {HEX}",
                f"é user=abc {ACCESS} {HEX} " * 3000,
            ]
        )
    )
    actual = {
        doc_id: [span for span in spans if span[0] in BASE_KINDS]
        for doc_id, spans in collect_secret_spans(documents(texts)).items()
    }
    assert actual == {
        doc_id: plain.base_secrets(text) for doc_id, text in texts.items()
    }


def test_low_confidence_matches_require_nearby_related_credential(documents):
    texts = dict(enumerate(EXPECTED_SECRETS_BY_TEXT))
    spans_by_doc = collect_secret_spans(documents(texts))
    assert {
        text: [(kind, text[start:end]) for kind, start, end in spans_by_doc[doc_id]]
        for doc_id, text in texts.items()
    } == EXPECTED_SECRETS_BY_TEXT


def test_credential_parts_are_linked_within_a_config_section(documents):
    # Synthetic configuration file with fake credentials.
    prefix = f"id = {ACCESS}\nnote = {'x' * 600}\n"
    secret_line = f"aws_secret_access_key = {RANDOM}"
    linked_texts = [
        f"[default]\n{prefix}{secret_line}",
        f"é\n[default]\r\n{prefix}{secret_line}",
    ]
    unlinked_texts = [
        f"[default]\n{prefix}[other]\n{secret_line}",
        prefix + secret_line,
    ]
    masked_texts = [text.replace(RANDOM, "#") for text in linked_texts] + unlinked_texts
    redacted_df = redact_secrets(
        documents(dict(enumerate(linked_texts + unlinked_texts))), mask="#"
    )
    assert_same_rows(
        redacted_df.select("text"),
        [(text.replace(ACCESS, "#"),) for text in masked_texts],
    )


def test_redaction_masks_all_spans_and_preserves_other_text(documents, no_broadcasts):
    expected_by_text = {
        f"\U0001f600 token='x{HEX}x', {ACCESS}{HEX}": "\U0001f600 token='#', #",
        f"{HEX}\ufeff{HEX} é": "#\ufeff# é",
        "clean": "clean",
    }
    rows = [
        (doc_id, text, -1)
        for doc_id in (None, 1, 1)
        for text in (*expected_by_text, "", None)
    ]
    docs = documents(rows, "doc_id long, text string, n_chars long")
    redacted_df = redact_secrets(docs, mask="#")
    assert redacted_df.columns == docs.columns and find_secrets(docs).count() == len(
        rows
    )
    expected = [
        (
            doc_id,
            masked := expected_by_text.get(text, text),
            None if masked is None else len(masked),
        )
        for doc_id, text, _ in rows
    ]
    assert_same_rows(redacted_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_input(documents):
    assert find_secrets(documents([])).count() == 0
