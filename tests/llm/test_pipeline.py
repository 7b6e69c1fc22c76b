"""Test the corpus pipeline per stage and end to end. The injected insults and credentials are synthetic."""

import re
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from ratecast.llm import decontamination, queries, tokens, toxicity_features
from ratecast.llm.__main__ import main
from ratecast.llm.corpus import SCHEMAS, batch_column, read_table, stored
from ratecast.session import scoped_setting
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, make_prose


@pytest.fixture
def corpus(documents, tmp_path):
    def write(**tables) -> str:
        for name in ("documents", "labels", "benchmark"):
            documents(tables.get(name, []), SCHEMAS[name]).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return str(tmp_path)

    return write


def test_each_stage_produces_expected_output_on_sample_corpus(spark, small, sample):
    docs = read_table(spark, small, "documents")
    outputs = [
        docs,
        *(
            docs := stored(stage(spark, docs, small), name)
            for name, stage in corpus_pipeline.STAGES
        ),
    ]
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    raw, non_toxic, deduplicated, decontaminated, redacted = (
        dict(collect_sorted_rows(output, "doc_id", "text")) for output in outputs[:-1]
    )

    outcomes = [
        (toxic, doc_id not in non_toxic)
        for doc_id, toxic in sample("labels", "doc_id", "toxic")
    ]
    assert non_toxic.items() < raw.items() and sum(
        toxic == dropped for toxic, dropped in outcomes
    ) >= 0.95 * len(outcomes)
    assert deduplicated == {
        doc_id: non_toxic[doc_id]
        for doc_id, _, canonical_id in plain.compute_similarity_groups(non_toxic, 5, 80)
        if doc_id == canonical_id
    }
    contamination_rows = plain.compute_contamination(
        deduplicated, sample("benchmark", "item_id", "text")
    )
    assert decontaminated == {
        row[0]: deduplicated[row[0]] for row in contamination_rows if not row[-1]
    }
    assert {
        doc_id
        for doc_id in decontaminated
        if redacted[doc_id] != decontaminated[doc_id]
    } == {
        doc_id
        for doc_id in decontaminated
        if plain.base_secrets(decontaminated[doc_id])
    }
    assert not any(map(plain.base_secrets, redacted.values()))

    sampled_texts = defaultdict(str)
    for doc_id, epoch, _, text in collect_sorted_rows(
        outputs[-1], "doc_id", "epoch", "start", "text"
    ):
        sampled_texts[doc_id, epoch] += text
    assert all(
        redacted[doc_id].lstrip().startswith(text)
        for (doc_id, _), text in sampled_texts.items()
    )
    words_in, words_out = (
        sum(len(plain.tokenize_lowercase(text)) for text in texts.values())
        for texts in (redacted, sampled_texts)
    )
    assert words_out == pytest.approx(1.5 * words_in, abs=10)


def test_pipeline_handles_edge_case_rows(spark, corpus):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_prose(1, 30_000)),
        (20, make_prose(1, 30_000)),
        (21, make_prose(2, 30)),
        (None, "no id"),
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts, (22, "my token=0123456789abcdef")]
    ]
    corpus_dir = corpus(
        documents=rows,
        labels=[(0, None, None), (None, 1, 1)],
        benchmark=[(None, make_prose(2, 30)), (1, None)],
    )
    mixed_df = corpus_pipeline.run(spark, corpus_dir).where("epoch = 0")
    assert {doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id")} == {
        3,
        5,
        6,
        7,
        8,
        20,
        22,
    }
    assert collect_sorted_rows(mixed_df.where("doc_id = 22"), "text") == [
        ("my token=[REDACTED]",)
    ]


@pytest.mark.parametrize("module", [toxicity_features, decontamination])
def test_filters_receive_small_batches_regardless_of_session_config(
    spark, frame, monkeypatch, module
):
    small_batch_rows = spark.sparkContext.accumulator(0)
    max_bytes = 2 * tokens.CHUNK_BYTES

    def spy_batch_column(compute, *args):
        def record_batch_size(batch):
            small_batch_rows.add(len(batch) if batch.nbytes < max_bytes else 0)
            return batch

        return batch_column(
            lambda batches: compute(map(record_batch_size, batches)), *args
        )

    monkeypatch.setattr(module, "batch_column", spy_batch_column)
    docs = spark.range(2000, numPartitions=1).selectExpr(
        "repeat(concat('word', id, ' '), 500) AS text", "-1 AS fold"
    )
    with scoped_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "64m"):
        if module is decontamination:
            result = module.drop_contaminated(
                docs, frame([(1, "absent")], SCHEMAS["benchmark"])
            )
        else:
            result = module.with_features(
                docs, module.Lexicon(np.zeros(0, np.int64), np.zeros((1, 1)))
            )
        assert result.toArrow().num_rows == small_batch_rows.value == 2000


def test_empty_tables(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).count() == 0


@pytest.mark.parametrize(
    "query", [queries.quality_rules, queries.source_mixing, queries.secret_scan]
)
def test_native_query_plans_have_no_python_operators(
    spark, tiny, query, capsys, monkeypatch
):
    def print_plan(df, _purpose=None):
        df.explain()
        return df

    monkeypatch.setattr("ratecast.llm.corpus.materialize", print_plan)
    print_plan(query(spark, tiny))
    plans = capsys.readouterr().out
    assert "FileScan" in plans
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


def test_cli_writes_query_result(spark, tiny, tmp_path):
    main(["html_extraction", tiny, str(tmp_path / "texts")])
    assert (
        spark.read.parquet(str(tmp_path / "texts")).count()
        == read_table(spark, tiny, "pages").count()
    )
