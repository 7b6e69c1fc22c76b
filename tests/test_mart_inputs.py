"""Tests that building the mart used for training scans the decisions only once."""

from datetime import date

import pytest

from ratecast.indicators import SERIES
from ratecast.plans.decisions import stage_decisions
from ratecast.queries import marts


@pytest.mark.parametrize("is_stored", [True, False])
def test_decision_dates_are_parsed_once(spark, inputs, deliver, monkeypatch, is_stored):
    deliver(
        "rate_decisions", [(n, 1, f"{n} Feb 2025", "0.00", "4.10") for n in range(1, 6)]
    )
    deliver(
        "observations",
        [(n, 1, name, date(2025, 1, 1), 0, 1.0, 2.0) for n, name in enumerate(SERIES)],
    )
    decisions_df = inputs.table("rate_decisions")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        marts,
        "staged",
        lambda *_: stage_decisions(
            decisions_df.mapInArrow(count_rows, decisions_df.schema)
        ),
    )
    if is_stored:
        assert (
            marts.create_lake_with_mart(spark, inputs.folder)
            .decision_mart.read()
            .count()
            == 5
        )
    else:
        assert len(marts.build_labelled_meetings(spark, inputs.folder).collect()) == 4
    assert rows_read.value == 5
