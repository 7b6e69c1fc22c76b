"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from ratecast.cli import main
from ratecast.jobs.training import get_meeting_artifacts
from tests import samples
from tests.compare import collect_sorted_rows
from tests.samples import make_csv_text, day, parse_timestamp, page

SMALL_MODEL_ARGS = "--forest-trees 3 --boosted-rounds 1 --logistic-iterations 5".split()


@pytest.fixture
def places(lake, inputs, deliver) -> list[str]:
    deliver("rate_decisions", samples.decisions())
    return ["--lake", lake.root, "--inputs", inputs.folder]


def test_failed_checks_return_nonzero_exit_code(lake, places, deliver, capsys):
    assert main(["check", *places]) == 0
    deliver("observations", samples.observations())
    assert main(["check", *places]) == 1
    assert "gdp.measure_1: 1 missing" in capsys.readouterr().err
    assert lake.load("reports/source_checks").count() == 23


def test_published_decision_propagates_to_mart_and_forecast(lake, places, deliver):
    deliver("observations", samples.observations())
    deliver(
        "decision_pages",
        [
            (
                1,
                1,
                "",
                parse_timestamp("2019-12-04"),
                page(("3 Dec 2019", "-0.25", "1.25")),
            )
        ],
    )
    for command in (
        "import-history",
        "publish",
        "subscribe --from-feed",
        "build-gold --from-feed",
    ):
        assert main([*command.split(), *places]) == 0
    assert (
        main(
            [
                "train-meetings",
                "--lake",
                lake.root,
                "--run-date",
                "2019-12-05",
                *SMALL_MODEL_ARGS,
            ]
        )
        == 0
    )
    assert main(["score", "--lake", lake.root]) == 0
    forecast = collect_sorted_rows(
        get_meeting_artifacts(lake).forecasts.read(),
        "run_date",
        "decision_date",
        "last_direction",
    )
    assert forecast == [(day("2019-12-05"), day("2019-12-03"), "cut")]
    assert lake.load("reports/scored_mart").where("scorable").count() == 4


def test_query_writes_to_output_path(spark, inputs, places, tmp_path):
    output_path = str(tmp_path / "coverage")
    assert (
        main(
            [
                "query",
                "decisions.decision_coverage",
                "--inputs",
                inputs.folder,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "high_water_mark") == [
        (day("2019-10-01"),)
    ]


def test_strict_load_can_fail_on_unparseable_value_and_reports_it(
    lake, places, deliver, capsys
):
    deliver("observations", samples.observations())
    deliver("rate_decisions", [(900, 1, "5 Nov 2019", "n/a", "1")])
    assert main(["build-gold", *places]) == 0
    assert main(["strict-load", "--lake", lake.root, "--fail-on-junk"]) == 1
    assert "rate_change 'n/a' is unreadable in economy_id 1" in capsys.readouterr().err
    assert (
        not lake.strict_annual_rows.exists() and not lake.strict_training_rows.exists()
    )


def test_layouts_and_run_dates_are_parsed_from_arguments(lake, places, deliver):
    deliver(
        "series_files",
        [
            (
                1,
                1,
                "gdp",
                parse_timestamp("2026-06-01"),
                make_csv_text("gdp", [("31/3/2020", 1.5, 2.5)]),
            )
        ],
    )
    assert main(["land-series", *places]) == 0
    assert (
        main(
            [
                "scan-layouts",
                "--lake",
                lake.root,
                "gdp:2:growth",
                "gdp:3:empty",
                "gdp:11:ratio",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        lake.load("reports/layout_scan"), "growth", "empty", "ratio"
    ) == [(1.5, None, 2.5)]
    assert main(["report-outages", *places, "2026-06-01", "2026-06-02"]) == 0
    assert collect_sorted_rows(
        lake.load("reports/outages").groupBy("extent").count()
    ) == [("flow", 6), ("item", 5)]
