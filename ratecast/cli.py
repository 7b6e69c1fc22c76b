"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import importlib
import logging
import sys
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratecast.indicators import Measure
from ratecast.jobs import (
    annual,
    checks,
    feed,
    gold,
    legacy,
    monthly,
    outages,
    reports,
    series,
    strict,
    training,
)
from ratecast.lake import APPENDED_TABLES, Lake
from ratecast.ml.fitting import ModelSettings
from ratecast.plans.dashboard import TRENDS_START_DATE
from ratecast.plans.decisions import stage_decisions
from ratecast.plans.mart import Readings
from ratecast.session import build_session, configure_session
from ratecast.sources.downloads import (
    read_downloads_from_folder,
    read_downloads_from_table,
)
from ratecast.sources.tables import Inputs
from ratecast.streaming import decisions as decision_streams
from ratecast.streaming import enrichment
from ratecast.streaming import series as series_streams

Options = dict[str, dict]

_DATE_ARG_SPEC = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
LAKE_OPTION = {"--lake": {"required": True, "help": "folder that the jobs write to"}}
INPUTS_OPTION = {"--inputs": {"required": True, "help": "folder of the input tables"}}
RUN_DATE_OPTION = {
    "--run-date": {**_DATE_ARG_SPEC, "required": True, "help": "the day of the run"}
}
OPTIONAL_RUN_DATE_OPTION = {
    "--run-date": {**_DATE_ARG_SPEC, "help": "the day to process; all days if left out"}
}
FROM_FEED_OPTION = {
    "--from-feed": {
        "action": "store_true",
        "help": "take decisions from the lake's feed, not the inputs",
    }
}
CONTINUOUS_OPTION = {
    "--continuous": {"action": "store_true", "help": "keep running after catching up"}
}
MODEL_OPTIONS = {
    f"--{field.name.replace('_', '-')}": {
        "type": field.type,
        "default": field.default,
        "help": "default %(default)s",
    }
    for field in fields(ModelSettings)
}


@dataclass(frozen=True)
class Run:
    """Spark session and parsed options for one CLI invocation, with accessors for the objects commands need."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def lake(self) -> Lake:
        """The data lake that the command writes to."""
        return Lake(self.spark, self.options.lake)

    @property
    def inputs(self) -> Inputs:
        """The input tables that the command reads from."""
        return Inputs(self.spark, self.options.inputs)

    @property
    def settings(self) -> ModelSettings:
        """The random seed and model size hyperparameters."""
        return ModelSettings(
            **{
                field.name: getattr(self.options, field.name)
                for field in fields(ModelSettings)
            }
        )

    @property
    def readings(self) -> Readings:
        """The historical readings from the observations table."""
        return Readings.from_observations(self.inputs.table("observations"))

    @property
    def decisions(self) -> DataFrame:
        """The stored rate decisions, from the lake with `--from-feed` and from the inputs otherwise."""
        return (
            self.lake.decisions.read()
            if self.options.from_feed
            else self.inputs.table("rate_decisions")
        )

    @property
    def messages(self) -> DataFrame:
        """The stream of decision messages."""
        return (
            self.lake.decision_topic.stream()
            if self.options.from_feed
            else self.inputs.stream("decision_messages")
        )


_COMMANDS: list[tuple[Callable[[Run], None], Sequence[Options]]] = []


def _command(*options: Options) -> Callable:
    def register(handler: Callable[[Run], None]) -> Callable[[Run], None]:
        _COMMANDS.append((handler, options))
        return handler

    return register


@_command(LAKE_OPTION, INPUTS_OPTION, RUN_DATE_OPTION, FROM_FEED_OPTION, MODEL_OPTIONS)
def refresh(run: Run) -> None:
    """Run the end-to-end pipeline for one run date, from downloads to trained models and forecasts."""
    monthly.run_monthly_refresh(
        run.lake, run.inputs, run.decisions, run.options.run_date, run.settings
    )


@_command(LAKE_OPTION, INPUTS_OPTION, OPTIONAL_RUN_DATE_OPTION)
def extract_annual(run: Run) -> None:
    """Wrap indicator API responses in raw JSON envelopes."""
    annual.extract(
        run.lake, run.inputs.documents("api_responses"), run.options.run_date
    )


@_command(LAKE_OPTION, OPTIONAL_RUN_DATE_OPTION)
def transform_annual(run: Run) -> None:
    """Flatten raw envelopes into typed annual rows."""
    annual.transform(run.lake, run.options.run_date)


@_command(LAKE_OPTION, INPUTS_OPTION, OPTIONAL_RUN_DATE_OPTION)
def land_series(run: Run) -> None:
    """Land CSV files from the input table in the raw layer, byte for byte."""
    series.land(
        run.lake,
        read_downloads_from_table(run.inputs.table("series_files")),
        run.options.run_date,
    )


@_command(
    LAKE_OPTION,
    {"folder": {"help": "drop folder with files/ and manifest/"}},
    OPTIONAL_RUN_DATE_OPTION,
)
def land_folder(run: Run) -> None:
    """Land CSV files from a drop folder in the raw layer, byte for byte."""
    run_date = run.options.run_date
    series.land(
        run.lake,
        read_downloads_from_folder(run.spark, run.options.folder, run_date),
        run_date,
    )


@_command(LAKE_OPTION, OPTIONAL_RUN_DATE_OPTION)
def transform_series(run: Run) -> None:
    """Parse and clean landed CSV files into typed series."""
    series.transform(run.lake, run.options.run_date)


@_command(
    LAKE_OPTION,
    OPTIONAL_RUN_DATE_OPTION,
    {
        "measures": {
            "nargs": "+",
            "metavar": "SERIES:CELL:NAME",
            "help": "a measure to read",
        }
    },
)
def scan_layouts(run: Run) -> None:
    """Read any cells of the landed CSV files under names of your choice, into reports/layout_scan."""
    layouts = defaultdict(list)
    for series_name, column_index, name in (
        measure.split(":") for measure in run.options.measures
    ):
        layouts[series_name].append(Measure(int(column_index), name))
    run.lake.save(
        "reports/layout_scan",
        series.scan_layouts(run.lake, layouts, run.options.run_date),
    )


@_command(
    LAKE_OPTION,
    INPUTS_OPTION,
    {"run_dates": {**_DATE_ARG_SPEC, "nargs": "+", "help": "the days to report on"}},
)
def report_outages(run: Run) -> None:
    """Report expected downloads that are missing for the given run dates."""
    outages.write_outage_report(run.lake, run.inputs, run.options.run_dates)


@_command(LAKE_OPTION, INPUTS_OPTION, OPTIONAL_RUN_DATE_OPTION)
def merge_series(run: Run) -> None:
    """Merge cleaned series snapshots into the current series table."""
    series.start_current_series(run.lake, run.inputs.table("observations"))
    series.merge_snapshots(run.lake, run.options.run_date)


@_command(
    LAKE_OPTION,
    {"folder": {"help": "folder with one subfolder of old Parquet files per series"}},
)
def import_legacy(run: Run) -> None:
    """Import series from Parquet files with nanosecond timestamps."""
    run.lake.save(
        "reports/legacy_import",
        legacy.summarise_import(legacy.import_series(run.lake, run.options.folder)),
    )


@_command(LAKE_OPTION, INPUTS_OPTION)
def check(run: Run) -> None:
    """Run the not-null checks; exit with status 1 if any fails."""
    checks.enforce_checks(run.lake, run.inputs)


@_command(
    LAKE_OPTION,
    INPUTS_OPTION,
    FROM_FEED_OPTION,
    {"--country": {"help": "restrict the yearly mart to this exact country name"}},
)
def build_gold(run: Run) -> None:
    """Rebuild the views and both marts from the stored tables."""
    gold.build_gold_layer(
        run.lake,
        run.inputs.table("annual_indicators"),
        run.readings,
        run.decisions,
        run.options.country,
    )


@_command(
    LAKE_OPTION,
    INPUTS_OPTION,
    FROM_FEED_OPTION,
    {
        "--since": {
            **_DATE_ARG_SPEC,
            "required": True,
            "help": "first snapshot day not yet used",
        }
    },
)
def refresh_mart(run: Run) -> None:
    """Incrementally refresh the decision mart with changed decisions and revised observations."""
    gold.refresh_decision_mart(
        run.lake, stage_decisions(run.decisions), run.readings, run.options.since
    )


@_command(
    LAKE_OPTION,
    INPUTS_OPTION,
    {
        "--since": {
            **_DATE_ARG_SPEC,
            "help": "first snapshot day not yet used; all days if left out",
        }
    },
)
def index_readings(run: Run) -> None:
    """Update the daily readings that streaming jobs use for feature lookups."""
    gold.index_readings(run.lake, run.readings, run.options.since)


@_command(
    LAKE_OPTION,
    {
        "--fail-on-junk": {
            "action": "store_true",
            "help": "store nothing and exit with 1 if there is junk",
        }
    },
)
def strict_load(run: Run) -> None:
    """Load annual records and meeting labels, rejecting any envelope or economy with an unparseable value."""
    strict.load(
        run.lake, run.lake.envelopes.read(), fail_on_junk=run.options.fail_on_junk
    )


@_command(LAKE_OPTION)
def register_marts(run: Run) -> None:
    """Register the marts as catalog tables."""
    gold.register_marts(run.lake)


@_command(LAKE_OPTION, RUN_DATE_OPTION, MODEL_OPTIONS)
def train_meetings(run: Run) -> None:
    """Compare raise/hold/cut classifiers on the stored mart and publish the best."""
    training.train_meeting_models(run.lake, run.options.run_date, run.settings)


@_command(LAKE_OPTION, INPUTS_OPTION, MODEL_OPTIONS)
def train_annual(run: Run) -> None:
    """Compare up/down classifiers on the annual indicators."""
    training.train_annual_models(
        run.lake, run.inputs.table("annual_indicators"), run.settings
    )


@_command(LAKE_OPTION, RUN_DATE_OPTION)
def forecast(run: Run) -> None:
    """Overwrite the forecast table with predictions from the stored model."""
    training.forecast_next_decisions(run.lake, run.options.run_date)


@_command(LAKE_OPTION)
def score(run: Run) -> None:
    """Score the whole stored mart with the stored model."""
    run.lake.save("reports/scored_mart", training.score_mart(run.lake))


@_command(
    LAKE_OPTION,
    {
        "--since": {
            **_DATE_ARG_SPEC,
            "default": TRENDS_START_DATE,
            "help": "first day of the charts",
        }
    },
)
def dashboard(run: Run) -> None:
    """Overwrite the dashboard tables."""
    reports.publish_dashboard(run.lake, run.options.since)


@_command(LAKE_OPTION, INPUTS_OPTION)
def explore(run: Run) -> None:
    """Overwrite the merged dataset for exploratory analysis."""
    reports.write_exploration_dataset(run.lake, run.inputs)


@_command(LAKE_OPTION, INPUTS_OPTION)
def import_history(run: Run) -> None:
    """Seed the feed's decisions table with historical decisions."""
    feed.import_history(run.lake, run.inputs.table("rate_decisions"))


@_command(
    LAKE_OPTION,
    INPUTS_OPTION,
    {
        "--all-pages": {
            "action": "store_true",
            "help": "replay every page, not only the latest",
        }
    },
)
def publish(run: Run) -> None:
    """Run initial loads from the landed pages and publish newer decisions as messages."""
    feed.publish(
        run.lake,
        run.inputs.documents("decision_pages"),
        latest_only=not run.options.all_pages,
    )


@_command(LAKE_OPTION, INPUTS_OPTION)
def feed_mart(run: Run) -> None:
    """Replay all landed pages through the feed and build the decision mart from the feed's table."""
    feed.build_mart_from_feed(
        run.lake, run.inputs.documents("decision_pages"), run.readings
    )


@_command(
    LAKE_OPTION,
    INPUTS_OPTION,
    {
        "--since": {
            **_DATE_ARG_SPEC,
            "required": True,
            "help": "first decision date to reload",
        }
    },
)
def reload_decisions(run: Run) -> None:
    """Delete decisions from the given date onward, backfill them from the latest pages and refresh the mart."""
    feed.backfill_decisions(
        run.lake,
        run.inputs.documents("decision_pages"),
        run.readings,
        run.options.since,
    )


@_command(
    LAKE_OPTION, {"date_text": {"help": "the exact date text of the rows to remove"}}
)
def delete_decisions(run: Run) -> None:
    """Delete rows from the feed's decisions table."""
    feed.delete_decisions(run.lake, run.options.date_text)


@_command(LAKE_OPTION, {"table": {"choices": APPENDED_TABLES}})
def compact(run: Run) -> None:
    """Compact the micro-batches appended to a table. Safe to run while the stream is active."""
    getattr(run.lake, run.options.table).compact()


@_command(LAKE_OPTION, INPUTS_OPTION, FROM_FEED_OPTION, CONTINUOUS_OPTION)
def subscribe(run: Run) -> None:
    """Append decision messages to the feed's decisions table."""
    name = "subscriber" if run.options.from_feed else "input_subscriber"
    decision_streams.subscribe(
        run.lake, run.messages, continuous=run.options.continuous, name=name
    )


@_command(LAKE_OPTION, INPUTS_OPTION, FROM_FEED_OPTION, CONTINUOUS_OPTION)
def stream_corrections(run: Run) -> None:
    """Upsert incoming messages and corrections, keeping one current row per meeting."""
    staged_df = stage_decisions(run.decisions)
    decision_streams.upsert_current_decisions(
        run.lake, run.messages, staged_df, continuous=run.options.continuous
    )


@_command(LAKE_OPTION, INPUTS_OPTION, FROM_FEED_OPTION, CONTINUOUS_OPTION)
def stream_marks(run: Run) -> None:
    """Track each economy's high-water mark (latest decision date) as messages arrive."""
    decision_streams.track_high_water_marks(
        run.lake,
        run.messages,
        stage_decisions(run.decisions),
        continuous=run.options.continuous,
    )


@_command(LAKE_OPTION, INPUTS_OPTION, FROM_FEED_OPTION, CONTINUOUS_OPTION)
def stream_features(run: Run) -> None:
    """Enrich each incoming decision with features as of its decision date and store it."""
    enrichment.enrich_decisions(
        run.lake, run.messages, run.readings, continuous=run.options.continuous
    )


@_command(LAKE_OPTION, INPUTS_OPTION, FROM_FEED_OPTION, CONTINUOUS_OPTION)
def stream_forecasts(run: Run) -> None:
    """Forecast the next meeting whenever a decision arrives."""
    enrichment.forecast_following_meetings(
        run.lake, run.messages, run.readings, continuous=run.options.continuous
    )


@_command(LAKE_OPTION, INPUTS_OPTION, CONTINUOUS_OPTION)
def stream_files(run: Run) -> None:
    """Keep each series in sync with its latest valid download."""
    files = run.inputs.stream("series_files")
    series_streams.upsert_latest_downloads(
        run.lake, files, continuous=run.options.continuous
    )


@_command(LAKE_OPTION, INPUTS_OPTION, CONTINUOUS_OPTION)
def stream_deltas(run: Run) -> None:
    """Maintain the two latest periods of each series as observations arrive."""
    observations = run.inputs.stream("observations")
    series_streams.upsert_latest_periods(
        run.lake, observations, continuous=run.options.continuous
    )


@_command(
    INPUTS_OPTION,
    {
        "name": {
            "help": "module and function in ratecast.queries, like marts.decision_mart"
        }
    },
    {
        "--output": {
            "help": "new folder for the result as Parquet; the first rows are shown if left out"
        }
    },
)
def query(run: Run) -> None:
    """Run a predefined query."""
    module_name, _, function_name = run.options.name.partition(".")
    result = getattr(
        importlib.import_module(f"ratecast.queries.{module_name}"), function_name
    )(run.spark, run.options.inputs)
    if run.options.output:
        result.write.parquet(run.options.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="ratecast", description="Indicator marts and rate forecasts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, option_groups in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for group in option_groups:
            for flag, arg_spec in group.items():
                subparser.add_argument(flag, **arg_spec)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in the active Spark session, creating one if needed, and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ratecast").setLevel(logging.INFO)
    try:
        options.handler(
            Run(
                configure_session(
                    SparkSession.getActiveSession() or build_session("ratecast")
                ),
                options,
            )
        )
    except checks.ChecksFailed as exc:
        print(f"Source checks failed: {exc}", file=sys.stderr)
        return 1
    except strict.JunkFound as exc:
        print(f"Strict load failed: {exc}", file=sys.stderr)
        return 1
    return 0
