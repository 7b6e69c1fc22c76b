"""Reporting tables: dashboard data and the merged dataset for exploratory analysis."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ratecast.jobs import training
from ratecast.lake import Lake
from ratecast.plans import dashboard, exploration
from ratecast.plans.decisions import (
    apply_manual_corrections,
    build_meeting_slicing,
    stage_decisions,
)
from ratecast.plans.mart import Readings
from ratecast.session import run_concurrently
from ratecast.sources.tables import Inputs


def publish_dashboard(lake: Lake, since: date = dashboard.TRENDS_START_DATE) -> None:
    """Rebuild the three dashboard tables from the stored mart and the latest meeting training run."""
    mart = lake.decision_mart.read()
    tables = {
        "conditions": dashboard.conditions(mart),
        "trends": dashboard.trends(mart, since),
        "models": build_model_report(lake),
    }
    run_concurrently(
        lake.spark,
        *(
            partial(lake.save, f"dashboard/{name}", table)
            for name, table in tables.items()
        ),
    )


def build_model_report(lake: Lake) -> DataFrame:
    """Build the dashboard's model panels from the published training artifacts."""
    artifacts = training.get_meeting_artifacts(lake)
    return dashboard.build_model_panels(
        artifacts.table("scores"),
        artifacts.table("importance"),
        artifacts.forecasts.read(),
    )


def build_annual_model_report(lake: Lake) -> DataFrame:
    """Report the annual models' confusion counts, scores and feature importance from the published artifacts."""
    tables = map(
        training.get_annual_artifacts(lake).table, ("confusion", "scores", "importance")
    )
    return dashboard.build_binary_model_report(*tables, labels=("down", "up"))


def build_exploration_dataset(inputs: Inputs) -> DataFrame:
    """Join the corrected decisions to the latest row of each series."""
    decisions = apply_manual_corrections(
        stage_decisions(inputs.table("rate_decisions")), inputs.table("decision_fixes")
    )
    return exploration.merged(
        decisions, Readings.from_observations(inputs.table("observations"))
    )


def exploration_dataset(inputs: Inputs) -> DataFrame:
    """Return the complete rows of the merged dataset."""
    meeting_slicing = build_meeting_slicing(
        stage_decisions(inputs.table("rate_decisions"))
    )
    return exploration.build_complete_dataset(
        build_exploration_dataset(inputs), meeting_slicing
    )


def write_exploration_dataset(lake: Lake, inputs: Inputs) -> DataFrame:
    """Overwrite the exploration dataset and return the stored table."""
    return lake.save("gold/exploration", exploration_dataset(inputs))
