"""Scheduled pipeline: process one day's downloads through all layers and produce a forecast per economy."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.jobs import annual, gold, outages, series, training
from ratecast.lake import Lake
from ratecast.ml.fitting import ModelSettings
from ratecast.plans.mart import Readings
from ratecast.session import run_concurrently
from ratecast.sources.downloads import read_downloads_from_table
from ratecast.sources.tables import Inputs


def run_monthly_refresh(
    lake: Lake,
    inputs: Inputs,
    decisions: DataFrame,
    run_date: date,
    settings: ModelSettings = ModelSettings(),
) -> None:
    """Ingest and clean both branches concurrently; if both succeed, rebuild the marts and train the models.

    Missing downloads are reported, with a warning if an entire branch received none. Every step overwrites its
    own output, so an interrupted run can safely be rerun.
    """

    def run_annual_branch() -> None:
        annual.extract(lake, inputs.documents("api_responses"), run_date)
        annual.transform(lake, run_date)

    def run_series_branch() -> None:
        series.land(
            lake, read_downloads_from_table(inputs.table("series_files")), run_date
        )
        series.transform(lake, run_date)

    run_concurrently(lake.spark, run_annual_branch, run_series_branch)
    outages.write_outage_report(lake, inputs, [run_date])
    readings = Readings.from_snapshot(lake.series_rows.read(run_date))
    gold.build_gold_layer(lake, lake.annual_rows.read(run_date), readings, decisions)
    training.train_meeting_models(lake, run_date, settings)


def summarise_marts(lake: Lake) -> DataFrame:
    """Return the mart row count and latest period per country and per economy, plus each economy's forecast."""

    def summarise_by_entity(
        flow: str, mart: DataFrame, entity_col: str, period_col: str
    ) -> DataFrame:
        return mart.groupBy(
            F.lit(flow).alias("flow"), F.col(entity_col).cast("string").alias("entity")
        ).agg(
            F.count("*").alias("mart_rows"),
            F.max(period_col).cast("string").alias("last_period"),
        )

    countries = summarise_by_entity(
        "annual", lake.annual_mart.read(), "country_id", "obs_year"
    )
    economies = summarise_by_entity(
        "meeting", lake.decision_mart.read(), "economy_id", "decision_date"
    )
    forecasts = (
        training.get_meeting_artifacts(lake)
        .forecasts.read()
        .select(
            F.col("economy_id").cast("string").alias("entity"), "predicted_direction"
        )
    )
    return countries.unionByName(
        economies.join(forecasts, "entity", "left"), allowMissingColumns=True
    )
