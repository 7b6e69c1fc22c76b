"""Report a run's missing downloads, including when an economy, a country or an entire source delivered no data."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.indicators import ANNUAL_INDICATORS, SERIES
from ratecast.lake import Lake
from ratecast.operators.quality import find_missed_deliveries
from ratecast.sources.tables import Inputs
from ratecast.storage.snapshots import SNAPSHOT_DATE_COL

log = logging.getLogger(__name__)


def write_outage_report(
    lake: Lake, inputs: Inputs, run_dates: Sequence[date]
) -> DataFrame:
    """Overwrite the report of downloads missing from the raw layer on `run_dates`, and warn for each empty flow.

    Every economy and country in the inputs is expected to deliver data. Download contents are never read.
    """

    def get_expected_entities(
        entity_col: str, history_table: str, downloads_table: str
    ) -> DataFrame:
        return (
            inputs.table(history_table)
            .select(entity_col)
            .union(inputs.table(downloads_table).select(entity_col))
        )

    def find_flow_gaps(
        flow: str, landed: DataFrame, entities: DataFrame, expected_items: Sequence[str]
    ) -> DataFrame:
        gaps = find_missed_deliveries(
            landed.toDF("entity", "item", "day"),
            entities.toDF("entity"),
            expected_items,
            run_dates,
        )
        id_columns = F.lit(flow).alias("flow"), F.col("entity").cast("string")
        return gaps.select(
            "run_date", *id_columns, "missing_item", "extent", "last_landed"
        )

    economies = get_expected_entities("economy_id", "rate_decisions", "series_files")
    countries = get_expected_entities(
        "country_id", "annual_indicators", "api_responses"
    )
    series_gaps = find_flow_gaps(
        "series",
        lake.series_files.read().select("economy_id", "series", SNAPSHOT_DATE_COL),
        economies,
        [*SERIES],
    )
    annual_gaps = find_flow_gaps(
        "annual", lake.landed_envelopes.read(), countries, [*ANNUAL_INDICATORS]
    )
    report = lake.save("reports/outages", series_gaps.union(annual_gaps))
    empty_flows = (
        report.where(F.col("extent") == "flow").select("run_date", "flow").distinct()
    )
    for run_date, flow in sorted(empty_flows.collect()):
        log.warning("Nothing of the %s flow landed on %s", flow, run_date)
    return report
