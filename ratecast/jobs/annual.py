"""Annual indicator pipeline: extract API responses into raw envelopes, then transform them into typed rows.

Given a run date, both jobs overwrite only that date's partition. Without one, they backfill all dates in a single pass.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.indicators import ANNUAL_INDICATORS
from ratecast.lake import Lake
from ratecast.operators.quality import find_missing_items
from ratecast.session import run_concurrently
from ratecast.sources.downloads import with_snapshot_date
from ratecast.sources.responses import (
    flatten_envelopes,
    pack_envelopes,
    classify_responses,
)
from ratecast.storage.scratch import cached
from ratecast.storage.snapshots import (
    SNAPSHOT_DATE_COL,
    sanitize_partition_value,
    filter_by_snapshot_date,
)


def extract(lake: Lake, responses: DataFrame, run_date: date | None = None) -> None:
    """Store each day's latest successful response as an envelope and quarantine failed responses."""
    classified_df = classify_responses(
        filter_by_snapshot_date(with_snapshot_date(responses), run_date)
    )
    # Materialize to storage so response bodies are compressed and read back in bounded splits.
    # Caching would hold each task's entire partition.
    staging_path = f"work/extract/{run_date or 'all-days'}"
    staged_df = lake.save(
        staging_path,
        classified_df.select(
            *responses.columns, "outcome", SNAPSHOT_DATE_COL, "record_count"
        ),
    )
    rejected_df = staged_df.where(F.col("outcome") != "ok").drop("record_count")
    run_concurrently(
        lake.spark,
        partial(store_envelopes, lake, pack_envelopes(staged_df), run_date),
        partial(lake.save_daily, "quarantine/responses", rejected_df, run_date),
    )


def store_envelopes(
    lake: Lake, envelopes: DataFrame, run_date: date | None = None
) -> None:
    """Write envelopes to the raw layer, partitioned by date and indicator, then record their keys."""
    lake.envelopes.write(
        envelopes.withColumn(
            "indicator", sanitize_partition_value(F.col("indicator_code"))
        ),
        run_date,
    )
    lake.landed_envelopes.write(envelopes, run_date)


def transform(lake: Lake, run_date: date | None = None) -> None:
    """Flatten stored envelopes, quarantine records without a year, and report missing indicators."""
    envelopes = lake.envelopes.read(run_date)
    has_year = F.col("obs_year").isNotNull()
    with cached(flatten_envelopes(envelopes)) as records:
        run_concurrently(
            lake.spark,
            partial(lake.annual_rows.write, records.where(has_year), run_date),
            partial(
                lake.save_daily,
                "quarantine/annual_records",
                records.where(~has_year),
                run_date,
            ),
            partial(
                lake.save_daily,
                "reports/missing_indicators",
                missing_indicators(envelopes),
                run_date,
            ),
        )


def missing_indicators(envelopes: DataFrame) -> DataFrame:
    """Return the expected indicators missing for each country and snapshot date with at least one envelope."""
    return find_missing_items(
        envelopes,
        ["country_id", SNAPSHOT_DATE_COL],
        "indicator_code",
        list(ANNUAL_INDICATORS),
    )
