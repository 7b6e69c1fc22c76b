"""Statistical series branch: land downloads as raw files, parse them to typed rows and upsert the current series.

Given a run date, a job processes only that day. Without one, it backfills all days in a single pass.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.indicators import SERIES, Measure
from ratecast.lake import Lake
from ratecast.operators.quality import find_missing_items
from ratecast.operators.ranking import latest_per_key
from ratecast.plans.series import (
    SERIES_KEY,
    get_current_versions,
    deduplicate_snapshots,
)
from ratecast.session import run_concurrently, get_shuffle_parallelism
from ratecast.sources.series_csv import (
    filter_complete_rows,
    parse_layouts,
    parse_series_files,
    find_undated_records,
)
from ratecast.storage.scratch import cached
from ratecast.storage.snapshots import (
    SNAPSHOT_DATE_COL,
    sanitize_partition_value,
    filter_by_snapshot_date,
)


def land(lake: Lake, downloads: DataFrame, run_date: date | None = None) -> None:
    """Write the raw bytes of the latest download per series and day, without validating the contents."""
    latest_downloads = latest_per_key(
        filter_by_snapshot_date(downloads, run_date),
        [*SERIES_KEY, SNAPSHOT_DATE_COL],
        ["fetched_at", "file_id"],
    )
    lake.series_files.write(
        latest_downloads.withColumn("kind", sanitize_partition_value(F.col("series"))),
        run_date,
    )


def compute_landed_checksums(lake: Lake, run_date: date | None = None) -> DataFrame:
    """Return the size and SHA-256 of each landed file, for verification against the publisher's originals."""
    return lake.series_files.read(run_date).select(
        *SERIES_KEY,
        SNAPSHOT_DATE_COL,
        "file_id",
        F.length("content").cast("long").alias("byte_count"),
        F.sha2("content", 256).alias("sha256"),
    )


def transform(lake: Lake, run_date: date | None = None) -> None:
    """Clean the landed files, quarantine records with unparseable dates, and report missing series."""
    landed = lake.series_files.read(run_date)
    parsed = parse_series_files(_decode_landed_files(landed))
    with cached(
        parsed.withColumn("record", F.when(F.col("obs_date").isNull(), F.col("record")))
    ) as records:
        run_concurrently(
            lake.spark,
            partial(lake.series_rows.write, filter_complete_rows(records), run_date),
            partial(
                lake.save_daily,
                "quarantine/series_records",
                find_undated_records(records),
                run_date,
            ),
            partial(
                lake.save_daily,
                "reports/missing_series",
                missing_series(landed),
                run_date,
            ),
        )


def scan_layouts(
    lake: Lake, layouts: Mapping[str, Sequence[Measure]], run_date: date | None = None
) -> DataFrame:
    """Parse the landed series in `layouts` and return all dated records with named measures, including nulls."""
    partition_values = [sanitize_partition_value(F.lit(series)) for series in layouts]
    parsed = parse_layouts(
        _decode_landed_files(
            lake.series_files.read(run_date).where(F.col("kind").isin(partition_values))
        ),
        layouts,
    )
    return parsed.where(F.col("obs_date").isNotNull()).drop("record")


def missing_series(downloads: DataFrame) -> DataFrame:
    """Return the expected series that are missing for each economy and day with at least one download."""
    return find_missing_items(
        downloads, ["economy_id", SNAPSHOT_DATE_COL], "series", list(SERIES)
    )


def start_current_series(lake: Lake, observations: DataFrame) -> None:
    """Initialise the current series table from historical observations if it does not exist."""
    if not lake.current_series.exists():
        lake.current_series.replace(get_current_versions(observations))


def merge_snapshots(lake: Lake, run_date: date | None = None) -> None:
    """Upsert cleaned rows into the current series. This is idempotent, and days may be merged in any order."""
    lake.current_series.merge(deduplicate_snapshots(lake.series_rows.read(run_date)))


def _decode_landed_files(landed: DataFrame) -> DataFrame:
    # Partition sizes are heavily skewed and the scan assigns the largest to one task, so repartition to rebalance.
    repartitioned = landed.repartition(
        max(
            get_shuffle_parallelism(landed.sparkSession), landed.rdd.getNumPartitions()
        ),
        *SERIES_KEY,
        SNAPSHOT_DATE_COL,
    )
    return repartitioned.select(
        "file_id",
        *SERIES_KEY,
        SNAPSHOT_DATE_COL,
        F.col("content").cast("string").alias("csv_text"),
    )
