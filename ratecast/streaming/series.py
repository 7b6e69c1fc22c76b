"""Streaming jobs that keep series up to date as files and observations arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.indicators import MEASURE_COLUMNS
from ratecast.lake import Lake
from ratecast.operators.balance import repartition_for_parsing
from ratecast.operators.ranking import latest_per_key, top_n_per_key
from ratecast.plans.series import SERIES_KEY, VERSION_ORDER, get_current_versions
from ratecast.session import run_concurrently
from ratecast.sources.series_csv import filter_complete_rows, parse_series_files
from ratecast.storage.scratch import cached
from ratecast.streaming.runner import run_stream


def upsert_latest_downloads(
    lake: Lake, series_files: DataFrame, *, continuous: bool = False
) -> None:
    """Upsert the latest usable file for each series. Files with no valid rows are recorded as unusable."""
    table = lake.newest_downloads
    file_key = (*SERIES_KEY, "file_id", "fetched_at")

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        records_df = filter_complete_rows(
            parse_series_files(repartition_for_parsing(batch_df))
        )
        # collect_list is safe here: each file arrived as one value, and its cleaned records are smaller than its text.
        per_file_df = records_df.groupBy(*file_key).agg(
            F.collect_list(F.struct("obs_date", *MEASURE_COLUMNS)).alias("records")
        )
        with cached(per_file_df) as usable_df:
            unusable_df = batch_df.select(*file_key).join(
                usable_df.select("file_id"), "file_id", "left_anti"
            )
            run_concurrently(
                lake.spark,
                partial(
                    table.merge, latest_per_key(usable_df, SERIES_KEY, table.precedence)
                ),
                partial(lake.unusable_downloads.append, unusable_df, tag),
            )

    run_stream(lake, "series_files", series_files, upsert_batch, continuous)


def read_latest_records(lake: Lake) -> DataFrame:
    """Return the cleaned records from the latest usable file of each series."""
    return lake.newest_downloads.read().select(
        *SERIES_KEY, "file_id", F.inline("records")
    )


def upsert_latest_periods(
    lake: Lake, observations: DataFrame, *, continuous: bool = False
) -> None:
    """Upsert the current version of the two latest periods of each series.

    An older period can never re-enter the latest two, so it does not need to be retained.
    """
    table = lake.latest_periods

    def upsert_batch(batch_df: DataFrame, _tag: str) -> None:
        with cached(_get_latest_two_periods(batch_df)) as updates_df:
            existing_df = table.read(table.buckets_of(updates_df)).join(
                updates_df, list(SERIES_KEY), "left_semi"
            )
            table.merge(
                _get_latest_two_periods(
                    updates_df.unionByName(existing_df).select(
                        *SERIES_KEY, F.inline("periods")
                    )
                )
            )

    run_stream(lake, "latest_periods", observations, upsert_batch, continuous)


def read_latest_deltas(lake: Lake) -> DataFrame:
    """Return the latest `measure_1` of each series and its change from the previous period."""
    latest = F.get("periods", 0)
    previous = F.get("periods", 1)
    return lake.latest_periods.read().select(
        *SERIES_KEY,
        latest.date_ns.alias("latest_ns"),
        previous.date_ns.alias("previous_ns"),
        latest.measure_1.alias("latest_value"),
        previous.measure_1.alias("previous_value"),
        (latest.measure_1 - previous.measure_1).alias("delta"),
    )


def _get_latest_two_periods(observations: DataFrame) -> DataFrame:
    latest_df = top_n_per_key(
        get_current_versions(observations), SERIES_KEY, [F.desc("date_ns")], 2
    )
    periods = F.collect_list(F.struct("date_ns", *VERSION_ORDER, *MEASURE_COLUMNS))
    return latest_df.groupBy(*SERIES_KEY).agg(
        F.sort_array(periods, asc=False).alias("periods")
    )
