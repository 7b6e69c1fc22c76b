"""Ingestion queries over indicator API responses, statistical CSV files and cube messages."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.indicators import (
    ANNUAL_INDICATORS,
    MEASURE_COLUMNS,
    MONTHLY_CPI_LAYOUT,
    SERIES,
    WIDE_LAYOUTS,
    Measure,
)
from ratecast.jobs import annual, outages, series
from ratecast.lake import Lake
from ratecast.queries.sql_fragments import sql_list
from ratecast.session import configure_session, run_concurrently
from ratecast.sources import cubes
from ratecast.sources.downloads import read_downloads_from_table, with_snapshot_date
from ratecast.sources.responses import ENVELOPE_KEY, classify_responses
from ratecast.sources.series_csv import (
    filter_complete_rows,
    parse_series_files,
    scan_all_columns,
)
from ratecast.sources.tables import Inputs

RUN_DATES = (date(2026, 6, 1), date(2026, 7, 1))

_PAGING_FIELDS = ("page", "pages", "per_page", "total")


def api_response_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each API response's outcome and pagination fields, flagging downloads that missed later pages."""
    classified_df = classify_responses(
        Inputs(configure_session(spark), data_dir).documents("api_responses")
    )
    return classified_df.select(
        "response_id", "outcome", *_PAGING_FIELDS, "record_count", "truncated"
    )


_PAGING_SQL = ", ".join(
    f"CASE WHEN json_type(good, '$[0].{name}') LIKE '%BIGINT' "
    f"THEN TRY_CAST(good ->> '$[0].{name}' AS BIGINT) END AS {name}"
    for name in _PAGING_FIELDS
)
API_RESPONSE_SPLIT_SQL = f"""
WITH judged AS (
    SELECT response_id, doc,
           CASE WHEN coalesce(http_status, 400) >= 400 THEN 'http_error'
                WHEN json_type(doc) IS DISTINCT FROM 'ARRAY' THEN 'malformed'
                WHEN json_type(doc, '$[1]') IS DISTINCT FROM 'ARRAY' THEN 'no_records' ELSE 'ok' END AS outcome
    FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM api_responses))
SELECT response_id, outcome, {_PAGING_SQL},
       json_array_length(good, '$[1]')::BIGINT AS record_count, total > record_count AS truncated
FROM (SELECT *, CASE WHEN outcome = 'ok' THEN doc END AS good FROM judged)
"""


def annual_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job on the API responses for all dates and return the envelopes written to the raw layer."""
    lake = Lake.scratch(spark)
    annual.extract(
        lake, Inputs(configure_session(spark), data_dir).documents("api_responses")
    )
    return lake.envelopes.read().select(
        *ENVELOPE_KEY, "source_name", "extracted_at", "record_count"
    )


ANNUAL_EXTRACT_JOB_SQL = f"""
SELECT country_id, indicator_code, fetched_at::DATE AS snapshot_date, 'indicator_api' AS source_name,
       strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS extracted_at, record_count
FROM api_responses JOIN ({API_RESPONSE_SPLIT_SQL}) USING (response_id)
WHERE outcome = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY country_id, indicator_code, snapshot_date ORDER BY fetched_at DESC, response_id DESC) = 1
"""


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected series and indicators missing from each economy's or country's daily snapshots."""
    inputs = Inputs(spark, data_dir)

    def format_gaps(flow: str, entity_column: str, missing_df: DataFrame) -> DataFrame:
        entity_expr = F.col(entity_column).cast("string").alias("entity")
        return missing_df.select(
            F.lit(flow).alias("flow"), entity_expr, "snapshot_date", "missing_item"
        )

    series_gaps_df = format_gaps(
        "series",
        "economy_id",
        series.missing_series(with_snapshot_date(inputs.table("series_files"))),
    )
    annual_gaps_df = format_gaps(
        "annual",
        "country_id",
        annual.missing_indicators(inputs.table("indicator_envelopes")),
    )
    return series_gaps_df.unionByName(annual_gaps_df)


SNAPSHOT_GAPS_SQL = f"""
(SELECT 'series' AS flow, economy_id::VARCHAR AS entity, fetched_at::DATE AS snapshot_date,
        unnest([{sql_list(SERIES)}]) AS missing_item
 FROM series_files
 EXCEPT SELECT 'series', economy_id::VARCHAR, fetched_at::DATE, series FROM series_files)
UNION ALL
(SELECT 'annual', country_id, snapshot_date, unnest([{sql_list(ANNUAL_INDICATORS)}]) FROM indicator_envelopes
 EXCEPT SELECT 'annual', country_id, snapshot_date, indicator_code FROM indicator_envelopes)
"""


def download_outage_report(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Report expected downloads missing on each run date, with the outage scope and last successful download date."""
    lake = Lake.scratch(spark)
    inputs = Inputs(configure_session(spark), data_dir)
    run_concurrently(
        spark,
        partial(
            series.land, lake, read_downloads_from_table(inputs.table("series_files"))
        ),
        partial(annual.extract, lake, inputs.documents("api_responses")),
    )
    return outages.write_outage_report(lake, inputs, run_dates)


DOWNLOAD_OUTAGE_REPORT_SQL = f"""
WITH expected AS (
    SELECT 'series' AS flow, economy_id::VARCHAR AS entity, unnest([{sql_list(SERIES)}]) AS item
    FROM (SELECT economy_id FROM rate_decisions UNION SELECT economy_id FROM series_files)
    UNION ALL
    SELECT 'annual', country_id, unnest([{sql_list(ANNUAL_INDICATORS)}])
    FROM (SELECT country_id FROM annual_indicators UNION SELECT country_id FROM api_responses)
    WHERE country_id IS NOT NULL),
landed AS (
    SELECT * FROM (
        SELECT 'series' AS flow, economy_id::VARCHAR AS entity, series AS item, fetched_at::DATE AS day
        FROM series_files
        UNION SELECT 'annual', country_id, indicator_code, snapshot_date FROM ({ANNUAL_EXTRACT_JOB_SQL}))
    SEMI JOIN expected USING (flow, entity, item))
SELECT day AS run_date, flow, entity, item AS missing_item,
       CASE WHEN NOT EXISTS (FROM landed l WHERE l.flow = e.flow AND l.day = e.day) THEN 'flow'
            WHEN NOT EXISTS (FROM landed l WHERE l.flow = e.flow AND l.day = e.day AND l.entity = e.entity)
            THEN 'entity' ELSE 'item' END AS extent,
       (SELECT max(l.day) FROM landed l
        WHERE l.flow = e.flow AND l.entity = e.entity AND l.item = e.item AND l.day < e.day) AS last_landed
FROM (SELECT *, unnest([{sql_list(RUN_DATES)}])::DATE AS day FROM expected) e
ANTI JOIN landed USING (flow, entity, item, day)
"""


def _land_and_clean(lake: Lake, inputs: Inputs) -> None:
    series.land(lake, read_downloads_from_table(inputs.table("series_files")))
    series.transform(lake)


def series_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and clean the CSV files for all dates and return the cleaned layer."""
    lake = Lake.scratch(spark)
    _land_and_clean(lake, Inputs(spark, data_dir))
    return lake.series_rows.read()


def series_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned CSV snapshots into the current series table and return it with the changes marked."""
    lake = Lake.scratch(spark)
    inputs = Inputs(spark, data_dir)
    run_concurrently(
        spark,
        partial(series.start_current_series, lake, inputs.table("observations")),
        partial(_land_and_clean, lake, inputs),
    )
    series.merge_snapshots(lake)
    return lake.current_series.read_with_changes("revised")


def series_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-empty cells from the CSV files, for exploring measures that no mart uses."""
    return scan_all_columns(Inputs(spark, data_dir).documents("series_files"))


def monthly_cpi_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the monthly CPI files using their dedicated column layout and return the complete records."""
    complete_df = filter_complete_rows(
        parse_series_files(
            Inputs(spark, data_dir).documents("series_files"), MONTHLY_CPI_LAYOUT
        )
    )
    aliased_measures = (
        F.col(column).alias(measure.name)
        for column, measure in zip(MEASURE_COLUMNS, MONTHLY_CPI_LAYOUT["monthly_cpi"])
    )
    return complete_df.select("file_id", "economy_id", "obs_date", *aliased_measures)


def series_layout_scan(
    spark: SparkSession,
    data_dir: str,
    layouts: Mapping[str, Sequence[Measure]] = WIDE_LAYOUTS,
) -> DataFrame:
    """Land the CSV files and parse them using named layouts with any number of measures, keeping incomplete records."""
    lake = Lake.scratch(spark)
    series.land(
        lake, read_downloads_from_table(Inputs(spark, data_dir).table("series_files"))
    )
    return series.scan_layouts(lake, layouts)


def cube_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dimensions and their members from each cube message."""
    return cubes.extract_dimension_members(
        Inputs(spark, data_dir).documents("cube_messages")
    )


def cube_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each cube message into one observation row per series and period."""
    return cubes.observations(Inputs(spark, data_dir).documents("cube_messages"))


def cube_series_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalogue of the series in each cube message, with human-readable labels and latest values."""
    return cubes.build_series_catalogue(
        Inputs(spark, data_dir).documents("cube_messages")
    )
