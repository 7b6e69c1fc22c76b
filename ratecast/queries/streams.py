"""Queries that run a streaming job over all available input and return its sink table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratecast.indicators import SERIES
from ratecast.jobs import gold, training
from ratecast.lake import Lake
from ratecast.ml.fitting import ModelSettings
from ratecast.queries.alignment import LAST_COMPLETE_OF_DAY_SQL
from ratecast.queries.decisions import DECISION_STAGING_SQL, staged
from ratecast.queries.marts import create_lake_with_mart, readings
from ratecast.queries.models import DEFAULT_SETTINGS, RUN_DATE
from ratecast.queries.series import SERIES_CURRENT_SQL
from ratecast.queries.sql_fragments import asof_joins_sql, month_name_date_sql
from ratecast.session import run_concurrently
from ratecast.sources.decision_pages import TEXT_COLUMNS
from ratecast.sources.tables import Inputs
from ratecast.streaming import decisions, enrichment, series


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stream("decision_messages")


_DECODED_SQL = f"""
SELECT *, {month_name_date_sql("date_text")} AS decision_date
FROM (SELECT *, doc ->> '$.date' AS date_text, doc ->> '$.change' AS change_text,
             doc ->> '$.cash_rate' AS cash_rate_text
      FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM (SELECT DISTINCT * FROM decision_messages)))
"""
_GOOD_SQL = f"SELECT * FROM ({_DECODED_SQL}) WHERE decision_date IS NOT NULL"


def decision_subscribe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the subscriber and return the valid decision messages it writes, deduplicated across redeliveries."""
    lake = Lake.scratch(spark)
    decisions.subscribe(lake, _read_message_stream(spark, data_dir))
    return lake.decisions.read().select("message_id", "economy_id", *TEXT_COLUMNS)


DECISION_SUBSCRIBE_JOB_SQL = (
    f"SELECT message_id, economy_id, {', '.join(TEXT_COLUMNS)} FROM ({_GOOD_SQL})"
)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the subscriber and return the dead-lettered messages with their rejection reasons."""
    lake = Lake.scratch(spark)
    decisions.subscribe(lake, _read_message_stream(spark, data_dir))
    return lake.dead_letters.read()


STREAM_DEAD_LETTERS_SQL = f"""
SELECT message_id, economy_id,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN date_text IS NULL THEN 'no_date' ELSE 'bad_date' END AS reason,
       payload
FROM ({_DECODED_SQL})
WHERE decision_date IS NULL
"""


def stream_decision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all messages and corrections into the decision history and return the latest row per meeting."""
    lake = Lake.scratch(spark)
    decisions.upsert_current_decisions(
        lake, _read_message_stream(spark, data_dir), staged(spark, data_dir)
    )
    return lake.current_decisions.read().drop("published_at")


STREAM_DECISION_UPSERT_SQL = f"""
SELECT economy_id, decision_date, rate_change, cash_rate, message_id
FROM (SELECT * FROM ({DECISION_STAGING_SQL})
      UNION ALL BY NAME
      SELECT *, change_text AS rate_change, cash_rate_text AS cash_rate FROM ({_GOOD_SQL}))
QUALIFY row_number() OVER (PARTITION BY economy_id, decision_date
                           ORDER BY published_at DESC NULLS LAST, message_id DESC, decision_id DESC) = 1
"""


def stream_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each economy's latest decision date before and after streaming, with its stale message count."""
    lake = Lake.scratch(spark)
    decisions.track_high_water_marks(
        lake, _read_message_stream(spark, data_dir), staged(spark, data_dir)
    )
    return decisions.read_high_water_marks(lake)


STREAM_HIGH_WATER_MARK_SQL = f"""
SELECT economy_id, stored_mark, greatest(stored_mark, max(decision_date)) AS final_mark,
       count(*) AS message_count, count(*) FILTER (decision_date <= stored_mark) AS stale_count
FROM ({_GOOD_SQL})
LEFT JOIN (SELECT economy_id, max(decision_date) AS stored_mark FROM ({DECISION_STAGING_SQL}) GROUP BY ALL)
USING (economy_id)
GROUP BY economy_id, stored_mark
"""


def stream_decision_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed decision with the six features as of its date, leaving unavailable ones null."""
    lake = Lake.scratch(spark)
    enrichment.enrich_decisions(
        lake, _read_message_stream(spark, data_dir), readings(spark, data_dir)
    )
    return lake.enriched_decisions.read()


STREAM_DECISION_FEATURES_SQL = f"""
WITH daily AS ({LAST_COMPLETE_OF_DAY_SQL})
SELECT message_id, d.economy_id, decision_date,
       {" + ".join(f"({name}.obs_id IS NOT NULL)::INT" for name in SERIES)} AS matched_series,
       cpi.measure_1 AS trimmed_mean_yoy, labour_force.measure_1 AS unemployment_rate,
       commodity_prices.measure_2 / nullif(commodity_prices.measure_1, 0) AS ratio_commodity,
       gdp.measure_1 AS gdp_growth, government_expenditure.measure_2 AS government_spending,
       productivity.measure_2 AS year_ended_productivity_growth
FROM ({_GOOD_SQL}) d {asof_joins_sql(SERIES)}
"""


def stream_forecast(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast the meeting that follows each streamed decision using the persisted model."""
    lake = create_lake_with_mart(spark, data_dir)
    all_readings = readings(spark, data_dir)
    # Training's many short jobs leave cores idle, and indexing the readings does not depend on the model.
    run_concurrently(
        spark,
        partial(training.train_meeting_models, lake, RUN_DATE, settings),
        partial(gold.index_readings, lake, all_readings),
    )
    enrichment.forecast_following_meetings(
        lake, _read_message_stream(spark, data_dir), all_readings
    )
    return lake.live_forecasts.read()


def stream_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all series files and return the records from each series' latest valid download."""
    lake = Lake.scratch(spark)
    series.upsert_latest_downloads(lake, Inputs(spark, data_dir).stream("series_files"))
    return series.read_latest_records(lake)


def stream_latest_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all observations and revisions and return each series' latest value and period-over-period delta."""
    lake = Lake.scratch(spark)
    series.upsert_latest_periods(lake, Inputs(spark, data_dir).stream("observations"))
    return series.read_latest_deltas(lake)


STREAM_LATEST_DELTA_SQL = f"""
SELECT economy_id, series, date_ns AS latest_ns, lead(date_ns) OVER w AS previous_ns,
       measure_1 AS latest_value, lead(measure_1) OVER w AS previous_value,
       measure_1 - lead(measure_1) OVER w AS delta
FROM ({SERIES_CURRENT_SQL})
WINDOW w AS (PARTITION BY economy_id, series ORDER BY date_ns DESC)
QUALIFY row_number() OVER w = 1
"""
