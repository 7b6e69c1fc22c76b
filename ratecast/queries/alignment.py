"""Queries that align decisions with observations using as-of and range joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.indicators import SERIES
from ratecast.operators.reshape import sanitise_column_name
from ratecast.plans import alignment
from ratecast.queries.decisions import DECISION_STAGING_SQL, staged
from ratecast.queries.series import SERIES_CURRENT_SQL, observations
from ratecast.queries.sql_fragments import finite_sql, utc_day_sql

_NEWEST_FIRST = "date_ns DESC, snapshot_date DESC, obs_id DESC"
_DATED_SQL = f"SELECT *, {utc_day_sql('date_ns')} AS obs_date FROM observations WHERE date_ns IS NOT NULL"
_COMPLETE_SQL = f"{_DATED_SQL} AND isfinite(measure_1) AND isfinite(measure_2)"


def _last_of_day_sql(source_sql: str) -> str:
    row_number_sql = f"row_number() OVER (PARTITION BY economy_id, series, obs_date ORDER BY {_NEWEST_FIRST})"
    return f"SELECT * FROM ({source_sql}) QUALIFY {row_number_sql} = 1"


LAST_COMPLETE_OF_DAY_SQL = _last_of_day_sql(_COMPLETE_SQL)


def asof_join_left(
    spark: SparkSession, data_dir: str, series: str = "commodity_prices"
) -> DataFrame:
    """As-of join each decision to the latest row of one series, keeping null measures and unmatched decisions."""
    return alignment.join_latest_observation(
        staged(spark, data_dir), observations(spark, data_dir), series
    )


ASOF_JOIN_LEFT_SQL = f"""
SELECT decision_id, d.economy_id, decision_date, obs_id, date_ns,
       {finite_sql("measure_1")} AS measure_1, {finite_sql("measure_2")} AS measure_2
FROM ({DECISION_STAGING_SQL}) d
ASOF LEFT JOIN (SELECT * FROM ({_last_of_day_sql(_DATED_SQL)}) WHERE series = 'commodity_prices') o
ON d.economy_id = o.economy_id AND decision_date >= obs_date
"""


def asof_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each decision to the latest complete observation of every series, adding its age in days."""
    return alignment.latest_of_every_series(
        staged(spark, data_dir), observations(spark, data_dir)
    )


ASOF_JOIN_INNER_SQL = f"""
SELECT decision_id, d.economy_id, decision_date, d.series, obs_id, obs_date,
       (decision_date - obs_date)::INT AS age_days, measure_1, measure_2
FROM (SELECT * FROM ({DECISION_STAGING_SQL})
      JOIN (SELECT DISTINCT economy_id, series FROM observations) USING (economy_id)) d
ASOF JOIN ({LAST_COMPLETE_OF_DAY_SQL}) o
ON d.economy_id = o.economy_id AND d.series = o.series AND decision_date >= obs_date
"""


def asof_join_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time observations for each decision, flagging look-ahead bias in the standard as-of join."""
    return alignment.latest_as_known(
        staged(spark, data_dir), observations(spark, data_dir)
    )


ASOF_JOIN_AS_KNOWN_SQL = f"""
WITH matched AS ({ASOF_JOIN_INNER_SQL}),
known AS (
    SELECT economy_id, series, decision_date, obs_id, obs_date, measure_1, measure_2
    FROM (SELECT DISTINCT economy_id, series, decision_date FROM matched)
    JOIN ({_COMPLETE_SQL}) USING (economy_id, series)
    WHERE obs_date <= decision_date AND snapshot_date <= decision_date
    QUALIFY row_number() OVER (PARTITION BY economy_id, series, decision_date ORDER BY {_NEWEST_FIRST}) = 1)
SELECT decision_id, economy_id, decision_date, series, m.obs_id AS hindsight_obs_id, k.obs_id AS known_obs_id,
       k.obs_date AS known_date, k.measure_1, k.measure_2, m.obs_id IS DISTINCT FROM k.obs_id AS uses_hindsight
FROM matched m LEFT JOIN known k USING (economy_id, series, decision_date)
"""


def history_join(spark: SparkSession, data_dir: str, series: str = "cpi") -> DataFrame:
    """Join each meeting to all values of one series' first measure on or before the meeting date."""
    history_df = alignment.join_observation_history(
        staged(spark, data_dir), observations(spark, data_dir), series
    )
    measure_name = (
        sanitise_column_name(SERIES[series][0].name)
        if series in SERIES
        else "measure_1"
    )
    return history_df.select(
        "economy_id",
        "decision_date",
        "date_ns",
        "obs_date",
        "recency",
        F.col("measure_1").alias(measure_name),
    )


HISTORY_JOIN_SQL = f"""
SELECT economy_id, decision_date, date_ns, obs_date,
       row_number() OVER (PARTITION BY economy_id, decision_date ORDER BY date_ns DESC) AS recency,
       measure_1 AS trimmed_mean_yoy
FROM (SELECT DISTINCT economy_id, decision_date FROM ({DECISION_STAGING_SQL}))
JOIN ({SERIES_CURRENT_SQL}) USING (economy_id)
WHERE series = 'cpi' AND obs_date <= decision_date
"""
