"""Queries that build the decision mart and the rest of the gold layer, or read the persisted mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.indicators import MEETING_FEATURES, MEETING_LAGS, SERIES
from ratecast.jobs import checks, gold, strict, training
from ratecast.lake import Lake
from ratecast.operators.statistics import value_counts
from ratecast.plans import dashboard, mart
from ratecast.plans.mart import Readings
from ratecast.queries.alignment import ASOF_JOIN_INNER_SQL
from ratecast.queries.annual import (
    ANNUAL_MART_SQL,
    ANNUAL_WIDE_SQL,
    annual_wide,
    read_annual_indicators,
)
from ratecast.queries.decisions import DECISION_STAGING_SQL, staged
from ratecast.queries.series import observations
from ratecast.queries.sql_fragments import (
    direction_sql,
    signed_number_sql,
    sql_list,
    utc_day_sql,
)
from ratecast.sources.tables import Inputs
from ratecast.storage.scratch import materialize


def readings(spark: SparkSession, data_dir: str) -> Readings:
    """Load the observations and prepare them for as-of joins."""
    return Readings.from_observations(observations(spark, data_dir))


def _materialize_staged_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the staged decisions: the mart reads them three times, and re-parsing their dates costs more."""
    return materialize(staged(spark, data_dir), "staged")


def create_lake_with_mart(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake containing the decision mart, for queries that read the persisted mart."""
    lake = Lake.scratch(spark)
    gold.write_decision_mart(
        lake, _materialize_staged_decisions(spark, data_dir), readings(spark, data_dir)
    )
    return lake


def build_labelled_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the meeting training set for downstream queries without persisting the mart."""
    return mart.training_set(
        mart.decision_mart(
            _materialize_staged_decisions(spark, data_dir), readings(spark, data_dir)
        )
    )


def decision_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six features for each meeting from the latest complete observation of each series."""
    return mart.build_meeting_features(
        staged(spark, data_dir), readings(spark, data_dir)
    )


DECISION_FEATURES_SQL = f"""
SELECT economy_id, decision_date,
       max(measure_1) FILTER (series = 'cpi') AS trimmed_mean_yoy,
       max(measure_1) FILTER (series = 'labour_force') AS unemployment_rate,
       max(measure_2 / nullif(measure_1, 0)) FILTER (series = 'commodity_prices') AS ratio_commodity,
       max(measure_1) FILTER (series = 'gdp') AS gdp_growth,
       max(measure_2) FILTER (series = 'government_expenditure') AS government_spending,
       max(measure_2) FILTER (series = 'productivity') AS year_ended_productivity_growth
FROM ({ASOF_JOIN_INNER_SQL})
WHERE series IN ({sql_list(SERIES)})
GROUP BY economy_id, decision_date
HAVING count(DISTINCT series) = 6
"""


def decision_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persisted mart: each decision with its six as-of features and their one-row lags."""
    return (
        create_lake_with_mart(spark, data_dir)
        .decision_mart.read()
        .drop(*mart.METADATA_COLUMNS)
    )


DECISION_MART_SQL = f"""
SELECT d.*, {", ".join(f"{name}, lag({name}) OVER w AS {lag}" for lag, name in MEETING_LAGS.items())}
FROM ({DECISION_STAGING_SQL}) d JOIN ({DECISION_FEATURES_SQL}) USING (economy_id, decision_date)
WINDOW w AS (PARTITION BY economy_id ORDER BY decision_date, decision_id)
"""


def decision_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label complete mart rows as raise, hold or cut, and quarantine rows with an unparseable rate change."""
    lake = create_lake_with_mart(spark, data_dir)
    mart_df = lake.decision_mart.read()
    training.quarantine_changes(lake, mart_df)
    return mart.training_set(mart_df).drop(*mart.METADATA_COLUMNS)


DECISION_TRAINING_SET_SQL = f"""
SELECT *, {direction_sql("rate_change")} AS direction
FROM (SELECT * REPLACE ({signed_number_sql("rate_change")} AS rate_change) FROM ({DECISION_MART_SQL}))
WHERE COLUMNS(*) IS NOT NULL
"""


def mart_incremental_refresh(
    spark: SparkSession, data_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Build the mart from data before `since`, refresh it incrementally, and tag each row with its change type."""
    lake = Lake.scratch(spark)
    decisions_df = staged(spark, data_dir)
    all_readings = readings(spark, data_dir)
    initial_inputs = decisions_df.where(
        F.col("decision_date") < since
    ), all_readings.where(F.col("snapshot_date") < since)
    gold.write_decision_mart(lake, *initial_inputs, refreshable=True)
    gold.refresh_decision_mart(lake, decisions_df, all_readings, since)
    return gold.diff_against_last_build(lake).drop(*mart.METADATA_COLUMNS)


_COMPARED = (*MEETING_FEATURES, *MEETING_LAGS)
MART_INCREMENTAL_REFRESH_SQL = f"""
WITH earlier_observations AS (SELECT * FROM observations WHERE snapshot_date < DATE '2025-01-01'),
first_build AS (
    WITH observations AS (SELECT * FROM earlier_observations)
    SELECT * FROM ({DECISION_MART_SQL}) WHERE decision_date < DATE '2025-01-01')
SELECT m.*,
       CASE WHEN b.decision_id IS NULL THEN 'inserted'
            WHEN {" OR ".join(f"m.{name} IS DISTINCT FROM b.{name}" for name in _COMPARED)} THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM ({DECISION_MART_SQL}) m LEFT JOIN first_build b ON m.decision_id = b.decision_id
"""


def mart_lost_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decisions missing from the mart, with each unmatched series and the reason."""
    return mart.find_unmatched_decisions(
        staged(spark, data_dir), readings(spark, data_dir)
    )


MART_LOST_DECISIONS_SQL = f"""
SELECT decision_id, economy_id, decision_date, series,
       CASE WHEN stored_rows IS NULL THEN 'no_series'
            WHEN first_day <= decision_date THEN 'incomplete' ELSE 'too_early' END AS reason
FROM (SELECT *, unnest([{sql_list(SERIES)}]) AS series FROM ({DECISION_STAGING_SQL}))
ANTI JOIN ({ASOF_JOIN_INNER_SQL}) USING (decision_id, series)
LEFT JOIN (SELECT economy_id, series, count(*) AS stored_rows, min({utc_day_sql("date_ns")}) AS first_day
           FROM observations GROUP BY ALL) USING (economy_id, series)
"""


def gold_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all views and both marts, and return the row count of each by name."""
    decisions_df = Inputs(spark, data_dir).table("rate_decisions")
    gold.build_gold_layer(
        Lake.scratch(spark),
        read_annual_indicators(spark, data_dir),
        readings(spark, data_dir),
        decisions_df,
    )
    return gold.count_model_rows(spark)


GOLD_BUILD_JOB_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS model_name, '{kind}' AS kind, count(*) AS row_count FROM ({query})"
    for name, kind, query in (
        ("stg_interest_rates", "view", "SELECT * FROM annual_indicators"),
        *(
            (
                f"stg_{name}",
                "view",
                f"SELECT * FROM observations WHERE series = '{name}'",
            )
            for name in SERIES
        ),
        ("stg_decisions", "view", DECISION_STAGING_SQL),
        ("int_features", "view", DECISION_FEATURES_SQL),
        ("mart_annual", "table", ANNUAL_MART_SQL),
        ("mart_decisions", "table", DECISION_MART_SQL),
    )
)


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared not-null checks and return their results."""
    return checks.run_checks(Inputs(spark, data_dir))


def _not_null_sql(source_name: str, rows: str, column: str) -> str:
    is_missing = (
        f"{column} IS NULL OR isnan({column})"
        if column.startswith("measure")
        else f"{column} IS NULL"
    )
    return f"""
SELECT '{source_name}' AS source_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) FILTER ({is_missing}) AS failures, failures = 0 AS passed
FROM {rows}
"""


SOURCE_CHECKS_SQL = " UNION ALL ".join(
    _not_null_sql(
        series_name or table,
        f"{table} WHERE series = '{series_name}'" if series_name else table,
        column,
    )
    for table, columns, series_names in checks.NOT_NULL_CHECKS
    for series_name in series_names or [None]
    for column in columns
)


def direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the annual and meeting labels."""
    annual_df = annual_wide(spark, data_dir).select(
        F.lit("annual").alias("flow"), "direction"
    )
    meetings_df = build_labelled_meetings(spark, data_dir).select(
        F.lit("meeting").alias("flow"), "direction"
    )
    return value_counts(annual_df.unionByName(meetings_df), ["flow"], "direction")


DIRECTION_COUNTS_SQL = f"""
SELECT flow, direction, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY flow) AS share,
       row_number() OVER (PARTITION BY flow ORDER BY count(*) DESC, direction)::INT AS place
FROM (SELECT 'annual' AS flow, direction FROM ({ANNUAL_WIDE_SQL})
      UNION ALL SELECT 'meeting', direction FROM ({DECISION_TRAINING_SET_SQL}))
WHERE direction IS NOT NULL
GROUP BY flow, direction
"""


def dashboard_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each economy's six latest feature values, formatted, with their deltas from the previous row."""
    return dashboard.conditions(
        create_lake_with_mart(spark, data_dir).decision_mart.read()
    )


def _two_decimals_sql(value: str) -> str:
    scaled = f"round(({value}) * 1e9)::HUGEINT"
    rounded_half_even = (
        f"(abs({scaled}) + 4999999 + abs({scaled}) // 10000000 % 2) // 10000000"
    )
    return f"(sign({scaled}) * ({rounded_half_even}) / 100)"


DASHBOARD_CONDITIONS_SQL = f"""
SELECT economy_id, feature, decision_date, current_value,
       {_two_decimals_sql("current_value - previous_value")} AS delta,
       printf('%.2f%%', {_two_decimals_sql("current_value")}) AS display
FROM (SELECT *, lead(current_value) OVER w AS previous_value
      FROM (SELECT economy_id, decision_date, decision_id, unnest([{sql_list(MEETING_FEATURES)}]) AS feature,
                   unnest([{", ".join(MEETING_FEATURES)}]) AS current_value
            FROM ({DECISION_MART_SQL}))
      WINDOW w AS (PARTITION BY economy_id, feature ORDER BY decision_date DESC, decision_id DESC)
      QUALIFY row_number() OVER w = 1)
"""


def dashboard_trends(
    spark: SparkSession, data_dir: str, since: date = dashboard.TRENDS_START_DATE
) -> DataFrame:
    """Return inflation, unemployment, growth and the cash rate for each meeting on or after `since`."""
    return dashboard.trends(
        create_lake_with_mart(spark, data_dir).decision_mart.read(), since
    )


DASHBOARD_TRENDS_SQL = f"""
SELECT decision_id, economy_id, decision_date,
       row_number() OVER (PARTITION BY economy_id ORDER BY decision_date, decision_id) - 1 AS point_no,
       trimmed_mean_yoy, unemployment_rate, gdp_growth, {signed_number_sql("cash_rate")} AS cash_rate
FROM ({DECISION_MART_SQL})
WHERE decision_date >= DATE '2020-01-01'
"""


def strict_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load and report acceptance, first invalid value and rows written per envelope and economy."""
    return strict.load(
        create_lake_with_mart(spark, data_dir),
        Inputs(spark, data_dir).table("indicator_envelopes"),
    )


STRICT_LOAD_JOB_SQL = f"""
WITH envelopes AS (
    SELECT * FROM indicator_envelopes
    QUALIFY envelope_id = max(envelope_id) OVER (PARTITION BY country_id, indicator_code, snapshot_date)),
checked AS (
    SELECT 'annual' AS flow, envelope_id AS unit_id, place - 1 AS place, r.date AS text,
           place IS NOT NULL AND NOT regexp_full_match(coalesce(r.date, ''), '[0-9]{{4}}') AS junk,
           place IS NOT NULL AS typed
    FROM envelopes
    LEFT JOIN (SELECT envelope_id, unnest(records) AS r, generate_subscripts(records, 1) AS place FROM envelopes)
    USING (envelope_id)
    UNION ALL
    SELECT 'meeting', economy_id, decision_id, rate_change,
           rate_change IS NOT NULL AND ({signed_number_sql("rate_change")}) IS NULL,
           decision_id IN (SELECT decision_id FROM ({DECISION_TRAINING_SET_SQL}))
    FROM ({DECISION_MART_SQL}))
SELECT flow, unit_id, NOT bool_or(junk) AS accepted, count(place) AS value_count, count(*) FILTER (junk) AS junk_count,
       min(place) FILTER (junk) AS junk_at, first(text ORDER BY place) FILTER (junk) AS junk_text,
       CASE WHEN bool_or(junk) THEN 0 ELSE count(*) FILTER (typed) END AS stored_rows
FROM checked
GROUP BY flow, unit_id
"""
