"""Queries over the stored annual indicators."""

from pyspark.sql import DataFrame, SparkSession

from ratecast.indicators import ANNUAL_INDICATORS, ANNUAL_LAGS
from ratecast.jobs import gold
from ratecast.lake import Lake
from ratecast.operators.statistics import describe_short_groups
from ratecast.plans import annual
from ratecast.queries.sql_fragments import describe_sql, sql_list
from ratecast.sources.tables import Inputs

_DESCRIBE_COLUMNS = (*ANNUAL_INDICATORS.values(), "lending_rate_change")


def read_annual_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annual indicators table for use in downstream queries."""
    return Inputs(spark, data_dir).table("annual_indicators")


def annual_mart(
    spark: SparkSession, data_dir: str, country_name: str | None = None
) -> DataFrame:
    """Write and return the annual mart of distinct finite observations, optionally filtered to one country."""
    return gold.store_annual_mart(
        Lake.scratch(spark), read_annual_indicators(spark, data_dir), country_name
    )


ANNUAL_MART_SQL = "SELECT DISTINCT * EXCLUDE (snapshot_date) FROM annual_indicators WHERE isfinite(obs_value)"


def annual_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the six indicators to one row per country and year, adding the lending rate change and direction."""
    return annual.pivot_indicators(read_annual_indicators(spark, data_dir))


_PIVOT_SQL = ", ".join(
    f"first(obs_value ORDER BY snapshot_date DESC, obs_value DESC) FILTER (indicator_id = '{code}') AS {name}"
    for code, name in ANNUAL_INDICATORS.items()
)
ANNUAL_WIDE_SQL = f"""
WITH pivoted AS (
    SELECT country_id, obs_year, {_PIVOT_SQL}
    FROM annual_indicators
    WHERE country_id IS NOT NULL AND obs_year IS NOT NULL AND isfinite(obs_value)
      AND indicator_id IN ({sql_list(ANNUAL_INDICATORS)})
    GROUP BY country_id, obs_year),
changes AS (
    SELECT *, lending_rate - lag(lending_rate) OVER (PARTITION BY country_id ORDER BY obs_year)
              AS lending_rate_change
    FROM pivoted)
SELECT *, CASE WHEN lending_rate_change > 0 THEN 'up' WHEN lending_rate_change <= 0 THEN 'down' END AS direction
FROM changes
"""


def annual_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the annual training set: country-year rows with four lag features and no nulls."""
    return annual.build_training_set(read_annual_indicators(spark, data_dir))


ANNUAL_FEATURES_SQL = f"""
SELECT * FROM (
    SELECT *, {", ".join(f"lag({column}) OVER w AS {lag}" for lag, column in ANNUAL_LAGS.items())}
    FROM ({ANNUAL_WIDE_SQL})
    WINDOW w AS (PARTITION BY country_id ORDER BY obs_year))
WHERE COLUMNS(*) IS NOT NULL
"""


def annual_pivot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country, indicator and year combinations with more than one distinct value."""
    return annual.find_revised_values(read_annual_indicators(spark, data_dir))


ANNUAL_PIVOT_CONFLICTS_SQL = """
SELECT country_id, indicator_id, obs_year, count(DISTINCT obs_value) AS version_count, count(*) AS row_count,
       min(obs_value) AS min_value, max(obs_value) AS max_value,
       first(obs_value ORDER BY snapshot_date DESC, obs_value DESC) AS latest_value
FROM annual_indicators
WHERE country_id IS NOT NULL AND indicator_id IS NOT NULL AND obs_year IS NOT NULL AND isfinite(obs_value)
GROUP BY country_id, indicator_id, obs_year
HAVING version_count > 1
"""


def annual_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each country's indicators and lending rate changes."""
    return describe_short_groups(
        annual_wide(spark, data_dir), ["country_id"], _DESCRIBE_COLUMNS
    )


ANNUAL_DESCRIBE_SQL = describe_sql(ANNUAL_WIDE_SQL, "country_id", _DESCRIBE_COLUMNS)
