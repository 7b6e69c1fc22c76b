"""Queries for exploratory analysis of decisions joined with indicators."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from ratecast.indicators import SERIES
from ratecast.jobs import reports
from ratecast.lake import Lake
from ratecast.operators.quality import find_missing_cells, profile_nulls
from ratecast.operators.statistics import compute_correlation_matrix
from ratecast.plans.decisions import DECISION_KEY
from ratecast.plans.exploration import CORRELATION_COLUMNS, NUMERIC_COLUMNS
from ratecast.queries.decisions import DECISION_PATCH_SQL
from ratecast.queries.series import SERIES_CURRENT_SQL
from ratecast.queries.sql_fragments import asof_joins_sql, sql_list
from ratecast.sources.tables import Inputs

_PROFILE_COLUMNS = ("decision_date", *NUMERIC_COLUMNS)


def exploration_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each corrected decision to the latest row of each of the six series, preserving nulls."""
    return reports.build_exploration_dataset(Inputs(spark, data_dir))


EXPLORATION_MERGE_SQL = f"""
WITH daily AS (
    SELECT * FROM ({SERIES_CURRENT_SQL})
    QUALIFY date_ns = max(date_ns) OVER (PARTITION BY economy_id, series, obs_date))
SELECT d.* EXCLUDE (patched),
       cpi.measure_1 AS trimmed_mean_yoy, cpi.measure_2 AS trimmed_mean_quarterly,
       labour_force.measure_1 AS unemployment_rate, labour_force.measure_2 AS unemployed_trend,
       commodity_prices.measure_1 AS commodity_overall, commodity_prices.measure_2 AS commodity_bulk,
       government_expenditure.measure_1 AS household_consump,
       government_expenditure.measure_2 AS government_spending,
       productivity.measure_1 AS year_ended_wage_growth,
       productivity.measure_2 AS year_ended_productivity_growth,
       gdp.measure_1 AS gdp_growth
FROM ({DECISION_PATCH_SQL}) d {asof_joins_sql(SERIES)}
"""
_CELLS_SQL = f"""
SELECT decision_id, economy_id, decision_date, unnest([{sql_list(_PROFILE_COLUMNS)}]) AS column_name,
       unnest([{", ".join(f"{name} IS NULL" for name in _PROFILE_COLUMNS)}]) AS missing
FROM ({EXPLORATION_MERGE_SQL})
"""


def exploration_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing values in the merged data by decision and column."""
    return find_missing_cells(
        exploration_merge(spark, data_dir), DECISION_KEY, NUMERIC_COLUMNS
    )


EXPLORATION_MISSING_CELLS_SQL = (
    f"SELECT * EXCLUDE (missing) FROM ({_CELLS_SQL}) WHERE missing"
)


def exploration_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and the latest date with a null for each economy and column of the merged data."""
    return profile_nulls(
        exploration_merge(spark, data_dir),
        ["economy_id"],
        _PROFILE_COLUMNS,
        "decision_date",
    )


EXPLORATION_NULL_PROFILE_SQL = f"""
SELECT economy_id, column_name, if(column_name = 'decision_date', 'date', 'double') AS data_type,
       count(*) FILTER (missing) AS missing_count, count(*) FILTER (NOT missing) AS present_count,
       max(decision_date) FILTER (missing) AS last_missing_date
FROM ({_CELLS_SQL})
GROUP BY economy_id, column_name
"""


def exploration_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the exploration dataset, with government spending imputed and incomplete rows dropped."""
    return reports.write_exploration_dataset(
        Lake.scratch(spark), Inputs(spark, data_dir)
    )


EXPLORATION_DATASET_SQL = f"""
WITH filled AS (
    SELECT * EXCLUDE (year_ended_wage_growth) REPLACE (coalesce(
        last_value(government_spending IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING),
        first_value(government_spending IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    ) AS government_spending)
    FROM ({EXPLORATION_MERGE_SQL})
    WINDOW w AS (PARTITION BY economy_id ORDER BY decision_date, decision_id))
SELECT decision_id, economy_id, decision_date,
       row_number() OVER (PARTITION BY economy_id ORDER BY decision_date, decision_id) - 1 AS row_index,
       * EXCLUDE (decision_id, economy_id, decision_date)
FROM filled
WHERE COLUMNS(*) IS NOT NULL
"""


def indicator_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of six indicators across each economy's meetings."""
    return compute_correlation_matrix(
        reports.exploration_dataset(Inputs(spark, data_dir)),
        ["economy_id"],
        CORRELATION_COLUMNS,
    )


_FIRSTS, _SECONDS = zip(*product(CORRELATION_COLUMNS, repeat=2))
INDICATOR_CORRELATION_SQL = f"""
SELECT economy_id, column_a, column_b, count(*) AS row_count,
       CASE WHEN count(DISTINCT a) > 1 AND count(DISTINCT b) > 1 THEN corr(a, b) END AS correlation
FROM (SELECT economy_id,
             unnest([{sql_list(_FIRSTS)}]) AS column_a, unnest([{", ".join(_FIRSTS)}]) AS a,
             unnest([{sql_list(_SECONDS)}]) AS column_b, unnest([{", ".join(_SECONDS)}]) AS b
      FROM ({EXPLORATION_DATASET_SQL}))
GROUP BY economy_id, column_a, column_b
"""
