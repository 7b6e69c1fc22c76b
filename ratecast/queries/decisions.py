"""Queries over the stored rate decisions."""

from pyspark.sql import DataFrame, SparkSession

from ratecast.jobs import feed, gold
from ratecast.lake import Lake
from ratecast.plans import decisions
from ratecast.queries.sql_fragments import (
    finite_sql,
    month_name_date_sql,
    number_sql,
    signed_number_sql,
)
from ratecast.sources.tables import Inputs

# Invalid date used as a sentinel for test rows.
TEST_DATE_TEXT = "99 May 2099"


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged decisions for use in downstream queries."""
    return decisions.stage_decisions(Inputs(spark, data_dir).table("rate_decisions"))


def decision_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decisions with parsed dates, quarantining rows without a valid date."""
    gold.quarantine_decisions(
        Lake.scratch(spark), Inputs(spark, data_dir).table("rate_decisions")
    )
    return staged(spark, data_dir)


DECISION_STAGING_SQL = f"""
SELECT * FROM (
    SELECT decision_id, economy_id, {month_name_date_sql("date_text")} AS decision_date,
           change_text AS rate_change, cash_rate_text AS cash_rate
    FROM rate_decisions)
WHERE decision_date IS NOT NULL
"""


def decision_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each economy's total and valid row counts, first date, high-water mark and count of rate ranges."""
    return decisions.coverage(Inputs(spark, data_dir).table("rate_decisions"))


DECISION_COVERAGE_SQL = f"""
SELECT economy_id, count(*) AS row_count, count(parsed) AS valid_count, min(parsed) AS first_date,
       max(parsed) AS high_water_mark, count(*) FILTER (contains(cash_rate_text, 'to')) AS range_count
FROM (SELECT *, {month_name_date_sql("date_text")} AS parsed FROM rate_decisions)
GROUP BY economy_id
"""


def decision_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each decision a zero-based index in date order, both globally and within its economy."""
    return decisions.ordinals(staged(spark, data_dir))


DECISION_ORDINALS_SQL = f"""
SELECT decision_id, economy_id, decision_date,
       row_number() OVER (ORDER BY decision_date, decision_id) - 1 AS global_index,
       row_number() OVER (PARTITION BY economy_id ORDER BY decision_date, decision_id) - 1 AS economy_index
FROM ({DECISION_STAGING_SQL})
"""


def decision_range_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quoted cash rate as a number; '10.00 to 10.50' becomes 10.25."""
    return decisions.parse_quoted_rates(Inputs(spark, data_dir).table("rate_decisions"))


DECISION_RANGE_MIDPOINTS_SQL = f"""
SELECT decision_id, economy_id, is_range,
       CASE WHEN NOT is_range THEN {number_sql("cash_rate_text")}
            WHEN len(ends) = 2 THEN ({number_sql("ends[1]")} + {number_sql("ends[2]")}) / 2 END AS cash_rate
FROM (SELECT *, coalesce(contains(cash_rate_text, 'to'), false) AS is_range,
             string_split(cash_rate_text, ' to ') AS ends
      FROM rate_decisions)
"""


def decision_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decisions with numeric rates and manual corrections applied."""
    return decisions.apply_manual_corrections(
        staged(spark, data_dir), Inputs(spark, data_dir).table("decision_fixes")
    )


DECISION_PATCH_SQL = f"""
SELECT decision_id, economy_id, decision_date,
       coalesce({finite_sql("f.rate_change")}, {signed_number_sql("d.rate_change")}) AS rate_change,
       coalesce({finite_sql("f.cash_rate")}, {signed_number_sql("d.cash_rate")}) AS cash_rate,
       f.fix_id IS NOT NULL AS patched
FROM ({DECISION_STAGING_SQL}) d
LEFT JOIN (SELECT * FROM decision_fixes
           QUALIFY fix_id = max(fix_id) OVER (PARTITION BY economy_id, decision_date)) f
USING (economy_id, decision_date)
"""


def decision_delete(
    spark: SparkSession, data_dir: str, date_text: str = TEST_DATE_TEXT
) -> DataFrame:
    """Delete rows that exactly match `date_text` from the decisions table and return the remaining rows."""
    lake = Lake.scratch(spark)
    history_df = Inputs(spark, data_dir).table("rate_decisions")
    feed.import_history(lake, history_df)
    feed.delete_decisions(lake, date_text)
    return lake.decisions.read().select(*history_df.columns)


DECISION_DELETE_SQL = (
    f"SELECT * FROM rate_decisions WHERE date_text IS DISTINCT FROM '{TEST_DATE_TEXT}'"
)
