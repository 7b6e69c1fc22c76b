"""Queries over the archive of monthly and quarterly observations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.indicators import MEASURE_COLUMNS
from ratecast.operators.statistics import compute_approx_quartiles, describe
from ratecast.plans import series
from ratecast.queries.sql_fragments import describe_sql, finite_sql, utc_day_sql
from ratecast.sources.tables import Inputs


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw observations table for downstream queries."""
    return Inputs(spark, data_dir).table("observations")


def series_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations to the latest version of each period."""
    return series.get_current_versions(observations(spark, data_dir))


SERIES_CURRENT_SQL = f"""
SELECT economy_id, series, date_ns, {utc_day_sql("date_ns")} AS obs_date, obs_id, snapshot_date,
       {finite_sql("measure_1")} AS measure_1, {finite_sql("measure_2")} AS measure_2
FROM observations
WHERE date_ns IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY economy_id, series, date_ns ORDER BY snapshot_date DESC, obs_id DESC) = 1
"""


def series_lag_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both measures for each period with their lag and first difference."""
    return series.compute_lags_and_differences(observations(spark, data_dir))


SERIES_LAG_DIFF_SQL = f"""
SELECT *, measure_1 - lag_1 AS diff_1, measure_2 - lag_2 AS diff_2
FROM (SELECT economy_id, series, date_ns, obs_date, measure_1, measure_2,
             lag(measure_1) OVER w AS lag_1, lag(measure_2) OVER w AS lag_2
      FROM ({SERIES_CURRENT_SQL})
      WINDOW w AS (PARTITION BY economy_id, series ORDER BY date_ns))
"""


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing measures, then backfill any remaining nulls."""
    return series.filled(observations(spark, data_dir))


SERIES_GAP_FILL_SQL = f"""
SELECT economy_id, series, date_ns, obs_date,
       coalesce(earlier_1, later_1) AS measure_1, coalesce(earlier_2, later_2) AS measure_2,
       CASE WHEN known.measure_1 IS NOT NULL THEN 'own' WHEN earlier_1 IS NOT NULL THEN 'forward'
            WHEN later_1 IS NOT NULL THEN 'backward' ELSE 'none' END AS fill_1,
       CASE WHEN known.measure_2 IS NOT NULL THEN 'own' WHEN earlier_2 IS NOT NULL THEN 'forward'
            WHEN later_2 IS NOT NULL THEN 'backward' ELSE 'none' END AS fill_2
FROM (SELECT *,
             last_value(measure_1 IGNORE NULLS) OVER up AS earlier_1,
             last_value(measure_2 IGNORE NULLS) OVER up AS earlier_2,
             last_value(measure_1 IGNORE NULLS) OVER down AS later_1,
             last_value(measure_2 IGNORE NULLS) OVER down AS later_2
      FROM ({SERIES_CURRENT_SQL})
      WINDOW up AS (PARTITION BY economy_id, series ORDER BY date_ns),
             down AS (PARTITION BY economy_id, series ORDER BY date_ns DESC)) known
"""


def commodity_growth(
    spark: SparkSession,
    data_dir: str,
    since: date = date(1990, 1, 1),
    periods: int = 12,
) -> DataFrame:
    """Compute the percentage change in overall and bulk commodity prices over `periods` observations."""
    return series.commodity_growth(observations(spark, data_dir), since, periods)


COMMODITY_GROWTH_SQL = f"""
SELECT economy_id, date_ns, obs_date,
       (measure_1 / nullif(last_value(measure_1 IGNORE NULLS) OVER w, 0) - 1) * 100 AS overall_growth,
       (measure_2 / nullif(last_value(measure_2 IGNORE NULLS) OVER w, 0) - 1) * 100 AS bulk_growth
FROM ({SERIES_CURRENT_SQL})
WHERE series = 'commodity_prices' AND obs_date >= DATE '1990-01-01'
WINDOW w AS (PARTITION BY economy_id ORDER BY date_ns ROWS BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING)
QUALIFY overall_growth IS NOT NULL AND bulk_growth IS NOT NULL
"""


def indicator_charts(
    spark: SparkSession,
    data_dir: str,
    since: date = date(1990, 1, 1),
    growth_periods: int = 12,
) -> DataFrame:
    """Build the data points for each economy's six long-run indicator charts."""
    return series.build_chart_points(
        observations(spark, data_dir), since, growth_periods
    )


INDICATOR_CHARTS_SQL = f"""
SELECT economy_id, series, date_ns, obs_date, line_name, if(measure = 1, measure_1, measure_2) AS line_value
FROM ({SERIES_CURRENT_SQL})
JOIN (VALUES ('cpi', 1, 'trimmed_mean_yoy'), ('gdp', 1, 'gdp_growth'),
             ('labour_force', 1, 'unemployment_rate'), ('labour_force', 2, 'unemployed_trend'),
             ('government_expenditure', 1, 'household_consump'), ('government_expenditure', 2, 'government_spending'),
             ('productivity', 1, 'year_ended_wage_growth'), ('productivity', 2, 'year_ended_productivity_growth')
     ) drawn (series, measure, line_name) USING (series)
WHERE obs_date >= DATE '1990-01-01'
QUALIFY bool_and(line_value IS NOT NULL) OVER (PARTITION BY economy_id, series, date_ns)
UNION ALL
SELECT economy_id, 'commodity_prices', date_ns, obs_date,
       unnest(['overall_growth', 'bulk_growth']), unnest([overall_growth, bulk_growth])
FROM ({COMMODITY_GROWTH_SQL})
"""


def series_head_tail(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first and last `rows` periods of each series as a preview."""
    return series.get_head_and_tail(observations(spark, data_dir), rows)


SERIES_HEAD_TAIL_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY economy_id, series ORDER BY date_ns) AS n,
           greatest(count(*) OVER (PARTITION BY economy_id, series) - 10, 0) AS before_tail
    FROM ({SERIES_CURRENT_SQL}))
SELECT economy_id, series, date_ns, obs_date, 'head' AS edge, n::INT AS place, measure_1, measure_2
FROM numbered WHERE n <= 10
UNION ALL
SELECT economy_id, series, date_ns, obs_date, 'tail', (n - before_tail)::INT, measure_1, measure_2
FROM numbered WHERE n > before_tail
"""


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, period count and date range of each series."""
    return series.coverage(observations(spark, data_dir))


SERIES_COVERAGE_SQL = f"""
SELECT economy_id, series, count(*) AS row_count, count(DISTINCT date_ns) AS period_count,
       min({utc_day_sql("date_ns")}) AS first_date, max({utc_day_sql("date_ns")}) AS last_date,
       max(snapshot_date) AS last_snapshot
FROM observations
GROUP BY economy_id, series
"""


def series_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each series was loaded in date order, and count rows dated earlier than their predecessor."""
    return series.check_load_order(observations(spark, data_dir))


SERIES_ORDER_CHECK_SQL = """
SELECT economy_id, series, count(*) AS row_count, count(*) - count(date_ns) AS undated_count,
       count(*) FILTER (date_ns < previous_ns) AS backward_steps,
       undated_count = 0 AND backward_steps = 0 AS is_monotonic
FROM (SELECT *, lag(date_ns IGNORE NULLS) OVER (PARTITION BY economy_id, series ORDER BY obs_id) AS previous_ns
      FROM observations)
GROUP BY economy_id, series
"""


def series_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of each series' current measures across all economies."""
    return describe(series_current(spark, data_dir), ["series"], MEASURE_COLUMNS)


SERIES_DESCRIBE_SQL = describe_sql(SERIES_CURRENT_SQL, "series", MEASURE_COLUMNS)


def series_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles by series and snapshot year in a single pass over all observations."""
    finite_df = series.with_finite_measures(observations(spark, data_dir))
    with_year_df = finite_df.withColumn("snapshot_year", F.year("snapshot_date"))
    return compute_approx_quartiles(
        with_year_df, ["series", "snapshot_year"], MEASURE_COLUMNS
    )
