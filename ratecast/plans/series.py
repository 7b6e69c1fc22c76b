"""Transformations for stored time series: deduplication, derived measures and data profiling."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.dates import date_to_nanos, nanos_to_date
from ratecast.functions.numbers import finite, percent_growth
from ratecast.indicators import MEASURE_COLUMNS
from ratecast.operators.ordered import RowOrder, fill_forward, fill_gaps, with_lags
from ratecast.operators.ranking import latest_per_key, last_n_per_key, top_n_per_key
from ratecast.operators.slicing import Slicing

SERIES_KEY = ("economy_id", "series")
PERIOD_KEY = (*SERIES_KEY, "date_ns")
# Order versions by snapshot date first, so a late-arriving older snapshot cannot override a newer one.
VERSION_ORDER = ("snapshot_date", "obs_id")

# Chart line names per series, for measure_1 and, where plotted, measure_2.
_CHART_LINES = {
    "cpi": ("trimmed_mean_yoy",),
    "labour_force": ("unemployment_rate", "unemployed_trend"),
    "government_expenditure": ("household_consump", "government_spending"),
    "gdp": ("gdp_growth",),
    "productivity": ("year_ended_wage_growth", "year_ended_productivity_growth"),
}


def with_obs_date(observations: DataFrame) -> DataFrame:
    """Add an `obs_date` column with the UTC date of each observation."""
    return observations.withColumn("obs_date", nanos_to_date(F.col("date_ns")))


def with_finite_measures(observations: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null."""
    return observations.withColumns(
        {name: finite(F.col(name)) for name in MEASURE_COLUMNS}
    )


def get_current_versions(observations: DataFrame) -> DataFrame:
    """Return the latest version of each dated period. Nulls are not filled from older versions."""
    latest_df = latest_per_key(
        observations.where(F.col("date_ns").isNotNull()), PERIOD_KEY, VERSION_ORDER
    )
    cleaned_df = with_finite_measures(with_obs_date(latest_df))
    return cleaned_df.select(
        *PERIOD_KEY, "obs_date", "obs_id", "snapshot_date", *MEASURE_COLUMNS
    )


def compute_lags_and_differences(observations: DataFrame) -> DataFrame:
    """Return the latest version of each period with lagged measures and period-over-period differences."""
    lags = {"lag_1": "measure_1", "lag_2": "measure_2"}
    return _apply_in_period_order(
        observations, partial(with_lags, lags=lags)
    ).withColumns(
        {
            "diff_1": F.col("measure_1") - F.col("lag_1"),
            "diff_2": F.col("measure_2") - F.col("lag_2"),
        }
    )


def filled(observations: DataFrame) -> DataFrame:
    """Fill missing measures in the latest version of each period and record the origin of each value."""
    return _apply_in_period_order(
        observations, partial(fill_gaps, columns=MEASURE_COLUMNS)
    ).withColumnsRenamed({"measure_1_origin": "fill_1", "measure_2_origin": "fill_2"})


def commodity_growth(observations: DataFrame, since: date, periods: int) -> DataFrame:
    """Compute the percent growth of both price indexes against their forward-filled values `periods` rows earlier."""

    def with_base_values(df: DataFrame, order: RowOrder) -> DataFrame:
        filled_df = fill_forward(
            df, order, {"known_1": "measure_1", "known_2": "measure_2"}
        )
        return with_lags(
            filled_df, order, {"base_1": "known_1", "base_2": "known_2"}, periods
        )

    prices_df = observations.where(
        (F.col("series") == "commodity_prices")
        & (F.col("date_ns") >= date_to_nanos(F.lit(since)))
    )
    growth_df = _apply_in_period_order(prices_df, with_base_values).select(
        "economy_id",
        "date_ns",
        "obs_date",
        percent_growth(F.col("measure_1"), F.col("base_1")).alias("overall_growth"),
        percent_growth(F.col("measure_2"), F.col("base_2")).alias("bulk_growth"),
    )
    return growth_df.dropna()


def build_chart_points(
    observations: DataFrame, since: date, growth_periods: int
) -> DataFrame:
    """Build long-format chart data for each series, dropping periods where any of the chart's lines is null.

    Commodity prices are plotted as growth rates because their levels are on a different scale.
    """
    chart_series_df = observations.where(
        F.col("series").isin(*_CHART_LINES)
        & (F.col("date_ns") >= date_to_nanos(F.lit(since)))
    )

    def build_line_map(columns: dict[str, str]) -> Column:
        return F.create_map(
            *(
                expr
                for line, column in columns.items()
                for expr in (F.lit(line), F.col(column))
            )
        )

    line_maps = (
        F.when(
            F.col("series") == name, build_line_map(dict(zip(lines, MEASURE_COLUMNS)))
        )
        for name, lines in _CHART_LINES.items()
    )
    levels_df = get_current_versions(chart_series_df).select(
        *PERIOD_KEY, "obs_date", F.coalesce(*line_maps).alias("lines")
    )
    growth_line_map = build_line_map(
        {"overall_growth": "overall_growth", "bulk_growth": "bulk_growth"}
    )
    growth_df = commodity_growth(observations, since, growth_periods).withColumns(
        {"series": F.lit("commodity_prices"), "lines": growth_line_map}
    )
    complete_df = levels_df.unionByName(growth_df.select(*levels_df.columns)).where(
        F.forall(F.map_values("lines"), F.isnotnull)
    )
    return complete_df.select(
        *PERIOD_KEY, "obs_date", F.explode("lines").alias("line_name", "line_value")
    )


def get_head_and_tail(observations: DataFrame, num_rows: int) -> DataFrame:
    """Return the first and last `num_rows` periods of each series, using the latest version of each period."""
    current_df = _get_current_values(observations)
    head_df = top_n_per_key(current_df, SERIES_KEY, ["date_ns"], num_rows).withColumn(
        "edge", F.lit("head")
    )
    tail_df = last_n_per_key(current_df, SERIES_KEY, ["date_ns"], num_rows).withColumn(
        "edge", F.lit("tail")
    )
    return head_df.unionByName(tail_df).select(
        *PERIOD_KEY, "obs_date", "edge", "place", *MEASURE_COLUMNS
    )


def coverage(observations: DataFrame) -> DataFrame:
    """Return the row count, period count, date range and latest snapshot date of each series."""
    return observations.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("date_ns").alias("period_count"),
        nanos_to_date(F.min("date_ns")).alias("first_date"),
        nanos_to_date(F.max("date_ns")).alias("last_date"),
        F.max("snapshot_date").alias("last_snapshot"),
    )


def check_load_order(observations: DataFrame) -> DataFrame:
    """Check whether the dates of each series are non-null and non-decreasing in load order."""
    # Partition rows with null dates separately, so each dated row is compared with the previous dated row.
    dates_df = observations.select(
        *SERIES_KEY, "obs_id", "date_ns", F.col("date_ns").isNull().alias("undated")
    )
    load_order = Slicing.measure(dates_df, [*SERIES_KEY, "undated"], ["obs_id"])
    return (
        load_order.apply(dates_df, partial(with_lags, lags={"previous_ns": "date_ns"}))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("undated").alias("undated_count"),
            F.count_if(F.col("date_ns") < F.col("previous_ns")).alias("backward_steps"),
        )
        .withColumn(
            "is_monotonic",
            (F.col("undated_count") == 0) & (F.col("backward_steps") == 0),
        )
    )


def deduplicate_snapshots(cleaned_df: DataFrame) -> DataFrame:
    """Deduplicate cleaned CSV rows by period, keeping the latest snapshot and breaking ties by the largest measures."""
    periods_df = cleaned_df.select(
        *SERIES_KEY,
        date_to_nanos(F.col("obs_date")).alias("date_ns"),
        "snapshot_date",
        *MEASURE_COLUMNS
    )
    return latest_per_key(
        periods_df.where(F.col("date_ns").isNotNull()),
        PERIOD_KEY,
        ["snapshot_date", *MEASURE_COLUMNS],
    )


def _get_current_values(observations: DataFrame) -> DataFrame:
    return get_current_versions(observations).drop(*VERSION_ORDER)


def _apply_in_period_order(
    observations: DataFrame, transform: Callable[[DataFrame, RowOrder], DataFrame]
) -> DataFrame:
    """Apply `transform` to the latest version of each period, partitioned by series and ordered by date."""
    return Slicing.measure(observations, SERIES_KEY, ["date_ns"]).apply(
        observations, transform, _get_current_values
    )
