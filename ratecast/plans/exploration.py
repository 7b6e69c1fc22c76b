"""Exploratory datasets: corrected decisions joined to all measures, with missing values preserved or filled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.numbers import finite
from ratecast.indicators import MEASURE_COLUMNS, SERIES
from ratecast.operators.asof import asof_join
from ratecast.operators.ordered import RowOrder, fill_gaps, with_position
from ratecast.operators.slicing import Slicing
from ratecast.plans.decisions import DECISION_KEY
from ratecast.plans.mart import Readings
from ratecast.storage.scratch import materialize

# Maps each column of the merged dataset to its source series and measure.
_SOURCE_MEASURES = {
    "trimmed_mean_yoy": "cpi.measure_1",
    "trimmed_mean_quarterly": "cpi.measure_2",
    "unemployment_rate": "labour_force.measure_1",
    "unemployed_trend": "labour_force.measure_2",
    "commodity_overall": "commodity_prices.measure_1",
    "commodity_bulk": "commodity_prices.measure_2",
    "household_consump": "government_expenditure.measure_1",
    "government_spending": "government_expenditure.measure_2",
    "year_ended_wage_growth": "productivity.measure_1",
    "year_ended_productivity_growth": "productivity.measure_2",
    "gdp_growth": "gdp.measure_1",
}

NUMERIC_COLUMNS = ("rate_change", "cash_rate", *_SOURCE_MEASURES)
CORRELATION_COLUMNS = (
    "trimmed_mean_yoy",
    "unemployment_rate",
    "commodity_overall",
    "household_consump",
    "year_ended_productivity_growth",
    "gdp_growth",
)


def merged(corrected_decisions: DataFrame, readings: Readings) -> DataFrame:
    """As-of join each decision to the latest row of every series. Nulls in that row are not forward-filled."""
    value_exprs = {
        name: F.when(F.col("series") == name, F.struct(*MEASURE_COLUMNS))
        for name in SERIES
    }
    history = readings.where(F.col("series").isin(*SERIES)).offering(value_exprs)
    joined = asof_join(corrected_decisions, history, ["economy_id"], "decision_date")
    measures = (
        finite(F.col(source)).alias(name) for name, source in _SOURCE_MEASURES.items()
    )
    return joined.select(*DECISION_KEY, "rate_change", "cash_rate", *measures)


def build_complete_dataset(merged_df: DataFrame, slicing: Slicing) -> DataFrame:
    """Return the rows with no missing values, numbered per economy.

    Wage growth has multi-year gaps, so the column is dropped first to avoid losing those rows. The short
    gaps in government spending are filled instead.
    """

    def fill_and_number(df: DataFrame, order: RowOrder) -> DataFrame:
        return with_position(
            fill_gaps(df, order, ["government_spending"]).dropna(), order, "row_index"
        )

    value_cols = [name for name in NUMERIC_COLUMNS if name != "year_ended_wage_growth"]
    projected = merged_df.select(*DECISION_KEY, *value_cols)
    if slicing.cuts is not None:
        # Sliced execution scans its input several times, so materialize it to avoid recomputing the join.
        projected = materialize(projected, "merged")
    return slicing.apply(projected, fill_and_number).select(
        *DECISION_KEY, "row_index", *value_cols
    )
