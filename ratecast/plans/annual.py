"""Annual indicators per country: the mart, its pivoted form and the annual training set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.labels import up_or_down
from ratecast.functions.numbers import is_finite
from ratecast.indicators import ANNUAL_INDICATORS, ANNUAL_LAGS
from ratecast.operators.ordered import RowOrder, with_lags
from ratecast.operators.reshape import pivot_wide

COUNTRY_YEAR_KEY = ("country_id", "obs_year")

_MART_COLUMNS = (
    "country_id",
    "country_name",
    "countryiso3code",
    "indicator_id",
    "indicator_name",
    "obs_year",
    "obs_value",
)
# After the pivot, each country has one row per year, regardless of how many versions were stored.
_YEAR_ORDER = RowOrder(["country_id"], ["obs_year"])


def build_annual_mart(
    indicators: DataFrame, country_name: str | None = None
) -> DataFrame:
    """Return the distinct finite observations, optionally filtered to an exact `country_name`."""
    if country_name is not None:
        indicators = indicators.where(F.col("country_name") == country_name)
    return (
        indicators.where(is_finite(F.col("obs_value")))
        .select(*_MART_COLUMNS)
        .distinct()
    )


def pivot_indicators(indicators: DataFrame) -> DataFrame:
    """Pivot to one row per country and year with each indicator's latest value, and add the lending rate change."""
    pivoted = pivot_wide(
        _filter_valid_observations(indicators),
        COUNTRY_YEAR_KEY,
        "indicator_id",
        "obs_value",
        ANNUAL_INDICATORS,
        prefer=["snapshot_date"],
    )
    return (
        with_lags(pivoted, _YEAR_ORDER, {"previous_rate": "lending_rate"})
        .withColumn(
            "lending_rate_change", F.col("lending_rate") - F.col("previous_rate")
        )
        .withColumn("direction", up_or_down(F.col("lending_rate_change")))
        .drop("previous_rate")
    )


def build_training_set(indicators: DataFrame) -> DataFrame:
    """Add lagged model features to the output of `pivot_indicators` and drop rows with missing values."""
    return with_lags(pivot_indicators(indicators), _YEAR_ORDER, ANNUAL_LAGS).dropna()


def find_revised_values(indicators: DataFrame) -> DataFrame:
    """Return the country, indicator and year combinations that have more than one distinct value."""
    key_cols = ("country_id", "indicator_id", "obs_year")
    versions = (
        _filter_valid_observations(indicators)
        .groupBy(*key_cols, "obs_value")
        .agg(F.count("*").alias("copies"), F.max("snapshot_date").alias("last_seen"))
    )
    version_stats = versions.groupBy(*key_cols).agg(
        F.count("*").alias("version_count"),
        F.sum("copies").alias("row_count"),
        F.min("obs_value").alias("min_value"),
        F.max("obs_value").alias("max_value"),
        F.max(F.struct("last_seen", "obs_value")).obs_value.alias("latest_value"),
    )
    return version_stats.where(F.col("version_count") > 1)


def _filter_valid_observations(indicators: DataFrame) -> DataFrame:
    return indicators.dropna(subset=[*COUNTRY_YEAR_KEY, "indicator_id"]).where(
        is_finite(F.col("obs_value"))
    )
