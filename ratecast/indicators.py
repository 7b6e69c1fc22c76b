"""Definitions of the series, indicators and features used by the marts and models."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Measure:
    """A column in a statistical CSV file, defined by its zero-based index and output name."""

    cell: int
    name: str


MEASURE_COLUMNS = ("measure_1", "measure_2")

# Monthly and quarterly series, each mapped to its (measure_1, measure_2) columns.
SERIES = {
    "cpi": (Measure(10, "trimmed_mean_yoy"), Measure(20, "trimmed_mean_quarterly")),
    "labour_force": (Measure(10, "unemployed_%"), Measure(11, "unemployed_trend")),
    "commodity_prices": (Measure(1, "overall_AU$"), Measure(13, "bulk_AU$")),
    "government_expenditure": (
        Measure(2, "household_consump"),
        Measure(8, "government_spending"),
    ),
    "gdp": (Measure(2, "GDP_%"), Measure(11, "ratio_exp_to_imp")),
    "productivity": (
        Measure(1, "year_ended_wage_growth"),
        Measure(9, "year_ended_productivity_growth"),
    ),
}

# Monthly CPI is more timely than the quarterly index, but few economies publish it and no mart uses it.
MONTHLY_CPI_LAYOUT = {
    "monthly_cpi": (Measure(2, "inflation_yearly"), Measure(3, "inflation_monthly"))
}

# Extended layouts for exploratory analysis: commodity prices in two currencies and all monthly inflation measures.
WIDE_LAYOUTS = {
    "commodity_prices": (
        Measure(1, "overall_local"),
        Measure(3, "overall_usd"),
        Measure(13, "bulk_local"),
        Measure(15, "bulk_usd"),
    ),
    "monthly_cpi": (
        Measure(1, "cpi_index"),
        Measure(2, "yoy_inflation"),
        Measure(3, "monthly_change_original"),
        Measure(4, "monthly_change_seasonally_adjusted"),
    ),
}

# Maps annual indicator API codes to output column names.
ANNUAL_INDICATORS = {
    "FR.INR.LEND": "lending_rate",
    "FR.INR.RINR": "real_interest_rate",
    "FP.CPI.TOTL.ZG": "cpi_inflation",
    "NY.GDP.MKTP.KD.ZG": "gdp",
    "SP.POP.GROW": "population_growth",
    "SL.UEM.TOTL.ZS": "unemployment_rate",
}

# Maps the lag features of the annual models to their source columns.
ANNUAL_LAGS = {
    "cpi_lag1": "cpi_inflation",
    "gdp_lag1": "gdp",
    "pop_growth_lag1": "population_growth",
    "unemployment_lag1": "unemployment_rate",
}

# Features available as of a meeting. The meeting models use them lagged by one meeting.
MEETING_FEATURES = (
    "trimmed_mean_yoy",
    "unemployment_rate",
    "ratio_commodity",
    "gdp_growth",
    "government_spending",
    "year_ended_productivity_growth",
)
MEETING_LAGS = {f"{feature}_lag1": feature for feature in MEETING_FEATURES}
