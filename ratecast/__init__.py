"""Macro-economic indicator marts and interest-rate forecasts on Apache Spark."""

__version__ = "0.1.0"
