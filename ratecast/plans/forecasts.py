"""Comparison of logged forecasts with actual rate decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.labels import raise_hold_or_cut
from ratecast.functions.numbers import parse_signed
from ratecast.operators.joins import lookup_join
from ratecast.operators.ranking import latest_per_key
from ratecast.plans.decisions import MEETING_KEY


def join_actual_outcomes(forecast_log: DataFrame, staged: DataFrame) -> DataFrame:
    """Join forecasts to meeting outcomes, keeping rows with both a `predicted_direction` and an `actual_direction`.

    A meeting's outcome comes from its last stored decision, even if only an earlier one has a parseable rate change.
    """
    changes = staged.select(
        *MEETING_KEY, "decision_id", parse_signed(F.col("rate_change")).alias("change")
    )
    outcomes = latest_per_key(changes, MEETING_KEY, ["decision_id"]).select(
        "economy_id",
        F.col("decision_date").alias("meeting_date"),
        raise_hold_or_cut(F.col("change")).alias("actual_direction"),
    )
    forecasts = forecast_log.withColumnRenamed("forecast", "predicted_direction")
    return lookup_join(
        forecasts.where(F.col("predicted_direction").isNotNull()),
        outcomes.where(F.col("actual_direction").isNotNull()),
        ["economy_id", "meeting_date"],
    )
