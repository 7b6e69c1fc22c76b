"""As-of joins between decisions and individual series, used to audit the mart's matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.indicators import MEASURE_COLUMNS
from ratecast.operators.asof import AsOfHistory, asof_join, history_join
from ratecast.operators.reshape import stack_rows
from ratecast.operators.slicing import Slicing
from ratecast.operators.timelines import asof_join_per_series
from ratecast.plans.decisions import DECISION_KEY
from ratecast.plans.mart import Readings, is_complete
from ratecast.plans.series import get_current_versions, with_finite_measures


def join_latest_observation(
    staged: DataFrame, observations: DataFrame, series: str
) -> DataFrame:
    """Left join each decision to the latest observation of `series` as of its date, even if incomplete."""
    readings = Readings.from_observations(observations).where(F.col("series") == series)
    history = readings.offering(
        {"match": F.struct("obs_id", "date_ns", *MEASURE_COLUMNS)}
    )
    joined = asof_join(staged, history, ["economy_id"], "decision_date")
    return with_finite_measures(joined.select(*DECISION_KEY, "match.*"))


def latest_of_every_series(staged: DataFrame, observations: DataFrame) -> DataFrame:
    """Join each decision to the latest complete observation of every series that has one, and add its age in days."""
    readings = Readings.from_observations(observations).where(is_complete())
    history = readings.offering(
        {"match": F.struct("obs_id", "obs_date", *MEASURE_COLUMNS)}
    )
    return _asof_join_all_series(staged, history).select(
        *DECISION_KEY,
        "series",
        "match.obs_id",
        "match.obs_date",
        F.datediff("decision_date", "match.obs_date").alias("age_days"),
        "match.measure_1",
        "match.measure_2",
    )


def latest_as_known(staged: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare each `latest_of_every_series` match with the point-in-time match among rows published by the decision date."""
    readings = Readings.from_observations(observations).where(
        is_complete() & F.col("date_ns").isNotNull()
    )
    visibility_variants = [
        {"visible_from": F.col("obs_date"), "published": F.lit(False)},
        {
            "visible_from": F.greatest("obs_date", "snapshot_date"),
            "published": F.lit(True),
        },
    ]
    value_exprs = {
        "hindsight_obs_id": F.when(~F.col("published"), F.col("obs_id")),
        "known": F.when(
            F.col("published"), F.struct("obs_id", "obs_date", *MEASURE_COLUMNS)
        ),
    }
    stacked = readings.rows.select("*", stack_rows(visibility_variants))
    history = AsOfHistory(
        stacked, "visible_from", readings.order, value_exprs, out_of_order=True
    )
    return _asof_join_all_series(staged, history).select(
        *DECISION_KEY,
        "series",
        "hindsight_obs_id",
        F.col("known.obs_id").alias("known_obs_id"),
        F.col("known.obs_date").alias("known_date"),
        "known.measure_1",
        "known.measure_2",
        (~F.col("hindsight_obs_id").eqNullSafe(F.col("known.obs_id"))).alias(
            "uses_hindsight"
        ),
    )


def join_observation_history(
    staged: DataFrame, observations: DataFrame, series: str
) -> DataFrame:
    """Join each meeting to the current version of every period of `series` up to its date, numbered newest first."""
    series_observations = observations.where(F.col("series") == series)
    periods = get_current_versions(series_observations).select(
        "economy_id", "date_ns", "obs_date", *MEASURE_COLUMNS
    )
    slicing = Slicing.measure(series_observations, ["economy_id"], ["date_ns"])
    return history_join(
        staged, periods, slicing, on="decision_date", visible_from="obs_date"
    )


def _asof_join_all_series(staged: DataFrame, history: AsOfHistory) -> DataFrame:
    """Return one row per decision and series that has a match in `history` as of the decision date."""
    return asof_join_per_series(
        staged.select(*DECISION_KEY), history, ["economy_id"], "series", "decision_date"
    )
