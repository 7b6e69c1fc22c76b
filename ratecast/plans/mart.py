"""The decision mart: feature values as of each rate decision and the previous one."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.labels import raise_hold_or_cut
from ratecast.functions.nulls import all_not_null
from ratecast.functions.numbers import is_finite, parse_signed
from ratecast.indicators import MEASURE_COLUMNS, MEETING_LAGS, SERIES
from ratecast.operators.asof import AsOfHistory, get_latest_as_of
from ratecast.operators.joins import lookup_join
from ratecast.operators.ordered import (
    RowOrder,
    with_lags,
    with_position,
    with_running_total,
)
from ratecast.operators.ranking import latest_per_key
from ratecast.operators.reshape import (
    stack_rows,
    add_missing_columns,
    with_computed_once,
)
from ratecast.operators.slicing import Slicing
from ratecast.plans.decisions import DECISION_KEY, MEETING_KEY, get_arrival_order
from ratecast.plans.series import SERIES_KEY, VERSION_ORDER, with_obs_date

# Value columns hold a decision's rates and features; metadata columns hold its mart position and lineage.
MART_VALUE_COLUMNS = (
    "rate_change",
    "cash_rate",
    *(name for lag, feature in MEETING_LAGS.items() for name in (feature, lag)),
)
METADATA_COLUMNS = ("mart_index", "origin", "page_id")


class Readings(NamedTuple):
    """Rows of `economy_id`, `series`, `obs_date` and the measures. The row that sorts highest by `order` is the latest.

    `daily` indicates that each series has only a few rows per day. With one row per day, `order` may be empty.
    """

    rows: DataFrame
    order: Sequence[str]
    daily: bool = False

    @classmethod
    def from_observations(cls, observations: DataFrame) -> "Readings":
        """Create readings from stored observations, ordered by timestamp and then by version."""
        return cls(with_obs_date(observations), ("date_ns", *VERSION_ORDER))

    @classmethod
    def from_snapshot(cls, snapshot: DataFrame) -> "Readings":
        """Create readings from a cleaned, unversioned daily CSV snapshot. Duplicate dates resolve to the highest measures."""
        return cls(snapshot, ("obs_date", *MEASURE_COLUMNS))

    def where(self, condition: Column) -> "Readings":
        """Filter the readings by `condition`."""
        return self._replace(rows=self.rows.where(condition))

    def of_economies(self, economies: DataFrame) -> "Readings":
        """Filter the readings to those in `economies`, which must have one row per economy."""
        return self._replace(
            rows=lookup_join(self.rows, economies, ["economy_id"], "left_semi")
        )

    def offering(self, value_exprs: Mapping[str, Column]) -> AsOfHistory:
        """Build an as-of join history that outputs `value_exprs`, with each reading visible from its `obs_date`."""
        return AsOfHistory(
            self.rows, "obs_date", self.order, value_exprs, daily=self.daily
        )


def is_complete() -> Column:
    """Check whether both measures of a reading are finite."""
    return is_finite(F.col("measure_1")) & is_finite(F.col("measure_2"))


def is_mart_input() -> Column:
    """Check for a complete reading of one of the six series, so that an incomplete row never masks an older one."""
    return F.col("series").isin(*SERIES) & is_complete()


def is_match_candidate() -> Column:
    """Check whether a reading is a mart input and has an `obs_date` for the as-of join."""
    return is_mart_input() & F.col("obs_date").isNotNull()


def deduplicate_daily_readings(
    readings: Readings, within: Sequence[str] = (), *, mark_disputes: bool = False
) -> DataFrame:
    """Keep the latest match candidate for each economy, series and day.

    `within` lists additional partition columns, which must be functionally dependent on those three.
    With `mark_disputes`, `disputed` flags rows that tie on sort order with a reading that has different measures,
    which can happen when an ID is duplicated or missing.
    """
    candidates = readings.rows.where(is_match_candidate())
    dedup_key = [*within, *SERIES_KEY, "obs_date"]
    if mark_disputes:
        # Among readings that tie on sort order, the retained row has the highest measures and `rival` the lowest.
        reverse_tiebreak_key = F.struct(
            *readings.order, *(-F.col(name) for name in MEASURE_COLUMNS)
        )
        deduplicated = latest_per_key(
            candidates, dedup_key, readings.order, rival=F.max(reverse_tiebreak_key)
        )
        deduplicated = deduplicated.withColumn(
            "disputed", F.col("rival") != reverse_tiebreak_key
        ).drop("rival")
    else:
        deduplicated = latest_per_key(candidates, dedup_key, readings.order)
    return add_missing_columns(
        deduplicated, "date_ns long, obs_id long, disputed boolean"
    )


def get_features_as_of(
    decision_dates: DataFrame, readings: Readings, count: str | None = None
) -> DataFrame:
    """Return the six features and the number of matched series for each distinct economy and `decision_date`."""
    measure_1, measure_2 = map(F.col, MEASURE_COLUMNS)
    feature_sources = {
        "trimmed_mean_yoy": ("cpi", measure_1),
        "unemployment_rate": ("labour_force", measure_1),
        # Wrap the ratio in a struct so that a null from division by zero still counts as a match.
        "ratio_commodity": (
            "commodity_prices",
            F.struct(F.try_divide(measure_2, measure_1).alias("ratio")),
        ),
        "gdp_growth": ("gdp", measure_1),
        "government_spending": ("government_expenditure", measure_2),
        "year_ended_productivity_growth": ("productivity", measure_2),
    }
    value_exprs = {
        name: F.when(F.col("series") == series, value)
        for name, (series, value) in feature_sources.items()
    }
    history = readings.where(is_mart_input()).offering(value_exprs)
    return get_latest_as_of(
        decision_dates, history, ["economy_id"], "decision_date", count
    ).withColumns(
        {
            "matched_series": sum(
                F.isnotnull(name).cast("int") for name in feature_sources
            ),
            "ratio_commodity": F.col("ratio_commodity.ratio"),
        }
    )


def build_meeting_features(
    staged: DataFrame, readings: Readings, count: str | None = None
) -> DataFrame:
    """Return the features of each meeting that has a match in all six series."""
    features = get_features_as_of(staged, readings, count)
    return features.where(F.col("matched_series") == len(SERIES)).drop("matched_series")


def build_lagged_features(staged: DataFrame, readings: Readings) -> DataFrame:
    """Extend `build_meeting_features` with the previous meeting's features and each meeting's `first_index` in the mart."""
    date_order = RowOrder(["economy_id"], ["decision_date"])
    lagged = with_lags(
        build_meeting_features(staged, readings, count="repeats"),
        date_order,
        MEETING_LAGS,
    )
    return with_running_total(lagged, date_order, "first_index", F.col("repeats"))


def decision_mart(
    staged: DataFrame, readings: Readings, lagged_features: DataFrame | None = None
) -> DataFrame:
    """Return each decision that matches all six series, with every feature and its value in the previous mart row.

    `mart_index` numbers an economy's rows by date and then by arrival order. Lags and indices are computed per
    meeting, and an economy has at most one meeting per day. Only a meeting's first decision needs the previous
    meeting's values; for subsequent decisions, the previous row belongs to the same meeting.

    Pass `lagged_features` to reuse the result of `build_lagged_features` for the same inputs.
    """
    if lagged_features is None:
        lagged_features = build_lagged_features(staged, readings)
    arrival_slicing = Slicing.measure(staged, MEETING_KEY, get_arrival_order(staged))
    numbered = arrival_slicing.apply(staged, partial(with_position, name="repeat_no"))
    is_first = F.col("repeat_no") == 0
    lag_exprs = {
        lag: F.when(is_first, F.col(lag)).otherwise(F.col(feature))
        for lag, feature in MEETING_LAGS.items()
    }
    joined = numbered.join(lagged_features, list(MEETING_KEY))
    joined = joined.withColumns(
        {**lag_exprs, "mart_index": F.col("first_index") + F.col("repeat_no")}
    )
    return add_missing_columns(joined, "origin string, page_id long").select(
        *DECISION_KEY, *MART_VALUE_COLUMNS, *METADATA_COLUMNS
    )


def compute_source_digests(staged: DataFrame, new_readings: DataFrame) -> DataFrame:
    """Compute per-economy checksums of the `decisions` and new `readings`, to detect a change to any row."""

    def hash_rows(df: DataFrame, output_col: str) -> DataFrame:
        columns = sorted(df.columns)
        # xxhash64 skips nulls, so include a null indicator for each column.
        return df.select(
            "economy_id",
            F.xxhash64(*columns, *map(F.isnull, columns))
            .cast("decimal(28)")
            .alias(output_col),
        )

    row_hashes = hash_rows(staged, "decisions").unionByName(
        hash_rows(new_readings, "readings"), allowMissingColumns=True
    )
    return row_hashes.groupBy("economy_id").agg(
        F.sum("decisions").alias("decisions"), F.sum("readings").alias("readings")
    )


def training_set(mart: DataFrame) -> DataFrame:
    """Return the mart rows with no missing values, with a numeric `rate_change` and its `direction` label."""
    change = F.col("rate_change")
    parsed = with_computed_once(
        mart.where(all_not_null(MART_VALUE_COLUMNS)),
        {"rate_change": parse_signed(change)},
    )
    return parsed.where(change.isNotNull()).withColumn(
        "direction", raise_hold_or_cut(change)
    )


def has_unparseable_change() -> Column:
    """Check whether a mart row cannot be labelled because its `rate_change` is non-null but not numeric."""
    change = F.col("rate_change")
    return change.isNotNull() & parse_signed(change).isNull()


def find_unparseable_changes(mart: DataFrame) -> DataFrame:
    """Return the mart rows whose `rate_change` cannot be parsed."""
    return mart.where(has_unparseable_change()).select(*DECISION_KEY, "rate_change")


def find_unmatched_decisions(staged: DataFrame, readings: Readings) -> DataFrame:
    """Return the unmatched series and the reason for each decision that is missing from the mart.

    A series always matches from the date of its first complete reading, so one summary row per economy is enough.
    """

    def summarize_coverage(name: str) -> Column:
        is_target_series = F.col("series") == name
        return F.struct(
            F.bool_or(is_target_series).alias("stored"),
            F.min(F.when(is_target_series, F.col("obs_date"))).alias("dated_from"),
            F.min(F.when(is_target_series & is_complete(), F.col("obs_date"))).alias(
                "complete_from"
            ),
        )

    def get_unmatched_reason(coverage: Column) -> Column:
        decision_date = F.col("decision_date")
        return (
            F.when(coverage.complete_from <= decision_date, None)
            .when(coverage.dated_from <= decision_date, "incomplete")
            .when(coverage.stored, "too_early")
            .otherwise("no_series")
        )

    coverage_by_economy = readings.rows.groupBy("economy_id").agg(
        *(summarize_coverage(name).alias(name) for name in SERIES)
    )
    reasons = stack_rows(
        [
            {"series": F.lit(name), "reason": get_unmatched_reason(F.col(name))}
            for name in SERIES
        ]
    )
    decision_reasons = lookup_join(
        staged, coverage_by_economy, ["economy_id"], "left"
    ).select(*DECISION_KEY, reasons)
    return decision_reasons.where(F.col("reason").isNotNull())
