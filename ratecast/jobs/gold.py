"""Gold layer: staging views, the feature view and the two marts."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.indicators import MEASURE_COLUMNS, MEETING_FEATURES, SERIES
from ratecast.lake import Lake
from ratecast.operators.joins import lookup_join, with_change_kind
from ratecast.operators.ordered import RowOrder, with_position
from ratecast.operators.ranking import latest_per_key
from ratecast.operators.reshape import sanitise_column_name
from ratecast.operators.slicing import Slicing
from ratecast.plans import annual, mart
from ratecast.plans.decisions import (
    DECISION_KEY,
    MEETING_KEY,
    find_invalid_dates,
    stage_decisions,
)
from ratecast.plans.mart import Readings
from ratecast.session import run_concurrently
from ratecast.storage import catalog

VIEWS = (
    "stg_interest_rates",
    *(f"stg_{name}" for name in SERIES),
    "stg_decisions",
    "int_features",
)
TABLES = ("mart_annual", "mart_decisions")


def build_gold_layer(
    lake: Lake,
    indicators: DataFrame,
    readings: Readings,
    decisions: DataFrame,
    country_name: str | None = None,
) -> None:
    """Create the temporary views, rebuild both marts and register them in the catalog.

    The join of meetings to readings is materialised once and shared by the feature view and the decision mart.
    """
    staged = stage_decisions(decisions)
    views = {
        "stg_interest_rates": indicators,
        **{f"stg_{name}": _select_staged_series(readings, name) for name in SERIES},
        "stg_decisions": staged,
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    run_concurrently(
        lake.spark,
        partial(store_annual_mart, lake, indicators, country_name),
        partial(_build_features_and_mart, lake, staged, readings),
        partial(quarantine_decisions, lake, decisions),
    )
    register_marts(lake)


def quarantine_decisions(lake: Lake, decisions: DataFrame) -> None:
    """Quarantine the decisions that staging drops for invalid dates, for manual review."""
    lake.save("quarantine/decisions", find_invalid_dates(decisions))


def store_annual_mart(
    lake: Lake, indicators: DataFrame, country_name: str | None = None
) -> DataFrame:
    """Overwrite the annual mart, optionally filtered to one country, and return the stored table."""
    lake.annual_mart.replace(annual.build_annual_mart(indicators, country_name))
    return lake.annual_mart.read()


def write_decision_mart(
    lake: Lake,
    staged: DataFrame,
    readings: Readings,
    *,
    refreshable: bool = False,
    meetings: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the decision mart and return the stored table. See `mart.decision_mart` for `meetings`.

    If `refreshable` is set or the mart has been refreshed before, also write the state for incremental refreshes.
    """
    refreshable = refreshable or lake.mart_digests.exists()
    mart_readings = _index_and_get_readings(lake, readings) if refreshable else readings
    lake.decision_mart.replace(mart.decision_mart(staged, mart_readings, meetings))
    catalog.refresh_bucket_partitions("mart_decisions", lake.decision_mart)
    if refreshable:
        lake.mart_digests.replace(
            mart.compute_source_digests(staged, readings.rows.limit(0))
        )
    return lake.decision_mart.read()


def index_readings(lake: Lake, readings: Readings, since: date | None = None) -> None:
    """Upsert snapshots from `since` onwards into the daily readings, or rebuild if `since` or the table is missing."""
    if since and lake.daily_readings.exists():
        _index_new_readings(lake, readings.where(F.col("snapshot_date") >= since))
    else:
        _index_all_readings(lake, readings)


def read_daily_readings(lake: Lake, economies: DataFrame) -> Readings:
    """Read the daily readings for `economies`, scanning only their buckets. Each economy must be listed once.

    The result may include superseded versions of a day. An as-of join ignores them, so no shuffle is spent on
    deduplicating first.
    """
    table = lake.daily_readings
    buckets = table.buckets_of(economies)
    order = table.precedence if table.has_versions(buckets) else ()
    return Readings(table.read_versions(buckets), order, daily=True).of_economies(
        economies
    )


def refresh_decision_mart(
    lake: Lake, staged: DataFrame, readings: Readings, since: date | None
) -> None:
    """Incrementally refresh the mart from `staged` and, if `since` is given, the snapshots from that date onwards.

    Only changed economies are recomputed, from their own buckets of the daily readings, and only their mart
    buckets are rewritten. Older snapshots are not read, unless the mart was not written as refreshable and so
    needs a full rebuild. If the job is interrupted, rerun it with the same `since`.
    """
    if not lake.mart_digests.exists():
        write_decision_mart(lake, staged, readings, refreshable=True)
        return
    table = lake.decision_mart
    new_readings = _index_new_readings(
        lake, readings.where(F.col("snapshot_date") >= F.lit(since))
    )
    digests = lake.save(
        "work/refresh/digests", mart.compute_source_digests(staged, new_readings)
    )
    # Comparing digests detects new, late-arriving and deleted decisions, and skips readings already applied.
    compared = digests.join(
        lake.mart_digests.read().toDF("economy_id", "built", "applied"),
        "economy_id",
        "full",
    )
    has_changes = ~F.equal_null("decisions", "built") | (
        F.isnotnull("readings") & ~F.equal_null("readings", "applied")
    )
    changed_economies = lake.save(
        "work/refresh/economies", compared.where(has_changes).select("economy_id")
    )
    if buckets := table.buckets_of(changed_economies):
        decisions = lake.save(
            "work/refresh/decisions",
            lookup_join(staged, changed_economies, ["economy_id"], "left_semi"),
        )
        unchanged_rows = lookup_join(
            table.read(buckets), changed_economies, ["economy_id"], "left_anti"
        )
        table.replace_buckets(
            buckets,
            unchanged_rows.unionByName(
                mart.decision_mart(
                    decisions, read_daily_readings(lake, changed_economies)
                )
            ),
        )
        catalog.refresh_bucket_partitions("mart_decisions", table)
        lake.mart_digests.replace(digests)


def diff_against_last_build(lake: Lake) -> DataFrame:
    """Return the stored mart with a `change_kind` column comparing each row's values with the last full build."""

    def with_row_key(df: DataFrame) -> DataFrame:
        # Decisions with a null id are keyed by their meeting and their position among its other null-id decisions.
        without_id = df.where(F.col("decision_id").isNull())
        numbered = with_position(
            without_id, RowOrder(MEETING_KEY, ["mart_index"]), "turn"
        )
        combined = df.where(F.col("decision_id").isNotNull()).unionByName(
            numbered, allowMissingColumns=True
        )
        return combined.withColumn("identity", F.struct(*DECISION_KEY, "turn")).drop(
            "turn"
        )

    baseline = with_row_key(lake.decision_mart.read_start()).select(
        "identity", *mart.MART_VALUE_COLUMNS
    )
    return with_change_kind(
        with_row_key(lake.decision_mart.read()), baseline, ["identity"]
    ).drop("identity")


def register_marts(lake: Lake) -> None:
    """Register both marts in the catalog. The decision mart's catalog table stays in sync with later writes."""
    catalog.register_table("mart_annual", lake.annual_mart)
    catalog.register_bucketed_table("mart_decisions", lake.decision_mart)


def count_model_rows(spark: SparkSession) -> DataFrame:
    """Return the row count of every gold view and table, queried by its registered name."""
    kinds = {**dict.fromkeys(VIEWS, "view"), **dict.fromkeys(TABLES, "table")}
    counts = (
        spark.table(name).agg(
            F.lit(name).alias("model_name"),
            F.lit(kind).alias("kind"),
            F.count("*").alias("row_count"),
        )
        for name, kind in kinds.items()
    )
    return reduce(DataFrame.unionByName, counts)


def _build_features_and_mart(lake: Lake, staged: DataFrame, readings: Readings) -> None:
    lake.meetings.replace(mart.build_lagged_features(staged, readings))
    meetings = lake.meetings.read()
    meetings.select(*MEETING_KEY, *MEETING_FEATURES).createOrReplaceTempView(
        "int_features"
    )
    write_decision_mart(lake, staged, readings, meetings=meetings)


def _index_and_get_readings(lake: Lake, readings: Readings) -> Readings:
    """Index all readings and return the daily readings, which yield the same features at lower cost.

    Fall back to `readings` if any day is flagged `disputed`: the join breaks such ties by the greatest feature
    value, so the daily readings could give different results.
    """
    index_readings(lake, readings)
    daily = lake.daily_readings.read()
    return (
        Readings(daily, order=(), daily=True)
        if daily.where("disputed").isEmpty()
        else readings
    )


def _index_all_readings(lake: Lake, readings: Readings) -> None:
    """Rebuild the daily readings, using a single shuffle for both deduplication and bucketing."""
    table = lake.daily_readings
    candidates = readings.rows.where(mart.is_match_candidate())
    # The shuffle sends all rows for a day to one task, so deduplicate skewed days beforehand.
    day_slicing = Slicing.measure(
        readings.rows.where(F.col("obs_date").isNotNull()), table.key, ["obs_date"]
    )
    rows = day_slicing.shrink_oversized(
        candidates, partial(latest_per_key, key=table.key, order=readings.order)
    )
    bucketed = Readings(table.gather(rows), readings.order)
    table.replace(
        mart.deduplicate_daily_readings(
            bucketed, within=["bucket"], mark_disputes=True
        ),
        gathered=True,
    )


def _index_new_readings(lake: Lake, new_readings: Readings) -> DataFrame:
    deduplicated = lake.save(
        "work/refresh/readings", mart.deduplicate_daily_readings(new_readings)
    )
    lake.daily_readings.merge(deduplicated)
    return deduplicated


def _select_staged_series(readings: Readings, series: str) -> DataFrame:
    renames = {
        column: sanitise_column_name(measure.name)
        for column, measure in zip(MEASURE_COLUMNS, SERIES[series])
    }
    return readings.rows.where(F.col("series") == series).withColumnsRenamed(renames)
