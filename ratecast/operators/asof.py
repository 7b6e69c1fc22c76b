"""Point-in-time (as-of) joins that find the latest observation available on a given date.

Joining on `observed <= day` and ranking would pair every date with its whole history. Instead, both sides
are first aggregated to one row per key and date, and a single ordered pass forward-fills the best match of
every series. The aggregation happens before the shuffle, so however skewed a key is, the task that
processes it sees at most one row per calendar day.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratecast.operators.joins import lookup_join
from ratecast.operators.ordered import with_position
from ratecast.operators.slicing import Slicing

_HISTORY_BLOCK_ROWS = 256


class AsOfHistory(NamedTuple):
    """The right side of an as-of join.

    `offers` maps each output column, one per series, to an expression that gives a row's value, or null if
    the row is not a candidate. Use a struct to take several values, or nulls, from the same row. Among the
    candidates whose `visible_from` date is on or before the lookup date, the greatest by `order` is matched.

    By default, rows that become visible later are assumed to be greater by `order`. Set `out_of_order` when
    that may not hold, such as for a late revision of an earlier period.

    Set `daily` when `rows` is already aggregated to a few rows per key and date. It is then shuffled only
    once, by key.
    """

    rows: DataFrame
    visible_from: str
    order: Sequence[str]
    offers: Mapping[str, Column]
    out_of_order: bool = False
    daily: bool = False


def get_latest_as_of(
    dates_df: DataFrame,
    history: AsOfHistory,
    by: Sequence[str],
    on: str,
    count_column: str | None = None,
) -> DataFrame:
    """Return one row per distinct key `by` and date `on` in `dates_df`, with each series' as-of match or null.

    If `count_column` is given, it holds the number of rows in `dates_df` for that key and date.
    """
    daily_df = _aggregate_daily(dates_df, history, by, on)
    matches_df = daily_df.withColumns(
        _running_match_columns(history, Window.partitionBy(*by).orderBy(on))
    ).where(F.col("_asked") > 0)
    return (
        matches_df.withColumnRenamed("_asked", count_column)
        if count_column
        else matches_df.drop("_asked")
    )


def asof_join(
    df: DataFrame, history: AsOfHistory, by: Sequence[str], on: str, how: str = "left"
) -> DataFrame:
    """Join each series' as-of match to every row. An 'inner' join keeps only rows with a match in every series."""
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    matches_df = get_latest_as_of(df, history, by, on)
    if how == "inner":
        matches_df = matches_df.dropna(subset=list(history.offers))
    return lookup_join(df, matches_df, [*by, on], how)


def history_join(
    dates_df: DataFrame,
    history_df: DataFrame,
    order: Slicing,
    *,
    on: str,
    visible_from: str,
) -> DataFrame:
    """Join each distinct key and date to every history row visible by that date; `recency` 1 is the latest.

    `visible_from` must be non-decreasing in `order`. A running count gives the number of rows visible on each
    date, which is then joined only to the blocks containing those rows. The cost is therefore proportional to
    the output size, a long history is spread over many tasks, and the joined rows are never sorted.
    """
    by = list(order.by)
    history_dates_df = history_df.select(
        *by, F.col(visible_from).alias(on), F.lit(False).alias("_asked")
    )
    timeline_df = history_dates_df.unionByName(
        dates_df.select(*by, on, F.lit(True).alias("_asked"))
    )
    daily_df = timeline_df.groupBy(*by, on).agg(
        F.count_if(~F.col("_asked")).alias("_arrived"), F.max("_asked").alias("_asked")
    )
    cumulative_df = daily_df.withColumn(
        "_visible", F.sum("_arrived").over(Window.partitionBy(*by).orderBy(on))
    )
    block_ids = F.sequence(
        F.lit(0), F.floor((F.col("_visible") - 1) / _HISTORY_BLOCK_ROWS)
    )
    date_blocks_df = cumulative_df.where(
        F.col("_asked") & (F.col("_visible") > 0)
    ).select(*by, on, "_visible", F.explode(block_ids).alias("_block"))
    indexed_df = order.apply(history_df, partial(with_position, name="_position"))
    history_blocks_df = indexed_df.withColumn(
        "_block", F.floor(F.col("_position") / _HISTORY_BLOCK_ROWS)
    )
    joined_df = date_blocks_df.join(history_blocks_df, [*by, "_block"]).withColumn(
        "recency", F.col("_visible") - F.col("_position")
    )
    return joined_df.where(F.col("recency") > 0).drop("_block", "_visible", "_position")


def _aggregate_daily(
    dates_df: DataFrame, history: AsOfHistory, by: Sequence[str], on: str
) -> DataFrame:
    """Aggregate both sides by key and date into each series' best candidate and the `dates_df` row count, `_asked`."""
    candidates_df = _select_candidates(history, by, on)
    if history.daily:
        # Only `dates_df` can have an unbounded number of rows per key and date, so only it is pre-aggregated.
        date_counts_df = dates_df.groupBy(*by, on).agg(F.count("*").alias("_asked"))
        timeline_df = candidates_df.unionByName(
            date_counts_df, allowMissingColumns=True
        ).repartition(*by)
        lookup_count = F.zeroifnull(F.sum("_asked"))
    else:
        timeline_df = candidates_df.unionByName(
            dates_df.select(*by, on, F.lit(True).alias("_asked")),
            allowMissingColumns=True,
        )
        lookup_count = F.count("_asked")
    return timeline_df.groupBy(*by, on).agg(
        lookup_count.alias("_asked"), *_daily_max_aggregates(history)
    )


def _select_candidates(history: AsOfHistory, by: Sequence[str], on: str) -> DataFrame:
    """Select the key, order and value columns of rows with a non-null `visible_from` date, aliased to `on`."""
    value_columns = [
        expression.alias(name) for name, expression in history.offers.items()
    ]
    order_columns = [
        F.col(column).alias(name)
        for name, column in _alias_order_columns(history).items()
    ]
    return history.rows.where(F.col(history.visible_from).isNotNull()).select(
        *by, F.col(history.visible_from).alias(on), *order_columns, *value_columns
    )


def _alias_order_columns(history: AsOfHistory) -> dict[str, str]:
    """Map internal aliases to the order columns. Flat columns are cheaper to copy and shuffle than a nested struct."""
    return {f"_rank_{index}": column for index, column in enumerate(history.order)}


def _daily_max_aggregates(history: AsOfHistory) -> list[Column]:
    """Build aggregates for each series' greatest candidate, retaining the order columns only if `out_of_order`."""
    max_structs = {
        name: F.max(
            F.when(
                F.col(name).isNotNull(), F.struct(*_alias_order_columns(history), name)
            )
        )
        for name in history.offers
    }
    return [
        (max_struct if history.out_of_order else max_struct[name]).alias(name)
        for name, max_struct in max_structs.items()
    ]


def _running_match_columns(
    history: AsOfHistory, window: WindowSpec
) -> dict[str, Column]:
    """Build window expressions for each series' best candidate up to and including the current date."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if history.out_of_order:
        return {name: F.max(name).over(running_window)[name] for name in history.offers}
    return {
        name: F.last(name, ignorenulls=True).over(running_window)
        for name in history.offers
    }
