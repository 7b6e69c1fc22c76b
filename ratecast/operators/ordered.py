"""Row positions, running totals, lags and gap filling over ordered groups.

Call these directly when group size is bounded, such as one row per year, and through `Slicing.apply`
otherwise. On sliced input the window runs per slice. The state carried between slices (row counts, last
values) is computed from one summary row per slice and broadcast-joined back. The number of slices is
capped, so the broadcast does not grow with the data.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratecast.operators.ranking import top_n_per_key
from ratecast.session import get_shuffle_parallelism

SLICE_COLUMN = "_slice"

_FRAME_THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)
_FRAME_BEFORE_CURRENT = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RowOrder:
    """A row ordering that partitions by `by` and sorts by `columns`, which must be unique within a group.

    `sliced` indicates that the rows have a slice number column, which is non-decreasing in the sort order.
    """

    by: Sequence[str]
    columns: Sequence[str]
    sliced: bool = False

    @property
    def slice_key(self) -> list[str]:
        """The columns that identify a slice. An unsliced group counts as a single slice."""
        return [*self.by, SLICE_COLUMN] if self.sliced else [*self.by]

    def rows_in_slice(self, sort: Callable[[str], Column] = F.asc) -> WindowSpec:
        """Return a window over the rows of each slice."""
        return Window.partitionBy(*self.slice_key).orderBy(*map(sort, self.columns))

    def slices_in_group(self, sort: Callable[[str], Column] = F.asc) -> WindowSpec:
        """Return a window over the slice summaries of each group."""
        return Window.partitionBy(*self.by).orderBy(sort(SLICE_COLUMN))


def with_running_total(
    df: DataFrame, order: RowOrder, name: str, amount: Column
) -> DataFrame:
    """Add the sum of `amount` over the preceding rows of the group, which is 0 for the first row."""
    local_total = F.coalesce(
        F.sum(amount).over(order.rows_in_slice().rowsBetween(*_FRAME_BEFORE_CURRENT)),
        F.lit(0),
    )
    if not order.sliced:
        return df.withColumn(name, local_total)
    totals_df = df.groupBy(*order.slice_key).agg(F.sum(amount).alias("_carry"))
    preceding_total = F.sum("_carry").over(
        order.slices_in_group().rowsBetween(*_FRAME_BEFORE_CURRENT)
    )
    return _with_slice_carry(
        df,
        order,
        totals_df.withColumn("_carry", preceding_total),
        {name: local_total + F.coalesce("_carry", F.lit(0))},
    )


def with_position(df: DataFrame, order: RowOrder, name: str) -> DataFrame:
    """Add each row's zero-based position in its group."""
    return with_running_total(df, order, name, F.lit(1))


def with_lags(
    df: DataFrame, order: RowOrder, lags: Mapping[str, str], offset: int = 1
) -> DataFrame:
    """For each `name: column` in `lags`, add the column's value from `offset` rows earlier in the group."""
    window = order.rows_in_slice()
    local_lags = {
        name: F.lag(column, offset).over(window) for name, column in lags.items()
    }
    if not order.sliced:
        return df.withColumns(local_lags)
    last_rows_df = top_n_per_key(
        df, order.slice_key, [*map(F.desc, order.columns)], offset, "_back"
    )
    tail = F.sort_array(
        F.collect_list(F.struct("_back", *dict.fromkeys(lags.values()))), asc=False
    )
    tails_df = last_rows_df.groupBy(*order.slice_key).agg(tail.alias("_carry"))
    # Every slice has at least one row, so the preceding `offset` slices are enough to cover the lag.
    preceding_tails = F.flatten(
        F.collect_list("_carry").over(order.slices_in_group().rowsBetween(-offset, -1))
    )
    carry_offset = offset + 1 - F.row_number().over(window)
    lag_columns = {
        name: F.when(
            carry_offset > 0, F.try_element_at("_carry", -carry_offset)[column]
        ).otherwise(local_lags[name])
        for name, column in lags.items()
    }
    return _with_slice_carry(
        df, order, tails_df.withColumn("_carry", preceding_tails), lag_columns
    )


def fill_forward(df: DataFrame, order: RowOrder, fills: Mapping[str, str]) -> DataFrame:
    """For each `name: column`, set `name` to the column with nulls replaced by the previous non-null value."""
    return _fill_nulls(
        df, order, {name: (column, F.asc) for name, column in fills.items()}
    )


def fill_backward(
    df: DataFrame, order: RowOrder, fills: Mapping[str, str]
) -> DataFrame:
    """For each `name: column`, set `name` to the column with nulls replaced by the next non-null value."""
    return _fill_nulls(
        df, order, {name: (column, F.desc) for name, column in fills.items()}
    )


def fill_gaps(df: DataFrame, order: RowOrder, columns: Sequence[str]) -> DataFrame:
    """Forward-fill each column, then backward-fill its leading nulls.

    `<column>_origin` records the source of each value: 'own', 'forward', 'backward' or 'none'.
    """
    fill_specs, output_columns = {}, {}
    for column in columns:
        sources = {
            "own": column,
            "forward": f"_earlier_{column}",
            "backward": f"_later_{column}",
        }
        fill_specs |= {
            sources["forward"]: (column, F.asc),
            sources["backward"]: (column, F.desc),
        }
        origins = (
            F.when(F.col(source).isNotNull(), origin)
            for origin, source in sources.items()
        )
        output_columns[f"{column}_origin"] = F.coalesce(*origins, F.lit("none"))
        output_columns[column] = F.coalesce(*sources.values())
    return (
        _fill_nulls(df, order, fill_specs).withColumns(output_columns).drop(*fill_specs)
    )


def join_per_slice(
    df: DataFrame, per_slice_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Broadcast-join a table with at most one row per slice. The join is null-safe, to match window partitioning."""
    key_aliases = {name: f"_twin_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        F.broadcast(per_slice_df.withColumnsRenamed(key_aliases)), join_conditions, how
    ).drop(*key_aliases.values())


def _fill_nulls(
    df: DataFrame, order: RowOrder, fill_specs: Mapping[str, tuple[str, Callable]]
) -> DataFrame:
    """For each `name: (column, sort)`, set `name` to the column's last non-null value so far in that sort direction."""
    local_fills = {
        name: F.last(column, ignorenulls=True).over(
            order.rows_in_slice(sort).rowsBetween(*_FRAME_THROUGH_CURRENT)
        )
        for name, (column, sort) in fill_specs.items()
    }
    if not order.sliced:
        return df.withColumns(local_fills)
    last_values, carry_values = [], []
    for name, (column, sort) in fill_specs.items():
        agg_fn = F.max_by if sort is F.asc else F.min_by
        last_values.append(
            agg_fn(
                column, F.when(F.col(column).isNotNull(), F.struct(*order.columns))
            ).alias(name)
        )
        preceding_slices = order.slices_in_group(sort).rowsBetween(
            *_FRAME_BEFORE_CURRENT
        )
        carry_values.append(
            F.last(name, ignorenulls=True).over(preceding_slices).alias(name)
        )
    summaries_df = df.groupBy(*order.slice_key).agg(*last_values)
    carry_df = summaries_df.select(
        *order.slice_key, F.struct(*carry_values).alias("_carry")
    )
    return _with_slice_carry(
        df,
        order,
        carry_df,
        {
            name: F.coalesce(local_fills[name], F.col("_carry")[name])
            for name in fill_specs
        },
    )


def _with_slice_carry(
    df: DataFrame, order: RowOrder, carry_df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Join each slice to its `_carry` value and compute `columns`, which may reference it."""
    # An explicit partition count stops adaptive query execution from coalescing the slices.
    repartitioned_df = df.repartition(
        get_shuffle_parallelism(df.sparkSession), *order.slice_key
    )
    return (
        join_per_slice(repartitioned_df, carry_df, order.slice_key, "left")
        .withColumns(columns)
        .drop("_carry")
    )
