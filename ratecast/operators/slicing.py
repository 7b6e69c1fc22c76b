"""Skew handling for window operations over groups of any size.

A window processes each group in a single task. Groups too large for that are separated out and
range-partitioned into consecutive slices. The boundaries come from a sample, so the slices stay balanced
even when rows are clustered in time. All other groups use a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.operators.balance import sample_for_splitting
from ratecast.operators.ordered import SLICE_COLUMN, RowOrder, join_per_slice

_MIN_SLICE_ROWS = 100_000


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries for the oversized groups of a table. `cuts` is None if no group is oversized.

    Boundaries never affect results, so those computed for one table can be reused for any table derived from it.
    """

    by: Sequence[str]
    columns: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def measure(
        cls, df: DataFrame, by: Sequence[str], columns: Sequence[str]
    ) -> "Slicing":
        """Compute slice boundaries on `columns` for each group. If `by` is empty, the table is one oversized group."""
        keyed_df = df.select(*by, F.struct(*columns).alias("_cut"))
        with sample_for_splitting(keyed_df, by, _MIN_SLICE_ROWS if by else 1) as sample:
            if sample is None:
                return cls(by, columns)
            row_number = F.row_number().over(Window.partitionBy(*by).orderBy("_cut"))
            marked_df = sample.rows.withColumn(
                "_cut", F.when(row_number % sample.per_piece == 0, F.col("_cut"))
            )
            boundaries_df = marked_df.groupBy(*by).agg(
                F.sort_array(F.collect_set("_cut")).alias("_cuts")
            )
            # Collect the boundaries (one per slice) so that every later scan and retry uses the same values.
            boundaries = boundaries_df.where(F.size("_cuts") > 0).toArrow()
        if not boundaries.num_rows:
            return cls(by, columns)
        max_boundary_count = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()
        return cls(
            by,
            columns,
            df.sparkSession.createDataFrame(boundaries, boundaries_df.schema),
            max_boundary_count,
        )

    def apply(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, RowOrder], DataFrame],
        preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply `transform`, one or more chained operators from `ordered`, to both unsliced and sliced groups.

        `preprocess` runs first and may reduce the rows within a group, for example by deduplicating versions.
        Unsliced groups need only one shuffle for both steps.
        """
        result_dfs = []
        if self.cuts is None or self.by:
            unsliced_df = (
                df
                if self.cuts is None
                else join_per_slice(df, self.cuts, self.by, "left_anti")
            )
            repartitioned_df = (
                unsliced_df.repartition(*self.by) if self.by else unsliced_df
            )
            result_dfs.append(
                transform(preprocess(repartitioned_df), RowOrder(self.by, self.columns))
            )
        if self.cuts is not None:
            oversized_df = (
                join_per_slice(df, self.cuts, self.by, "left_semi") if self.by else df
            )
            sliced_df = self.with_slice(preprocess(oversized_df))
            result_dfs.append(
                transform(sliced_df, RowOrder(self.by, self.columns, sliced=True)).drop(
                    SLICE_COLUMN
                )
            )
        return reduce(DataFrame.unionByName, result_dfs)

    def shrink_oversized(
        self, df: DataFrame, reducer: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `reducer` to the oversized groups only. All other rows pass through without a shuffle."""
        if self.cuts is None:
            return df
        if not self.by:
            return reducer(df)
        unsliced_df, oversized_df = (
            join_per_slice(df, self.cuts, self.by, how)
            for how in ("left_anti", "left_semi")
        )
        return unsliced_df.unionByName(reducer(oversized_df))

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Return the rows of the oversized groups with a slice number, found by binary search over the boundaries."""
        df = (
            join_per_slice(df, self.cuts, self.by, "inner")
            if self.by
            else df.withColumn("_cuts", self.cuts.scalar())
        )
        df = df.withColumn(SLICE_COLUMN, F.lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            is_after_boundary = F.get(
                "_cuts", F.col(SLICE_COLUMN) + (2**bit - 1)
            ) < F.struct(*self.columns)
            df = df.withColumn(
                SLICE_COLUMN,
                F.col(SLICE_COLUMN) + F.when(is_after_boundary, 2**bit).otherwise(0),
            )
        return df.drop("_cuts")
