"""Summary statistics per group."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.operators.joins import lookup_join
from ratecast.operators.ordered import with_running_total
from ratecast.operators.reshape import stack_rows
from ratecast.operators.slicing import Slicing
from ratecast.session import scoped_setting
from ratecast.storage.scratch import materialize

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles per group.

    Spark's exact percentile holds all distinct values of a group in one task. To support groups of any size,
    this counts each distinct value first and locates the quartiles from the cumulative counts.
    The `by` columns must not contain nulls.
    """
    group_key = [*by, "column_name"]
    value = F.col("value")
    weight = F.col("weight")
    counts_df = (
        _unpivot_columns(df, by, columns)
        .groupBy(*group_key, value)
        .agg(F.count(value).alias("weight"))
    )
    counts_df = materialize(counts_df, "value-counts")
    totals_df = counts_df.groupBy(*group_key).agg(
        F.sum(weight).alias("value_count"),
        F.try_divide(F.sum(value * weight), F.sum(weight)).alias("mean_value"),
    )
    slicing = Slicing.measure(counts_df, group_key, ["value"])
    cumulative_df = slicing.apply(
        counts_df, partial(with_running_total, name="smaller", amount=weight)
    )
    n_minus_one = F.col("value_count") - 1

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("smaller") <= position, value))

    def quantile(probability: float) -> Column:
        position = n_minus_one * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    sum_of_squares = F.sum(weight * (value - F.col("mean_value")) ** 2)
    return (
        lookup_join(cumulative_df, totals_df, group_key)
        .groupBy(*group_key, "value_count", "mean_value")
        .agg(
            F.when(
                n_minus_one > 0, F.sqrt(F.try_divide(sum_of_squares, n_minus_one))
            ).alias("std_value"),
            F.min(value).alias("min_value"),
            *(
                quantile(probability).alias(name)
                for name, probability in _QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def describe_short_groups(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the `describe` statistics in one aggregation, for groups of bounded size such as one row per year."""
    quartiles = F.percentile("value", list(_QUARTILES.values()))
    return (
        _unpivot_columns(df, by, columns)
        .groupBy(*by, "column_name")
        .agg(
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            *_five_number_summary("value", quartiles),
        )
    )


def compute_approx_quartiles(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max per group, omitting all-null columns."""

    def build_profile(name: str) -> Column:
        quartiles = F.percentile_approx(
            name, list(_QUARTILES.values()), round(1 / rank_error)
        )
        name_and_count = F.lit(name).alias("column_name"), F.count(name).alias(
            "value_count"
        )
        return F.struct(*name_and_count, *_five_number_summary(name, quartiles))

    profiles_df = df.groupBy(*by).agg(
        F.array(*map(build_profile, columns)).alias("profiles")
    )
    # By default, a task with more than 128 groups falls back from hash-based to sort-based aggregation.
    with scoped_setting(
        df.sparkSession,
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
        "1024",
    ):
        return materialize(
            profiles_df.select(*by, F.inline("profiles")).where(
                F.col("value_count") > 0
            ),
            "quartiles",
        )


def compute_correlation_matrix(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of columns, excluding rows missing any of `columns`.

    The correlation is null if either column is constant.
    """

    def covariance_name(*pair: str) -> str:
        return "_with_".join(sorted(pair))

    complete_df = df.dropna(subset=list(columns))
    covariances_df = complete_df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        *((F.min(name) < F.max(name)).alias(f"{name}_varies") for name in columns),
        *(
            F.covar_pop(*pair).alias(covariance_name(*pair))
            for pair in combinations_with_replacement(columns, 2)
        ),
    )
    stddevs = {
        name: F.when(F.col(f"{name}_varies"), F.sqrt(covariance_name(name, name)))
        for name in columns
    }
    matrix_entries = [
        {
            "column_a": F.lit(a),
            "column_b": F.lit(b),
            "joint": F.col(covariance_name(a, b)),
            "apart": F.col(a) * F.col(b),
        }
        for a, b in product(columns, repeat=2)
    ]
    on_diagonal = (F.col("column_a") == F.col("column_b")) & F.col("apart").isNotNull()
    pearson = F.when(on_diagonal, 1.0).otherwise(F.try_divide("joint", "apart"))
    pairs_df = covariances_df.withColumns(stddevs).select(
        *by, "row_count", stack_rows(matrix_entries)
    )
    return pairs_df.select(
        *by, "column_a", "column_b", "row_count", pearson.alias("correlation")
    )


def value_counts(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return the count, share and rank of each non-null value of a low-cardinality column within each group."""
    counts_df = (
        df.where(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("row_count"))
    )
    window = Window.partitionBy(*by)
    return counts_df.withColumns(
        {
            "share": F.col("row_count") / F.sum("row_count").over(window),
            "place": F.row_number().over(window.orderBy(F.desc("row_count"), column)),
        }
    )


def _unpivot_columns(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.unpivot(list(by), list(columns), "column_name", "value")


def _five_number_summary(column: str, quartiles: Column) -> list[Column]:
    quartile_columns = (
        F.get(quartiles, i).alias(name) for i, name in enumerate(_QUARTILES)
    )
    return [
        F.min(column).alias("min_value"),
        *quartile_columns,
        F.max(column).alias("max_value"),
    ]
