"""Data quality checks for nulls, invalid values and missed deliveries."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.reshape import stack_rows


def profile_nulls(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], date_column: str
) -> DataFrame:
    """Return the data type, null and non-null counts, and latest date with a null for each group and column."""
    dtypes = dict(df.dtypes)
    aggregated_df = df.groupBy(*by).agg(
        F.count("*").alias("rows"),
        *(F.count(name).alias(f"present_{name}") for name in columns),
        *(
            F.max(F.when(F.col(name).isNull(), F.col(date_column))).alias(f"gap_{name}")
            for name in columns
        ),
    )
    profiles = [
        {
            "column_name": F.lit(name),
            "data_type": F.lit(dtypes[name]),
            "missing_count": F.col("rows") - F.col(f"present_{name}"),
            "present_count": F.col(f"present_{name}"),
            "last_missing_date": F.col(f"gap_{name}"),
        }
        for name in columns
    ]
    return aggregated_df.select(*by, stack_rows(profiles))


def find_missing_cells(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per null in `columns`, with the source row's `id_columns` and the `column_name`."""
    null_column_names = F.array(
        *(F.when(F.col(name).isNull(), name) for name in columns)
    )
    return df.select(
        *id_columns, F.explode(null_column_names).alias("column_name")
    ).where(F.col("column_name").isNotNull())


def run_not_null_checks(
    df: DataFrame, source_filters: Mapping[str, Column], columns: Sequence[str]
) -> DataFrame:
    """Count nulls and NaNs in `columns` for each source, given as a `name: condition` filter on `df`.

    All checks run in a single scan. Each check produces one row, and an empty source passes.
    """
    float_columns = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    is_missing = {
        name: (
            F.isnull(name) | F.isnan(name) if name in float_columns else F.isnull(name)
        )
        for name in columns
    }
    checks = [
        F.struct(
            F.lit(source).alias("source_name"),
            F.lit(name).alias("column_name"),
            F.count_if(in_source).alias("row_count"),
            F.count_if(in_source & is_missing[name]).alias("failures"),
        )
        for source, in_source in source_filters.items()
        for name in columns
    ]
    results_df = df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
    return results_df.withColumn("passed", F.col("failures") == 0)


def find_missing_items(
    df: DataFrame, by: Sequence[str], item_column: str, expected: Sequence[str]
) -> DataFrame:
    """Return one row per `expected` value missing from `item_column`, for each group present in `df`."""
    seen_df = df.groupBy(*by).agg(
        *(
            F.bool_or(F.col(item_column) == name).alias(f"seen_{i}")
            for i, name in enumerate(expected)
        )
    )
    missing_items = (
        F.when(~F.col(f"seen_{i}").eqNullSafe(True), name)
        for i, name in enumerate(expected)
    )
    exploded_df = seen_df.select(
        *by, F.explode(F.array(*missing_items)).alias("missing_item")
    )
    return exploded_df.where(F.col("missing_item").isNotNull())


def find_missed_deliveries(
    deliveries_df: DataFrame,
    entities_df: DataFrame,
    expected: Sequence[str],
    run_dates: Sequence[date],
) -> DataFrame:
    """Return one row per run date, `entity` and `expected` item that was not delivered on that date.

    `deliveries_df` has the columns `entity`, `item` and `day`. `last_landed` is the item's most recent earlier
    delivery date. `extent` is 'flow' if no expected item arrived on the run date, 'entity' if none arrived for
    that entity, and 'item' otherwise. Each entity is partially aggregated to one row before the shuffle.
    """
    days = sorted(set(run_dates))
    deliveries_df = deliveries_df.where(
        F.col("item").isin(*expected) & (F.col("day") <= days[-1])
    )
    active_days = {
        day
        for (day,) in deliveries_df.where(F.col("day").isin(days))
        .select("day")
        .distinct()
        .collect()
    }

    def build_item_status(day: date, item: str) -> Column:
        last_landed = F.max(
            F.when((F.col("item") == item) & (F.col("day") <= day), F.col("day"))
        )
        return F.struct(
            F.lit(item).alias("missing_item"), last_landed.alias("last_landed")
        )

    def build_day_status(day: date) -> Column:
        items = F.array(*(build_item_status(day, item) for item in expected))
        return F.struct(
            F.lit(day).alias("run_date"),
            F.lit(day in active_days).alias("active"),
            items.alias("items"),
        )

    combined_df = deliveries_df.unionByName(
        entities_df, allowMissingColumns=True
    ).where(F.col("entity").isNotNull())
    day_status_df = (
        combined_df.groupBy("entity")
        .agg(F.array(*map(build_day_status, days)).alias("days"))
        .select("entity", F.inline("days"))
    )
    has_delivery = F.exists(
        "items", lambda item: item.last_landed.eqNullSafe(F.col("run_date"))
    )
    extent = (
        F.when(~F.col("active"), "flow").when(has_delivery, "item").otherwise("entity")
    )
    item_status_df = day_status_df.select(
        "run_date", "entity", extent.alias("extent"), F.inline("items")
    )
    return item_status_df.where(~F.col("last_landed").eqNullSafe(F.col("run_date")))


def summarise_invalid_values(
    df: DataFrame,
    unit_column: str,
    position_column: str,
    text_column: str,
    is_invalid: Column,
) -> DataFrame:
    """Return the total and invalid value counts per `unit_id`, and the position and text of its first invalid value."""
    first_invalid = F.min(
        F.when(
            is_invalid,
            F.struct(
                F.col(position_column).cast("long").alias("at"),
                F.col(text_column).alias("text"),
            ),
        )
    )
    return df.groupBy(F.col(unit_column).alias("unit_id")).agg(
        F.count("*").alias("value_count"),
        F.count_if(is_invalid).alias("junk_count"),
        first_invalid["at"].alias("junk_at"),
        first_invalid["text"].alias("junk_text"),
    )
