"""Import cleaned series written by pandas, handling nanosecond timestamps, index columns and unsafe column names."""

import re
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.dates import nanos_to_date
from ratecast.functions.numbers import is_finite
from ratecast.lake import Lake
from ratecast.operators.reshape import stack_rows, sanitise_column_names
from ratecast.session import run_concurrently, scoped_setting
from ratecast.storage import files

_INDEX_COLUMN_PATTERN = re.compile(r"__index_level_\d+__")


def import_series(lake: Lake, folder: str) -> dict[str, DataFrame]:
    """Import each subfolder (one per series) into `clean/legacy/<series>` and return the stored tables by name."""
    series_names = files.list_names(lake.spark, folder, "[!_.]*")
    if not series_names:
        raise FileNotFoundError(f"no series to import under {folder}")
    # Spark rejects nanosecond Parquet timestamps unless configured to read them as longs.
    with scoped_setting(lake.spark, "spark.sql.legacy.parquet.nanosAsLong", "true"):
        imported = run_concurrently(
            lake.spark,
            *(
                partial(_import_single_series, lake, folder, name)
                for name in series_names
            ),
        )
    return dict(zip(series_names, imported))


def summarise_import(imported: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, finite value count and date range per economy, series and measure."""
    return reduce(
        DataFrame.unionByName,
        (_summarise_series(name, df) for name, df in imported.items()),
    )


def _import_single_series(lake: Lake, folder: str, series: str) -> DataFrame:
    legacy_df = lake.spark.read.parquet(f"{folder}/{series}")
    renamed = sanitise_column_names(
        legacy_df.drop(*filter(_INDEX_COLUMN_PATTERN.fullmatch, legacy_df.columns))
    )
    return lake.save(
        f"clean/legacy/{series}",
        renamed.withColumn("date", nanos_to_date(F.col("date"))),
    )


def _summarise_series(series: str, df: DataFrame) -> DataFrame:
    measures = [name for name in df.columns if name not in ("economy_id", "date")]
    economy_stats = df.groupBy("economy_id").agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *(F.count_if(is_finite(F.col(name))).alias(name) for name in measures),
    )
    unpivoted_counts = stack_rows(
        [
            {"column_name": F.lit(name), "present_count": F.col(name)}
            for name in measures
        ]
    )
    return economy_stats.select(
        "*", F.lit(series).alias("series"), unpivoted_counts
    ).select(
        "economy_id",
        "series",
        "column_name",
        "row_count",
        "present_count",
        "first_date",
        "last_date",
    )
