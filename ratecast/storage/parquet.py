"""Helpers for plain Parquet directories, used for results that can always be rebuilt from their inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` and return a DataFrame that reads the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet_dirs(
    spark: SparkSession, schema: str, paths: Sequence[str]
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if `paths` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in `schema`, in order, and cast them to their declared types."""
    return df.select(
        *(
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        )
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema)
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    )
