"""Read downloaded files as binary rows, from a table or a drop folder.

Both readers return `file_id`, `economy_id`, `series`, `fetched_at`, `snapshot_date` and `content`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.storage import files
from ratecast.storage.parquet import create_empty_df
from ratecast.storage.snapshots import SNAPSHOT_DATE_COL, filter_by_snapshot_date

MANIFEST_SCHEMA = "file_name string, byte_count long, file_id long, economy_id long, series string, fetched_at timestamp_ntz"


def with_snapshot_date(downloads_df: DataFrame) -> DataFrame:
    """Add `snapshot_date`, the UTC date on which each download was fetched."""
    return downloads_df.withColumn(SNAPSHOT_DATE_COL, F.col("fetched_at").cast("date"))


def read_downloads_from_table(series_files: DataFrame) -> DataFrame:
    """Read downloads delivered as table rows, casting `csv_text` to binary `content`."""
    return (
        with_snapshot_date(series_files)
        .withColumn("content", F.col("csv_text").cast("binary"))
        .drop("csv_text")
    )


def read_downloads_from_folder(
    spark: SparkSession, folder: str, snapshot_date: date | None = None
) -> DataFrame:
    """Read downloads stored as `files/<day>/<file_name>` and listed in JSON Lines files under `manifest/`.

    The manifest provides each file's metadata and accounts for empty files, which Spark's file scan skips.
    The job fails if a file's size differs from the manifest; a missing file is treated as empty.
    """
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).json(
        f"{folder}/manifest", mode="FAILFAST"
    )
    expected_df = filter_by_snapshot_date(
        with_snapshot_date(manifest_df), snapshot_date
    )
    files_df = _read_binary_files(
        spark, f"{folder}/files/{snapshot_date or ''}"
    ).select(
        F.split_part("path", F.lit("/"), F.lit(-2))
        .try_cast("date")
        .alias(SNAPSHOT_DATE_COL),
        F.split_part("path", F.lit("/"), F.lit(-1)).alias("file_name"),
        "content",
    )
    content = F.coalesce("content", F.lit(b""))
    size_mismatch_error = F.raise_error(
        F.concat(F.lit("dropped file is missing or incomplete: "), "file_name")
    )
    validated_content = F.when(
        F.length(content) == F.col("byte_count"), content
    ).otherwise(size_mismatch_error)
    joined_df = expected_df.join(files_df, [SNAPSHOT_DATE_COL, "file_name"], "left")
    return joined_df.withColumn("content", validated_content).drop(
        "file_name", "byte_count"
    )


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    if not files.exists(spark, folder):
        return create_empty_df(spark, "path string, content binary")
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
