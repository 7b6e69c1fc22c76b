"""Register stored tables in the Spark catalog. They are external tables, so the DDL here never modifies data files."""

import json

from pyspark.sql import SparkSession

from ratecast.storage import files
from ratecast.storage.buckets import BucketedTable
from ratecast.storage.tables import Table


def register_table(name: str, table: Table) -> None:
    """Register `table` in the catalog as `name`, first compacting it into a single directory if needed."""
    if len(table.live_folders()) != 1:
        table.compact()
    _point(table.spark, name, f"({table.schema}) USING parquet", *table.live_folders())


def register_bucketed_table(name: str, table: BucketedTable) -> None:
    """Register `table` in the catalog as `name`, with one partition per bucket."""
    _point(
        table.spark,
        name,
        f"({table.schema}, bucket int) USING parquet PARTITIONED BY (bucket)",
        table.path,
    )
    refresh_bucket_partitions(name, table)


def refresh_bucket_partitions(name: str, table: BucketedTable) -> None:
    """Sync the partitions of catalog table `name` with the current buckets, if it is registered for `table`."""
    spark = table.spark
    if not spark.catalog.tableExists(name):
        return
    (metadata_json,) = spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()
    if files.qualify_path(
        spark, json.loads(metadata_json)["location"]
    ) != files.qualify_path(spark, table.path):
        return
    registered_partitions = {
        partition for (partition,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    current_partitions = {
        f"bucket={bucket}": folders
        for bucket, folders in enumerate(table.folders())
        if folders
    }
    for partition, (folder,) in current_partitions.items():
        alter_clause = (
            f"PARTITION ({partition}) SET"
            if partition in registered_partitions
            else f"ADD PARTITION ({partition})"
        )
        spark.sql(
            f"ALTER TABLE {name} {alter_clause} LOCATION :folder",
            args={"folder": files.qualify_path(spark, folder)},
        )
    for partition in registered_partitions - current_partitions.keys():
        spark.sql(f"ALTER TABLE {name} DROP PARTITION ({partition})")


def _point(spark: SparkSession, name: str, table_ddl: str, folder: str) -> None:
    sql_args = {"folder": files.qualify_path(spark, folder)}
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {table_ddl} LOCATION :folder", args=sql_args
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION :folder", args=sql_args)
