"""Materialize and cache intermediate results that are reused by several downstream steps."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ratecast.storage.parquet import overwrite


def get_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new path under the shared folder named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratecast-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to shared storage and read it back. The result has truncated lineage and survives executor loss."""
    return overwrite(df, get_scratch_dir(df.sparkSession, purpose))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Lost partitions are recomputed from lineage.

    The cache is populated eagerly, because concurrent readers would otherwise each compute `df`.
    """
    df.persist()
    try:
        df.select().write.format("noop").mode("overwrite").save()
        yield df
    finally:
        df.unpersist()
