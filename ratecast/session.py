"""Helpers for configuring a Spark session, reading its parallelism and running independent actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_UNBOUNDED_LIMIT = str(2**31 - 1)
_narrow_lock = Lock()
_narrow_ref_counts: Counter[SparkSession] = Counter()
_narrow_scopes: dict[SparkSession, ExitStack] = {}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a Spark session for the jobs. The master and resource sizing come from `settings` or spark-submit."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Recording the Python call site of every expression makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return configure_session(
        SparkSession.builder.appName(name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys, keeping the last value. This is the only setting that results depend on."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the initial shuffle partition count and the default parallelism."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def scoped_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def narrow_rows(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches by row count only, for blocks that send only narrow rows to Python.

    With a byte limit, Spark recomputes the size of every column after each row, which costs several times as much as
    writing the row. The override is reference-counted: blocks may overlap across threads, and the last to exit
    restores the limit.
    """
    with _narrow_lock:
        if not _narrow_ref_counts[spark]:
            _narrow_scopes[spark] = ExitStack()
            _narrow_scopes[spark].enter_context(
                scoped_setting(spark, ARROW_BATCH_BYTES_KEY, _UNBOUNDED_LIMIT)
            )
        _narrow_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _narrow_lock:
            _narrow_ref_counts[spark] -= 1
            if not _narrow_ref_counts[spark]:
                del _narrow_ref_counts[spark]
                _narrow_scopes.pop(spark).close()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Exceptions are raised only after all actions have finished, so no writes are left running in the background.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
