"""Detect skewed groups that are too large for one task, and repartition small inputs that are costly to process."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.session import get_shuffle_parallelism
from ratecast.storage.scratch import cached

# A group is split only if its row count exceeds this setting, regardless of its share of the table.
MIN_PARTITION_ROWS_KEY = "spark.ratecast.minPieceRows"

_PARTITIONS_PER_TASK = 4
_TARGET_PARTITION_ROWS = 500_000
_MAX_PARTITIONS = 50_000
_SAMPLE_ROWS_PER_PARTITION = 40
_SEED = 7


class PartitionSample(NamedTuple):
    """A sample for choosing partition boundaries within groups, with one partition per `per_piece` sampled rows."""

    rows: DataFrame
    per_piece: int


@contextmanager
def sample_for_splitting(
    df: DataFrame, by: Sequence[str], min_rows: int
) -> Iterator[PartitionSample | None]:
    """Yield a sample of `df` if any group exceeds the target partition size, otherwise None.

    The sample has about 40 rows per partition, with at most 50,000 partitions regardless of the size of `df`.
    It affects only the partition boundaries, never the result. `min_rows` is the size below which splitting
    costs more than it saves; the session config can override it.

    The initial sample used to estimate group sizes stays on the executors and is downsampled to give this one.
    """
    min_rows = int(df.sparkSession.conf.get(MIN_PARTITION_ROWS_KEY, str(min_rows)))
    fraction = min(1.0, 100 / min_rows)
    with (
        cached(df.sample(fraction, _SEED)) if fraction < 1 else nullcontext(df)
    ) as sample_df:
        yield _downsample(sample_df, fraction, by, min_rows)


def _downsample(
    sample_df: DataFrame, fraction: float, by: Sequence[str], min_rows: int
) -> PartitionSample | None:
    total_rows, max_group_rows = (
        sample_df.groupBy(*by)
        .count()
        .agg(F.sum("count") / fraction, F.max("count") / fraction)
        .first()
    )
    if not total_rows:
        return None
    target_rows = min(
        total_rows
        / (_PARTITIONS_PER_TASK * get_shuffle_parallelism(sample_df.sparkSession)),
        _TARGET_PARTITION_ROWS,
    )
    partition_rows = max(target_rows, min_rows, total_rows / _MAX_PARTITIONS)
    if max_group_rows <= partition_rows:
        return None
    target_fraction = min(fraction, _SAMPLE_ROWS_PER_PARTITION / partition_rows)
    return PartitionSample(
        sample_df.sample(target_fraction / fraction, _SEED + 1),
        math.ceil(partition_rows * target_fraction),
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a document scan across all cores, since documents compress well but are costly to parse.

    A scan that already has enough partitions is returned unchanged, so large inputs are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
