"""As-of join against all series of a history at once, for results several times larger than the left side.

A candidate can match only if no higher-ranked one is visible on or before its date, which leaves at most one per
series and day. The scan prunes the rest and serializes the remainder per hash bucket in a compressed columnar format.
Each bucket is then cogrouped with its left rows and matched by binary search. As a result, the history is shuffled
once, Spark never sorts it row by row, and the output is not shuffled.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecast.functions.nulls import all_not_null
from ratecast.operators.asof import AsOfHistory
from ratecast.operators.balance import MIN_PARTITION_ROWS_KEY
from ratecast.session import get_shuffle_parallelism

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 32 << 20
_BUCKETS_PER_TASK = 8
_GROUP_ROWS = 50_000


def asof_join_per_series(
    df: DataFrame, history: AsOfHistory, by: Sequence[str], series_col: str, on: str
) -> DataFrame:
    """Return one row per input row and `series_col` value that has a match in `history` as of the date column `on`.

    The result has one column per entry in `history.offers`. Null join keys and dates never match.
    """
    spark = df.sparkSession
    offers = list(history.offers)
    rows_per_group = int(spark.conf.get(MIN_PARTITION_ROWS_KEY, str(_GROUP_ROWS)))
    valid_df = df.where(all_not_null([*by, on]))
    num_buckets = max(
        _BUCKETS_PER_TASK * get_shuffle_parallelism(spark),
        math.ceil(2 * valid_df.count() / _GROUP_ROWS),
    )
    join_keys = [F.col(name).cast(df.schema[name].dataType) for name in by]
    bucket = F.pmod(F.xxhash64(*join_keys), num_buckets).alias("_bucket")

    order_cols = (
        history.order
        if history.out_of_order
        else [history.visible_from, *history.order]
    )
    candidates = history.rows.where(all_not_null([*by, history.visible_from])).select(
        bucket,
        *join_keys,
        series_col,
        F.col(history.visible_from).alias("_day"),
        *(F.col(name).alias(f"_rank_{i}") for i, name in enumerate(order_cols)),
        *(expr.alias(name) for name, expr in history.offers.items()),
    )
    serialized = candidates.mapInArrow(
        partial(_serialize_candidates, [*by, series_col], offers),
        "_bucket long, offer string, steps binary",
    )

    # Salt skewed buckets: spread their left rows across salt values and replicate the candidates to each one.
    salt_counts = (
        df.where(all_not_null([*by, on]))
        .groupBy(bucket)
        .agg(F.ceil(F.count("*") / rows_per_group).alias("_shares"))
    )
    left, right = (
        side.join(F.broadcast(salt_counts), "_bucket")
        for side in (valid_df.select("*", bucket), serialized)
    )
    left = left.withColumn("_share", F.pmod(F.hash(*df.columns), F.col("_shares")))
    right = right.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    )
    left, right = (
        side.drop("_shares").groupBy("_bucket", "_share") for side in (left, right)
    )
    schema = StructType(
        [*df.schema, *candidates.select(series_col, *offers).schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: _match_bucket(
            left_table, right_table, by, series_col, on, offers, arrow_schema
        ),
        schema,
    )


def _serialize_candidates(
    key: Sequence[str], offers: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches(batches):
        for value_col in offers:
            candidates = chunk.drop_columns(
                [name for name in offers if name != value_col]
            ).filter(chunk[value_col].is_valid())
            if len(candidates):
                indices = _running_max_indices(candidates, key)
                indices = indices[
                    np.argsort(candidates["_bucket"].to_numpy()[indices], kind="stable")
                ]
                buckets, offsets, sizes = np.unique(
                    candidates["_bucket"].to_numpy()[indices], True, return_counts=True
                )
                pruned = candidates.drop_columns("_bucket").take(indices)
                payloads = [
                    _serialize_table(pruned.slice(offset, size))
                    for offset, size in zip(offsets, sizes)
                ]
                yield pa.record_batch(
                    {
                        "_bucket": buckets,
                        "offer": [value_col] * len(payloads),
                        "steps": payloads,
                    }
                )


def _match_bucket(
    left: pa.Table,
    serialized: pa.Table,
    by: Sequence[str],
    series_col: str,
    on: str,
    offers: Sequence[str],
    schema: pa.Schema,
) -> pa.Table:
    if not len(left) or not len(serialized):
        return schema.empty_table()
    tables = []
    for value_col in offers:
        if (
            payloads := serialized["steps"]
            .filter(pc.equal(serialized["offer"], value_col))
            .to_pylist()
        ):
            merged = []
            for chunk in _chunk_batches(
                batch for payload in payloads for batch in _deserialize_batches(payload)
            ):
                combined = pa.concat_tables([*merged, chunk])
                merged = [
                    combined.take(_running_max_indices(combined, [*by, series_col]))
                ]
            tables += merged
    candidates = pa.concat_tables(tables, promote_options="default")
    series_codes = _factorize_keys([candidates], [*by, series_col])
    key_codes = _factorize_keys([candidates, left], by)
    first_indices = np.unique(series_codes, return_index=True)[1]
    first_indices = first_indices[np.argsort(key_codes[first_indices])]
    low, high = (
        key_codes[first_indices].searchsorted(key_codes[len(candidates) :], side)
        for side in ("left", "right")
    )
    left_idx = np.repeat(np.arange(len(left)), high - low)
    series_idx = first_indices[
        np.arange(len(left_idx)) + (high - np.cumsum(high - low))[left_idx]
    ]

    sort_keys = (series_codes << 32) + _to_epoch_days(candidates["_day"])
    probe_keys = (series_codes[series_idx] << 32) + _to_epoch_days(left[on])[left_idx]
    value_arrays = []
    has_any_match = np.zeros(len(left_idx), np.bool_)
    for value_col in offers:
        if value_col not in candidates.column_names:
            value_arrays.append(pa.nulls(len(left_idx), schema.field(value_col).type))
            continue
        valid_idx = np.flatnonzero(candidates[value_col].is_valid())
        valid_idx = valid_idx[np.argsort(sort_keys[valid_idx])]
        match_idx = valid_idx[
            sort_keys[valid_idx].searchsorted(probe_keys, "right") - 1
        ]
        is_match = (series_codes[match_idx] == series_codes[series_idx]) & (
            sort_keys[match_idx] <= probe_keys
        )
        value_arrays.append(
            candidates[value_col].take(pa.array(match_idx, mask=~is_match))
        )
        has_any_match |= is_match
    columns = [
        *left.drop_columns(["_bucket", "_share"]).take(left_idx).columns,
        candidates[series_col].take(series_idx),
        *value_arrays,
    ]
    return pa.table(columns, schema.names).filter(has_any_match)


def _running_max_indices(candidates: pa.Table, key: Sequence[str]) -> np.ndarray:
    """Return the indices of candidates that become visible before every higher-ranked candidate with the same key."""
    series_codes = _factorize_keys([candidates], key)
    rank_arrays = []
    for name in candidates.column_names:
        if name.startswith("_rank_"):
            column = candidates[name]
            # Spark sorts NaN above all other numeric values.
            rank_arrays += (
                [pc.is_nan(column), column]
                if pa.types.is_floating(column.type)
                else [column]
            )
    sort_cols = [*map(str, range(len(rank_arrays) + 1))]
    rank_table = pa.table([series_codes, *rank_arrays], sort_cols).combine_chunks()
    sorted_idx = (
        pc.sort_indices(rank_table, [(name, "descending") for name in sort_cols])
        .to_numpy()
        .astype(np.int64)
    )
    series_day_keys = ((series_codes << 32) + _to_epoch_days(candidates["_day"]))[
        sorted_idx
    ]
    return sorted_idx[
        np.append(
            True, series_day_keys[1:] < np.minimum.accumulate(series_day_keys)[:-1]
        )
    ]


def _factorize_keys(tables: Sequence[pa.Table], key: Sequence[str]) -> np.ndarray:
    """Return an integer code for each row of the concatenated tables. Rows with equal keys get the same code."""
    codes = 0
    for name in key:
        values = pa.chunked_array(
            [chunk for table in tables for chunk in table[name].chunks]
        ).combine_chunks()
        combined_codes = (codes << 32) + values.dictionary_encode(
            "encode"
        ).indices.to_numpy().astype(np.int64)
        codes = (
            pa.array(combined_codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return codes


def _to_epoch_days(dates: pa.ChunkedArray) -> np.ndarray:
    return dates.cast(pa.int32()).to_numpy()


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream, pa.ipc.new_stream(
        stream, table.schema
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_batches(payload: bytes) -> Iterable[pa.RecordBatch]:
    return pa.ipc.open_stream(
        pa.CompressedInputStream(pa.BufferReader(payload), "zstd")
    )
