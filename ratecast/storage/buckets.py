"""Tables hash-bucketed on one column, so that a small update reads and writes only the affected buckets.

Each write goes to an unreferenced directory, `write-<n>/bucket=<b>/`. It is committed by atomically replacing a small
manifest that lists the writes in each bucket. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators.joins import with_change_kind
from ratecast.operators.ranking import latest_per_key
from ratecast.storage import files
from ratecast.storage.parquet import conform_to_schema, read_parquet_dirs
from ratecast.storage.tables import AtomicDirectory

# Number of buckets used when a table is fully overwritten. Aim for about 1 GB per bucket.
BUCKET_COUNT_CONF = "spark.ratecast.buckets"

# Compact a bucket once its delta writes exceed this fraction of its base size, or reach this count.
_MAX_PENDING_RATIO = 0.5
_MAX_PENDING_WRITES = 32


@dataclass
class _BucketManifest:
    """Manifest of each bucket's `[write_id, size_bytes]` entries, oldest first.

    `start` is the write ID of the last full overwrite. Writes in `retired` are retained for readers that started
    before the last rewrite. Write IDs are reused, so each row stores the `version` to establish write order.
    """

    buckets: list[list[list[int]]]
    start: int | None = None
    retired: list[int] = field(default_factory=list)
    version: int = 0

    def live_writes(self) -> set[int]:
        return {write_id for bucket in self.buckets for write_id, _ in bucket}

    def free_write(self) -> int:
        used_ids = {*self.live_writes(), *self.retired, self.start}
        return next(write_id for write_id in count() if write_id not in used_ids)


@dataclass(frozen=True)
class BucketedTable:
    """A table with a declared schema, bucketed by the integer column `by`. It reads as empty until its first write."""

    spark: SparkSession
    path: str
    schema: str
    by: str

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._layouts.exists()

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the sorted IDs of the buckets that the `by` values in `df` hash to."""
        buckets_df = df.select(self._bucket(len(self._layout().buckets))).distinct()
        return sorted(row.bucket for row in buckets_df.collect())

    def folders(self) -> list[list[str]]:
        """Return the data directories of each bucket, oldest first."""
        manifest = self._layout()
        return [
            self._folders(manifest, [bucket]) for bucket in range(len(manifest.buckets))
        ]

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets (default: all). The result stays valid through at most one subsequent rewrite."""
        manifest = self._layout()
        return self._read(
            manifest, range(len(manifest.buckets)) if buckets is None else buckets
        )

    def read_start(self) -> DataFrame:
        """Read the baseline written by the last `replace`, which later updates retain for change detection."""
        baseline_dir = f"{self.path}/write-{self._layout().start}"
        bucket_dirs = [
            f"{baseline_dir}/{name}"
            for name in files.list_names(self.spark, baseline_dir, "bucket=*")
        ]
        return read_parquet_dirs(self.spark, self.schema, bucket_dirs)

    def replace(self, df: DataFrame, *, gathered: bool = False) -> None:
        """Overwrite the table with `df`, which may itself be derived from this table.

        Set `gathered` if `df` was partitioned by `UpsertTable.gather`, to reuse its `bucket` column and skip the shuffle.
        """
        previous_manifest = self._layout()
        manifest = self._empty_layout()
        manifest.start, manifest.retired = previous_manifest.free_write(), sorted(
            previous_manifest.live_writes()
        )
        self._write(df, manifest, manifest.start, gathered)
        self._commit(manifest)

    def replace_buckets(self, buckets: Collection[int], df: DataFrame) -> None:
        """Overwrite the given buckets with `df`. Every row must hash to one of them."""
        manifest = self._layout()
        write_id, manifest.retired = manifest.free_write(), sorted(
            manifest.live_writes()
        )
        for bucket in buckets:
            manifest.buckets[bucket] = []
        if unexpected_buckets := set(self._write(df, manifest, write_id)) - set(
            buckets
        ):
            raise ValueError(
                f"rows belong in buckets that are not being replaced: {sorted(unexpected_buckets)}"
            )
        self._commit(manifest)

    @property
    def _layouts(self) -> AtomicDirectory:
        return AtomicDirectory(self.spark, f"{self.path}/_layout")

    def _empty_layout(self) -> _BucketManifest:
        return _BucketManifest(
            [[] for _ in range(int(self.spark.conf.get(BUCKET_COUNT_CONF, "16")))]
        )

    def _layout(self) -> _BucketManifest:
        if not self.exists():
            return self._empty_layout()
        return _BucketManifest(
            **json.loads(files.read_text(self.spark, self._layouts.current_copy()))
        )

    def _commit(self, manifest: _BucketManifest) -> None:
        self._layouts.replace_with(
            lambda path: files.write_text(
                self.spark, path, json.dumps(asdict(manifest))
            )
        )

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.by).cast("long")), buckets).alias("bucket")

    def _folders(self, manifest: _BucketManifest, buckets: Iterable[int]) -> list[str]:
        return [
            f"{self.path}/write-{write_id}/bucket={n}"
            for n in buckets
            for write_id, _ in manifest.buckets[n]
        ]

    def _read(self, manifest: _BucketManifest, buckets: Collection[int]) -> DataFrame:
        return read_parquet_dirs(
            self.spark, self.schema, self._folders(manifest, buckets)
        )

    def _write(
        self,
        df: DataFrame,
        manifest: _BucketManifest,
        write_id: int,
        gathered: bool = False,
    ) -> list[int]:
        """Write `df`, append the write to its buckets in `manifest`, and return the IDs of those buckets."""
        write_dir = f"{self.path}/write-{write_id}"
        manifest.version += 1
        version_col = F.lit(manifest.version).cast("long").alias("_version")
        bucket_col = self._bucket(len(manifest.buckets))
        if gathered:
            output_df = conform_to_schema(df, f"{self.schema}, bucket long").select(
                "*", version_col
            )
        else:
            output_df = (
                conform_to_schema(df, self.schema)
                .select("*", version_col, bucket_col)
                .hint("rebalance", "bucket")
            )
        output_df.write.partitionBy("bucket").option(
            "partitionOverwriteMode", "static"
        ).mode("overwrite").parquet(write_dir)
        written_buckets = [
            int(name.removeprefix("bucket="))
            for name in files.list_names(self.spark, write_dir, "bucket=*")
        ]
        for bucket in written_buckets:
            manifest.buckets[bucket].append(
                [
                    write_id,
                    files.get_dir_size(self.spark, f"{write_dir}/bucket={bucket}"),
                ]
            )
        return written_buckets


@dataclass(frozen=True)
class UpsertTable(BucketedTable):
    """A merge-on-read table with one row per `key`, which must include `by`.

    Each merge writes only a delta. Reads deduplicate by highest `precedence`, breaking ties by latest merge.
    A bucket is compacted when its deltas grow large relative to its base, which bounds write amplification.
    """

    key: tuple[str, ...]
    precedence: tuple[str, ...] = ()

    def gather(self, df: DataFrame) -> DataFrame:
        """Add the `bucket` that `replace` would assign to each row, and range-partition by bucket and key.

        The result can be grouped by both and written without another shuffle. Each task writes to few buckets, and
        a skewed `by` value is spread across tasks by the remaining key columns.
        """
        bucket_col = self._bucket(len(self._empty_layout().buckets))
        return df.withColumn("bucket", bucket_col).repartitionByRange(
            "bucket", *self.key
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert `updates_df`, which must have at most one row per key. This operation is idempotent."""
        manifest = self._layout()
        if written_buckets := self._write(updates_df, manifest, manifest.free_write()):
            self._commit(manifest)
        if buckets_to_compact := [
            bucket
            for bucket in written_buckets
            if _needs_compacting(manifest.buckets[bucket])
        ]:
            self.compact(buckets_to_compact)

    def compact(self, buckets: Collection[int] | None = None) -> None:
        """Rewrite the given buckets (default: all) with their deltas applied. Read results are unchanged."""
        buckets = range(len(self._layout().buckets)) if buckets is None else buckets
        self.replace_buckets(buckets, self.read(buckets))

    def has_versions(self, buckets: Collection[int]) -> bool:
        """Return whether any of the buckets has deltas, in which case `read_versions` may return duplicate keys."""
        manifest = self._layout()
        return any(len(manifest.buckets[bucket]) > 1 for bucket in buckets)

    def read_versions(self, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets including superseded rows, for callers that deduplicate downstream."""
        return super()._read(self._layout(), buckets)

    def read_with_changes(self, changed_label: str = "updated") -> DataFrame:
        """Read the table with a `change_kind` column that compares each row to the `read_start` baseline.

        A row that differs only in its `precedence` columns counts as unchanged.
        """
        return with_change_kind(
            self.read(),
            self.read_start().drop(*self.precedence),
            self.key,
            changed_label,
        )

    def _read(self, manifest: _BucketManifest, buckets: Collection[int]) -> DataFrame:
        """Scan each bucket once, deduplicating by key only in buckets that have deltas."""
        compacted_df = super()._read(
            manifest,
            [bucket for bucket in buckets if len(manifest.buckets[bucket]) == 1],
        )
        uncompacted_dirs = self._folders(
            manifest,
            [bucket for bucket in buckets if len(manifest.buckets[bucket]) > 1],
        )
        if not uncompacted_dirs:
            return compacted_df
        versions_df = read_parquet_dirs(
            self.spark, f"{self.schema}, _version long", uncompacted_dirs
        )
        # Each write has one row per key, so a map-side sort to deduplicate before the shuffle would gain nothing.
        latest_df = latest_per_key(
            versions_df.repartition(*self.key), self.key, [*self.precedence, "_version"]
        )
        return compacted_df.unionByName(latest_df.drop("_version"))


def _needs_compacting(writes: list[list[int]]) -> bool:
    base_size, *delta_sizes = (size for _, size in writes)
    return (
        sum(delta_sizes) > _MAX_PENDING_RATIO * base_size
        or len(delta_sizes) >= _MAX_PENDING_WRITES
    )
