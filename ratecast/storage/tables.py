"""Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Spark's overwrite mode deletes the old files before writing the new ones, and cannot read the path it overwrites.
Every write here therefore goes to a directory that no reader uses, and is committed with an empty marker file:

    copy-0/, copy-1/                 full snapshots; a replacement overwrites the inactive one
    copy-<n>/_folded                 the parts that were already committed when that snapshot was started
    part-<tag>/                      appended rows, live unless compacted into the current snapshot
    _commits/<number>.<folder>       one commit marker per completed write

Appends may run concurrently with each other and with a replacement. Two replacements must not overlap.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession

from ratecast.storage import files
from ratecast.storage.parquet import conform_to_schema, read_parquet_dirs

_COPY_DIRS = ("copy-0", "copy-1")

_Result = TypeVar("_Result")


@dataclass(frozen=True)
class AtomicDirectory:
    """A directory with atomic writes: readers never see a partial write."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._commits())

    def current_copy(self) -> str:
        """Return the path of the current snapshot."""
        if snapshot_path := self._copy_in(self._commits()):
            return snapshot_path
        raise FileNotFoundError(f"nothing has been stored under {self.path}")

    def replace_with(self, write_fn: Callable[[str], _Result]) -> _Result:
        """Overwrite the inactive snapshot using `write_fn`, commit it, and return the result of `write_fn`."""
        snapshot_count = sum(name in _COPY_DIRS for name in self._commits())
        return self._commit(_COPY_DIRS[snapshot_count % 2], write_fn)

    def _copy_in(self, commits: list[str]) -> str | None:
        return next(
            (f"{self.path}/{name}" for name in reversed(commits) if name in _COPY_DIRS),
            None,
        )

    def _commit(self, name: str, write_fn: Callable[[str], _Result]) -> _Result:
        result = write_fn(f"{self.path}/{name}")
        files.create_marker(
            self.spark, f"{self.path}/_commits/{len(self._commits()):09d}.{name}"
        )
        return result

    def _commits(self) -> list[str]:
        markers = files.list_names(self.spark, f"{self.path}/_commits", "[0-9]*")
        return [marker.partition(".")[2] for marker in markers]


@dataclass(frozen=True)
class Table(AtomicDirectory):
    """A table with a declared schema. Reads return an empty DataFrame until the first write."""

    schema: str

    def live_folders(self) -> list[str]:
        """Return the path of the current snapshot, if any, followed by the parts not compacted into it."""
        return self._live_in(self._commits())

    def read(self) -> DataFrame:
        """Read the committed rows. The DataFrame stays valid through the next replacement, but no longer."""
        return read_parquet_dirs(self.spark, self.schema, self.live_folders())

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append rows. The write is skipped if `tag` is already committed, which makes retries idempotent."""
        name = f"part-{tag or uuid.uuid4().hex}"
        if name not in self._commits():
            self._commit(
                name, conform_to_schema(df, self.schema).write.mode("overwrite").parquet
            )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply `transform` to the committed rows and replace them with the result. Concurrent appends are kept."""
        commits = self._commits()
        df = conform_to_schema(
            transform(
                read_parquet_dirs(self.spark, self.schema, self._live_in(commits))
            ),
            self.schema,
        )

        def write_snapshot(snapshot_path: str) -> None:
            df.write.mode("overwrite").parquet(snapshot_path)
            files.write_text(self.spark, f"{snapshot_path}/_folded", "\n".join(commits))

        self.replace_with(write_snapshot)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. Use `rewrite` if the new rows are derived from this table."""
        self.rewrite(lambda _: df)

    def delete_where(self, predicate: Column) -> None:
        """Delete the rows where `predicate` is true. Rows where it evaluates to null are kept."""
        self.rewrite(lambda df: df.where(~predicate.eqNullSafe(True)))

    def compact(self) -> None:
        """Compact all parts into a single snapshot."""
        self.rewrite(lambda df: df)

    def _live_in(self, commits: list[str]) -> list[str]:
        snapshot_path = self._copy_in(commits)
        excluded = {
            *_COPY_DIRS,
            *(
                files.read_text(self.spark, f"{snapshot_path}/_folded").split("\n")
                if snapshot_path
                else []
            ),
        }
        part_paths = [f"{self.path}/{name}" for name in commits if name not in excluded]
        return [snapshot_path, *part_paths] if snapshot_path else part_paths
